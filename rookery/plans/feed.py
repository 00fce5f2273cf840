"""Batch jobs over captured feed lines and the stored move log.

Each function takes a SparkSession and the folder holding the input tables
(``feed_lines``, ``move_log``, ``move_candidates``) and returns a DataFrame.
The streaming forms of the feed jobs live in ``rookery.streaming``; on the
same lines they produce the same tables as these batch forms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rookery.operators import feed as fo
from rookery.operators import movelog as ml
from rookery.operators import positions as po
from rookery.sources import tables, zones
from rookery.workspace import derived_table, job_folder, table_path


def feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct feed lines, routed and decoded: a derived table written once per feed version.

    Every feed job reads the decoded lines, some several times (chunk bounds,
    running values, per-chunk carries); a written table spares them parsing
    every payload again.
    """
    source = table_path(data_dir, "feed_lines")
    return derived_table(spark, [source], "feed_messages", lambda: fo.messages(tables.read_feed(spark, source)))


def assigned_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid moves with game, previous position and orphan flag: a derived table."""
    source = table_path(data_dir, "feed_lines")
    return derived_table(spark, [source], "assigned_moves", lambda: fo.attach_game(feed_messages(spark, data_dir)))


def candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The engine candidate-move table."""
    return tables.read_candidates(spark, table_path(data_dir, "move_candidates"))


def move_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored move log."""
    return tables.read_move_log(spark, table_path(data_dir, "move_log"))


def enriched_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assigned moves with suggestions and evaluation of the position they were played from."""
    moves = assigned_moves(spark, data_dir)
    return po.score_positions(po.suggest_moves(moves, candidates(spark, data_dir)))


# ---------------------------------------------------------------- routing and decoding


def feed_routing_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept lines and their topic, over the whole table."""
    routed = fo.route_feed(tables.read_feed(spark, table_path(data_dir, "feed_lines")))
    return routed.select("feed_id", "seq", "ts", "topic")


def _lazy_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return fo.messages(tables.read_feed(spark, table_path(data_dir, "feed_lines")))


def decode_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed valid moves (one pass, nothing written)."""
    return fo.decode_moves(_lazy_messages(spark, data_dir))


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed valid game events (one pass, nothing written)."""
    return fo.decode_events(_lazy_messages(spark, data_dir))


def attach_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid move with the game of the latest earlier event of its feed."""
    return assigned_moves(spark, data_dir).select("feed_id", "seq", "ts", "game_id", "fen", "lm", "wc", "bc")


def attach_previous_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid move with the position it was played from."""
    return assigned_moves(spark, data_dir).select("feed_id", "seq", "fen", "lm", "prev_fen")


def game_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events at which a feed switches to a different game."""
    return fo.game_changes(decode_events(spark, data_dir))


def moves_per_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid moves per game."""
    return fo.moves_per_game(assigned_moves(spark, data_dir))


def orphan_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves that arrive before any game event of their feed."""
    return fo.orphan_moves(assigned_moves(spark, data_dir))


def feed_late_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows stored after a row of the same feed with an equal or higher seq; written to a side table."""
    feed = tables.read_feed(spark, table_path(data_dir, "feed_lines"), with_position=True)
    target = job_folder(spark, data_dir, "feed", "late_rejects")
    zones.write_table(fo.late_rejects(feed), target)
    return spark.read.parquet(target).select("feed_id", "seq", "ts", "reason")


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: repeats, malformed, moves, events, invalid, orphan and late lines."""
    raw = tables.read_feed(spark, table_path(data_dir, "feed_lines"), with_position=True)
    moves = assigned_moves(spark, data_dir)
    return fo.feed_quality(raw, feed_messages(spark, data_dir), moves, fo.late_rejects(raw))


def feed_game_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per followed game: first and last time, moves, events and final status."""
    events = fo.decode_events(feed_messages(spark, data_dir))
    return fo.feed_game_timeline(events, assigned_moves(spark, data_dir))


def clock_usage_per_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds each side used per game."""
    return fo.clock_usage_per_game(assigned_moves(spark, data_dir))


def game_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary per game with a valid event."""
    events = fo.decode_events(feed_messages(spark, data_dir))
    return fo.game_summaries(events, assigned_moves(spark, data_dir))


def game_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Possible and impossible moves per game."""
    events = fo.decode_events(feed_messages(spark, data_dir))
    return fo.game_counters(events, po.audit_moves(assigned_moves(spark, data_dir)))


def speed_winner_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Followed games per speed and winner."""
    return fo.speed_winner_counts(game_summaries(spark, data_dir))


# ---------------------------------------------------------------- position analysis


def score_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Material balance of the position each move was played from."""
    scored = po.score_positions(assigned_moves(spark, data_dir))
    return scored.select("feed_id", "seq", "prev_fen", "evaluation")


def suggest_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two best candidates for the position each move was played from."""
    suggested = po.suggest_moves(assigned_moves(spark, data_dir), candidates(spark, data_dir))
    return suggested.select("feed_id", "seq", "prev_fen", "next_best1", "next_best2")


def audit_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each move can be played from the position before it."""
    return po.audit_moves(assigned_moves(spark, data_dir)).select("feed_id", "seq", "prev_fen", "lm", "is_correct")


def verdict_batches(spark: SparkSession, data_dir: str, size: int = 15, within: str = "5 seconds") -> DataFrame:
    """Per game, verdict and window, move counts in chunks of at most ``size``."""
    return fo.verdict_batches(po.audit_moves(assigned_moves(spark, data_dir)), size, within)


def position_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct positions moves were played from, as the analysis work list."""
    return po.position_workload(assigned_moves(spark, data_dir), candidates(spark, data_dir))


def material_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves that change the material balance by at least a minor piece."""
    return po.material_swings(assigned_moves(spark, data_dir))


def move_log_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move-log rows built from the whole feed (the batch replay of the move-log stream)."""
    return ml.move_log_rows(enriched_moves(spark, data_dir))


def move_log_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed's moves into the stored move log by key; write it by day and return it."""
    merged = ml.merge_move_log(move_log(spark, data_dir), move_log_from_feed(spark, data_dir))
    target = job_folder(spark, data_dir, "serving", "move_log_merged")
    zones.write_table(merged, target, partition_by=["day"])
    return tables.read_move_log(spark, target).select(*tables.MOVE_LOG_COLUMNS)


# ---------------------------------------------------------------- move log reports


def latest_position_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest stored move as a JSON document."""
    return ml.latest_position(move_log(spark, data_dir))


def latest_position_per_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each game's newest stored position."""
    return ml.latest_position_per_game(move_log(spark, data_dir))


def latest_position_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's newest stored move."""
    return ml.latest_position_per_day(move_log(spark, data_dir))


def position_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each game's sequence of distinct positions."""
    return ml.position_history(move_log(spark, data_dir))


def format_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored clocks as minutes and seconds."""
    return ml.format_clocks(move_log(spark, data_dir))


def mine_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Possible moves per position from the move log, scored by frequency."""
    return po.mine_candidates(ml.with_previous_row(move_log(spark, data_dir)))


def engine_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game, how often the played move was the first suggestion."""
    return ml.engine_agreement(move_log(spark, data_dir))


def game_evaluation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game: time span, moves and evaluation range and final value."""
    return ml.game_evaluation_summary(move_log(spark, data_dir))



def engine_analysis(spark: SparkSession, data_dir: str, analyzer=None, schema: str | None = None) -> DataFrame:
    """Score, check and suggest every valid move of the feed from the position it was played from.

    Without ``analyzer`` the library's own analysis is used: the move check,
    the material balance and the two best candidates of ``move_candidates``.
    An ``analyzer`` (such as a wrapper around a UCI engine) adds its own
    columns, computed once per distinct position (see ``analyze_positions``).
    """
    moves = po.audit_moves(enriched_moves(spark, data_dir))
    out = moves.select(
        "feed_id", "seq", "ts", "game_id", "prev_fen", "lm", "is_correct", "evaluation", "next_best1", "next_best2"
    )
    if analyzer is not None:
        out = po.analyze_positions(out, analyzer, schema)
    return out
