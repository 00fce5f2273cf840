"""Reports over the stored move log, and building and merging it from the feed.

The log is keyed by ``(day, played_at, game_id)``.  "Latest" lookups are
``max_by``-style aggregates (partial on the map side) or a distributed top-1,
never a sort of the whole table into one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.functions.feed import utc_day
from rookery.operators.sequence import DEFAULT_ROWS_PER_CHUNK, prior_values
from rookery.sources.tables import MOVE_LOG_COLUMNS

POSITION_FIELDS = ["game_id", "fen", "lm", "wc", "bc", "next_best1", "next_best2", "evaluation"]


def distinct_log(log: DataFrame) -> DataFrame:
    """One row per key; rows equal in key are copies."""
    return log.dropDuplicates(["day", "played_at", "game_id"])


def latest_position(log: DataFrame) -> DataFrame:
    """The newest move (greatest played_at, then game_id) as a compact JSON document."""
    top = log.orderBy(F.col("played_at").desc(), F.col("game_id").desc()).limit(1)
    document = F.to_json(F.struct(*POSITION_FIELDS), {"ignoreNullFields": "false"})
    return top.select(document.alias("document"), "game_id", "played_at")


def latest_position_per_game(log: DataFrame) -> DataFrame:
    """Each game's newest stored row (greatest played_at, then day)."""
    fields = [c for c in MOVE_LOG_COLUMNS if c not in ("day", "game_id")]
    latest = log.groupBy("game_id").agg(F.max_by(F.struct(*fields), F.struct("played_at", "day")).alias("r"))
    return latest.select("game_id", *[F.col(f"r.{c}").alias(c) for c in fields])


def latest_position_per_day(log: DataFrame) -> DataFrame:
    """Each day's newest stored row (greatest played_at, then game_id)."""
    fields = [c for c in MOVE_LOG_COLUMNS if c != "day"]
    latest = log.groupBy("day").agg(F.max_by(F.struct(*fields), F.struct("played_at", "game_id")).alias("r"))
    return latest.select("day", *[F.col(f"r.{c}").alias(c) for c in fields])


def with_previous_row(log: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Add ``prev_fen``: the fen of the game's previous row by (played_at, day)."""
    return prior_values(
        log, ["game_id"], ["played_at", "day"], F.unix_micros("played_at"),
        {"prev_fen": (F.lit(True), F.col("fen")), "_has_prev": (F.lit(True), F.lit(True))},
        rows_per_chunk,
    )


def position_history(log: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Rows whose fen differs from the game's previous row, plus each game's first row."""
    prev = with_previous_row(log, rows_per_chunk)
    kept = prev.where(F.col("_has_prev").isNull() | ~F.col("fen").eqNullSafe(F.col("prev_fen")))
    return kept.select("game_id", "played_at", "fen", "lm", "next_best1", "next_best2")


def format_clock(seconds: F.Column) -> F.Column:
    """Seconds as unpadded whole minutes and seconds: 65 -> '1:5'; NULL stays NULL."""
    minutes = (seconds.cast("long") / F.lit(60)).cast("long")
    return F.when(seconds.isNotNull(), F.concat_ws(":", minutes.cast("string"), (seconds % 60).cast("string")))


def format_clocks(log: DataFrame) -> DataFrame:
    """Both clocks of every row as display text."""
    return log.select(
        "day", "game_id", "played_at",
        format_clock(F.col("wc")).alias("white_clock"),
        format_clock(F.col("bc")).alias("black_clock"),
    )


def engine_agreement(log: DataFrame) -> DataFrame:
    """Per game: moves with a suggestion, how many matched the first suggestion, and the share."""
    rows = log.where(F.col("lm").isNotNull() & F.col("next_best1").isNotNull())
    out = rows.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("moves"),
        F.count_if(F.col("lm") == F.col("next_best1")).cast("long").alias("agreed"),
    )
    return out.withColumn("agreement", F.col("agreed") / F.col("moves"))


def game_evaluation_summary(log: DataFrame) -> DataFrame:
    """Per game: rows, time span, evaluation range and the evaluation of its newest row."""
    # Two hash aggregates with fixed-width buffers: per (game, time) the evaluation of the
    # latest day, then per game the value at the latest time.
    per_time = log.groupBy("game_id", "played_at").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("evaluation").alias("lo"),
        F.max("evaluation").alias("hi"),
        F.max_by("evaluation", "day").alias("last_eval"),
    )
    return per_time.groupBy("game_id").agg(
        F.sum("n").cast("long").alias("rows"),
        F.min("played_at").alias("first_at"),
        F.max("played_at").alias("last_at"),
        F.min("lo").alias("min_evaluation"),
        F.max("hi").alias("max_evaluation"),
        F.max_by("last_eval", "played_at").alias("final_evaluation"),
    )


def move_log_rows(enriched_moves: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Move-log rows from enriched feed moves; a repeated key keeps the highest seq.

    ``carry`` names extra columns kept from the winning row (such as feed_id).
    """
    rows = enriched_moves.select(
        utc_day(F.col("ts")).alias("day"), "game_id", F.col("ts").alias("played_at"), "seq",
        "fen", "lm", "wc", "bc", "next_best1", "next_best2", "evaluation", *(carry or []),
    )
    payload = [c for c in MOVE_LOG_COLUMNS if c not in ("day", "played_at", "game_id")] + list(carry or [])
    latest = rows.groupBy("day", "played_at", "game_id").agg(F.max(F.struct("seq", *payload)).alias("r"))
    return latest.select("day", "game_id", "played_at", *[F.col(f"r.{c}").alias(c) for c in payload])


def move_log_rows_in_place(moves: DataFrame, written: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``move_log_rows`` of stored moves, few of which share a key: only these are moved to be compared.

    ``written`` stores a table and returns it read back.
    """
    shared = written(moves.groupBy(F.col("ts").alias("_ts"), F.col("game_id").alias("_game")).agg(F.count(F.lit(1)).alias("n"))
                     .where(F.col("n") > 1).drop("n"))
    same = F.col("ts").eqNullSafe(F.col("_ts")) & F.col("game_id").eqNullSafe(F.col("_game"))
    compared = move_log_rows(moves.join(shared, same, "left_semi"))
    alone = moves.join(shared, same, "left_anti").withColumnsRenamed({"ts": "played_at"}).withColumn("day", utc_day(F.col("played_at")))
    return alone.select(*compared.columns).unionByName(compared)


def merge_move_log(existing: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Upsert: a new row replaces an existing row with the same key; nothing is deleted."""
    old = existing.select(*MOVE_LOG_COLUMNS).withColumn("_new", F.lit(0))
    new = new_rows.select(*MOVE_LOG_COLUMNS).withColumn("_new", F.lit(1))
    payload = [c for c in MOVE_LOG_COLUMNS if c not in ("day", "played_at", "game_id")]
    both = old.unionByName(new)
    merged = both.groupBy("day", "played_at", "game_id").agg(F.max_by(F.struct(*payload), "_new").alias("r"))
    return merged.select("day", "game_id", "played_at", *[F.col(f"r.{c}").alias(c) for c in payload])
