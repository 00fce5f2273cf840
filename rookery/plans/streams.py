"""The streaming feed jobs, run over a folder's feed lines until they are all processed.

Each function starts its Structured Streaming query with an ``availableNow``
trigger, waits for it, and returns the table the stream maintains.  Sinks
and checkpoints live under the session's shared folder, so running a job
again resumes from its checkpoint instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.functions.feed import EVENTS_TOPIC, MOVES_TOPIC
from rookery.sources.tables import MOVE_LOG_COLUMNS, read_candidates
from rookery.streaming import feed_stream as fs
from rookery.streaming.feed_tables import FeedTables, read_feed_table
from rookery.workspace import job_folder, table_path


def _stream_root(spark: SparkSession, data_dir: str, name: str) -> str:
    """Checkpoint and tables of one stream; a new layout of its tables starts from a fresh folder."""
    return job_folder(spark, data_dir, "stream", fs.STATE_VERSION, name)


def _feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed table as a stream, whether it is one file or a folder of part files.

    The braces make the path a pattern that matches just this table; Spark
    streams a single file only from a pattern.
    """
    return fs.read_feed_stream(spark, f"{data_dir.rstrip('/')}/{{feed_lines.parquet}}")


def _run_routing(spark: SparkSession, data_dir: str) -> str:
    """Publish the feed's new lines; return the folder of the topics."""
    root = _stream_root(spark, data_dir, "routing")
    fs.start_routing(_feed_stream(spark, data_dir), f"{root}/topics", f"{root}/checkpoint").awaitTermination()
    return f"{root}/topics"


def feed_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the feed as a stream into two topics; return the published lines and topics."""
    return fs.read_topics(spark, _run_routing(spark, data_dir)).select("feed_id", "seq", "ts", "topic")


def _keep_tables(spark: SparkSession, data_dir: str, lines: DataFrame, name: str) -> str:
    """Run a stream of lines into the feed's tables until it has caught up; return their folder."""
    root = _stream_root(spark, data_dir, name)
    sink = FeedTables(spark, f"{root}/tables", read_candidates(spark, table_path(data_dir, "move_candidates")))
    fs.start_feed_tables(lines, sink, f"{root}/checkpoint").awaitTermination()
    sink.close()
    return f"{root}/tables"


def _from_lines(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_feed_table(spark, _keep_tables(spark, data_dir, _feed_stream(spark, data_dir), "state"), table)


def move_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the move log (by day); return the log."""
    return _from_lines(spark, data_dir, "move_log").select(*MOVE_LOG_COLUMNS)


def game_summary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the games table; return each game's summary."""
    return _from_lines(spark, data_dir, "games").drop("event_seq")


def game_counter_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the counters of possible and impossible moves per game; return them."""
    return _from_lines(spark, data_dir, "counters")


def verdict_batches_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into batches of moves per game and verdict, given out as their windows close; return them."""
    return _from_lines(spark, data_dir, "verdict_batches")


def branch_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into one output of possible and one of impossible moves, each by game; return the moves in each."""
    return _from_lines(spark, data_dir, "moves").groupBy("game_id", "is_correct").agg(F.count(F.lit(1)).alias("moves"))


def feed_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole stream side: lines to two topics, and from these the move log, the games and the counters.

    Returns what the three tables hold for each game.
    """
    topics = _run_routing(spark, data_dir)
    records = fs.read_topic_stream(spark, topics, [MOVES_TOPIC, EVENTS_TOPIC])
    lines = records.select("feed_id", "seq", "ts", F.col("value").alias("payload"))
    root = _keep_tables(spark, data_dir, lines, "from_topics")
    log, games, counters = (read_feed_table(spark, root, name) for name in ("move_log", "games", "counters"))
    stored = log.groupBy("game_id").agg(F.count(F.lit(1)).alias("stored_moves"))
    return stored.join(games, "game_id", "full").join(counters, "game_id", "full").select(
        "game_id", F.coalesce("stored_moves", F.lit(0)).cast("long").alias("stored_moves"),
        "status", "speed", "winner", "moves_num", "correct", "mistakes")
