"""Input tables with explicit schemas.

No reader infers a schema: the archive is read as text exactly as exported,
and the feed, move log and candidate tables have fixed types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rookery.functions.feed import keep_last_of_repeated_keys

# Columns of the exported game archive, in export order; every one is text.
ARCHIVE_COLUMNS = [
    "Event", "White", "Black", "Result", "UTCDate", "UTCTime", "WhiteElo", "BlackElo",
    "ECO", "Opening", "TimeControl", "Termination", "AN",
]
ARCHIVE_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in ARCHIVE_COLUMNS])

FEED_SCHEMA = T.StructType([
    T.StructField("feed_id", T.StringType(), True),
    T.StructField("seq", T.LongType(), True),
    T.StructField("ts", T.TimestampType(), True),
    T.StructField("payload", T.StringType(), True),
])

MOVE_LOG_SCHEMA = T.StructType([
    T.StructField("day", T.DateType(), True),
    T.StructField("game_id", T.StringType(), True),
    T.StructField("played_at", T.TimestampType(), True),
    T.StructField("fen", T.StringType(), True),
    T.StructField("lm", T.StringType(), True),
    T.StructField("wc", T.IntegerType(), True),
    T.StructField("bc", T.IntegerType(), True),
    T.StructField("next_best1", T.StringType(), True),
    T.StructField("next_best2", T.StringType(), True),
    T.StructField("evaluation", T.IntegerType(), True),
])
MOVE_LOG_COLUMNS = [f.name for f in MOVE_LOG_SCHEMA.fields]

CANDIDATE_SCHEMA = T.StructType([
    T.StructField("fen", T.StringType(), True),
    T.StructField("move", T.StringType(), True),
    T.StructField("score", T.DoubleType(), True),
])


def read_games(spark: SparkSession, path: str, fmt: str = "parquet", with_position: bool = False) -> DataFrame:
    """Scan a game archive: CSV with a header or Parquet, every column as text.

    CSV columns are found by their header names, in any order and among others;
    a file whose header differs from the first one's is an error.  Values may hold
    line breaks, so a file is read by one task: export large archives as many files.

    ``with_position`` adds ``source_file`` and ``source_row``, the row's place in
    its file, which give each game a stable identity (Parquet only).
    """
    if fmt == "csv":
        games = spark.read.csv(path, header=True, multiLine=True, escape='"', enforceSchema=False)
    else:
        games = spark.read.schema(ARCHIVE_SCHEMA).format(fmt).load(path)
    if with_position:
        if fmt == "parquet":
            row = F.col("_metadata.row_index").cast("string")
        else:
            # Text formats expose no row index: use the split's start offset and the
            # row's ordinal within its task, which a rerun over the same files repeats.
            in_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
            row = F.concat_ws(":", F.col("_metadata.file_block_start").cast("string"), in_task.cast("string"))
        games = games.select(
            *ARCHIVE_COLUMNS,
            F.col("_metadata.file_path").alias("source_file"),
            row.alias("source_row"),
        )
    return games.select(*ARCHIVE_COLUMNS, *(["source_file", "source_row"] if with_position else []))


def read_feed(spark: SparkSession, path: str | list[str], with_position: bool = False) -> DataFrame:
    """Scan captured feed lines ``(feed_id, seq, ts, payload)`` from one or more paths as a batch.

    ``with_position`` adds the stored place of each row (file and row number),
    which defines arrival order for late-line detection.
    """
    keep_last_of_repeated_keys(spark)
    paths = [path] if isinstance(path, str) else list(path)
    feed = spark.read.schema(FEED_SCHEMA).parquet(*paths)
    if with_position:
        feed = feed.select(
            "feed_id", "seq", "ts", "payload",
            F.col("_metadata.file_path").alias("stored_file"),
            F.col("_metadata.row_index").alias("stored_row"),
        )
    return feed


def read_move_log(spark: SparkSession, path: str) -> DataFrame:
    """Scan a stored move log."""
    return spark.read.schema(MOVE_LOG_SCHEMA).parquet(path)


def read_candidates(spark: SparkSession, path: str) -> DataFrame:
    """Scan an engine candidate-move table ``(fen, move, score)``."""
    return spark.read.schema(CANDIDATE_SCHEMA).parquet(path)
