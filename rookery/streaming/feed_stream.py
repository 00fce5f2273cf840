"""Feed lines as streams: captured files in, topics out and in again.

Lines arrive as files of ``(feed_id, seq, ts, payload)`` rows.  One stream publishes
them to a topic for moves and one for all other messages; another subscribes to the
topics, or to the captured lines directly, and keeps the tables of ``feed_tables``.
Each has its own checkpoint, so either can stop anywhere and go on later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rookery.functions.feed import keep_last_of_repeated_keys
from rookery.operators import feed as fo
from rookery.sources.tables import FEED_SCHEMA

# Timestamps in published JSON keep microseconds.
JSON_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

RECORD = "key string, value string, feed_id string, seq bigint, ts timestamp, topic string"

# Bumped when the layout or meaning of the stream tables changes, so a new
# version never resumes from an older version's checkpoint.
STATE_VERSION = "v7"


def read_feed_stream(spark: SparkSession, folder: str, file_pattern: str = "*.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream feed lines from Parquet files in ``folder`` with a fixed schema.

    Adds ``stored_file`` and ``stored_row``, each row's place in its file, for
    arrival order.
    """
    keep_last_of_repeated_keys(spark)
    reader = spark.readStream.schema(FEED_SCHEMA).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(folder)
    return lines.select(
        "feed_id", "seq", "ts", "payload",
        F.col("_metadata.file_path").alias("stored_file"),
        F.col("_metadata.row_index").alias("stored_row"),
    )


def _start(writer: DataStreamWriter, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")).start()


def start_routing(lines: DataFrame, topics_root: str, checkpoint: str, sink_format: str = "json",
                  sink_options: dict[str, str] | None = None, available_now: bool = True) -> StreamingQuery:
    """Publish each line that is JSON to its topic: the payload as value, the feed as key.

    Without Kafka a topic is a folder of JSON files.  Spark's log of the files that
    count lies beside them, so readers never see a batch that broke off.  Copies of a
    line are published as they come; readers tell them by feed and ``seq``.
    """
    records = fo.routed(lines).select("topic", F.col("feed_id").alias("key"), F.col("payload").alias("value"), "feed_id", "seq", "ts")
    if sink_format == "json":
        # A compressed file is read by one task, so files have a largest size.
        writer = (records.writeStream.format("json").option("compression", "gzip").option("maxRecordsPerFile", 1_000_000)
                  .option("timestampFormat", JSON_TIMESTAMP).partitionBy("topic").option("path", topics_root))
    else:
        writer = records.select("topic", "key", "value").writeStream.format(sink_format).options(**(sink_options or {}))
    return _start(writer, checkpoint, available_now)


def read_topics(spark: SparkSession, topics_root: str) -> DataFrame:
    """Everything published so far, one row per line."""
    if not _has_data(spark, topics_root):
        return spark.createDataFrame([], "feed_id string, seq bigint, ts timestamp, topic string, value string")
    published = spark.read.schema(RECORD).option("timestampFormat", JSON_TIMESTAMP).json(topics_root)
    return published.dropDuplicates(["feed_id", "seq"]).select("feed_id", "seq", "ts", "topic", "value")


def read_topic_stream(spark: SparkSession, topics_root: str, topics: list[str], source_format: str = "json",
                      source_options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to topics as a stream of ``key, value, topic``; topic folders also give ``feed_id, seq, ts``."""
    keep_last_of_repeated_keys(spark)
    if source_format == "json":
        records = spark.readStream.schema(RECORD).option("timestampFormat", JSON_TIMESTAMP).json(topics_root)
        return records.where(F.col("topic").isin(*topics))
    raw = spark.readStream.format(source_format).options(**(source_options or {})).option("subscribe", ",".join(topics)).load()
    return raw.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"), "topic")


def _has_data(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jvm_path)


def start_feed_tables(lines: DataFrame, sink, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start a stream of feed lines into a ``foreachBatch`` target such as ``FeedTables``."""
    return _start(lines.writeStream.foreachBatch(sink), checkpoint, available_now)
