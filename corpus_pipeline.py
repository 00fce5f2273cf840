"""From raw documents to token ids: the corpus operators in the order a training run needs them.

Every stage takes ``(spark, docs, data_dir)`` and works on what the stage before
kept.  All but the last return the columns of the documents table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookery.llm import decontamination, personal_data, piece_encoding, quality, simhash
from rookery.llm.queries import read_documents, tokenizer_file
from rookery.workspace import shared_root, table_path


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that pass the prose policy."""
    rejected = quality.verdicts(quality.ledger(docs)).where(~F.col("kept")).select("doc_id")
    return _without(docs, rejected)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id.

    Of rows that share an id one stays.  Rows without an id all stay.
    """
    found = simhash.near_duplicates(docs, shingle=3)
    kept = _without(docs, found.where("doc_id <> component_id").select("doc_id"))
    same = Window.partitionBy("doc_id").orderBy(F.xxhash64("text"))
    first = kept.where("doc_id is not null").withColumn("_copy", F.row_number().over(same)).where("_copy = 1")
    return first.select(*docs.columns).union(kept.where("doc_id is null"))


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that contain no benchmark question."""
    return decontamination.without_benchmark(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def personal_data_redaction(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the kind of data in the place of each span of personal data; ``n_chars`` follows the new text."""
    return personal_data.redacted(docs).withColumn("n_chars", F.length("text").cast("long"))


def piece_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The ids of each text, and the text that they decode to."""
    return piece_encoding.encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"), decoded=True)


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.distinct(), "doc_id", "left_anti").select(*docs.columns)


STAGES = [
    ("quality rules", quality_rules),
    ("SimHash near-dedup", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("PII", personal_data_redaction),
    ("SentencePiece encoding and decoding", piece_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written before the next stage reads it."""
    root = f"{shared_root(spark)}/rookery/corpus/{uuid.uuid4().hex}"
    docs = read_documents(spark, data_dir)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
