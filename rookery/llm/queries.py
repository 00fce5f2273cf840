"""The corpus operators applied to a folder of tables, with digests that make results easy to compare.

Every function takes ``(spark, data_dir)`` and reads the whole ``documents`` table there.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm import (
    decontamination,
    hard_negatives,
    license_scan,
    personal_data,
    piece_encoding,
    quality,
    repeats,
    secret_scan,
    sharding,
    simhash,
    spans,
    spot_signatures,
    token_files,
    vector_codes,
    vectors,
)
from rookery.workspace import shared_root, table_path


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole documents table."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and the verdict of the prose policy for each document."""
    rows = quality.verdicts(quality.ledger(read_documents(spark, data_dir)))
    base = F.col("failed").bitwiseAND(F.lit(quality.mask("base", 1))) != 0
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       base.alias("base_failed"), "kept", F.col("failed").alias("failed_rules"))


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and component of near-duplicates for each document."""
    rows = simhash.near_duplicates(read_documents(spark, data_dir), shingle=3)
    return rows.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def interleaved_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of each document when 24 shards share the corpus's mixture of sources."""
    rows = sharding.interleaved_shards(read_documents(spark, data_dir), shards=24)
    return rows.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"), "source")


def token_files_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back, and tell where each document's ids are and their checksum."""
    path = f"{shared_root(spark)}/rookery/tokens/{uuid.uuid4().hex}"
    token_files.write_tokens(read_documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"), 2, path)
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with a SentencePiece model and decode the ids again, with digests of both."""
    model = tokenizer_file("piece_bpe_32k.model")
    rows = piece_encoding.encode_pieces(read_documents(spark, data_dir), model, decoded=True)
    return rows.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark questions, also with other numbers and names."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    return decontamination.benchmark_matches(read_documents(spark, data_dir), benchmark)


def secret_scan_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document: counts of the known forms, a digest of their places, and all places."""
    found = secret_scan.secret_spans(read_documents(spark, data_dir))
    known = {kind: F.col(kind) for kind in ("assign", "access", "hex")}
    return found.select(
        "doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in known],
        F.sha2(spans.written(secret_scan.by_place(known)), 256).alias("base_sha256"),
        spans.written(secret_scan.by_place(known | {"random": F.col("random")})).alias("spans"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts of the checked forms, a digest of their places, and all places."""
    found = personal_data.personal_spans(read_documents(spark, data_dir))
    checked = {kind: F.col(kind) for kind in personal_data.KINDS}
    proposed = {kind: F.col(kind) for kind in personal_data.PROPOSED}
    return found.select(
        "doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in checked],
        F.sha2(spans.written(spans.listed(checked)), 256).alias("base_sha256"),
        spans.written(spans.listed(checked | proposed)).alias("spans"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence families noticed in each document that has a notice."""
    return license_scan.license_notices(read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document, those removed because their passage stands earlier in the corpus, and a digest of the rest."""
    rows = repeats.without_repeats(read_documents(spark, data_dir))
    return rows.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def _vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings table as ``id, label`` and whole-number ``vector``."""
    rows = spark.read.parquet(table_path(data_dir, "embeddings"))
    return rows.select(F.col("vec_id").alias("id"), F.col("label").cast("long"), vectors.whole(F.col("embedding")).alias("vector"))


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth vector; every seventh vector's label is moved on, as noisy labels would be."""
    moved = F.when(F.col("id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(_vectors(spark, data_dir).withColumn("label", moved), F.col("id") % 50 == 0)


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's code with its error, the total error of its label, and a digest of the codebooks."""
    codes, books = vector_codes.compress(_vectors(spark, data_dir), parts=16, entries=64, rounds=2)
    path = f"{shared_root(spark)}/rookery/vector_codes/{uuid.uuid4().hex}"
    codes.write.parquet(path)
    written = spark.read.schema(codes.schema).parquet(path)
    totals = written.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    return written.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))


def fingerprint_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document and of an edited copy, with their likeness and that to an unrelated document."""
    return spot_signatures.edit_trial(read_documents(spark, data_dir))
