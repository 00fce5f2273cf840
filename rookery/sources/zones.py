"""Writing and reading the transformed and curated zones, and exporting documents.

A zone is a folder of named tables.  Every write overwrites its target, so a
rerun replaces what the previous run wrote instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Overwrite one table; CSV gets a header row.

    A partitioned table is rebalanced on its partition columns first, so each
    folder gets few files while adaptive execution still splits a hot one.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_zone(tables: dict[str, DataFrame], root: str, fmt: str = "parquet",
               partition_by: dict[str, list[str]] | None = None) -> None:
    """Overwrite every named table under ``root``."""
    for name, df in tables.items():
        write_table(df, f"{root}/{name}", fmt, (partition_by or {}).get(name))


def read_zone(spark: SparkSession, root: str, name: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read one zone table with an explicit schema."""
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.load(f"{root}/{name}")


def export_documents(reports: dict[str, DataFrame], target: str, fmt: str = "json",
                     options: dict[str, str] | None = None) -> None:
    """Replace one document collection per report.

    With ``fmt='json'`` each collection is a folder of JSON-lines files under
    ``target``; with a document-store connector on the classpath (for example
    ``fmt='mongodb'``) ``options`` name the database and ``target`` is unused.
    """
    for name, df in reports.items():
        writer = df.write.mode("overwrite").format(fmt).options(**(options or {}))
        if fmt == "json":
            writer.option("ignoreNullFields", False).save(f"{target}/{name}")
        else:
            writer.option("collection", name).save()
