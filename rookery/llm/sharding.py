"""Shards that all have the mixture of the whole corpus.

The rows of each source are put in a seeded random order, and a row's rank in it
is turned into a fraction of the source's size.  Sorted by that fraction, the
sources interleave in proportion everywhere, so equal cuts of the order give
shards whose sizes differ by one row at most and whose shares of each source
match the corpus.

Ranks are exact and never taken over a whole source: rows are dealt into bins of
the value they are ordered by, a small table of bin sizes gives each bin's first
rank, and rows are only counted within their bin.  Both values are evenly spread
by construction, so a source with most of the rows fills many bins alike.

A null source is a source of its own.  A null text has size 8 and the checksum
of nothing.  Repeated rows are dealt like others.  An empty table gives none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BIN = 5_000


def _ranked(rows: DataFrame, within: list[str], order: list[str]) -> DataFrame:
    """Add ``rank``, from 0 in its group by ``bin`` and then ``order``, and ``of``, the group's size."""
    sizes = rows.groupBy(*within, "bin").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy(*within)
    before = group.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select(
        *within, "bin", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"), F.sum("n").over(group).alias("of")
    )
    inside = Window.partitionBy(*within, "bin").orderBy(*order)
    return (rows.join(first, [*within, "bin"])
            .withColumn("rank", F.col("first") + F.row_number().over(inside) - 1).drop("bin", "first"))


def interleaved_shards(docs: DataFrame, shards: int = 24, seed: int = 17) -> DataFrame:
    """``doc_id, source, size, text_crc32, shard, slot`` for every row of ``docs``."""
    text = F.col("text").cast("string")
    total = max(docs.count(), 1)
    bins = total // ROWS_PER_BIN + 1
    rows = docs.select(
        "doc_id", F.col("source").cast("string").alias("source"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
    )
    rows = rows.withColumns({
        # A null source and an empty one are different strata.
        "stratum": F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")),
        "draw": F.xxhash64(F.lit(seed), "doc_id", "text_crc32"),
    })
    ties = ["draw", "doc_id", "text_crc32", "size"]
    shuffled = _ranked(rows.withColumn("bin", F.pmod(F.shiftrightunsigned("draw", 24), F.lit(bins))), ["stratum"], ties)
    placed = shuffled.withColumn("place", (F.col("rank") + 0.5) / F.col("of")).drop("rank", "of")
    placed = placed.withColumns({"bin": F.floor(F.col("place") * bins), "corpus": F.lit(0)})
    ordered = _ranked(placed, ["corpus"], ["place", "stratum", *ties])
    cut = ordered.withColumn("shard", F.expr(f"(rank * {shards}) div {total}"))
    # A shard begins at the first rank that the division above gives its number.
    begins = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return cut.select(
        "doc_id", "source", "size", "text_crc32", F.col("shard").cast("int").alias("shard"),
        (F.col("rank") - begins).cast("long").alias("slot"),
    )
