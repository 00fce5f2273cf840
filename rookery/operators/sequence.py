"""Values carried forward along an ordered sequence, without one task per key.

``prior_values`` gives every row the value of the nearest strictly earlier row
of the same key that satisfies a condition: a backward as-of join (a move's
game is the latest earlier game event) or a lag (the previous position).

A plain window partitioned by the key would put a whole feed or game in one
task, and one feed may hold a large share of all rows.  Instead each large key
is cut at quantiles of its order into chunks of about ``rows_per_chunk`` rows
(a thousandth of the key's rows, where that is more), and the answer is
assembled from two small windows:

1. within a chunk, a running maximum over the preceding rows;
2. across chunks, the last qualifying value of every earlier chunk, from a
   per-chunk summary that has one row per chunk.

Both windows partition by (key, chunk) or run over the summary only, so no
task holds more of a key than about one chunk.  "Latest" is a
maximum of ``struct(order..., value)``, which is exact whatever the chunking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_CHUNK = 1_000_000
MOST_SLICES = 1000


def _cuts(df: DataFrame, keys: list[str], chunk_by: Column, rows_per_chunk: int) -> DataFrame:
    """Where to cut the keys with more than ``rows_per_chunk`` rows, at quantiles of ``chunk_by``.

    Both this table and the counts behind it have few rows and cuts, one for every
    ``rows_per_chunk`` rows of ``df`` at most, so they are sent to the rows and not the rows to them.
    """
    ordered = df.select(*keys, chunk_by.cast("long").alias("_chunk_by"))
    large = ordered.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > rows_per_chunk)
    # As one literal: an array of a thousand would slow down the planning of every query that uses it.
    shares = F.split(F.lit(",".join(str(i / MOST_SLICES) for i in range(1, MOST_SLICES))), ",").cast("array<double>")
    quantiles = F.percentile_approx("_chunk_by", shares, 10 * MOST_SLICES)
    # Every so many quantiles one cut, as the key's rows need.
    step = F.greatest(F.lit(1), F.floor(F.lit(MOST_SLICES) * rows_per_chunk / F.col("_n"))).cast("int")
    return ordered.join(F.broadcast(large), keys).groupBy(*keys, "_n").agg(quantiles.alias("_quantiles")).select(
        *keys, F.filter("_quantiles", lambda _, i: (i + 1) % step == 0).alias("_cuts")
    )


def _sliced(df: DataFrame, cuts: DataFrame, keys: list[str], chunk_by: Column, name: str, how: str = "left") -> DataFrame:
    """Add ``name``, the number of the row's slice; with ``how`` "inner" only rows of keys that are cut stay."""
    slot = F.size(F.filter("_cuts", lambda cut: cut < F.col("_chunk_by"))).cast("long")
    joined = df.withColumn("_chunk_by", chunk_by.cast("long")).join(F.broadcast(cuts), keys, how)
    return joined.withColumn(name, F.when(F.col("_cuts").isNull(), F.lit(0).cast("long")).otherwise(slot)).drop("_chunk_by", "_cuts")


def sliced(df: DataFrame, keys: list[str], chunk_by: Column, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
           name: str = "_chunk") -> DataFrame:
    """Add ``name``: a slice of each key's rows, monotone in ``chunk_by``; rows stay where they are.

    Keys of up to ``rows_per_chunk`` rows are one slice.  Larger ones are cut at
    quantiles of ``chunk_by``, so outlying values don't unbalance the slices.
    """
    return _sliced(df, _cuts(df, keys, chunk_by, rows_per_chunk), keys, chunk_by, name)


def with_chunk(df: DataFrame, keys: list[str], chunk_by: Column, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
               name: str = "_chunk") -> DataFrame:
    """``sliced`` rows, dealt out by key and slice."""
    return sliced(df, keys, chunk_by, rows_per_chunk, name).repartition(*keys, name)


def prior_values(df: DataFrame, keys: list[str], order: list[str], chunk_by: Column,
                 outputs: dict[str, tuple[Column, Column]],
                 rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK, copies: bool = False) -> DataFrame:
    """Add one column per output: the value of the nearest earlier row (by ``order``) of the
    same key where the output's condition holds; NULL when there is none.

    ``outputs`` maps a new column name to ``(condition, value)``.  ``order``
    must be unique within a key; ``chunk_by`` is a numeric column monotone in
    ``order`` (for example the sequence number or a timestamp in microseconds).
    With ``copies`` equal rows may occur and count once; rows don't move again for it.
    """
    cuts = _cuts(df, keys, chunk_by, rows_per_chunk)

    def tagged(rows: DataFrame) -> DataFrame:
        return rows.withColumns({
            f"_cand_{name}": F.when(cond, F.struct(*[F.col(o) for o in order], value.alias("v")))
            for name, (cond, value) in outputs.items()
        })

    inside = Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    # Dealt out by key and slice, the only time that whole rows move, and before they get further columns.
    dealt = _sliced(df, cuts, keys, chunk_by, "_chunk").repartition(*keys, "_chunk")
    rows = tagged(dealt.distinct() if copies else dealt).withColumns({f"_in_{name}": F.max(f"_cand_{name}").over(inside) for name in outputs})

    # Only keys that are cut have slices before others.
    summary = tagged(_sliced(df, cuts, keys, chunk_by, "_chunk", "inner")).groupBy(*keys, "_chunk").agg(
        *[F.max(f"_cand_{name}").alias(f"_last_{name}") for name in outputs]
    )
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *keys, "_chunk", *[F.max(f"_last_{name}").over(before).alias(f"_carry_{name}") for name in outputs]
    )
    joined = rows.join(F.broadcast(carry), [*keys, "_chunk"], "left")
    result = joined.withColumns({
        name: F.coalesce(F.col(f"_in_{name}"), F.col(f"_carry_{name}"))["v"] for name in outputs
    })
    drop = ["_chunk"] + [f"{p}_{name}" for name in outputs for p in ("_cand", "_in", "_carry")]
    return result.drop(*drop)
