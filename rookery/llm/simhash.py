"""Near-duplicates by SimHash fingerprints that differ in a few bits.

``fingerprints`` hashes every run of ``shingle`` words, repeats included; a bit of
the 64-bit fingerprint is set if it is set in over half of the hashes.  A text
with fewer words counts as one run, one without words has fingerprint 0.

``near_duplicates`` links fingerprints that differ in two bits at most.  Two bits
fall into the two halves of a fingerprint so that one half differs by one bit at
most.  Each half is therefore indexed 32 times, each time with another bit
blanked out, and near halves meet under an equal key:

* a key with two fingerprints gives one candidate pair, which is then verified;
* under a key with more, pairs would grow with the square of the group.  Its
  fingerprints are matched by the values one bit away from them instead: two
  fingerprints are within two bits exactly if they share such a value (or one is
  such a value of the other), and a value has at most 65 fingerprints around it.

Only distinct fingerprints take part, so copies of a text cost nothing here.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rookery.llm.components import connected_components
from rookery.llm.wordhash import slices

SEED = 42
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_AT_ONCE = 100_000


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text, as an unsigned number."""
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False)) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, runs, repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _AT_ONCE):
        part = hashes[at:at + _AT_ONCE].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (a signed long with the fingerprint's bits) for every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, most=16_000_000):
                values = np.fromiter((fingerprint(t, shingle) for t in rows["text"].to_pylist()), np.uint64, rows.num_rows)
                yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, fingerprint bigint")


def _blanked(value: str) -> F.Column:
    """The 64 keys of a fingerprint: number of the blanked bit, then the rest of that half."""
    keys = []
    for bit in range(64):
        half = f"({value} & {0xFFFFFFFF})" if bit < 32 else f"shiftrightunsigned({value}, 32)"
        rest = 0xFFFFFFFF ^ (1 << bit % 32)
        keys.append(F.expr(f"({half} & {rest}L) | {bit << 32}L"))
    return F.explode(F.array(*keys))


def near_links(values: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all of the distinct ``fingerprint`` values within two bits of each other."""
    # Dealt out first: each value becomes 64 rows, and the values alone would fill few tasks.
    tasks = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    values = values.repartition(tasks, "fingerprint")
    keyed = values.select(_blanked("fingerprint").alias("key"), "fingerprint")
    groups = keyed.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b")
    ).where("n > 1").checkpoint()
    pairs = groups.where("n = 2 and bit_count(a ^ b) <= 2").select("a", "b")

    # Spark judges the keys by the size of the values, a 64th of theirs, and would send all of them to every task.
    crowded = keyed.hint("merge").join(groups.where("n > 2").select("key"), "key").select("fingerprint").distinct()
    around = F.explode(F.array("fingerprint", *[F.expr(f"fingerprint ^ shiftleft(1L, {bit})") for bit in range(64)]))
    met = crowded.select(around.alias("near"), "fingerprint").groupBy("near").agg(
        F.collect_list("fingerprint").alias("all")).where("size(all) > 1")
    stars = met.select(F.explode("all").alias("a"), F.array_min("all").alias("b")).where("a <> b")
    return pairs.union(stars)


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row: the smallest ``doc_id`` its links reach.

    Rows with a null ``doc_id`` take part, but name a component only if it has no other id (then null).
    Equal fingerprints are linked, those of texts without words included.
    """
    prints = fingerprints(docs, shingle).checkpoint()
    values = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_links(values))
    rooted = values.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(lowest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")
