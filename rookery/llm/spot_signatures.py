"""Document fingerprints from spot signatures: what follows the common words of a text.

A spot is a common word such as "the" or "und" together with the next few words
that are not common.  Menus, tables and lists have few common words, so a
fingerprint mostly reflects the prose.  The fingerprint is the set of a text's
spots, 32 bits each, written in ascending order with eight hexadecimal digits each.

Fingerprints are compared by the Jaccard likeness of their sets.  Sets are
partitioned by length: two sets can only be alike if their lengths are, so pairs
from partitions that are not neighbours, and pairs whose lengths alone rule out the
least likeness of interest, are given 0 without a look at their members.

Letters A to Z count as small letters, and ASCII punctuation parts words.  In a text
without a spot every word counts as one, and without a word the text as a whole; a null
text counts as empty, and an empty text has the empty fingerprint.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.llm.wordhash import Texts, mixed, slices

#: Frequent function words of English, German, French and Spanish.
COMMON = """
a an and are as at be by for from in is it of on or that the this to was with
als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
au dans du en est et la le les par pas pour que qui sur un une avec
al con de del el es las lo los no para por se su una y
"""
CHAIN = 2
#: Likeness below this is not told apart and given as 0.
LEAST = 0.1

_PLAIN = np.array([ord(chr(b).lower()) if b >= 128 or chr(b).isalnum() else 0x20 for b in range(128)] + list(range(128, 256)), np.uint8)


def _words(column: pa.Array) -> Texts:
    column = pa.concat_arrays([column.cast(pa.large_string()).fill_null("")])
    _, offsets, data = column.buffers()
    plain = _PLAIN[np.frombuffer(data, np.uint8)].tobytes() if data is not None else b""
    return Texts(pa.Array.from_buffers(pa.large_string(), len(column), [None, offsets, pa.py_buffer(plain)], offset=column.offset))


@lru_cache(maxsize=1)
def _common() -> np.ndarray:
    return np.unique(_words(pa.array([COMMON])).words())


class Fingerprints:
    """The fingerprints of some texts: ``spots`` ascend within each text, ``starts`` tells where each text's begin."""

    def __init__(self, owners: np.ndarray, spots: np.ndarray, count: int):
        keys = np.unique(owners.astype(np.uint64) << np.uint64(32) | spots.astype(np.uint64))
        self.owners, self.spots = (keys >> np.uint64(32)).astype(np.int64), keys.astype(np.uint32)
        self.starts = np.searchsorted(self.owners, np.arange(count + 1))
        self.sizes = np.diff(self.starts)

    def written(self) -> list[str]:
        """Each fingerprint as text."""
        digits = self.spots.astype(">u4").tobytes().hex()
        return [digits[8 * a:8 * b] for a, b in zip(self.starts[:-1].tolist(), self.starts[1:].tolist(), strict=True)]

    def part(self, start: int, end: int) -> Fingerprints:
        """The fingerprints of some neighbouring texts."""
        own = slice(self.starts[start], self.starts[end])
        return Fingerprints(self.owners[own] - start, self.spots[own], end - start)


def fingerprints(column: pa.Array) -> Fingerprints:
    """The spot signatures of each text in a string column."""
    texts = _words(column)
    words = texts.words()
    common = np.isin(words, _common())
    content = np.flatnonzero(~common)
    anchors = np.flatnonzero(common)
    first = np.searchsorted(content, anchors)
    whole = first + CHAIN <= len(content)
    anchors, first = anchors[whole], first[whole]
    whole = texts.word_text[anchors] == texts.word_text[content[first + CHAIN - 1]] if len(anchors) else whole[:0]
    anchors, first = anchors[whole], first[whole]
    spots = words[anchors]
    for k in range(CHAIN):
        spots = mixed(spots * np.uint64(31) + words[content[first + k]])
    owners, spots = texts.word_text[anchors], spots >> np.uint64(32)
    spotless = np.bincount(owners, minlength=texts.count) == 0
    alone = np.flatnonzero(spotless[texts.word_text])
    wordless = np.flatnonzero((np.diff(texts.first_word) == 0) & (np.diff(texts.bounds) > 0))
    rest = np.array([zlib.crc32(column[i].as_py().encode()) for i in wordless.tolist()], np.uint64)
    return Fingerprints(np.concatenate([owners, texts.word_text[alone], wordless]),
                        np.concatenate([spots, words[alone] >> np.uint64(32), rest]), texts.count)


def likeness(left: Fingerprints, right: Fingerprints, least: float = LEAST) -> np.ndarray:
    """Jaccard likeness of each left fingerprint to the right one at the same place; 0 where it is below ``least``.

    Two empty fingerprints are alike.
    """
    a, b = left.sizes, right.sizes
    ratio = math.log(1 / least)
    parts = [np.floor(np.log(np.maximum(sizes, 1)) / ratio) for sizes in (a, b)]
    compared = (np.abs(parts[0] - parts[1]) <= 1) & (np.minimum(a, b) >= least * np.maximum(a, b))
    keys = [(f.owners.astype(np.uint64) << np.uint64(32) | f.spots)[compared[f.owners]] for f in (left, right)]
    both = np.bincount(np.intersect1d(*keys, assume_unique=True) >> np.uint64(32), minlength=len(a))
    alike = np.where(a + b > 0, both / np.maximum(a + b - both, 1), 1.0)
    return np.where(compared & (alike >= least), alike, 0.0)


def _with_followers(docs: DataFrame) -> DataFrame:
    """Documents in descending order of id, dealt out so that each task also has the document after its last one.

    Every part begins with a document known beforehand, and that one goes to the part
    before as well, marked as ``follower``.  So the texts are shuffled once.
    """
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), order.alias("at"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = F.percentile_approx("at", [i / parts for i in range(1, parts + 1)], 100 * parts)
    heads = sorted(set(rows.agg(shares.alias("cuts")).first()["cuts"] or []) , reverse=True)
    heads = heads or [0]
    cuts = F.array(*[F.lit(h) for h in heads])
    part = (F.size(F.filter(cuts, lambda h: h >= F.col("at"))) - 1).cast("int")
    before = F.pmod(part - 1, F.lit(len(heads))).cast("int")
    own = F.struct(part.alias("part"), F.lit(False).alias("follower"))
    copies = F.when(F.array_contains(cuts, F.col("at")), F.array(own, F.struct(before.alias("part"), F.lit(True).alias("follower"))))
    placed = rows.select("doc_id", "text", "at", F.inline(F.coalesce(copies, F.array(own))))
    return placed.repartitionById(len(heads), "part").sortWithinPartitions(
        "part", "follower", F.desc("at"), F.xxhash64("text")).select("doc_id", "text", "part", "follower")


def edit_trial(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint beside that of an edited copy and of another document.

    The edited copy has its last third replaced by the beginning of the next document, in
    descending order of ``doc_id`` (the first one follows the last).  A useful fingerprint
    stays close to the edited copy and far from the other document.  Returns ``doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``.

    Rows with equal ids follow each other in a fixed order, rows without an id come last.
    A single document follows itself.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, part, ended = None, None, False
        for batch in batches:
            for rows in slices(batch):
                parts = np.asarray(rows["part"])
                cuts = (np.flatnonzero(np.diff(parts)) + 1).tolist()
                for a, b in zip([0, *cuts], [*cuts, len(parts)], strict=True):
                    piece = rows.slice(a, b - a)
                    if parts[a] != part:
                        held, part, ended = None, parts[a], False
                    if ended:
                        continue
                    followers = np.flatnonzero(np.asarray(piece["follower"].to_numpy(zero_copy_only=False)))
                    if len(followers):
                        # Of documents that share the follower's id only the first one follows.
                        piece, ended = piece.slice(0, int(followers[0]) + 1), True
                    if held is not None:
                        piece = pa.Table.from_batches([held, piece]).combine_chunks().to_batches()[0]
                    held = piece.slice(piece.num_rows - 1)
                    if piece.num_rows > 1:
                        yield _compared(piece)

    return _with_followers(docs).mapInArrow(
        run, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")


def _compared(rows: pa.RecordBatch) -> pa.RecordBatch:
    """All rows but the last, each compared with its edited copy and with the row after it."""
    n = rows.num_rows - 1
    texts = [t or "" for t in rows["text"].to_pylist()]
    edited = [t[:len(t) - len(t) // 3] + after[:len(t) // 3] for t, after in zip(texts, texts[1:], strict=False)]
    found, changed = fingerprints(pa.array(texts, pa.large_string())), fingerprints(pa.array(edited, pa.large_string()))
    own = found.part(0, n)
    return pa.RecordBatch.from_arrays([
        rows["doc_id"].slice(0, n), pa.array([len(t) for t in texts[:n]], pa.int64()),
        pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
        pa.array(own.written()), pa.array(changed.written()),
        pa.array(likeness(own, changed)), pa.array(likeness(own, found.part(1, n + 1))),
    ], ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])
