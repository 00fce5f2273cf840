"""Passages that repeat word for word, removed from all but their first place.

A window of ``WINDOW`` words is a repeat if the same words start at an earlier
place: in a document with a smaller ``doc_id``, or earlier in the same one. Words
that a repeat covers are removed.

1. Every document is cut into non-overlapping reference blocks of half a window,
   and every rolling run of as many words looks for its equals among them.  A
   repeated window holds a whole reference block at each of its places, so no
   repeat is missed.  Only blocks carry their place; a rolling run is just a hash.
2. Only the windows around blocks with an equal are extended to full length and
   compared by 96-bit hashes; the first place of each stays, the others are
   repeats.  Overlapping repeats join to the longest one by themselves.

Both lookups travel as packed arrays: a task first settles what repeats among its
own texts and sends one entry per distinct window, so a passage that a third of
all documents share costs an entry per task, not per document.  Entries are
dealt out by hash, in as many buckets as the corpus needs for each to stay small;
what is found is dealt out by document and becomes one row for each.

A null text has no words.  Rows with a null ``doc_id`` come before all others, in
an order that depends on their texts.  Rows that share a ``doc_id`` count as
equally early and are cleaned alike.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.llm.wordhash import Texts, between, inside, mixed, slices, windows

WINDOW = 20
BLOCK = WINDOW // 2
BYTES_PER_BUCKET = 16_000_000
#: Texts that a task settles among themselves before it sends anything.
TOGETHER = 8_000_000

#: Packed entries, and how many columns each kind has.
ENTRIES = "bucket int, kind string, n int, packed binary"
_ENTRIES = pa.schema([("bucket", pa.int32()), ("kind", pa.string()), ("n", pa.int32()), ("packed", pa.binary())])
COLUMNS = {"run": 1, "block": 3, "window": 4, "found": 2}


def _pack(ascending: np.ndarray, *others: np.ndarray) -> bytes:
    """Arrays of equal length by byte plane, compressed; the first as differences to the value before."""
    columns = [np.diff(ascending, prepend=np.uint64(0)), *others]
    planes = [c.view(np.uint8).reshape(len(c), 8).T.tobytes() for c in columns]
    return zstandard.ZstdCompressor(level=1).compress(b"".join(planes))


def _unpack(packed: bytes, n: int, columns: int) -> list[np.ndarray]:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(columns, 8, n)
    first, *others = [np.ascontiguousarray(p.T).view(np.uint64).reshape(-1) for p in planes]
    return [np.cumsum(first, dtype=np.uint64), *others]


def _unpacked(table: pa.Table) -> dict[str, list[np.ndarray]]:
    """The columns of each kind of entries, none for a kind that is not there."""
    parts = {kind: [[np.zeros(0, np.uint64)] * n] for kind, n in COLUMNS.items()}
    for row in table.to_pylist():
        parts[row["kind"]].append(_unpack(row["packed"], row["n"], COLUMNS[row["kind"]]))
    return {kind: [np.concatenate(c) for c in zip(*found, strict=True)] for kind, found in parts.items()}


def _groups(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows sorted by keys: the group of each row, and each group's first row."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.cumsum(new) - 1, np.flatnonzero(new)


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets are ranges of the hash, so entries sorted by hash are sorted by bucket."""
    return (hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)


def _dealt(kind: str, to: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket in ``to``, which ascends, with its entries."""
    heads = _groups(to)[1].tolist()
    rows = [{"bucket": int(to[a]), "kind": kind, "n": b - a, "packed": _pack(*[c[a:b].view(np.uint64) for c in columns])}
            for a, b in zip(heads, [*heads[1:], len(to)], strict=False)]
    return pa.RecordBatch.from_pylist(rows, _ENTRIES)


def _found(docs: np.ndarray, places: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Places that need no further comparison, on their way to their documents."""
    to = _bucket(mixed(docs.view(np.uint64)), buckets)
    order = np.lexsort((places, docs, to))
    order = order[_groups(docs[order], places[order])[1]]
    return _dealt("found", to[order], docs[order], places[order])


def _look_up(rows: DataFrame, send: Callable, compare: Callable, size: int, buckets: int) -> DataFrame:
    """``doc, spans``: the words in runs of ``size`` from places that ``send`` and ``compare`` find, one row per document.

    ``spans`` lists the first word of each span and the word after it, in turn.
    """

    def run(table: pa.Table) -> pa.Table:
        settled = pc.equal(table["kind"], "found")
        docs, places = compare(_unpacked(table.filter(pc.invert(settled))))
        return pa.concat_tables([table.filter(settled).cast(_ENTRIES), pa.Table.from_batches([_found(docs, places, buckets)])])

    def merge(table: pa.Table) -> pa.Table:
        docs, places = [c.view(np.int64) for c in _unpacked(table)["found"]]
        order = np.lexsort((places, docs))
        docs, places = docs[order], places[order]
        new = np.ones(len(docs), bool)
        new[1:] = (docs[1:] != docs[:-1]) | (places[1:] > places[:-1] + size)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(docs)) - 1
        spans = np.stack([places[first], places[last] + size], axis=1).reshape(-1)
        heads = _groups(docs[first])[1]
        lists = pa.ListArray.from_arrays(pa.array(np.append(heads, len(first)) * 2, pa.int32()), pa.array(spans, pa.int32()))
        return pa.table({"doc": docs[first][heads], "spans": lists})

    found = rows.mapInArrow(send, ENTRIES).groupBy("bucket").applyInArrow(run, ENTRIES)
    return found.groupBy("bucket").applyInArrow(merge, "doc bigint, spans array<int>")


def _equal_blocks(docs: DataFrame, buckets: int) -> DataFrame:
    """Reference blocks whose words also stand elsewhere, at any place."""
    # So many bits that about one block in a hundred has an equal by chance, at any size; all are compared in full later.
    spare = np.uint64(36 - buckets.bit_length())

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, most=TOGETHER):
                texts = Texts(rows["text"])
                at = np.flatnonzero(inside(texts, BLOCK))
                if not len(at):
                    continue
                hashes = windows(texts.words(), BLOCK)[at] >> spare
                owner = texts.word_text[at]
                place = at - texts.first_word[owner]
                # Blocks come first in each group of equals.
                order = np.lexsort((place % BLOCK != 0, hashes))
                hashes, place, doc = hashes[order], place[order], np.asarray(rows["doc"], np.int64)[owner[order]]
                group, first = _groups(hashes)
                block = place % BLOCK == 0
                several = block & (np.bincount(group)[group] > 1)
                yield _found(doc[several], place[several], buckets)
                to = _bucket(hashes << spare, buckets)
                blocks, runs = first[block[first]], first[~block[first]]
                yield _dealt("block", to[blocks], hashes[blocks], doc[blocks], place[blocks])
                yield _dealt("run", to[runs], hashes[runs])

    def compare(sent: dict[str, list[np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        hashes, docs, places = sent["block"]
        _, group, count = np.unique(np.concatenate([hashes, *sent["run"]]), return_inverse=True, return_counts=True)
        hit = count[group[:len(hashes)]] > 1
        return docs[hit].view(np.int64), places[hit].view(np.int64)

    return _look_up(docs, send, compare, BLOCK, buckets)


def _later_windows(docs: DataFrame, buckets: int) -> DataFrame:
    """Windows whose words start earlier too; ``docs`` has the ``spans`` of blocks with an equal in each text."""

    def later(docs: np.ndarray, places: np.ndarray, *hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For windows sorted by hash and place: which start later than an equal one, and the first of each."""
        group, first = _groups(*hashes)
        return (docs != docs[first][group]) | (places != places[first][group]), first

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, most=TOGETHER):
                texts = Texts(rows["text"])
                spans = np.asarray(rows["spans"].flatten(), np.int64)
                owner = np.repeat(np.arange(rows.num_rows), np.asarray(pc.list_value_length(rows["spans"]), np.int64) // 2)
                # A window that holds a block starts up to WINDOW - BLOCK words before it.
                starts = spans[0::2] + texts.first_word[owner] - (WINDOW - BLOCK)
                ends = spans[1::2] + texts.first_word[owner] - BLOCK + 1
                within = inside(texts, WINDOW)
                at = np.flatnonzero(between(starts, ends, len(within)) & within)
                if not len(at):
                    continue
                words = texts.words()
                high, low = windows(words, WINDOW)[at], windows(words, WINDOW, 0xA0761D6478BD642F)[at] >> np.uint64(32)
                owner = texts.word_text[at]
                place, doc = at - texts.first_word[owner], np.asarray(rows["doc"], np.int64)[owner]
                order = np.lexsort((place, doc, low, high))
                high, low, place, doc = high[order], low[order], place[order], doc[order]
                repeat, first = later(doc, place, high, low)
                yield _found(doc[repeat], place[repeat], buckets)
                yield _dealt("window", _bucket(high[first], buckets), high[first], low[first], doc[first], place[first])

    def compare(sent: dict[str, list[np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        high, low, docs, places = sent["window"]
        docs, places = docs.view(np.int64), places.view(np.int64)
        order = np.lexsort((places, docs, low, high))
        docs, places = docs[order], places[order]
        repeat, _ = later(docs, places, high[order], low[order])
        return docs[repeat], places[repeat]

    return _look_up(docs, send, compare, WINDOW, buckets)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, text`` for every row of ``docs``: the kept words, joined by single spaces."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # Rows without an id get one far below all others.
    stand_in = F.xxhash64(text).bitwiseAND(F.lit(2**61 - 1)) - F.lit(2**63 - 1)
    number = F.col("doc_id").cast("long")
    rows = docs.select(number.alias("doc_id"), F.coalesce(number, stand_in).alias("doc"), text.alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = total // BYTES_PER_BUCKET + 1
    blocks = _equal_blocks(rows.select("doc", "text"), buckets)
    # Both joins take the same columns, so Spark deals the texts out once.
    later = _later_windows(rows.join(blocks, "doc"), buckets)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {"n_words": [], "n_removed": [], "text": []}
            for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True):
                words, kept, at = text.encode().split(), [], 0
                for start, end in zip((spans or [])[0::2], (spans or [])[1::2], strict=True):
                    kept += words[at:start]
                    at = end
                kept += words[at:]
                out["n_words"].append(len(words))
                out["n_removed"].append(len(words) - len(kept))
                out["text"].append(b" ".join(kept).decode())
            columns = [batch["doc_id"], pa.array(out["n_words"], pa.int64()), pa.array(out["n_removed"], pa.int64()),
                       pa.array(out["text"], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *out])

    placed = rows.join(later, "doc", "left").select("doc_id", "text", "spans")
    return placed.mapInArrow(clean, "doc_id bigint, n_words bigint, n_removed bigint, text string")
