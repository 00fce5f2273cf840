"""Compression of vectors to short codes by product quantisation, in whole numbers.

Each vector is cut into equal parts, and every part is replaced by the number of
the nearest entry in that part's codebook.  Codebooks are fitted on all vectors:
a round assigns every part and moves each entry to the mean of its parts.

The vectors are packed once into flat blocks.  Within a chunk of rows the points
of one part are sorted along a Hilbert curve, so a block of neighbours fills a
small box; the block keeps its box and the sum of its points.  A round first
compares boxes with entries: an entry that is farther from the whole box than
another entry is from the box's farthest corner can't win any of its points.
Only the few entries left are compared with the points, and a block with one
entry left adds its sum without a look at its points.

What travels to the driver is one sum per entry and task, whatever the number of vectors.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.llm.vectors import matrix
from rookery.workspace import shared_root

ROWS_PER_CHUNK = 32_768
POINTS_PER_BLOCK = 64

_CHUNKS = "ids array<bigint>, labels array<bigint>, points binary, places binary, boxes binary, sums binary"


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """The place of each point of a ``(dims, n)`` array on a Hilbert curve through the points' box."""
    dims = min(len(points), 31)
    bits = max(1, min(10, 62 // dims))
    low = points.min(axis=1, keepdims=True)
    span = np.maximum(points.max(axis=1, keepdims=True) - low, 1)
    x = ((points - low) * ((1 << bits) - 1) // span)[:dims]
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for i in range(dims):
            turned = (x[i] & bit) != 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(turned, below, swap)
            x[i] ^= swap
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(dims):
            key = key << 1 | (x[i] >> level) & 1
    return key


def _packed(ids: pa.Array, labels: pa.Array, vectors: np.ndarray, parts: int) -> dict:
    """One chunk: per part the points in curve order, their rows, and each block's box and sum."""
    n, width = len(vectors), vectors.shape[1] // parts
    points = vectors.reshape(n, parts, width).transpose(1, 0, 2)
    places = np.stack([np.argsort(hilbert_keys(p.T.copy()), kind="stable") for p in points])
    points = np.take_along_axis(points, places[:, :, None], axis=1)
    heads = np.arange(0, n, POINTS_PER_BLOCK)
    boxes = np.stack([np.minimum.reduceat(points, heads, axis=1), np.maximum.reduceat(points, heads, axis=1)])
    return {
        "ids": ids, "labels": labels, "points": points.astype("<i4").tobytes(), "places": places.astype("<u2").tobytes(),
        "boxes": boxes.astype("<i4").tobytes(), "sums": np.add.reduceat(points, heads, axis=1).astype("<i8").tobytes(),
    }


class _Chunk:
    """A packed chunk read back."""

    def __init__(self, row: dict, parts: int, width: int):
        self.ids, self.labels = row["ids"], row["labels"]
        n = len(self.ids)
        blocks = -(-n // POINTS_PER_BLOCK)
        self.points = np.frombuffer(row["points"], "<i4").reshape(parts, n, width)
        self.places = np.frombuffer(row["places"], "<u2").reshape(parts, n)
        self.boxes = np.frombuffer(row["boxes"], "<i4").reshape(2, parts, blocks, width).astype(np.int64)
        self.sums = np.frombuffer(row["sums"], "<i8").reshape(parts, blocks, width)
        self.sizes = np.diff(np.append(np.arange(0, n, POINTS_PER_BLOCK), n))

    def shortlists(self, part: int, book: np.ndarray) -> np.ndarray:
        """For each block and entry: whether the entry may be the nearest of one of the block's points."""
        low, high = self.boxes[0, part][:, None], self.boxes[1, part][:, None]
        outside = np.maximum(np.maximum(low - book, book - high), 0)
        corner = np.maximum(np.abs(book - low), np.abs(high - book))
        return (outside**2).sum(axis=2) <= (corner**2).sum(axis=2).min(axis=1, keepdims=True)

    def nearest(self, part: int, book: np.ndarray, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry and squared distance of the part's points, in curve order, from the entries on their block's list.

        Of equally near entries the first wins.  Points of blocks without a list get distance -1.
        """
        points = self.points[part]
        best = np.full(len(points), np.iinfo(np.int64).max)
        entry = np.zeros(len(points), np.int64)
        for k in np.flatnonzero(lists.any(axis=0)).tolist():
            at = np.flatnonzero(np.repeat(lists[:, k], self.sizes))
            away = points[at] - book[k]
            distance = np.einsum("ij,ij->i", away, away)
            closer = distance < best[at]
            best[at[closer]], entry[at[closer]] = distance[closer], k
        return entry, np.where(best == np.iinfo(np.int64).max, -1, best)


def _chunks(batches: Iterator[pa.RecordBatch], parts: int, width: int) -> Iterator[_Chunk]:
    for batch in batches:
        for at in range(batch.num_rows):
            yield _Chunk(batch.slice(at, 1).to_pylist()[0], parts, width)


def _entry_sums(chunks: DataFrame, books: np.ndarray) -> np.ndarray:
    """For each part and entry: the sum of the points nearest to it, and last their number."""
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, width + 1), np.int64)
        for chunk in _chunks(batches, parts, width):
            for part, book in enumerate(books):
                lists = chunk.shortlists(part, book)
                sole = lists.sum(axis=1) == 1
                winner = lists[sole].argmax(axis=1)
                np.add.at(total[part, :, :width], winner, chunk.sums[part][sole])
                np.add.at(total[part, :, width], winner, chunk.sizes[sole])
                entry, distance = chunk.nearest(part, book, lists & ~sole[:, None])
                seen = distance >= 0
                order = np.argsort(entry[seen], kind="stable")
                used, first, count = np.unique(entry[seen][order], return_index=True, return_counts=True)
                if len(used):
                    total[part, used, :width] += np.add.reduceat(
                        chunk.points[part][seen][order].astype(np.int64), first, axis=0)
                    total[part, used, width] += count
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.reshape(-1)[place])], ["place", "total"])

    sums = np.zeros(books.size + parts * entries, np.int64)
    found = chunks.mapInArrow(run, "place bigint, total bigint").groupBy("place").agg(F.sum("total").alias("total"))
    for row in found.collect():  # One row per entry component at most.
        sums[row["place"]] = row["total"]
    return sums.reshape(parts, entries, width + 1)


def compress(rows: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Codes for ``rows`` (id bigint, label bigint, vector array<int>), and the codebooks they refer to.

    Codes are ``id, label, code binary, error bigint``: the entry of each part, one byte
    each, and the squared distance to the vector that they stand for.  Codebooks are an
    array ``(parts, entries, components)``.

    The first codebooks are the parts of the vectors with the smallest ids, of equal ids
    the smallest vectors.  Entries without parts stay where they are.  With fewer vectors
    than ``entries`` there are fewer entries, with none there are no codes.  Rows with a
    null vector are left out, and so are vectors of another length than the first one;
    repeated rows are coded each for itself.
    """
    if entries > 256:
        raise ValueError("a code has one byte for each part, so a codebook has 256 entries at most")
    usable = rows.where(F.col("vector").isNotNull()).select("id", "label", "vector")
    first = [row["vector"] for row in usable.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()]
    dims = len(first[0]) if first else parts
    if dims % parts:
        raise ValueError(f"vectors of {dims} components can't be cut into {parts} equal parts")
    width = dims // parts
    start = np.array([v for v in first if len(v) == dims], np.int64).reshape(-1, parts, width)
    books = start.transpose(1, 0, 2).copy()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def packed() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            ids, labels, vectors = (table[c].combine_chunks() for c in ("id", "label", "vector"))
            row = _packed(ids.to_pylist(), labels.to_pylist(), matrix(vectors, dims), parts)
            return pa.RecordBatch.from_pylist([row], schema)

        schema = pa.schema([("ids", pa.list_(pa.int64())), ("labels", pa.list_(pa.int64())), ("points", pa.binary()),
                            ("places", pa.binary()), ("boxes", pa.binary()), ("sums", pa.binary())])
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_PER_CHUNK // 2):
                piece = batch.slice(at, ROWS_PER_CHUNK // 2)
                if n + piece.num_rows > ROWS_PER_CHUNK:
                    yield packed()
                    held, n = [], 0
                held.append(piece)
                n += piece.num_rows
        if n:
            yield packed()

    path = f"{shared_root(rows.sparkSession)}/rookery/vector_blocks/{uuid.uuid4().hex}"
    usable.where(F.size("vector") == dims).mapInArrow(pack, _CHUNKS).write.parquet(path)
    chunks = rows.sparkSession.read.schema(_CHUNKS).parquet(path)
    for _ in range(rounds if len(first) else 0):
        sums = _entry_sums(chunks, books)
        count = sums[:, :, width:]
        books = np.where(count > 0, sums[:, :, :width] // np.maximum(count, 1), books)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches, parts, width):
            codes = np.zeros((len(chunk.ids), parts), np.uint8)
            error = np.zeros(len(chunk.ids), np.int64)
            for part, book in enumerate(books):
                entry, distance = chunk.nearest(part, book, chunk.shortlists(part, book))
                codes[chunk.places[part], part] = entry
                error[chunk.places[part]] += distance
            columns = [pa.array(chunk.ids, pa.int64()), pa.array(chunk.labels, pa.int64()),
                       pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "label", "code", "error"])

    return chunks.mapInArrow(code, "id bigint, label bigint, code binary, error bigint"), books
