"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Scores are inner products of whole-number vectors.  Several candidates share one
product: their components, shifted so that none is negative, stand in separate
fields of one wide integer, fields so wide that no sum of products runs into the
next.  Multiplying an anchor's components with such integers gives the exact
scores of all candidates in them at once.  Integers of up to 53 bits are held as
doubles, which are exact there and let the products run as a matrix product;
vectors that need wider ones get Python's unbounded integers.

The anchors are compared with every row, in blocks.  Rows are dealt out over a
fixed number of cells, and anchors go to every cell in groups of bounded size.  A
task holds one group of anchors and lets its cell's rows pass by, keeping only the
best few for each anchor, so neither a common label nor a large table fills it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rookery.llm.vectors import matrix

CELLS = 32
ANCHORS_PER_TASK = 100_000
_ANCHORS_AT_ONCE = 256
_FAR = np.iinfo(np.int64).max

_FOUND = "anchor_id bigint, positive_id bigint, positive_score bigint, id bigint, score bigint"


class Packing:
    """How candidates share integers, for vectors of ``dims`` components from ``-bias`` to ``bias``."""

    def __init__(self, dims: int, bias: int):
        self.dims, self.bias = dims, bias
        self.width = max(1, (dims * (2 * bias) ** 2).bit_length())
        self.exact = self.width <= 53
        self.fields = 53 // self.width if self.exact else 8

    def wide(self, vectors: np.ndarray) -> np.ndarray:
        """Integers with the shifted components of ``fields`` vectors each; one column per integer vector."""
        columns = -(-len(vectors) // self.fields)
        shifted = np.zeros((columns * self.fields, self.dims), np.int64 if self.exact else object)
        shifted[:len(vectors)] = vectors + self.bias
        total = sum(shifted[f * columns:(f + 1) * columns] << (f * self.width) for f in range(self.fields))
        return total.T.astype(np.float64 if self.exact else object)

    def scores(self, anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """The inner product of every anchor with every candidate."""
        shifted = (anchors + self.bias).astype(np.float64 if self.exact else object)
        products = shifted @ self.wide(candidates)
        if self.exact:
            products = products.astype(np.int64)
        mask = (1 << self.width) - 1
        fields = [products >> (f * self.width) & mask for f in range(self.fields)]
        raw = np.concatenate(fields, axis=1)[:, :len(candidates)]
        # The shift adds bias times both vectors' sums; the shift of the shift is counted twice.
        extra = self.bias * anchors.sum(axis=1)[:, None] + self.bias * candidates.sum(axis=1)
        return (raw - (extra + self.dims * self.bias**2)).astype(np.int64)


def first_of_each(group: np.ndarray, score: np.ndarray, name: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` best entries of each group, high scores and then small names first; equal entries count once."""
    order = np.lexsort((name, -score, group))
    g, s, n = group[order], score[order], name[order]
    new = np.ones(len(g), bool)
    new[1:] = (g[1:] != g[:-1]) | (s[1:] != s[:-1]) | (n[1:] != n[:-1])
    order, g = order[new], g[new]
    heads = np.ones(len(g), bool)
    heads[1:] = g[1:] != g[:-1]
    rank = np.arange(len(g)) - np.flatnonzero(heads)[np.cumsum(heads) - 1] if len(g) else g
    return order[rank < most]


class _Anchors:
    """Some anchors with the score ranges they look for, and the best rows found so far for each range."""

    def __init__(self, names, labels, vectors, low, high, most: int, same: bool):
        self.names, self.labels, self.vectors, self.high = names, labels, vectors, high
        self.most, self.same = most, same
        self.floor = np.where(low <= high, low, _FAR)
        self.group, self.score, self.name = (np.zeros(0, np.int64) for _ in range(3))

    def offer(self, names: np.ndarray, labels: np.ndarray, vectors: np.ndarray, packing: Packing) -> None:
        """Look at candidates, which are sorted by label."""
        if self.same:
            near = slice(np.searchsorted(labels, self.labels.min()), np.searchsorted(labels, self.labels.max(), "right"))
            names, labels, vectors = names[near], labels[near], vectors[near]
        if not len(names):
            return
        scores = packing.scores(self.vectors, vectors)
        row, column = np.nonzero(scores >= self.floor.min(axis=1)[:, None])
        fits = ((self.labels[row] == labels[column]) == self.same) & (self.names[row] != names[column])
        row, column = row[fits], column[fits]
        score, slots = scores[row, column], self.floor.shape[1]
        groups, picked = [self.group], [np.zeros(0, np.int64)]
        for slot in range(slots):
            inside = np.flatnonzero((score >= self.floor[row, slot]) & (score <= self.high[row, slot]))
            groups.append(row[inside] * slots + slot)
            picked.append(inside)
        at = np.concatenate(picked)
        group = np.concatenate(groups)
        score, name = np.concatenate([self.score, score[at]]), np.concatenate([self.name, names[column[at]]])
        best = first_of_each(group, score, name, self.most)
        self.group, self.score, self.name = group[best], score[best], name[best]
        # A range with enough rows only needs better ones from now on.
        last = np.flatnonzero(np.bincount(self.group, minlength=self.floor.size) == self.most)
        end = np.searchsorted(self.group, last, "right") - 1
        self.floor.reshape(-1)[last] = self.score[end]


def _best_rows(rows: DataFrame, anchors: DataFrame, packing: Packing, groups: int, most: int, same: bool,
               low: int = 0, high: int = 0) -> DataFrame:
    """The ``most`` best rows for each anchor and positive, as ``_FOUND``.

    ``anchors`` are rows with ``positives array<struct<id, score>>``; a row must score
    ``low`` to ``high`` hundredths of the positive's score.  With ``same`` there are no
    positives yet: the best rows of the anchor's own label are sought.
    """
    def cell(number: Column, of: int) -> Column:
        return F.pmod(F.xxhash64(number, F.lit(of)), F.lit(of)).cast("int")

    every_cell = F.explode(F.sequence(F.lit(0), F.lit(CELLS - 1)))
    every_group = F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    columns = ["id", "label", "vector", "positives"]
    sought = anchors.select(*columns, cell(F.col("id"), groups).alias("g"), every_cell.alias("c"), F.lit(0).alias("candidate"))
    passing = rows.withColumn("positives", F.lit(None).cast("array<struct<id:bigint,score:bigint>>")).select(
        *columns, every_group.alias("g"), cell(F.col("id"), CELLS).alias("c"), F.lit(1).alias("candidate"))
    dealt = sought.union(passing).select(*columns, "candidate", (F.col("g") * CELLS + F.col("c")).alias("cell"))

    def gathered(held: list[pa.RecordBatch]) -> list[_Anchors]:
        table = pa.Table.from_batches(held).combine_chunks().sort_by("label")
        names, labels = np.asarray(table["id"]), np.asarray(table["label"])
        vectors = matrix(table["vector"].combine_chunks(), packing.dims)
        if same:
            bottom, top = np.full((len(names), 1), -_FAR), np.full((len(names), 1), _FAR)
        else:
            lists = [[p["score"] for p in each] for each in table["positives"].to_pylist()]
            slots = max(map(len, lists))
            # Impossible ranges fill up the lists of anchors with fewer positives.
            bottom, top = np.full((len(names), slots), 1), np.full((len(names), slots), 0)
            for i, scores in enumerate(lists):
                score = np.array(scores, np.int64)
                bottom[i, :len(score)], top[i, :len(score)] = -(-low * score // 100), high * score // 100
        cuts = range(0, len(names), _ANCHORS_AT_ONCE)
        return [_Anchors(*[x[a:a + _ANCHORS_AT_ONCE] for x in (names, labels, vectors, bottom, top)], most, same) for a in cuts]

    def found(blocks: list[_Anchors], positives: dict) -> Iterator[pa.RecordBatch]:
        for block in blocks:
            anchor, slot = np.divmod(block.group, block.floor.shape[1])
            anchor = block.names[anchor]
            pairs = [(None, None) if same else positives[a][s] for a, s in zip(anchor.tolist(), slot.tolist(), strict=True)]
            columns = [pa.array(anchor), pa.array([p[0] for p in pairs], pa.int64()),
                       pa.array([p[1] for p in pairs], pa.int64()), pa.array(block.name), pa.array(block.score)]
            yield pa.RecordBatch.from_arrays(columns, ["anchor_id", "positive_id", "positive_score", "id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, held, blocks, positives = None, [], None, {}
        for batch in batches:
            cells, kinds = np.asarray(batch["cell"]), np.asarray(batch["candidate"])
            cuts = np.flatnonzero((np.diff(cells) != 0) | (np.diff(kinds) != 0)) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(cells)], strict=True):
                if a == b:
                    continue
                piece = batch.slice(a, b - a)
                if cells[a] != cell:
                    yield from found(blocks or [], positives)
                    cell, held, blocks, positives = cells[a], [], None, {}
                if not kinds[a]:
                    held.append(piece)
                    if not same:
                        positives.update({i: [(p["id"], p["score"]) for p in ps] for i, ps in zip(
                            piece["id"].to_pylist(), piece["positives"].to_pylist(), strict=True)})
                    continue
                if blocks is None:
                    blocks = gathered(held) if held else []
                piece = piece.take(pa.array(np.argsort(np.asarray(piece["label"]), kind="stable")))
                names, labels, vectors = np.asarray(piece["id"]), np.asarray(piece["label"]), matrix(piece["vector"], packing.dims)
                for block in blocks:
                    block.offer(names, labels, vectors, packing)
        yield from found(blocks or [], positives)

    placed = dealt.repartitionById(CELLS * groups, "cell").sortWithinPartitions("cell", "candidate")
    best = placed.mapInArrow(run, _FOUND).distinct()
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels in a range below the positive.

    ``rows`` has ``id bigint, label bigint, vector array<int>``; ``anchor`` tells which
    rows are anchors.  An anchor's positives are the highest scoring other rows of its
    label.  Negatives score from ``low`` to ``high`` hundredths of the positive's score.
    Of equal scores the smaller id comes first.  Returns ``anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score``.

    Rows with a null id, label or vector take no part; nor do vectors of another length
    than most rows have.  Repeated rows count once, and rows with an anchor's id are never
    its positives or negatives.  Without rows, or without a row in range, nothing is returned.
    """
    usable = rows.select(F.col("id").cast("long"), F.col("label").cast("long"), "vector", anchor.alias("is_anchor")).dropna(
        subset=["id", "label", "vector"])
    size = F.greatest(F.abs(F.array_min("vector")), F.abs(F.array_max("vector")))
    facts = usable.agg(F.mode(F.size("vector"), True).alias("dims"), F.max(size).alias("bias"),
                       F.count_if("is_anchor").alias("anchors")).first()
    packing = Packing(facts["dims"] or 1, facts["bias"] or 1)
    groups = facts["anchors"] // ANCHORS_PER_TASK + 1
    fitting = usable.where(F.size("vector") == packing.dims)
    vectors, anchors = fitting.drop("is_anchor"), fitting.where("is_anchor").drop("is_anchor")
    none = F.lit(None).cast("array<struct<id:bigint,score:bigint>>")
    closest = _best_rows(vectors, anchors.withColumn("positives", none), packing, groups, positives, same=True)
    listed = closest.groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    with_positives = anchors.join(listed, F.col("id") == F.col("anchor_id"))
    found = _best_rows(vectors, with_positives, packing, groups, negatives, same=False, low=low, high=high)
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"),
                        "positive_score", F.col("score").alias("negative_score"))
