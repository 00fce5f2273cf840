"""Small gradient-boosted tree models that run as SQL expressions."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class BoostedTrees:
    """A fitted classifier with a threshold; ``chance`` scores any row or array element."""

    def __init__(self, rows: DataFrame, features: list[str], precision: float, seed: int = 7, rounds: int = 12, depth: int = 4):
        """Fit on ``rows`` (features and ``label`` 0 or 1) and calibrate on a held-out fifth.

        The threshold is the lowest chance from which on at least ``precision``
        of the held-out rows are positive.
        """
        rows = VectorAssembler(inputCols=features, outputCol="features").transform(rows)
        rows = rows.select("features", "label", *features).coalesce(1).cache()
        fitted, held = rows.randomSplit([0.8, 0.2], seed)
        model = GBTClassifier(maxIter=rounds, maxDepth=depth, seed=seed, maxBins=32, cacheNodeIds=False).fit(fitted)
        self.features = features
        self.trees = [(weight, _nodes(tree._call_java("rootNode"))) for weight, tree in zip(model.treeWeights, model.trees, strict=True)]
        bins = held.select(F.floor(self.chance({f: F.col(f) for f in features}) * 100).alias("bin"), "label").groupBy("bin").agg(
            F.count(F.lit(1)).alias("n"), F.sum("label").alias("right")).orderBy(F.desc("bin")).collect()
        rows.unpersist()
        n = right = 0
        #: Share of the held-out positives found at the threshold, and the share of finds that are right.
        self.threshold, self.recall, self.precision = 1.0, 0.0, 1.0
        positives = sum(b["right"] for b in bins)
        for b in bins:  # at most 101
            n, right = n + b["n"], right + b["right"]
            if right >= precision * n:
                self.threshold, self.recall, self.precision = b["bin"] / 100, right / max(positives, 1), right / n

    def chance(self, values: dict[str, Column]) -> Column:
        """Chance that a row with these feature values is positive."""
        columns = [values[f] for f in self.features]
        margin = sum((_expression(tree, columns) * weight for weight, tree in self.trees), F.lit(0.0))
        return 1 / (1 + F.exp(-2 * margin))


def _nodes(node):
    """A tree as nested ``(feature, threshold, left, right)`` with numbers as leaves."""
    if node.subtreeDepth() == 0:
        return float(node.prediction())
    split = node.split()
    return split.featureIndex(), float(split.threshold()), _nodes(node.leftChild()), _nodes(node.rightChild())


def _expression(node, columns: list[Column]) -> Column:
    if isinstance(node, float):
        return F.lit(node)
    feature, threshold, left, right = node
    return F.when(columns[feature] <= threshold, _expression(left, columns)).otherwise(_expression(right, columns))
