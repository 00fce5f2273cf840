"""Hard negatives and vector codes against their definitions, computed plainly."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rookery.llm import hard_negatives, vector_codes, vectors

SCHEMA = "id bigint, label bigint, vector array<int>"


def _rows(seed: int, n: int, dims: int = 8, spread: int = 40) -> list[tuple]:
    """Vectors around a few centres, with ties and one label that most rows share."""
    rng = np.random.default_rng(seed)
    centres = rng.integers(-spread, spread, (4, dims))
    labels = rng.choice(4, n, p=[0.7, 0.1, 0.1, 0.1])
    found = centres[labels] + rng.integers(-spread // 2, spread // 2, (n, dims))
    found[n // 2:n // 2 + 5] = found[0]
    return [(i, int(label), v.tolist()) for i, (label, v) in enumerate(zip(labels, found, strict=True))]


def _expected(rows: list[tuple], every: int) -> set[tuple]:
    out = set()
    dot = lambda a, b: sum(x * y for x, y in zip(a, b, strict=True))
    for anchor, label, vector in rows:
        if anchor % every:
            continue
        ranked = sorted((-dot(vector, v), i, other) for i, other, v in rows if i != anchor)
        for minus, positive, _ in [r for r in ranked if r[2] == label][:5]:
            fits = [r for r in ranked if r[2] != label and -50 * minus <= -100 * r[0] <= -95 * minus][:3]
            out |= {(anchor, positive, k + 1, i, -minus, -score) for k, (score, i, _) in enumerate(fits)}
    return out


@pytest.mark.parametrize("spread", [40, 50_000_000])
def test_hard_negatives_equal_plain_ranking(spark, monkeypatch, spread):
    """Also with several groups of anchors, and with components too large for doubles."""
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_TASK", 15)
    rows = _rows(3, 300, spread=spread)
    # Rows that take no part, and a repeated one.
    odd = [(None, 1, [1] * 8), (1000, None, [1] * 8), (1010, 1, None), (1020, 1, [5]), rows[7]]
    df = spark.createDataFrame(rows + odd, SCHEMA).withColumn("cell", F.lit("clashing name"))
    got = hard_negatives.hard_negatives(df, F.col("id") % 10 == 0).collect()
    assert len(got) == len(set(got)) > 100
    assert {tuple(r) for r in got} == _expected(rows, 10)


def test_hard_negatives_without_rows_or_anchors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.hard_negatives(none, F.col("id") % 10 == 0).count() == 0
    some = spark.createDataFrame(_rows(4, 20), SCHEMA)
    assert hard_negatives.hard_negatives(some, F.lit(False)).count() == 0


def _plain_codes(rows: list[tuple], parts: int, entries: int, rounds: int) -> tuple[list, np.ndarray]:
    rows = sorted(rows, key=lambda r: (r[0], r[2]))
    cut = np.array([r[2] for r in rows]).reshape(len(rows), parts, -1)
    books = cut[:entries].copy()
    for last in range(rounds + 1):
        away = ((cut[:, None] - books) ** 2).sum(axis=3)
        code = away.argmin(axis=1)
        if last < rounds:
            for part in range(parts):
                for k in range(len(books)):
                    own = cut[code[:, part] == k, part]
                    if len(own):
                        books[k, part] = own.sum(axis=0) // len(own)
    errors = away.min(axis=1).sum(axis=1)
    return [(r[0], r[1], bytes(c.tolist()), int(e)) for r, c, e in zip(rows, code, errors, strict=True)], books.transpose(1, 0, 2)


@pytest.mark.parametrize("n", [10, 700])
def test_codes_equal_plain_quantisation(spark, monkeypatch, n):
    monkeypatch.setattr(vector_codes, "ROWS_PER_CHUNK", 256)
    rows = _rows(5, n)
    df = spark.createDataFrame([*rows, rows[3], (5000, 1, None), (5001, None, [1, 2])], SCHEMA)
    codes, books = vector_codes.compress(df, parts=4, entries=16, rounds=2)
    want, plain = _plain_codes([*rows, rows[3]], 4, 16, 2)
    assert np.array_equal(books, plain)
    assert sorted((r["id"], r["label"], bytes(r["code"]), r["error"]) for r in codes.collect()) == sorted(want)


def test_codes_of_no_vectors(spark):
    codes, books = vector_codes.compress(spark.createDataFrame([(1, 1, None)], SCHEMA))
    assert codes.count() == 0 and books.size == 0


def test_curve_visits_neighbours():
    """Consecutive places on the curve are neighbours on the grid."""
    grid = np.stack(np.meshgrid(*[np.arange(1024)] * 2, indexing="ij")).reshape(2, -1)
    order = np.argsort(vector_codes.hilbert_keys(grid))
    assert (np.abs(np.diff(grid[:, order], axis=1)).sum(axis=0) == 1).all()


def test_whole_vectors(spark):
    given = [[0.5, -0.001], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], None, []]
    df = spark.createDataFrame([(v,) for v in given], "v array<float>")
    assert [r[0] for r in df.select(vectors.whole(F.col("v"))).collect()] == [[128, -1], None, None, None, None, []]
