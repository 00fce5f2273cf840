"""Spot signatures against their definition, and what edits do to them."""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
import pytest

from rookery.llm import spot_signatures as spots

PROSE = ("the old miller walked to the river and looked at a boat with red sails that was tied by its rope on "
         "the far bank of it while rain fell for an hour in the valley ")


def _plain(text: str) -> set[tuple]:
    """The spots of a text as words."""
    words = re.sub(r"[\x00-\x7f]", lambda m: m[0].lower() if m[0].isalnum() else " ", text).split()
    common, out = set(spots.COMMON.split()), set()
    for i, word in enumerate(words):
        rest = [w for w in words[i:] if w not in common][:spots.CHAIN]
        if word in common and len(rest) == spots.CHAIN:
            out.add((word, *rest))
    return out or set(words) or ({text} if text else set())


def test_likeness_equals_that_of_plain_sets():
    texts = [PROSE, PROSE.upper(), PROSE[:90], PROSE[60:] + "und der Hund lief über die Wiese", "boat river", "", None,
             "!!", "river", "the the the"]
    for left in texts:
        for right in texts:
            a, b = _plain(left or ""), _plain(right or "")
            want = len(a & b) / len(a | b) if a | b else 1.0
            got = spots.likeness(*[spots.fingerprints(pa.array([t], pa.string())) for t in (left, right)])[0]
            assert got == pytest.approx(want if want >= spots.LEAST else 0), (left, right)


def test_fingerprints_of_a_batch_are_those_of_single_texts():
    texts = ["", PROSE, "boat", None, PROSE[40:], "the", "of river"]
    alone = [spots.fingerprints(pa.array([t], pa.string())).written()[0] for t in texts]
    assert spots.fingerprints(pa.array(texts)).written() == alone
    assert spots.fingerprints(pa.array(["x", *texts]).slice(1)).written() == alone
    assert alone[0] == alone[3] == "" and len(set(alone)) == len(texts) - 1


@pytest.mark.parametrize("n", [0, 1, 2, 300])
def test_edit_trial_follows_descending_ids(spark, n):
    texts = [None if i % 11 == 3 else (f"Item {i} " + PROSE) * (i % 5) for i in range(n)]
    docs = spark.createDataFrame([(i * 3, t, "clashing name") for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, part string").repartition(5)
    got = {r["doc_id"]: r for r in spots.edit_trial(docs).collect()}
    assert len(got) == n
    for i, text in enumerate(texts):
        text, after = text or "", texts[i - 1] or ""
        third = len(text) // 3
        edited = text[:len(text) - third] + after[:third]
        row = got[i * 3]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        own, changed = spots.fingerprints(pa.array([text])), spots.fingerprints(pa.array([edited]))
        assert (row["fingerprint"], row["edited_fingerprint"]) == (own.written()[0], changed.written()[0])
        assert row["near_edited"] == spots.likeness(own, changed)[0]
        assert row["near_next"] == spots.likeness(own, spots.fingerprints(pa.array([after])))[0]


def test_rows_with_equal_or_null_ids_all_return(spark):
    rows = [(7, "a boat on the river"), (7, "a boat on the river"), (7, "other"), (None, "of no number"), (2, PROSE)]
    got = spots.edit_trial(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted(str(r["doc_id"]) for r in got.collect()) == ["2", "7", "7", "7", "None"]
