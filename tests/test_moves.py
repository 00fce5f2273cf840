"""Moves, lines of play, sittings and strengths against their definitions."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rookery.operators import moves as mv
from rookery.operators import players, strengths
from rookery.workspace import written_aside


def _moves(spark, text: str) -> list[tuple]:
    rows = mv.archive_moves(spark.createDataFrame([("g", text)], "GameID string, AN string")).collect()
    assert [r["ply"] for r in rows] == list(range(1, len(rows) + 1))
    return [(r["move"], r["evaluation"], r["clock"]) for r in rows]


@pytest.mark.parametrize("text, want", [
    ("1. e4 e5 2.Nf3 2...Nc6 1-0", [("e4", None, None), ("e5", None, None), ("Nf3", None, None), ("Nc6", None, None)]),
    ("{ before } 1. e4 { [%eval 0.3] [%clk 0:10:05] } 1... e5{[%eval #3] [%clk 1:00]}d4 *",
     [("e4", 0.3, 605), ("e5", None, None), ("d4", None, None)]),
    ("1. e4 { good } 2. { [%clk 1:00:01] [%clk 0:00:09] } {[%eval -1.5]} e5 { [%eval 2] 1. d4 never closed",
     [("e4", -1.5, 3601), ("e5", 2.0, None)]),
    ("1. O-O-O+ h8=Q#!? 1/2-1/2", [("O-O-O+", None, None), ("h8=Q#!?", None, None)]),
    ("", []), ("1-0", []), ("{ only a comment }", []), ("\n 1...\te5 0-1 ", [("e5", None, None)]),
])
def test_moves_of_a_text(spark, text, want):
    assert _moves(spark, text) == want


def test_long_move_text(spark):
    """Time grows in proportion to the length: this takes seconds."""
    assert len(_moves(spark, "1. e4 { [%eval 0.1] } " * 200_000)) == 200_000


@pytest.mark.parametrize("text, want", [
    ("1. e4 e5 2.Nf3 2...Nc6 1-0", ["e4", "e5", "Nf3", "Nc6"]), ("e4+ {a+} Qh5#!?{b} *! *", ["e4", "Qh5", "*"]),
    ("1.1-0 a1-0 x+y!", ["a1-0", "x+y"]), ("!! e4 ?", ["", "e4", ""]), ("1. 2... { 1. e4", []), ("", []),
])
def test_bare_moves(spark, text, want):
    rows = spark.createDataFrame([(text,)], "AN string")
    assert rows.select(mv.bare_moves(F.col("AN"))).first()[0] == want


def test_explorer_moves_no_whole_games(spark):
    """A common line's text comes from the games chosen for it, not from a search through all."""
    games = spark.createDataFrame([(str(i), "1. e4 e5", "1-0") for i in range(3)], "GameID string, AN string, Result string")
    got = mv.opening_explorer(mv.played_lines(games), lambda rows: written_aside(spark, rows), min_games=2)
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan and plan.index("LeftSemi") > plan.index("Aggregate [game")


def test_explorer_counts_common_lines_also_far_into_the_game(spark):
    long = " ".join(f"{i}. m{i} n{i}" for i in range(1, 21))
    texts = [long + " 1-0"] * 3 + [long + "x { note } 0-1"] * 2 + ["1. m1! n1+ 2. other *", "1. m1 *", "*"]
    results = [t.rsplit(" ", 1)[-1] for t in texts]
    games = spark.createDataFrame([(str(i), t, r) for i, (t, r) in enumerate(zip(texts, results, strict=True))],
                                  "GameID string, AN string, Result string")
    got = mv.opening_explorer(mv.played_lines(games), lambda rows: written_aside(spark, rows), min_games=2).collect()
    lines = Counter()
    for text, result in zip(texts, results, strict=True):
        words = [w.rstrip("!+") for w in text.replace("{ note }", "").split() if not w[0].isdigit() and w != "*"]
        for n in range(1, len(words) + 1):
            lines[" ".join(words[:n]), n, "all"] += 1
            lines[" ".join(words[:n]), n, result] += 1
    want = {(line, n, c, lines[line, n, "1-0"], lines[line, n, "0-1"]) for (line, n, r), c in lines.items() if r == "all" and c >= 2}
    assert len(got) == len(want) == 41
    assert {(r["line"], r["ply"], r["games"], r["white_wins"], r["black_wins"]) for r in got} == want
    assert all(r["line"].split(" ")[-1] == r["move"] for r in got)


def test_sessions_of_a_busy_player_across_slices(spark):
    minutes = [0, 30, 90, 90, 151, 500, 560, 621, 2000, 2059, 2118]
    games = spark.createDataFrame(
        [("busy", f"p{i}", "1-0", f"2026.06.{1 + m // 1440:02d}", f"{m % 1440 // 60}:{m % 60:02d}:00") for i, m in enumerate(minutes)]
        + [("busy", "x", "1-0", "2026.06.xx", "10:00:00"), ("busy", "x", "1-0", "2026.06.01", "24:00:07")],
        "White string, Black string, Result string, UTCDate string, UTCTime string")
    for size in (2, 1_000_000):
        got = players.player_sessions(games, rows_per_chunk=size).where("Name = 'busy'").orderBy("first_start").collect()
        assert [r["games"] for r in got] == [4, 1, 2, 1, 3]
        assert [r["won_games"] for r in got] == [r["games"] for r in got]


def test_strengths_fulfil_their_equation(spark):
    """Also for a player who won hundreds of games, and for groups that never met."""
    games = ([("champion", f"p{i % 7}", "1-0") for i in range(700)] + [("p1", "p2", "0-1"), ("p3", "p1", "1/2-1/2")]
             + [("far", "away", "1-0"), ("far", "far", "1-0"), ("p1", "p4", "*")])
    df = spark.createDataFrame(games, "White string, Black string, Result string")
    got = {r["Name"]: r for r in strengths.player_strengths(df, lambda rows: written_aside(spark, rows)).collect()}
    points, expected = Counter(), Counter()
    for white, black, result in games:
        if white == black or result == "*":
            continue
        won = {"1-0": 1, "0-1": 0}.get(result, 0.5)
        chance = 1 / (1 + math.pow(10, (got[black]["strength"] - got[white]["strength"]) / 400))
        points.update({white: won, black: 1 - won})
        expected.update({white: chance, black: 1 - chance})
    assert set(got) == set(points)
    for name, row in got.items():
        assert row["points"] == points[name]
        assert row["strength"] == pytest.approx(1500 + 400 * (points[name] - expected[name]), abs=0.06)


def test_strengths_are_solved_without_names(spark):
    tables = []

    def written(rows):
        tables.append(rows.columns)
        return written_aside(spark, rows)

    games = spark.createDataFrame([("a", "b", "1-0"), ("b", "a", "1-0"), ("a", "b", "1-0")], "White string, Black string, Result string")
    assert strengths.player_strengths(games, written).count() == 2
    assert len([t for t in tables if "Name" in t]) == 2


def test_no_games_have_no_strengths(spark):
    none = spark.createDataFrame([], "White string, Black string, Result string")
    assert strengths.player_strengths(none, lambda rows: written_aside(spark, rows)).count() == 0
