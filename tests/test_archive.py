"""Archive cleaning and reports: hand-written games with known answers, and the
expected-result SQL over the small and odd tables."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from rookery.operators import archive as ops
from rookery.operators import players as pl
from rookery.operators import reports as rp
from rookery.plans import archive as plans
from rookery.sources.tables import ARCHIVE_COLUMNS, read_games

# Hand-written games covering the cleaning and report boundaries; columns as in the archive export.
GOLDEN = [
    (" Blitz ", "ann", "bob", "1-0", "2026.06.01", "06:00:00", "1800", "1800", "B01", " Scandinavian", "180+0", "Normal", "1. e4 d5"),
    (" Blitz tournament ", "ann", "cy", "0-1", "2026.06.01", "11:59:59", "1810", "1799", "B01", "Scandinavian: Main", "180+0", "Time forfeit", "1. e4 d5"),
    ("Blitz", "bob", "ann", "1/2-1/2", "2026.06.02", "7:30:00", "1800", "1800", "B01", "Scandinavian", "180+0", "Normal", "1. e4 d5"),
    ("Blitz", "cy", "bob", "*", "2026.06.02", "12:00:00", "1500", "1800", "B01", "Scandinavian", "180+0", "Abandoned", "1. e4 d5"),
    ("Blitz", "ann", "bob", "1-0", "2026.06.03", "08:00:00", "1800", "1800", "A00", "Polish", "180+0", "Normal", "1. b4"),
    ("Bullet", "bob", "cy", "1-0", "2026.06.03", "09:00:00", "?", "1900", "C20", "Open Game", "60+0", "Time forfeit", "1. e4 e5"),
    ("Bullet", "cy", "ann", "0-1", "2026.06.03", "21:00:00", "1500", "1800", "C20", "Open Game", "60+0", "Normal", "1. e4 e5"),
    ("Classical", "ann", "cy", "1-0", "2026.06.04", "10:00:00", "1800", "1500", "C20", "Open Game", "900+0", "Normal", "1. e4 e5"),
    ("Classical", "bob", "cy", "0-1", "2026.06.04", "05:59:59", "1800", "1500", "C20", "Open Game", "900+0", "Normal", "1. e4 e5"),
    ("Classical", "cy", "bob", "1-0", "2026.06.04", "20:59:59", "1500", "1800", "C20", "Open Game", "900+0", "Normal", "1. e4 e5"),
    ("Classical", "cy", "ann", "1-0", "2026.06.05", "25:00:00", "1500", "1800", "C20", "Open Game", "900+0", "Normal", "1. e4 e5"),
    (" Correspondence ", "ann", "bob", "1-0", "2026.06.05", "13:00:00", "1500", "1500", "D00", "Closed Game", "-", "Normal", "1. d4 d5"),
    ("Correspondence tournament", "ann", "bob", "1-0", "2026.06.05", "13:00:00", "1500", "1500", "D00", "Closed Game", "-", "Normal", "1. d4 d5"),
    ("Blitz", "ann", "bob", "1-0", "2026.06.06", "14:00:00", "1800", "1800", "B01", None, "180+0", "Normal", "1. e4 d5"),
]


@pytest.fixture(scope="module")
def golden_games(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("archive") / "game_archive.parquet")
    pd.DataFrame(GOLDEN, columns=ARCHIVE_COLUMNS).to_parquet(path, index=False)
    return ops.clean_games(read_games(spark, path, with_position=True), keep_moves=True).cache()


def test_cleaning_counts(golden_games):
    assert golden_games.count() == 12
    typed = ops.games_by_type(golden_games)
    counts = {r["Event"]: r["count"] for r in typed.groupBy("Event").count().collect()}
    assert counts == {"blitz": 5, "bullet": 2, "classical": 4}
    folded = golden_games.where(F.col("Event") == "correspondence").count()
    assert folded == 1


def test_tiers_and_day_parts(golden_games):
    rows = golden_games.orderBy("UTCDate", "UTCTime").select("White", "UTCTime", "PlayersRank", "DayPart").collect()
    tiers = {(r["White"], r["UTCTime"]): r["PlayersRank"] for r in rows}
    assert tiers[("ann", "06:00:00")] == "expert"
    assert tiers[("bob", "7:30:00")] == "expert"
    assert tiers[("ann", "11:59:59")] == "beginner"
    assert tiers[("bob", "09:00:00")] == "beginner"
    parts = {r["UTCTime"]: r["DayPart"] for r in rows}
    assert parts["06:00:00"] == "morning" and parts["05:59:59"] == "night"
    assert parts["20:59:59"] == "afternoon" and parts["21:00:00"] == "night"
    assert parts["25:00:00"] == "None" and parts["7:30:00"] == "morning"


def test_game_ids_unique_and_stable(spark, golden_games):
    ids = [r["GameID"] for r in golden_games.select("GameID").collect()]
    assert len(set(ids)) == len(ids) == 12
    again = [r["GameID"] for r in golden_games.unpersist().select("GameID").collect()]
    assert sorted(ids) == sorted(again)


def test_opening_report(golden_games):
    complete = rp.opening_report(golden_games).collect()
    assert len(complete) == 1
    row = complete[0].asDict()
    assert (row["game_type"], row["ECO"], row["played_times"]) == ("blitz", "B01", 4)
    assert (row["white_wins"], row["black_wins"], row["draw_count"], row["time_forfeit"]) == (1, 1, 1, 1)
    assert row["white_success_rate"] == row["black_success_rate"] == row["time_forfeit_rate"] == 0.25
    assert row["Opening"] == "scandinavian"
    assert rp.opening_report(golden_games, complete_only=False).count() == 4
    assert rp.opening_popularity(rp.opening_report(golden_games)).count() == 0


def test_day_parts(golden_games):
    typed = ops.games_by_type(golden_games)
    got = {r["DayPart"]: tuple(r)[1:] for r in rp.day_part_counts(typed).collect()}
    assert got == {
        "morning": (4, 1, 1, 6), "afternoon": (1, 0, 1, 2), "night": (0, 1, 1, 2), "None": (0, 0, 1, 1),
    }
    first = rp.day_part_first_opening(rp.day_part_running_count(typed)).collect()
    assert [tuple(r) for r in first] == [("morning", 1, 1, 1, 3)]


def test_player_records_and_ratings(golden_games):
    got = {r["Name"]: (r["won_games"], r["lost_games"]) for r in pl.player_records(golden_games).collect()}
    assert got == {"ann": (2, 1), "bob": (0, 0), "cy": (0, 0)}
    players = ops.player_ratings(golden_games)
    assert players.count() == 12
    assert players.where((F.col("ELO") == "1800") & (F.col("Name") == "ann")).count() == 2


def test_quality_report_counts_repeats(spark, tmp_path):
    rows = GOLDEN + [GOLDEN[0], GOLDEN[0], GOLDEN[13]]
    path = str(tmp_path / "game_archive.parquet")
    pd.DataFrame(rows, columns=ARCHIVE_COLUMNS).to_parquet(path, index=False)
    got = ops.archive_quality(read_games(spark, path)).collect()[0].asDict()
    assert got == {
        "rows_read": 17, "repeated_rows": 3, "incomplete_rows": 2, "correspondence_rows": 1, "kept_rows": 14,
        "unreadable_rating_rows": 1, "unreadable_time_rows": 1, "other_type_rows": 1,
    }


ARCHIVE_QUERIES = [
    "opening_stats", "opening_stats_all", "opening_dimension", "player_ratings", "opening_name_variants",
    "archive_quality_report", "day_part_counts", "day_part_running_count", "day_part_first_opening",
    "forfeit_rate_by_day_part", "player_records", "top_players", "head_to_head", "player_latest_rating",
    "player_opening_repertoire", "sorted_opening_report", "best_worst_openings", "forfeit_risk_rank",
    "opening_popularity", "tier_opening_pairs", "ranked_openings", "tier_popularity_rank",
    "opening_success_by_tier", "color_win_ratio", "rating_distribution", "rating_gap_outcomes",
    "opening_trend_by_day", "termination_by_type", "game_length_by_opening", "time_control_outcomes",
    "report_export", "archive_to_documents",
]


def test_approximations_within_bounds(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    typed = plans.typed_games(spark, data_dir)
    names = typed.select("Event", F.explode(F.array("White", "Black")).alias("n"))
    exact = {r["Event"]: r["c"] for r in names.groupBy("Event").agg(F.count_distinct("n").alias("c")).collect()}
    for r in rp.approx_distinct_players(typed).collect():
        assert abs(r["players"] - exact[r["game_type"]]) <= 0.05 * exact[r["game_type"]]
    ratings = typed.select("Event", F.explode(F.array(
        F.col("WhiteElo").try_cast("int"), F.col("BlackElo").try_cast("int"))).alias("e")).where("e IS NOT NULL")
    values = {}
    for r in ratings.collect():
        values.setdefault(r["Event"], []).append(r["e"])
    for r in rp.approx_rating_quantiles(typed).collect():
        vals = sorted(values[r["game_type"]])
        n = len(vals)
        for q, got in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            import math
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_zone_jobs_rerun_unchanged(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    first = {r["collection"]: r["documents"] for r in plans.archive_to_documents(spark, data_dir).collect()}
    second = {r["collection"]: r["documents"] for r in plans.archive_to_documents(spark, data_dir).collect()}
    assert first == second
    assert set(first) == set(plans.CURATED_REPORTS)
    stats = plans.opening_stats(spark, data_dir)
    for t in ("blitz", "bullet", "classical"):
        assert first[f"openings_played_{t}"] == stats.where(F.col("game_type") == t).count()
    assert first["day_part_games_stats"] == plans.day_part_counts(spark, data_dir).count()


def test_one_scan_and_no_python_in_opening_report(spark, data_root):
    df = plans.opening_stats(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
    assert "Python" not in plan


def test_player_games_semi_join_never_multiplies(golden_games):
    players = ops.player_ratings(golden_games)
    ann_rows = players.where(F.col("Name") == "ann")
    assert ann_rows.count() > 1
    games = pl.player_games(ann_rows, golden_games, "white")
    assert games.count() == golden_games.where(F.col("White") == "ann").count()


def test_with_opening_name_drops_unknown_codes(spark, golden_games):
    dim = ops.opening_dimension(golden_games).where(F.col("ECO") != "A00")
    named = rp.with_opening_name(golden_games.select("ECO").distinct(), dim)
    assert sorted(r["ECO"] for r in named.collect()) == ["B01", "C20", "D00"]


def test_game_length_reads_whole_move_text(spark):
    # Made-up move texts: clock and evaluation comments, a continuation mark, a long game.
    long_game = " ".join(f"{i}. e4 e5" for i in range(1, 181)) + " 1-0"
    texts = [
        ("blitz", "A00", "1. e4 { [%eval 12.3] [%clk 0:03:00] } 1... e5 2. Nf3 Nc6 0-1"),
        ("blitz", "A00", long_game),
        ("blitz", "A00", "0-1"),
    ]
    df = spark.createDataFrame(texts, "Event string, ECO string, AN string")
    row = rp.game_length_by_opening(df).collect()[0]
    assert (row["games"], row["max_moves"], row["avg_moves"]) == (2, 180, 91.0)


def test_csv_archive_cleans_like_parquet(spark, golden_games, tmp_path):
    path = str(tmp_path / "game_archive.csv")
    pd.DataFrame(GOLDEN, columns=ARCHIVE_COLUMNS).to_csv(path, index=False)
    from_csv = ops.clean_games(read_games(spark, path, fmt="csv", with_position=True), keep_moves=True)
    ids = [r["GameID"] for r in from_csv.select("GameID").collect()]
    assert len(set(ids)) == len(ids) == 12
    again = [r["GameID"] for r in ops.clean_games(read_games(spark, path, fmt="csv", with_position=True)).collect()]
    assert sorted(ids) == sorted(again)
    columns = [c for c in from_csv.columns if c != "GameID"]
    assert sorted(tuple(r) for r in from_csv.select(*columns).collect()) == sorted(
        tuple(r) for r in golden_games.select(*columns).collect())


def test_csv_columns_are_found_by_name(spark, tmp_path):
    path = str(tmp_path / "games")
    # Made-up games with characters that CSV must quote.
    rows = [tuple(f' {c}, "{i}" \\ \n é ' for c in ARCHIVE_COLUMNS) for i in range(3)] + [(None,) * 13]
    games = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ARCHIVE_COLUMNS))
    shuffled = games.selectExpr("'+11' WhiteRatingDiff", *reversed(ARCHIVE_COLUMNS[5:]), "'-11' Extra", *ARCHIVE_COLUMNS[:5])
    shuffled.repartition(2).write.csv(
        path, header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    got = read_games(spark, path, fmt="csv")
    assert got.columns == ARCHIVE_COLUMNS
    assert sorted(map(tuple, got.collect()), key=str) == sorted(rows, key=str)
    assert read_games(spark, path, fmt="csv").select("ECO").distinct().count() == 4
