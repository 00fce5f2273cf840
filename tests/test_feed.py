"""Feed routing, decoding, game attachment and per-game state: a hand-written feed
with known answers, shape cases, brute-force checks and the expected-result SQL."""

from __future__ import annotations

import datetime as dt
import random
import re

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rookery.operators import feed as fo
from rookery.operators import positions as po
from rookery.operators.sequence import prior_values, with_chunk
from rookery.plans import feed as plans
from rookery.plans.expected_sql import statement
from rookery.sources.tables import FEED_SCHEMA, read_feed
from tests.compare import assert_same_rows

START = "rnbqkbnr/pppppppp/8/8/8/8/PPPPPPPP/RNBQKBNR w"

# A made-up feed: moves before any event, a truncated line, an impossible rook move, two games.
GOLDEN_FEED = [
    '{"fen":"8/8/8/8/8/4k3/8/4K3 w","lm":"e4e3","wc":9,"bc":9}',
    '{"id":"g1","speed":"rapid","fen":"' + START + '","status":{"id":20,"name":"started"}}',
    '{"fen":"' + START + '","wc":600,"bc":600}',
    '{"fen":"rnbqkbnr/pppppppp/8/8/4P3/8/PPPP1PPP/RNBQKBNR b","lm":"e2e4","wc":598,"bc":600}',
    '{"fen":',
    '{"fen":"rnbqkbnr/ppp1pppp/8/3p4/4P3/8/PPPP1PPP/RNBQKBNR w","lm":"d7d5","wc":598,"bc":597}',
    '{"fen":"rnbqkbnr/ppp1pppp/8/3P4/8/8/PPPP1PPP/RNBQKBNR b","lm":"e4d5","wc":590,"bc":597}',
    '{"fen":"rnbqkbnr/ppp1pppp/8/3P4/8/8/PPPP1PPP/RNBQKBNR b","lm":"a8a3","wc":590,"bc":65}',
    '{"id":"g1","speed":"rapid","fen":"rnbqkbnr/ppp1pppp/8/3P4/8/8/PPPP1PPP/RNBQKBNR b","status":{"id":31,"name":"resign"},"winner":"white"}',
    '{"id":"g2","speed":"rapid","fen":"' + START + '","status":{"id":20,"name":"started"}}',
    '{"fen":"rnbqkbnr/pppppppp/8/8/8/5N2/PPPPPPPP/RNBQKB1R b","lm":"g1f3","wc":599,"bc":600}',
]


def feed_frame(spark, payloads, feed_id="f", start_seq=1):
    t0 = dt.datetime(2026, 6, 1, 12, 0, 0)
    rows = [(feed_id, start_seq + i, t0 + dt.timedelta(seconds=i), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, FEED_SCHEMA)


@pytest.fixture(scope="module")
def golden(spark):
    msgs = fo.messages(feed_frame(spark, GOLDEN_FEED)).cache()
    moves = fo.attach_game(msgs).cache()
    return msgs, moves


def test_routing_and_decoding(spark, golden):
    msgs, _ = golden
    kinds = {r["seq"]: r["kind"] for r in msgs.collect()}
    assert [s for s, k in kinds.items() if k == "malformed"] == [5]
    assert sum(k == "move" for k in kinds.values()) == 7
    assert sum(k == "event" for k in kinds.values()) == 3
    assert fo.decode_moves(msgs).count() == 7
    events = fo.decode_events(msgs).collect()
    assert {(e["game_id"], e["winner"]) for e in events} == {("g1", "none"), ("g1", "white"), ("g2", "none")}
    changes = [r["seq"] for r in fo.game_changes(fo.decode_events(msgs)).orderBy("seq").collect()]
    assert changes == [2, 10]


def test_shapes(spark):
    moves = ['{}', '{"fen":"x","wc":1,"bc":2.5}', '{"wc":1e3}']
    events = ['{"fen":1}', '{"wc":"1"}', '{"wc":true}', '{"lm":null}', '{"fen":"x","id":"g"}', '[1]', '7', 'null']
    dropped = ['{"fen":', '', '   ']
    routed = fo.route_feed(feed_frame(spark, moves + events + dropped)).collect()
    topics = {r["payload"]: r["topic"] for r in routed}
    assert all(topics[p] == "game-moves" for p in moves)
    assert all(topics[p] == "game-events" for p in events)
    assert not any(p in topics for p in dropped)
    msgs = fo.messages(feed_frame(spark, moves + events + dropped))
    decoded = fo.decode_moves(msgs).collect()
    assert [(r["fen"], r["wc"], r["bc"]) for r in decoded] == [("x", 1, 2)]
    assert fo.decode_events(msgs).count() == 0


def test_games_positions_and_checks(spark, golden):
    msgs, moves = golden
    per_game = {r["game_id"]: r["moves"] for r in fo.moves_per_game(moves).collect()}
    assert per_game == {"unassigned:f": 1, "g1": 5, "g2": 1}
    scored = {r["seq"]: r["evaluation"] for r in po.score_positions(moves).collect()}
    assert scored[1] is None and scored[8] == 100
    assert all(v == 0 for s, v in scored.items() if s not in (1, 8))
    checked = {r["seq"]: r["is_correct"] for r in po.audit_moves(moves).collect()}
    assert checked == {1: False, 3: False, 4: True, 6: True, 7: True, 8: False, 11: True}
    summaries = {tuple(r) for r in fo.game_summaries(fo.decode_events(msgs), moves).collect()}
    assert summaries == {("g1", "resign", 5, "rapid", "white"), ("g2", "started", 0, "rapid", "none")}
    counters = {r["game_id"]: (r["correct"], r["mistakes"])
                for r in fo.game_counters(fo.decode_events(msgs), po.audit_moves(moves)).collect()}
    assert counters == {"unassigned:f": (0, 1), "g1": (3, 2), "g2": (1, 0)}
    orphans = [r["seq"] for r in fo.orphan_moves(moves).collect()]
    assert orphans == [1]


def test_verdict_chunks(spark):
    t0 = dt.datetime(2026, 6, 1, 0, 0, 0)
    rows = [("g", True, t0 + dt.timedelta(milliseconds=100 * i)) for i in range(31)]
    rows += [("g", False, t0 + dt.timedelta(seconds=7))]
    df = spark.createDataFrame(rows, "game_id string, is_correct boolean, ts timestamp")
    got = sorted((r["is_correct"], r["chunk"], r["moves"]) for r in fo.verdict_batches(df).collect())
    assert got == [(False, 1, 1), (True, 1, 15), (True, 2, 15), (True, 3, 1)]


def test_large_key_is_split_evenly_despite_an_outlier(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    rows = spark.range(50_000).selectExpr("if(id < 10, 'small', 'large') k", "if(id = 49999, id * 1000000, id) seq")
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        chunked = with_chunk(rows, ["k"], F.col("seq"), rows_per_chunk=500).withColumn("task", F.spark_partition_id())
        found = chunked.groupBy("k", "_chunk").agg(
            F.count("*").alias("n"), F.min("seq").alias("first"), F.max("seq").alias("last"),
            F.countDistinct("task").alias("tasks")).orderBy("k", "_chunk").collect()
        tasks = chunked.groupBy("task").count().collect()
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert sum(r["n"] for r in found) == 50_000
    assert max(r["n"] for r in found) <= 1000 and all(r["tasks"] == 1 for r in found)
    assert all(a["last"] < b["first"] for a, b in zip(found, found[1:]) if a["k"] == b["k"])
    assert max(r["count"] for r in tasks) < 50_000 / 3


def test_prior_values_match_plain_window(spark):
    rng = random.Random(7)
    rows = []
    for key, n in (("hot", 400), ("b", 30), ("c", 1)):
        seqs = rng.sample(range(10_000), n)
        for s in seqs:
            rows.append((key, s, rng.random() < 0.2, f"v{s}"))
    df = spark.createDataFrame(rows, "k string, seq long, flag boolean, val string")
    got = prior_values(df, ["k"], ["seq"], F.col("seq"), {"p": (F.col("flag"), F.col("val"))}, rows_per_chunk=7)
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("p", F.last(F.when(F.col("flag"), F.col("val")), ignorenulls=True).over(w))
    g = {(r["k"], r["seq"]): r["p"] for r in got.collect()}
    e = {(r["k"], r["seq"]): r["p"] for r in want.collect()}
    assert g == e


def _moved_for_joins(df) -> int:
    """How many joins of a query deal out both of their sides."""
    return df._jdf.queryExecution().executedPlan().toString().count("SortMergeJoin")


def test_earlier_values_are_found_without_moving_rows_for_joins(spark):
    rows = spark.createDataFrame([("a", 1, "x")], "k string, seq long, val string")
    assert _moved_for_joins(prior_values(rows, ["k"], ["seq"], F.col("seq"), {"p": (F.lit(True), F.col("val"))})) == 0


def test_copies_of_a_line_are_told_where_its_feed_is_put_in_order(spark):
    """Whole rows are dealt out once, and before the values to carry are laid beside them."""
    rows = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("a", 2, "y"), ("a", 3, "z")], "k string, seq long, val string")
    got = prior_values(rows, ["k"], ["seq"], F.col("seq"), {"p": (F.lit(True), F.col("val"))}, copies=True)
    assert sorted(map(tuple, got.collect())) == [("a", 1, "x", None), ("a", 2, "y", "x"), ("a", 3, "z", "y")]
    dealt = re.findall(r"Repartition\w* .*\n.*", got._jdf.queryExecution().optimizedPlan().toString())
    assert len(dealt) == 1 and "_cand_p" not in dealt[0]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Exchange hashpartitioning\([^\n]*val", plan)


def test_late_rows_are_found_with_two_joins(spark):
    """One for what came before a slice, one for where a number was seen first."""
    rows = spark.createDataFrame([("a", 1, dt.datetime(2026, 6, 1), "f", 0)], "feed_id string, seq long, ts timestamp, stored_file string, stored_row long")
    assert _moved_for_joins(fo.late_rejects(rows)) == 2


def test_late_rejects_brute_force(spark, tmp_path):
    rng = random.Random(3)
    rows, seen = [], []
    for i in range(300):
        feed = rng.choice(["a", "a", "a", "b"])
        seq = rng.randint(0, 120)
        rows.append((feed, seq, dt.datetime(2026, 6, 1) + dt.timedelta(seconds=seq), "{}"))
        seen.append((feed, seq))
    path = str(tmp_path / "feed_lines.parquet")
    frame = pd.DataFrame(rows, columns=["feed_id", "seq", "ts", "payload"])
    frame["ts"] = frame["ts"].astype("datetime64[us]").dt.tz_localize("UTC")
    frame.to_parquet(path, index=False)
    feed = read_feed(spark, path, with_position=True)
    got = sorted((r["feed_id"], r["seq"], r["reason"]) for r in fo.late_rejects(feed, rows_per_chunk=16).collect())
    want = []
    for i, (f, s) in enumerate(seen):
        earlier = [q for (g, q) in seen[:i] if g == f]
        if earlier and max(earlier) >= s:
            want.append((f, s, "repeat" if s in earlier else "late"))
    assert got == sorted(want)


FEED_QUERIES = [
    "decode_moves", "decode_events", "attach_game", "attach_previous_position", "game_changes", "moves_per_game",
    "orphan_moves", "feed_game_timeline", "clock_usage_per_game", "speed_winner_counts", "score_positions",
    "suggest_moves", "position_workload", "material_swings", "move_log_upsert",
    "latest_position_lookup", "latest_position_per_game", "latest_position_per_day", "position_history",
    "format_clocks", "engine_agreement", "game_evaluation_summary", "audit_moves", "verdict_batches",
    "mine_candidates",
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_batch_forms_match_expected_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(plans.feed_routing_batch(spark, data_dir), data_dir, statement("feed_routing"))
    assert_same_rows(plans.move_log_from_feed(spark, data_dir), data_dir, statement("move_log_stream"))
    assert_same_rows(plans.game_summaries(spark, data_dir), data_dir, statement("game_summary_stream"))
    assert_same_rows(plans.game_counters(spark, data_dir), data_dir, statement("game_counter_stream"))


def test_counters_agree_with_moves(spark, data_root):
    data_dir = f"{data_root}/odd"
    counters = plans.game_counters(spark, data_dir)
    per_game = plans.moves_per_game(spark, data_dir)
    joined = counters.join(per_game, "game_id", "left").where(
        (F.col("correct") + F.col("mistakes")) != F.coalesce(F.col("moves"), F.lit(0))
    )
    assert joined.count() == 0
    batches = plans.verdict_batches(spark, data_dir).groupBy("game_id", "is_correct").agg(F.sum("moves").alias("m"))
    flat = counters.select("game_id", F.lit(True).alias("is_correct"), F.col("correct").alias("m")).unionByName(
        counters.select("game_id", F.lit(False).alias("is_correct"), F.col("mistakes").alias("m"))).where("m > 0")
    assert batches.exceptAll(flat).count() == 0 and flat.exceptAll(batches).count() == 0


def test_caller_analyzer_runs_once_per_position(spark, golden):
    _, moves = golden

    def toy_analyzer(frames):
        # A made-up analyzer for the test: scores a position by its length.
        for pdf in frames:
            yield pd.DataFrame({"fen": pdf["fen"], "toy_score": pdf["fen"].str.len().astype("int32")})

    out = po.analyze_positions(moves, toy_analyzer, "toy_score int").collect()
    assert len(out) == 7
    for r in out:
        assert r["toy_score"] == (len(r["prev_fen"]) if r["prev_fen"] is not None else None)


def test_engine_analysis_covers_every_move(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    analysis = plans.engine_analysis(spark, data_dir)
    assert analysis.count() == plans.decode_moves(spark, data_dir).count()
    checked = plans.audit_moves(spark, data_dir)
    mismatch = analysis.join(checked, ["feed_id", "seq"]).where(
        analysis["is_correct"] != checked["is_correct"]).count()
    assert mismatch == 0


def test_small_feed_steps(spark, golden):
    msgs, moves = golden
    kept = fo.drop_malformed(feed_frame(spark, GOLDEN_FEED)).count()
    assert kept == len(GOLDEN_FEED) - 1
    stamped = fo.stamp_moves(moves).select("ts", "played_at", "day").collect()
    assert all(r["ts"] == r["played_at"] and r["day"] == r["ts"].date() for r in stamped)
    good, bad = fo.branch_moves(po.audit_moves(moves))
    assert good.count() == 4 and bad.count() == 3


def test_dates_do_not_depend_on_session_time_zone(spark, data_root):
    from rookery.plans import archive as archive_plans

    data_dir = f"{data_root}/sf0.001"
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same_rows(plans.verdict_batches(spark, data_dir), data_dir, statement("verdict_batches"))
        assert_same_rows(plans.move_log_from_feed(spark, data_dir), data_dir, statement("move_log_stream"))
        assert_same_rows(archive_plans.player_latest_rating(spark, data_dir), data_dir, statement("player_latest_rating"))
        assert_same_rows(archive_plans.opening_trend_by_day(spark, data_dir), data_dir, statement("opening_trend_by_day"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_repeated_keys_keep_their_last_value(spark, tmp_path):
    event = '{"id":"g1","speed":"blitz","speed":"rapid","fen":"x w","status":{"id":1,"id":20,"name":"started"},"players":{"a":1,"a":2}}'
    move = '{"fen":"x w","fen":"y b","lm":"e2e4","wc":5,"bc":6}'
    lines = spark.createDataFrame([("f", 1, event), ("f", 2, move), ("f", 3, '{"fen":"x w",')], "feed_id string, seq bigint, payload string")
    lines.selectExpr("feed_id", "seq", "timestamp_seconds(seq) as ts", "payload").write.parquet(str(tmp_path / "feed"))
    msgs = fo.messages(read_feed(spark, str(tmp_path / "feed"))).orderBy("seq").collect()
    assert [r["kind"] for r in msgs] == ["event", "move", "malformed"]
    assert (msgs[0]["speed"], msgs[0]["status_id"], msgs[1]["fen"]) == ("rapid", 20, "y b")
