"""The streams keep the same tables as the batch jobs, across late lines, broken batches, replays and restarts."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rookery.operators import feed as fo
from rookery.operators import movelog as ml
from rookery.operators import positions as po
from rookery.sources.tables import FEED_SCHEMA, read_candidates, read_feed
from rookery.streaming import feed_stream as fs
from rookery.streaming.feed_tables import TABLES, FeedTables, read_feed_table

NO_CANDIDATES = "fen string, move string, score double"


def _split_feed(data_dir: str, target, parts: int) -> list[str]:
    table = pq.read_table(f"{data_dir}/feed_lines.parquet")
    size = (table.num_rows + parts - 1) // parts
    files = [str(target / f"part-{i:03d}.parquet") for i in range(parts)]
    for i, file in enumerate(files):
        pq.write_table(table.slice(i * size, size), file)
    return files


def _expected(lines, candidates) -> dict:
    """The tables by the batch jobs."""
    msgs = fo.messages(lines)
    moves = fo.attach_game(msgs)
    checked, events = po.audit_moves(moves), fo.decode_events(msgs)
    return {
        "move_log": ml.move_log_rows(po.score_positions(po.suggest_moves(moves, candidates))),
        "games": fo.game_summaries(events, moves),
        "counters": fo.game_counters(events, checked),
        "verdict_batches": fo.verdict_batches(checked),
    }


def _assert_tables(spark, root: str, want: dict) -> None:
    for name, expected in want.items():
        stored = read_feed_table(spark, root, name)
        assert sorted(map(str, stored.select(*expected.columns).collect())) == sorted(map(str, expected.collect())), name
        unique = ["game_id", "is_correct", "window_start", "chunk"] if name == "verdict_batches" else TABLES[name].key
        assert stored.select(*unique).distinct().count() == stored.count(), name


def test_tables_equal_batch_after_a_broken_and_a_repeated_batch(spark, data_root, tmp_path, monkeypatch):
    data_dir = f"{data_root}/sf0.001"
    files = _split_feed(data_dir, tmp_path, 3)
    candidates = read_candidates(spark, f"{data_dir}/move_candidates.parquet")
    root = str(tmp_path / "tables")
    sink = FeedTables(spark, root, candidates)
    batches = [read_feed(spark, file, with_position=True) for file in files]
    sink(batches[0], 0)
    with monkeypatch.context() as broken:
        broken.setattr(sink.store, "commit", lambda **marks: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            sink(batches[1], 1)
    # A new run goes on where the last commit left off.
    sink = FeedTables(spark, root, candidates)
    for batch_id in (1, 1, 2, 0):
        sink(batches[batch_id], batch_id)
    sink.close()
    want = _expected(read_feed(spark, files), candidates)
    want["late_rejects"] = fo.late_rejects(read_feed(spark, files, with_position=True))
    late = want.pop("late_rejects")
    _assert_tables(spark, root, want)
    got = read_feed_table(spark, root, "late_rejects").select(*late.columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, late.collect()))


START = "rnbqkbnr/pppppppp/8/8/8/8/PPPPPPPP/RNBQKBNR w"
AFTER = "rnbqkbnr/pppppppp/8/8/4P3/8/PPPP1PPP/RNBQKBNR b"


def _event(game: str, status: str = "started") -> str:
    return '{"id":"%s","speed":"rapid","fen":"%s","status":{"id":20,"name":"%s"}}' % (game, START, status)


def _lines(spark, rows: list[tuple]):
    """Made-up lines ``(feed, seq, second, payload)``."""
    start = dt.datetime(2026, 6, 1, 23, 59, 0)
    return spark.createDataFrame([(f, q, start + dt.timedelta(seconds=s), p) for f, q, s, p in rows], FEED_SCHEMA)


def test_late_event_moves_lines_to_another_game_also_across_feeds(spark, tmp_path):
    move = '{"fen":"%s","lm":"e2e4","wc":600,"bc":600}' % AFTER
    batches = [
        # Both feeds follow game g1, and two of its moves share a time.
        [("a", 10, 0, _event("g1")), ("a", 11, 1, move), ("a", 12, 2, move), ("b", 5, 0, move), ("b", 20, 0, _event("g1")), ("b", 21, 1, move)],
        [("a", 13, 70, move), ("b", 30, 80, _event("g1", "resign")), ("a", 11, 1, move)],
        # An earlier event takes the later moves of feed a away from g1, and feed b's first move gets a game.
        [("a", 9, 0, _event("g0")), ("a", 10, 0, _event("g1")), ("a", 12, 2, move), ("b", 4, 90, _event("g9")), ("a", 1, 3, "{")],
        [("a", 11, 1, move), ("c", 1, 0, "no json")],
    ]
    none = spark.createDataFrame([], NO_CANDIDATES)
    root = str(tmp_path / "tables")
    sink = FeedTables(spark, root, none)
    for batch_id, rows in enumerate(batches):
        sink(_lines(spark, rows), batch_id)
    sink.close()
    _assert_tables(spark, root, _expected(_lines(spark, sum(batches, [])), none))


def test_lines_in_order_are_not_compared_with_stored_ones(spark, tmp_path, monkeypatch):
    sink = FeedTables(spark, str(tmp_path / "tables"), spark.createDataFrame([], NO_CANDIDATES))
    plans = []

    def noted(new, earlier):
        plans.append(earlier._jdf.queryExecution().optimizedPlan().toString())
        return 1 / 0

    monkeypatch.setattr(sink, "_in_place", noted)
    with pytest.raises(ZeroDivisionError):
        sink(_lines(spark, [("a", 1, 0, _event("g1"))]), 0)
    assert plans[0].startswith("LocalRelation <empty>")


def test_stored_moves_enter_the_log_without_being_dealt_out(spark, tmp_path, monkeypatch):
    """Only moves that share a game and a time are compared; the others stay in their folders."""
    move = '{"fen":"%s","lm":"e2e4","wc":600,"bc":600}' % AFTER
    sink = FeedTables(spark, str(tmp_path / "tables"), spark.createDataFrame([], NO_CANDIDATES))
    plans, update = {}, sink.store.update

    def noted(name, rows, **more):
        plans[name] = rows._jdf.queryExecution().optimizedPlan().toString()
        update(name, rows, **more)

    monkeypatch.setattr(sink.store, "update", noted)
    lines = _lines(spark, [("a", 1, 0, _event("g1")), ("a", 2, 1, move), ("a", 3, 1, move), ("a", 4, 2, move)])
    sink(lines, 0)
    assert "LeftAnti" in plans["move_log"] and "LeftSemi" in plans["move_log"]
    assert plans["move_log"].count("Aggregate") == 1
    log = read_feed_table(spark, str(tmp_path / "tables"), "move_log")
    assert sorted(r["played_at"].second for r in log.collect()) == [1, 2]


def test_verdict_batches_appear_when_their_window_closes(spark, tmp_path):
    move = '{"fen":"%s","lm":"e2e4","wc":600,"bc":600}' % AFTER
    root = str(tmp_path / "tables")
    sink = FeedTables(spark, root, spark.createDataFrame([], NO_CANDIDATES), delay=10, size=2)

    def chunks() -> list[tuple]:
        rows = read_feed_table(spark, root, "verdict_batches").orderBy("window_start", "chunk").collect()
        return [(r["window_start"].second, r["chunk"], r["moves"]) for r in rows]

    sink(_lines(spark, [("a", i, 1, move) for i in range(3)] + [("a", 3, 14, move)]), 0)
    assert chunks() == []
    sink(_lines(spark, [("a", 4, 15, move)]), 1)
    assert chunks() == [(0, 1, 2), (0, 2, 1)]
    # Two late lines fill up the closed window; the others stay open.
    sink(_lines(spark, [("a", -1, 0, move), ("a", -2, 0, move)]), 2)
    assert chunks() == [(0, 1, 2), (0, 2, 2), (0, 3, 1)]
    sink.close()
    assert chunks() == [(0, 1, 2), (0, 2, 2), (0, 3, 1), (10, 1, 1), (15, 1, 1)]


def test_topics_are_stored_compressed(spark, tmp_path):
    _lines(spark, [("a", 1, 0, _event("g1")), ("a", 2, 1, "{")]).write.parquet(str(tmp_path / "source"))
    topics = str(tmp_path / "topics")
    fs.start_routing(fs.read_feed_stream(spark, str(tmp_path / "source")), topics, str(tmp_path / "cp")).awaitTermination()
    names = [f.name for f in (tmp_path / "topics").glob("topic=*/part-*")]
    assert names and all(n.endswith(".json.gz") for n in names)
    assert [r["seq"] for r in fs.read_topics(spark, topics).collect()] == [1]


def test_topics_to_tables_when_either_stream_stops(spark, data_root, tmp_path):
    source, parts = tmp_path / "source", tmp_path / "parts"
    source.mkdir()
    parts.mkdir()
    files = _split_feed(f"{data_root}/sf0.001", parts, 3)
    topics, root = str(tmp_path / "topics"), str(tmp_path / "tables")
    candidates = spark.createDataFrame([], NO_CANDIDATES)

    def publish(file: str) -> None:
        pq.write_table(pq.read_table(file), str(source / file.rsplit("/", 1)[-1]))
        fs.start_routing(fs.read_feed_stream(spark, str(source)), topics, str(tmp_path / "cp1")).awaitTermination()

    def keep(sink: FeedTables) -> None:
        records = fs.read_topic_stream(spark, topics, ["game-moves", "game-events"])
        lines = records.select("feed_id", "seq", "ts", F.col("value").alias("payload"))
        fs.start_feed_tables(lines, sink, str(tmp_path / "cp2")).awaitTermination()
        sink.close()

    publish(files[0])
    keep(FeedTables(spark, root, candidates))
    publish(files[1])
    publish(files[2])
    keep(FeedTables(spark, root, candidates))
    keep(FeedTables(spark, root, candidates))
    lines = read_feed(spark, files)
    _assert_tables(spark, root, _expected(lines, candidates))
    columns = ["feed_id", "seq", "topic"]
    published, routed = fs.read_topics(spark, topics), fo.route_feed(lines)
    assert sorted(published.select(*columns).collect()) == sorted(routed.select(*columns).collect())
