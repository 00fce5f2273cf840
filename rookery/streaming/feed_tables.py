"""The tables kept from live feeds: move log, games, counters and verdict batches, one row per key.

A move's game is that of the latest earlier event of its feed, and the position it
was played from is that of the line before it.  A line that arrives late can
therefore change lines that were stored long ago.  Each micro-batch works out which
moves are new and which have changed, and every table takes in only these
differences, old values with a minus sign:

* lines in order need no more than the state after their feed's last line (``feeds``);
* late lines are put in their place among the stored ``lines`` after them;
* counters and verdict windows add up the differences; the move log and the games
  table replace the rows whose keys are touched.

The result equals the batch jobs over all lines so far, in whatever order and
batches they came.  ``TableStore`` makes a batch count exactly once.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.operators import feed as fo
from rookery.operators import movelog as ml
from rookery.operators import positions as po
from rookery.streaming.table_store import Table, TableStore, bucket, utc_day

_MOVE = ("game_id string, feed_id string, seq bigint, ts timestamp, fen string, lm string, wc int, bc int, "
         "next_best1 string, next_best2 string, evaluation int, is_correct boolean")
_PLAYED = {"day": utc_day("ts"), "bucket": bucket("game_id")}
_BY_GAME = {"bucket": bucket("game_id")}
_WINDOW = {"day": utc_day("window_start"), "bucket": bucket("game_id")}

TABLES = {
    # Every line with the game and position before it.
    "lines": Table(
        "feed_id string, seq bigint, ts timestamp, move_ok boolean, event_ok boolean, game_id string, fen string, lm string, "
        "wc int, bc int, prior_game string, prev_fen string",
        ("feed_id", "seq"), {"day": utc_day("ts"), "bucket": bucket("feed_id")}, order="seq"),
    # The state after each feed's last line.
    "feeds": Table("feed_id string, top_seq bigint, game_id string, fen string", ("feed_id",), {"bucket": bucket("feed_id")}),
    # Possible and impossible moves lie apart, each by game.
    "moves": Table(_MOVE, ("feed_id", "seq"), {"branch": "if(is_correct, 'possible', 'impossible')", **_PLAYED}),
    "move_log": Table(
        "day date, game_id string, played_at timestamp, fen string, lm string, wc int, bc int, next_best1 string, "
        "next_best2 string, evaluation int", ("day", "played_at", "game_id"), {"day": "day", "bucket": bucket("game_id")}),
    "counters": Table("game_id string, mistakes bigint, correct bigint", ("game_id",), _BY_GAME),
    "games": Table("game_id string, status string, moves_num int, speed string, winner string, event_seq bigint",
                   ("game_id",), _BY_GAME),
    # Moves after their game's latest event, which its next event will count.
    "pending": Table("game_id string, feed_id string, seq bigint", ("feed_id", "seq"), _BY_GAME),
    "windows": Table("game_id string, is_correct boolean, window_start timestamp, moves bigint",
                     ("game_id", "is_correct", "window_start"), _WINDOW),
    "verdict_batches": Table("game_id string, is_correct boolean, window_start timestamp, chunk int, moves bigint",
                             ("game_id", "is_correct", "window_start"), _WINDOW),
    "late_rejects": Table("feed_id string, seq bigint, ts timestamp, reason string, batch_id bigint", ("batch_id",),
                          {"batch": "batch_id"}),
}


class FeedTables:
    """``foreachBatch`` target that keeps the feed's tables under ``root``.

    ``delay`` seconds after the latest capture time a verdict window of ``within``
    seconds counts as closed, and its batches of up to ``size`` moves are given out.
    """

    def __init__(self, spark: SparkSession, root: str, candidates: DataFrame, delay: int = 600, size: int = 15, within: int = 5):
        self.candidates, self.delay, self.size, self.within = candidates, delay, size, within
        self.store = TableStore(spark, root, TABLES)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        """Take in ``feed_id, seq, ts, payload``; with ``stored_file, stored_row`` late rows are listed too."""
        store = self.store
        store.refresh()
        if batch_id <= store.marks.get("batch", -1):
            return
        # Copies of a line go when lines are put in order.
        new = store.staged(fo.decoded(batch))
        earlier = self._stored_after(new)
        placed = store.staged(self._in_place(new, earlier))
        changed = placed.where("not carried and (is_new or not (prior_game <=> was_game and prev_fen <=> was_fen))")
        moves = store.staged(self._differences(changed))
        events = changed.where("is_new and event_ok")
        latest = new.agg(F.max(F.unix_micros("ts"))).first()[0]
        watermark = None if latest is None else latest // 1_000_000 - self.delay
        # The tables don't depend on each other.
        steps = [
            lambda: self._keep_moves(moves), lambda: self._keep_games(moves, events), lambda: self._keep_windows(moves, watermark),
            lambda: self._keep_counters(moves, events), lambda: self._keep_feeds(placed), lambda: store.update("lines", changed),
        ]
        if "stored_file" in batch.columns:
            steps.append(lambda: self._list_late_rows(batch, earlier, batch_id))
        with ThreadPoolExecutor(len(steps)) as pool:
            for step in [pool.submit(s) for s in steps]:
                step.result()
        store.commit(batch=batch_id)

    def close(self) -> None:
        """At the end of the input every window is closed."""
        self.store.refresh()
        ends = self.store.read("windows").agg(F.max(F.unix_micros("window_start"))).first()[0]
        if ends is not None and ends // 1_000_000 + self.within > self.store.marks.get("watermark", -1):
            self._keep_windows(None, ends // 1_000_000 + self.within)
            self.store.commit()

    # ------------------------------------------------------------ order

    def _stored_after(self, new: DataFrame) -> DataFrame:
        """Stored lines from the lowest new ``seq`` of their feed on, for feeds with late or repeated lines."""
        lowest = new.groupBy("feed_id").agg(F.min("seq").alias("lowest"))
        late = lowest.join(self.store.read("feeds"), "feed_id").where("lowest <= top_seq").select(
            "feed_id", "lowest", F.expr(TABLES["feeds"].folders["bucket"]).alias("bucket"))
        # One row per bucket.
        since = {str(r["bucket"]): r["m"] for r in late.groupBy("bucket").agg(F.min("lowest").alias("m")).collect()}
        lines = self.store.read("lines", where=lambda f: f["bucket"] in since and f["top"] >= since[f["bucket"]])
        if not since:
            # Seen to be empty when a query is planned, so that new lines are not moved to be compared with it.
            return lines.where("false")
        return self.store.staged(lines.join(late.drop("bucket"), "feed_id").where("seq >= lowest").drop("lowest"))

    def _in_place(self, new: DataFrame, earlier: DataFrame) -> DataFrame:
        """New lines and those after them with their game and previous position; ``carried`` rows hold each feed's state before."""
        columns = ["feed_id", "seq", "ts", "move_ok", "event_ok", "game_id", "fen", "lm", "wc", "bc"]
        fresh = new.join(earlier, ["feed_id", "seq"], "left_anti").select(
            *columns, "status_name", "speed", "winner", F.lit(True).alias("is_new"), F.lit(None).cast("string").alias("was_game"),
            F.lit(None).cast("string").alias("was_fen"), F.lit(False).alias("carried"))
        stored = earlier.select(
            *columns, F.lit(False).alias("is_new"), F.col("prior_game").alias("was_game"), F.col("prev_fen").alias("was_fen"),
            F.lit(False).alias("carried"))
        # Before the first stored line comes what it had before it; after the last line, the feed's state.
        first = earlier.groupBy("feed_id").agg(F.min_by(F.struct("prior_game", "prev_fen"), "seq").alias("s"))
        lowest = new.groupBy("feed_id").agg((F.min("seq") - 1).alias("seq"))
        before = lowest.join(first, "feed_id", "left").join(
            self.store.read("feeds").select("feed_id", F.struct("game_id", "fen").alias("t")), "feed_id", "left")
        use = lambda a, b: F.when(F.col("s").isNotNull(), F.col(a)).otherwise(F.col(b))
        carried = before.select(
            "feed_id", "seq", F.lit(True).alias("event_ok"), F.lit(False).alias("move_ok"),
            use("s.prior_game", "t.game_id").alias("game_id"), use("s.prev_fen", "t.fen").alias("fen"),
            F.lit(False).alias("is_new"), F.lit(True).alias("carried"))
        lines = fresh.unionByName(stored, allowMissingColumns=True).unionByName(carried, allowMissingColumns=True)
        return fo.sequenced(lines, copies=True)

    def _keep_feeds(self, placed: DataFrame) -> None:
        latest = placed.groupBy("feed_id").agg(
            F.max("seq").alias("top_seq"),
            F.max(F.when(F.col("event_ok"), F.struct("seq", "game_id"))).alias("e"),
            F.max(F.when(F.col("event_ok") | F.col("move_ok"), F.struct("seq", "fen"))).alias("l"))
        self.store.update("feeds", latest.select("feed_id", "top_seq", F.col("e.game_id").alias("game_id"), F.col("l.fen").alias("fen")))

    def _list_late_rows(self, batch: DataFrame, earlier: DataFrame, batch_id: int) -> None:
        # What is stored arrived before everything in this batch.
        stored = earlier.select("feed_id", "seq", "ts", F.lit("").alias("stored_file"), F.col("seq").alias("stored_row"))
        arrived = batch.select("feed_id", "seq", "ts", F.concat(F.lit("/"), "stored_file").alias("stored_file"), "stored_row")
        rows = fo.late_rejects(stored.unionByName(arrived), keep=["stored_file"]).where("stored_file <> ''")
        self.store.update("late_rejects", rows.drop("stored_file").withColumn("batch_id", F.lit(batch_id).cast("long")))

    # ------------------------------------------------------------ tables

    def _differences(self, changed: DataFrame) -> DataFrame:
        """Changed moves as they are now (``sign`` 1) and as they were (-1)."""
        def assigned(game: str, board: str, sign: int) -> DataFrame:
            return changed.where("move_ok" if sign > 0 else "move_ok and not is_new").select(
                F.coalesce(F.col(game), F.concat(F.lit(fo.UNASSIGNED), "feed_id")).alias("game_id"),
                "feed_id", "seq", "ts", "fen", "lm", "wc", "bc", F.col(board).alias("prev_fen"), F.lit(sign).alias("sign"))

        both = assigned("prior_game", "prev_fen", 1).unionByName(assigned("was_game", "was_fen", -1))
        return po.score_positions(po.suggest_moves(po.audit_moves(both), self.candidates)).drop("prev_fen")

    def _keep_moves(self, moves: DataFrame) -> None:
        """The moves of each branch, and the move log's rows for every key that a change touches."""
        store = self.store
        keys = moves.select(F.expr(utc_day("ts")).alias("day"), F.col("ts").alias("played_at"), "game_id")
        folders = {(str(r["day"]), str(r["b"])) for r in
                   keys.select("day", F.expr(bucket("game_id")).alias("b")).distinct().collect()}
        older = {(d, b) for d, b in folders if store.holds("moves", {"day": d, "bucket": b})}
        store.update("moves", moves.where("sign > 0").drop("sign"), removed=moves.where("sign < 0"))
        # Folders that were empty before hold nothing but touched keys.
        touched = store.read("moves", where=lambda f: (f["day"], f["bucket"]) in folders - older)
        if older:
            stored = store.read("moves", where=lambda f: (f["day"], f["bucket"]) in older)
            touched = touched.unionByName(stored.join(keys.select(F.col("played_at").alias("ts"), "game_id"), ["ts", "game_id"], "left_semi"))
        store.update("move_log", ml.move_log_rows_in_place(touched, store.staged), removed=keys, in_folders=not older)

    def _keep_counters(self, moves: DataFrame, events: DataFrame) -> None:
        """Differences are added to the stored counts; a game with just an event starts at 0."""
        right = F.when(F.col("is_correct"), F.col("sign")).otherwise(0).cast("long")
        changes = moves.select("game_id", (F.col("sign") - right).alias("mistakes"), right.alias("correct"))
        started = events.select("game_id", F.lit(0).cast("long").alias("mistakes"), F.lit(0).cast("long").alias("correct"))
        delta = changes.unionByName(started).groupBy("game_id").agg(F.sum("mistakes").alias("mistakes"), F.sum("correct").alias("correct"))
        self._add("counters", delta, ["mistakes", "correct"], gone=F.col("game_id").startswith(fo.UNASSIGNED))

    def _add(self, name: str, delta: DataFrame, counts: list[str], gone: Column) -> None:
        """Add ``delta`` to a table's counts; rows at 0 where ``gone`` holds are removed."""
        key = list(TABLES[name].key)
        # The stored rows of the keys in delta; an update would read the same folders.
        stored = self.store.read(name).join(delta.select(*key), key, "left_semi")
        total = stored.unionByName(delta).groupBy(*key).agg(*[F.sum(c).cast("long").alias(c) for c in counts])
        empty = gone
        for c in counts:
            empty = empty & (F.col(c) == 0)
        self.store.update(name, total.where(~empty), removed=total.where(empty))

    def _keep_games(self, moves: DataFrame, events: DataFrame) -> None:
        """The latest event of each game, and how many of its moves come before that event."""
        store = self.store
        played = moves.where(~F.col("game_id").startswith(fo.UNASSIGNED)).select("game_id", "feed_id", "seq", "sign")
        touched = played.select("game_id").union(events.select("game_id")).distinct()
        stored = store.read("games").join(touched, "game_id", "left_semi")
        latest = events.select("game_id", F.col("seq").alias("event_seq"), F.col("status_name").alias("status"), "speed", "winner",
                               F.lit(0).alias("moves_num")).unionByName(stored)
        fields = F.struct("event_seq", "status", "speed", "winner")
        now = latest.groupBy("game_id").agg(F.max(fields).alias("e"), F.sum("moves_num").alias("counted"))
        waiting = store.read("pending").join(touched, "game_id", "left_semi").withColumn("sign", F.lit(1))
        open_moves = waiting.unionByName(played).groupBy("game_id", "feed_id", "seq").agg(F.sum("sign").alias("sign"))
        due = store.staged(open_moves.join(now.select("game_id", "e.event_seq"), "game_id"))
        counted = due.where("seq < event_seq").groupBy("game_id").agg(F.sum("sign").alias("more"))
        games = now.join(counted, "game_id", "left").select(
            "game_id", "e.status", (F.col("counted") + F.coalesce("more", F.lit(0))).cast("int").alias("moves_num"),
            "e.speed", "e.winner", "e.event_seq")
        store.update("games", games)
        store.update("pending", due.where("seq >= event_seq and sign > 0"), removed=due)

    def _keep_windows(self, moves: DataFrame | None, watermark: int | None) -> None:
        """Moves per game, verdict and window; batches of the windows that are closed, corrected when these change."""
        store, before = self.store, self.store.marks.get("watermark", 0)
        after = max(before, watermark or 0)
        second = F.unix_seconds("window_start") + self.within
        newly = (second > before) & (second <= after)
        days = lambda f: before // 86_400 - 1 <= _day_number(f["day"]) <= after // 86_400
        if moves is None:
            due = store.read("windows", where=days).where(newly)
        else:
            key = list(TABLES["windows"].key)
            start = F.window("ts", f"{self.within} seconds")["start"].alias("window_start")
            delta = moves.groupBy("game_id", "is_correct", start).agg(F.sum("sign").cast("long").alias("moves")).where("moves <> 0")
            self._add("windows", delta, ["moves"], gone=F.lit(True))
            corrected = store.read("windows").join(delta.where(second <= before), key, "left_semi")
            emptied = delta.where(second <= before).select(*key, F.lit(0).cast("long").alias("moves"))
            due = store.read("windows", where=days).where(newly).unionByName(corrected).unionByName(emptied)
        due = due.groupBy("game_id", "is_correct", "window_start").agg(F.max("moves").alias("n"))
        store.update("verdict_batches", fo.in_chunks(due.where("n > 0"), self.size), removed=due)
        store.marks["watermark"] = after


def _day_number(day: str) -> int:
    return date.fromisoformat(day).toordinal() - date(1970, 1, 1).toordinal()


def read_feed_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the tables as of the last committed batch."""
    return TableStore(spark, root, TABLES).read(name)
