"""Feed lines to routed messages, typed moves and events, and per-game state.

A feed line is ``(feed_id, seq, ts, payload)``.  Rows with the same
``(feed_id, seq)`` are copies of one line and count once.  Payloads are
parsed once into VARIANT; routing, decoding and validation are built-in
expressions over it.  Everything that depends on earlier lines (the game a
move belongs to, the position it was played from) goes through
``sequence.prior_values``, so a busy feed never sits in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rookery.functions import feed as ff
from rookery.operators.sequence import DEFAULT_ROWS_PER_CHUNK, prior_values, sliced

UNASSIGNED = "unassigned:"

MOVE_COLUMNS = ["feed_id", "seq", "ts", "fen", "lm", "wc", "bc"]
EVENT_COLUMNS = ["feed_id", "seq", "ts", "game_id", "fen", "speed", "status_id", "status_name", "winner"]


def distinct_lines(feed: DataFrame) -> DataFrame:
    """One row per (feed_id, seq): rows with the same feed and seq are copies of one line,
    so a hash ``distinct`` over the four columns collapses them without sorting."""
    return feed.select("feed_id", "seq", "ts", "payload").distinct()


def messages(feed: DataFrame) -> DataFrame:
    """Every distinct line with its route and decoded fields."""
    return decoded(distinct_lines(feed))


def decoded(feed: DataFrame) -> DataFrame:
    """Lines as they come, copies included, with their route and decoded fields.

    ``kind`` is 'malformed' (blank or not JSON), 'move' or 'event';
    ``move_ok`` / ``event_ok`` mark moves and events that decode.
    """
    lines = feed.select("feed_id", "seq", "ts", ff.parsed(F.col("payload")).alias("v"))
    v = F.col("v")
    kind = F.when(v.isNull(), F.lit("malformed")).when(ff.is_move(v), F.lit("move")).otherwise(F.lit("event"))

    def unless_move(field: Column) -> Column:
        # A move has no other keys than its own, so they need no search.
        return F.when(F.col("kind") != "move", field)

    fields = lines.withColumn("kind", kind).select(
        "feed_id", "seq", "ts", "kind",
        ff.string_at(v, "$.fen").alias("fen"),
        ff.string_at(v, "$.lm").alias("lm"),
        ff.clock_at(v, "$.wc").alias("wc"),
        ff.clock_at(v, "$.bc").alias("bc"),
        unless_move(ff.string_at(v, "$.id")).alias("game_id"),
        unless_move(ff.string_at(v, "$.speed")).alias("speed"),
        unless_move(ff.integer_at(v, "$.status.id")).alias("status_id"),
        unless_move(ff.string_at(v, "$.status.name")).alias("status_name"),
        F.coalesce(unless_move(ff.winner_at(v)), F.lit("none")).alias("winner"),
        unless_move(ff.is_object(v)).alias("is_object"),
    )
    move_ok = (F.col("kind") == "move") & F.col("fen").isNotNull() & F.col("wc").isNotNull() & F.col("bc").isNotNull()
    event_ok = (
        (F.col("kind") == "event") & F.col("is_object") & F.col("game_id").isNotNull() & F.col("fen").isNotNull()
        & F.col("speed").isNotNull() & F.col("status_id").isNotNull() & F.col("status_name").isNotNull()
    )
    return fields.withColumns({
        "move_ok": F.coalesce(move_ok, F.lit(False)),
        "event_ok": F.coalesce(event_ok, F.lit(False)),
    }).drop("is_object")


def drop_malformed(feed: DataFrame) -> DataFrame:
    """Keep lines whose payload is JSON; blank and broken lines go."""
    return feed.where(ff.parsed(F.col("payload")).isNotNull())


def stamp_moves(moves: DataFrame, clock: str = "ts") -> DataFrame:
    """Add ``played_at`` (the capture time) and ``day`` (its UTC date)."""
    return moves.withColumns({"played_at": F.col(clock), "day": ff.utc_day(F.col(clock))})


def branch_moves(checked_moves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split checked moves into (possible, impossible)."""
    return checked_moves.where(F.col("is_correct")), checked_moves.where(~F.col("is_correct"))


def route_feed(feed: DataFrame) -> DataFrame:
    """Kept lines, each once, with their topic."""
    return routed(distinct_lines(feed))


def routed(lines: DataFrame) -> DataFrame:
    """JSON lines with their topic: 'game-moves' for moves, 'game-events' for other JSON."""
    v = ff.parsed(F.col("payload"))
    topic = F.when(ff.is_move(v), F.lit(ff.MOVES_TOPIC)).otherwise(F.lit(ff.EVENTS_TOPIC))
    return lines.where(v.isNotNull()).select("feed_id", "seq", "ts", topic.alias("topic"), "payload")


def decode_moves(msgs: DataFrame) -> DataFrame:
    """Valid moves: position and both clocks present; lm may be NULL."""
    return msgs.where("move_ok").select(*MOVE_COLUMNS)


def decode_events(msgs: DataFrame) -> DataFrame:
    """Valid game events with id, fen, speed, status id and name; winner defaults to 'none'."""
    return msgs.where("event_ok").select(*EVENT_COLUMNS)


def sequenced(msgs: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK, copies: bool = False) -> DataFrame:
    """Distinct lines in feed order with, for each, the game of the latest earlier valid event
    (``prior_game``) and the position of the nearest earlier valid line (``prev_fen``).

    Validity is a condition of the carried values rather than a filter in
    front of them, so the payload parse is never copied into a pushed-down
    predicate.  With ``copies`` lines may occur more than once in ``msgs``.
    """
    valid = F.col("move_ok") | F.col("event_ok")
    return prior_values(
        msgs, ["feed_id"], ["seq"], F.col("seq"),
        {
            "prior_game": (F.col("event_ok"), F.col("game_id")),
            "prev_fen": (valid, F.col("fen")),
        },
        rows_per_chunk, copies,
    )


def attach_game(msgs: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Valid moves with their game, previous position and whether an event preceded them.

    A move before any valid event of its feed gets 'unassigned:<feed_id>'.
    """
    seq = sequenced(msgs, rows_per_chunk).where("move_ok")
    return seq.select(
        "feed_id", "seq", "ts",
        F.coalesce(F.col("prior_game"), F.concat(F.lit(UNASSIGNED), F.col("feed_id"))).alias("game_id"),
        "fen", "lm", "wc", "bc", "prev_fen",
        F.col("prior_game").isNotNull().alias("has_game"),
    )


def game_changes(events: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Events whose game differs from the feed's previous valid event (or that come first)."""
    with_prev = prior_values(
        events, ["feed_id"], ["seq"], F.col("seq"), {"prev_game": (F.lit(True), F.col("game_id"))}, rows_per_chunk
    )
    changed = with_prev.where(F.col("prev_game").isNull() | (F.col("prev_game") != F.col("game_id")))
    return changed.select("feed_id", "seq", "ts", "game_id", "status_name")


def moves_per_game(moves: DataFrame) -> DataFrame:
    """Valid moves per game, impossible ones included."""
    return moves.groupBy("game_id").agg(F.count(F.lit(1)).alias("moves"))


def orphan_moves(moves: DataFrame) -> DataFrame:
    """Moves that arrive before any valid event of their feed."""
    return moves.where(~F.col("has_game")).select("feed_id", "seq", "ts", "fen", "lm")


def game_summaries(events: DataFrame, moves: DataFrame) -> DataFrame:
    """One row per game with a valid event: the latest event's status, speed and winner, and
    ``moves_num``, the game's valid moves sequenced before that event."""
    latest = events.groupBy("game_id").agg(
        F.max(F.struct("seq", "status_name", "speed", "winner")).alias("e")
    ).select("game_id", F.col("e.seq").alias("event_seq"), F.col("e.status_name").alias("status"),
             F.col("e.speed").alias("speed"), F.col("e.winner").alias("winner"))
    counted = moves.select("game_id", F.col("seq").alias("move_seq")).join(latest.select("game_id", "event_seq"), "game_id")
    before = counted.groupBy("game_id").agg(
        F.count_if(F.col("move_seq") < F.col("event_seq")).cast("int").alias("moves_num")
    )
    out = latest.join(before, "game_id", "left")
    return out.select(
        "game_id", "status", F.coalesce("moves_num", F.lit(0)).cast("int").alias("moves_num"), "speed", "winner"
    )


def game_counters(events: DataFrame, checked_moves: DataFrame) -> DataFrame:
    """Possible and impossible moves per game; a game with only events counts 0 and 0."""
    from_moves = checked_moves.select("game_id", F.col("is_correct").cast("int").alias("ok"), F.lit(1).alias("n"))
    from_events = events.select("game_id", F.lit(0).alias("ok"), F.lit(0).alias("n"))
    both = from_moves.unionByName(from_events)
    return both.groupBy("game_id").agg(
        (F.sum("n") - F.sum("ok")).cast("long").alias("mistakes"),
        F.sum("ok").cast("long").alias("correct"),
    )


def in_chunks(windows: DataFrame, size: int = 15) -> DataFrame:
    """Split each window's move count ``n`` into chunks of at most ``size``."""
    chunks = windows.select(
        "game_id", "is_correct", "window_start", "n",
        F.explode(F.sequence(F.lit(1), F.ceil(F.col("n") / F.lit(size)).cast("int"))).alias("chunk"),
    )
    return chunks.select(
        "game_id", "is_correct", "window_start", "chunk",
        F.least(F.lit(size).cast("long"), F.col("n") - (F.col("chunk") - 1) * size).alias("moves"),
    )


def verdict_batches(checked_moves: DataFrame, size: int = 15, within: str = "5 seconds") -> DataFrame:
    """Per game, verdict and time window, the move count split into chunks of at most ``size``."""
    start = F.window("ts", within)["start"].alias("window_start")
    return in_chunks(checked_moves.groupBy("game_id", "is_correct", start).agg(F.count(F.lit(1)).alias("n")), size)


def feed_game_timeline(events: DataFrame, moves: DataFrame) -> DataFrame:
    """Per game with a valid event: its feed, first and last time, moves, events and final status."""
    ev = events.select("game_id", "feed_id", "seq", "ts", "status_name", F.lit(1).alias("is_event"))
    mv = moves.where("has_game").select(
        "game_id", "feed_id", "seq", "ts", F.lit(None).cast("string").alias("status_name"), F.lit(0).alias("is_event")
    )
    both = ev.unionByName(mv)
    agg = both.groupBy("game_id").agg(
        F.min("feed_id").alias("feed_id"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_if(F.col("is_event") == 0).cast("long").alias("moves"),
        F.count_if(F.col("is_event") == 1).cast("long").alias("events"),
        F.max(F.when(F.col("is_event") == 1, F.struct("seq", "status_name"))).alias("last_event"),
        F.max("is_event").alias("has_event"),
    ).where(F.col("has_event") == 1)
    return agg.select(
        "game_id", "feed_id", "first_ts", "last_ts", "moves", "events",
        F.col("last_event.status_name").alias("final_status"),
        (F.col("last_event.status_name") != "started").alias("ended"),
    )


def clock_usage_per_game(moves: DataFrame) -> DataFrame:
    """Per game: moves, and seconds each side used from the first to the last move."""
    agg = moves.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("moves"),
        (F.min_by("wc", "seq") - F.max_by("wc", "seq")).cast("int").alias("white_used"),
        (F.min_by("bc", "seq") - F.max_by("bc", "seq")).cast("int").alias("black_used"),
    )
    return agg.select("game_id", "moves", "white_used", "black_used")


def late_rejects(feed_with_position: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
                 keep: list[str] | None = None) -> DataFrame:
    """Stored rows that arrive after a row of the same feed with an equal or higher seq.

    Arrival order is the stored position ``(stored_file, stored_row)``.  The
    running maximum of seq over earlier rows is built like
    ``sequence.prior_values``: within position chunks, plus a carry from the
    chunks before.  ``reason`` is 'repeat' when an earlier row has the same
    seq, else 'late'.
    """
    chunk = ["feed_id", "stored_file", "_chunk"]
    chunked = sliced(feed_with_position, ["feed_id", "stored_file"], F.col("stored_row"), rows_per_chunk)
    inside = Window.partitionBy(*chunk).orderBy("stored_row").rowsBetween(Window.unboundedPreceding, -1)
    summary = chunked.groupBy(*chunk).agg(F.max("seq").alias("_chunk_max"))
    chunked = chunked.repartition(*chunk).withColumn("_max_in", F.max("seq").over(inside))
    before = Window.partitionBy("feed_id").orderBy("stored_file", "_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*chunk, F.max("_chunk_max").over(before).alias("_max_before"))
    prior = chunked.join(carry, chunk, "left").withColumn(
        "_prior_max", F.greatest("_max_in", "_max_before")
    )
    rejected = prior.where(F.col("_prior_max") >= F.col("seq"))
    first_seen = feed_with_position.groupBy("feed_id", "seq").agg(
        F.min(F.struct("stored_file", "stored_row")).alias("_first")
    )
    labeled = rejected.join(first_seen, ["feed_id", "seq"]).withColumn(
        "reason",
        F.when(F.struct("stored_file", "stored_row") > F.col("_first"), F.lit("repeat")).otherwise(F.lit("late")),
    )
    return labeled.select("feed_id", "seq", "ts", "reason", *(keep or []))


def feed_quality(feed: DataFrame, msgs: DataFrame, moves: DataFrame, rejects: DataFrame) -> DataFrame:
    """Per feed: stored rows, repeats, malformed lines, moves, events, invalid ones, orphans, late rows."""
    stored = feed.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("stored_rows"), F.count_distinct("seq").alias("distinct_seq")
    ).select("feed_id", "stored_rows", (F.col("stored_rows") - F.col("distinct_seq")).alias("repeat_rows"))
    kinds = msgs.groupBy("feed_id").agg(
        F.count_if(F.col("kind") == "malformed").cast("long").alias("malformed"),
        F.count_if(F.col("kind") == "move").cast("long").alias("moves"),
        F.count_if(F.col("kind") == "event").cast("long").alias("events"),
        F.count_if((F.col("kind") == "move") & ~F.col("move_ok")).cast("long").alias("invalid_moves"),
        F.count_if((F.col("kind") == "event") & ~F.col("event_ok")).cast("long").alias("invalid_events"),
    )
    orphans = moves.groupBy("feed_id").agg(F.count_if(~F.col("has_game")).cast("long").alias("orphan_moves"))
    late = rejects.groupBy("feed_id").agg(F.count_if(F.col("reason") == "late").cast("long").alias("late_rows"))
    out = stored.join(kinds, "feed_id", "left").join(orphans, "feed_id", "left").join(late, "feed_id", "left")
    counts = ["malformed", "moves", "events", "invalid_moves", "invalid_events", "orphan_moves", "late_rows"]
    return out.select(
        "feed_id", "stored_rows", "repeat_rows",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
    )


def speed_winner_counts(summaries: DataFrame) -> DataFrame:
    """Game summaries per (speed, winner)."""
    return summaries.groupBy("speed", "winner").agg(F.count(F.lit(1)).alias("games"))
