"""Player records, rankings, pairings and ratings over cleaned games.

Each game is turned into one row per side with ``inline`` (no join back to a
players table), so a player's counts are a plain aggregate that
pre-aggregates on the map side even for the busiest handles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rookery.functions import archive as fa
from rookery.operators.sequence import DEFAULT_ROWS_PER_CHUNK, prior_values


def _sides(games: DataFrame, color: str, *kept: str) -> DataFrame:
    """One row per (game, side): Name, won, lost for the requested colour(s), and columns of the game."""
    white = F.struct(
        F.col("White").alias("Name"),
        (F.col("Result") == "1-0").alias("won"),
        (F.col("Result") == "0-1").alias("lost"),
    )
    black = F.struct(
        F.col("Black").alias("Name"),
        (F.col("Result") == "0-1").alias("won"),
        (F.col("Result") == "1-0").alias("lost"),
    )
    chosen = {"white": [white], "black": [black], "both": [white, black]}[color]
    return games.select(*kept, F.inline(F.array(*chosen)))


def player_records(games: DataFrame, game_type: str = "blitz", color: str = "white") -> DataFrame:
    """Games, wins and losses per player for one game type and colour ('white', 'black', 'both')."""
    sides = _sides(games.where(F.col("Event") == game_type), color)
    return sides.groupBy("Name").agg(
        F.count(F.lit(1)).alias("played_games"),
        F.count_if("won").cast("long").alias("won_games"),
        F.count_if("lost").cast("long").alias("lost_games"),
    )


def player_games(players: DataFrame, games: DataFrame, color: str = "white") -> DataFrame:
    """Games played by the listed players in the given colour (a semi join on the name),
    so a player listed with several ratings never multiplies a game."""
    side = "White" if color == "white" else "Black"
    names = players.select(F.col("Name").alias(side))
    return games.join(names, side, "left_semi")


def top_players(games: DataFrame, game_type: str = "blitz", k: int = 10) -> DataFrame:
    """The k best players: most wins over both colours, then fewest losses, then name."""
    order = [F.col("won_games").desc(), F.col("lost_games").asc(), F.col("Name").asc()]
    top = player_records(games, game_type, "both").orderBy(*order).limit(k)
    ranked = top.withColumn("pos", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("pos", "Name", "won_games", "lost_games", "played_games")


def head_to_head(typed_games: DataFrame) -> DataFrame:
    """Results per unordered pair of different players who met."""
    a = F.least("White", "Black")
    b = F.greatest("White", "Black")
    white_won, black_won = F.col("Result") == "1-0", F.col("Result") == "0-1"
    a_is_white = F.col("White") == a
    games = typed_games.where(F.col("White") != F.col("Black")).select(
        a.alias("player_a"), b.alias("player_b"),
        ((a_is_white & white_won) | (~a_is_white & black_won)).alias("a_won"),
        ((a_is_white & black_won) | (~a_is_white & white_won)).alias("b_won"),
        (F.col("Result") == "1/2-1/2").alias("draw"),
    )
    return games.groupBy("player_a", "player_b").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if("a_won").cast("long").alias("a_wins"),
        F.count_if("b_won").cast("long").alias("b_wins"),
        F.count_if("draw").cast("long").alias("draws"),
    )


def player_latest_rating(games: DataFrame) -> DataFrame:
    """Each player's observations, latest start time and the rating seen then (highest on a tie)."""
    started = fa.start_time(F.col("UTCDate"), F.col("UTCTime"))
    obs = games.select(F.inline(F.array(
        F.struct(F.col("White").alias("Name"), fa.rating("WhiteElo").alias("rating"), started.alias("at")),
        F.struct(F.col("Black").alias("Name"), fa.rating("BlackElo").alias("rating"), started.alias("at")),
    ))).where(F.col("rating").isNotNull() & F.col("at").isNotNull())
    # Two hash aggregates with fixed-width buffers: per (Name, time) the highest rating,
    # then per Name the rating at the latest time.
    per_time = obs.groupBy("Name", "at").agg(F.count(F.lit(1)).alias("n"), F.max("rating").alias("best"))
    return per_time.groupBy("Name").agg(
        F.sum("n").cast("long").alias("games"),
        F.max("at").alias("last_played"),
        F.max_by("best", "at").alias("rating"),
    )


def player_opening_repertoire(typed_games: DataFrame, k: int = 3) -> DataFrame:
    """Each White player's k most played codes, ties by ECO; a per-group top-k."""
    counts = typed_games.groupBy(F.col("White").alias("Name"), "ECO").agg(F.count(F.lit(1)).alias("games"))
    w = Window.partitionBy("Name").orderBy(F.col("games").desc(), F.col("ECO"))
    ranked = counts.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= k)
    return ranked.select("Name", "pos", "ECO", "games")


def player_sessions(games: DataFrame, gap_minutes: int = 60, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Each player's games grouped into sittings: a longer pause than ``gap_minutes`` between starts begins a new one.

    Games without a readable start are skipped.  A busy player's games are cut into
    slices of ``rows_per_chunk`` start times; a start looks up the one before it, and then
    the latest one that began a session, across slices.
    """
    start = fa.start_seconds("UTCDate", "UTCTime")
    entries = _sides(games.withColumn("Start", start), "both", "Start").where("Start is not null")
    starts = entries.groupBy("Name", "Start").agg(
        F.count(F.lit(1)).alias("games"), F.count_if("won").alias("won_games"), F.count_if("lost").alias("lost_games"))
    after = prior_values(starts, ["Name"], ["Start"], F.col("Start"), {"before": (F.lit(True), F.col("Start"))}, rows_per_chunk)
    opens = F.coalesce(F.col("Start") - F.col("before") > gap_minutes * 60, F.lit(True))
    marked = after.withColumn("opens", opens)
    placed = prior_values(marked, ["Name"], ["Start"], F.col("Start"), {"opened": (F.col("opens"), F.col("Start"))}, rows_per_chunk)
    first = F.when(F.col("opens"), F.col("Start")).otherwise(F.col("opened"))
    sessions = placed.groupBy("Name", first.alias("first")).agg(
        F.max("Start").alias("last"), *[F.sum(c).cast("long").alias(c) for c in ("games", "won_games", "lost_games")])
    return sessions.select("Name", F.timestamp_seconds("first").alias("first_start"), F.timestamp_seconds("last").alias("last_start"),
                           "games", "won_games", "lost_games")
