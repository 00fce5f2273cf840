"""Cleaning the game archive and deriving its dimension tables.

Cleaning is a chain of narrow steps (no shuffle): drop incomplete rows,
normalise labels, drop correspondence games, fold tournament types, and add
player tier, day part and a stable game ID.  Dimensions are aggregates over
the cleaned rows; all of them pre-aggregate on the map side, so a hot opening
code or player never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.functions import archive as fa
from rookery.sources.tables import ARCHIVE_COLUMNS

# Columns of a cleaned game, in output order.
CLEAN_COLUMNS = [
    "GameID", "Event", "White", "Black", "Result", "UTCDate", "UTCTime", "WhiteElo", "BlackElo",
    "ECO", "Opening", "TimeControl", "Termination", "PlayersRank", "DayPart",
]
TYPED_COLUMNS = [c for c in CLEAN_COLUMNS if c != "Opening"]


def drop_incomplete(raw: DataFrame) -> DataFrame:
    """Drop rows with a NULL in any archive column."""
    return raw.dropna("any", subset=[c for c in ARCHIVE_COLUMNS if c in raw.columns])


def normalize_labels(games: DataFrame) -> DataFrame:
    """Trim and lower-case Event, Opening and Termination."""
    return games.withColumns({c: fa.normalized(c) for c in ("Event", "Opening", "Termination")})


def exclude_correspondence(games: DataFrame) -> DataFrame:
    """Drop games whose normalised Event is exactly 'correspondence'."""
    return games.where(F.col("Event") != "correspondence")


def fold_tournaments(games: DataFrame) -> DataFrame:
    """'blitz tournament' becomes 'blitz'; other types are unchanged."""
    return games.withColumn("Event", fa.folded_type(F.col("Event")))


def with_player_tier(games: DataFrame, threshold: int = fa.EXPERT_RATING) -> DataFrame:
    """PlayersRank: 'expert' when both ratings are integers of at least ``threshold``."""
    return games.withColumn("PlayersRank", fa.player_tier(F.col("WhiteElo"), F.col("BlackElo"), threshold))


def with_day_part(games: DataFrame) -> DataFrame:
    """DayPart from UTCTime: morning, afternoon, night, or 'None' when unreadable."""
    return games.withColumn("DayPart", fa.day_part(F.col("UTCTime")))


def with_game_id(games: DataFrame) -> DataFrame:
    """GameID from the row's place in its source file (needs ``source_file``, ``source_row``)."""
    return games.withColumn("GameID", fa.stable_game_id(F.col("source_file"), F.col("source_row")))


def clean_games(raw: DataFrame, keep_moves: bool = False) -> DataFrame:
    """All cleaning steps in order; one row per kept archive row, repeats kept.

    ``raw`` must carry its source position (``read_games(..., with_position=True)``).
    The move text AN is dropped unless ``keep_moves``, so later steps never
    carry the widest column.
    """
    games = drop_incomplete(raw)
    games = normalize_labels(games)
    games = exclude_correspondence(games)
    games = fold_tournaments(games)
    games = with_player_tier(games)
    games = with_day_part(games)
    games = with_game_id(games)
    return games.select(*CLEAN_COLUMNS, *(["AN"] if keep_moves else []))


def games_by_type(games: DataFrame, types: list[str] = fa.GAME_TYPES) -> DataFrame:
    """Games of the report types, without Opening (and AN)."""
    return games.where(F.col("Event").isin(*types)).select(*TYPED_COLUMNS)


def game_moves(games: DataFrame) -> DataFrame:
    """The move text split off as (GameID, AN); the text is not parsed."""
    return games.select("GameID", "AN")


def _names_per_code(games: DataFrame) -> DataFrame:
    """Games per distinct (ECO, Opening): a hash aggregate that pre-aggregates on the map side."""
    return games.groupBy("ECO", "Opening").agg(F.count(F.lit(1)).alias("games"))


def opening_dimension(games: DataFrame) -> DataFrame:
    """One name per ECO: the smallest normalised name by code point."""
    return _names_per_code(games).groupBy("ECO").agg(F.min("Opening").alias("Opening"))


def opening_name_variants(games: DataFrame) -> DataFrame:
    """Per ECO: distinct names, games, and the name the dimension keeps."""
    return _names_per_code(games).groupBy("ECO").agg(
        F.count(F.lit(1)).alias("names"),
        F.sum("games").cast("long").alias("games"),
        F.min("Opening").alias("Opening"),
    )


def player_ratings(games: DataFrame) -> DataFrame:
    """Distinct (ELO, Name) per colour, stacked: a pair seen in both colours appears twice."""
    sides = games.select(
        F.inline(F.array(
            F.struct(F.lit("white").alias("color"), F.col("WhiteElo").alias("ELO"), F.col("White").alias("Name")),
            F.struct(F.lit("black").alias("color"), F.col("BlackElo").alias("ELO"), F.col("Black").alias("Name")),
        ))
    )
    return sides.distinct().select("ELO", "Name")


def all_games(*tables: DataFrame) -> DataFrame:
    """Stack per-type game tables, keeping duplicates."""
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out


def archive_quality(raw: DataFrame) -> DataFrame:
    """What cleaning removes or cannot read, as one row of counts.

    Identical rows are first folded into (row, copies) with one aggregate, so
    the repeat count and every per-row flag come from the same pass and a
    heavily repeated row costs one group, not one task.
    """
    folded = raw.groupBy(*ARCHIVE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    incomplete = F.lit(False)
    for c in ARCHIVE_COLUMNS:
        incomplete = incomplete | F.col(c).isNull()
    event = fa.normalized("Event")
    correspondence = ~incomplete & (event == "correspondence")
    kept = ~incomplete & ~correspondence
    folded_type = fa.folded_type(event)
    bad_rating = fa.rating("WhiteElo").isNull() | fa.rating("BlackElo").isNull()
    bad_time = fa.day_part(F.col("UTCTime")) == fa.UNREADABLE_TIME
    other_type = ~folded_type.isin(*fa.GAME_TYPES)

    def copies_where(cond):
        return F.sum(F.when(cond, F.col("copies")).otherwise(0)).cast("long")

    return folded.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("rows_read"),
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("long").alias("repeated_rows"),
        F.coalesce(copies_where(incomplete), F.lit(0)).cast("long").alias("incomplete_rows"),
        F.coalesce(copies_where(correspondence), F.lit(0)).cast("long").alias("correspondence_rows"),
        F.coalesce(copies_where(kept), F.lit(0)).cast("long").alias("kept_rows"),
        F.coalesce(copies_where(kept & bad_rating), F.lit(0)).cast("long").alias("unreadable_rating_rows"),
        F.coalesce(copies_where(kept & bad_time), F.lit(0)).cast("long").alias("unreadable_time_rows"),
        F.coalesce(copies_where(kept & other_type), F.lit(0)).cast("long").alias("other_type_rows"),
    )
