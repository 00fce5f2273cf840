"""Batch jobs over a game archive, one function per report.

Every function takes a SparkSession and the folder holding the input tables
and returns a DataFrame; the zone-writing jobs also write their tables under
the session's shared folder (see ``rookery.workspace``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rookery.operators import archive as ops
from rookery.operators import moves as mv
from rookery.operators import players as pl
from rookery.operators import reports as rp
from rookery.operators import strengths as st
from rookery.sources import tables, zones
from rookery.workspace import derived_table, job_folder, table_path, written_aside

CURATED_REPORTS = [
    "day_part_games_stats", "openings_played_blitz", "openings_played_bullet",
    "openings_played_classical", "ranked_openings",
]

# Typed schemas of the curated reports, used to restore types on export.
_LONG, _DOUBLE, _STR, _INT = T.LongType(), T.DoubleType(), T.StringType(), T.IntegerType()
_OPENING_REPORT = [
    ("ECO", _STR), ("played_times", _LONG), ("black_wins", _LONG), ("draw_count", _LONG),
    ("white_wins", _LONG), ("time_forfeit", _LONG), ("Opening", _STR), ("game_type", _STR),
    ("white_success_rate", _DOUBLE), ("black_success_rate", _DOUBLE), ("time_forfeit_rate", _DOUBLE),
]
REPORT_TYPES = {
    "day_part_games_stats": [
        ("DayPart", _STR), ("times_played_blitz", _LONG), ("times_played_bullet", _LONG),
        ("times_played_classical", _LONG), ("total_played", _LONG),
    ],
    "openings_played_blitz": _OPENING_REPORT,
    "openings_played_bullet": _OPENING_REPORT,
    "openings_played_classical": _OPENING_REPORT,
    "ranked_openings": [
        ("ECO", _STR), ("PlayersRank", _STR), ("total_played", _LONG), ("rank", _LONG), ("Opening", _STR),
    ],
}


def cleaned_games(spark: SparkSession, data_dir: str, keep_moves: bool = False) -> DataFrame:
    """The archive of ``data_dir`` cleaned.

    Without the move text, this is a derived table written once per archive
    version: cleaning must read every column (a row with any NULL is dropped),
    including the wide move text, but the reports afterwards scan only the few
    columns they use.  With ``keep_moves`` the raw archive is cleaned on the fly.
    """
    source = table_path(data_dir, "game_archive")
    if keep_moves:
        return ops.clean_games(tables.read_games(spark, source, with_position=True), keep_moves=True)
    return derived_table(
        spark, [source], "clean_games",
        lambda: ops.clean_games(tables.read_games(spark, source, with_position=True)),
    )


def typed_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned games of blitz, bullet and classical."""
    return ops.games_by_type(cleaned_games(spark, data_dir))


# ---------------------------------------------------------------- dimensions


def opening_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One opening name per ECO code from all kept games."""
    return ops.opening_dimension(cleaned_games(spark, data_dir))


def player_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (ELO, Name) per colour, stacked."""
    return ops.player_ratings(cleaned_games(spark, data_dir))


def game_move_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """GameID and the untouched move text of every kept game."""
    return ops.game_moves(cleaned_games(spark, data_dir, keep_moves=True))


def archive_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of what cleaning removes or cannot read."""
    return ops.archive_quality(tables.read_games(spark, table_path(data_dir, "game_archive")))


def opening_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names per opening code and the one the dimension keeps."""
    return ops.opening_name_variants(cleaned_games(spark, data_dir))


def games_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the blitz, bullet and classical games as one table split by Event; return it."""
    target = job_folder(spark, data_dir, "transformed", "games_by_type")
    zones.write_table(typed_games(spark, data_dir), target, partition_by=["Event"])
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ops.TYPED_COLUMNS])
    return spark.read.schema(schema).parquet(target).select(*ops.TYPED_COLUMNS)


# ---------------------------------------------------------------- opening reports


def opening_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening report per type for openings with every outcome."""
    return rp.opening_report(cleaned_games(spark, data_dir), complete_only=True)


def opening_stats_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening report per type without the completeness filter."""
    return rp.opening_report(cleaned_games(spark, data_dir), complete_only=False)


def sorted_opening_report(spark: SparkSession, data_dir: str, game_type: str = "blitz") -> DataFrame:
    """One type's opening report ordered by White's success rate, lowest first."""
    return rp.sorted_opening_report(opening_stats(spark, data_dir), game_type)


def best_worst_openings(spark: SparkSession, data_dir: str, game_type: str = "blitz",
                        color: str = "white", k: int = 10) -> DataFrame:
    """The k best and k worst openings of a type for a colour."""
    return rp.best_worst_openings(opening_stats(spark, data_dir), game_type, color, k)


def forfeit_risk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Openings ranked by time-forfeit rate within each type."""
    return rp.forfeit_risk_rank(opening_stats(spark, data_dir))


def opening_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games per type for openings complete in all three types."""
    return rp.opening_popularity(opening_stats(spark, data_dir))


def tier_opening_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (ECO, tier) pairs with the opening's overall total."""
    games = cleaned_games(spark, data_dir)
    popularity = rp.opening_popularity(rp.opening_report(games))
    return rp.tier_opening_pairs(ops.games_by_type(games), popularity)


def ranked_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Openings ranked within each tier by overall total, least played first."""
    games = cleaned_games(spark, data_dir)
    popularity = rp.opening_popularity(rp.opening_report(games))
    pairs = rp.tier_opening_pairs(ops.games_by_type(games), popularity)
    return rp.ranked_openings(pairs, ops.opening_dimension(games))


def tier_popularity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Openings ranked by games within each tier, most played first."""
    games = cleaned_games(spark, data_dir)
    return rp.tier_popularity_rank(ops.games_by_type(games), ops.opening_dimension(games))


def opening_success_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results and success rates per type, tier and opening."""
    return rp.opening_success_by_tier(typed_games(spark, data_dir))


def opening_trend_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily games per opening and type with their share of the day."""
    return rp.opening_trend_by_day(typed_games(spark, data_dir))


# ---------------------------------------------------------------- day parts


def day_part_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games per part of the day, per type and in total."""
    return rp.day_part_counts(typed_games(spark, data_dir))


def day_part_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of games over opening codes within type and day part."""
    return rp.day_part_running_count(typed_games(spark, data_dir))


def day_part_first_opening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day part's first-code counts joined across the three types."""
    return rp.day_part_first_opening(rp.day_part_running_count(typed_games(spark, data_dir)))


def forfeit_rate_by_day_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-forfeit rate per type and day part."""
    return rp.forfeit_rate_by_day_part(typed_games(spark, data_dir))


# ---------------------------------------------------------------- players and ratings


def player_records(spark: SparkSession, data_dir: str, game_type: str = "blitz", color: str = "white") -> DataFrame:
    """Games, wins and losses per player for a type and colour."""
    return pl.player_records(cleaned_games(spark, data_dir), game_type, color)


def top_players(spark: SparkSession, data_dir: str, game_type: str = "blitz", k: int = 10) -> DataFrame:
    """The k best players of a type by wins over both colours."""
    return pl.top_players(cleaned_games(spark, data_dir), game_type, k)


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results between each pair of players who met."""
    return pl.head_to_head(typed_games(spark, data_dir))


def player_latest_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's most recent rating."""
    return pl.player_latest_rating(cleaned_games(spark, data_dir))


def player_opening_repertoire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each White player's three most played codes."""
    return pl.player_opening_repertoire(typed_games(spark, data_dir))


def color_win_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """White-to-Black win ratio per game type."""
    return rp.color_win_ratio(typed_games(spark, data_dir))


def rating_distribution(spark: SparkSession, data_dir: str, width: int = 100) -> DataFrame:
    """Histogram of distinct (Name, ELO) pairs in rating buckets."""
    return rp.rating_distribution(ops.player_ratings(cleaned_games(spark, data_dir)), width)


def rating_gap_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results by rating difference per type."""
    return rp.rating_gap_outcomes(typed_games(spark, data_dir))


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct players per type."""
    return rp.approx_distinct_players(typed_games(spark, data_dir))


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate rating quartiles per type."""
    return rp.approx_rating_quantiles(typed_games(spark, data_dir))


# ---------------------------------------------------------------- zone jobs


def run_transform(spark: SparkSession, games: DataFrame, root: str, fmt: str = "parquet") -> None:
    """Write the transformed zone from cleaned games that still carry AN."""
    zones.write_zone(
        {
            "openings": ops.opening_dimension(games),
            "game_moves": ops.game_moves(games),
            "games": ops.games_by_type(games),
            "players": ops.player_ratings(games),
        },
        root, fmt, partition_by={"games": ["Event"]},
    )


def run_curate(spark: SparkSession, transformed: str, curated: str, fmt: str = "parquet",
               curated_fmt: str = "csv") -> DataFrame:
    """Build the five curated reports from the transformed zone and write them as text.

    Returns the three opening reports together.
    """
    typed_schema = T.StructType([T.StructField(c, T.StringType()) for c in ops.TYPED_COLUMNS])
    typed = zones.read_zone(spark, transformed, "games", typed_schema, fmt).select(*ops.TYPED_COLUMNS)
    openings = zones.read_zone(
        spark, transformed, "openings",
        T.StructType([T.StructField("ECO", T.StringType()), T.StructField("Opening", T.StringType())]), fmt,
    )
    report = rp.opening_report(typed.withColumn("Opening", F.lit(None).cast("string")))
    report = report.drop("Opening").join(openings, "ECO").select(*rp.OPENING_REPORT_COLUMNS)
    popularity = rp.opening_popularity(report)
    ranked = rp.ranked_openings(rp.tier_opening_pairs(typed, popularity), openings)
    outputs = {f"openings_played_{t}": report.where(F.col("game_type") == t) for t in ("blitz", "bullet", "classical")}
    outputs["day_part_games_stats"] = rp.day_part_counts(typed)
    outputs["ranked_openings"] = ranked
    zones.write_zone(outputs, curated, curated_fmt)
    return report


def run_export(spark: SparkSession, curated: str, documents: str, curated_fmt: str = "csv",
               doc_fmt: str = "json") -> DataFrame:
    """Read the curated reports as text, restore their types and replace the collections.

    Returns one row per collection with the number of documents written.
    """
    reports = {}
    for name in CURATED_REPORTS:
        columns = REPORT_TYPES[name]
        as_text = T.StructType([T.StructField(c, T.StringType()) for c, _ in columns])
        text = zones.read_zone(spark, curated, name, as_text, curated_fmt)
        reports[name] = cast_report(text, columns)
    zones.export_documents(reports, documents, doc_fmt)
    counts = None
    for name in CURATED_REPORTS:
        one = spark.read.text(f"{documents}/{name}")
        row = one.agg(F.count(F.lit(1)).alias("documents")).select(F.lit(name).alias("collection"), "documents")
        counts = row if counts is None else counts.unionByName(row)
    return counts


def cast_report(text: DataFrame, columns: list[tuple[str, T.DataType]]) -> DataFrame:
    """Restore a report read as text: counts and ranks as long, rates as double."""
    return text.select(*[F.col(c).try_cast(t).alias(c) for c, t in columns])


def archive_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the archive, write the transformed zone, and return the cleaned games."""
    games = cleaned_games(spark, data_dir, keep_moves=True)
    run_transform(spark, games, job_folder(spark, data_dir, "transformed"))
    return games.select(*ops.CLEAN_COLUMNS)


def archive_curate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the transformed zone, then build and write the five curated reports."""
    games = cleaned_games(spark, data_dir, keep_moves=True)
    transformed = job_folder(spark, data_dir, "transformed")
    run_transform(spark, games, transformed)
    return run_curate(spark, transformed, job_folder(spark, data_dir, "curated"))


def report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate, then read the reports back as text and replace the five collections."""
    archive_curate(spark, data_dir)
    return run_export(spark, job_folder(spark, data_dir, "curated"), job_folder(spark, data_dir, "documents"))


def archive_to_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw archive to transformed zone, curated reports and exported collections in one run."""
    return report_export(spark, data_dir)


# ---------------------------------------------------------------- further archive reports


def termination_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """How games end per game type."""
    return rp.termination_by_type(typed_games(spark, data_dir))


def game_length_by_opening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Game length in moves per game type and opening, from the whole move texts."""
    games = cleaned_games(spark, data_dir, keep_moves=True)
    return rp.game_length_by_opening(games.where(F.col("Event").isin("blitz", "bullet", "classical")))


def time_control_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results and time forfeits per game type and time control."""
    return rp.time_control_outcomes(typed_games(spark, data_dir))


# ---------------------------------------------------------------- moves, sessions and strengths


def archive_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single moves of every kept game with the evaluations and clocks noted on them."""
    return mv.archive_moves(cleaned_games(spark, data_dir, keep_moves=True))


def opening_explorer(spark: SparkSession, data_dir: str, min_games: int = 10) -> DataFrame:
    """Every line of play that at least ``min_games`` games begin with, and how it scored."""
    source = table_path(data_dir, "game_archive")
    games = cleaned_games(spark, data_dir, keep_moves=True).where(F.col("Event").isin("blitz", "bullet", "classical"))
    lines = derived_table(spark, [source], "played_lines", lambda: mv.played_lines(games))
    return mv.opening_explorer(lines, lambda rows: written_aside(spark, rows), min_games)


def player_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's games grouped into sittings."""
    return pl.player_sessions(typed_games(spark, data_dir))


def player_strengths(spark: SparkSession, data_dir: str, game_type: str = "blitz") -> DataFrame:
    """Strengths of all players of a game type from whom they beat."""
    games = cleaned_games(spark, data_dir).where(F.col("Event") == game_type)
    return st.player_strengths(games, lambda rows: written_aside(spark, rows))
