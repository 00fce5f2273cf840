"""Opening, day-part, tier and rating reports over cleaned games.

The opening reports for all game types come from one scan: a hash aggregate
keyed by (ECO, name) with conditional counts per type, pre-aggregated on the
map side, then a small aggregate per ECO that also picks the name, instead of
one aggregate and four joins per type.  Windows (ranks, running counts) only ever run over aggregated rows,
whose size is bounded by the number of opening codes, never over games.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rookery.functions import archive as fa

OUTCOME_COLUMNS = ["played_times", "black_wins", "draw_count", "white_wins", "time_forfeit"]
OPENING_REPORT_COLUMNS = [
    "ECO", *OUTCOME_COLUMNS, "Opening", "game_type",
    "white_success_rate", "black_success_rate", "time_forfeit_rate",
]


def _count_if(cond) -> F.Column:
    return F.count_if(cond).cast("long")


def _rate(num: str, den: str) -> F.Column:
    return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))


def opening_outcomes(games: DataFrame, types: list[str] = fa.GAME_TYPES) -> DataFrame:
    """Per game type and ECO: all games, White wins, Black wins, draws and time forfeits,
    plus the opening's dimension name, in one aggregate over cleaned games of any type.

    The name is the smallest normalised Opening over *all* kept games of the
    code, so the dimension needs no join; a type's row exists only when the
    code has games of that type.
    """
    event, result = F.col("Event"), F.col("Result")
    forfeit = F.col("Termination") == "time forfeit"
    per_type = []
    for t in types:
        is_t = event == t
        per_type += [
            _count_if(is_t).alias(f"{t}__played_times"),
            _count_if(is_t & (result == "0-1")).alias(f"{t}__black_wins"),
            _count_if(is_t & (result == "1/2-1/2")).alias(f"{t}__draw_count"),
            _count_if(is_t & (result == "1-0")).alias(f"{t}__white_wins"),
            _count_if(is_t & forfeit).alias(f"{t}__time_forfeit"),
        ]
    # Count per (ECO, name) first: long-only buffers keep this a hash aggregate with
    # map-side partial counts; the name minimum then runs over that small result.
    fine = games.groupBy("ECO", "Opening").agg(*per_type)
    sums = [F.sum(f"{t}__{c}").cast("long").alias(f"{t}__{c}") for t in types for c in OUTCOME_COLUMNS]
    wide = fine.groupBy("ECO").agg(F.min("Opening").alias("Opening"), *sums)
    rows = F.array(*[
        F.struct(
            F.lit(t).alias("game_type"),
            *[F.col(f"{t}__{c}").alias(c) for c in OUTCOME_COLUMNS],
        )
        for t in types
    ])
    long = wide.select("ECO", "Opening", F.inline(rows))
    return long.where(F.col("played_times") > 0)


def opening_report(games: DataFrame, complete_only: bool = True) -> DataFrame:
    """The opening report per game type: outcomes, name and success and forfeit rates.

    ``complete_only`` keeps only openings with at least one White win, Black
    win, draw and time forfeit in that type, as the curated report does.
    """
    out = opening_outcomes(games)
    if complete_only:
        out = out.where(
            (F.col("white_wins") > 0) & (F.col("black_wins") > 0)
            & (F.col("draw_count") > 0) & (F.col("time_forfeit") > 0)
        )
    out = out.withColumns({
        "white_success_rate": _rate("white_wins", "played_times"),
        "black_success_rate": _rate("black_wins", "played_times"),
        "time_forfeit_rate": _rate("time_forfeit", "played_times"),
    })
    return out.select(*OPENING_REPORT_COLUMNS)


def with_opening_name(df: DataFrame, openings: DataFrame) -> DataFrame:
    """Look up each row's opening name by ECO; codes missing from the dimension drop out."""
    return df.join(openings.select("ECO", "Opening"), "ECO")


def sorted_opening_report(report: DataFrame, game_type: str = "blitz") -> DataFrame:
    """One type's report with ``pos``: 1 for the lowest White success rate, ties by ECO."""
    w = Window.orderBy(F.col("white_success_rate").asc_nulls_first(), F.col("ECO"))
    one = report.where(F.col("game_type") == game_type)
    return one.withColumn("pos", F.row_number().over(w)).orderBy("pos")


def best_worst_openings(report: DataFrame, game_type: str = "blitz", color: str = "white", k: int = 10) -> DataFrame:
    """The k best and k worst openings of one type by the colour's success rate.

    Each end is a distributed top-k (``orderBy().limit(k)``); only those 2k
    rows are numbered.
    """
    rate = "white_success_rate" if color == "white" else "black_success_rate"
    one = report.where(F.col("game_type") == game_type).select(
        "ECO", "Opening", F.col(rate).alias("success_rate"), "played_times"
    )
    best = one.orderBy(F.col("success_rate").desc_nulls_last(), "ECO").limit(k)
    worst = one.orderBy(F.col("success_rate").asc_nulls_last(), "ECO").limit(k)
    best = best.withColumn(
        "pos", F.row_number().over(Window.orderBy(F.col("success_rate").desc_nulls_last(), "ECO"))
    ).withColumn("end", F.lit("best"))
    worst = worst.withColumn(
        "pos", F.row_number().over(Window.orderBy(F.col("success_rate").asc_nulls_last(), "ECO"))
    ).withColumn("end", F.lit("worst"))
    cols = ["end", "pos", "ECO", "Opening", "success_rate", "played_times"]
    return best.select(*cols).unionByName(worst.select(*cols))


def forfeit_risk_rank(report: DataFrame) -> DataFrame:
    """Rank openings by time-forfeit rate within each game type, riskiest first."""
    w = Window.partitionBy("game_type").orderBy(F.col("time_forfeit_rate").desc())
    return report.select(
        "game_type", "ECO", "Opening", "played_times", "time_forfeit", "time_forfeit_rate",
        F.rank().over(w).alias("rank"),
    )


def opening_popularity(report: DataFrame) -> DataFrame:
    """Per ECO present for all three types: games per type and their total."""
    wide = report.groupBy("ECO").agg(
        F.max(F.when(F.col("game_type") == "blitz", F.col("played_times"))).alias("played_blitz"),
        F.max(F.when(F.col("game_type") == "classical", F.col("played_times"))).alias("played_cls"),
        F.max(F.when(F.col("game_type") == "bullet", F.col("played_times"))).alias("played_bullet"),
    ).dropna()
    return wide.withColumn(
        "total_played", F.col("played_blitz") + F.col("played_cls") + F.col("played_bullet")
    )


def tier_opening_pairs(typed_games: DataFrame, popularity: DataFrame) -> DataFrame:
    """Distinct (ECO, PlayersRank) pairs with the opening's overall total.

    Pairs are deduplicated before the join, so the join sees at most
    codes x tiers rows.
    """
    pairs = typed_games.select("ECO", "PlayersRank").distinct()
    return pairs.join(popularity.select("ECO", "total_played"), "ECO").select("ECO", "PlayersRank", "total_played")


def ranked_openings(pairs: DataFrame, openings: DataFrame) -> DataFrame:
    """Rank pairs within each tier by overall total, least played first, ties sharing a rank."""
    w = Window.partitionBy("PlayersRank").orderBy("total_played")
    ranked = pairs.withColumn("rank", F.rank().over(w))
    return ranked.join(openings, "ECO").select("ECO", "PlayersRank", "total_played", "rank", "Opening")


def tier_popularity_rank(typed_games: DataFrame, openings: DataFrame) -> DataFrame:
    """Rank openings by games within each tier, most played first."""
    counts = typed_games.groupBy("PlayersRank", "ECO").agg(F.count(F.lit(1)).alias("games"))
    w = Window.partitionBy("PlayersRank").orderBy(F.col("games").desc())
    ranked = counts.withColumn("rank", F.rank().over(w))
    return ranked.join(openings, "ECO").select("PlayersRank", "ECO", "Opening", "games", "rank")


def opening_success_by_tier(typed_games: DataFrame) -> DataFrame:
    """Results and success rates per game type, tier and ECO."""
    result = F.col("Result")
    out = typed_games.groupBy(F.col("Event").alias("game_type"), "PlayersRank", "ECO").agg(
        F.count(F.lit(1)).alias("played_times"),
        _count_if(result == "1-0").alias("white_wins"),
        _count_if(result == "0-1").alias("black_wins"),
        _count_if(result == "1/2-1/2").alias("draw_count"),
    )
    return out.withColumns({
        "white_success_rate": _rate("white_wins", "played_times"),
        "black_success_rate": _rate("black_wins", "played_times"),
    })


def day_part_counts(typed_games: DataFrame) -> DataFrame:
    """Games per day part, one column per type, and their total."""
    out = typed_games.groupBy("DayPart").agg(
        *[_count_if(F.col("Event") == t).alias(f"times_played_{t}") for t in fa.GAME_TYPES]
    )
    return out.withColumn(
        "total_played",
        F.col("times_played_blitz") + F.col("times_played_bullet") + F.col("times_played_classical"),
    )


def day_part_running_count(typed_games: DataFrame) -> DataFrame:
    """Within type and day part, the running count of games over ECO in code order."""
    counts = typed_games.groupBy(F.col("Event").alias("game_type"), "DayPart", "ECO").agg(
        F.count(F.lit(1)).alias("games")
    )
    w = Window.partitionBy("game_type", "DayPart").orderBy("ECO").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.withColumn("running_count", F.sum("games").over(w).cast("long"))


def day_part_first_opening(running: DataFrame) -> DataFrame:
    """Per day part present for all types: the first code's count per type, and their sum."""
    first = running.groupBy("game_type", "DayPart").agg(
        F.min_by("running_count", "ECO").alias("first_count")
    )
    wide = first.groupBy("DayPart").agg(*[
        F.max(F.when(F.col("game_type") == t, F.col("first_count"))).alias(f"times_played_{t}")
        for t in fa.GAME_TYPES
    ]).dropna()
    return wide.withColumn(
        "total_played",
        F.col("times_played_blitz") + F.col("times_played_bullet") + F.col("times_played_classical"),
    )


def forfeit_rate_by_day_part(typed_games: DataFrame) -> DataFrame:
    """Time-forfeit rate per game type and day part."""
    out = typed_games.groupBy(F.col("Event").alias("game_type"), "DayPart").agg(
        F.count(F.lit(1)).alias("games"),
        _count_if(F.col("Termination") == "time forfeit").alias("time_forfeit"),
    )
    return out.withColumn("time_forfeit_rate", _rate("time_forfeit", "games"))


def color_win_ratio(typed_games: DataFrame, by: list[str] | None = None) -> DataFrame:
    """White wins over Black wins per game type (and optional extra columns); NULL without Black wins."""
    keys = [F.col("Event").alias("game_type"), *(by or [])]
    out = typed_games.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("games"),
        _count_if(F.col("Result") == "1-0").alias("white_wins"),
        _count_if(F.col("Result") == "0-1").alias("black_wins"),
    )
    return out.withColumn(
        "white_black_ratio",
        F.when(F.col("black_wins") > 0, F.col("white_wins") / F.col("black_wins")),
    )


def rating_distribution(players: DataFrame, width: int = 100) -> DataFrame:
    """Distinct (Name, ELO) pairs per rating bucket of ``width`` points; unreadable ratings skipped."""
    pairs = players.select("Name", "ELO").distinct()
    elo = fa.rating("ELO")
    buckets = pairs.where(elo.isNotNull()).select(
        (F.floor(elo / F.lit(width)) * width).cast("int").alias("bucket")
    )
    return buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("players"))


def rating_gap_outcomes(typed_games: DataFrame, width: int = 100) -> DataFrame:
    """Results by rating difference (White minus Black) in buckets, per game type."""
    w, b = fa.rating("WhiteElo"), fa.rating("BlackElo")
    rated = typed_games.where(w.isNotNull() & b.isNotNull()).select(
        F.col("Event").alias("game_type"),
        (F.floor((w - b) / F.lit(width)) * width).cast("int").alias("bucket"),
        "Result",
    )
    out = rated.groupBy("game_type", "bucket").agg(
        F.count(F.lit(1)).alias("games"),
        _count_if(F.col("Result") == "1-0").alias("white_wins"),
        _count_if(F.col("Result") == "1/2-1/2").alias("draws"),
        _count_if(F.col("Result") == "0-1").alias("black_wins"),
    )
    return out.withColumn(
        "white_score", (F.col("white_wins") + F.lit(0.5) * F.col("draws")) / F.col("games")
    )


def approx_distinct_players(typed_games: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct players per game type (HyperLogLog++, relative error ``rsd``)."""
    names = typed_games.select(
        F.col("Event").alias("game_type"), F.explode(F.array("White", "Black")).alias("Name")
    )
    return names.groupBy("game_type").agg(F.approx_count_distinct("Name", rsd).alias("players"))


def approx_rating_quantiles(typed_games: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of integer ratings per game type (rank error about N / accuracy)."""
    ratings = typed_games.select(
        F.col("Event").alias("game_type"),
        F.explode(F.array(fa.rating("WhiteElo"), fa.rating("BlackElo"))).alias("elo"),
    ).where(F.col("elo").isNotNull())
    q = ratings.groupBy("game_type").agg(
        F.percentile_approx("elo", [0.25, 0.5, 0.75], accuracy).alias("q")
    )
    return q.select(
        "game_type",
        F.col("q").getItem(0).cast("int").alias("p25"),
        F.col("q").getItem(1).cast("int").alias("p50"),
        F.col("q").getItem(2).cast("int").alias("p75"),
    )


def opening_trend_by_day(typed_games: DataFrame) -> DataFrame:
    """Daily games per opening and type, with the share of that day's games of the type."""
    dated = typed_games.select(
        fa.game_date(F.col("UTCDate")).alias("day"), F.col("Event").alias("game_type"), "ECO"
    ).where(F.col("day").isNotNull())
    counts = dated.groupBy("day", "game_type", "ECO").agg(F.count(F.lit(1)).alias("games"))
    w = Window.partitionBy("day", "game_type")
    return counts.withColumn("share", F.col("games") / F.sum("games").over(w))


# Move numbers in algebraic move text: a number, a dot and a space ("12. Nf3"); evaluation
# comments such as "[%eval 12.3]" and Black's continuation marks ("12...") do not match.
MOVE_NUMBER_PATTERN = r"(?:^|\s)(\d+)\.\s"


def termination_by_type(typed_games: DataFrame) -> DataFrame:
    """How games end per game type: games per normalised termination and their share of the type."""
    counts = typed_games.groupBy(F.col("Event").alias("game_type"), F.col("Termination").alias("termination")).agg(
        F.count(F.lit(1)).alias("games")
    )
    return counts.withColumn("share", F.col("games") / F.sum("games").over(Window.partitionBy("game_type")))


def game_length_by_opening(games_with_moves: DataFrame) -> DataFrame:
    """Game length in full moves (the highest move number in the move text) per type and opening.

    Reads each game's whole move text; games whose text has no move number are skipped.
    """
    numbers = F.regexp_extract_all(F.col("AN"), F.lit(MOVE_NUMBER_PATTERN), 1)
    length = F.array_max(F.transform(numbers, lambda n: n.try_cast("int")))
    sized = games_with_moves.select(F.col("Event").alias("game_type"), "ECO", length.alias("moves"))
    return sized.where(F.col("moves").isNotNull()).groupBy("game_type", "ECO").agg(
        F.count(F.lit(1)).alias("games"),
        F.avg("moves").alias("avg_moves"),
        F.max("moves").alias("max_moves"),
    )


def time_control_outcomes(typed_games: DataFrame) -> DataFrame:
    """Results and time forfeits per game type and time control ('seconds+increment')."""
    result = F.col("Result")
    out = typed_games.groupBy(F.col("Event").alias("game_type"), F.col("TimeControl").alias("time_control")).agg(
        F.count(F.lit(1)).alias("games"),
        _count_if(result == "1-0").alias("white_wins"),
        _count_if(result == "0-1").alias("black_wins"),
        _count_if(result == "1/2-1/2").alias("draws"),
        _count_if(F.col("Termination") == "time forfeit").alias("time_forfeit"),
    )
    return out.withColumn("time_forfeit_rate", _rate("time_forfeit", "games"))
