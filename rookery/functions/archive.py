"""Column expressions for game-archive rows.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Game types the reports cover, in report order.
GAME_TYPES = ["blitz", "bullet", "classical"]

# Day parts by hour of the start time: [6, 12) morning, [12, 21) afternoon, else night.
MORNING_FROM, AFTERNOON_FROM, NIGHT_FROM = 6, 12, 21
UNREADABLE_TIME = "None"

EXPERT_RATING = 1800

_TIME_PATTERN = r"^[0-9]{1,2}:[0-9]{2}:[0-9]{2}$"


def normalized(col: str | Column) -> Column:
    """Trim surrounding spaces and lower-case a label."""
    return F.lower(F.trim(F.col(col) if isinstance(col, str) else col))


def folded_type(event: Column) -> Column:
    """Keep only the first word of a tournament type: 'blitz tournament' -> 'blitz'."""
    return F.when(event.contains("tournament"), F.split(event, " ", 2).getItem(0)).otherwise(event)


def rating(col: str | Column) -> Column:
    """A rating text read as an integer; NULL when it is not one ('?')."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast("int")


def player_tier(white_elo: Column, black_elo: Column, threshold: int = EXPERT_RATING) -> Column:
    """'expert' when both ratings read as integers of at least ``threshold``, else 'beginner'."""
    both = (rating(white_elo) >= threshold) & (rating(black_elo) >= threshold)
    return F.when(F.coalesce(both, F.lit(False)), F.lit("expert")).otherwise(F.lit("beginner"))


def time_parts(utc_time: Column) -> tuple[Column, Column]:
    """(readable, hour) for an ``H:mm:ss`` text; hours above 23 are unreadable."""
    parts = F.split(utc_time, ":")
    hour = parts.getItem(0).try_cast("int")
    minute = parts.getItem(1).try_cast("int")
    second = parts.getItem(2).try_cast("int")
    readable = (
        utc_time.rlike(_TIME_PATTERN) & (hour <= 23) & (minute <= 59) & (second <= 59)
    )
    return F.coalesce(readable, F.lit(False)), hour


def day_part(utc_time: Column) -> Column:
    """'morning', 'afternoon' or 'night' by start hour; 'None' when the time is unreadable."""
    readable, hour = time_parts(utc_time)
    return (
        F.when(~readable, F.lit(UNREADABLE_TIME))
        .when((hour >= MORNING_FROM) & (hour < AFTERNOON_FROM), F.lit("morning"))
        .when((hour >= AFTERNOON_FROM) & (hour < NIGHT_FROM), F.lit("afternoon"))
        .otherwise(F.lit("night"))
    )


def start_time(utc_date: Column, utc_time: Column) -> Column:
    """Game start as a timestamp from ``yyyy.MM.dd`` and ``H:mm:ss``; NULL when unreadable."""
    readable, _ = time_parts(utc_time)
    day = game_date(utc_date)
    seconds = F.split(utc_time, ":")
    offset = (
        seconds.getItem(0).try_cast("long") * 3600
        + seconds.getItem(1).try_cast("long") * 60
        + seconds.getItem(2).try_cast("long")
    )
    return F.when(readable, F.timestamp_seconds(F.unix_date(day).cast("long") * 86400 + offset))


def game_date(utc_date: Column) -> Column:
    """The ``yyyy.MM.dd`` date text as a date; NULL when unreadable."""
    return F.to_date(F.try_to_timestamp(utc_date, F.lit("yyyy.MM.dd")))


def stable_game_id(source_file: Column, source_row: Column) -> Column:
    """A UUID-shaped ID from a row's place in its file: unique per row, equal on rerun."""
    digest = F.sha2(F.concat_ws("#", source_file, source_row.cast("string")), 256)
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8), F.substring(digest, 9, 4), F.substring(digest, 13, 4),
        F.substring(digest, 17, 4), F.substring(digest, 21, 12),
    )


def start_seconds(utc_date: str, utc_time: str) -> Column:
    """Seconds since 1970-01-01 UTC of a ``yyyy.MM.dd`` date and an ``H:mm:ss`` time; NULL when one is unreadable."""
    readable, hour = time_parts(F.col(utc_time))
    parts = F.split(utc_time, ":")
    day = F.unix_date(F.try_to_timestamp(F.col(utc_date), F.lit("yyyy.MM.dd")).cast("date")).cast("long")
    return F.when(readable, day * 86_400 + hour * 3600 + parts[1].try_cast("int") * 60 + parts[2].try_cast("int"))
