"""Column expressions that parse and classify feed payloads.

A payload is parsed once into a VARIANT; its shape is then tested with the
exact JSON types Spark records (``STRING``, ``BIGINT``, ``DECIMAL(p,s)``,
``DOUBLE``, ``VOID`` for a JSON null, ``OBJECT<...>``), so ``"1"`` never passes
for a number and ``null`` never passes for a string.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MOVES_TOPIC = "game-moves"
EVENTS_TOPIC = "game-events"

_NUMBER = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"
_INTEGER = r"^(TINYINT|SMALLINT|INT|BIGINT)$"


def keep_last_of_repeated_keys(spark: SparkSession) -> None:
    """Let a JSON object that names a key twice count with the key's last value, instead of being no JSON.

    This is a setting of the session, because Spark reads it when it plans a query.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parsed(payload: Column) -> Column:
    """The payload as VARIANT; NULL for blank lines and text that is not one JSON value.

    The parser stops after the first value.  Text after it would pass, so the
    payload must also be valid as an array's element and as an object's value.
    """
    element = F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"v":'), payload, F.lit("}")))
    return F.when(element.isNotNull() & member.isNotNull(), F.try_parse_json(payload))


def _type_of(v: Column, path: str) -> Column:
    """JSON type name at ``path``; NULL when the path is absent."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def is_move(v: Column) -> Column:
    """A JSON object whose keys are all among fen and lm (strings) and wc and bc (numbers).

    No key is required, so ``{}`` is a move; a null value, another key or
    another value type makes the line an event.
    """
    entries = F.map_entries(F.try_variant_get(v, "$", "map<string,variant>"))
    fits = F.forall(
        entries,
        lambda e: F.when(e["key"].isin("fen", "lm"), F.schema_of_variant(e["value"]) == "STRING")
        .when(e["key"].isin("wc", "bc"), F.schema_of_variant(e["value"]).rlike(_NUMBER))
        .otherwise(F.lit(False)),
    )
    return F.coalesce(fits, F.lit(False))


def string_at(v: Column, path: str) -> Column:
    """The string at ``path`` when it is a JSON string, else NULL."""
    return F.when(_type_of(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def clock_at(v: Column, path: str) -> Column:
    """A clock in whole seconds: the number at ``path`` truncated toward zero."""
    return F.when(
        _type_of(v, path).rlike(_NUMBER),
        F.try_variant_get(v, path, "double").try_cast("int"),
    )


def integer_at(v: Column, path: str) -> Column:
    """An int at ``path`` when it is a JSON integer that fits, else NULL."""
    return F.when(_type_of(v, path).rlike(_INTEGER), F.try_variant_get(v, path, "int"))


def is_object(v: Column) -> Column:
    """True when the value is a JSON object."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))


def winner_at(v: Column) -> Column:
    """The winner text, or 'none' when the key is missing or null."""
    kind = _type_of(v, "$.winner")
    return (
        F.when(kind.isNull() | (kind == "VOID"), F.lit("none"))
        .when(kind == "STRING", F.try_variant_get(v, "$.winner", "string"))
        .otherwise(F.to_json(F.try_variant_get(v, "$.winner", "variant")))
    )


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
