"""Places of pattern matches in texts, with SQL functions only.

A span is ``struct<start, end, value>``; positions count characters (code points)
from 0, and ``end`` is exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,end:int,value:string>"
SPANS = f"array<{SPAN}>"
BLOCK = 256


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def scan(items: Column, start: Column, step, out: str) -> Column:
    """What ``step`` gives for each item, in order; it takes the state and an item and returns ``struct<state, out>``.

    Results are gathered in blocks, because adding to an array copies it: a text with
    hundreds of thousands of matches then takes seconds, not hours.
    """
    def inside(state: Column, block: Column) -> Column:
        begin = F.struct(state.alias("state"), F.array().cast(f"array<{out}>").alias("out"))
        return F.aggregate(block, begin, lambda all_, x: _bound(
            step(all_["state"], x), lambda r: F.struct(r["state"].alias("state"), F.array_append(all_["out"], r["out"]).alias("out"))))

    def blocks(given: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(given) - 1) / BLOCK).cast("int")),
                           lambda b: F.slice(given, b * BLOCK + 1, F.lit(BLOCK)))

    begin = F.struct(start.alias("state"), F.array().cast(f"array<array<{out}>>").alias("out"))

    def found(given: Column) -> Column:
        return F.aggregate(blocks(given), begin, lambda all_, block: _bound(
            inside(all_["state"], block), lambda r: F.struct(r["state"].alias("state"), F.array_append(all_["out"], r["out"]).alias("out"))),
            lambda all_: F.flatten(all_["out"]))

    return _bound(items, lambda given: F.when(F.size(given) > 0, found(given)).otherwise(F.array().cast(f"array<{out}>")))


def matches(text: Column, pattern: str, accept=None, context: int = 0) -> Column:
    """All leftmost non-overlapping matches of a Java pattern that never matches nothing.

    The text between the matches comes from ``split``, so one pass over both
    gives every place.  ``accept`` tells from a match's value, and with ``context`` also from
    so many characters before it, whether to keep it; a match that it drops still takes up
    its characters.
    """
    def steps(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
        return F.zip_with(gaps, found, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))

    def last(joined: Column) -> Column:
        return F.right(joined, F.lit(context)) if context else F.lit("")

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + F.length(x["gap"])
        end = begin + F.length(x["value"])
        before = last(F.concat(state["tail"], x["gap"]))
        kept = F.lit(True) if accept is None else accept(x["value"], before) if context else accept(x["value"])
        span = F.struct(begin.alias("start"), end.alias("end"), x["value"].alias("value"))
        tail = last(F.concat(state["tail"], x["gap"], x["value"]))
        return F.struct(F.struct(end.alias("at"), tail.alias("tail")).alias("state"), F.when(kept, span).alias("out"))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("tail"))
    return _bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(
        F.size(found) > 0, F.filter(scan(steps(found), begin, step, SPAN), lambda s: s.isNotNull())).otherwise(F.array().cast(SPANS)))


def apart(spans: Column, others: Column) -> Column:
    """The spans that overlap none of the others, by start; both are columns, as they are used several times.

    Both are sorted together; one pass tells which spans begin inside another one, a
    second pass backwards which reach into the next one.
    """
    def marked(own: bool):
        return lambda s: F.struct(s["start"].alias("start"), F.lit(own).alias("own"), s["end"].alias("end"), s["value"].alias("value"))

    placed = "struct<start:int,own:boolean,end:int,value:string>"

    def inside(reach: Column, x: Column) -> Column:
        return F.struct(F.when(x["own"], reach).otherwise(F.greatest(reach, x["end"])).alias("state"),
                        F.when(~x["own"] | (reach <= x["start"]), x).alias("out"))

    def ahead(begin: Column, x: Column) -> Column:
        span = F.struct(x["start"].alias("start"), x["end"].alias("end"), x["value"].alias("value"))
        return F.struct(F.when(x["own"], begin).otherwise(x["start"]).alias("state"),
                        F.when(x["own"] & (x["end"] <= begin), span).alias("out"))

    both = F.array_sort(F.concat(F.transform(others, marked(False)), F.transform(spans, marked(True))))
    free = F.filter(scan(both, F.lit(0), inside, placed), lambda x: x.isNotNull())
    kept = F.filter(scan(F.reverse(free), F.lit(2**31 - 1), ahead, SPAN), lambda s: s.isNotNull())
    return F.when((F.size(spans) > 0) & (F.size(others) > 0), F.reverse(kept)).otherwise(spans)


def digits(value: Column) -> Column:
    """A value's ASCII digits."""
    return F.regexp_replace(value, "[^0-9]", "")


def listed(kinds: dict[str, Column]) -> Column:
    """All spans of several kinds as ``array<struct<start, kind, end>>``, in the order given."""
    def named(kind: str):
        return lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end"))

    return F.concat(*[F.transform(spans, named(kind)) for kind, spans in kinds.items()])


def written(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
