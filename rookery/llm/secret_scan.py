"""Secrets in texts: known forms, and strings that are too random to be anything else.

Known forms are assignments to words like ``password``, access key ids and long
hexadecimal strings.  Beyond them, every run of at least ``LEAST`` characters that
keys are written in is put through a battery of tests against the hypothesis
that it is ordinary: a word, a path, an identifier.  By the characters it has,
a string is taken for hexadecimal, base 32, base 36 (either in capitals or small
letters) or base 64, which fixes its alphabet.

* **Uniformity.** The chi-squared statistic of its characters.  Random strings
  have about one per degree of freedom; ordinary ones more, the longer they are.
* **Runs.** How often letters, capitals and digits take turns; ordinary strings
  keep to one for long.
* **Serial correlation.** How often a character is followed by one of the same
  kind and near it in the alphabet; ordinary strings favour some followers.
* **Letter pairs.** How many neighbouring letters are pairs that words are full of.
  This tells keys in few characters, from words.

Each test gives a standard score under the ordinary hypothesis for the string's
length, so a short string needs to look more random than a long one.  Their sum
gives a p-value, and the Benjamini-Hochberg rule over all candidates of the
corpus sets the threshold that keeps the share of false finds at ``FALSE_SHARE``.
For it, only a histogram of the scores with a fixed number of bins is gathered.

A null text counts as empty and has no spans.  Repeated rows each give a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rookery.llm.spans import apart, listed, matches

LEAST = 20
FALSE_SHARE = 0.01
#: Scores are counted in bins of this width up to MOST_SCORE.
BIN, MOST_SCORE = 0.05, 20.0

#: How concentrated ordinary strings are: the sum of squared character shares, times the alphabet's size.
ORDINARY_REPEATS = 1.7
#: Share of neighbours in ordinary strings that differ in kind, and that are followed at random.
ORDINARY_TURNS, ORDINARY_STEPS = 0.15, 0.35
#: Common letter pairs of English, German, French and Spanish, and their share of the pairs in ordinary strings.
PAIRS = ("th he in er an re on at en nd ti es or te of ed is it al ar st to nt ng se ha as ou io le ve co me de hi ri ro ic ne ea ra ce li "
         "ch ll be ma si om ur ei ie ge un sc au la ai qu us el ue os do ad ca ta em ab ac ol tr pa pe pr lo so ss et il na no ni di").split()
ORDINARY_PAIRS = 0.6

ASSIGNED = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+"""
_ASSIGNED_VALUE = r"""(?i)^(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)$"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEXADECIMAL = r"[0-9a-f]{24,}"
CANDIDATE = rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{LEAST},}}+"


def _count(value: Column, characters: str) -> Column:
    return F.length(F.regexp_replace(value, f"[^{characters}]", ""))


def _kinds(value: Column) -> Column:
    """The value with each character replaced by its kind: a, A, 0 or -."""
    lower = F.regexp_replace(value, "[a-z]", "a")
    return F.regexp_replace(F.regexp_replace(F.regexp_replace(lower, "[A-Z]", "A"), "[0-9]", "0"), "[+/_=-]", "-")


def randomness(value: Column) -> Column:
    """How far a string is from ordinary, in standard deviations; above 0 means more random."""
    n = F.length(value).cast("double")
    size = (
        F.when(value.rlike("^[0-9a-f]+$") | value.rlike("^[0-9A-F]+$"), 16.0).when(value.rlike("^(?:[A-Z2-7]+|[a-z2-7]+)=*$"), 32.0)
        .when(value.rlike("^(?:[A-Z0-9]+|[a-z0-9]+)=*$"), 36.0).otherwise(64.0)
    )
    letters = F.split(value, "")
    squares = F.aggregate(F.array_distinct(letters), F.lit(0.0),
                          lambda total, c: total + F.pow(F.length(value) - F.length(F.replace(value, c, F.lit(""))), F.lit(2.0)))
    chi = squares * size / n - n
    shift = n * (ORDINARY_REPEATS - 1)
    uniform = (size - 1 + shift - chi) / F.sqrt(2 * (size - 1 + 2 * shift))

    kinds = _kinds(value)
    runs = F.length(F.regexp_replace(kinds, r"(.)\1*", "x")).cast("double") - 1
    turns = (runs - (n - 1) * ORDINARY_TURNS) / F.sqrt((n - 1) * ORDINARY_TURNS * (1 - ORDINARY_TURNS))

    codes = F.transform(letters, F.ascii)
    steps = F.zip_with(F.slice(codes, 2, F.length(value)), codes, lambda b, a: F.when(F.abs(b - a) > 12, 1.0).otherwise(0.0))
    far = F.aggregate(steps, F.lit(0.0), lambda total, x: total + F.coalesce(x, F.lit(0.0)))
    serial = (far - (n - 1) * ORDINARY_STEPS) / F.sqrt((n - 1) * ORDINARY_STEPS * (1 - ORDINARY_STEPS))

    small = F.lower(value)
    together = F.length(F.regexp_replace(small, "[a-z](?![a-z])|[^a-z]", "")).cast("double")
    common = F.length(F.regexp_replace(small, f"(?!{'|'.join(PAIRS)}).", "")).cast("double")
    pairs = F.when(together > 0, (together * ORDINARY_PAIRS - common) / F.sqrt(together * ORDINARY_PAIRS * (1 - ORDINARY_PAIRS))).otherwise(0.0)
    # A string of one kind only has no turns to speak of, and its score must say so.
    return (uniform + turns + serial + pairs) / 2


def _tail(score: Column) -> Column:
    """Chance that a standard normal value exceeds a score of 0 or more (Abramowitz and Stegun 26.2.17)."""
    t = 1 / (1 + 0.2316419 * score)
    series = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    return F.exp(-score * score / 2) / 2.5066282746310002 * series


def threshold(candidates: DataFrame) -> float:
    """The lowest score at which the Benjamini-Hochberg rule still accepts; infinite if it accepts none.

    ``candidates`` has a ``score`` per candidate.
    """
    binned = candidates.select(F.floor(F.least(F.greatest("score", F.lit(0.0)), F.lit(MOST_SCORE)) / BIN).alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    above = Window.orderBy(F.desc("bin"))
    ranked = counts.select("bin", F.sum("n").over(above).alias("rank"), F.sum("n").over(Window.partitionBy()).alias("all"))
    passed = ranked.where((F.col("bin") > 0) & (_tail(F.col("bin") * BIN) * F.col("all") <= FALSE_SHARE * F.col("rank")))
    lowest = passed.agg(F.min("bin")).first()[0]
    return float("inf") if lowest is None else lowest * BIN


def secret_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, assign, access, hex, random`` for every row of ``docs``: the spans of each kind.

    ``random`` holds candidates above the threshold that no span of another kind overlaps.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text"))
    strings = rows.select(F.explode(F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0))).alias("value"))
    least = threshold(strings.select(randomness(F.col("value")).alias("score")))

    text = F.col("text")
    assigned = F.when(
        text.contains("=") | text.contains(":"),
        matches(text, ASSIGNED, lambda value: F.length(F.regexp_extract(value, _ASSIGNED_VALUE, 1)) >= 6),
    )
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    known = rows.select(
        "doc_id", F.coalesce(assigned, none).alias("assign"), matches(text, ACCESS).alias("access"),
        matches(text, HEXADECIMAL).alias("hex"),
        matches(text, CANDIDATE, lambda value: randomness(value) >= least).alias("candidates"),
    )
    known = known.withColumn("known", F.concat("assign", "access", "hex"))
    return known.select("doc_id", "assign", "access", "hex", apart(F.col("candidates"), F.col("known")).alias("random"))


def by_place(kinds: dict[str, Column]) -> Column:
    """The spans of all kinds by start, those with one start in the order given."""
    order = {kind: i for i, kind in enumerate(kinds)}
    place = F.create_map(*[F.lit(x) for pair in order.items() for x in pair])
    ranked = F.transform(listed(kinds), lambda s: F.struct(s["start"].alias("start"), place[s["kind"]].alias("rank"),
                                                           s["kind"].alias("kind"), s["end"].alias("end")))
    return F.array_sort(ranked)
