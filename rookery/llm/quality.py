"""Quality rules as a ledger: every rule is judged once, and policies only read its bits.

``ledger`` gives one row per document with its measurements and ``failed``, a
bit for each rule that the text fails.  A policy is a named, versioned set of
rules; ``verdicts`` applies one, and ``ablations`` tells how many documents each
rule of a policy alone keeps out, by combining the stored bits.  Neither reads a
text again.

A null text counts as empty: it has no words and fails ``too_short``.  Repeated
rows are judged each for itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.llm.wordhash import Texts, covered, inside, slices, windows

#: Rules in the order of their bits.  Never reorder: stored ledgers keep these numbers.
RULES = ("too_short", "repeated_words", "many_symbols", "repeated_lines", "shouting", "odd_word_length", "few_letters")
BIT = {name: 1 << i for i, name in enumerate(RULES)}

#: Policies by name and version.  A changed policy gets a new version.
POLICIES = {
    ("base", 1): ("too_short", "repeated_words"),
    ("prose", 1): RULES,
}

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_shouts", "n_letters")
SCHEMA = "doc_id bigint, " + ", ".join(f"{m} bigint" for m in MEASURES)

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
#: ASCII letters and every byte of a character beyond ASCII that starts it.
_LETTER = np.array([chr(b).isalpha() if b < 128 else b >= 0xC2 for b in range(256)])


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    _, back, n = np.unique(keys, return_inverse=True, return_counts=True)
    return n[back] > 1


def measured(texts: Texts) -> dict[str, np.ndarray]:
    """The measurements of each text."""
    words = texts.words()
    place = texts.word_text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    within = inside(texts, 3)
    starts = np.flatnonzero(within)
    again = starts[_repeats(windows(words, 3)[starts] ^ place[starts])]
    repeated = covered(again, 3, len(words))
    lines, line_text = texts.lines()
    _, first = np.unique(lines ^ (line_text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
    n = texts.count
    n_lines = np.bincount(line_text, minlength=n)
    shout = np.zeros(len(texts.bytes), bool)
    shout[1:] = (texts.bytes[1:] == 0x21) & (texts.bytes[:-1] == 0x21)
    begins = (texts.bytes & 0xC0) != 0x80
    return {
        "n_words": np.diff(texts.first_word),
        "word_chars": texts.per_text(begins & ~texts.space),
        "n_symbols": texts.per_text(_SYMBOL[texts.bytes]),
        "n_dup_lines": n_lines - np.bincount(line_text[first], minlength=n),
        "n_repeat_words": np.bincount(texts.word_text[repeated], minlength=n),
        "n_lines": n_lines,
        "n_shouts": texts.per_text(shout),
        "n_letters": texts.per_text(_LETTER[texts.bytes]),
    }


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch):
            found = measured(Texts(rows["text"]))
            columns = [rows["doc_id"], *(pa.array(found[m].astype(np.int64)) for m in MEASURES)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *MEASURES])


def ledger(docs: DataFrame) -> DataFrame:
    """Per document, its measurements and ``failed``, the bits of the rules that it fails."""
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_measure, SCHEMA)
    words = F.col("n_words")
    fails = {
        "too_short": words < 50,
        "repeated_words": F.col("n_repeat_words") * 100 > words * 50,
        "many_symbols": F.col("n_symbols") * 10 > words,
        "repeated_lines": F.col("n_dup_lines") * 10 > F.col("n_lines") * 3,
        "shouting": F.col("n_shouts") * 10 > words,
        "odd_word_length": (F.col("word_chars") < words * 2) | (F.col("word_chars") > words * 20),
        "few_letters": F.col("n_letters") * 2 < F.col("word_chars"),
    }
    bits = [F.when(fails[name], F.lit(BIT[name])).otherwise(F.lit(0)) for name in RULES]
    return rows.withColumn("failed", sum(bits[1:], bits[0]).cast("long"))


def mask(policy: str, version: int) -> int:
    """The bits of a policy's rules."""
    return sum(BIT[rule] for rule in POLICIES[policy, version])


def verdicts(rows: DataFrame, policy: str = "prose", version: int = 1) -> DataFrame:
    """Add ``kept``: whether a document passes every rule of the policy."""
    return rows.withColumn("kept", F.col("failed").bitwiseAND(F.lit(mask(policy, version))) == 0)


def ablations(rows: DataFrame, policy: str = "prose", version: int = 1) -> DataFrame:
    """Per rule of a policy: how many documents fail it, and how many would stay if it alone were dropped."""
    whole = mask(policy, version)
    failed = F.col("failed").bitwiseAND(F.lit(whole))
    counts = rows.groupBy(failed.alias("failed")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(BIT[r]).alias("bit"))
                                for r in POLICIES[policy, version]])).alias("r")
    return (counts.select("failed", "n", rules)
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("fail"),
                 F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("only_this")))
