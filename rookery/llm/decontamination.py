"""Documents that contain benchmark questions, with the same or other numbers and names.

Texts are cut into words, lower-cased and stripped of punctuation, and turned
into templates in which typed placeholders stand for what a question can be
re-parameterised with: numbers, units after a number, and names (words that
begin with a capital).  A second template keeps the names, so that a copy in
another case is found as well.

A document matches a benchmark item where ``WINDOW`` neighbouring words have the
same template and their slots are filled consistently: placeholders that stand
for one value in the question must stand for one value in the document, and
different values must stay different.  This is part of the key: each placeholder
carries the number of its value within the window, counted from the first.

Windows are hashed in every task and looked up in a bitmap of the benchmark's
windows, whose size is fixed (``BITMAP_WORDS`` 64-bit words, at most 8 MB), so it can be
sent to every task whatever the benchmark's size.  What passes is compared in
full by an equality join on the templates.

An item with fewer than ``WINDOW`` words is sought as a whole.  One with fewer than
``LEAST_PARTS`` parts between blanks, such as "yes" or "the answer", stands in many texts by
chance, so it counts only where it fills a line.  Templates with fewer
than ``LEAST_WORDS`` words that are no placeholders fit too many texts, so short
items and windows full of numbers match by their own words only, whatever their
length.  Null and empty texts match nothing.  Equal windows of several items are
reported under the smallest ``item_id``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rookery.llm.wordhash import mixed, slices

WINDOW = 13
LEAST_WORDS = 7
LEAST_PARTS = 4
BITMAP_WORDS = 1 << 20
REMEMBERED = 300_000

NUMBER, UNIT, NAME = "<number>", "<unit>", "<name>"
_UNITS = frozenset(
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces pound pounds "
    "ton tons ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours day days week weeks "
    "month months year years cent cents dollar dollars euro euros percent degree degrees kmh mph".split()
)
_NUMBER = re.compile(r"[$€£]?[0-9][0-9.,:/]*[%€]?")
_EDGES = re.compile(r"^[\W_]+|[\W_]+$")
_CODE = {"": 0, NUMBER: 1, UNIT: 2, NAME: 3}
_KEYS = [np.uint64(xxh64_intdigest(x)) for x in (NUMBER, UNIT, NAME)]
#: What a window is compared by: a template without names, one with names, its words as they are, or these as a whole line.
NAMELESS, NAMED, VERBATIM, LINE = range(4)
_BASES = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3)


class Word:
    """What templates need of one word: its plain form, its type, and its hash for either template."""

    __slots__ = ("plain", "kind", "code", "hash")

    def __init__(self, raw: str):
        self.plain = _EDGES.sub("", raw).lower()
        if _NUMBER.fullmatch(raw.strip(".,;:!?()[]\"'")):
            self.kind = NUMBER
        elif _EDGES.sub("", raw)[:1].isupper():
            self.kind = NAME
        else:
            self.kind = UNIT if self.plain in _UNITS else ""
        self.code = _CODE[self.kind]
        self.hash = xxh64_intdigest(self.plain)


def templates(words: list[Word], form: int) -> tuple[str, int]:
    """The template of a window with numbered slots, and how many words in it are no placeholders."""
    if form >= VERBATIM:
        return ("\n" if form == LINE else "") + " ".join([w.plain for w in words]), len(words)
    slots: dict[tuple[str, str], int] = {}
    out, literal, before = [], 0, ""
    for word in words:
        kind = word.kind
        if (kind == NAME and form == NAMED) or (kind == UNIT and before != NUMBER):
            kind = ""
        if kind:
            out.append(f"{kind}{slots.setdefault((kind, word.plain), len(slots))}")
        else:
            out.append(word.plain)
            literal += 1
        before = word.kind
    return " ".join(out), literal


class Windows:
    """Finds the windows of texts; remembers the words that it has seen."""

    def __init__(self):
        self.known: dict[str, Word] = {}

    def words(self, text: str) -> list[Word]:
        """The words of a text that have a letter or digit."""
        known, found = self.known, []
        if len(known) > REMEMBERED:
            known.clear()
        for raw in text.split():
            word = known.get(raw)
            if word is None:
                word = known[raw] = Word(raw)
            found.append(word)
        return [w for w in found if w.plain]

    def hashes(self, words: list[Word], forms: dict[int, set[int]]) -> Iterator[tuple[int, int, np.ndarray]]:
        """For each form and size, a hash of every window by its words and placeholder types, without the slots' numbers."""
        plain = np.array([w.hash for w in words], np.uint64)
        kind = np.array([w.code for w in words], np.int8)
        for form, sizes in forms.items():
            for size, found in self._rolled(plain, kind, sizes, form):
                yield form, size, found

    @staticmethod
    def _rolled(plain: np.ndarray, kind: np.ndarray, sizes: set[int], form: int) -> Iterator[tuple[int, np.ndarray]]:
        value = first = plain
        if form < VERBATIM:
            value = plain.copy()
            value[kind == 1] = _KEYS[0]
            unit = kind == 2
            unit[1:] &= kind[:-1] == 1
            # A window's first word has no number before it in the window.
            first = value.copy()
            if len(unit):
                unit[0] = False
            value[unit] = _KEYS[1]
            if form == NAMELESS:
                value[kind == 3] = _KEYS[2]
                first[kind == 3] = _KEYS[2]
        base = np.uint64(_BASES[form])
        total = first
        for size in range(1, min(max(sizes), len(plain)) + 1):
            if size > 1:
                total = total[:-1] * base + value[size - 1:]
            if size in sizes:
                yield size, mixed(total ^ np.uint64(size))


def _cells(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (hashes >> np.uint64(6)).astype(np.int64) % BITMAP_WORDS, hashes & np.uint64(63)


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    finder = Windows()
    for batch in batches:
        rows = []
        for item, text in zip(batch["item_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
            words = finder.words(text or "")
            size = min(WINDOW, len(words))
            vague = set()
            forms = (LINE,) if len((text or "").split()) < LEAST_PARTS else (NAMELESS, NAMED, VERBATIM)
            for form, _, hashes in finder.hashes(words, dict.fromkeys(forms, {size})):
                cells, bits = _cells(hashes)
                for at in vague if form == VERBATIM else range(len(words) - size + 1):
                    template, literal = templates(words[at:at + size], form)
                    if literal >= LEAST_WORDS or form >= VERBATIM:
                        rows.append({"item_id": item, "template": template, "form": form, "size": size,
                                     "cell": int(cells[at]), "bit": int(bits[at])})
                    elif form == NAMED:
                        vague.add(at)
        yield pa.RecordBatch.from_pylist(rows, pa.schema([
            ("item_id", pa.int64()), ("template", pa.string()), ("form", pa.int32()), ("size", pa.int32()), ("cell", pa.int64()), ("bit", pa.int32())]))


def _bitmap(items: DataFrame) -> tuple[np.ndarray, dict[int, set[int]]]:
    """The benchmark's windows as a bitmap of fixed size, and the window sizes in it by form."""
    cells = items.groupBy("cell").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    bitmap = np.zeros(BITMAP_WORDS, np.int64)
    for row in cells.toLocalIterator():
        bitmap[row["cell"]] = row["bits"]
    forms = items.groupBy("form").agg(F.collect_set("size").alias("sizes")).collect()
    return bitmap.view(np.uint64), {r["form"]: set(r["sizes"]) for r in forms}


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, windows`` for every document that contains benchmark text.

    ``item_id`` is the smallest item it matches, ``windows`` the number of
    different matching templates.  Other documents have no row.  Copies of a row
    count as one document.
    """
    spark: SparkSession = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _item_windows, "item_id bigint, template string, form int, size int, cell bigint, bit int").checkpoint()
    bitmap, forms = _bitmap(items)
    shared = spark.sparkContext.broadcast(bitmap)
    lines = forms.pop(LINE, set())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder, bits = Windows(), shared.value

        def known_templates(words: list[Word], sought: dict[int, set[int]]) -> set[str]:
            seen = set()
            for form, size, hashes in finder.hashes(words, sought):
                cell, bit = _cells(hashes)
                for at in np.flatnonzero((bits[cell] >> bit) & np.uint64(1)).tolist():
                    seen.add(templates(words[at:at + size], form)[0])
            return seen

        for batch in batches:
            for rows in slices(batch):
                names, found = [], []
                for name, text in zip(rows["doc_id"].to_pylist(), rows["text"].to_pylist(), strict=True):
                    seen = known_templates(finder.words(text or ""), forms)
                    for line in map(finder.words, (text or "").split("\n") if lines else ()):
                        if len(line) in lines:
                            seen |= known_templates(line, {LINE: {len(line)}})
                    names.extend([name] * len(seen))
                    found.extend(seen)
                yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(found, pa.string())], ["doc_id", "template"])

    passed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, template string")
    known = items.groupBy("template").agg(F.min("item_id").alias("item_id"))
    return passed.join(known, "template").groupBy("doc_id").agg(
        F.min("item_id").alias("item_id"), F.count_distinct("template").alias("windows"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark text, with all their columns."""
    return docs.join(benchmark_matches(docs, benchmark).select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
