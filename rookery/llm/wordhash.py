"""Words, lines and word windows of many texts at once, as 64-bit hashes in numpy arrays.

A word is a maximal run of bytes other than space, tab, newline, vertical tab,
form feed and carriage return; words are compared byte by byte.  All functions
work on the joined bytes of an Arrow string column, so their cost per text is
small and their memory is a fixed multiple of the bytes given.  ``slices`` cuts a
column so that this stays bounded; one text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BYTE = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_LOW = _powers(_BASE, 1 << 16)
_HIGH = _powers(pow(_BASE, 1 << 16, 1 << 64), 1 << 15)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def slices(batch: pa.RecordBatch, text: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``most`` bytes (a longer text alone)."""
    if batch.num_rows == 0:
        return
    sizes = np.asarray(pc.binary_length(batch[text]).fill_null(0), np.int64)
    part = np.cumsum(sizes) // most
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:], strict=False):
        yield batch.slice(a, b - a)


class Texts:
    """The words and lines of one run of texts; a null text counts as empty."""

    def __init__(self, column: pa.Array):
        column = pa.concat_arrays([column.cast(pa.large_string()).fill_null("")])
        _, offsets, data = column.buffers()
        ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
        whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        self.bytes = whole[ends[0]:ends[-1]] if len(ends) else whole
        self.bounds = (ends - ends[0]).astype(np.int64)
        self.count = len(column)
        self.space = _SPACE[self.bytes]
        opens = ~self.space
        opens[1:] &= self.space[:-1] | self._starts()[1:]
        #: Byte offset of each word's start, and the text it is in.
        self.word_at = np.flatnonzero(opens)
        self.word_text = np.searchsorted(self.bounds, self.word_at, side="right") - 1
        #: First word of each text, with one more entry for the end.
        self.first_word = np.searchsorted(self.word_at, self.bounds)

    def _starts(self) -> np.ndarray:
        mark = np.zeros(len(self.bytes) + 1, bool)
        mark[self.bounds] = True
        return mark[:-1]

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many of the flagged bytes each text has."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]

    def _runs(self, at: np.ndarray, keep: np.ndarray | None) -> np.ndarray:
        """Hash of the bytes from each offset in ``at`` up to the next one, by byte and place."""
        if not len(at):
            return np.zeros(0, np.uint64)
        lengths = np.diff(at, append=len(self.bytes))
        place = np.arange(at[0], len(self.bytes)) - np.repeat(at, lengths)
        value = _BYTE[self.bytes[at[0]:]] * _LOW[place & 0xFFFF]
        if lengths.max() > 0xFFFF:
            value *= _HIGH[place >> 16]
        if keep is not None:
            value[~keep[at[0]:]] = 0
        return mixed(np.add.reduceat(value, at - at[0]))

    def words(self) -> np.ndarray:
        """Hash of each word."""
        return self._runs(self.word_at, ~self.space)

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Hash and text of each newline-split line that has a word; equal lines, spaces included, hash alike."""
        opens = self._starts()
        if len(opens):
            opens[1:] |= self.bytes[:-1] == 0x0A
        at = np.flatnonzero(opens)
        if not len(at):
            return np.zeros(0, np.uint64), at
        filled = np.add.reduceat(~self.space, at, dtype=np.int64) > 0
        text = np.searchsorted(self.bounds, at, side="right") - 1
        return self._runs(at, self.bytes != 0x0A)[filled], text[filled]


def windows(words: np.ndarray, size: int, base: int = 0xD6E8FEB86659FD93) -> np.ndarray:
    """Hash of every run of ``size`` neighbouring words, by its first word."""
    n = max(0, len(words) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(base) + words[k:k + n]
    return mixed(total)


def inside(texts: Texts, size: int) -> np.ndarray:
    """For every window of ``size`` words: whether it lies within one text."""
    n = max(0, len(texts.word_at) - size + 1)
    return texts.word_text[:n] == texts.word_text[size - 1:size - 1 + n]


def between(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` places lie in one of the ranges from ``starts`` up to, not including, ``ends``."""
    edges = np.bincount(np.clip(starts, 0, n), minlength=n + 1) - np.bincount(np.clip(ends, 0, n), minlength=n + 1)
    return np.cumsum(edges[:n]) > 0


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a window of ``size`` words from one of ``starts``."""
    return between(starts, starts + size, n)
