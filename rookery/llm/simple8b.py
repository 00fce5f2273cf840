"""Simple-8b: unsigned integers packed into 64-bit words, as many per word as their size allows.

The low 4 bits of a word are its selector; it says how many values the other 60
bits hold and how wide they are.  Selector 15 is the escape: the value follows
whole in the next word, so any unsigned 64-bit value can be stored.

Values are packed in blocks of ``BLOCK``.  A packed array starts with the number
of values and the first word of every block, so a reader can start at any block,
and all blocks are encoded and decoded together by array operations.

Layout, all little-endian unsigned 64-bit: n, start of block 0, ..., start of the
last block, number of words, words.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
ESCAPE = 15
#: Values per word by selector 0 to 13; each is 60 // count bits wide.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1], np.int64)
_WIDTHS = 60 // COUNTS
#: Values that each selector takes up, the escape's among them (14 is unused).
_STEPS = np.array([*COUNTS, 0, 1], np.int64)


def _selectors(values: np.ndarray) -> np.ndarray:
    """For a word that starts at each value: the selector that packs the most values.

    A word may promise more values than its block has left; the rest is padding.
    """
    blocks = -(-len(values) // BLOCK)
    # Bits that each value needs, from its exponent as a floating-point number; 0 needs none.
    bits = np.zeros(blocks * BLOCK, np.int64)
    bits[:len(values)] = np.maximum((values.astype(np.float64).view(np.int64) >> 52) - 1022, 0)
    most = np.zeros((blocks, BLOCK + int(COUNTS[0])), np.uint8)
    most[:, :BLOCK] = bits.reshape(blocks, BLOCK)
    best = np.full((blocks, BLOCK), ESCAPE, np.int64)
    for selector in range(13, -1, -1):
        if selector < 13:
            # Each count is at most twice the one before, so two windows of that cover it.
            more = int(COUNTS[selector] - COUNTS[selector + 1])
            most[:, :-more] = np.maximum(most[:, :-more], most[:, more:])
        fits = most[:, :BLOCK] <= _WIDTHS[selector]
        if not fits.any():
            break
        best[fits] = selector
    return best.reshape(-1)[:len(values)]


def encode(values: np.ndarray) -> bytes:
    """Pack unsigned integers."""
    values = np.ascontiguousarray(values, np.uint64)
    n = len(values)
    blocks = -(-n // BLOCK)
    if not n:
        return np.zeros(2, "<u8").tobytes()
    selector = _selectors(values)
    step = _STEPS[selector]
    # All blocks advance together, one word at a time.
    at, end = np.arange(blocks) * BLOCK, np.minimum((np.arange(blocks) + 1) * BLOCK, n)
    heads = []
    live = np.arange(blocks)
    while len(live):
        heads.append(at[live])
        at[live] += step[at[live]]
        live = live[at[live] < end[live]]
    heads = np.sort(np.concatenate(heads))
    kind = selector[heads]
    place = np.cumsum(1 + (kind == ESCAPE)) - 1 - (kind == ESCAPE)
    total = int(place[-1]) + 1 + int(kind[-1] == ESCAPE)
    words = np.zeros(total, np.uint64)
    words[place] = kind.astype(np.uint64)
    words[place[kind == ESCAPE] + 1] = values[heads[kind == ESCAPE]]
    stops = np.minimum((heads // BLOCK + 1) * BLOCK, n)
    for s in np.unique(kind[kind != ESCAPE]):
        mine = kind == s
        first, word, stop = heads[mine], place[mine], stops[mine]
        for k in range(int(COUNTS[s])):
            there = first + k < stop
            words[word[there]] |= values[first[there] + k] << np.uint64(4 + k * int(_WIDTHS[s]))
    starts = place[np.searchsorted(heads, np.arange(blocks) * BLOCK)]
    return b"".join(np.asarray(part).astype("<u8").tobytes() for part in ([n], starts, [total], words))


def decode(packed: bytes) -> np.ndarray:
    """Unpack what ``encode`` packed."""
    data = np.frombuffer(packed, "<u8")
    n = int(data[0])
    if not n:
        return np.zeros(0, np.uint64)
    blocks = -(-n // BLOCK)
    starts, words = data[1:1 + blocks].astype(np.int64), data[2 + blocks:]
    kind = (words & np.uint64(15)).astype(np.int64)
    # The word after an escape is a value, whatever its low bits say.
    escapes = _escapes(kind == ESCAPE)
    literal = np.zeros(len(words), bool)
    literal[1:] = escapes[:-1]
    heads = np.flatnonzero(~literal)
    kind = kind[heads]
    count = _STEPS[kind]
    block = np.searchsorted(starts, heads, side="right") - 1
    before = np.cumsum(count) - count
    first = before - before[np.searchsorted(heads, starts)][block] + block * BLOCK
    stop = np.minimum((block + 1) * BLOCK, n)
    out = np.zeros(n, np.uint64)
    out[first[kind == ESCAPE]] = words[heads[kind == ESCAPE] + 1]
    for s in np.unique(kind[kind != ESCAPE]):
        mine = kind == s
        width = int(_WIDTHS[s])
        word, at, end = words[heads[mine]], first[mine], stop[mine]
        for k in range(int(COUNTS[s])):
            there = at + k < end
            out[at[there] + k] = (word[there] >> np.uint64(4 + k * width)) & np.uint64((1 << width) - 1)
    return out


def _escapes(marked: np.ndarray) -> np.ndarray:
    """Which words with the escape's selector are escapes and not values after one."""
    real = np.zeros(len(marked), bool)
    last = -2
    for i in np.flatnonzero(marked):
        if last != i - 1:
            real[i] = True
            last = i
    return real
