"""SentencePiece BPE ids, found from the last piece backwards.

Byte-pair encoding has a handy property: for every prefix of a text, the last
piece of that prefix's encoding depends on the prefix alone, and the encoding of
the whole is the chain of these last pieces read backwards.  Of the pieces that
end at a place (found by an Aho-Corasick automaton), exactly one fits: the one
that the pieces before it do not merge with, which a test of neighbouring pairs
tells.  One pass over the text therefore fills a table of last pieces, and the
ids are recovered backwards from its end.

Merges never cross a space that follows another character.  Texts are cut there,
and a Python worker remembers the ids of the words it has seen.

The model must be a BPE model with byte fallback, white space kept and escaped,
and no other normalisation; any other model is refused.

A null text counts as empty and has no ids.  Repeated rows are each encoded.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Words whose ids a Python worker remembers before it starts anew (of their parts, twice as many).
REMEMBERED = 250_000


class PieceEncoder:
    """Encodes and decodes texts with one SentencePiece model."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        self.library = SentencePieceProcessor(model_file=path)
        model = sentencepiece_model_pb2.ModelProto.FromString(self.library.serialized_model_proto())
        rules, trained = model.normalizer_spec, model.trainer_spec
        pieces = {p.piece: (-p.score, i) for i, p in enumerate(model.pieces) if p.type == p.NORMAL}
        plain = (trained.model_type == trained.BPE and trained.byte_fallback and rules.name == "identity"
                 and rules.add_dummy_prefix and rules.escape_whitespaces and not rules.remove_extra_whitespaces
                 and not trained.treat_whitespace_as_suffix and all(SPACE not in p.lstrip(SPACE) for p in pieces)
                 and not any(p.type == p.USER_DEFINED for p in model.pieces))
        if not plain:
            raise ValueError(f"{path}: not a byte-fallback BPE model that keeps white space")
        #: Merges with a lower rank come first.
        self.rank = {piece: rank for piece, (rank, _) in pieces.items()}
        self.id = {piece: i for piece, (_, i) in pieces.items()}
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(model.pieces) if p.type == p.BYTE}
        self.beside = {pair for piece in pieces for pair in pairwise(piece)}
        self.automaton = ahocorasick.Automaton()
        #: By piece of several characters: the rank of its last merge, and where that joined it.
        self.made: dict[str, tuple[float, int]] = {}
        for piece in pieces:
            found, joint = self._merged(piece)
            if found == [piece]:  # others are never produced
                self.automaton.add_word(piece, piece)
                if joint:
                    self.made[piece] = (self.rank[piece], joint)
        self.automaton.make_automaton()
        self.fits: dict[tuple[str, str], bool] = {}
        self.parts: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def _merged(self, text: str) -> tuple[list[str], int]:
        """Byte-pair encoding by its definition, and where the last merge joined two pieces."""
        piece: list[str] = list(text)
        before, after = list(range(-1, len(text) - 1)), list(range(1, len(text) + 1))
        joint, open_merges = 0, []

        def offer(left: int) -> None:
            right = after[left] if left >= 0 else len(text)
            if right < len(text) and (rank := self.rank.get(piece[left] + piece[right])) is not None:
                heappush(open_merges, (rank, left, right, len(piece[left]) + len(piece[right])))

        for i in range(len(text) - 1):
            offer(i)
        while open_merges:
            _, left, right, length = heappop(open_merges)
            if not piece[left] or not piece[right] or len(piece[left]) + len(piece[right]) != length:
                continue  # one of the two has been merged since
            joint = right
            piece[left], piece[right] = piece[left] + piece[right], ""
            after[left] = after[right]
            if after[left] < len(text):
                before[after[left]] = left
            offer(left)
            offer(before[left])
        return [p for p in piece if p], joint

    def _fit(self, left: str, right: str) -> bool:
        """Whether two pieces stay apart when they stand side by side.

        Undoes the merges that made them, latest first.  They stay apart unless
        the parts that touch at some moment would have merged before either was
        merged away from the other; of equal merges the left one comes first.
        """
        known = self.fits.get((left, right))
        if known is not None:
            return known
        rank, made = self.rank.get, self.made
        until_left = until_right = np.inf
        x, y, apart = left, right, True
        while True:
            merge = rank(x + y, np.inf)
            if merge < until_left and merge <= until_right and merge < np.inf:
                apart = False
                break
            (rank_x, cut_x), (rank_y, cut_y) = made.get(x, (-1, 0)), made.get(y, (-1, 0))
            if rank_x < 0 and rank_y < 0:
                break
            if rank_x > rank_y or (rank_x == rank_y and rank_x >= 0):
                x, until_left = x[cut_x:], rank_x
            else:
                y, until_right = y[:cut_y], rank_y
        self.fits[left, right] = apart
        return apart

    def _encode_part(self, text: str) -> bytes:
        """The ids of a text from its table of last pieces.

        Pieces made of several spaces share one rank, which the pair test can't
        order; a text that begins with a run of spaces is merged by definition.
        """
        if text.startswith(SPACE * 2):
            return self._ids(self._merged(text)[0])
        last = list(text)  # where no piece ends, a character stands alone
        open_ends = [True] * len(text)
        fits = self.fits
        for end, piece in self.automaton.iter(text):
            if open_ends[end]:
                before = end - len(piece)
                if before < 0 or fits.get((last[before], piece)) or self._fit(last[before], piece):
                    last[end] = piece
                    open_ends[end] = False
        found: list[str] = []
        at = len(text) - 1
        while at >= 0:
            found.append(last[at])
            at -= len(last[at])
        return self._ids(found[::-1])

    def _ids(self, pieces: list[str]) -> bytes:
        ids: list[int] = []
        for piece in pieces:
            if piece in self.id:
                ids.append(self.id[piece])
            else:
                ids.extend(self.bytes[b] for b in piece.encode())
        return np.array(ids, "<i4").tobytes()

    def _encode_word(self, word: str) -> bytes:
        """The ids of a word, whose parts are encoded apart where no piece has the two characters side by side."""
        beside, parts = self.beside, self.parts
        cuts = [0, *[i for i, pair in enumerate(pairwise(word), 1) if pair not in beside], len(word)]
        found = []
        for a, b in pairwise(cuts):
            part = word[a:b]
            ids = parts.get(part)
            if ids is None:
                ids = parts[part] = self._encode_part(part)
            found.append(ids)
        return b"".join(found)

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit integers."""
        if not text:
            return b""
        if len(self.words) > REMEMBERED:
            self.words = {}
        if len(self.parts) > 2 * REMEMBERED:
            self.parts, self.fits = {}, {}
        words = text.replace(SPACE, " ").split(" ")
        if "" in words:  # neighbouring spaces belong to the word after them
            joined, spaces = [], ""
            for word in words[:-1]:
                if word:
                    joined.append(spaces + word)
                spaces = "" if word else spaces + SPACE
            words = [*joined, spaces + words[-1]]
        for word in set(words):
            if word not in self.words:
                self.words[word] = self._encode_word(SPACE + word)
        return b"".join(map(self.words.__getitem__, words))


@lru_cache(maxsize=1)
def _encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def encode_pieces(docs: DataFrame, model: str, decoded: bool = False) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs``: the ids of its whole text under a SentencePiece model file.

    With ``decoded`` a third column ``text`` has what the ids decode to.  That is ``decode_pieces`` without
    a second Python worker for each task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 250):
                rows = batch.slice(at, 250)
                found = [encoder.encode(t or "") for t in rows["text"].to_pylist()]
                ends = np.cumsum([0, *(len(x) // 4 for x in found)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), "<i4")))
                columns = {"doc_id": rows["doc_id"], "ids": ids}
                if decoded:
                    columns["text"] = _texts(encoder.library, ids)
                yield pa.RecordBatch.from_pydict(columns)

    columns = "doc_id bigint, ids array<int>" + ", text string" * decoded
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, columns)


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """``doc_id, ids, text`` for every row of ``encoded``: the text that the ids stand for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_file=model)
        for batch in batches:
            for at in range(0, batch.num_rows, 250):
                rows = batch.slice(at, 250)
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": rows["doc_id"], "ids": rows["ids"], "text": _texts(library, rows["ids"])})

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids array<int>, text string")


def _texts(library: object, ids: pa.ListArray) -> pa.Array:
    return pa.array([library.decode(each) if each else "" for each in ids.to_pylist()], pa.string())
