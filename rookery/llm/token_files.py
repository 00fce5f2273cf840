"""Token ids of a corpus in compact binary shards, in the order of ``doc_id``.

``write_tokens`` encodes every text, ends each document with an end id and
writes Simple-8b coded chunks of whole documents.  The files are Parquet tables
of chunks, so they can lie in any store that Spark writes to and a job that is
cut off leaves no half-written shard behind:

* ``part, before``: the chunk's part and how many ids of the part come before it;
  parts, and chunks in them, ascend with ``doc_id``;
* ``doc_ids``: the documents in it, ``lengths``: how many ids each has;
* ``ids``: all their ids, one after the other, coded by ``simple8b``.

``read_tokens`` gives the documents back, each with its ids and the number of
ids before it in the whole corpus.

A null text counts as empty and has just the end id.  Repeated rows are each
encoded; rows with a null ``doc_id`` come first.  An empty table gives no chunks.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookery.llm import simple8b
from rookery.llm.wordhash import slices

IDS_PER_CHUNK = 500_000
#: Words whose ids a Python worker learns before it forgets those that it has not met since the last time.
REMEMBERED = 450_000
#: What may follow a word's letters; with letters after it, an apostrophe belongs to them.
STOPS = ".,;:!?#$%&*|<>()[]{}=+-_/\"@^~`"

CHUNKS = "part int, before bigint, doc_ids array<bigint>, lengths array<bigint>, ids binary"


def _plain(word: str) -> bool:
    """Whether a word has only letters that stay single letters in lower case."""
    return word.isalpha() and (word.isascii() or max(word) < "\u0130")


class WordEncoder:
    """Encodes texts word by word with a tokenizer that never joins words across a space.

    Holds for tokenizers that drop white space and split before encoding; the ids
    of a text are then those of its words in order, and frequent words are looked
    up instead of encoded again.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        #: For words of lower-case letters only, which need no normalisation and split at spaces alone.
        self.letters = Tokenizer.from_file(path)
        self.letters.normalizer = None
        self.letters.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        mark = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends = None
        if mark:
            names = self.tokenizer.get_vocab(with_added_tokens=True)
            self.ends = np.zeros(max(names.values()) + 1, bool)
            self.ends[[i for name, i in names.items() if name.endswith(mark)]] = True
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of new words; a plain word and the stop after it are encoded apart."""
        known, joined, plain, rest = self.known, [], set(), set()
        for word in words:
            core = word if word.isalpha() else word.rstrip(STOPS)
            if self.ends is None or not _plain(core):
                rest.add(word)
                continue
            lower, stop = core.lower(), word[len(core):]
            if lower not in known:
                plain.add(lower)
            if stop and stop not in known:
                rest.add(stop)
            if lower != word:
                joined.append((word, lower, stop))
        run = list(plain)
        for at in range(0, len(run), 1000):
            # One call for many words: the ids of a word end with the id of a word's end.
            some = run[at:at + 1000]
            ids = np.array(self.letters.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, "<u4")
            cuts, coded = [0, *((np.flatnonzero(self.ends[ids]) + 1) * 4).tolist()], ids.tobytes()
            for word, a, b in zip(some, cuts, cuts[1:], strict=False):
                known[word] = coded[a:b]
        others = list(rest)
        for part, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            known[part] = np.array(found.ids, "<u4").tobytes()
        for word, lower, stop in joined:
            known[word] = known[lower] + known[stop] if stop else known[lower]

    def __call__(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; a null text counts as empty."""
        if len(self.known) > REMEMBERED:
            self.known, self.earlier = {}, self.known
        column = pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), "\n", " ")
        words = pc.split_pattern(column, " ")
        each = words.flatten().dictionary_encode()
        distinct = each.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = set(distinct).difference(self.known)
        again = new.intersection(self.earlier)
        self.known.update(zip(again, map(self.earlier.__getitem__, again), strict=True))
        if len(again) < len(new):
            self._learn(new - again)
        ids = pa.array(list(map(self.known.__getitem__, distinct)), pa.large_binary()).take(each.indices)
        _, offsets, data = ids.buffers()
        # Each text's ids lie together; its words tell where.
        last = np.concatenate([[0], np.cumsum(np.asarray(pc.list_value_length(words)))])
        ends = np.frombuffer(offsets, np.int64)[ids.offset + last].tolist()
        coded = memoryview(data) if data is not None else b""
        return [bytes(coded[a:b]) for a, b in zip(ends, ends[1:], strict=False)]


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def write_tokens(docs: DataFrame, tokenizer: str, end_id: int, path: str) -> None:
    """Encode ``docs`` (doc_id, text) with a tokenizer file and write the chunks to ``path``, a new folder."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, end = _encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        part, before, ids, names = TaskContext.get().partitionId(), 0, [], []

        def packed() -> pa.RecordBatch:
            lengths = [len(x) // 4 for x in ids]
            coded = simple8b.encode(np.frombuffer(b"".join(ids), "<u4"))
            row = {"part": part, "before": before, "doc_ids": names, "lengths": lengths, "ids": coded}
            return pa.RecordBatch.from_pylist([row], _schema())

        held = 0
        for batch in batches:
            for rows in slices(batch, most=8_000_000):
                for name, found in zip(rows["doc_id"].to_pylist(), encode(rows["text"]), strict=True):
                    ids.append(found + end)
                    names.append(name)
                    held += len(found) // 4 + 1
                    if held >= IDS_PER_CHUNK:
                        yield packed()
                        before, ids, names, held = before + held, [], [], 0
        if ids:
            yield packed()

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, CHUNKS).write.parquet(path)


def _schema() -> pa.Schema:
    return pa.schema([("part", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                      ("lengths", pa.list_(pa.int64())), ("ids", pa.binary())])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of every document in the files: its ids as little-endian 32-bit integers."""
    chunks = spark.read.schema(CHUNKS).parquet(path)
    held = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    parts = chunks.groupBy("part").agg(F.max(F.col("before") + held).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    # There are as many parts as tasks wrote them, so their starts fit into every task.
    placed = chunks.join(F.broadcast(starts), "part").select(
        (F.col("first") + F.col("before")).alias("start"), "doc_ids", "lengths", "ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1)
                lengths = np.asarray(row["lengths"].flatten())
                ids = simple8b.decode(row["ids"][0].as_py()).astype("<u4")
                ends = np.cumsum(lengths)
                offsets = pa.py_buffer(np.concatenate([[0], ends * 4]).astype(np.int32).tobytes())
                coded = pa.Array.from_buffers(pa.binary(), len(lengths), [None, offsets, pa.py_buffer(ids.tobytes())])
                first = pa.array(ends - lengths + row["start"][0].as_py())
                yield pa.RecordBatch.from_arrays([row["doc_ids"].flatten(), first, coded], ["doc_id", "start", "ids"])

    return placed.mapInArrow(run, "doc_id bigint, start bigint, ids binary")
