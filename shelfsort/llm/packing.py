"""Pack tokenized documents into sequences of fixed length, by best-fit decreasing.

Longest first, every piece goes into the fullest sequence that still has room for it. Only
lengths matter for that, and there are no more different lengths than a sequence has tokens.
So Spark counts the pieces of each length, the driver places whole runs of equal ones, and the
tasks look up where each piece went. A segment tree over the room that is left finds the
tightest open sequence in logarithmic time. The plan is as large for a billion documents as
for a thousand, and the same as if they had been placed one by one.
"""

from __future__ import annotations

import hashlib
import os
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tokenizers
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from shelfsort.llm.worker_memory import LONGEST_WORD, kept
from shelfsort.session import ship_package, work_path

CAPACITY = 1_024
END_ID = 2
#: Texts are encoded about so many bytes at a time; a longer text is taken whole.
_BYTES_AT_ONCE = 1 << 22
#: Words whose ids a worker remembers, about 150 bytes each.
_MOST_WORDS = 500_000
#: In plans, a length takes the bits above those of a rank.
_RANK_BITS = 43

# Kinds of bytes: ASCII letters, other ASCII, and visible ASCII of both.
_LETTER, _OTHER, _VISIBLE = 5, 2, 4
_KINDS = np.zeros(256, "uint8")
_KINDS[:128] = _OTHER
_KINDS[33:127] |= _VISIBLE
_KINDS[[*range(65, 91), *range(97, 123)]] = _LETTER


# --- token ids ------------------------------------------------------------------------------


class Encoder:
    """Encodes texts with one tokenizer and remembers the ids of words."""

    def __init__(self, vocabulary: str):
        self.tokenizer = tokenizers.Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True  # in a text they are text
        self.words: dict[str, bytes] = {}

    def _ids(self, words: list[str]) -> list[bytes]:
        new = [word for word in words if word not in self.words]
        if len(self.words) + len(new) > _MOST_WORDS:
            self.words.clear()
            new = words
        encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.words.update((word, array("I", e.ids).tobytes()) for word, e in zip(new, encoded))
        found = [*map(self.words.__getitem__, words)]
        for word in new:
            if len(word) > LONGEST_WORD:
                del self.words[word]
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's ids end.

        No token of a byte-level vocabulary goes on from a letter to another kind of character, or
        from a visible character to a blank. So texts are cut there, and each different part is encoded once.
        """
        offsets = np.frombuffer(texts.buffers()[1], "int32")[texts.offset : texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        chars = np.frombuffer(data, "uint8")[offsets[0] : offsets[-1]] if data else np.zeros(0, "uint8")
        first = offsets[:-1] - offsets[0]
        cut = np.zeros(len(chars), bool)
        kinds, last = _KINDS[chars], chars[1:-1]
        # Latin-1 letters take two bytes; two of that block are signs.
        latin = (chars[:-2] == 0xC3) & (last != 0x97) & (last != 0xB7)
        cut[1:] = (kinds[:-1] & _VISIBLE > 0) & (chars[1:] == 32) | (kinds[:-1] == _LETTER) & (kinds[1:] & _OTHER > 0)
        cut[2:] |= latin & (kinds[2:] & _OTHER > 0)
        cut[first[first < len(chars)]] = True
        starts = np.flatnonzero(cut)
        ends_of_parts = np.append(starts[1:], len(chars)) if len(starts) else starts
        parts = pa.Array.from_buffers(
            pa.string(), len(starts), [None, pa.py_buffer(np.append(starts[:1], ends_of_parts).astype("int32")), pa.py_buffer(chars)]
        ).dictionary_encode()
        found = self._ids(parts.dictionary.to_pylist())
        sizes = np.array([*map(len, found)], "int64") // 4
        codes = parts.indices.to_numpy(zero_copy_only=False)
        counts = sizes[codes]
        ends = np.cumsum(counts)
        at = np.repeat((np.cumsum(sizes) - sizes)[codes] - (ends - counts), counts) + np.arange(counts.sum())
        last_parts = np.searchsorted(starts, np.append(first[1:], len(chars)))
        return np.frombuffer(b"".join(found), "uint32")[at], np.append(0, ends)[last_parts]


def _batches(texts: pa.Array) -> Iterator[tuple[int, int]]:
    sizes = np.cumsum(np.diff(np.frombuffer(texts.buffers()[1], "int32")[texts.offset : texts.offset + len(texts) + 1]))
    start = 0
    while start < len(texts):
        done = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, done + _BYTES_AT_ONCE, "right")))
        yield start, stop
        start = stop


def _pieces(documents: DataFrame, key: str, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """The key, ``part``, ``piece``, ``start``, ``length``, ``place`` and ``ids`` of each piece.

    ``place`` counts pieces of one length within a part of the table.
    """
    spark = documents.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        text = f.read()
    vocabulary, digest = spark.sparkContext.broadcast(text), hashlib.sha256(text.encode()).hexdigest()
    rows = documents.select(F.col(key).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    fields = [("part", "int"), ("piece", "int"), ("start", "long"), ("length", "long"), ("place", "long"), ("ids", "binary")]
    schema = T.StructType([rows.schema["key"], *T.StructType.fromDDL(", ".join(map(" ".join, fields)))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark deals out the cores
        encoder = kept(("encoder", digest), lambda: Encoder(vocabulary.value))
        part = TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        for batch in batches:
            for low, high in _batches(batch.column("text")):
                ids, ends = encoder.encode(batch.column("text").slice(low, high - low))
                found, start = [], 0
                for row, end in enumerate(ends.tolist(), low):
                    own = np.append(ids[start:end], np.uint32(end_id)).astype("<u4").tobytes()
                    start, total, at, piece = end, len(own) // 4, 0, 0
                    while at < total:
                        length = (total - at) % capacity or capacity
                        found.append((row, piece, at, length, seen[length], own[4 * at : 4 * (at + length)]))
                        seen[length] += 1
                        at, piece = at + length, piece + 1
                row, piece, at, length, place, packed = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("key").take(pa.array(row)), pa.array([part] * len(row), "int32"), pa.array(piece, "int32"),
                        pa.array(at, "int64"), pa.array(length, "int64"), pa.array(place, "int64"), pa.array(packed, "binary"),
                    ],
                    schema.names,
                )

    return rows.mapInArrow(cut, schema)


# --- plan -------------------------------------------------------------------------------------


class _OpenSequences:
    """Groups of alike sequences by the room they have left, under a segment tree."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.groups: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def _count(self, room: int, change: int) -> None:
        at = self.leaves + room
        while at:
            self.counts[at] += change
            at >>= 1

    def add(self, room: int, first: int, number: int) -> None:
        if room and number:
            self.groups[room].append((first, number))
            self._count(room, 1)

    def take(self, room: int) -> tuple[int, int]:
        self._count(room, -1)
        return self.groups[room].pop()

    def tightest(self, length: int) -> int | None:
        """The least room that is enough."""
        at = self.leaves + length
        while not self.counts[at]:
            at += 1
            while at % 2 == 0:
                at //= 2
            if at == 1:
                return None
        while at < self.leaves:
            at = 2 * at + (not self.counts[2 * at])
        return at - self.leaves


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Runs of equal pieces: length, rank of the first one, its sequence, how many go into each sequence, and where.

    ``counts`` has the number of pieces of each length. A piece that opens a sequence opens
    the next number.
    """
    runs, opened, sequences = [], 0, _OpenSequences(capacity)
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = sequences.tightest(length)
            if room is None:
                room = capacity
                first, number = opened, -(-left // (capacity // length))
                opened += number
            else:
                first, number = sequences.take(room)
            # One that took a piece and has room for another is now the tightest.
            each = room // length
            placed = min(left, each * number)
            full, more = divmod(placed, each)
            runs.append((length, rank, first, each, capacity - room))
            sequences.add(room - each * length, first, full)
            if more:
                sequences.add(room - more * length, first + full, 1)
            begun = full + bool(more)
            sequences.add(room, first + begun, number - begun)
            rank, left = rank + placed, left - placed
    return np.array(sorted(runs), "int64").reshape(-1, 5)


def _placed(length: Column, rank: Column, plan: np.ndarray) -> Column:
    keys = (plan[:, 0] << _RANK_BITS) + plan[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def look_up(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        run = plan[np.searchsorted(keys, (lengths.to_numpy() << _RANK_BITS) + ranks.to_numpy(), "right") - 1]
        whole, more = np.divmod(ranks.to_numpy() - run[:, 1], run[:, 3])
        return pd.DataFrame({"sequence_id": run[:, 2] + whole, "offset": run[:, 4] + more * lengths.to_numpy()})

    return look_up(length, rank)


def packed_pieces(
    documents: DataFrame, tokenizer_file: str, key: str = "doc_id", capacity: int = CAPACITY, end_id: int = END_ID
) -> DataFrame:
    """Where each piece of a document went: the key, ``piece``, ``start``, ``length``, ``ids``, ``sequence_id``, ``offset``.

    A document is its token ids (packed as little-endian unsigned 32-bit integers) and the end id;
    a null text is empty. Only documents longer than a sequence are cut, into full pieces after
    the first. Repeated rows and keys are documents of their own.
    """
    spark = documents.sparkSession
    ship_package(spark)
    path = work_path(spark, "token-pieces")
    _pieces(documents, key, tokenizer_file, capacity, end_id).write.option("compression", "zstd").parquet(path)
    pieces = spark.read.parquet(path)
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counted = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in counted.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = counted.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = _placed(F.col("length"), F.col("before") + F.col("place"), plan_sequences(counts, capacity))
    return (
        pieces.join(before, ["part", "length"]).withColumn("placed", placed)
        .select(F.col("key").alias(key), "piece", "start", "length", "ids", "placed.*")
    )


def sequences(pieces: DataFrame) -> DataFrame:
    """``sequence_id``, ``ids`` and the ``lengths`` of the pieces in it, in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    return pieces.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id",
        F.aggregate("parts", F.lit(bytearray()), lambda ids, part: F.concat(ids, part["ids"])).alias("ids"),
        F.col("parts.length").alias("lengths"),
    )
