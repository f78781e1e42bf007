"""Byte-level BPE encoding and decoding with the rank files of public tokenizers.

A text is cut by the tokenizer's split pattern; each piece is merged on its own. A segment
tree over the piece's byte positions holds the rank of the pair that starts at each live
position, so its root is the leftmost pair of lowest rank and a merge costs a few point
updates: a piece of n bytes takes O(n log n), however long it is. Words repeat, so every
worker remembers the ids of the words it has met lately.

Null texts encode like empty ones: no ids.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shelfsort.llm.worker_memory import Remembered, kept
from shelfsort.session import ship_package

#: How the public rank files expect a text to be cut into pieces.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORDS = re.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")

_NO_PAIR = 1 << 62


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from lines of ``base64 rank``."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


def _update(tree: list[int], at: int, value: int) -> None:
    """Set a leaf of the tree of minima and what changes above it."""
    tree[at] = value
    while at > 1:
        other = tree[at ^ 1]
        if other < value:
            value = other
        at >>= 1
        if tree[at] == value:
            return
        tree[at] = value


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece of at least one byte."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    leaves = 1 << (n - 1).bit_length()
    end = list(range(1, n + 1))  # where the part that starts here ends
    before = list(range(-1, n))  # where the part before the one that starts here starts
    # A pair's value is its rank, then its position: the smaller, the sooner it is merged.
    tree = [_NO_PAIR] * (2 * leaves)
    for i in range(n - 1):
        rank = ranks.get(piece[i : i + 2])
        if rank is not None:
            tree[leaves + i] = rank * n + i
    for at in range(leaves - 1, 0, -1):
        left, right = tree[2 * at], tree[2 * at + 1]
        tree[at] = left if left < right else right
    while (first := tree[1]) != _NO_PAIR:
        start = first % n
        gone = end[start]
        stop = end[start] = end[gone]
        before[stop] = start
        _update(tree, leaves + gone, _NO_PAIR)
        rank = ranks.get(piece[start : end[stop]]) if stop < n else None
        _update(tree, leaves + start, _NO_PAIR if rank is None else rank * n + start)
        if start:
            left = before[start]
            rank = ranks.get(piece[left:stop])
            _update(tree, leaves + left, _NO_PAIR if rank is None else rank * n + left)
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at : end[at]]])
        at = end[at]
    return ids


class Codec:
    """Encodes text to packed ids and decodes them, by one rank file.

    No piece holds white space after other characters, so a text is first cut into words
    with the space before them; only words not met lately go through the split pattern.
    """

    def __init__(self, data: bytes):
        self.ranks = parse_ranks(data)
        self.tokens = dict(zip(self.ranks.values(), self.ranks))
        self.split = regex.compile(SPLIT_PATTERN)
        self.words = Remembered(self._encode_word)

    def _encode_word(self, word: str) -> bytes:
        ids = [i for piece in self.split.findall(word) for i in merge_piece(piece.encode(), self.ranks)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.words.__getitem__, _WORDS.findall(text or "")))

    def decode(self, packed: bytes | None) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed or b"", "<u4").tolist()))


def _codec(digest: str, data) -> Codec:
    return kept(("codec", digest), lambda: Codec(data.value))


class Tokenizer:
    """Column functions for one rank file, which is read here and sent to the executors.

    ``path`` names the file; a bare file name is looked up in the folder TOKENIZER_DIR.
    """

    def __init__(self, spark: SparkSession, path: str):
        ship_package(spark)
        if not os.path.dirname(path):
            path = os.path.join(os.environ["TOKENIZER_DIR"], path)
        with open(path, "rb") as f:
            data = f.read()
        self.version = os.path.splitext(os.path.basename(path))[0]
        self._key = (hashlib.sha256(data).hexdigest(), spark.sparkContext.broadcast(data))

    def encode(self, text: Column) -> Column:
        """Token ids as binary: little-endian unsigned 32-bit integers, one after another."""
        key = self._key

        @F.pandas_udf("binary")
        def encode_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            codec = _codec(*key)
            for texts in batches:
                yield pd.Series([codec.encode(t) for t in texts], dtype=object)

        return encode_texts(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that packed ids stand for."""
        key = self._key

        @F.pandas_udf("binary")
        def decode_ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            codec = _codec(*key)
            for packed in batches:
                yield pd.Series([codec.decode(p) for p in packed], dtype=object)

        return decode_ids(ids)

    def round_trip(self, text: Column) -> Column:
        """Struct of ``ids`` and what they decode to, ``decoded``, in one pass of a text through Python."""
        key = self._key

        @F.pandas_udf("ids binary, decoded binary")
        def encode_and_decode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            codec = _codec(*key)
            for texts in batches:
                ids = [codec.encode(t) for t in texts]
                yield pd.DataFrame({"ids": ids, "decoded": [codec.decode(i) for i in ids]}, dtype=object)

        return encode_and_decode(text)

    def count(self, text: Column) -> Column:
        """Number of tokens."""
        key = self._key

        @F.pandas_udf("long")
        def count_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            codec = _codec(*key)
            for texts in batches:
                yield pd.Series([len(codec.encode(t)) // 4 for t in texts], dtype="int64")

        return count_tokens(text)
