"""Near-duplicates by SimHash fingerprints that differ in few bits.

Distinct fingerprints are dealt to shards by a vantage-point tree: at each node, those
within a radius of the vantage point go one way, the others the other way, and those in the
strip just outside the radius go both ways. Two fingerprints within the bit distance
therefore meet in a shard, whatever the boundaries (triangle inequality). Each shard goes on
in the same manner down to small sets, which are compared pair by pair.

A shard reports only which of its fingerprints hang together, never all pairs, and copies
share a fingerprint, so a group of thousands costs thousands of rows and not millions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsort.llm.links import components
from shelfsort.llm.worker_memory import free_earlier
from shelfsort.session import cut_lineage, ship_package

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: Fingerprints that a shard is meant to hold, and how many are drawn by hash to shape the tree.
SHARD_SIZE = 50_000
SAMPLE_SIZE = 50_000
#: Sets up to this size are compared pair by pair.
_PAIRWISE = 512
_BLOCK = 1 << 16


def fingerprint_text(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if it is set in over half the hashes of the text's shingles.

    Shingles are runs of words, A-Z in lower case, joined by a space; a text of fewer words is one
    shingle. Texts without words get 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, "int64")
    for i in range(0, n, _BLOCK):
        runs = zip(*(words[i + k : min(i + _BLOCK, n) + k] for k in range(min(shingle_words, len(words)))))
        hashes = np.array([digest(b" ".join(run), SEED) for run in runs], "<u8")
        bits = np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1, bitorder="little")
        ones += (np.ones(len(bits), "float32") @ bits.astype("float32")).astype("int64")
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<i8")[0])


def fingerprint(spark: SparkSession, text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Column of fingerprints as signed longs."""
    ship_package(spark)

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        free_earlier()
        for texts in batches:
            yield pd.Series([fingerprint_text(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(text)


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def _divide(values: np.ndarray, max_bits: int) -> tuple[np.uint64, int, float]:
    """Vantage point and radius that leave the smallest larger side, and that side's share."""
    best = (values[0], 0, 1.0)
    for vantage in values[:: max(1, len(values) // 8)][:8]:
        within = np.cumsum(np.bincount(_distance(values, vantage), minlength=65)) / len(values)
        larger = np.maximum(within[max_bits:], 1 - within[: 65 - max_bits])
        radius = int(larger.argmin())
        if larger[radius] < best[2]:
            best = (vantage, radius, float(larger[radius]))
    return best


class ShardTree:
    """A vantage-point tree whose leaves are numbered shards."""

    def __init__(self, sample: np.ndarray, total: int, max_bits: int, shard_size: int = SHARD_SIZE):
        self.max_bits, self.shards = max_bits, 0
        self.root = self._grow(sample, total / max(1, len(sample)), shard_size)

    def _grow(self, sample: np.ndarray, each: float, shard_size: int):
        if len(sample) * each > shard_size and len(sample) > 16:
            vantage, radius, share = _divide(sample, self.max_bits)
            if share < 0.95:
                far = _distance(sample, vantage)
                inner = self._grow(sample[far <= radius + self.max_bits], each, shard_size)
                return vantage, radius, inner, self._grow(sample[far > radius], each, shard_size)
        self.shards += 1
        return self.shards - 1

    def place(self, values: np.ndarray) -> list[list[int]]:
        """The shards of each fingerprint."""
        places: list[list[int]] = [[] for _ in values]
        open_nodes = [(self.root, np.arange(len(values)))]
        while open_nodes:
            node, rows = open_nodes.pop()
            if isinstance(node, int):
                for i in rows:
                    places[i].append(node)
            else:
                vantage, radius, inner, outer = node
                far = _distance(values[rows], vantage)
                open_nodes += [(inner, rows[far <= radius + self.max_bits]), (outer, rows[far > radius])]
        return places


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n nodes the smallest one that the links a-b lead to."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root != (up := root[root])).any():
            root = up
        if (root[a] == root[b]).all():
            return root


def _near_by_flips(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that tie a crowded set together like all its near pairs would.

    For sets that no vantage point divides. Near values become equal when half the bits are
    flipped in each; of those that meet in a value, the one with the fewest flips is near
    the others. Work grows with the set, not with its pairs.
    """
    keys, owners, flips = values, np.arange(len(values)), np.zeros(len(values), "int8")
    for _ in range((max_bits + 1) // 2):
        keys = np.concatenate([keys, *(keys ^ np.uint64(1 << bit) for bit in range(64))])
        flips = np.concatenate([flips, np.tile(flips + 1, 64)])
        owners = np.tile(owners, 65)
    order = np.lexsort((flips, keys))
    keys, owners, flips = keys[order], owners[order], flips[order]
    new = np.concatenate([[True], keys[1:] != keys[:-1]])
    head = np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))
    near = ~new & (flips[head] + flips <= max_bits)
    return owners[head[near]], owners[near]


def link_near(values: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """For each of the distinct values, the index of the first one that it is linked with by steps."""
    found_a, found_b = [], []
    open_sets = [np.arange(len(values))]
    while open_sets:
        rows = open_sets.pop()
        own = values[rows]
        if len(rows) <= _PAIRWISE:
            a, b = np.nonzero(np.triu(_distance(own[:, None], own[None, :]) <= max_bits, 1))
        else:
            vantage, radius, share = _divide(own, max_bits)
            if share < 0.95:
                far = _distance(own, vantage)
                open_sets += [rows[far <= radius + max_bits], rows[far > radius]]
                continue
            a, b = _near_by_flips(own, max_bits)
        if len(a):  # only what hangs together goes on, not each pair
            root = _roots(len(rows), a, b)
            linked = np.flatnonzero(root != np.arange(len(rows)))
            found_a.append(rows[linked])
            found_b.append(rows[root[linked]])
    none = np.array([], "int64")
    return _roots(len(values), np.concatenate([none, *found_a]), np.concatenate([none, *found_b]))


def near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of each document.

    Documents link when their fingerprints differ in at most ``max_bits`` bits; component_id is the
    smallest doc_id that links lead to, the document's own included. Null, empty and blank texts
    have fingerprint 0 and link like others. Repeated rows stay; rows without doc_id take part,
    and a component of such rows alone has no id.
    """
    spark = documents.sparkSession
    ship_package(spark)
    prints = cut_lineage(
        documents.select("doc_id", "text").select("doc_id", fingerprint(spark, F.col("text"), shingle_words).alias("fingerprint"))
    )
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")))
    total = distinct.count()
    share = min(1.0, SAMPLE_SIZE / max(1, total))
    drawn = distinct.where(F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 30)) < int(share * (1 << 30)) + 1)
    sample = np.array(sorted(r[0] for r in drawn.select("fingerprint").collect()), "int64").view("uint64")
    tree = ShardTree(sample, total, max_bits, shard_size)

    @F.pandas_udf("array<int>")
    def shards(values: pd.Series) -> pd.Series:
        return pd.Series(tree.place(values.to_numpy("int64").view("uint64")), dtype=object)

    def link_shard(shard: pd.DataFrame) -> pd.DataFrame:
        values = np.sort(shard["fingerprint"].to_numpy("int64"))
        root = link_near(values.view("uint64"), max_bits)
        linked = root != np.arange(len(values))
        return pd.DataFrame({"a": values[linked], "b": values[root[linked]]})

    dealt = distinct.select("fingerprint", F.explode(shards("fingerprint")).alias("shard"))
    links = dealt.groupBy("shard").applyInPandas(link_shard, "a long, b long")
    found = components(links).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(found, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    first = grouped.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    named = grouped.join(first, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
