"""Nearest vectors by cosine, with vantage-point trees.

Unit vectors are as far apart as their angle says, so the triangle inequality holds for
them. A tree over a sample deals the vectors to shards; every shard builds a tree of its
own. A query first searches its own shard, which bounds how far its k-th neighbour can be,
then every other shard that may hold something nearer. What a tree may skip is relaxed by a
factor: with 1 the search is exact, with more it skips what is only just within reach.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfsort.session import cut_lineage, ship_package

#: Vectors that a shard is meant to hold, and how many are drawn by hash to shape the tree over shards.
SHARD_SIZE = 20_000
SAMPLE_SIZE = 20_000
RELAX = 1.0
#: Queries that meet a shard in one task, on average. More of them meet it in several.
QUERIES_TOGETHER = 50_000
_LEAF = 128
_QUERIES = 4_096


def _units(rows) -> tuple[np.ndarray, np.ndarray]:
    """Vectors as a matrix, and their lengths."""
    matrix = np.array([*rows], "float64")
    return matrix, np.sqrt((matrix * matrix).sum(axis=1))


def _apart(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * cosine))


class Tree:
    """A vantage-point tree over unit vectors, down to ``leaf`` of them; leaves are numbered."""

    def __init__(self, units: np.ndarray, leaf: int):
        self.leaves: list[np.ndarray] = []
        self.root = self._grow(units, np.arange(len(units)), leaf)

    def _grow(self, units: np.ndarray, rows: np.ndarray, leaf: int):
        if len(rows) > leaf:
            vantage = units[rows[0]]
            far = _apart(units[rows] @ vantage)
            radius = float(np.median(far))
            if 0 < (far <= radius).sum() < len(rows):
                inner = self._grow(units, rows[far <= radius], leaf)
                return vantage, radius, inner, self._grow(units, rows[far > radius], leaf)
        self.leaves.append(rows)
        return len(self.leaves) - 1

    def home(self, units: np.ndarray) -> np.ndarray:
        """The leaf that each vector falls into."""
        homes, open_nodes = np.zeros(len(units), "int32"), [(self.root, np.arange(len(units)))]
        while open_nodes:
            node, rows = open_nodes.pop()
            if isinstance(node, int):
                homes[rows] = node
            else:
                inside = _apart(units[rows] @ node[0]) <= node[1]
                open_nodes += [(node[2], rows[inside]), (node[3], rows[~inside])]
        return homes

    def sweep(self, units: np.ndarray, reach: np.ndarray, relax: float, visit) -> None:
        """Call ``visit(leaf, rows)`` once a leaf, for the vectors that may have something there in reach.

        A visit may shorten the reach of its rows.
        """
        open_nodes = [(self.root, np.arange(len(units)))]
        while open_nodes:
            node, rows = open_nodes.pop()
            if isinstance(node, int):
                visit(node, rows)
            elif len(rows):
                vantage, radius, inner, outer = node
                beyond = (_apart(units[rows] @ vantage) - radius) * relax
                open_nodes += [(inner, rows[beyond <= reach[rows]]), (outer, rows[-beyond <= reach[rows]])]


def _search_shard(shard: pd.DataFrame, asked: pd.DataFrame, k: int, relax: float) -> Iterator[pd.DataFrame]:
    """The k nearest in the shard for each query, as far as they are within its reach."""
    ids = shard["id"].to_numpy("int64")
    vectors, lengths = _units(shard["vector"])
    tree = Tree(vectors / lengths[:, None], _LEAF)
    for i in range(0, len(asked), _QUERIES):
        block = asked.iloc[i : i + _QUERIES]
        own = block["id"].to_numpy("int64")
        queries, query_lengths = _units(block["vector"])
        best = np.full((len(own), k), -np.inf)
        best_ids = np.full((len(own), k), np.iinfo("int64").max)
        reach = block["reach"].to_numpy("float64").copy()

        def visit(leaf: int, rows: np.ndarray) -> None:
            if not len(rows):
                return
            there = tree.leaves[leaf]
            # einsum sums every pair in the same order, so equal vectors get equal scores
            cosine = np.einsum("ij,kj->ik", queries[rows], vectors[there]) / (query_lengths[rows, None] * lengths[there])
            cosine[own[rows, None] == ids[there]] = -np.inf
            better = cosine.max(axis=1) >= best[rows, -1]
            rows, cosine = rows[better], cosine[better]
            scores = np.hstack([best[rows], cosine])
            names = np.hstack([best_ids[rows], np.broadcast_to(ids[there], cosine.shape)])
            order = np.lexsort((names, -scores), axis=1)[:, :k]
            best[rows] = np.take_along_axis(scores, order, 1)
            best_ids[rows] = np.take_along_axis(names, order, 1)
            # rounding may not cost a neighbour that is as near as the k-th
            reach[rows] = np.minimum(reach[rows], _apart(best[rows, -1]) + 1e-7)

        units = queries / query_lengths[:, None]
        home = tree.home(units)
        for leaf in np.unique(home):
            visit(leaf, np.flatnonzero(home == leaf))
        tree.sweep(units, reach, relax, lambda leaf, rows: visit(leaf, rows[home[rows] != leaf]))
        at, place = np.nonzero(best > -np.inf)
        yield pd.DataFrame({"query_id": own[at], "vec_id": best_ids[at, place], "score": best[at, place]})


def nearest(
    candidates: DataFrame, queries: DataFrame, k: int = 5, relax: float = RELAX, shard_size: int = SHARD_SIZE,
    queries_together: int = QUERIES_TOGETHER,
) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of each query's k nearest candidates.

    Both tables hold (vec_id, embedding). Nearest first, ties to the smaller vec_id; a
    candidate with the query's own id is left out. Vectors that are null, zero, without
    an id, or hold null or non-finite components take no part; all others must be of one length.
    """
    spark = candidates.sparkSession
    ship_package(spark)
    vectors, asked = _usable(candidates), _usable(queries)
    # Of equal vectors only the first k + 1 can be among anyone's k nearest.
    same = Window.partitionBy("vector").orderBy("id")
    vectors = cut_lineage(vectors.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1).drop("copy"))
    total = vectors.count()
    share = min(1.0, SAMPLE_SIZE / max(1, total))
    drawn = vectors.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30)) + 1).orderBy("id")
    rows = [r["vector"] for r in drawn.select("vector").collect()]
    if not rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample, lengths = _units(rows)
    tree = Tree(sample / lengths[:, None], max(1, int(shard_size * share)))
    tree.leaves = []  # only the way to them is needed

    @F.pandas_udf("int")
    def home(batch: pd.Series) -> pd.Series:
        found, sizes = _units(batch)
        return pd.Series(tree.home(found / sizes[:, None]))

    @F.pandas_udf("array<int>")
    def others(batch: pd.Series, reach: pd.Series, own: pd.Series) -> pd.Series:
        found, sizes = _units(batch)
        places: list[list[int]] = [[] for _ in own]

        def visit(shard: int, rows: np.ndarray) -> None:
            for i in rows:
                if own[i] != shard:
                    places[i].append(shard)

        tree.sweep(found / sizes[:, None], reach.to_numpy("float64"), relax, visit)
        return pd.Series(places, dtype=object)

    def search(shard: Iterator[pd.DataFrame] | pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if not len(shard) or not len(block):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return pd.concat([*_search_shard(shard, block, k, relax)])

    blocks = max(1, math.ceil(asked.count() / queries_together))
    sharded = vectors.select("id", "vector", home("vector").alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))

    def searched(routed: DataFrame) -> DataFrame:
        dealt = routed.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
        return (
            sharded.groupBy("shard", "block").cogroup(dealt.groupBy("shard", "block"))
            .applyInPandas(search, "query_id long, vec_id long, score double")
        )

    nearby = cut_lineage(searched(asked.withColumns({"shard": home("vector"), "reach": F.lit(2.1)})))
    found = nearby.groupBy("query_id").agg(F.count("*").alias("found"), F.min("score").alias("least"))
    reach = F.when(F.col("found") >= k, F.sqrt(F.greatest(F.lit(0.0), 2 - 2 * F.col("least"))) + 1e-7).otherwise(2.1)
    further = (
        asked.join(found, F.col("id") == F.col("query_id"), "left")
        .select("id", "vector", reach.alias("reach"), home("vector").alias("own"))
        .select("id", "vector", "reach", F.explode(others("vector", "reach", "own")).alias("shard"))
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        nearby.unionByName(searched(further))
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _usable(table: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        table.select(F.col("vec_id").cast("long").alias("id"), vector.alias("vector"))
        .where(F.col("id").isNotNull() & F.col("vector").isNotNull() & F.coalesce(finite, F.lit(False)))
        .where(F.exists("vector", lambda x: x != 0))
    )
