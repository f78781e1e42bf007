"""Whitening of vectors: uncorrelated components of unit variance, found by shifted CholeskyQR.

Entries are rounded down to a grid, so that equal vectors are recognised and all sums of them
are exact. Every distinct vector counts once. The centred vectors are made orthogonal in a few
passes: each pass sums the Gram matrix of the rows as they are by then, and the rows solved
against its Cholesky factor are closer to orthogonal. The first pass shifts the diagonal,
which keeps the factor defined for nearly dependent dimensions. The factors' product R stands for all
rows, so its singular value decomposition is theirs (Fukaya et al., *Shifted Cholesky QR*, 2020).

Matrices are as wide as a vector; no row leaves the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsort.session import ship_package, work_path

COMPONENTS = 16
#: Grid steps in a unit.
STEPS = 64
#: Entries beyond so many steps count as that many, which keeps sums over 2^31 vectors exact.
_FAR = 2**31 - 1
#: Directions with a smaller share of the largest deviation count as constant.
_LEAST_SHARE = 1e-10
_PASSES = 4

RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _gram(vectors: DataFrame, rows_of: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """Q'Q, where Q holds ``rows_of`` the vectors."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = rows_of(_matrix(batch.column("x")))
            total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"row": pa.array(range(width), "int32"), "sums": [*total]})

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, sums in zip(batch.column("row").to_pylist(), _matrix(batch.column("sums"))):
                totals[row] = totals.get(row, 0.0) + sums
        yield pa.RecordBatch.from_pydict({"row": pa.array([*totals], "int32"), "sums": pa.array([*totals.values()], pa.list_(pa.float64()))})

    schema = "row int, sums array<double>"
    found = vectors.mapInArrow(partial, schema).repartition("row").mapInArrow(add_up, schema).collect()
    return np.array([r["sums"] for r in sorted(found)])


def _solved(rows: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """Q of Q R = rows for the product R of upper triangular factors, the first applied first."""
    for factor in factors:
        solved = np.empty_like(rows)
        for j in range(rows.shape[1]):
            solved[:, j] = (rows[:, j] - solved[:, :j] @ factor[:j, j]) / factor[j, j]
        rows = solved
    return rows


@dataclass(frozen=True)
class Whitening:
    """``n`` distinct vectors, their sums by dimension, unit components (as columns) and the variances along them."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def offsets(self, x: np.ndarray) -> np.ndarray:
        """n times each vector's distance from the mean: whole numbers."""
        return self.n * x - self.sums

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.offsets(x) / self.n @ self.components / np.sqrt(self.variances)


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fitted on the distinct vectors in ``x``, all of one length; None if there are none.

    There are fewer components where the vectors vary in fewer directions.
    """

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sums = _matrix(batch.column("x")).sum(axis=0)
                yield pa.RecordBatch.from_pydict({"at": pa.array(range(len(sums)), "int32"), "n": [batch.num_rows] * len(sums), "sums": sums})

    summed = vectors.mapInArrow(sum_up, "at int, n long, sums long").groupBy("at").agg(F.sum("n").alias("n"), F.sum("sums").alias("sums"))
    found = summed.orderBy("at").collect()
    if not found:
        return None
    n, sums, width = found[0]["n"], np.array([r["sums"] for r in found], "int64"), len(found)
    factors: list[np.ndarray] = []
    product = np.eye(width)
    while True:
        gram = _gram(vectors, lambda x: _solved((n * x - sums) / n, factors), width)
        if not factors:
            total_variance = np.trace(gram) / n
            if not total_variance:
                return Whitening(n, sums, np.zeros((width, 0)), np.zeros(0), 0.0)
        if len(factors) == _PASSES or (factors and np.abs(gram - np.eye(width)).max() < 1e-13 * width):
            break
        shift = 11 * (n + width + 1) * width * np.finfo(float).eps * np.linalg.norm(gram, 2)
        try:
            factor = np.linalg.cholesky(gram + (0 if factors else shift) * np.eye(width)).T
        except np.linalg.LinAlgError:  # constant directions never become orthogonal
            factor = np.linalg.cholesky(gram + shift * np.eye(width)).T
        factors = [*factors, factor]
        product = factor @ product
    # What the last pass left of the rows' own Gram matrix belongs to R as well.
    values, axes = np.linalg.eigh(gram)
    _, deviations, directions = np.linalg.svd(np.sqrt(np.maximum(values, 0))[:, None] * axes.T @ product)
    kept = min(components, int((deviations > deviations[0] * _LEAST_SHARE).sum()))
    return Whitening(n, sums, directions[:kept].T, deviations[:kept] ** 2 / n, float(total_variance))


def whitened(embeddings: DataFrame, components: int = COMPONENTS, steps: int = STEPS) -> DataFrame:
    """A row of RESULT for each vector of (vec_id, embedding) and component, by falling variance.

    ``deviation`` is the exact sum of squares of n x - S, for a vector x of grid steps and the sums S
    of the n distinct vectors (null if it passes 64 bits), ``explained`` the component's share of all
    variance and ``identity_error`` the largest entry of the whitened vectors' covariance minus the identity.

    Vectors that are null or hold null or non-finite entries take no part, nor do those that aren't as long as
    most (as the longer ones, if lengths are equally frequent). Without variance there are no rows.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    entries = F.col("embedding").cast("array<double>")
    finite = F.forall("entries", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))

    def step(c: Column) -> Column:
        return F.greatest(F.lit(-_FAR), F.least(F.lit(_FAR), F.floor(c * steps))).cast("long")

    usable = (
        embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), entries.alias("entries"))
        .where(F.coalesce(finite, F.lit(False)) & (F.size("entries") > 0))
        .select("vec_id", F.transform("entries", step).alias("x"))
    )
    lengths = usable.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths is None:
        return spark.createDataFrame([], RESULT)
    usable = usable.where(F.size("x") == lengths["length"])
    path = work_path(spark, "distinct-vectors")
    usable.select("x").distinct().write.parquet(path)
    distinct = spark.read.parquet(path)
    model = fit_whitening(distinct, components)
    kept = len(model.variances)
    if not kept:
        return spark.createDataFrame([], RESULT)
    error = float(np.abs(_gram(distinct, model.apply, kept) / model.n - np.eye(kept)).max())

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"))
            yield pa.RecordBatch.from_pydict(
                {"vec_id": batch.column("vec_id"), "deviation": _squares(model.offsets(x)), "values": [*model.apply(x)]}
            )

    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances])
    return (
        usable.mapInArrow(apply, "vec_id long, deviation long, values array<double>")
        .select("vec_id", "deviation", F.posexplode("values").alias("at", "whitened"))
        .select(
            "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
            "whitened", explained[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"),
        )
    )


def _squares(offsets: np.ndarray) -> pa.Array:
    """Exact sums of squares by row; null beyond 64 bits."""
    if len(offsets) and float(np.abs(offsets).max()) ** 2 * offsets.shape[1] > 2**62:
        sums = (offsets.astype(object) ** 2).sum(axis=1)
        return pa.array([s if s < 2**63 else None for s in sums], "int64")
    return pa.array((offsets**2).sum(axis=1))
