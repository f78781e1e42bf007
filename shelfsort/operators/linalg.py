"""Distributed Gram matrices and the small decompositions fitted from them.

Both reductions used by the feature job depend on the data only through X'X (and the
column sums): a truncated SVD without centring (right singular vectors are the
eigenvectors of X'X) and sparse PCA (its loadings depend on the centred Gram matrix).
The driver receives a width x width matrix whatever the number of rows. For vectors as wide as
the attribute names that people type, it receives width x components instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfsort.session import ship_package


def gram(df: DataFrame, col: str) -> tuple[np.ndarray, np.ndarray, int]:
    """X'X, column sums and row count over the non-null vectors or arrays of doubles in ``col``.

    Spark sums the partial matrices of the partitions in a tree; sparse vectors stay sparse.
    """
    vector = F.col(col) if isinstance(df.schema[col].dataType, VectorUDT) else array_to_vector(F.col(col))
    x = df.where(F.col(col).isNotNull()).select(vector.alias("x"))
    found = x.select(Summarizer.metrics("count", "sum").summary(F.col("x")).alias("s")).first()["s"]
    if found is None or not found["count"]:
        return np.zeros((0, 0)), np.zeros(0), 0
    matrix = RowMatrix(MLUtils.convertVectorColumnsFromML(x, "x")).computeGramianMatrix()
    return matrix.toArray(), found["sum"].toArray(), int(found["count"])


def sign_fix(v: np.ndarray) -> np.ndarray:
    """Flip each row so its entry of largest absolute value is positive (lowest index on ties)."""
    v = v.copy()
    for j in range(v.shape[0]):
        i = int(np.argmax(np.abs(v[j])))
        if v[j, i] < 0:
            v[j] = -v[j]
    return v


def top_right_singular_vectors(xtx: np.ndarray, n_rows: int, k: int) -> np.ndarray:
    """The k leading right singular vectors of X (rows of the result), from X'X."""
    k = int(min(k, xtx.shape[0], n_rows))
    if k <= 0:
        return np.zeros((0, xtx.shape[0]))
    w, v = np.linalg.eigh((xtx + xtx.T) / 2)
    order = np.argsort(-w, kind="stable")[:k]
    return sign_fix(v[:, order].T)


def sparse_pca_components(xtx: np.ndarray, sums: np.ndarray, n: int, k: int, alpha: float = 1.0) -> np.ndarray:
    """Sparse loadings (k x V) of the data with this Gram matrix, these column sums and n rows."""
    k = int(min(k, xtx.shape[0]))
    if n == 0 or k == 0:
        return np.zeros((k, xtx.shape[0]))
    mean = sums / n
    cov = xtx - n * np.outer(mean, mean)
    lam, q = np.linalg.eigh((cov + cov.T) / 2)
    return sparse_loadings(q * np.sqrt(np.clip(lam, 0, None)), k, alpha)


def sparse_loadings(y: np.ndarray, k: int, alpha: float = 1.0, max_iter: int = 200, tol: float = 1e-8) -> np.ndarray:
    """Sparse loadings (k x V) minimizing 0.5 ||Xc' - C D||^2 + alpha ||C||_1, ||D_j|| <= 1.

    Xc is the centred data and ``y`` a matrix of V rows with Y Y' = Xc' Xc, which gives the same
    loadings C as the full data (Mairal et al., ICML 2009, with the dictionary confined to the
    data's row space). Rows are normalized to unit length and signed so the largest loading is positive.
    """
    u, s, vt = np.linalg.svd(y, full_matrices=False)
    code = u[:, :k] * s[:k]
    dic = vt[:k].copy()
    prev = np.inf
    for _ in range(max_iter):
        # Lasso step on the codes: cyclic coordinate descent over atoms, all rows at once.
        dd = dic @ dic.T
        yd = y @ dic.T
        for j in range(k):
            if dd[j, j] <= 0:
                code[:, j] = 0
                continue
            r = yd[:, j] - code @ dd[:, j] + code[:, j] * dd[j, j]
            code[:, j] = np.sign(r) * np.maximum(np.abs(r) - alpha, 0) / dd[j, j]
        # Dictionary step: block coordinate descent on atoms, projected to the unit ball.
        resid = y - code @ dic
        for j in range(k):
            cj = code[:, j]
            nrm = cj @ cj
            resid += np.outer(cj, dic[j])
            if nrm < 1e-12:
                dic[j] = 0
            else:
                d = cj @ resid / nrm
                dn = np.linalg.norm(d)
                dic[j] = d / dn if dn > 1 else d
            resid -= np.outer(cj, dic[j])
        cost = 0.5 * np.sum(resid ** 2) + alpha * np.abs(code).sum()
        if abs(prev - cost) <= tol * max(1.0, abs(cost)):
            break
        prev = cost
    comp = code.T.copy()
    norms = np.linalg.norm(comp, axis=1)
    comp[norms > 0] /= norms[norms > 0, None]
    return sign_fix(comp)


#: Up to this width the whole Gram matrix (128 MB) goes to the driver.
WIDEST_GRAM = 4_000
#: Directions followed beyond those asked for, which makes these converge faster.
SPARE_DIRECTIONS = 10


def fit_sparse_pca(df: DataFrame, col: str, width: int, k: int, alpha: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """(projection width x k, column means) of sparse PCA over a column of sparse vectors."""
    if width <= WIDEST_GRAM:
        xtx, sums, n = gram(df, col)
        components = sparse_pca_components(xtx, sums, n, k, alpha) if n else np.zeros((min(k, width), width))
        sums = sums if n else np.zeros(width)
    else:
        basis, strengths, sums, n = leading_directions(df, col, width, k + SPARE_DIRECTIONS)
        components = sparse_loadings(basis * strengths, k, alpha)
    return ridge_projection(components), sums / max(n, 1)


def leading_directions(df: DataFrame, col: str, width: int, m: int, most_passes: int = 40, tol: float = 1e-7,
                       seed: int = 42) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """The m leading principal directions (width x m), singular values, column sums and row count.

    Block power iteration: each pass multiplies the centred Gram matrix, which is never made, by m
    directions. It ends when the captured variance grows by less than ``tol`` of itself. Tasks and the
    driver hold width x m numbers.
    """
    ship_package(df.sparkSession)
    parts = F.unwrap_udt(F.col(col))
    rows = df.where(F.col(col).isNotNull()).select(parts["indices"].alias("at"), parts["values"].alias("v")).persist()
    found = df.where(F.col(col).isNotNull()).select(Summarizer.metrics("count", "sum").summary(F.col(col)).alias("s")).first()["s"]
    n, sums = (int(found["count"]), found["sum"].toArray()) if found and found["count"] else (0, np.zeros(width))
    m = min(m, width)
    basis = np.linalg.qr(np.random.default_rng(seed).normal(size=(width, m)))[0]
    captured, variances = -1.0, np.zeros(m)
    for _ in range(most_passes if n else 0):
        image = _gram_times(rows, basis) - np.outer(sums, sums @ basis / n)
        variances, turn = np.linalg.eigh(basis.T @ image)
        variances, turn = np.clip(variances[::-1], 0, None), turn[:, ::-1]
        if variances.sum() - captured <= tol * variances.sum():
            basis = basis @ turn
            break
        captured = variances.sum()
        basis = np.linalg.qr(image @ turn)[0]
    rows.unpersist()
    return basis, np.sqrt(variances), sums, n


def _gram_times(rows: DataFrame, basis: np.ndarray) -> np.ndarray:
    """X'X @ basis for sparse rows (at, v). Tasks add up their rows, then Spark adds up blocks of columns."""
    width, m = basis.shape
    block = 1024
    shared = rows.sparkSession.sparkContext.broadcast(basis)

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, m))
        for batch in batches:
            for at, v in zip(batch["at"], batch["v"]):
                total[at] += np.outer(v, v @ shared.value[at])
        for start in range(0, width, block):
            part = total[start : start + block]
            if part.any():
                yield pd.DataFrame({"start": [start], "part": [part.tobytes()]})

    def add_up(key: tuple, parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(np.frombuffer(p) for frame in parts for p in frame["part"])
        yield pd.DataFrame({"start": [key[0]], "part": [total.tobytes()]})

    schema = "start int, part binary"
    out = np.zeros((width, m))
    for start, part in rows.mapInPandas(multiply, schema).groupBy("start").applyInPandas(add_up, schema).collect():
        out[start : start + block] = np.frombuffer(part).reshape(-1, m)
    shared.unpersist()
    return out


def ridge_projection(components: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """V x k matrix P with scores = (x - mean) P, by ridge regression on the components."""
    k = components.shape[0]
    return components.T @ np.linalg.inv(components @ components.T + ridge * np.eye(k))


def project_by_group(group: str, col: str, matrices: dict[str, np.ndarray]) -> Column:
    """array<float> of x @ the matrix of the row's group; null where x or the group's matrix is missing."""
    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def _proj(groups: pd.Series, vectors: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(vectors), dtype=object)
        for g, rows in vectors[vectors.notna()].groupby(groups):
            if g in matrices:
                y = np.vstack([np.asarray(v, np.float64) for v in rows]) @ matrices[g]
                out[rows.index] = pd.Series(list(y.astype(np.float32)), index=rows.index, dtype=object)
        return out

    return _proj(F.col(group), F.col(col))


def project_sparse(vector: str, matrix: np.ndarray, out_width: int, mean: np.ndarray | None = None) -> Column:
    """array<float> of (x - mean) @ matrix for a column of sparse vectors, padded with zeros.

    Only positions and values that aren't zero go to Python.
    """
    padded = np.zeros((matrix.shape[0], out_width))
    padded[:, : matrix.shape[1]] = matrix
    origin = np.zeros(out_width) if mean is None else mean @ padded

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def _proj(positions: pd.Series, values: pd.Series) -> pd.Series:
        out = np.tile(-origin, (len(positions), 1))
        for i, (at, v) in enumerate(zip(positions, values)):
            if len(at):
                out[i] += v @ padded[at]
        return pd.Series(list(out.astype(np.float32)), dtype=object)

    parts = F.unwrap_udt(F.col(vector))
    return _proj(parts["indices"], parts["values"])
