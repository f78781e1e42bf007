import numpy as np
import pytest
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import functions as F

from shelfsort.operators import linalg


def test_gram_and_svd_match_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 12)) @ np.diag(np.linspace(3, 0.2, 12))
    rows = [(("a" if i % 2 else "b"), [float(v) for v in r]) for i, r in enumerate(x)]
    df = spark.createDataFrame(rows + [("a", None)], "g string, v array<double>").repartition(4)
    xa = x[1::2]
    m, s, n = linalg.gram(df.where("g = 'a'"), "v")
    assert n == len(xa)
    assert np.allclose(m, xa.T @ xa) and np.allclose(s, xa.sum(0))
    v = linalg.top_right_singular_vectors(m, n, 5)
    _, _, vt = np.linalg.svd(xa, full_matrices=False)
    for j in range(5):
        assert abs(abs(v[j] @ vt[j]) - 1) < 1e-8
        assert v[j][np.argmax(np.abs(v[j]))] > 0


def test_sparse_pca_gets_sparser_with_alpha():
    rng = np.random.default_rng(5)
    x = (rng.random((400, 20)) < np.linspace(0.05, 0.6, 20)).astype(float)
    xtx, sums, n = x.T @ x, x.sum(0), len(x)
    zeros = []
    for alpha in (0.1, 1.0, 5.0):
        c = linalg.sparse_pca_components(xtx, sums, n, 6, alpha)
        assert c.shape == (6, 20)
        norms = np.linalg.norm(c, axis=1)
        assert np.all((np.abs(norms - 1) < 1e-9) | (norms == 0))
        zeros.append(int((np.abs(c) < 1e-12).sum()))
    assert zeros[0] <= zeros[1] <= zeros[2]


def test_sparse_projection(spark):
    m = np.arange(6, dtype=float).reshape(3, 2)
    df = spark.createDataFrame([(Vectors.sparse(3, {0: 1.0, 2: 3.0}),), (Vectors.sparse(3, {}),)], ["v"])
    got = [r[0] for r in df.select(linalg.project_sparse("v", m, 3, np.array([1.0, 1.0, 1.0]))).collect()]
    assert got[0] == pytest.approx([-2.0 + 2 * 4, -3.0 + 2 * 5, 0.0])
    assert got[1] == pytest.approx([-6.0, -9.0, 0.0])


def _sparse_rows(spark, x):
    rows = [(Vectors.sparse(x.shape[1], [(int(j), float(r[j])) for j in np.flatnonzero(r)]),) for r in x]
    return spark.createDataFrame(rows, ["v"]).repartition(3)


def test_power_iteration_finds_the_subspace_of_numpy(spark):
    rng = np.random.default_rng(9)
    groups = rng.integers(0, 5, 500)  # rows of a group share most of their flags
    x = (rng.random((500, 40)) < np.where(np.arange(40) // 8 == groups[:, None], 0.8, 0.05)).astype(float)
    x[0] = 0
    basis, strengths, sums, n = linalg.leading_directions(_sparse_rows(spark, x), "v", 40, 4)
    _, s, vt = np.linalg.svd(x - x.mean(0), full_matrices=False)
    assert n == 500 and np.allclose(sums, x.sum(0))
    assert strengths == pytest.approx(s[:4], rel=1e-4)
    assert np.linalg.svd(vt[:4] @ basis)[1].min() > 0.999


def test_sparse_pca_of_50000_attribute_names(spark):
    names = 50_000
    rows = spark.range(4000).select(F.array(F.pmod("id", F.lit(3)), 3 + F.pmod(F.xxhash64("id"), F.lit(names - 3))).alias("at"))
    to_vector = F.udf(lambda at: Vectors.sparse(names, {int(i): 1.0 for i in at}), VectorUDT())
    projection, mean = linalg.fit_sparse_pca(rows.select(to_vector("at").alias("v")), "v", names, 2)
    assert projection.shape == (names, 2) and mean[:3].sum() == pytest.approx(1.0)
    # what sets the rows apart is which of the first three names they have
    assert np.abs(projection[:3]).max(0).min() > 0.5 and np.abs(projection[3:]).max() < 0.1
