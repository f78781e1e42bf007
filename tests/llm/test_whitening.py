"""Whitening against NumPy's eigenvectors on made-up vectors."""

import numpy as np
import pytest

from shelfsort.llm import jobs, whitening


def whitened_by_hand(rows, kept):
    rows = [(i, v) for i, v in rows if v and all(c is not None and np.isfinite(c) for c in v)]
    x = np.array([[int(np.floor(64 * float(c))) for c in v] for _, v in rows], "int64")
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    centred = (n * fitted - sums) / n
    e, v = np.linalg.eigh(centred.T @ centred / n)
    e, v = e[::-1], v[:, ::-1]
    kept = min(kept, int((e > e[0] * 1e-12).sum()))
    values = (n * x - sums) / n @ v[:, :kept] / np.sqrt(e[:kept])
    return [i for i, _ in rows], n, [sum(int(d) ** 2 for d in row) for row in n * x - sums], values, e[:kept] / e.sum()


def check(found, rows, kept=16):
    ids, n, deviations, values, explained = whitened_by_hand(rows, kept)
    kept = len(explained)
    table = {(r["vec_id"], r["component"]): r for r in found}
    assert len(found) == len(table) == len(ids) * kept
    got = np.array([[table[i, k + 1]["whitened"] for k in range(kept)] for i in ids])
    signs = np.sign((got * values).sum(axis=0))
    np.testing.assert_allclose(got * signs, values, atol=1e-7)
    np.testing.assert_allclose([table[ids[0], k + 1]["explained"] for k in range(kept)], explained, rtol=1e-8)
    assert [table[i, 1]["deviation"] for i in ids] == deviations
    assert {r["n"] for r in found} == {n} and all(r["identity_error"] < 1e-6 for r in found)


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, n string")


@pytest.mark.parametrize("constant", [False, True])
def test_components_equal_eigenvectors(spark, constant):
    rng = np.random.default_rng(3)
    made = rng.normal(size=(400, 12)) * 1.6 ** np.arange(12) @ np.linalg.qr(rng.normal(size=(12, 12)))[0]
    if constant:
        made[:, 4], made[:, 7] = 2.0, made[:, 1]
    made = made.astype("float32")
    made[100:300] = made[7]
    rows = [(i, v.tolist()) for i, v in enumerate(made)]
    odd = [(900, None), (901, [float("nan")] * 12), (902, [None] * 12), (903, [float("inf")] * 12), (904, []), (905, [1.0] * 3)]
    check(whitening.whitened(vectors(spark, rows + odd)).collect(), rows)


def test_vectors_without_variance(spark):
    assert whitening.whitened(vectors(spark, [])).count() == 0
    assert whitening.whitened(vectors(spark, [(1, None)])).count() == 0
    assert whitening.whitened(vectors(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0


def test_whitening_of_whole_tables(spark, small_dir):
    rows = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()]
    check(jobs.whitened_vectors(spark, small_dir).collect(), rows)


def test_whitening_of_tables_with_repeated_and_odd_rows(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/odd/embeddings.parquet")
    rows = [(r["vec_id"], r["embedding"]) for r in table.collect()]
    ids, n, deviations, values, explained = whitened_by_hand(rows, 16)
    found = jobs.whitened_vectors(spark, f"{data_dir}/odd").collect()
    assert sorted((r["vec_id"] or 0, r["deviation"]) for r in found if r["component"] == 1) == sorted((i or 0, d) for i, d in zip(ids, deviations))
    assert len(found) == len(ids) * len(explained) and {r["n"] for r in found} == {n}
