from pyspark.sql import functions as F

from shelfsort.operators import sampling


def _pop(spark, n=997):
    rows = [(i, f"class{'ABCDEFG'[i % 7] if i % 11 else 'H'}") for i in range(n)]
    return spark.createDataFrame(rows, "product_id long, category string")


def test_quotas_largest_remainder():
    q = sampling.quotas({"a": 5, "b": 3, "c": 2}, 4)
    assert sum(q.values()) == 4 and q == {"a": 2, "b": 1, "c": 1}
    assert sampling.quotas({"B": 1, "a": 1}, 1) == {"B": 1, "a": 0}  # ties by code point


def test_holdout_exact_and_stable(spark):
    pop = _pop(spark)
    counts = sampling.class_counts(pop, "category")
    want = sampling.quotas(counts, -(-997 // 5))
    a = sampling.holdout_split(pop, "category", "product_id")
    got = {r[0]: r[1] for r in a.where("split = 'test'").groupBy("category").count().collect()}
    assert got == {k: v for k, v in want.items() if v}
    b = sampling.holdout_split(pop.repartition(13), "category", "product_id")
    ta = {r[0] for r in a.where("split = 'test'").select("product_id").collect()}
    tb = {r[0] for r in b.where("split = 'test'").select("product_id").collect()}
    assert ta == tb and a.count() == 997


def test_three_way_and_folds(spark):
    pop = _pop(spark)
    s = sampling.train_val_test(pop, "category", "product_id")
    sizes = {r[0]: r[1] for r in s.groupBy("split").count().collect()}
    assert sizes["test"] == 200 and sizes["validation"] == -(-797 // 4)
    assert sum(sizes.values()) == 997
    test_ids = {r[0] for r in s.where("split = 'test'").select("product_id").collect()}
    h = sampling.holdout_split(pop, "category", "product_id")
    assert test_ids == {r[0] for r in h.where("split = 'test'").select("product_id").collect()}
    f = sampling.assign_folds(pop, "category", "product_id", 5)
    per = f.groupBy("category", "fold").count().collect()
    by_class = {}
    for r in per:
        by_class.setdefault(r["category"], {})[r["fold"]] = r["count"]
    for folds in by_class.values():
        sizes = [folds.get(i, 0) for i in range(5)]
        assert max(sizes) - min(sizes) <= 1 and sizes == sorted(sizes, reverse=True)


def test_subsample_and_pick(spark):
    pop = _pop(spark)
    sub = sampling.subsample(pop, "category", "product_id", 100)
    assert sub.count() == 100
    assert sampling.subsample(pop, "category", "product_id", 5000).count() == 997
    p1 = {r[0] for r in sampling.seeded_pick(pop, "product_id", 10, 42, "x").collect()}
    p2 = {r[0] for r in sampling.seeded_pick(pop.repartition(3), "product_id", 10, 42, "x").collect()}
    assert p1 == p2 and len(p1) == 10
    assert sampling.seeded_pick(pop, "product_id", None).count() == 997
    assert sampling.seeded_pick(pop.where(F.col("product_id") < 3), "product_id", 10).count() == 3
