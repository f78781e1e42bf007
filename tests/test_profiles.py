import math

import pytest
from pyspark.sql import functions as F

from shelfsort.functions.price import PriceScaler
from shelfsort.operators import profile


def test_price_scaling(spark):
    df = spark.createDataFrame([(1.0,), (10.0,), (100.0,), (None,), (0.0,), (-5.0,)], "price double")
    s = PriceScaler.fit(df)
    got = [r[0] for r in df.select(s.column("price")).collect()]
    assert got[:3] == pytest.approx([0.0, 0.5, 1.0])
    assert got[3:] == [None, None, None]
    const = spark.createDataFrame([(3.0,), (3.0,)], "price double")
    c = PriceScaler.fit(const)
    assert [r[0] for r in const.select(c.column("price")).collect()] == [None, None]


def test_distinct_and_quantiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "v double")
    d = {r["column_name"]: r["distinct_count"] for r in profile.distinct_profile(df).collect()}
    assert d["v"] == 5
    q = profile.exact_quantiles(df, ["v"], [0.25, 0.5, 0.75])["v"]
    assert q[0.5] == 3.0 and q[0.25] == 2.0 and q[0.75] == 3.0


def test_quantiles_match_sort(spark):
    import random
    rnd = random.Random(7)
    vals = [round(rnd.lognormvariate(3, 1), 2) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in vals], "v double").repartition(5)
    got = profile.exact_quantiles(df, ["v"], [0.1, 0.25, 0.5, 0.9])["v"]
    s = sorted(vals)
    for q, v in got.items():
        assert v == s[math.floor(q * (len(s) - 1) + 0.5)]


def test_maps_and_lists_distinct(spark):
    df = spark.createDataFrame(
        [({"a": "1", "b": "2"}, ["x", None]), ({"b": "2", "a": "1"}, ["x", None]), (None, ["x"]), ({}, [])],
        "m map<string,string>, l array<string>")
    d = {r["column_name"]: r["distinct_count"] for r in profile.distinct_profile(df).collect()}
    assert d["m"] == 3 and d["l"] == 3


def test_histogram_closed_last_bin(spark):
    df = spark.createDataFrame([(float(v),) for v in range(101)] + [(None,)], "v double")
    h = profile.histogram(df, "v", 20).collect()
    assert len(h) == 20 and h[-1]["count"] == 6 and sum(r["count"] for r in h) == 101
    same = spark.createDataFrame([(2.0,), (2.0,)], "v double")
    assert profile.histogram(same, "v", 20).collect()[0]["count"] == 2


def test_density_integrates_below_one(spark):
    df = spark.createDataFrame([(float(v % 17) * 1.5,) for v in range(200)], "v double")
    rows = profile.kernel_density(df, "v", 100).collect()
    assert len(rows) == 100 and all(r["density"] >= 0 for r in rows)
    xs = [r["price"] for r in rows]
    ys = [r["density"] for r in rows]
    area = sum((xs[i + 1] - xs[i]) * (ys[i] + ys[i + 1]) / 2 for i in range(99))
    assert 0.9 < area <= 1.0
    one = spark.createDataFrame([(1.0,)], "v double")
    assert profile.kernel_density(one, "v").count() == 0


def test_attribute_profiles(spark):
    df = spark.createDataFrame([({"a": "", "b": None},), ({"a": "x"},), (None,)], "details map<string,string>")
    nulls = {r["attribute"]: r["null_count"] for r in profile.attribute_null_profile(df, max_pct=100).collect()}
    assert nulls == {"a": 1, "b": 3}
    dist = {r["attribute"]: r["distinct_count"] for r in profile.attribute_distinct_profile(df).collect()}
    assert dist == {"a": 3, "b": 1}


def test_approx_distinct_small_is_exact(spark):
    df = spark.range(5000).select((F.col("id") % 37).alias("a"), F.col("id").alias("b"),
                                  F.when(F.col("id") % 2 == 0, F.lit(None)).otherwise(F.lit("x")).alias("c"))
    got = {r["column_name"]: r["distinct_count"] for r in profile.approx_distinct_profile(df, ["a", "b", "c"]).collect()}
    assert got["a"] == 37 and got["c"] == 2
    assert abs(got["b"] - 5000) <= 250


def test_quantiles_of_dense_values(spark):
    import random
    rnd = random.Random(11)
    vals = [rnd.random() for _ in range(20000)]
    df = spark.createDataFrame([(v,) for v in vals], "v double").repartition(4)
    got = profile.exact_quantiles(df, ["v"], [0.25, 0.5, 0.75])["v"]
    s = sorted(vals)
    for q, v in got.items():
        assert v == s[math.floor(q * (len(s) - 1) + 0.5)]


def test_quantiles_of_several_columns_of_odd_numbers(spark):
    inf, nan = float("inf"), float("nan")
    a = [-0.0, 0.0, 5e-324, -5e-324, 1.0, 1.0 + 2**-52, -1e308, 1e308, -inf, inf, 7.0]
    b = [None, None, nan, 3.0, -3.0, 3.0, 3.0, None, None, -2.5, None]
    rows = [(x, y, None, i) for i, (x, y) in enumerate(zip(a, b))]
    df = spark.createDataFrame(rows, "a double, b double, c double, d int").repartition(3)
    qs = [i / 10 for i in range(11)]
    got = profile.exact_quantiles(df, ["a", "b", "c", "d"], qs)
    known = {"a": sorted(a), "b": [-3.0, -2.5, 3.0, 3.0, 3.0, nan], "d": list(range(11))}
    for name, values in known.items():
        want = [values[math.floor(q * (len(values) - 1) + 0.5)] for q in qs]
        assert [got[name][q] for q in qs] == pytest.approx(want, rel=0, abs=0, nan_ok=True)
    assert set(got["c"].values()) == {None}
    assert set(profile.exact_quantiles(df.where("d < 0"), ["a"], [0.5])["a"].values()) == {None}
