import math

import pytest
from pyspark.sql import functions as F

from shelfsort.functions.scores import argmax, feature_group, top_k_hit
from shelfsort.operators import metrics as met

PAIRS = [(0, 0), (0, 0), (0, 1), (1, 1), (1, 0), (2, 1), (0, 3)]


@pytest.fixture()
def cells(spark):
    rows = []
    for i, (t, p) in enumerate(PAIRS):
        proba = [0.0] * 4
        proba[p] = 1.0
        rows.append((i, t, proba))
    scored = met.with_prediction(spark.createDataFrame(rows, "product_id long, y_test int, proba array<double>"))
    return met.cell_counts(scored)


@pytest.fixture()
def labels(spark):
    return spark.createDataFrame([(0, "a"), (1, "b"), (2, "c")], "class_id int, class_name string")


def test_per_class_and_overall(cells, labels):
    s = {r["class_id"]: r for r in met.class_scores(cells).collect()}
    assert s[0]["support"] == 4
    assert s[0]["precision"] == pytest.approx(2 / 3)
    assert s[0]["recall"] == pytest.approx(1 / 2)
    assert s[0]["f1_score"] == pytest.approx(4 / 7)
    assert s[1]["f1_score"] == pytest.approx(2 / 5)
    assert s[2]["precision"] == 0 and s[3]["recall"] == 0
    o = {r["metric"]: r["value"] for r in met.overall(cells).collect()}
    assert o["accuracy"] == pytest.approx(3 / 7)
    assert o["precision_macro"] == pytest.approx(0.25)
    assert o["f1_macro"] == pytest.approx(0.242857, abs=1e-6)
    assert o["precision_weighted"] == pytest.approx(0.476190, abs=1e-6)
    assert o["recall_weighted"] == pytest.approx(o["accuracy"])
    assert o["f1_weighted"] == pytest.approx(0.440816, abs=1e-6)
    named = met.per_class_report(cells, labels).collect()
    assert [r["class_id"] for r in named] == [0, 1, 2]  # class 3 has no name


def test_confusion(cells, labels):
    c = met.confusion(cells, labels).collect()
    assert len(c) == 16
    assert sum(r["count"] for r in c) == len(PAIRS)
    assert {r["predicted_class_name"] for r in c if r["predicted_class_id"] == 3} == {"Unknown-3"}
    assert met.max_off_diagonal(cells).first()[0] == 1


def test_ties(spark):
    df = spark.createDataFrame([([0.4, 0.4, 0.2], 0)], "p array<double>, y int")
    r = df.select(argmax("p").alias("a"), top_k_hit("p", "y", 1).alias("k1"), top_k_hit("p", "y", 2).alias("k2"),
                  top_k_hit("p", F.lit(7), 3).alias("out")).first()
    assert (r["a"], r["k1"], r["k2"], r["out"]) == (0, False, True, False)


def test_feature_group(spark):
    df = spark.createDataFrame([("price_log_norm",), ("details_3",), ("desc_emb_49",), ("plain",)], "n string")
    assert [r[0] for r in df.select(feature_group("n")).collect()] == ["price", "details", "desc_emb", "plain"]


def test_best_worst(cells, labels):
    pc = met.per_class_report(cells, labels)
    rows = met.best_worst(pc, 5).collect()
    best = [r for r in rows if r["group"] == "best"]
    assert [r["class_name"] for r in best] == ["a", "b", "c"]
    assert not math.isnan(best[0]["f1_score"])
