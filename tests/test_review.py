import json

import pytest
from pyspark.sql import functions as F

from shelfsort.operators import attributes, catalog
from shelfsort.plans import evaluation, modeling, profiling, review


def _feed(spark, rows, columns):
    return spark.createDataFrame(rows, columns)


def test_measurements_in_grams_and_centimetres(spark, scratch):
    sides = json.dumps({"Length": "2 in", "Width": "1.5 in", "Height": "1 in"})
    bags = [{"Product Dimensions": "10 x 4 x 2.5 inches; 8 Ounces"}, {"Item Weight": " 2  POUNDS "}, {"Item Dimensions LxWxH": sides},
            {"Item Weight": "heavy", "Product Dimensions": "1 x 2 inches; 3 grams"}, {"Item Dimensions LxWxH": "{broken"}, None, {}]
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bags)], "product_id long, details map<string,string>")
    rows.withColumn("received_at", F.lit(0).cast("timestamp")).write.parquet(f"{scratch}/product_feed.parquet")
    got = {r[0]: tuple(r[2:]) for r in review.product_measurements(spark, scratch).collect()}
    assert got[0] == pytest.approx((226.796185, 25.4, 10.16, 6.35))
    assert got[1] == (pytest.approx(907.18474), None, None, None)
    assert got[2] == (None, pytest.approx(5.08), pytest.approx(3.81), pytest.approx(2.54))
    assert got[3] == (3.0, None, None, None)
    assert got[4] == got[5] == got[6] == (None,) * 4


def test_numeric_profile_agrees_with_price_summary(spark, small_dir):
    found = {(r["table_name"], r["column_name"]): r for r in review.numeric_profile(spark, small_dir).collect()}
    price = found["product_feed", "price"]
    summary = {r["statistic"]: r["value"] for r in profiling.price_summary(spark, small_dir).collect()}
    names = {"count": "count", "null_count": "null_count", "mean": "mean", "std": "std", "min": "min", "q25": "25%", "q50": "50%", "q75": "75%", "max": "max"}
    assert all(price[a] == pytest.approx(summary[b]) for a, b in names.items())
    assert ("attributions", "shap_value") in found and ("holdout_scores", "proba") not in found


def test_quartiles_of_no_prices_are_three_null_rows(spark, scratch):
    spark.createDataFrame([(None,)], "price double").write.parquet(f"{scratch}/product_feed.parquet")
    assert [tuple(r) for r in profiling.approx_price_quartiles(spark, scratch).collect()] == [(0.25, None), (0.5, None), (0.75, None)]


def test_names_keep_their_length_and_merge_in_one_pass(spark):
    keys = spark.createDataFrame([({"İa": "1", "Item Weight": None, "Item-Weight": "b", "item weight": "c"},)], "details map<string,string>")
    got = {r["attribute"]: r["value"] for r in attributes.flatten_details(keys, keep=["details"]).collect()}
    assert got == {"_a": "1", "item_weight": "b"}
    conflicts = {r["normalized_key"]: r["rows_with_conflict"] for r in attributes.key_collisions(keys).collect()}
    assert conflicts == {"item_weight": 1}


def test_rows_a_microsecond_apart_are_no_repeats(spark, small_dir):
    feed = spark.read.parquet(f"{small_dir}/product_feed.parquet").limit(1)
    later = feed.withColumn("received_at", F.col("received_at") + F.expr("INTERVAL 1 MICROSECOND"))
    labels = spark.read.parquet(f"{small_dir}/category_labels.parquet")
    assert {r["repeats"] for r in catalog.daily_quality(feed.union(later), labels).collect()} == {0}
    assert sum(r["repeats"] for r in catalog.daily_quality(feed.union(feed), labels).collect()) == 1


def test_svd_keeps_rows_of_fields_without_embeddings(spark, scratch):
    rows = [(i, f, [float(i), 1.0, 0.5] if f == "title" and i else None) for i in range(4) for f in ("title", "features")]
    spark.createDataFrame(rows, "product_id long, field string, embedding array<float>").write.parquet(f"{scratch}/text_embeddings.parquet")
    got = modeling.embedding_svd(spark, scratch).collect()
    assert len(got) == 8 and sum(r["components"] is not None for r in got) == 3


def test_reports_read_the_scores_once(spark, small_dir):
    for report in (evaluation.per_class_metrics, evaluation.confusion_matrix, evaluation.best_worst_classes):
        plan = report(spark, small_dir)._jdf.queryExecution().toString()
        assert "holdout_scores" not in plan
