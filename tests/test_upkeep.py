from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from shelfsort.plans import modeling, splits, upkeep


@pytest.fixture()
def few_rounds(monkeypatch):
    monkeypatch.setitem(modeling.FINAL_PARAMS, "n_estimators", 2)


def test_categories_are_given_repaired_or_predicted(spark, small_dir, scratch, few_rounds):
    store = f"{scratch}/store"
    modeling.fit_classifier(spark, small_dir, store)
    labels = spark.read.parquet(f"{small_dir}/category_labels.parquet")
    labels.write.parquet(f"{scratch}/category_labels.parquet")
    name, other = [r["class_name"] for r in labels.orderBy("class_id").limit(2).collect()]
    day = datetime(2024, 5, 1)
    rows = [(1, name, day), (1, other, day - timedelta(days=1)), (2, f" {name.upper()} ", day), (3, None, day), (3, name, day),
            (4, "nothing known", day), (5, name, day), (5, None, day + timedelta(days=1)), (6, other, None), (6, name, day)]
    feed = spark.read.parquet(f"{small_dir}/product_feed.parquet")
    whole = spark.createDataFrame(rows, "product_id long, category string, received_at timestamp").withColumn("listed_at", F.col("received_at"))
    known = whole.columns
    whole = whole.select(*[F.col(f.name) if f.name in known else F.lit(None).cast(f.dataType).alias(f.name) for f in feed.schema.fields])
    whole.write.parquet(f"{scratch}/product_feed.parquet")
    spark.read.parquet(f"{small_dir}/scoring_feed.parquet").where("false").unionByName(
        whole.limit(1).drop("category").withColumn("product_id", F.lit(7).cast("long"))).write.parquet(f"{scratch}/scoring_feed.parquet")
    got = {r["product_id"]: r for r in upkeep.publish_categorized_catalog(spark, scratch, store).collect()}
    assert {i: r["source"] for i, r in got.items()} == {
        1: "given", 2: "repaired", 3: "given", 4: "predicted", 5: "predicted", 6: "given", 7: "predicted"}
    assert {got[i]["category"] for i in (1, 2, 3, 6)} == {name}
    assert all(r["category"] and (r["confidence"] is not None) == (r["source"] == "predicted") for r in got.values())


def test_audit_judges_each_product_once(spark, small_dir, few_rounds):
    rows = upkeep.label_audit(spark, small_dir, folds=2).collect()
    stored = {r["product_id"]: r["category"] for r in splits.population(spark, small_dir).collect()}
    assert {r["product_id"]: r["category"] for r in rows} == stored and len(rows) == len(stored)
    assert all(0 <= r["label_probability"] <= r["suggested_probability"] <= 1 for r in rows)
    assert all(r["suspect"] == (r["category"] != r["suggested_category"]) for r in rows)


def test_backtest_counts_each_arrival_for_each_earlier_model(spark, small_dir, scratch, few_rounds):
    feed = spark.read.parquet(f"{small_dir}/product_feed.parquet").where("received_at < '2024-07-01'")
    feed.write.parquet(f"{scratch}/product_feed.parquet")
    labels = spark.read.parquet(f"{small_dir}/category_labels.parquet")
    labels.write.parquet(f"{scratch}/category_labels.parquet")
    first = (feed.join(labels, F.col("category") == F.col("class_name")).groupBy("product_id").agg(F.min("received_at").alias("at"))
             .groupBy((F.col("at") < "2024-04-01").alias("early")).count())
    counts = {r["early"]: r["count"] for r in first.collect()}
    (row,) = upkeep.retraining_backtest(spark, scratch).collect()
    assert (str(row["trained_until"]), str(row["quarter"])) == ("2024-04-01", "2024-04-01")
    assert (row["train_products"], row["scored_products"]) == (counts[True], counts[False]) and 0 <= row["accuracy"] <= 1


def test_learning_curve_draws_shares_of_each_class(spark, small_dir, few_rounds):
    rows = upkeep.learning_curve(spark, small_dir, percents=(25, 100)).collect()
    split = splits.stratified_holdout_split(spark, small_dir).groupBy("category", "split").count().collect()
    sizes = {(r["category"], r["split"]): r["count"] for r in split}
    assert {(r["percent"], r["class_name"]) for r in rows} == {(p, c) for p in (25, 100) for c, _ in sizes}
    for r in rows:
        assert r["train_products"] == -(-r["percent"] * sizes.get((r["class_name"], "train"), 0) // 100)
        assert r["test_products"] == sizes.get((r["class_name"], "test"), 0)
        assert (r["recall"] is None) == (r["test_products"] == 0) and 0 <= (r["recall"] or 0) <= 1
