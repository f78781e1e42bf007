from pyspark.sql import functions as F

from shelfsort.plans import catalog_job, modeling
from shelfsort.sources.tables import table_path


def _sources(tables):
    return (table_path(tables, "product_feed"), table_path(tables, "scoring_feed"),
            table_path(tables, "category_labels"))


def _scored(df):
    return sorted((r["product_id"], r["y_pred"], tuple(round(p, 9) for p in r["proba"])) for r in df.collect())


def test_resuming_after_each_stage_gives_the_same_result(spark, small_dir, scratch):
    src = _sources(small_dir)
    whole = catalog_job.run(spark, f"{scratch}/whole", *src)
    for stage in catalog_job.STAGES:
        catalog_job.run(spark, f"{scratch}/staged", *src, stages=[stage])
    staged = spark.read.parquet(f"{scratch}/staged/apply/parquet")
    assert _scored(whole) == _scored(staged)
    assert whole.count() == spark.read.parquet(src[1]).count()
    again = catalog_job.run(spark, f"{scratch}/staged", *src, stages=["apply"])
    assert again.count() == whole.count()  # a rerun replaces, never duplicates
    csv = spark.read.option("header", True).csv(f"{scratch}/whole/apply/csv")
    assert csv.columns[0] == "category" and "y_proba_27" in csv.columns
    for table in ("overall_metrics", "per_class_metrics", "confusion_matrix", "global_importance"):
        assert spark.read.parquet(f"{scratch}/whole/evaluate/{table}").count() > 0


def test_saved_model_scores_like_the_fitted_one(spark, small_dir, scratch):
    store, holdout = modeling.fit_classifier(spark, small_dir, f"{scratch}/store")
    bundle, name = modeling.latest_bundle(spark, store)
    assert name.startswith("boost_best_model_")
    records = spark.read.parquet(table_path(small_dir, "scoring_feed"))
    first = _scored(modeling.score_records(spark, records, bundle))
    reloaded, _ = modeling.latest_bundle(spark, store)
    assert _scored(modeling.score_records(spark, records, reloaded)) == first
    alone = modeling.score_records(spark, records.where(F.col("product_id") == first[0][0]).limit(1), bundle)
    assert _scored(alone)[0] == first[0]
    sums = holdout.select(F.aggregate("proba", F.lit(0.0), lambda a, b: a + b).alias("s")).collect()
    assert all(abs(r["s"] - 1) < 1e-6 for r in sums)
