import json

import numpy as np
import pytest
from pyspark.sql import functions as F
from shelfsort.plans import modeling, splits, tuning


@pytest.fixture()
def short_grid(spark, small_dir, scratch):
    """The small tables, with a run log whose grid has two settings of a few rounds, made up for the test."""
    for table in ("product_feed", "category_labels"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").write.parquet(f"{scratch}/{table}.parquet")
    grid = {"n_estimators": [2, 3], "max_depth": [2], "learning_rate": [0.3], "min_child_weight": [1], "gamma": [0],
            "subsample": [0.9], "colsample_bytree": [0.8]}
    runs = spark.read.parquet(f"{small_dir}/model_runs.parquet").withColumn("grid_search_params", F.lit(json.dumps(grid)))
    runs.write.parquet(f"{scratch}/model_runs.parquet")
    return scratch


def test_search_ranks_settings_and_logs_the_best(spark, short_grid):
    rows = tuning.random_search_cv(spark, short_grid, runs_out=f"{short_grid}/log").orderBy("rank").collect()
    assert [r["rank"] for r in rows] == [1, 2] and {r["n_estimators"] for r in rows} == {2, 3}
    assert 1 >= rows[0]["mean_cv_accuracy"] >= rows[1]["mean_cv_accuracy"] >= 0
    (run,) = spark.read.parquet(f"{short_grid}/log").collect()
    assert json.loads(run["best_params"])["n_estimators"] == rows[0]["n_estimators"]
    assert run["best_cv_score"] == rows[0]["mean_cv_accuracy"]


def test_tuned_training_saves_the_final_model(spark, short_grid):
    store = f"{short_grid}/store"
    brief = dict(tuning.BASELINE, n_estimators=2)
    got = {r["model"]: r["accuracy"] for r in tuning.train_and_tune(spark, short_grid, store=store, baseline=brief).collect()}
    assert set(got) == {"baseline", "tuned_sample", "final"} and all(0 <= a <= 1 for a in got.values())
    bundle, name = modeling.latest_bundle(spark, store)
    test = splits.train_val_test_split(spark, short_grid).where("split = 'test'")
    saved = spark.read.parquet(f"{store}/{name[:-4]}/holdout_predictions")
    assert bundle.booster.params["early_stopping_rounds"] == 50
    assert {r[0] for r in saved.select("product_id").collect()} == {r[0] for r in test.select("product_id").collect()}
