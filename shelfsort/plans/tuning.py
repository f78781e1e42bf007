"""Hyper-parameter search, and the training job that uses it.

The search draws settings from the logged grid and scores each by 5-fold cross-validation on
a class-proportional sample of products. Training then compares a fixed baseline, the best
setting on the sample and the best setting on all training products.
"""

from __future__ import annotations

import hashlib
import json
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsort.operators import features as feat
from shelfsort.operators import boost, sampling, search
from shelfsort.plans import modeling, splits
from shelfsort.plans import runs as runplans
from shelfsort.session import checkpoint_dir, cut_lineage, path_exists, read_text, work_path, write_text
from shelfsort.sources import runs as runlog
from shelfsort.sources.runs import PARAM_TYPES
from shelfsort.sources.tables import read_table, table_state

BASELINE = dict(n_estimators=300, max_depth=6, learning_rate=0.05, min_child_weight=5.0, gamma=0.0,
                subsample=0.9, colsample_bytree=0.8)
SETTINGS = 25
#: Products in the tuning sample.
SAMPLE = 5000
FOLDS = 5


def tuning_rows(spark: SparkSession, tables_dir: str, n: int = SAMPLE) -> tuple[feat.FeatureModel, DataFrame]:
    """Transforms and model inputs, cached, of the tuning sample, which has no test products.

    The sample has its own split, as ``role``, and folds over all but its own test part.
    """
    data = modeling.split_population(spark, tables_dir)
    # Each exact draw counts its rows several times, so it gets a stored table of two columns.
    drawn = cut_lineage(splits.stratified_subsample(spark, tables_dir, n))
    parts = cut_lineage(sampling.train_val_test(drawn, "category", "product_id", seed=modeling.SEED))
    folds = sampling.assign_folds(parts.where("split != 'test'"), "category", "product_id", FOLDS, modeling.SEED)
    dealt = parts.select("product_id", F.col("split").alias("role")).join(folds.select("product_id", "fold"), "product_id", "left")
    sample = cut_lineage(data.drop("split").join(cut_lineage(dealt), "product_id")).persist()
    fm = feat.FeatureModel.fit(sample.where(F.col("role") != "test"))
    x = fm.transform(sample, ["product_id", "class_id", "role", "fold"]).persist()
    x.count()
    sample.unpersist()
    return fm, x


def ranked_settings(spark: SparkSession, x: DataFrame, runs: DataFrame, num_class: int, n_iter: int) -> list[dict]:
    """The drawn settings with mean_cv_accuracy and rank, best first; ties in grid order."""
    drawn = [r.asDict() for r in runplans.sample_settings(runs, n_iter).collect()]
    rows = x.where("fold IS NOT NULL").select("product_id", "class_id", "fold", "features").toPandas()
    scores = search.cross_validate(spark, rows, drawn, num_class).groupBy("setting").agg(F.avg("accuracy")).collect()
    mean = dict(tuple(r) for r in scores)
    order = sorted(range(len(drawn)), key=lambda i: (-mean[i], drawn[i]["grid_index"]))
    return [{**{k: drawn[i][k] for k, _ in PARAM_TYPES}, "mean_cv_accuracy": mean[i], "rank": rank}
            for rank, i in enumerate(order, 1)]


def ranking_path(spark: SparkSession, tables_dir: str, n_iter: int, n: int) -> str:
    """Where the session keeps the outcome of this search over the tables as they are now."""
    state = [table_state(spark, tables_dir, t) for t in ("product_feed", "category_labels", "model_runs")]
    return f"{checkpoint_dir(spark)}/setting_ranks-{hashlib.sha256(json.dumps([state, n_iter, n]).encode()).hexdigest()[:16]}.json"


def random_search_cv(spark: SparkSession, tables_dir: str, n_iter: int = SETTINGS, n: int = SAMPLE,
                     runs_out: str | None = None) -> DataFrame:
    """Sampled settings ranked by mean cross-validated accuracy; appends a run record to ``runs_out``.

    The ranking is kept for training over the same tables.
    """
    runs = read_table(spark, tables_dir, "model_runs")
    _, x = tuning_rows(spark, tables_dir, n)
    ranked = ranked_settings(spark, x, runs, modeling.num_classes(read_table(spark, tables_dir, "category_labels")), n_iter)
    write_text(spark, ranking_path(spark, tables_dir, n_iter, n), json.dumps(ranked))
    best = ranked[0]
    now = datetime.now(timezone.utc)
    record = runlog.make_run_record(spark, runlog.model_file_name(now), {k: best[k] for k, _ in PARAM_TYPES},
                                    best["mean_cv_accuracy"], runplans.grid_dict(runs), x.where("fold IS NOT NULL").count(), now)
    runlog.append_run(record, runs_out or work_path(spark, "search_runs"))
    x.unpersist()
    columns = [*PARAM_TYPES, ("mean_cv_accuracy", "double"), ("rank", "int")]
    return spark.createDataFrame([tuple(r[k] for k, _ in columns) for r in ranked], ", ".join(f"{k} {t}" for k, t in columns))


def _accuracy(scored: DataFrame, truth: str) -> float:
    return scored.agg(F.avg((F.col("y_pred") == F.col(truth)).cast("double"))).first()[0]


def _test_accuracy(x: DataFrame, model: boost.BoostedModel) -> float:
    """Share of test rows classified right."""
    return _accuracy(boost.predict(x.where("role = 'test'"), model, keep=["product_id", "class_id"]), "class_id")


def train_and_tune(spark: SparkSession, tables_dir: str, n_iter: int = SETTINGS, n: int = SAMPLE,
                   store: str | None = None, baseline: dict | None = None) -> DataFrame:
    """Test accuracy of the baseline, of the best setting on the tuning sample, and of the final model.

    The best setting comes from the last search over the same tables; without one, it is searched for
    first. The final model is saved in the store with its transforms, dictionary and holdout, and logged with
    the search's best score and grid, so that scoring uses it from then on.
    """
    runs = read_table(spark, tables_dir, "model_runs")
    labels = read_table(spark, tables_dir, "category_labels")
    num_class = modeling.num_classes(labels)
    sample_fm, sample = tuning_rows(spark, tables_dir, n)
    path = ranking_path(spark, tables_dir, n_iter, n)
    ranked = json.loads(read_text(spark, path)) if path_exists(spark, path) else ranked_settings(spark, sample, runs, num_class, n_iter)
    setting = {k: ranked[0][k] for k, _ in PARAM_TYPES}
    fitted = sample.where("role != 'test'")
    tuned, _ = modeling.boosted(fitted, fitted.count(), {**setting, "early_stopping_rounds": 15}, num_class, sample_fm.names)
    tuned_accuracy = _test_accuracy(sample, tuned)
    sample.unpersist()

    fm, x = modeling.training_rows(spark, tables_dir)
    final = {**setting, "early_stopping_rounds": 50}
    fitted = x.where("role != 'test'")
    (base, _), (model, history) = modeling.boosted_together(fitted, fitted.count(), [baseline or BASELINE, final], num_class, fm.names)
    base_accuracy = _test_accuracy(x, base)
    holdout = modeling.save_run(spark, fm, x, labels, modeling.store_for(spark, tables_dir, store), model, history, final,
                                runplans.grid_dict(runs), ranked[0]["mean_cv_accuracy"])
    x.unpersist()
    rows = [("baseline", base_accuracy), ("tuned_sample", tuned_accuracy), ("final", _accuracy(holdout, "y_test"))]
    return spark.createDataFrame(rows, "model string, accuracy double")
