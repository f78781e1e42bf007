"""Raw labelled and unlabelled records to scored categories, in restartable stages.

Stages, in order: ingest, features, train, evaluate, apply. Each stage reads only the
outputs the previous stage wrote under the work folder and replaces its own outputs
when rerun, so running everything at once or stopping after any stage and resuming
gives the same results, and no rerun duplicates rows.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsort.operators import boost, catalog, sampling
from shelfsort.operators import features as feat
from shelfsort.operators import importance as imp
from shelfsort.operators import metrics as met
from shelfsort.operators.shap import shap_values
from shelfsort.plans import modeling
from shelfsort.session import cut_lineage, path_exists, read_text, work_path, write_text
from shelfsort.sources import runs as runlog
from shelfsort.sources.tables import (FEED_SCHEMA, SCORING_SCHEMA, read_records, table_path, write_table)

STAGES = ["ingest", "features", "train", "evaluate", "apply"]


def _stamp(spark: SparkSession, work: str, stage: str) -> int | None:
    path = f"{work}/{stage}/_STAGE_DONE"
    text = read_text(spark, path).strip() if path_exists(spark, path) else ""
    return int(text) if text.isdigit() else None


def _begin(spark: SparkSession, work: str, stage: str) -> None:
    """From here on the stage counts as unfinished, until ``_mark``."""
    write_text(spark, f"{work}/{stage}/_STAGE_DONE", "running")


def _done(spark: SparkSession, work: str, stage: str) -> bool:
    """Finished, and not older than the stage before it (a rerun upstream invalidates it)."""
    mine = _stamp(spark, work, stage)
    i = STAGES.index(stage)
    if mine is None:
        return False
    before = _stamp(spark, work, STAGES[i - 1]) if i > 0 else None
    return before is None or mine >= before


def _mark(spark: SparkSession, work: str, stage: str) -> None:
    write_text(spark, f"{work}/{stage}/_STAGE_DONE", str(time.time_ns()))


def ingest_stage(spark: SparkSession, work: str, labelled: str, unlabelled: str, labels: str,
                 fmt: str = "parquet") -> None:
    write_table(read_records(spark, labelled, FEED_SCHEMA, fmt), f"{work}/ingest/labelled")
    write_table(read_records(spark, unlabelled, SCORING_SCHEMA, fmt), f"{work}/ingest/unlabelled")
    write_table(spark.read.parquet(labels).select(F.col("class_id").cast("int"), "class_name"),
                f"{work}/ingest/labels")
    _mark(spark, work, "ingest")


def features_stage(spark: SparkSession, work: str) -> None:
    """Split the current labelled products, fit transforms on non-test rows, write inputs."""
    feed = spark.read.schema(FEED_SCHEMA).parquet(f"{work}/ingest/labelled")
    labels = spark.read.parquet(f"{work}/ingest/labels")
    pop = catalog.labelled_population(feed.select("product_id", "category", "received_at", "listed_at"), labels)
    pop = cut_lineage(pop.select("product_id", "category", "class_id"))
    split = sampling.train_val_test(pop.select("product_id", "category"), "category", "product_id",
                                    seed=modeling.SEED)
    drawn = cut_lineage(split.select("product_id", "split").join(pop.select("product_id", "class_id"), "product_id"))
    data = catalog.latest_per_key(feed).join(drawn, "product_id").persist()
    fm = feat.FeatureModel.fit(data.where(F.col("split") != "test"))
    write_text(spark, f"{work}/features/transforms.json", fm.to_json())
    x = fm.transform(data, ["product_id", "class_id", "split"])
    write_table(x, f"{work}/features/table")
    data.unpersist()
    _mark(spark, work, "features")


def train_stage(spark: SparkSession, work: str, params: dict | None = None) -> None:
    """Train on 'train', stop early on 'validation'; save the run and its record."""
    store = f"{work}/train/models"
    fm = feat.FeatureModel.from_json(read_text(spark, f"{work}/features/transforms.json"))
    labels = spark.read.parquet(f"{work}/ingest/labels")
    x = spark.read.parquet(f"{work}/features/table").withColumn("role", F.col("split"))
    params = params or modeling.FINAL_PARAMS
    fitted = x.where(F.col("role") != "test")
    model, history = modeling.boosted(fitted, fitted.count(), params, modeling.num_classes(labels), fm.names)
    name, when = modeling.new_run_name(spark, store)
    folder = f"{store}/{name[:-4]}"
    modeling.save_bundle(spark, folder, modeling.Bundle(fm, model, labels))
    holdout = boost.predict(x.where(F.col("role") == "test"), model, keep=["product_id", "class_id"])
    write_table(holdout.select("product_id", F.col("class_id").alias("y_test"), "y_pred", "proba"),
                f"{work}/train/holdout_predictions")
    best_err = min((e for _, e in history), default=None)
    setting = {k: getattr(boost.BoostParams(**params), k) for k, _ in runlog.PARAM_TYPES}
    record = runlog.make_run_record(spark, name, setting, None if best_err is None else 1 - best_err,
                                    {k: [v] for k, v in setting.items()},
                                    x.where(F.col("role") == "train").count(), when)
    runlog.append_run(record, modeling.runs_path(store))
    _mark(spark, work, "train")


def evaluate_stage(spark: SparkSession, work: str, explain_rows: int | None = 100) -> None:
    """Overall, per-class and confusion tables; attributions and global importance."""
    store = f"{work}/train/models"
    bundle, _ = modeling.latest_bundle(spark, store)
    labels = spark.read.parquet(f"{work}/ingest/labels")
    cells = met.cell_counts(spark.read.parquet(f"{work}/train/holdout_predictions")).persist()
    out = f"{work}/evaluate"
    write_table(met.overall(cells), f"{out}/overall_metrics")
    write_table(met.per_class_report(cells, labels), f"{out}/per_class_metrics")
    write_table(met.confusion(cells, labels), f"{out}/confusion_matrix")
    cells.unpersist()
    test = spark.read.parquet(f"{work}/features/table").where(F.col("split") == "test")
    picked = sampling.seeded_pick(test, "product_id", explain_rows, modeling.SEED, "shap")
    x = test.join(picked, "product_id", "left_semi").select("product_id", "features")
    write_table(shap_values(x, bundle.booster), f"{out}/attributions")
    attributions = spark.read.parquet(f"{out}/attributions")
    write_table(imp.global_importance(imp.class_importance(attributions, labels)), f"{out}/global_importance")
    _mark(spark, work, "evaluate")


def apply_stage(spark: SparkSession, work: str) -> None:
    bundle, _ = modeling.latest_bundle(spark, f"{work}/train/models")
    records = spark.read.schema(SCORING_SCHEMA).parquet(f"{work}/ingest/unlabelled")
    scored = modeling.score_records(spark, records, bundle)
    modeling.write_scored(scored, f"{work}/apply", bundle.booster.num_class)
    _mark(spark, work, "apply")


def run(spark: SparkSession, work: str, labelled: str, unlabelled: str, labels: str,
        stages: list[str] | None = None, resume: bool = True, fmt: str = "parquet") -> DataFrame | None:
    """Run the chosen stages (all by default) in order; with ``resume``, finished stages
    are skipped. Returns the scored rows once the apply stage has run, else None."""
    todo = stages or STAGES
    for stage in STAGES:
        if stage not in todo or (resume and stages is None and _done(spark, work, stage)):
            continue
        _begin(spark, work, stage)
        if stage == "ingest":
            ingest_stage(spark, work, labelled, unlabelled, labels, fmt)
        elif stage == "features":
            features_stage(spark, work)
        elif stage == "train":
            train_stage(spark, work)
        elif stage == "evaluate":
            evaluate_stage(spark, work)
        elif stage == "apply":
            apply_stage(spark, work)
    if not _done(spark, work, "apply"):
        return None
    return spark.read.parquet(f"{work}/apply/parquet")


def classify_catalog_end_to_end(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """All stages from the raw feeds in ``tables_dir`` to scored categories."""
    work = work or work_path(spark, "classify_catalog")
    return run(spark, work, table_path(tables_dir, "product_feed"), table_path(tables_dir, "scoring_feed"),
               table_path(tables_dir, "category_labels"))

