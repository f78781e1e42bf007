"""Each job with reference SQL must return the same rows as DuckDB over the same tables."""

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pytest

from shelfsort.plans import evaluation, monitoring, profiling, review, runs, splits, streams, upkeep

TABLES = ["product_feed", "scoring_feed", "category_labels", "holdout_scores", "text_embeddings",
          "attributions", "model_runs"]

CASES = {
    "product_history": (monitoring.product_history, monitoring.PRODUCT_HISTORY_SQL),
    "feed_gap_report": (monitoring.feed_gap_report, monitoring.FEED_GAP_REPORT_SQL),
    "preview_records": (profiling.preview_records, profiling.PREVIEW_RECORDS_SQL),
    "normalize_attribute_names": (profiling.normalize_attribute_names, profiling.NORMALIZE_ATTRIBUTE_NAMES_SQL),
    "attribute_key_collisions": (profiling.attribute_key_collisions, profiling.ATTRIBUTE_KEY_COLLISIONS_SQL),
    "flatten_details": (profiling.flatten_details, profiling.FLATTEN_DETAILS_SQL),
    "sku_duplicate_report": (profiling.sku_duplicate_report, profiling.SKU_DUPLICATE_REPORT_SQL),
    "current_products": (profiling.current_products, profiling.CURRENT_PRODUCTS_SQL),
    "manufacturer_profile": (profiling.manufacturer_profile, profiling.MANUFACTURER_PROFILE_SQL),
    "profile_schema": (profiling.profile_schema, profiling.PROFILE_SCHEMA_SQL),
    "null_profile": (profiling.null_profile, profiling.NULL_PROFILE_SQL),
    "attribute_null_profile": (profiling.attribute_null_profile, profiling.ATTRIBUTE_NULL_PROFILE_SQL),
    "distinct_profile": (profiling.distinct_profile, profiling.DISTINCT_PROFILE_SQL),
    "attribute_distinct_profile": (profiling.attribute_distinct_profile, profiling.ATTRIBUTE_DISTINCT_PROFILE_SQL),
    "class_distribution": (profiling.class_distribution, profiling.CLASS_DISTRIBUTION_SQL),
    "dataset_counts": (profiling.dataset_counts, profiling.DATASET_COUNTS_SQL),
    "price_summary": (profiling.price_summary, profiling.PRICE_SUMMARY_SQL),
    "price_histogram": (profiling.price_histogram, profiling.PRICE_HISTOGRAM_SQL),
    "price_density": (profiling.price_density, profiling.PRICE_DENSITY_SQL),
    "price_log_scaled": (profiling.price_log_scaled, profiling.PRICE_LOG_SCALED_SQL),
    "price_scaler_apply_to_scoring": (profiling.price_scaler_apply_to_scoring,
                                      profiling.PRICE_SCALER_APPLY_TO_SCORING_SQL),
    "category_price_overview": (profiling.category_price_overview, profiling.CATEGORY_PRICE_OVERVIEW_SQL),
    "category_dictionary": (profiling.category_dictionary, profiling.CATEGORY_DICTIONARY_SQL),
    "validate_feed": (profiling.validate_feed, profiling.VALIDATE_FEED_SQL),
    "daily_feed_quality": (profiling.daily_feed_quality, profiling.DAILY_FEED_QUALITY_SQL),
    "ingest_catalog": (profiling.ingest_catalog, profiling.INGEST_CATALOG_SQL),
    "ingest_scoring_records": (profiling.ingest_scoring_records, profiling.INGEST_SCORING_RECORDS_SQL),
    "predict_class": (evaluation.predict_class, evaluation.PREDICT_CLASS_SQL),
    "decode_predictions": (evaluation.decode_predictions, evaluation.DECODE_PREDICTIONS_SQL),
    "holdout_predictions_wide": (evaluation.holdout_predictions_wide, evaluation.HOLDOUT_PREDICTIONS_WIDE_SQL),
    "observed_classes": (evaluation.observed_classes, evaluation.OBSERVED_CLASSES_SQL),
    "overall_metrics": (evaluation.overall_metrics, evaluation.OVERALL_METRICS_SQL),
    "top_k_accuracy": (evaluation.top_k_accuracy, evaluation.TOP_K_ACCURACY_SQL),
    "per_class_metrics": (evaluation.per_class_metrics, evaluation.PER_CLASS_METRICS_SQL),
    "confusion_matrix": (evaluation.confusion_matrix, evaluation.CONFUSION_MATRIX_SQL),
    "max_confusion": (evaluation.max_confusion, evaluation.MAX_CONFUSION_SQL),
    "top_confused_pairs": (evaluation.top_confused_pairs, evaluation.TOP_CONFUSED_PAIRS_SQL),
    "class_diagnostics": (evaluation.class_diagnostics, evaluation.CLASS_DIAGNOSTICS_SQL),
    "best_worst_classes": (evaluation.best_worst_classes, evaluation.BEST_WORST_CLASSES_SQL),
    "class_importance": (evaluation.class_importance, evaluation.CLASS_IMPORTANCE_SQL),
    "global_importance": (evaluation.global_importance, evaluation.GLOBAL_IMPORTANCE_SQL),
    "important_features": (evaluation.important_features, evaluation.IMPORTANT_FEATURES_SQL),
    "group_importance": (evaluation.group_importance, evaluation.GROUP_IMPORTANCE_SQL),
    "evaluate_and_explain": (evaluation.evaluate_and_explain, evaluation.EVALUATE_AND_EXPLAIN_SQL),
    "runs_table": (runs.runs_table, runs.RUNS_TABLE_SQL),
    "latest_run": (runs.latest_run, runs.LATEST_RUN_SQL),
    "stratified_holdout_split": (splits.stratified_holdout_split, splits.STRATIFIED_HOLDOUT_SPLIT_SQL),
    "train_val_test_split": (splits.train_val_test_split, splits.TRAIN_VAL_TEST_SPLIT_SQL),
    "stratified_subsample": (splits.stratified_subsample, splits.STRATIFIED_SUBSAMPLE_SQL),
    "stratified_folds": (splits.stratified_folds, splits.STRATIFIED_FOLDS_SQL),
    "shap_sample": (splits.shap_sample, splits.SHAP_SAMPLE_SQL),
    "stream_upsert_catalog": (streams.stream_upsert_catalog, streams.STREAM_UPSERT_CATALOG_SQL),
    "stream_category_arrivals": (streams.stream_category_arrivals, streams.STREAM_CATEGORY_ARRIVALS_SQL),
    "attribute_value_profile": (profiling.attribute_value_profile, profiling.ATTRIBUTE_VALUE_PROFILE_SQL),
    "text_length_profile": (profiling.text_length_profile, profiling.TEXT_LENGTH_PROFILE_SQL),
    "late_arrival_profile": (profiling.late_arrival_profile, profiling.LATE_ARRIVAL_PROFILE_SQL),
    "calibration_report": (evaluation.calibration_report, evaluation.CALIBRATION_REPORT_SQL),
    "auto_accept_curve": (review.auto_accept_curve, review.AUTO_ACCEPT_CURVE_SQL),
    "error_review": (review.error_review, review.ERROR_REVIEW_SQL),
    "scoring_drift": (upkeep.scoring_drift, upkeep.SCORING_DRIFT_SQL),
}


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (float, np.floating)):
        return "nan" if math.isnan(v) else round(float(v), 6)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    return v


def _key(r):
    return tuple((x is None, repr(x)) for x in r)


def _duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jobs_match_reference_sql(spark, folder):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    con = _duck(tables_dir)
    failures = []
    for name, (job, sql) in CASES.items():
        df = job(spark, tables_dir)
        got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)
        res = con.execute(sql)
        want = sorted((tuple(_norm(x) for x in r) for r in res.fetchall()), key=_key)
        if list(df.columns) != [d[0] for d in res.description] or got != want:
            failures.append(name)
    assert failures == []
