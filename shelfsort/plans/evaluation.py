"""Evaluation and explanation reports over held-out class probabilities and attributions.

Inputs: ``holdout_scores(product_id, y_test, proba)``, ``category_labels`` and
``attributions(product_id, class_id, feature_name, shap_value)``. Reference SQL in DuckDB
dialect accompanies each report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsort.operators import importance as imp
from shelfsort.operators import metrics as met
from shelfsort.session import work_path
from shelfsort.sources.tables import read_table, write_table


def scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return met.with_prediction(read_table(spark, tables_dir, "holdout_scores"))


def labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "category_labels")


def cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return met.cell_counts(scored(spark, tables_dir))


# y_pred in SQL: first index of the maximum, 0-based.
_PRED = "(list_position(proba, list_max(proba)) - 1)::INT"
_SCORED = f"(SELECT product_id, y_test, proba, {_PRED} AS y_pred FROM holdout_scores)"


def predict_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scored(spark, tables_dir).select("product_id", "y_pred")


PREDICT_CLASS_SQL = f"SELECT product_id, {_PRED} AS y_pred FROM holdout_scores"


def decode_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    lab = labels(spark, tables_dir)
    s = scored(spark, tables_dir).select("product_id", "y_test", "y_pred")
    t = lab.select(F.col("class_id").alias("y_test"), F.col("class_name").alias("true_name"))
    p = lab.select(F.col("class_id").alias("y_pred"), F.col("class_name").alias("predicted_name"))
    return (s.join(t, "y_test", "left").join(p, "y_pred", "left")
            .select("product_id", "y_test", "y_pred", "true_name", "predicted_name"))


DECODE_PREDICTIONS_SQL = f"""
SELECT s.product_id, s.y_test, s.y_pred, t.class_name AS true_name, p.class_name AS predicted_name
FROM {_SCORED} s LEFT JOIN category_labels t ON t.class_id = s.y_test
LEFT JOIN category_labels p ON p.class_id = s.y_pred
"""


def holdout_predictions_wide(spark: SparkSession, tables_dir: str, k: int = 28) -> DataFrame:
    s = scored(spark, tables_dir)
    return s.select("product_id",
                    *[F.try_element_at("proba", F.lit(i + 1)).cast("double").alias(f"y_proba_{i}")
                      for i in range(k)],
                    "y_pred", "y_test")


HOLDOUT_PREDICTIONS_WIDE_SQL = ("SELECT product_id, " +
                                ", ".join(f"proba[{i + 1}]::DOUBLE AS y_proba_{i}" for i in range(28)) +
                                f", {_PRED} AS y_pred, y_test FROM holdout_scores")


def observed_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return met.observed(cells(spark, tables_dir))


OBSERVED_CLASSES_SQL = f"""
SELECT DISTINCT class_id FROM (SELECT y_test AS class_id FROM {_SCORED} UNION ALL
                               SELECT y_pred FROM {_SCORED}) ORDER BY class_id
"""

_CLASS_SCORES = f"""
u AS (SELECT DISTINCT class_id FROM (SELECT y_test AS class_id FROM {_SCORED} s1 UNION ALL
                                     SELECT y_pred FROM {_SCORED} s2)),
c AS (SELECT u.class_id,
        (SELECT count(*) FROM {_SCORED} s WHERE s.y_test = u.class_id AND s.y_pred = u.class_id) AS tp,
        (SELECT count(*) FROM {_SCORED} s WHERE s.y_test = u.class_id) AS support,
        (SELECT count(*) FROM {_SCORED} s WHERE s.y_pred = u.class_id) AS predicted FROM u),
m AS (SELECT class_id, support,
        CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
        CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall FROM c),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0
                     ELSE 2 * precision * recall / (precision + recall) END AS f1_score FROM m)
"""

_TOPK = ("(len(list_filter(list_transform(proba, lambda v, j: v > proba[y_test + 1] OR "
         "(v = proba[y_test + 1] AND j - 1 > y_test)), lambda x: x)) < {k} AND y_test >= 0 AND y_test < len(proba))")


def overall_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return met.overall(cells(spark, tables_dir))


OVERALL_METRICS_SQL = f"""
WITH {_CLASS_SCORES},
a AS (SELECT avg((y_test = y_pred)::INT::DOUBLE) AS acc,
             avg(({_TOPK.format(k=3)})::INT::DOUBLE) AS t3, avg(({_TOPK.format(k=5)})::INT::DOUBLE) AS t5
      FROM {_SCORED} s)
SELECT * FROM (VALUES
 ('accuracy', (SELECT acc FROM a)),
 ('precision_macro', (SELECT avg(precision) FROM f)),
 ('recall_macro', (SELECT avg(recall) FROM f)),
 ('f1_macro', (SELECT avg(f1_score) FROM f)),
 ('precision_weighted', (SELECT sum(precision * support) / sum(support) FROM f)),
 ('recall_weighted', (SELECT sum(recall * support) / sum(support) FROM f)),
 ('f1_weighted', (SELECT sum(f1_score * support) / sum(support) FROM f)),
 ('top3_accuracy', (SELECT t3 FROM a)),
 ('top5_accuracy', (SELECT t5 FROM a))) AS t(metric, value)
"""


def top_k_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return met.top_k(scored(spark, tables_dir))


TOP_K_ACCURACY_SQL = f"""
SELECT * FROM (
 SELECT 3 AS k, avg(({_TOPK.format(k=3)})::INT::DOUBLE) AS accuracy FROM holdout_scores
 UNION ALL
 SELECT 5, avg(({_TOPK.format(k=5)})::INT::DOUBLE) FROM holdout_scores) ORDER BY k
"""


def per_class_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return met.per_class_report(cells(spark, tables_dir), labels(spark, tables_dir))


PER_CLASS_METRICS_SQL = f"""
WITH {_CLASS_SCORES}
SELECT f.class_id, l.class_name, f.precision, f.recall, f.f1_score, f.support::BIGINT AS support,
       f.recall AS accuracy
FROM f JOIN category_labels l USING (class_id) ORDER BY support DESC, class_id
"""


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return met.confusion(cells(spark, tables_dir), labels(spark, tables_dir))


_NAME = "coalesce((SELECT class_name FROM category_labels l WHERE l.class_id = {c}), 'Unknown-' || {c})"

CONFUSION_MATRIX_SQL = f"""
WITH u AS (SELECT DISTINCT class_id FROM (SELECT y_test AS class_id FROM {_SCORED} a UNION ALL
                                          SELECT y_pred FROM {_SCORED} b))
SELECT t.class_id AS true_class_id, {_NAME.format(c='t.class_id')} AS true_class_name,
       p.class_id AS predicted_class_id, {_NAME.format(c='p.class_id')} AS predicted_class_name,
       (SELECT count(*) FROM {_SCORED} s WHERE s.y_test = t.class_id AND s.y_pred = p.class_id)::BIGINT AS count
FROM u t CROSS JOIN u p ORDER BY 1, 3
"""


def max_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return met.max_off_diagonal(cells(spark, tables_dir))


MAX_CONFUSION_SQL = f"""
SELECT coalesce(max(c), 0)::BIGINT AS max_off_diagonal FROM (
  SELECT count(*) AS c FROM {_SCORED} s WHERE y_test <> y_pred GROUP BY y_test, y_pred)
"""


def top_confused_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return met.top_confusions(cells(spark, tables_dir), labels(spark, tables_dir))


TOP_CONFUSED_PAIRS_SQL = f"""
SELECT y_test AS true_class_id, {_NAME.format(c='y_test')} AS true_class_name,
       y_pred AS predicted_class_id, {_NAME.format(c='y_pred')} AS predicted_class_name, count(*)::BIGINT AS count
FROM {_SCORED} s WHERE y_test <> y_pred GROUP BY y_test, y_pred ORDER BY count DESC, 1, 3 LIMIT 10
"""


def class_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return met.diagnostics(per_class_metrics(spark, tables_dir))


CLASS_DIAGNOSTICS_SQL = f"""
WITH {_CLASS_SCORES}
SELECT f.class_id, l.class_name, f.support::BIGINT AS support, f.precision, f.recall, f.f1_score,
       f.support / 5.0 AS bubble_size, (max(f.support) OVER ())::BIGINT AS max_support
FROM f JOIN category_labels l USING (class_id) ORDER BY class_id
"""


def best_worst_classes(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return met.best_worst(per_class_metrics(spark, tables_dir), n)


BEST_WORST_CLASSES_SQL = f"""
WITH {_CLASS_SCORES},
p AS (SELECT f.*, l.class_name FROM f JOIN category_labels l USING (class_id)),
r AS (SELECT 'best' AS "group", (row_number() OVER (ORDER BY f1_score DESC, class_id))::INT AS position,
             class_name, f1_score, support::BIGINT AS support FROM p
      UNION ALL
      SELECT 'worst', (row_number() OVER (ORDER BY f1_score ASC, class_id))::INT, class_name, f1_score,
             support::BIGINT FROM p)
SELECT * FROM r WHERE position <= 5 ORDER BY "group", position
"""


# --- importance --------------------------------------------------------------------------------

def _class_imp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return imp.class_importance(read_table(spark, tables_dir, "attributions"), labels(spark, tables_dir))


def class_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _class_imp(spark, tables_dir)


_CLASS_IMP = """(SELECT a.class_id, l.class_name, a.feature_name, avg(abs(a.shap_value)) AS importance
  FROM attributions a JOIN category_labels l USING (class_id) GROUP BY 1, 2, 3)"""

CLASS_IMPORTANCE_SQL = f"SELECT * FROM {_CLASS_IMP}"
_GLOBAL = f"(SELECT feature_name, avg(importance) AS importance FROM {_CLASS_IMP} ci GROUP BY 1)"


def global_importance(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean over classes of the class importances; stored as the importance table."""
    g = imp.global_importance(_class_imp(spark, tables_dir))
    out = out_dir or work_path(spark, "global_importance")
    write_table(g, out)
    return spark.read.parquet(out).orderBy(F.desc("importance"), "feature_name")


GLOBAL_IMPORTANCE_SQL = f"SELECT * FROM {_GLOBAL} g ORDER BY importance DESC, feature_name"


def important_features(spark: SparkSession, tables_dir: str, threshold: float = 0.1) -> DataFrame:
    return imp.important_features(imp.global_importance(_class_imp(spark, tables_dir)), threshold)


IMPORTANT_FEATURES_SQL = (f"SELECT * FROM {_GLOBAL} g WHERE importance >= 0.1 "
                          "ORDER BY importance DESC, feature_name")


def group_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return imp.group_importance(imp.global_importance(_class_imp(spark, tables_dir)))


GROUP_IMPORTANCE_SQL = f"""
SELECT CASE WHEN contains(feature_name, '_emb') THEN split_part(feature_name, '_emb', 1) || '_emb'
            ELSE split_part(feature_name, '_', 1) END AS feature_group,
       sum(importance) AS total_importance
FROM {_GLOBAL} g GROUP BY 1 ORDER BY total_importance DESC, feature_group
"""


def evaluate_and_explain(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes overall, per-class, confusion and global-importance tables; returns overall."""
    out = out_dir or work_path(spark, "evaluation")
    c = cells(spark, tables_dir).persist()
    lab = labels(spark, tables_dir)
    overall = met.overall(c)
    write_table(overall, out + "/overall_metrics")
    write_table(met.per_class_report(c, lab), out + "/per_class_metrics")
    write_table(met.confusion(c, lab), out + "/confusion_matrix")
    write_table(imp.global_importance(_class_imp(spark, tables_dir)), out + "/global_importance")
    c.unpersist()
    return spark.read.parquet(out + "/overall_metrics")


EVALUATE_AND_EXPLAIN_SQL = OVERALL_METRICS_SQL


def calibration_report(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Reliability of held-out probabilities: per confidence bin, rows, mean confidence
    (largest probability) and accuracy of the predicted class. All bins are returned;
    an empty bin has 0 rows and null figures. One aggregation over at most ``bins`` groups."""
    s = scored(spark, tables_dir)
    conf = F.array_max("proba")
    b = F.least(F.floor(conf * F.lit(bins)).cast("int") + 1, F.lit(bins))
    agg = (s.select(b.alias("bin"), conf.alias("c"), (F.col("y_pred") == F.col("y_test")).cast("double").alias("ok"))
           .groupBy("bin").agg(F.count(F.lit(1)).cast("bigint").alias("rows"), F.avg("c").alias("mean_confidence"),
                                F.avg("ok").alias("accuracy")))
    grid = spark.createDataFrame([(i, (i - 1) / bins, i / bins) for i in range(1, bins + 1)],
                                 "bin int, lower double, upper double")
    return (grid.join(agg, "bin", "left")
            .select("bin", "lower", "upper", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
                    "mean_confidence", "accuracy")
            .orderBy("bin"))


CALIBRATION_REPORT_SQL = f"""
WITH s AS (SELECT list_max(proba) AS c, ({_PRED} = y_test)::INT::DOUBLE AS ok FROM holdout_scores),
b AS (SELECT least(floor(c * 10)::INT + 1, 10) AS bin, count(*)::BIGINT AS rows, avg(c) AS mean_confidence,
             avg(ok) AS accuracy FROM s GROUP BY 1)
SELECT g.i::INT AS bin, (g.i - 1) / 10.0 AS lower, g.i / 10.0 AS upper, coalesce(b.rows, 0)::BIGINT AS rows,
       b.mean_confidence, b.accuracy
FROM range(1, 11) g(i) LEFT JOIN b ON b.bin = g.i ORDER BY bin
"""
