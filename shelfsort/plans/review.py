"""Jobs that help people work with the classifier's results and the raw attributes.

``auto_accept_curve`` and ``error_review`` say which predictions can go unreviewed and what
went wrong in the others; ``product_measurements`` turns typed weights and dimensions into
numbers; ``numeric_profile`` describes every numeric column there is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from shelfsort.operators import attributes as attr
from shelfsort.operators import metrics, profile
from shelfsort.sources.tables import read_table

TABLES = ("product_feed", "scoring_feed", "category_labels", "holdout_scores", "text_embeddings", "attributions",
          "model_runs")

GRAMS = {"ounces": 28.349523125, "pounds": 453.59237, "grams": 1.0, "kilograms": 1000.0}
CM_PER_INCH = 2.54

_NUMBER = r"([0-9]+(?:\.[0-9]+)?)"
_WEIGHT = rf"(?i)^\s*{_NUMBER}\s*({'|'.join(GRAMS)})\s*$"
_SIZES = rf"(?i)^\s*{_NUMBER}\s*x\s*{_NUMBER}\s*x\s*{_NUMBER}\s*inches\s*$"
_INCHES = rf"(?i)^\s*{_NUMBER}\s*in\s*$"


def auto_accept_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per class and confidence cut-off: accepted predictions, their precision, and recall.

    Rows are counted per class and confidence first; only those counts are summed up in order.
    """
    scored = metrics.with_prediction(read_table(spark, tables_dir, "holdout_scores"))
    labels = read_table(spark, tables_dir, "category_labels").select("class_id", "class_name")
    right = (F.col("y_pred") == F.col("y_test")).cast("long")
    steps = (scored.groupBy(F.col("y_pred").alias("class_id"), F.array_max("proba").alias("threshold"))
             .agg(F.count("*").alias("rows"), F.sum(right).alias("right")))
    truth = scored.groupBy(F.col("y_test").alias("class_id")).agg(F.count("*").alias("truth"))
    above = Window.partitionBy("class_id").orderBy(F.desc("threshold"))
    summed = steps.withColumns({"accepted": F.sum("rows").over(above), "hits": F.sum("right").over(above)})
    return (summed.join(truth, "class_id", "left").join(labels, "class_id")
            .select("class_id", "class_name", "threshold", "accepted", (F.col("hits") / F.col("accepted")).alias("precision"),
                    F.coalesce(F.col("hits") / F.col("truth"), F.lit(0.0)).alias("recall")))


AUTO_ACCEPT_CURVE_SQL = """
WITH s AS (SELECT y_test, (list_position(proba, list_max(proba)) - 1)::INT AS class_id, list_max(proba) AS threshold
           FROM holdout_scores),
c AS (SELECT DISTINCT class_id, threshold FROM s),
t AS (SELECT y_test AS class_id, count(*) AS truth FROM s GROUP BY 1)
SELECT c.class_id, l.class_name, c.threshold, count(*)::BIGINT AS accepted,
       count(*) FILTER (WHERE s.y_test = c.class_id) / count(*) AS precision,
       coalesce(count(*) FILTER (WHERE s.y_test = c.class_id) / any_value(t.truth), 0.0) AS recall
FROM c JOIN s ON s.class_id = c.class_id AND s.threshold >= c.threshold
JOIN category_labels l ON l.class_id = c.class_id LEFT JOIN t ON t.class_id = c.class_id GROUP BY 1, 2, 3
"""


def error_review(spark: SparkSession, tables_dir: str, inputs: int = 5) -> DataFrame:
    """Misclassified held-out products, most confident first, with the inputs that misled the model."""
    labels = read_table(spark, tables_dir, "category_labels")
    scored = metrics.with_prediction(read_table(spark, tables_dir, "holdout_scores"))
    wrong = scored.where("y_pred != y_test").select("product_id", "y_test", "y_pred", F.array_max("proba").alias("confidence"))
    for class_id, name in (("y_test", "true_category"), ("y_pred", "predicted_category")):
        names = labels.select(F.col("class_id").alias(class_id), F.col("class_name").alias(name))
        wrong = wrong.join(names, class_id, "left")
    feed = read_table(spark, tables_dir, "product_feed").join(wrong.select("product_id"), "product_id", "left_semi")
    # The greatest times, then the least title: its order turned round by comparing from the other side.
    newest = feed.groupBy("product_id").agg(F.max(F.struct("received_at", "listed_at")).alias("newest"))
    titles = (feed.join(newest, "product_id").where(F.struct("received_at", "listed_at") == F.col("newest"))
              .groupBy("product_id").agg(F.min("title").alias("title")))
    pull = F.when(F.col("class_id") == F.col("y_pred"), F.col("shap_value")).otherwise(-F.col("shap_value"))
    pulls = (read_table(spark, tables_dir, "attributions").join(wrong.select("product_id", "y_pred", "y_test"), "product_id")
             .where("class_id = y_pred OR class_id = y_test")
             .groupBy("product_id", "feature_name").agg(F.sum(pull).alias("pull")).where("pull > 0"))
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("pull")).alias("order"), "feature_name")))
    misled = pulls.groupBy("product_id").agg(F.slice(ranked, 1, inputs)["feature_name"].alias("misleading_inputs"))
    return (wrong.join(titles, "product_id", "left").join(misled, "product_id", "left")
            .select("product_id", "true_category", "predicted_category", "confidence", "title",
                    F.coalesce("misleading_inputs", F.array().cast("array<string>")).alias("misleading_inputs"))
            .orderBy(F.desc("confidence"), "product_id"))


ERROR_REVIEW_SQL = """
WITH s AS (SELECT product_id, y_test, (list_position(proba, list_max(proba)) - 1)::INT AS y_pred,
                  list_max(proba) AS confidence FROM holdout_scores),
w AS (SELECT * FROM s WHERE y_pred <> y_test),
t AS (SELECT product_id, title, row_number() OVER (PARTITION BY product_id
             ORDER BY received_at DESC, listed_at DESC, encode(title)) AS rn FROM product_feed),
p AS (SELECT w.product_id, a.feature_name, sum(CASE WHEN a.class_id = w.y_pred THEN shap_value ELSE -shap_value END) AS pull
      FROM w JOIN attributions a ON a.product_id = w.product_id AND a.class_id IN (w.y_pred, w.y_test) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY pull DESC, feature_name) AS place FROM p WHERE pull > 0),
m AS (SELECT product_id, list(feature_name ORDER BY place) AS names FROM r WHERE place <= 5 GROUP BY 1)
SELECT w.product_id, a.class_name AS true_category, b.class_name AS predicted_category, w.confidence, t.title,
       coalesce(m.names, []) AS misleading_inputs
FROM w LEFT JOIN category_labels a ON a.class_id = w.y_test LEFT JOIN category_labels b ON b.class_id = w.y_pred
LEFT JOIN t ON t.product_id = w.product_id AND t.rn = 1 LEFT JOIN m ON m.product_id = w.product_id
ORDER BY confidence DESC, w.product_id
"""


def _grams(text: Column) -> Column:
    """Null unless the text is a weight."""
    unit = F.lower(F.regexp_extract(text, _WEIGHT, 2))
    factor = F.coalesce(*[F.when(unit == name, F.lit(grams)) for name, grams in GRAMS.items()])
    return F.regexp_extract(text, _WEIGHT, 1).try_cast("double") * factor


def product_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight in grams and length, width and height in centimetres of each record, null where not given."""
    feed = read_table(spark, tables_dir, "product_feed")
    rows = feed.select("product_id", "received_at", F.map_from_entries(attr.merged_attributes()).alias("given"))
    texts = rows.select(
        "product_id", "received_at", F.col("given")["item_weight"].alias("weight"),
        F.split(F.col("given")["product_dimensions"], ";", 2).alias("size"),
        F.from_json(F.col("given")["item_dimensions_lxwxh"], "Length string, Width string, Height string").alias("sides"))
    first = [F.regexp_extract(F.get("size", F.lit(0)), _SIZES, i).try_cast("double") for i in (1, 2, 3)]
    other = [F.regexp_extract(F.col("sides")[side], _INCHES, 1).try_cast("double") for side in ("Length", "Width", "Height")]

    def whole(sides: list[Column]) -> Column:
        """All three or null."""
        known = sides[0].isNotNull() & sides[1].isNotNull() & sides[2].isNotNull()
        return F.when(known, F.array(*[side * CM_PER_INCH for side in sides]))

    cm = texts.select("product_id", "received_at", F.coalesce(_grams(F.col("weight")), _grams(F.get("size", F.lit(1)))).alias("weight_g"),
                      F.coalesce(whole(first), whole(other)).alias("cm"))
    names = ("length_cm", "width_cm", "height_cm")
    return cm.select("product_id", "received_at", "weight_g", *[F.get("cm", F.lit(i)).alias(n) for i, n in enumerate(names)])


def numeric_profile(spark: SparkSession, tables_dir: str, tables: tuple[str, ...] = TABLES) -> DataFrame:
    """Counts, mean, deviation, extremes and exact quartiles of each numeric column; NaN counts as null."""
    rows = []
    for table in tables:
        df = read_table(spark, tables_dir, table)
        names = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
        if not names:
            continue
        values = df.select(*[F.nullif(F.col(n).cast("double"), F.lit(float("nan"))).alias(n) for n in names])
        stats = values.agg(F.count("*").alias("rows"), *[
            f(n).alias(f"{key}_{n}") for n in names
            for key, f in (("n", F.count), ("mean", F.avg), ("std", F.stddev_samp), ("min", F.min), ("max", F.max))]).first()
        quartiles = profile.exact_quantiles(values, names, [0.25, 0.5, 0.75])
        for n in names:
            count, q = stats[f"n_{n}"], quartiles[n]
            rows.append((table, n, count, stats["rows"] - count, stats[f"mean_{n}"], stats[f"std_{n}"] if count > 1 else None,
                         stats[f"min_{n}"], q[0.25], q[0.5], q[0.75], stats[f"max_{n}"]))
    return spark.createDataFrame(rows, "table_name string, column_name string, count long, null_count long, mean double, "
                                       "std double, min double, q25 double, q50 double, q75 double, max double")
