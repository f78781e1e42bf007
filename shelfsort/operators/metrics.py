"""Evaluation of class probabilities against truth.

One aggregation over the scored rows gives the (y_test, y_pred) cell counts with the
top-3 and top-5 hits; every other metric is derived from that table of at most K x K
rows, so the per-row data is read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsort.functions.scores import argmax, top_k_hit


def with_prediction(scores: DataFrame, proba: str = "proba") -> DataFrame:
    """Adds y_pred: index of the largest probability, lowest index on ties."""
    return scores.withColumn("y_pred", argmax(proba))


def cell_counts(scored: DataFrame, ks: tuple[int, ...] = (3, 5)) -> DataFrame:
    """(y_test, y_pred, count, hits_k...) per confusion cell.

    The cells, at most one per pair of classes, are counted here and now, so that a report
    that looks at them several times reads the scores once.
    """
    aggs = [F.count(F.lit(1)).alias("count")]
    aggs += [F.sum(top_k_hit("proba", "y_test", k).cast("long")).alias(f"hits_{k}") for k in ks]
    cells = scored.groupBy("y_test", "y_pred").agg(*aggs)
    return scored.sparkSession.createDataFrame(cells.collect(), cells.schema)


def observed(cells: DataFrame) -> DataFrame:
    """Distinct class ids among truth and predictions, ascending."""
    return (cells.select(F.col("y_test").alias("class_id"))
            .union(cells.select(F.col("y_pred").alias("class_id")))
            .where(F.col("class_id").isNotNull()).distinct().orderBy("class_id"))


def class_scores(cells: DataFrame) -> DataFrame:
    """Per observed class: tp, support, predicted, precision, recall, f1 (0 on 0/0)."""
    classes = observed(cells)
    tp = (cells.where(F.col("y_test") == F.col("y_pred"))
          .select(F.col("y_test").alias("class_id"), F.col("count").alias("tp")))
    support = cells.groupBy(F.col("y_test").alias("class_id")).agg(F.sum("count").alias("support"))
    predicted = cells.groupBy(F.col("y_pred").alias("class_id")).agg(F.sum("count").alias("predicted"))
    x = (classes.join(tp, "class_id", "left").join(support, "class_id", "left")
         .join(predicted, "class_id", "left").na.fill(0, ["tp", "support", "predicted"]))
    p = F.coalesce(F.try_divide(F.col("tp"), F.col("predicted")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("tp"), F.col("support")), F.lit(0.0))
    x = x.withColumn("precision", p.cast("double")).withColumn("recall", r.cast("double"))
    f1 = F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                 F.col("precision") + F.col("recall")), F.lit(0.0))
    return x.withColumn("f1_score", f1.cast("double")).withColumn("support", F.col("support").cast("bigint"))


def per_class_report(cells: DataFrame, labels: DataFrame) -> DataFrame:
    """Named observed classes with precision, recall, F1, support; accuracy equals recall."""
    lab = labels.select("class_id", "class_name")
    s = class_scores(cells).join(lab, "class_id", "inner")
    return (s.select("class_id", "class_name", "precision", "recall", "f1_score", "support",
                     F.col("recall").alias("accuracy"))
            .orderBy(F.desc("support"), "class_id"))


def overall(cells: DataFrame) -> DataFrame:
    """The nine headline figures as (metric, value) rows."""
    s = class_scores(cells)
    tot = cells.agg(F.sum("count").alias("n"),
                    F.sum(F.when(F.col("y_test") == F.col("y_pred"), F.col("count")).otherwise(0)).alias("ok"),
                    F.sum("hits_3").alias("h3"), F.sum("hits_5").alias("h5"))
    macro = s.agg(F.avg("precision").alias("pm"), F.avg("recall").alias("rm"), F.avg("f1_score").alias("fm"),
                  (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("pw"),
                  (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("rw"),
                  (F.sum(F.col("f1_score") * F.col("support")) / F.sum("support")).alias("fw"))
    t = tot.first()
    m = macro.first()
    n = t["n"] or 0
    spark = cells.sparkSession

    def div(a, b):
        return float(a) / float(b) if b else None

    rows = [
        ("accuracy", div(t["ok"], n)),
        ("precision_macro", m["pm"]), ("recall_macro", m["rm"]), ("f1_macro", m["fm"]),
        ("precision_weighted", m["pw"]), ("recall_weighted", m["rw"]), ("f1_weighted", m["fw"]),
        ("top3_accuracy", div(t["h3"], n)), ("top5_accuracy", div(t["h5"], n)),
    ]
    return spark.createDataFrame(rows, "metric string, value double")


def top_k(scored: DataFrame, ks: tuple[int, ...] = (3, 5)) -> DataFrame:
    """(k, accuracy) rows: share of rows whose truth is among the k most probable."""
    agg = scored.agg(*[F.avg(top_k_hit("proba", "y_test", k).cast("double")).alias(f"k{k}") for k in ks])
    arr = F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"k{k}").alias("accuracy")) for k in ks])
    return agg.select(F.inline(arr)).orderBy("k")


def name_or_unknown(labels: DataFrame, id_col: str, name_col: str, df: DataFrame) -> DataFrame:
    lab = labels.select(F.col("class_id").alias(id_col), F.col("class_name").alias("__n"))
    return (df.join(lab, id_col, "left")
            .withColumn(name_col, F.coalesce(F.col("__n"),
                                             F.concat(F.lit("Unknown-"), F.col(id_col).cast("string"))))
            .drop("__n"))


def confusion(cells: DataFrame, labels: DataFrame) -> DataFrame:
    """All |U| x |U| (true, predicted) cells with counts, zero cells included.

    U has at most K classes, so the U x U grid is bounded by K^2 whatever the row count;
    it is built by exploding the class list inside each class row, not by a join of rows.
    """
    classes = observed(cells)
    ids = classes.agg(F.array_sort(F.collect_list("class_id")).alias("ids"))
    grid = (ids.select(F.explode("ids").alias("true_class_id"), "ids")
            .select("true_class_id", F.explode("ids").alias("predicted_class_id")))
    counts = cells.select(F.col("y_test").alias("true_class_id"),
                          F.col("y_pred").alias("predicted_class_id"), "count")
    g = grid.join(counts, ["true_class_id", "predicted_class_id"], "left")
    g = name_or_unknown(labels, "true_class_id", "true_class_name", g)
    g = name_or_unknown(labels, "predicted_class_id", "predicted_class_name", g)
    return (g.select("true_class_id", "true_class_name", "predicted_class_id", "predicted_class_name",
                     F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))
            .orderBy("true_class_id", "predicted_class_id"))


def top_confusions(cells: DataFrame, labels: DataFrame, n: int = 10) -> DataFrame:
    off = cells.where(F.col("y_test") != F.col("y_pred")).select(
        F.col("y_test").alias("true_class_id"), F.col("y_pred").alias("predicted_class_id"),
        F.col("count").cast("bigint").alias("count"))
    top = off.orderBy(F.desc("count"), "true_class_id", "predicted_class_id").limit(n)
    top = name_or_unknown(labels, "true_class_id", "true_class_name", top)
    top = name_or_unknown(labels, "predicted_class_id", "predicted_class_name", top)
    return (top.select("true_class_id", "true_class_name", "predicted_class_id",
                       "predicted_class_name", "count")
            .orderBy(F.desc("count"), "true_class_id", "predicted_class_id"))


def max_off_diagonal(cells: DataFrame) -> DataFrame:
    return (cells.where(F.col("y_test") != F.col("y_pred"))
            .agg(F.coalesce(F.max("count"), F.lit(0)).cast("bigint").alias("max_off_diagonal")))


def diagnostics(per_class: DataFrame) -> DataFrame:
    from pyspark.sql import Window
    w = Window.partitionBy()  # over the per-class table: at most K rows
    return (per_class.select("class_id", "class_name", "support", "precision", "recall", "f1_score",
                             (F.col("support") / F.lit(5.0)).alias("bubble_size"),
                             F.max("support").over(w).cast("bigint").alias("max_support"))
            .orderBy("class_id"))


def best_worst(per_class: DataFrame, n: int = 5) -> DataFrame:
    from pyspark.sql import Window
    best = Window.orderBy(F.desc("f1_score"), "class_id")
    worst = Window.orderBy(F.asc("f1_score"), "class_id")
    b = per_class.select(F.lit("best").alias("group"), F.row_number().over(best).alias("position"),
                         "class_name", "f1_score", "support")
    w = per_class.select(F.lit("worst").alias("group"), F.row_number().over(worst).alias("position"),
                         "class_name", "f1_score", "support")
    return (b.where(F.col("position") <= n).union(w.where(F.col("position") <= n))
            .withColumn("position", F.col("position").cast("int")).orderBy("group", "position"))
