"""Exact stratified sampling, splits and folds.

Row choice within a class follows a seeded hash order of the key,
``md5('<seed>:<salt>:<key>')``, so it does not depend on partitioning or row order and
different draws (test, validation, subsample, folds) are uncorrelated.

Ranking inside a class never puts a whole class on one task: rows are bucketed by the
first hex digits of their hash, per-(class, bucket) counts give each bucket's offset,
and rows are ranked only inside their bucket.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


HASH_PREFIX = 3  # 4096 buckets per class


def draw_hash(key: str, seed: int, salt: str) -> Column:
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(salt), F.col(key).cast("string")))


def quotas(counts: dict[str, int], m: int) -> dict[str, int]:
    """Largest-remainder allocation of ``m`` draws over classes with ``counts`` rows.

    Class c gets floor(n_c * m / n); leftovers go one each to the largest
    (n_c * m) mod n, ties by class name in code-point order.
    """
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    base = {c: (k * m) // n for c, k in counts.items()}
    left = m - sum(base.values())
    order = sorted(counts, key=lambda c: (-((counts[c] * m) % n), c.encode("utf-8")))
    for c in order[:left]:
        base[c] += 1
    return base


def class_counts(df: DataFrame, label: str) -> dict[str, int]:
    """Rows per class (one row per class reaches the driver)."""
    return {r[0]: r[1] for r in df.groupBy(label).count().collect()}


def rank_within_class(df: DataFrame, label: str, key: str, seed: int, salt: str) -> DataFrame:
    """Adds ``__rank`` (1-based, hash order) per class, ranking only inside hash buckets."""
    h = draw_hash(key, seed, salt)
    x = df.withColumn("__h", h).withColumn("__b", F.substring("__h", 1, HASH_PREFIX))
    bucket_counts = x.groupBy(label, "__b").agg(F.count(F.lit(1)).alias("__bc"))
    # Offsets: rows of the same class in earlier buckets. The count table has at most
    # classes x 4096 rows, so this window is small whatever the data size.
    w = Window.partitionBy(label).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bucket_counts.select(label, "__b", F.coalesce(F.sum("__bc").over(w), F.lit(0)).alias("__off"))
    inner = Window.partitionBy(label, "__b").orderBy("__h", key)
    ranked = x.join(offsets, [label, "__b"], "inner")
    return ranked.withColumn("__rank", F.col("__off") + F.row_number().over(inner)).drop("__off", "__b")


def quota_table(spark, q: dict[str, int], label: str) -> DataFrame:
    return spark.createDataFrame(list(q.items()), f"`{label}` string, __quota bigint")


def stratified_draw(df: DataFrame, label: str, key: str, m: int, seed: int, salt: str,
                    counts: dict[str, int] | None = None) -> DataFrame:
    """Adds boolean ``__drawn``: exactly the per-class quotas of an m-row draw."""
    counts = counts if counts is not None else class_counts(df, label)
    q = quotas(counts, m)
    qt = quota_table(df.sparkSession, q, label)  # one row per class
    ranked = rank_within_class(df, label, key, seed, salt)
    return (ranked.join(qt, label, "left")
            .withColumn("__drawn", F.col("__rank") <= F.coalesce(F.col("__quota"), F.lit(0)))
            .drop("__quota", "__rank", "__h"))


def holdout_split(df: DataFrame, label: str, key: str, test_size: float = 0.2, seed: int = 42
                  ) -> DataFrame:
    """Adds ``split`` in ('train', 'test') with exactly ceil(test_size * n) test rows."""
    counts = class_counts(df, label)
    n = sum(counts.values())
    m = math.ceil(Fraction(str(test_size)) * n)
    drawn = stratified_draw(df, label, key, m, seed, "test", counts)
    return drawn.withColumn("split", F.when(F.col("__drawn"), "test").otherwise("train")).drop("__drawn")


def train_val_test(df: DataFrame, label: str, key: str, test_size: float = 0.2,
                   val_size: float = 0.25, seed: int = 42) -> DataFrame:
    """Adds ``split`` in ('train', 'validation', 'test'): the test draw of
    :func:`holdout_split`, then ceil(val_size * r) validation rows from the r others."""
    first = holdout_split(df, label, key, test_size, seed)
    rest = first.where(F.col("split") == "train").drop("split")
    counts = class_counts(rest, label)
    r = sum(counts.values())
    m = math.ceil(Fraction(str(val_size)) * r)
    val = stratified_draw(rest, label, key, m, seed, "validation", counts)
    val = val.select(key, F.col("__drawn").alias("__val"))
    out = (first.join(val, key, "left")
           .withColumn("split", F.when(F.col("__val"), "validation").otherwise(F.col("split")))
           .drop("__val"))
    return out


def subsample(df: DataFrame, label: str, key: str, n: int, seed: int = 42,
              salt: str = "subsample") -> DataFrame:
    """Exactly min(n, rows) rows in class proportion (largest-remainder quotas)."""
    counts = class_counts(df, label)
    m = min(n, sum(counts.values()))
    return stratified_draw(df, label, key, m, seed, salt, counts).where("__drawn").drop("__drawn")


def assign_folds(df: DataFrame, label: str, key: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Adds ``fold`` in 0..k-1: within a class sizes differ by at most one, and the
    extra rows go to the lowest-numbered folds."""
    ranked = rank_within_class(df, label, key, seed, "fold")
    return ranked.withColumn("fold", ((F.col("__rank") - 1) % k).cast("int")).drop("__rank", "__h")


def seeded_pick(df: DataFrame, key: str, n: int | None, seed: int = 42, salt: str = "pick"
                ) -> DataFrame:
    """min(n, rows) distinct keys uniformly without replacement; ``n=None`` keeps all."""
    keys = df.select(key).distinct()
    if n is None:
        return keys
    return keys.orderBy(draw_hash(key, seed, salt), key).limit(n)
