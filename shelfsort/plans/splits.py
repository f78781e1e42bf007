"""Exact stratified splits of the labelled products, plus the explanation sample.

Population: the current version of each product whose category exactly names a class.
Row choice inside a class follows ``md5('42:<draw>:<product_id>')`` ascending, where
``<draw>`` is test, validation, subsample or fold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsort.operators import catalog, sampling
from shelfsort.session import cut_lineage
from shelfsort.sources.tables import read_table

SEED = 42


def population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(product_id, category, class_id) of the current labelled products.

    Only the key, the two time stamps and the category are read: the latest version's
    category does not depend on the other columns, since ties prefer a non-null and then
    the greatest category before looking at anything else. The result is checkpointed
    once (a narrow table in the shared checkpoint folder), since each exact draw reads it
    several times (class counts, bucket counts, ranking).
    """
    feed = read_table(spark, tables_dir, "product_feed").select("product_id", "category", "received_at",
                                                                 "listed_at")
    pop = catalog.labelled_population(feed, read_table(spark, tables_dir, "category_labels"))
    return cut_lineage(pop.select("product_id", "category", "class_id"))


def stratified_holdout_split(spark: SparkSession, tables_dir: str, test_size: float = 0.2) -> DataFrame:
    pop = population(spark, tables_dir).select("product_id", "category")
    return sampling.holdout_split(pop, "category", "product_id", test_size, SEED).select(
        "product_id", "category", "split")


def train_val_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    pop = population(spark, tables_dir).select("product_id", "category")
    return sampling.train_val_test(pop, "category", "product_id", seed=SEED).select(
        "product_id", "category", "split")


def stratified_subsample(spark: SparkSession, tables_dir: str, n: int = 5000) -> DataFrame:
    """Class-proportional tuning sample drawn only from non-test products."""
    split = stratified_holdout_split(spark, tables_dir)
    eligible = split.where(F.col("split") != "test").select("product_id", "category")
    return sampling.subsample(eligible, "category", "product_id", n, SEED).select("product_id", "category")


def stratified_folds(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    train = train_val_test_split(spark, tables_dir).where(F.col("split") == "train")
    return sampling.assign_folds(train.select("product_id", "category"), "category", "product_id", k, SEED
                                 ).select("product_id", "category", "fold")


def shap_sample(spark: SparkSession, tables_dir: str, n: int | None = 100) -> DataFrame:
    return sampling.seeded_pick(read_table(spark, tables_dir, "holdout_scores"), "product_id", n, SEED, "shap")


# --- reference SQL (DuckDB) ------------------------------------------------------------------

_POP = """pop AS (
  SELECT product_id, category FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY received_at DESC, listed_at DESC, (category IS NOT NULL) DESC, category DESC NULLS LAST, title DESC NULLS LAST, sku DESC NULLS LAST, manufacturer DESC NULLS LAST, price DESC NULLS LAST, features DESC NULLS LAST, description DESC NULLS LAST, list_sort(map_entries(details)) DESC NULLS LAST) AS rn
    FROM product_feed) WHERE rn = 1 AND category IN (SELECT class_name FROM category_labels))"""


def _draw(src: str, salt: str, m_expr: str, name: str) -> str:
    """CTEs selecting an exact stratified draw of m rows from ``src`` into ``name``."""
    return f"""
{name}_cnt AS (SELECT category, count(*) AS n_c FROM {src} GROUP BY 1),
{name}_tot AS (SELECT sum(n_c) AS n, {m_expr} AS m FROM {name}_cnt),
{name}_q0 AS (SELECT category, (n_c * m) // n AS base, (n_c * m) % n AS rem FROM {name}_cnt, {name}_tot),
{name}_q AS (SELECT category, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, encode(category))
                  <= (SELECT m FROM {name}_tot) - (SELECT sum(base) FROM {name}_q0) THEN 1 ELSE 0 END AS quota
             FROM {name}_q0),
{name} AS (SELECT s.product_id, s.category FROM (
    SELECT *, row_number() OVER (PARTITION BY category
                                 ORDER BY md5('42:{salt}:' || product_id::VARCHAR), product_id) AS rk
    FROM {src}) s JOIN {name}_q USING (category) WHERE rk <= quota)"""


STRATIFIED_HOLDOUT_SPLIT_SQL = f"""
WITH {_POP}, {_draw('pop', 'test', '(sum(n_c) + 4) // 5', 'test')}
SELECT product_id, category, CASE WHEN product_id IN (SELECT product_id FROM test) THEN 'test' ELSE 'train' END
       AS split FROM pop
"""

TRAIN_VAL_TEST_SPLIT_SQL = f"""
WITH {_POP}, {_draw('pop', 'test', '(sum(n_c) + 4) // 5', 'test')},
rest AS (SELECT * FROM pop WHERE product_id NOT IN (SELECT product_id FROM test)),
{_draw('rest', 'validation', '(sum(n_c) + 3) // 4', 'val')}
SELECT product_id, category,
       CASE WHEN product_id IN (SELECT product_id FROM test) THEN 'test'
            WHEN product_id IN (SELECT product_id FROM val) THEN 'validation' ELSE 'train' END AS split
FROM pop
"""

STRATIFIED_SUBSAMPLE_SQL = f"""
WITH {_POP}, {_draw('pop', 'test', '(sum(n_c) + 4) // 5', 'test')},
elig AS (SELECT * FROM pop WHERE product_id NOT IN (SELECT product_id FROM test)),
{_draw('elig', 'subsample', 'least(5000, sum(n_c))', 'sub')}
SELECT product_id, category FROM sub
"""

STRATIFIED_FOLDS_SQL = f"""
WITH {_POP}, {_draw('pop', 'test', '(sum(n_c) + 4) // 5', 'test')},
rest AS (SELECT * FROM pop WHERE product_id NOT IN (SELECT product_id FROM test)),
{_draw('rest', 'validation', '(sum(n_c) + 3) // 4', 'val')},
train AS (SELECT * FROM rest WHERE product_id NOT IN (SELECT product_id FROM val))
SELECT product_id, category,
       ((row_number() OVER (PARTITION BY category ORDER BY md5('42:fold:' || product_id::VARCHAR), product_id)
         - 1) % 5)::INT AS fold
FROM train
"""

SHAP_SAMPLE_SQL = """
SELECT product_id FROM (SELECT DISTINCT product_id FROM holdout_scores)
ORDER BY md5('42:shap:' || product_id::VARCHAR), product_id LIMIT 100
"""
