"""Streaming jobs over the feeds, run until the available input is drained.

Each call uses a fresh output folder (with its checkpoint) unless one is given; calling
again with the same folder resumes from the checkpoint and processes only new input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfsort.plans import modeling
from shelfsort.session import work_path
from shelfsort.sources.tables import table_path
from shelfsort.streaming import feeds


def stream_upsert_catalog(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    return feeds.upsert_catalog_stream(spark, table_path(tables_dir, "product_feed"),
                                       out_dir or work_path(spark, "catalog_stream"), max_files_per_trigger)


def stream_category_arrivals(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    return feeds.category_arrivals_stream(spark, table_path(tables_dir, "product_feed"),
                                          out_dir or work_path(spark, "arrivals_stream"), max_files_per_trigger)


def stream_score_new_records(spark: SparkSession, tables_dir: str, store: str | None = None,
                             out_dir: str | None = None, max_files_per_trigger: int | None = None
                             ) -> DataFrame:
    """Score scoring_feed as a stream with the latest saved model (trained if none exists)."""
    bundle = modeling.trained_bundle(spark, tables_dir, store)
    return feeds.score_stream(spark, table_path(tables_dir, "scoring_feed"), bundle,
                              out_dir or work_path(spark, "score_stream"), max_files_per_trigger)


STREAM_UPSERT_CATALOG_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY received_at DESC, listed_at DESC, (category IS NOT NULL) DESC, category DESC NULLS LAST, title DESC NULLS LAST, sku DESC NULLS LAST, manufacturer DESC NULLS LAST, price DESC NULLS LAST, features DESC NULLS LAST, description DESC NULLS LAST, list_sort(map_entries(details)) DESC NULLS LAST) AS rn
  FROM product_feed) WHERE rn = 1
"""

STREAM_CATEGORY_ARRIVALS_SQL = """
SELECT category, (listed_at AT TIME ZONE 'UTC')::DATE AS day,
       count(DISTINCT (product_id, listed_at))::BIGINT AS listings
FROM product_feed WHERE epoch_us(received_at) - epoch_us(listed_at) <= 259200000000
GROUP BY 1, 2
"""
