import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfsort.operators import catalog
from shelfsort.sources import keyed_table
from shelfsort.streaming import feeds


def _split_files(src: str, dst: str, parts: int, order: str = "ascending") -> None:
    """Write the table's rows by arrival as ``parts`` files, one per micro-batch."""
    t = pq.read_table(src)
    t = t if order == "stored" else t.sort_by([("received_at", order)])
    os.makedirs(dst)
    step = -(-t.num_rows // parts)
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), f"{dst}/part-{i:03d}.parquet")


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_upsert_independent_of_batches_and_restart(spark, small_dir, scratch):
    src = f"{small_dir}/product_feed.parquet"
    _split_files(src, f"{scratch}/in", 5)
    many = feeds.upsert_catalog_stream(spark, f"{scratch}/in", f"{scratch}/a", max_files_per_trigger=1)
    one = feeds.upsert_catalog_stream(spark, src, f"{scratch}/b")
    batch = catalog.latest_per_key(spark.read.parquet(src))
    assert _rows(many) == _rows(one) == _rows(batch.select(*many.columns))
    again = feeds.upsert_catalog_stream(spark, f"{scratch}/in", f"{scratch}/a", max_files_per_trigger=1)
    assert again.count() == many.count()


def test_merged_batches_cost_no_more_than_products(spark, small_dir, scratch):
    feed = spark.read.parquet(f"{small_dir}/product_feed.parquet")
    parts = [feed.where(F.pmod(F.xxhash64("title"), F.lit(9)) == i) for i in range(9)]
    for i, part in enumerate([feed.limit(0), *parts, parts[3]]):
        for _ in range(1 + (i == 4)):  # one batch is delivered twice
            keyed_table.merge_batch(part, f"{scratch}/t", i)
    found = keyed_table.read_products(spark, f"{scratch}/t")
    assert _rows(found) == _rows(catalog.latest_per_key(feed).select(*found.columns))
    runs = keyed_table._runs(spark, f"{scratch}/t")
    assert all(a["rows"] >= 2 * b["rows"] for a, b in zip(runs, runs[1:]))
    assert sum(run["rows"] for run in runs) < 2 * found.count()
    assert keyed_table.read_products(spark, f"{scratch}/none").count() == 0


@pytest.mark.parametrize("order", ["stored", "ascending", "descending"])
def test_arrivals_drop_late_rows_and_repeats(spark, small_dir, scratch, order):
    src = f"{small_dir}/product_feed.parquet"
    _split_files(src, f"{scratch}/in", 4, order)
    got = feeds.category_arrivals_stream(spark, f"{scratch}/in", f"{scratch}/out", max_files_per_trigger=1)
    feed = spark.read.parquet(src).where(~catalog.is_late())
    want = (feed.select("category", catalog.utc_day("listed_at").alias("day"), "product_id", "listed_at")
            .distinct().groupBy("category", "day").agg(F.count(F.lit(1)).alias("listings")))
    assert _rows(got) == _rows(want.select(*got.columns))
    newest = spark.read.parquet(src).agg(F.max(catalog.utc_day("received_at"))).first()[0]
    closed = feeds.closed_arrivals(spark, f"{scratch}/out").collect()
    assert {tuple(r) for r in closed} == {tuple(r) for r in got.collect() if (newest - r["day"]).days > 3}


def test_scoring_stream_matches_batch_and_resumes(spark, medium_dir, scratch):
    from shelfsort.plans import modeling
    store, _ = modeling.fit_classifier(spark, medium_dir, f"{scratch}/store")
    bundle, _ = modeling.latest_bundle(spark, store)
    src = f"{medium_dir}/scoring_feed.parquet"
    _split_files(src, f"{scratch}/in", 3)
    first = feeds.score_stream(spark, f"{scratch}/in", bundle, f"{scratch}/out", max_files_per_trigger=1)
    n = first.count()
    pq.write_table(pq.read_table(src).slice(0, 5), f"{scratch}/in/part-999.parquet")
    again = feeds.score_stream(spark, f"{scratch}/in", bundle, f"{scratch}/out", max_files_per_trigger=1)
    assert again.count() == n + 5
    batch = modeling.score_records(spark, spark.read.parquet(src), bundle)
    b = {r["product_id"]: r["y_pred"] for r in batch.collect()}
    assert all(b[r["product_id"]] == r["y_pred"] for r in first.collect())
