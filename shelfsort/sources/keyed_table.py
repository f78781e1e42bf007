"""A table with one row per product that takes in changes batch by batch.

The table is a few runs, each with the newest row of every product it holds. A batch becomes a run of its
own, which is merged with the runs before it as long as they are less than twice as large. So runs at least
halve in size from one to the next: reading costs at most twice the products, however many batches there were,
and a row is rewritten about as often as the table has doubled since it came.

Each batch ends by publishing a new list of runs under its number. A repeated batch starts from the list
before it, so it is never applied twice, and readers see a batch whole or not at all. Replaced runs stay
in the folder for readers that are under way; whatever the newest list doesn't name may be deleted.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfsort.operators import catalog
from shelfsort.session import list_dir, publish_text, read_text
from shelfsort.sources.tables import FEED_SCHEMA


def _runs(spark: SparkSession, table: str, before: int | None = None) -> list[dict]:
    """The runs of the newest list, or of the newest one from before a batch; largest first."""
    lists = [name for name in list_dir(spark, f"{table}/lists") if name.endswith(".json")]
    known = [name for name in lists if before is None or int(name.split("-")[0]) < before]
    return json.loads(read_text(spark, f"{table}/lists/{max(known)}")) if known else []


def _read_runs(spark: SparkSession, table: str, runs: list[dict]) -> DataFrame:
    return spark.read.schema(FEED_SCHEMA).parquet(*[f"{table}/runs/{run['name']}" for run in runs])


def _write_run(records: DataFrame, table: str) -> dict:
    run = {"name": uuid.uuid4().hex}
    path = f"{table}/runs/{run['name']}"
    catalog.latest_per_key(records).select(*FEED_SCHEMA.names).write.parquet(path)
    return run | {"rows": records.sparkSession.read.parquet(path).count()}


def merge_batch(records: DataFrame, table: str, batch: int) -> None:
    """Take in a batch of feed records. Batches are numbered upwards; rows older than the stored ones change nothing."""
    spark = records.sparkSession
    runs = _runs(spark, table, batch)
    added = _write_run(records, table)
    small, rows = [added], added["rows"]
    while runs and runs[-1]["rows"] < 2 * rows:
        small.append(runs.pop())
        rows += small[-1]["rows"]
    if len(small) > 1:
        added = _write_run(_read_runs(spark, table, small), table)
    if added["rows"]:
        runs.append(added)
    publish_text(spark, f"{table}/lists", f"{batch:012d}-{uuid.uuid4().hex}.json", json.dumps(runs))


def read_products(spark: SparkSession, table: str) -> DataFrame:
    """The newest row of each product; no rows before the first batch."""
    runs = _runs(spark, table)
    if not runs:
        return spark.createDataFrame([], FEED_SCHEMA)
    stored = _read_runs(spark, table, runs)
    return stored if len(runs) == 1 else catalog.latest_per_key(stored).select(*FEED_SCHEMA.names)
