"""Streaming jobs over the record feeds (Structured Streaming, micro-batches).

Every job keeps its progress in a checkpoint folder, so a stopped job resumes where it
left off; sinks are written so that replaying a micro-batch after a failure changes
nothing (batch-keyed overwrites, or Spark's transactional file sink).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfsort.operators import catalog
from shelfsort.session import path_exists, ship_package
from shelfsort.sources import keyed_table
from shelfsort.sources.tables import FEED_SCHEMA, SCORING_SCHEMA

def stream_records(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
                   ) -> DataFrame:
    """Read a folder of Parquet files (or one file) as a stream with a declared schema."""
    if path_exists(spark, path) and not _is_dir(spark, path):
        path = f"{path[:-1]}[{path[-1]}]"  # a single file becomes a one-file glob
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory())


def _run(writer, checkpoint: str):
    """Process everything available and stop; resumable from ``checkpoint``."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Idempotent per-batch write: a replayed batch overwrites its own folder only."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


# --- upserted catalogue -------------------------------------------------------------------

def upsert_catalog_stream(spark: SparkSession, source: str, out_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the latest version per product from a stream of feed records.

    Each micro-batch is merged into a keyed table: a product's row gives way to one with a greater
    received_at, then a greater listed_at; older, late or repeated rows change nothing. A restart
    neither loses a batch nor applies it twice.
    """
    ship_package(spark)
    products = f"{out_dir}/products"
    stream = stream_records(spark, source, FEED_SCHEMA, max_files_per_trigger)
    merge = stream.writeStream.foreachBatch(lambda batch, batch_id: keyed_table.merge_batch(batch, products, batch_id))
    _run(merge, f"{out_dir}/checkpoint")
    return keyed_table.read_products(spark, products)


# --- category arrivals --------------------------------------------------------------------

def category_arrivals_stream(spark: SparkSession, source: str, out_dir: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """New or changed listings per (category, UTC day of listed_at), on-time rows only.

    Rows received more than three days after listing are dropped wherever they arrive. Each
    batch adds its distinct listings to a table, and counts come from distinct listings over
    all batches: repeats count once, and the order in which files arrive changes nothing.
    ``closed_arrivals`` has the days whose counts are final.
    """
    ship_package(spark)
    stream = stream_records(spark, source, FEED_SCHEMA, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        listings = (batch.groupBy("category", "product_id", "listed_at", catalog.is_late().alias("late"))
                    .agg(F.max("received_at").alias("received_at")))
        _write_batch(listings, f"{out_dir}/listings", batch_id)

    _run(stream.writeStream.foreachBatch(merge), f"{out_dir}/checkpoint")
    return read_arrivals(spark, out_dir)


def read_arrivals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Counts of all days so far; those of recent days may still grow."""
    listings = spark.read.parquet(f"{out_dir}/listings").where("NOT late")
    return (listings.select("category", catalog.utc_day("listed_at").alias("day"), "product_id", "listed_at").distinct()
            .groupBy("category", "day").agg(F.count(F.lit(1)).cast("bigint").alias("listings")))


def closed_arrivals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Counts of closed days: whatever is received from now on for them is late."""
    newest = spark.read.parquet(f"{out_dir}/listings").agg(F.max(catalog.utc_day("received_at"))).first()[0]
    days_late = catalog.LATE_AFTER_SECONDS // 86_400
    return read_arrivals(spark, out_dir).where(F.date_add("day", days_late + 1) <= F.lit(newest))


# --- continuous scoring -------------------------------------------------------------------

def score_stream(spark: SparkSession, source: str, bundle, out_dir: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Score arriving unlabelled records with a loaded model; exactly-once Parquet sink.

    The model (transforms, trees, dictionary) is loaded once by the caller and applied to
    each micro-batch without refitting. Spark's file sink commits each batch's files
    through its metadata log, so a restart neither loses nor repeats output rows.
    """
    from shelfsort.plans.modeling import score_records
    ship_package(spark)
    stream = stream_records(spark, source, SCORING_SCHEMA, max_files_per_trigger)
    scored = score_records(spark, stream, bundle)
    writer = scored.writeStream.format("parquet").option("path", f"{out_dir}/scored").outputMode("append")
    _run(writer, f"{out_dir}/checkpoint")
    return spark.read.parquet(f"{out_dir}/scored")
