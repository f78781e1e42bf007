"""Scans and sinks for product records and the tables derived from them.

Raw records always come in with a declared schema: the attribute bag is a
``map<string,string>`` so that keys differing only in case stay separate, and names are
read exactly as delivered (JSON field names are case-sensitive).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_COLUMNS = [
    "product_id",
    "category",
    "title",
    "features",
    "description",
    "details",
    "price",
    "sku",
    "manufacturer",
    "listed_at",
    "received_at",
]

FEED_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("description", T.ArrayType(T.StringType())),
        T.StructField("details", T.MapType(T.StringType(), T.StringType())),
        T.StructField("price", T.DoubleType()),
        T.StructField("sku", T.StringType()),
        T.StructField("manufacturer", T.StringType()),
        T.StructField("listed_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

SCORING_SCHEMA = T.StructType([f for f in FEED_SCHEMA.fields if f.name != "category"])

LABELS_SCHEMA = T.StructType(
    [T.StructField("class_id", T.IntegerType()), T.StructField("class_name", T.StringType())]
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Parquet scan of one named table in a folder of tables."""
    return spark.read.parquet(table_path(base_dir, name))


def table_state(spark: SparkSession, base_dir: str, name: str) -> str:
    """Path, size and time of change of each of the table's files; differs once the table does."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(base_dir, name))
    files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True)
    found = []
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath()}:{f.getLen()}:{f.getModificationTime()}")
    return ",".join(sorted(found))


def read_records(spark: SparkSession, path: str, schema: T.StructType = FEED_SCHEMA,
                 fmt: str = "parquet") -> DataFrame:
    """Read raw records with a declared schema.

    ``fmt`` is ``parquet``, ``json`` (JSON Lines, splittable) or ``json-array`` (one JSON
    array per file, possibly gzipped; each file becomes one task).
    """
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "json":
        return reader.option("mode", "PERMISSIVE").json(path)
    if fmt == "json-array":
        return reader.option("multiLine", True).json(path)
    raise ValueError(f"unknown record format {fmt!r}")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Parquet sink that replaces any earlier version of the table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """CSV sink with a header row; arrays must be widened to scalar columns first."""
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
       .csv(path))
