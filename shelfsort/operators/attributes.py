"""Operators on the sparse attribute bag (``details: map<string,string>``).

Merging keys that collide after name normalization happens inside each row with
higher-order functions, so none of these operators needs a row id, a join or a shuffle
except where it aggregates over keys.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsort.functions.text import normalize_name


def _once(array: Column, use: Callable[[Column], Column]) -> Column:
    """``use(array)`` with the array computed once a row, however often ``use`` looks into it."""
    return F.get(F.transform(F.array(array), use), F.lit(0))


def key_names(df: DataFrame, col: str = "details") -> DataFrame:
    """raw_key, normalized_key and rows (records holding the key, any value)."""
    return (df.select(F.explode(F.map_keys(F.col(col))).alias("raw_key"))
            .groupBy("raw_key").agg(F.count(F.lit(1)).alias("rows"))
            .select("raw_key", normalize_name("raw_key").alias("normalized_key"),
                    F.col("rows").cast("bigint").alias("rows")))


def key_collisions(df: DataFrame, col: str = "details") -> DataFrame:
    """Normalized names with two or more raw spellings, and rows holding several of them.

    A row counts toward a name when at least two of its keys with non-null values
    normalize to it; that is decided inside the row, so no row identity is needed.
    """
    spellings = (key_names(df, col).groupBy("normalized_key")
                 .agg(F.array_sort(F.collect_list("raw_key")).alias("raw_keys"))
                 .where(F.size("raw_keys") >= 2))
    names = F.array_sort(F.transform(F.filter(F.map_entries(F.col(col)), lambda e: e["value"].isNotNull()),
                                     lambda e: normalize_name(e["key"])))
    dup = F.array_distinct(_once(names, lambda a: F.filter(a, lambda x, i: (i > 0) & (F.get(a, i - 1) == x))))
    conflicts = (df.select(F.explode(dup).alias("normalized_key"))
                 .groupBy("normalized_key").agg(F.count(F.lit(1)).alias("rows_with_conflict")))
    return (spellings.join(conflicts, "normalized_key", "left")
            .select("normalized_key", "raw_keys",
                    F.coalesce(F.col("rows_with_conflict"), F.lit(0)).cast("bigint")
                    .alias("rows_with_conflict")))


def merged_attributes(col: str = "details") -> Column:
    """Per row: array of (attribute, value) after merging colliding keys.

    The value of a merged name is the first non-null value among its raw keys taken in
    code-point order, or null when all are null. Null or empty maps give an empty array.

    Each key is normalized once; sorting then puts the entry that counts for a name first.
    """
    entries = F.array_sort(F.transform(F.map_entries(F.col(col)), lambda e: F.struct(
        normalize_name(e["key"]).alias("attribute"), e["value"].isNull().alias("empty"), e["key"].alias("key"),
        e["value"].alias("value"))))
    first = _once(entries, lambda a: F.filter(
        a, lambda e, i: (i == 0) | (F.get(a, i - 1)["attribute"] != e["attribute"])))
    return F.coalesce(F.transform(first, lambda e: F.struct(e["attribute"].alias("attribute"), e["value"].alias("value"))),
                      F.array().cast("array<struct<attribute:string,value:string>>"))


def flatten_details(df: DataFrame, col: str = "details", keep: list[str] | None = None) -> DataFrame:
    """Long rows (keep..., attribute, value): one per record and merged attribute name."""
    keep = keep or ["product_id", "received_at"]
    return df.select(*keep, F.inline(merged_attributes(col)))


def present_names(col: str = "details") -> Column:
    """Normalized names that carry a non-null value in the row (empty string counts)."""
    return F.array_distinct(F.transform(
        F.filter(F.coalesce(F.map_entries(F.col(col)),
                            F.array().cast("array<struct<key:string,value:string>>")),
                 lambda e: e["value"].isNotNull()),
        lambda e: normalize_name(e["key"])))


def attribute_vocabulary(df: DataFrame, col: str = "details") -> list[str]:
    """Sorted distinct normalized names over all rows (sized by the schema, not by rows)."""
    rows = df.select(F.explode(F.map_keys(F.col(col))).alias("k")).select(
        normalize_name("k").alias("n")).distinct().collect()
    return sorted((r["n"] for r in rows), key=lambda s: s.encode("utf-8"))


def with_presence(df: DataFrame, vocabulary: list[str], out_col: str, col: str = "details",
                  dtype: str = "int") -> DataFrame:
    """Adds ``out_col``: 0/1 flags over ``vocabulary`` for the row's merged attributes."""
    from pyspark.ml.functions import vector_to_array
    if not vocabulary:
        return df.withColumn(out_col, F.array().cast(f"array<{dtype}>"))
    x = with_presence_vector(df, vocabulary, "__flags", col)
    return x.withColumn(out_col, vector_to_array("__flags").cast(f"array<{dtype}>")).drop("__flags")


def with_presence_vector(df: DataFrame, vocabulary: list[str], out_col: str, col: str = "details") -> DataFrame:
    """Adds the flags as a sparse vector, which grows with the row's attributes and not with all names.

    The row's present names are computed once, then mapped to vocabulary positions by
    Spark ML's ``CountVectorizerModel`` (a JVM hash lookup per name, binary counts).
    """
    from pyspark.ml.feature import CountVectorizerModel
    x = df.withColumn("__names", present_names(col))
    cv = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="__names", outputCol=out_col, binary=True)
    return cv.transform(x).drop("__names")
