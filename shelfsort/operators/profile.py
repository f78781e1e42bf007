"""Data-profiling aggregations over record tables.

Every profile is one or two aggregation passes with partial (map-side) aggregation;
only per-column or per-attribute statistics reach the driver, never rows. Percentages
are on a 0-100 scale and divide by the total row count.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfsort.session import ship_package


def _comparable(field: T.StructField) -> Column:
    """A column whose equality is the value equality of the field (maps by entry set).

    Text, list and map values are replaced by a 192-bit fingerprint (MD5 and xxHash64 of
    their canonical text), so a distinct count shuffles a fixed 24 bytes per value, not
    the value itself. Null stays distinguishable from every value.
    """
    c = F.col(field.name)
    dt = field.dataType
    if isinstance(dt, T.MapType):
        text = F.to_json(F.array_sort(F.map_entries(c)))
    elif isinstance(dt, T.ArrayType):
        text = F.to_json(c)
    elif isinstance(dt, T.StringType):
        text = c
    else:
        return c
    return F.when(c.isNotNull(), F.struct(F.md5(text.cast("binary")).alias("m"), F.xxhash64(text).alias("x")))


def null_profile(df: DataFrame) -> DataFrame:
    """column_name, null_count, null_percentage for every root column, ascending."""
    total = F.count(F.lit(1))
    aggs = [F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]
    wide = df.agg(total.alias("__total"), *aggs)
    long = wide.unpivot("__total", df.columns, "column_name", "null_count")
    return (long.select(
        "column_name",
        F.col("null_count").cast("bigint").alias("null_count"),
        (F.lit(100.0) * F.col("null_count") / F.col("__total")).alias("null_percentage"))
        .orderBy("null_percentage", "column_name"))


def distinct_profile(df: DataFrame) -> DataFrame:
    """Exact distinct count per root column, null counted as one value; descending.

    Lists compare item by item; maps compare as sets of entries. ``struct(c)`` makes a
    null value count, since the struct itself is never null.
    """
    aggs = [F.count_distinct(F.struct(_comparable(f))).alias(f.name) for f in df.schema.fields]
    wide = df.agg(F.count(F.lit(1)).alias("__total"), *aggs)
    long = wide.unpivot("__total", df.columns, "column_name", "distinct_count")
    return (long.select(
        "column_name",
        F.col("distinct_count").cast("bigint").alias("distinct_count"),
        (F.lit(100.0) * F.col("distinct_count") / F.col("__total")).alias("distinct_percentage"))
        .orderBy(F.desc("distinct_percentage"), "column_name"))


def _sketch_key(df: DataFrame, c: str) -> Column:
    """The column as a type the HLL sketch accepts, one-to-one with its values."""
    t = df.schema[c].dataType
    if isinstance(t, (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.StringType)):
        return F.col(c)
    if isinstance(t, T.TimestampType):
        return F.unix_micros(F.col(c))
    return F.col(c).cast("string")


def approx_distinct_profile(df: DataFrame, columns: list[str], lg_k: int = 14,
                            exact_below: int = 100) -> DataFrame:
    """HyperLogLog distinct counts of non-null values, plus one when a null occurs.

    Uses Spark's DataSketches HLL aggregate (compact binary buffers, merged across
    partitions); with ``lg_k`` = 14 the relative standard error is about 0.8%. A second
    pass recounts exactly the columns whose estimate is small (at most twice
    ``exact_below``); their distinct sets are small by construction.
    """
    spark = df.sparkSession
    aggs = [F.count(F.lit(1)).alias("__total")]
    for c in columns:
        aggs += [F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_key(df, c), lg_k)).alias(f"a__{c}"),
                 F.count_if(F.col(c).isNull()).alias(f"n__{c}")]
    row = df.agg(*aggs).first()
    total = row["__total"]
    est = {c: row[f"a__{c}"] or 0 for c in columns}
    small = [c for c in columns if est[c] <= 2 * exact_below]
    if small:
        exact = df.agg(*[F.count_distinct(c).alias(c) for c in small]).first()
        for c in small:
            est[c] = exact[c]
    data = [(c, int(est[c] + (1 if row[f"n__{c}"] else 0))) for c in columns]
    out = spark.createDataFrame(data, "column_name string, distinct_count bigint")
    return (out.withColumn("distinct_percentage",
                           F.lit(100.0) * F.col("distinct_count") / F.lit(float(max(total, 1))))
            .orderBy(F.desc("distinct_percentage"), "column_name"))


def attribute_entries(df: DataFrame, col: str = "details", keep: list[str] | None = None) -> DataFrame:
    """Long rows (key, value) of a map column; null and empty maps give no rows."""
    keep = keep or []
    return df.select(*keep, F.explode(F.col(col)).alias("key", "value"))


def attribute_null_profile(df: DataFrame, col: str = "details", max_pct: float = 90.0) -> DataFrame:
    """Per raw key: rows lacking a value (null map, key absent or null value); keep <= max_pct."""
    total = F.lit(df.count())
    present = (attribute_entries(df, col).groupBy("key")
               .agg(F.count("value").alias("present")))
    res = present.withColumn("total", total).select(
        F.col("key").alias("attribute"),
        (F.col("total") - F.col("present")).cast("bigint").alias("null_count"),
        (F.lit(100.0) * (F.col("total") - F.col("present")) / F.col("total")).alias("null_percentage"))
    return res.where(F.col("null_percentage") <= F.lit(float(max_pct))).orderBy("null_percentage", "attribute")


def attribute_distinct_profile(df: DataFrame, col: str = "details") -> DataFrame:
    """Per raw key: distinct non-null values, plus one if any row lacks a value."""
    per_key = (attribute_entries(df, col).groupBy("key")
               .agg(F.count_distinct("value").alias("values"), F.count("value").alias("present")))
    out = per_key.withColumn("total", F.lit(df.count()))
    dc = F.col("values") + F.when(F.col("present") < F.col("total"), 1).otherwise(0)
    return (out.select(F.col("key").alias("attribute"), dc.cast("bigint").alias("distinct_count"),
                       (F.lit(100.0) * dc / F.col("total")).alias("distinct_percentage"))
            .orderBy(F.desc("distinct_percentage"), "attribute"))


def value_counts(df: DataFrame, col: str, total_name: str = "count",
                 pct_name: str = "total_percentage") -> DataFrame:
    """Rows per stored value (null is its own group) and its share of all rows."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(total_name))
    # The window runs over the grouped result, one row per distinct value.
    w = F.sum(total_name).over(_whole())
    return counts.select(col, F.col(total_name).cast("bigint").alias(total_name),
                         (F.lit(100.0) * F.col(total_name) / w).alias(pct_name))


def _whole():
    from pyspark.sql import Window
    return Window.partitionBy()


#: Binary digits of a number that one pass of ``exact_quantiles`` settles.
DIGITS = 13


def ordered_bits(values: np.ndarray) -> np.ndarray:
    """Doubles as unsigned 64-bit numbers of the same order; NaN comes last."""
    bits = np.where(np.isnan(values), np.nan, values + 0.0).view(np.uint64)  # adding 0 turns -0 into 0
    sign = np.uint64(1 << 63)
    return np.where(bits & sign, ~bits, bits | sign)


def from_ordered_bits(bits: int) -> float:
    whole = bits ^ (1 << 63) if bits >> 63 else ~bits & ((1 << 64) - 1)
    return struct.unpack("<d", struct.pack("<Q", whole))[0]


def exact_quantiles(df: DataFrame, columns: list[str], qs: list[float]) -> dict[str, dict[float, float | None]]:
    """For each column, the values at zero-based rank round(q * (n - 1)) (halves up) of its non-null values.

    Exact without a sort, by radix selection: each pass counts, for all columns and quantiles at once,
    the next DIGITS binary digits of the numbers that begin like the ones sought. Five passes settle all
    64 digits, whatever the numbers are. A pass brings at most 2 ** DIGITS counts per quantile to the driver.
    """
    ship_package(df.sparkSession)
    values = df.select(*[F.col(c).cast("double").alias(str(i)) for i, c in enumerate(columns)])
    sought = {(i, q): (0, None) for i in range(len(columns)) for q in qs}  # digits found, rank among what begins so
    shift = 64
    while shift:
        width = min(DIGITS, shift)
        shift -= width
        counts = _digit_counts(values, {(i, start) for (i, _), (start, _) in sought.items()}, shift, width)
        for (i, q), (start, rank) in sought.items():
            here = counts.get((i, start))
            if here is None:  # no values at all
                continue
            if rank is None:
                rank = math.floor(q * (int(here.sum()) - 1) + 0.5)
            upto = np.cumsum(here)
            digit = int(np.searchsorted(upto, rank, side="right"))
            sought[i, q] = (start << width | digit, rank - int(upto[digit] - here[digit]))
    return {c: {q: None if sought[i, q][1] is None else from_ordered_bits(sought[i, q][0]) for q in qs}
            for i, c in enumerate(columns)}


def _digit_counts(values: DataFrame, starts: set[tuple[int, int]], shift: int, width: int) -> dict[tuple[int, int], np.ndarray]:
    """How often each digit follows each start, of ``width`` bits that end ``shift`` bits before the numbers' end."""
    wanted = sorted(starts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(wanted), 1 << width), np.int64)
        for batch in batches:
            bits = {i: ordered_bits(batch.column(i).drop_null().to_numpy()) >> np.uint64(shift) for i, _ in wanted}
            for place, (i, start) in enumerate(wanted):
                # a shift by all 64 bits isn't defined, and nothing comes before the first digit
                own = bits[i] if shift + width == 64 else bits[i][bits[i] >> np.uint64(width) == start]
                sums[place] += np.bincount((own & np.uint64((1 << width) - 1)).astype(np.int64), minlength=1 << width)
        place, digit = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(digit), pa.array(sums[place, digit])],
                                         ["place", "digit", "n"])

    found: dict[tuple[int, int], np.ndarray] = {}
    counted = values.mapInArrow(count, "place long, digit long, n long").groupBy("place", "digit").agg(F.sum("n").alias("n"))
    for place, digit, n in counted.collect():
        found.setdefault(wanted[place], np.zeros(1 << width, np.int64))[digit] = n
    return found


def histogram(df: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Equal-width bins from min to max with counts; the last bin is closed.

    The two bounds are fetched first; the binning is then a single aggregation over
    at most ``bins`` groups, left-joined to the full list of bins.
    """
    spark = df.sparkSession
    vals = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    b = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    schema = "bin int, lower double, upper double, count bigint"
    if b["lo"] is None:
        return spark.createDataFrame([], schema)
    lo, hi = float(b["lo"]), float(b["hi"])
    w = (hi - lo) / bins
    if hi == lo:
        bin_expr = F.lit(1)
    else:
        bin_expr = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(w)).cast("int") + 1, F.lit(bins))
    counts = vals.select(bin_expr.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    grid = spark.createDataFrame([(i, lo + (i - 1) * w, lo + i * w) for i in range(1, bins + 1)],
                                 "bin int, lower double, upper double")
    return (grid.join(counts, "bin", "left")
            .select("bin", "lower", "upper",
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))
            .orderBy("bin"))


def kernel_density(df: DataFrame, col: str, points: int = 100) -> DataFrame:
    """Gaussian KDE with Scott's bandwidth on an evenly spaced grid from min-2h to max+2h.

    Values are first reduced to distinct (value, count) pairs; then one aggregation
    computes all grid points as separate sums, so no pairs of rows and grid points are
    materialised.
    """
    spark = df.sparkSession
    vals = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    st = vals.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"),
                  F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    n, s = st["n"], st["s"]
    schema = "point int, price double, density double"
    if n is None or n < 2 or s is None or s == 0 or math.isnan(s):
        return spark.createDataFrame([], schema)
    h = s * n ** (-0.2)
    a, b = st["lo"] - 2 * h, st["hi"] + 2 * h
    grid = [a + i * (b - a) / (points - 1) for i in range(points)]
    counts = vals.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    sums = counts.agg(*[
        F.sum(F.col("c") * F.exp(-F.pow(F.lit(x) - F.col("v"), 2) / F.lit(2 * h * h))).alias(f"d{i}")
        for i, x in enumerate(grid)])
    rows = F.array(*[F.struct(F.lit(i).alias("point"), F.lit(x).alias("price"),
                              (F.coalesce(F.col(f"d{i}"), F.lit(0.0)) * F.lit(norm)).alias("density"))
                     for i, x in enumerate(grid)])
    return sums.select(F.inline(rows)).orderBy("point")
