"""Record-level catalogue operators: latest version per product, validation, feed quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsort.functions.text import is_blank

LATE_AFTER_SECONDS = 3 * 24 * 3600


TIE_BREAK = ("category", "title", "sku", "manufacturer", "price", "features", "description")


def latest_per_key(df: DataFrame, key: str = "product_id",
                   order: tuple[str, ...] = ("received_at", "listed_at"),
                   tie_break: tuple[str, ...] = TIE_BREAK) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple; exact repeats are one row.

    Rows that tie on ``order`` but differ are resolved deterministically: a non-null
    category first, then the greatest values of ``tie_break`` and of the sorted attribute
    entries (nulls lowest), so the
    choice does not depend on row order. ``max_by`` aggregates partially on the map
    side, so a key with very many versions (a hot product) is reduced before the
    shuffle instead of landing whole on one task.
    """
    cols = [c for c in df.columns if c != key]
    ties = [c for c in tie_break if c in df.columns]
    rank = [F.col(c) for c in order]
    if "category" in ties:
        rank.append(F.col("category").isNotNull())
    rank += [F.col(c) for c in ties]
    if "details" in df.columns:
        rank.append(F.array_sort(F.map_entries(F.col("details"))))
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*rank))
    return df.groupBy(key).agg(best.alias("__row")).select(key, *[F.col(f"__row.{c}") for c in cols])


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(86_400_000_000)).cast("int"))


def is_late(received: str = "received_at", listed: str = "listed_at",
            seconds: int = LATE_AFTER_SECONDS) -> Column:
    return (F.unix_micros(F.col(received)) - F.unix_micros(F.col(listed))) > F.lit(seconds * 1_000_000)


def known_names(labels: DataFrame) -> DataFrame:
    """Distinct class names of the dictionary, as a join side bounded by the class count."""
    return labels.select(F.col("class_name").alias("__name")).distinct()


def with_reasons(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Adds ``reasons`` (sorted failed rules) and ``is_valid`` to each row.

    Rules: 'bad_price' (price present and <= 0), 'missing_title' (empty or only white
    space), 'unknown_category' (null or not exactly a dictionary name).
    """
    names = known_names(labels)
    joined = df.join(names, df["category"] == names["__name"], "left")
    reasons = F.array_compact(F.array(
        F.when(F.col("price").isNotNull() & (F.col("price") <= 0), F.lit("bad_price")),
        F.when(F.col("title").isNull() | is_blank("title"), F.lit("missing_title")),
        F.when(F.col("__name").isNull(), F.lit("unknown_category")),
    ))
    return (joined.withColumn("reasons", reasons).drop("__name")
            .withColumn("is_valid", F.size("reasons") == 0))


def comparable_row(df: DataFrame) -> list[Column]:
    """Columns whose joint equality is row equality (maps compared as entry sets)."""
    out = []
    for f in df.schema.fields:
        if f.dataType.typeName() == "map":
            out.append(F.array_sort(F.map_entries(F.col(f.name))).alias(f.name))
        else:
            out.append(F.col(f.name))
    return out


def row_fingerprint(df: DataFrame) -> Column:
    """128-bit MD5 plus 64-bit xxHash of a canonical JSON form of the whole row.

    Grouping identical rows on this fingerprint shuffles 24 bytes per row instead of the
    row's text; a collision (about 2^-100 for a trillion rows) is the only way two
    different rows could be taken as one. Time stamps count to the microsecond, which JSON
    text would cut off.
    """
    times = {f.name for f in df.schema.fields if f.dataType.typeName() == "timestamp"}
    cols = [F.unix_micros(f.name).alias(f.name) if f.name in times else c
            for f, c in zip(df.schema.fields, comparable_row(df))]
    j = F.to_json(F.struct(*cols))
    return F.struct(F.md5(j.cast("binary")).alias("m"), F.xxhash64(j).alias("x"))


def daily_quality(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Per UTC arrival day: rows, invalid rows, late rows and exact repeats.

    Repeats are counted by grouping identical rows first, on a row fingerprint (partial
    aggregation keeps a much-repeated row cheap), then summing per day.
    """
    checked = with_reasons(df, labels)
    flags = checked.select(
        utc_day("received_at").alias("day"), row_fingerprint(df).alias("__fp"),
        (~F.col("is_valid")).cast("int").alias("__invalid"),
        is_late().cast("int").alias("__late"))
    per_row = (flags.groupBy("day", "__fp").agg(F.count(F.lit(1)).alias("c"),
                                               F.first("__invalid").alias("inv"),
                                               F.first("__late").alias("late")))
    return (per_row.groupBy("day")
            .agg(F.sum("c").cast("bigint").alias("rows"),
                 F.sum(F.col("c") * F.col("inv")).cast("bigint").alias("invalid"),
                 F.sum(F.col("c") * F.col("late")).cast("bigint").alias("late"),
                 (F.sum("c") - F.count(F.lit(1))).cast("bigint").alias("repeats"))
            .orderBy("day"))


def labelled_population(feed: DataFrame, labels: DataFrame) -> DataFrame:
    """Current row per product whose category exactly names a class, with its class_id."""
    current = latest_per_key(feed)
    lab = labels.select("class_id", F.col("class_name").alias("category"))
    return current.join(lab, "category", "inner")
