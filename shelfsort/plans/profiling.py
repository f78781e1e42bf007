"""Profiling and catalogue jobs over the labelled feed (``product_feed``).

Each job is a function ``(spark, tables_dir, ...) -> DataFrame``. Jobs that must store
their result take an output folder; by default they write below the session's
checkpoint folder. Reference SQL (DuckDB dialect, tables as views of the same names)
sits beside each job that has an exact answer, for the test suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsort.functions.price import PriceScaler
from shelfsort.functions.text import clean_text, join_text
from shelfsort.operators import attributes as attr
from shelfsort.operators import catalog, profile
from shelfsort.session import work_path
from shelfsort.sources.tables import (FEED_COLUMNS, FEED_SCHEMA, SCORING_SCHEMA, read_records,
                                      read_table, table_path, write_table)


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "product_feed")


def labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "category_labels")


# --- ingest -----------------------------------------------------------------------------

def ingest_catalog(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                   fmt: str = "parquet", source: str | None = None) -> DataFrame:
    """Read labelled raw records with the declared schema; store them unchanged as Parquet."""
    src = source or table_path(tables_dir, "product_feed")
    out = out_dir or work_path(spark, "ingested_catalog")
    write_table(read_records(spark, src, FEED_SCHEMA, fmt), out)
    return spark.read.schema(FEED_SCHEMA).parquet(out)


def ingest_scoring_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           fmt: str = "parquet", source: str | None = None) -> DataFrame:
    """Read unlabelled raw records (no category column); store them unchanged as Parquet."""
    src = source or table_path(tables_dir, "scoring_feed")
    out = out_dir or work_path(spark, "ingested_scoring")
    write_table(read_records(spark, src, SCORING_SCHEMA, fmt), out)
    return spark.read.schema(SCORING_SCHEMA).parquet(out)


INGEST_CATALOG_SQL = "SELECT * FROM product_feed"
INGEST_SCORING_RECORDS_SQL = "SELECT * FROM scoring_feed"


# --- quick looks and schema ----------------------------------------------------------------

def preview_records(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """First n records by (product_id, received_at, listed_at): a top-k, not a full sort."""
    return feed(spark, tables_dir).orderBy("product_id", "received_at", "listed_at").limit(n)


PREVIEW_RECORDS_SQL = """
SELECT * FROM product_feed ORDER BY product_id, received_at, listed_at LIMIT 3
"""


def profile_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root columns with their DDL types, then every attribute key found in any row."""
    df = feed(spark, tables_dir)
    roots = spark.createDataFrame(
        [("root", f.name, f.dataType.simpleString()) for f in df.schema.fields],
        "level string, column_name string, data_type string")
    keys = (df.select(F.explode(F.map_keys("details")).alias("column_name")).distinct()
            .select(F.lit("attribute").alias("level"), "column_name", F.lit("string").alias("data_type")))
    return roots.unionByName(keys)


PROFILE_SCHEMA_SQL = """
SELECT 'root' AS level, column_name, data_type FROM (VALUES
  ('product_id','bigint'),('category','string'),('title','string'),('features','array<string>'),
  ('description','array<string>'),('details','map<string,string>'),('price','double'),
  ('sku','string'),('manufacturer','string'),('listed_at','timestamp'),('received_at','timestamp'))
  AS t(column_name, data_type)
UNION ALL
SELECT DISTINCT 'attribute', k, 'string' FROM (SELECT unnest(map_keys(details)) AS k FROM product_feed)
"""


# --- attribute names -------------------------------------------------------------------------

def normalize_attribute_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attr.key_names(feed(spark, tables_dir))


_NORM = "lower(regexp_replace({k}, '[^a-zA-Z0-9]', '_', 'g'))"

NORMALIZE_ATTRIBUTE_NAMES_SQL = f"""
SELECT k AS raw_key, {_NORM.format(k='k')} AS normalized_key, count(*)::BIGINT AS rows
FROM (SELECT unnest(map_keys(details)) AS k FROM product_feed) GROUP BY k
"""


def attribute_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attr.key_collisions(feed(spark, tables_dir))


ATTRIBUTE_KEY_COLLISIONS_SQL = f"""
WITH keys AS (SELECT DISTINCT unnest(map_keys(details)) AS k FROM product_feed),
groups AS (
  SELECT {_NORM.format(k='k')} AS nk, list_sort(list(k)) AS raw_keys FROM keys
  GROUP BY 1 HAVING count(*) >= 2),
rows_ AS (SELECT row_number() OVER () AS rid, details FROM product_feed),
entries AS (
  SELECT rid, e.key AS k, e.value AS v FROM (SELECT rid, unnest(map_entries(details)) AS e FROM rows_)),
per_row AS (
  SELECT rid, {_NORM.format(k='k')} AS nk FROM entries WHERE v IS NOT NULL
  GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT g.nk AS normalized_key, g.raw_keys,
       (SELECT count(*) FROM per_row p WHERE p.nk = g.nk)::BIGINT AS rows_with_conflict
FROM groups g
"""


def flatten_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attr.flatten_details(feed(spark, tables_dir))


FLATTEN_DETAILS_SQL = f"""
WITH rows_ AS (SELECT row_number() OVER () AS rid, product_id, received_at, details FROM product_feed),
entries AS (
  SELECT rid, product_id, received_at, e.key AS k, e.value AS v
  FROM (SELECT rid, product_id, received_at, unnest(map_entries(details)) AS e FROM rows_))
SELECT product_id, received_at, {_NORM.format(k='k')} AS attribute,
       arg_min(v, encode(k)) FILTER (WHERE v IS NOT NULL) AS value
FROM entries GROUP BY rid, product_id, received_at, 3
"""


def presence_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = feed(spark, tables_dir)
    vocab = attr.attribute_vocabulary(df)
    return attr.with_presence(df.select("product_id", "received_at", "details"), vocab, "present").drop("details")


# --- dirty keys and duplicates -----------------------------------------------------------------

def sku_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (feed(spark, tables_dir).groupBy("sku")
            .agg(F.count_distinct("product_id").alias("products"), F.count(F.lit(1)).alias("rows"))
            .where(F.col("products") >= 2)
            .select("sku", F.col("products").cast("bigint"), F.col("rows").cast("bigint"))
            .orderBy(F.desc("products"), "sku"))


SKU_DUPLICATE_REPORT_SQL = """
SELECT sku, count(DISTINCT product_id)::BIGINT AS products, count(*)::BIGINT AS rows
FROM product_feed GROUP BY sku HAVING count(DISTINCT product_id) >= 2 ORDER BY products DESC, sku
"""


def current_products(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Latest version per product (greatest received_at, then listed_at), stored keyed by id."""
    latest = catalog.latest_per_key(feed(spark, tables_dir)).select(*FEED_COLUMNS)
    out = out_dir or work_path(spark, "current_products")
    write_table(latest, out)
    return spark.read.schema(FEED_SCHEMA).parquet(out)


CURRENT_PRODUCTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY received_at DESC, listed_at DESC, (category IS NOT NULL) DESC, category DESC NULLS LAST, title DESC NULLS LAST, sku DESC NULLS LAST, manufacturer DESC NULLS LAST, price DESC NULLS LAST, features DESC NULLS LAST, description DESC NULLS LAST, list_sort(map_entries(details)) DESC NULLS LAST) AS rn
  FROM product_feed) WHERE rn = 1
"""


def manufacturer_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = feed(spark, tables_dir)
    total = df.count()
    return (df.groupBy("manufacturer")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                 F.count_distinct("product_id").cast("bigint").alias("products"),
                 F.count_distinct("category").cast("bigint").alias("classes"))
            .withColumn("row_percentage", F.lit(100.0) * F.col("rows") / F.lit(float(total)))
            .orderBy(F.desc("rows"), "manufacturer"))


MANUFACTURER_PROFILE_SQL = """
SELECT manufacturer, count(*)::BIGINT AS rows, count(DISTINCT product_id)::BIGINT AS products,
       count(DISTINCT category)::BIGINT AS classes,
       100.0 * count(*) / (SELECT count(*) FROM product_feed) AS row_percentage
FROM product_feed GROUP BY manufacturer ORDER BY rows DESC, manufacturer
"""


# --- column profiles ---------------------------------------------------------------------------

def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.null_profile(feed(spark, tables_dir))


NULL_PROFILE_SQL = "SELECT column_name, null_count, 100.0 * null_count / n AS null_percentage FROM (" + \
    " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_count, "
        f"count(*) AS n FROM product_feed" for c in FEED_COLUMNS) + \
    ") ORDER BY null_percentage, column_name"


def distinct_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.distinct_profile(feed(spark, tables_dir))


def _distinct_sql(c: str) -> str:
    v = f"list_sort(map_entries({c}))" if c == "details" else c
    return (f"SELECT '{c}' AS column_name, (count(DISTINCT {v}) + "
            f"CASE WHEN count(*) FILTER (WHERE {c} IS NULL) > 0 THEN 1 ELSE 0 END)::BIGINT "
            f"AS distinct_count, count(*) AS n FROM product_feed")


DISTINCT_PROFILE_SQL = ("SELECT column_name, distinct_count, 100.0 * distinct_count / n AS distinct_percentage "
                        "FROM (" + " UNION ALL ".join(_distinct_sql(c) for c in FEED_COLUMNS) +
                        ") ORDER BY distinct_percentage DESC, column_name")


def attribute_null_profile(spark: SparkSession, tables_dir: str, max_pct: float = 90.0) -> DataFrame:
    return profile.attribute_null_profile(feed(spark, tables_dir), max_pct=max_pct)


ATTRIBUTE_NULL_PROFILE_SQL = """
WITH e AS (SELECT unnest(map_entries(details)) AS e FROM product_feed),
n AS (SELECT count(*) AS n FROM product_feed)
SELECT e.key AS attribute, (n - count(e.value))::BIGINT AS null_count,
       100.0 * (n - count(e.value)) / n AS null_percentage
FROM e, n GROUP BY e.key, n HAVING 100.0 * (n - count(e.value)) / n <= 90
ORDER BY null_percentage, attribute
"""


def attribute_distinct_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.attribute_distinct_profile(feed(spark, tables_dir))


ATTRIBUTE_DISTINCT_PROFILE_SQL = """
WITH e AS (SELECT unnest(map_entries(details)) AS e FROM product_feed),
n AS (SELECT count(*) AS n FROM product_feed),
k AS (SELECT e.key AS attribute, count(DISTINCT e.value) AS vals, count(e.value) AS present FROM e GROUP BY 1)
SELECT attribute, (vals + CASE WHEN present < n THEN 1 ELSE 0 END)::BIGINT AS distinct_count,
       100.0 * (vals + CASE WHEN present < n THEN 1 ELSE 0 END) / n AS distinct_percentage
FROM k, n ORDER BY distinct_percentage DESC, attribute
"""


def approx_distinct_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["product_id", "category", "title", "price", "sku", "manufacturer", "listed_at", "received_at"]
    return profile.approx_distinct_profile(feed(spark, tables_dir), cols)


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (profile.value_counts(feed(spark, tables_dir), "category")
            .orderBy(F.desc("count"), F.asc_nulls_last("category")))


CLASS_DISTRIBUTION_SQL = """
SELECT category, count(*)::BIGINT AS count,
       100.0 * count(*) / (SELECT count(*) FROM product_feed) AS total_percentage
FROM product_feed GROUP BY category ORDER BY count DESC, category NULLS LAST
"""


def dataset_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed(spark, tables_dir).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct("product_id").cast("bigint").alias("products"),
        F.count_distinct("category").cast("bigint").alias("classes"))


DATASET_COUNTS_SQL = """
SELECT count(*)::BIGINT AS rows, count(DISTINCT product_id)::BIGINT AS products,
       count(DISTINCT category)::BIGINT AS classes FROM product_feed
"""


# --- price -------------------------------------------------------------------------------------

def price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = feed(spark, tables_dir)
    st = df.agg(F.count("price").alias("count"), F.count_if(F.col("price").isNull()).alias("null_count"),
                F.avg("price").alias("mean"), F.stddev_samp("price").alias("std"),
                F.min("price").alias("min"), F.max("price").alias("max")).first()
    q = profile.exact_quantiles(df, ["price"], [0.25, 0.5, 0.75])["price"]
    std = st["std"] if st["count"] and st["count"] >= 2 else None
    rows = [("count", float(st["count"])), ("null_count", float(st["null_count"])),
            ("mean", st["mean"]), ("std", std), ("min", st["min"]),
            ("25%", q[0.25]), ("50%", q[0.5]), ("75%", q[0.75]), ("max", st["max"])]
    return spark.createDataFrame(rows, "statistic string, value double")


PRICE_SUMMARY_SQL = """
WITH v AS (SELECT price, row_number() OVER (ORDER BY price) - 1 AS i FROM product_feed WHERE price IS NOT NULL),
n AS (SELECT count(*) AS n FROM v),
q AS (SELECT (SELECT price FROM v WHERE i = floor(0.25 * (n - 1) + 0.5)) AS q1,
             (SELECT price FROM v WHERE i = floor(0.5 * (n - 1) + 0.5)) AS q2,
             (SELECT price FROM v WHERE i = floor(0.75 * (n - 1) + 0.5)) AS q3 FROM n)
SELECT * FROM (VALUES
  ('count', (SELECT count(price)::DOUBLE FROM product_feed)),
  ('null_count', (SELECT count(*) FILTER (WHERE price IS NULL)::DOUBLE FROM product_feed)),
  ('mean', (SELECT avg(price) FROM product_feed)),
  ('std', (SELECT stddev_samp(price) FROM product_feed)),
  ('min', (SELECT min(price) FROM product_feed)),
  ('25%', (SELECT q1 FROM q)), ('50%', (SELECT q2 FROM q)), ('75%', (SELECT q3 FROM q)),
  ('max', (SELECT max(price) FROM product_feed))) AS t(statistic, value)
"""


def approx_price_quartiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """One-pass sketch quartiles: each an actual price within 0.01 * n ranks (1/accuracy).

    Always three rows; their values are null when no record has a price.
    """
    qs = [0.25, 0.5, 0.75]
    est = feed(spark, tables_dir).agg(F.percentile_approx("price", qs, accuracy).alias("p"))
    rows = [F.struct(F.lit(q).alias("quantile"), F.col("p")[i].cast("double").alias("value")) for i, q in enumerate(qs)]
    return est.select(F.inline(F.array(*rows))).orderBy("quantile")


def price_histogram(spark: SparkSession, tables_dir: str, bins: int = 20) -> DataFrame:
    return profile.histogram(feed(spark, tables_dir), "price", bins)


PRICE_HISTOGRAM_SQL = """
WITH v AS (SELECT price FROM product_feed WHERE price IS NOT NULL),
b AS (SELECT min(price) AS lo, max(price) AS hi, (max(price) - min(price)) / 20 AS w FROM v),
c AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(floor((price - lo) / w)::INT + 1, 20) END AS bin,
             count(*) AS cnt FROM v, b GROUP BY 1)
SELECT g.bin::INT AS bin, lo + (g.bin - 1) * w AS lower, lo + g.bin * w AS upper,
       coalesce(c.cnt, 0)::BIGINT AS count
FROM range(1, 21) g(bin) CROSS JOIN b LEFT JOIN c ON c.bin = g.bin
WHERE lo IS NOT NULL ORDER BY bin
"""


def price_density(spark: SparkSession, tables_dir: str, points: int = 100) -> DataFrame:
    return profile.kernel_density(feed(spark, tables_dir), "price", points)


PRICE_DENSITY_SQL = """
WITH v AS (SELECT price FROM product_feed WHERE price IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(price) * pow(count(*), -0.2) AS h, min(price) AS lo, max(price) AS hi
      FROM v),
g AS (SELECT i::INT AS point, (lo - 2 * h) + i * ((hi + 2 * h) - (lo - 2 * h)) / 99 AS x, n, h
      FROM range(0, 100) r(i), s WHERE n >= 2 AND h > 0)
SELECT point, x AS price,
       sum(exp(-pow(x - price, 2) / (2 * h * h))) / (n * h * sqrt(2 * pi())) AS density
FROM g, v GROUP BY point, x, n, h ORDER BY point
"""


def _scaled(df: DataFrame, scaler: PriceScaler) -> DataFrame:
    return df.select("product_id", "received_at", scaler.column("price").alias("price_log_norm"))


def price_log_scaled(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = feed(spark, tables_dir)
    return _scaled(df, PriceScaler.fit(df))


_BOUNDS = "(SELECT min(ln(price)) AS lo, max(ln(price)) AS hi FROM product_feed WHERE price > 0)"
_SCALED = ("CASE WHEN price > 0 AND hi > lo THEN ((ln(price) - lo) / (hi - lo))::FLOAT END")

PRICE_LOG_SCALED_SQL = f"""
SELECT product_id, received_at, {_SCALED} AS price_log_norm FROM product_feed, {_BOUNDS} b
"""


def price_scaler_apply_to_scoring(spark: SparkSession, tables_dir: str, model_dir: str | None = None
                                  ) -> DataFrame:
    """Fit the scaler on labelled records, save it, read it back and apply it to scoring rows."""
    import json

    from shelfsort.session import read_text, write_text
    scaler = PriceScaler.fit(feed(spark, tables_dir))
    path = (model_dir or work_path(spark, "price_scaler")) + "/price_scaler.json"
    write_text(spark, path, json.dumps(scaler.to_dict()))
    loaded = PriceScaler.from_dict(json.loads(read_text(spark, path)))
    return _scaled(read_table(spark, tables_dir, "scoring_feed"), loaded)


PRICE_SCALER_APPLY_TO_SCORING_SQL = f"""
SELECT product_id, received_at, {_SCALED} AS price_log_norm FROM scoring_feed, {_BOUNDS} b
"""


def category_price_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = feed(spark, tables_dir)
    scaler = PriceScaler.fit(df)
    total = df.count()
    return (df.groupBy("category")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                 F.count_if(F.col("price").isNull()).alias("__nulls"),
                 F.avg(scaler.column("price").cast("double")).alias("mean_scaled_price"))
            .select("category", "rows",
                    (F.lit(100.0) * F.col("rows") / F.lit(float(total))).alias("row_percentage"),
                    (F.lit(100.0) * F.col("__nulls") / F.col("rows")).alias("null_price_percentage"),
                    "mean_scaled_price")
            .orderBy(F.desc("rows"), F.asc_nulls_last("category")))


CATEGORY_PRICE_OVERVIEW_SQL = f"""
SELECT category, count(*)::BIGINT AS rows,
       100.0 * count(*) / (SELECT count(*) FROM product_feed) AS row_percentage,
       100.0 * count(*) FILTER (WHERE price IS NULL) / count(*) AS null_price_percentage,
       avg(({_SCALED})::DOUBLE) AS mean_scaled_price
FROM product_feed, {_BOUNDS} b GROUP BY category ORDER BY rows DESC, category NULLS LAST
"""


# --- text ----------------------------------------------------------------------------------------

def joined_clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed(spark, tables_dir).select(
        "product_id", "received_at", "title",
        clean_text(join_text("features")).alias("features_text"),
        clean_text(join_text("description")).alias("description_text"))


# --- labels and validation --------------------------------------------------------------------

def category_dictionary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Class ids in code-point order of the stored names; saved and read back as one JSON object."""
    from shelfsort.sources.labels import build_dictionary, load_labels, save_labels
    dictionary = build_dictionary(feed(spark, tables_dir), "category")
    path = (out_dir or work_path(spark, "category_dictionary")) + "/category_mapping.json"
    save_labels(spark, dictionary, path)
    return load_labels(spark, path)


CATEGORY_DICTIONARY_SQL = """
SELECT (row_number() OVER (ORDER BY encode(category)) - 1)::INT AS class_id, category AS class_name
FROM (SELECT DISTINCT category FROM product_feed WHERE category IS NOT NULL)
"""


def validate_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Route each record to the clean table or the quarantine (with reasons)."""
    checked = catalog.with_reasons(feed(spark, tables_dir), labels(spark, tables_dir))
    out = out_dir or work_path(spark, "validated_feed")
    write_table(checked.where("is_valid").select(*FEED_COLUMNS), out + "/clean")
    write_table(checked.where(~F.col("is_valid")).select(*FEED_COLUMNS, "reasons"), out + "/quarantine")
    clean = spark.read.parquet(out + "/clean").select(
        "product_id", "received_at", "category", F.lit(True).alias("is_valid"),
        F.array().cast("array<string>").alias("reasons"))
    bad = spark.read.parquet(out + "/quarantine").select(
        "product_id", "received_at", "category", F.lit(False).alias("is_valid"), "reasons")
    return clean.unionByName(bad)


_WS = "[\\s\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
_REASONS = f"""list_filter([
    CASE WHEN price IS NOT NULL AND price <= 0 THEN 'bad_price' END,
    CASE WHEN title IS NULL OR regexp_full_match(title, '[\\s\\x85\\xa0\\x{{1680}}\\x{{2000}}-\\x{{200a}}\\x{{2028}}\\x{{2029}}\\x{{202f}}\\x{{205f}}\\x{{3000}}]*') THEN 'missing_title' END,
    CASE WHEN category IS NULL OR category NOT IN (SELECT class_name FROM category_labels)
         THEN 'unknown_category' END], lambda x: x IS NOT NULL)"""

VALIDATE_FEED_SQL = f"""
SELECT product_id, received_at, category, len(r) = 0 AS is_valid, r AS reasons
FROM (SELECT *, {_REASONS} AS r FROM product_feed)
"""


def daily_feed_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.daily_quality(feed(spark, tables_dir), labels(spark, tables_dir))


DAILY_FEED_QUALITY_SQL = f"""
WITH t AS (SELECT *, {_REASONS} AS r FROM product_feed),
d AS (SELECT (received_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS rows,
             count(*) FILTER (WHERE len(r) > 0) AS invalid,
             count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(listed_at) > 259200000000) AS late
      FROM t GROUP BY 1),
u AS (SELECT day, count(*) AS distinct_rows FROM (
        SELECT DISTINCT (received_at AT TIME ZONE 'UTC')::DATE AS day, product_id, category, title, features,
               description, list_sort(map_entries(details)) AS details, price, sku, manufacturer,
               listed_at, received_at FROM product_feed) GROUP BY day)
SELECT d.day, d.rows::BIGINT AS rows, d.invalid::BIGINT AS invalid, d.late::BIGINT AS late,
       (d.rows - u.distinct_rows)::BIGINT AS repeats
FROM d JOIN u USING (day) ORDER BY day
"""


# --- additional profiles ----------------------------------------------------------------------

def attribute_value_profile(spark: SparkSession, tables_dir: str, top: int = 5) -> DataFrame:
    """Most frequent values of each merged attribute name: records per value, top ``top``.

    Shows units and formats worth parsing (weights, dimensions) before featurizing. The
    value counts are one aggregation; the ranking window runs over those counts.
    """
    from pyspark.sql import Window
    counts = (attr.flatten_details(feed(spark, tables_dir)).where(F.col("value").isNotNull())
              .groupBy("attribute", "value").agg(F.count(F.lit(1)).cast("bigint").alias("records")))
    w = Window.partitionBy("attribute").orderBy(F.desc("records"), "value")
    return (counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
            .orderBy("attribute", "rank"))


ATTRIBUTE_VALUE_PROFILE_SQL = f"""
WITH rows_ AS (SELECT row_number() OVER () AS rid, details FROM product_feed),
entries AS (SELECT rid, e.key AS k, e.value AS v FROM (SELECT rid, unnest(map_entries(details)) AS e FROM rows_)),
merged AS (SELECT rid, {_NORM.format(k='k')} AS attribute, arg_min(v, encode(k)) FILTER (WHERE v IS NOT NULL) AS value
           FROM entries GROUP BY rid, 2),
counts AS (SELECT attribute, value, count(*)::BIGINT AS records FROM merged WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT * FROM (SELECT *, (row_number() OVER (PARTITION BY attribute ORDER BY records DESC, encode(value)))::INT AS rank
               FROM counts) WHERE rank <= 5
"""


def text_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored category: title length, bullet and description sizes and empty shares.

    Sizes encoder truncation and finds junk text; lengths are in characters of the raw
    values, lists count their items (null lists count as no items).
    """
    df = feed(spark, tables_dir)
    total = F.count(F.lit(1))
    return (df.groupBy("category")
            .agg(total.cast("bigint").alias("records"),
                 F.avg(F.length("title")).alias("mean_title_chars"),
                 F.max(F.length("title")).cast("bigint").alias("max_title_chars"),
                 F.avg(F.coalesce(F.size("features"), F.lit(0))).alias("mean_bullets"),
                 F.avg(F.coalesce(F.length(join_text("description")), F.lit(0))).alias("mean_description_chars"),
                 (F.lit(100.0) * F.count_if(F.coalesce(F.size("description"), F.lit(0)) == 0) / total)
                 .alias("empty_description_percentage"))
            .orderBy(F.desc("records"), F.asc_nulls_last("category")))


TEXT_LENGTH_PROFILE_SQL = """
SELECT category, count(*)::BIGINT AS records, avg(length(title)) AS mean_title_chars,
       max(length(title))::BIGINT AS max_title_chars, avg(coalesce(len(features), 0)) AS mean_bullets,
       avg(coalesce(length(array_to_string(description, ' ')), 0)) AS mean_description_chars,
       100.0 * count(*) FILTER (WHERE coalesce(len(description), 0) = 0) / count(*) AS empty_description_percentage
FROM product_feed GROUP BY category ORDER BY records DESC, category NULLS LAST
"""


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per manufacturer as stored: rows, rows arriving more than three days after listing,
    their share and the longest delay in hours; sellers that feed the stream late first."""
    df = feed(spark, tables_dir)
    delay_h = (F.unix_micros("received_at") - F.unix_micros("listed_at")) / F.lit(3_600_000_000.0)
    return (df.groupBy("manufacturer")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                 F.count_if(catalog.is_late()).cast("bigint").alias("late_rows"),
                 F.max(delay_h).alias("max_delay_hours"))
            .withColumn("late_percentage", F.lit(100.0) * F.col("late_rows") / F.col("rows"))
            .select("manufacturer", "rows", "late_rows", "late_percentage", "max_delay_hours")
            .orderBy(F.desc("late_rows"), F.desc("rows"), F.asc_nulls_last("manufacturer")))


LATE_ARRIVAL_PROFILE_SQL = """
SELECT manufacturer, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(listed_at) > 259200000000)::BIGINT AS late_rows,
       100.0 * count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(listed_at) > 259200000000) / count(*)
         AS late_percentage,
       max((epoch_us(received_at) - epoch_us(listed_at)) / 3600000000.0) AS max_delay_hours
FROM product_feed GROUP BY manufacturer
"""
