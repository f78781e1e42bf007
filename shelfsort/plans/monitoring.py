"""Watch what the feed brings: kinds of attribute values, and how many different ones arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfsort.functions.text import WHITE_SPACE_CLASS
from shelfsort.operators import catalog
from shelfsort.session import work_path
from shelfsort.sources.tables import read_table, write_table

#: Kinds of values; of equally frequent ones the first names the attribute's type.
KINDS = ("number", "measure", "date", "boolean", "object", "text")
_NUMBER = r"[+-]?[0-9]+(\.[0-9]+)?"

#: Log2 of a distinct-count sketch's registers; 14 keeps the standard error below 1 %.
SKETCH_SIZE = 14
GROWTH_COLUMNS = ("product_id", "category", "title", "price", "sku", "manufacturer")


def value_kind(value: Column) -> Column:
    """Which of KINDS a text is by its form, null if it is null or blank. Outer white space and case don't matter."""
    text = F.regexp_replace(value, f"^[{WHITE_SPACE_CLASS}]+|[{WHITE_SPACE_CLASS}]+$", "")
    named = F.when(text.rlike("^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}$"), F.try_to_timestamp(text, F.lit("MMMM d, yyyy")))
    plain = F.when(text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), text.try_cast("date"))
    # In brackets, anything after the object makes the whole invalid or longer.
    listed = F.when(text.startswith("{"), F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))))
    return (
        F.when(text == "", None)
        .when(text.rlike(f"^{_NUMBER}$"), "number")
        .when(text.rlike(f"^{_NUMBER}[{WHITE_SPACE_CLASS}]+[A-Za-z]+$"), "measure")
        .when(named.isNotNull() | plain.isNotNull(), "date")
        .when(F.lower(text).isin("yes", "no", "true", "false"), "boolean")
        .when(F.size(listed.cast("array<variant>")) == 1, "object")
        .when(text.isNotNull(), "text")
    )


def attribute_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per attribute: how many of its values are of each kind, and the most frequent kind."""
    held = read_table(spark, tables_dir, "product_feed").select(F.explode("details").alias("attribute", "value"))
    kinds = held.select("attribute", value_kind(F.col("value")).alias("kind"))
    counts = kinds.groupBy("attribute").agg(*[F.count_if(F.col("kind") == kind).alias(f"{kind}s") for kind in KINDS])
    columns = [F.col(f"{kind}s") for kind in KINDS]
    most = F.greatest(*columns)
    main = F.when(most > 0, F.array(*map(F.lit, KINDS))[(F.array_position(F.array(*columns), most) - 1).cast("int")])
    return counts.withColumn("main_type", main)


def add_days(rows: DataFrame, store: str) -> None:
    """Summarise each day that ``rows`` of the feed arrived on; a day delivered again replaces its own summary.

    A summary has one sketch of distinct values for each column and attribute, so the next day
    needs no earlier rows. Every day must be delivered whole.
    """
    price = (F.col("price") + F.lit(0.0)).cast("string")  # one zero, not two
    texts = [(price if c == "price" else F.col(c).cast("string")) for c in GROWTH_COLUMNS]
    root = F.array(*[F.struct(F.lit("root").alias("level"), F.lit(c).alias("column_name"), t.alias("value")) for c, t in zip(GROWTH_COLUMNS, texts)])
    own = F.transform(
        F.map_entries(F.coalesce("details", F.create_map().cast("map<string,string>"))),
        lambda e: F.struct(F.lit("attribute").alias("level"), e["key"].alias("column_name"), e["value"].alias("value")),
    )
    values = rows.select(F.to_date("received_at").alias("day"), F.inline(F.concat(root, own)))
    summaries = values.groupBy("day", "level", "column_name").agg(
        # sketches leave out empty texts, hence the mark
        F.hll_sketch_agg(F.concat(F.lit("="), "value"), SKETCH_SIZE).alias("sketch"), F.count("value").alias("n")
    )
    # A root column counts from the first day on, an attribute from its first value.
    kept = summaries.where("n > 0 OR level = 'root'").drop("n")
    kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(store)


def growth(spark: SparkSession, store: str) -> DataFrame:
    """``distinct_count`` of all values up to the end of each day, per ``level`` and ``column_name``."""
    stored = spark.read.schema("level string, column_name string, sketch binary, day date").parquet(store)
    days = stored.select("day").distinct()
    first = stored.groupBy("level", "column_name").agg(F.min("day").alias("first"))
    cells = first.join(days, F.col("day") >= F.col("first")).select("day", "level", "column_name")
    so_far = Window.partitionBy("level", "column_name").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return cells.join(stored, ["day", "level", "column_name"], "left").select(
        "day", "level", "column_name", F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).alias("distinct_count")
    )


def distinct_growth(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """How many different values each column and attribute had by the end of each day of the feed."""
    store = store or work_path(spark, "daily-distinct-values")
    add_days(read_table(spark, tables_dir, "product_feed"), store)
    return growth(spark, store)


HISTORY_COLUMNS = ("category", "title", "features", "description", "details", "price", "sku", "manufacturer")


def product_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of each product, when it was valid, and what had changed; stored as Parquet.

    Versions are told apart by when they were received, so one that arrives late gets its place between the
    others. The rows valid at a moment are the catalogue as it stood then, those without ``valid_to`` are today's.
    """
    feed = read_table(spark, tables_dir, "product_feed")
    keyed = feed.withColumn("version", F.struct("product_id", F.col("received_at").alias("valid_from"))).drop("product_id", "received_at")
    versions = catalog.latest_per_key(keyed, "version", order=("listed_at",)).select("version.*", *HISTORY_COLUMNS, "listed_at")
    in_order = Window.partitionBy("product_id").orderBy("valid_from")
    values = F.struct(*[(F.array_sort(F.map_entries(c)) if c == "details" else F.col(c)).alias(c) for c in HISTORY_COLUMNS])
    dated = versions.withColumns({
        "valid_to": F.lead("valid_from").over(in_order), "now": values, "before": F.lag(values).over(in_order),
    })
    changed = F.array_compact(F.array(*[
        F.when(F.col("before").isNotNull() & ~F.col(f"now.{c}").eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in sorted(HISTORY_COLUMNS)
    ]))
    out = out_dir or work_path(spark, "product-history")
    write_table(dated.select("product_id", "valid_from", "valid_to", changed.alias("changed"), *HISTORY_COLUMNS, "listed_at"), out)
    return spark.read.parquet(out)


PRODUCT_HISTORY_SQL = """
WITH v AS (
  SELECT * FROM product_feed QUALIFY row_number() OVER (PARTITION BY product_id, received_at ORDER BY listed_at DESC NULLS LAST,
    (category IS NOT NULL) DESC, category DESC NULLS LAST, title DESC NULLS LAST, sku DESC NULLS LAST, manufacturer DESC NULLS LAST,
    price DESC NULLS LAST, features DESC NULLS LAST, description DESC NULLS LAST, list_sort(map_entries(details)) DESC NULLS LAST) = 1),
d AS (
  SELECT *, lead(received_at) OVER w AS valid_to, row_number() OVER w AS version, [
    CASE WHEN category IS DISTINCT FROM lag(category) OVER w THEN 'category' END,
    CASE WHEN description IS DISTINCT FROM lag(description) OVER w THEN 'description' END,
    CASE WHEN list_sort(map_entries(details)) IS DISTINCT FROM lag(list_sort(map_entries(details))) OVER w THEN 'details' END,
    CASE WHEN features IS DISTINCT FROM lag(features) OVER w THEN 'features' END,
    CASE WHEN manufacturer IS DISTINCT FROM lag(manufacturer) OVER w THEN 'manufacturer' END,
    CASE WHEN price IS DISTINCT FROM lag(price) OVER w THEN 'price' END,
    CASE WHEN sku IS DISTINCT FROM lag(sku) OVER w THEN 'sku' END,
    CASE WHEN title IS DISTINCT FROM lag(title) OVER w THEN 'title' END] AS differing
  FROM v WINDOW w AS (PARTITION BY product_id ORDER BY received_at NULLS FIRST))
SELECT product_id, received_at AS valid_from, valid_to,
       CASE WHEN version = 1 THEN [] ELSE list_filter(differing, lambda x: x IS NOT NULL) END AS changed,
       category, title, features, description, details, price, sku, manufacturer, listed_at FROM d
"""

#: Days before a day that tell how many rows are usual.
USUAL_DAYS = 28


def feed_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's rows beside the median of the 28 days before, for the whole feed and per manufacturer.

    A gap has less than half the usual rows and is larger than chance explains. Only sources with
    a usual volume above 0 are listed. Rows without a manufacturer count for the whole feed only.
    """
    feed = read_table(spark, tables_dir, "product_feed").where("received_at IS NOT NULL")
    name = F.lower(F.regexp_replace("manufacturer", f"^[{WHITE_SPACE_CLASS}]+|[{WHITE_SPACE_CLASS}]+$", ""))
    counts = feed.groupBy(name.alias("manufacturer"), catalog.utc_day("received_at").alias("day")).agg(F.count("*").alias("rows"))
    whole = counts.groupBy("day").agg(F.sum("rows").alias("rows")).select(F.lit("feed").alias("scope"), F.lit("").alias("manufacturer"), "day", "rows")
    single = counts.where("manufacturer IS NOT NULL").select(F.lit("manufacturer").alias("scope"), "manufacturer", "day", "rows")
    ends = whole.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    # A median above 0 takes rows on half of the days, so most of the small manufacturers need no calendar.
    known = F.map_from_entries(F.collect_list(F.struct("day", "rows"))).alias("known")
    sources = whole.unionByName(single).groupBy("scope", "manufacturer").agg(known).where(F.size("known") >= USUAL_DAYS // 2)
    calendar = F.sequence(F.lit(ends["first"]).cast("date"), F.lit(ends["last"]).cast("date"))
    daily = sources.select("scope", "manufacturer", "known", F.explode(calendar).alias("day")).select(
        "scope", "manufacturer", "day", F.coalesce(F.col("known")[F.col("day")], F.lit(0)).alias("rows"))
    before = Window.partitionBy("scope", "manufacturer").orderBy("day").rowsBetween(-USUAL_DAYS, -1)
    sorted_rows = F.array_sort(F.collect_list("rows").over(before))
    middle = (F.get("past", F.lit(USUAL_DAYS // 2 - 1)) + F.get("past", F.lit(USUAL_DAYS // 2))) / 2
    judged = daily.withColumn("past", sorted_rows).where(F.size("past") == USUAL_DAYS).withColumn("usual", middle).where("usual > 0")
    return judged.select("scope", "manufacturer", "day", "rows", "usual",
                         ((F.col("rows") < F.col("usual") / 2) & (F.col("usual") - F.col("rows") > 3 * F.sqrt("usual"))).alias("gap"))


FEED_GAP_REPORT_SQL = r"""
WITH r AS (SELECT received_at::DATE AS day, lower(regexp_replace(manufacturer, '^[\s\p{Z}\x0B\x1C-\x1F\x{85}]+|[\s\p{Z}\x0B\x1C-\x1F\x{85}]+$', '', 'g')) AS name
           FROM product_feed WHERE received_at IS NOT NULL),
c AS (SELECT 'feed' AS scope, '' AS manufacturer, day, count(*) AS n FROM r GROUP BY ALL
      UNION ALL SELECT 'manufacturer', name, day, count(*) FROM r WHERE name IS NOT NULL GROUP BY ALL),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM r),
g AS (SELECT s.*, days.day, coalesce(n, 0) AS n FROM (SELECT DISTINCT scope, manufacturer FROM c) s CROSS JOIN days
      LEFT JOIN c ON c.scope = s.scope AND c.manufacturer = s.manufacturer AND c.day = days.day),
u AS (SELECT *, row_number() OVER (PARTITION BY scope, manufacturer ORDER BY day) AS i, median(n) OVER (
        PARTITION BY scope, manufacturer ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS usual FROM g)
SELECT scope, manufacturer, day, n::BIGINT AS rows, usual, n < usual / 2 AND usual - n > 3 * sqrt(usual) AS gap
FROM u WHERE i > 28 AND usual > 0
"""
