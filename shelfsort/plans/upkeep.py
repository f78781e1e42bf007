"""Jobs that keep a published catalogue and its classifier in shape.

``publish_categorized_catalog`` gives every product a clean category. ``label_audit`` looks for
stored categories that are wrong, ``retraining_backtest`` for how fast a model ages,
``learning_curve`` for whether more labels would help, and ``scoring_drift`` for inputs that have
moved away from what the transforms were fitted on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsort.functions.price import PriceScaler
from shelfsort.functions.text import WHITE_SPACE_CLASS, clean_text, join_text
from shelfsort.operators import attributes as attr
from shelfsort.operators import boost, catalog, sampling
from shelfsort.plans import modeling, splits
from shelfsort.session import cut_lineage, work_path
from shelfsort.sources.tables import read_table, write_table

_LAST = (1 << 63) - 1
_ENDS = rf"^[{WHITE_SPACE_CLASS}]+|[{WHITE_SPACE_CLASS}]+$"


def _newest_first(column: str) -> Column:
    return F.coalesce(-F.unix_micros(column), F.lit(_LAST))


def publish_categorized_catalog(spark: SparkSession, tables_dir: str, store: str | None = None,
                                out_dir: str | None = None) -> DataFrame:
    """One row per product of both feeds, with a category that was given, repaired or predicted.

    A category is repaired if it names a class but for case and white space around it. Only
    products whose category is neither given nor repaired are scored. The result is stored as Parquet.
    """
    labels = read_table(spark, tables_dir, "category_labels")
    both = read_table(spark, tables_dir, "product_feed").unionByName(
        read_table(spark, tables_dir, "scoring_feed"), allowMissingColumns=True)
    others = [c for c in both.columns if c != "product_id"]
    # Newest first; then the least category, nulls last; then the other columns, so that the choice is always the same.
    order = F.struct(_newest_first("received_at"), _newest_first("listed_at"), F.col("category").isNull(),
                     *[F.col(c) for c in catalog.TIE_BREAK], F.array_sort(F.map_entries("details")))
    current = (both.groupBy("product_id").agg(F.min_by(F.struct(*others), order).alias("row"))
               .select("product_id", "row.*").withColumnRenamed("category", "typed"))
    exact = labels.select(F.col("class_name").alias("typed"), F.col("class_name").alias("given")).distinct()
    loose = labels.groupBy(F.lower("class_name").alias("loose")).agg(F.min("class_name").alias("repaired"))
    named = cut_lineage(current.join(exact, "typed", "left")
                        .withColumn("loose", F.lower(F.regexp_replace("typed", _ENDS, "")))
                        .join(loose, "loose", "left"))
    known = named.where("coalesce(given, repaired) IS NOT NULL").select(
        "product_id", F.coalesce("given", "repaired").alias("category"),
        F.when(F.col("given").isNotNull(), "given").otherwise("repaired").alias("source"),
        F.lit(None).cast("double").alias("confidence"))
    unknown = named.where("coalesce(given, repaired) IS NULL")
    scored = modeling.score_records(spark, unknown, modeling.trained_bundle(spark, tables_dir, store)).select(
        "product_id", "category", F.lit("predicted").alias("source"), F.array_max("proba").alias("confidence"))
    out = out_dir or work_path(spark, "categorized_catalog")
    write_table(known.unionByName(scored), out)
    return spark.read.parquet(out)


def label_audit(spark: SparkSession, tables_dir: str, folds: int = 5) -> DataFrame:
    """Each labelled product's stored category beside the one that a model which never saw it suggests."""
    labels = read_table(spark, tables_dir, "category_labels")
    products = splits.population(spark, tables_dir)
    dealt = sampling.assign_folds(products, "category", "product_id", folds, modeling.SEED)
    records = catalog.latest_per_key(read_table(spark, tables_dir, "product_feed")).drop("category")
    data = cut_lineage(records.join(dealt, "product_id"))
    names = labels.select(F.col("class_id").alias("y_pred"), F.col("class_name").alias("suggested_category"))
    judged = []
    bundles = modeling.fit_bundles(spark, [data.where(F.col("fold") != fold) for fold in range(folds)], labels)
    for fold, bundle in enumerate(bundles):
        x = bundle.features.transform(data.where(F.col("fold") == fold), ["product_id", "category", "class_id"])
        judged.append(boost.predict(x, bundle.booster, keep=["product_id", "category", "class_id"]))
    return reduce(DataFrame.unionByName, judged).join(names, "y_pred").select(
        "product_id", "category", "suggested_category", F.get("proba", F.col("class_id")).alias("label_probability"),
        F.array_max("proba").alias("suggested_probability"), (F.col("category") != F.col("suggested_category")).alias("suspect"))


def retraining_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy per arrival quarter of models trained on what had been received before each quarter.

    The driver holds one row per quarter and model. A product arrives when its first row is received.
    """
    labels = read_table(spark, tables_dir, "category_labels")
    classes = labels.select("class_id", F.col("class_name").alias("category"))
    quarter = F.trunc(catalog.utc_day("received_at"), "quarter")
    feed = (read_table(spark, tables_dir, "product_feed").where("received_at IS NOT NULL").join(classes, "category")
            .withColumn("quarter", quarter))
    columns = [c for c in feed.columns if c != "product_id"]
    order = F.struct("received_at", F.coalesce(F.unix_micros("listed_at"), F.lit(_LAST)), *catalog.TIE_BREAK,
                     F.array_sort(F.map_entries("details")))
    first = cut_lineage(feed.groupBy("product_id").agg(F.min_by(F.struct(*columns), order).alias("row"))
                        .select("product_id", "row.*"))
    arrivals = {r["quarter"]: r["count"] for r in first.groupBy("quarter").count().collect()}
    reports = []
    starts = sorted(arrivals)[1:]
    known = [cut_lineage(catalog.latest_per_key(feed.where(F.col("quarter") < F.lit(start)))) for start in starts]
    for start, bundle in zip(starts, modeling.fit_bundles(spark, known, labels)):
        x = bundle.features.transform(first.where(F.col("quarter") >= F.lit(start)), ["product_id", "quarter", "class_id"])
        scored = boost.predict(x, bundle.booster, keep=["quarter", "class_id"])
        trained = sum(n for q, n in arrivals.items() if q < start)
        reports.append(scored.groupBy("quarter").agg(
            F.count("*").alias("scored_products"), F.avg((F.col("y_pred") == F.col("class_id")).cast("double")).alias("accuracy"),
        ).select(F.lit(start).alias("trained_until"), "quarter", F.lit(trained).cast("long").alias("train_products"),
                 "scored_products", "accuracy"))
    if not reports:
        return spark.createDataFrame([], "trained_until date, quarter date, train_products long, scored_products long, accuracy double")
    return reduce(DataFrame.unionByName, reports)


def learning_curve(spark: SparkSession, tables_dir: str, percents: tuple[int, ...] = (10, 25, 50, 100)) -> DataFrame:
    """How well each category is recognised after training on so many percent of each category's products.

    All models are judged on the same held-out fifth. Each draw contains the smaller ones.
    """
    labels = read_table(spark, tables_dir, "category_labels")
    dealt = sampling.holdout_split(splits.population(spark, tables_dir), "category", "product_id", seed=modeling.SEED)
    pool = sampling.rank_within_class(dealt.where("split = 'train'"), "category", "product_id", modeling.SEED, "curve")
    sizes = pool.groupBy("category").agg(F.count("*").alias("size"))  # one row per class
    places = pool.join(sizes, "category").select("product_id", F.expr("(__rank - 1) * 100 DIV size").alias("place"))
    records = catalog.latest_per_key(read_table(spark, tables_dir, "product_feed")).drop("category")
    data = cut_lineage(records.join(dealt.select("product_id", "class_id"), "product_id").join(places, "product_id", "left"))
    names = labels.select("class_id", "class_name")
    reports = []
    draws = [data.where(F.col("place") < percent) for percent in percents]
    for percent, drawn, bundle in zip(percents, draws, modeling.fit_bundles(spark, draws, labels)):
        x = bundle.features.transform(data.where("place IS NULL"), ["class_id"])
        judged = boost.predict(x, bundle.booster, keep=["class_id"]).groupBy("class_id").agg(
            F.count("*").alias("test_products"), F.avg((F.col("y_pred") == F.col("class_id")).cast("double")).alias("recall"))
        trained = drawn.groupBy("class_id").agg(F.count("*").alias("train_products"))
        reports.append(trained.join(judged, "class_id", "full").join(names, "class_id").select(
            F.lit(percent).alias("percent"), "class_id", "class_name", F.coalesce("train_products", F.lit(0)).alias("train_products"),
            F.coalesce("test_products", F.lit(0)).alias("test_products"), "recall"))
    return cut_lineage(reduce(DataFrame.unionByName, reports))


def _words(text: Column) -> Column:
    """Lower-case words; one empty word if there are none."""
    words = F.filter(F.split(F.lower(text), f"[{WHITE_SPACE_CLASS}]+"), lambda w: w != "")
    return F.when(F.size(words) > 0, words).otherwise(F.array(F.lit("")))


def _states(records: DataFrame, scaler: PriceScaler) -> DataFrame:
    """``feature`` and ``state`` for each price bin, attribute and word of each record; missing ones are empty."""
    price = scaler.column("price").cast("double")
    bins = (F.when(price.isNull(), "").when(price < 0, "below").when(price > 1, "above")
            .otherwise(F.least(F.floor(price * 10), F.lit(9)).cast("string")))
    texts = {"title": F.col("title"), "features": clean_text(join_text("features")), "description": clean_text(join_text("description"))}

    def named(feature: str, states: Column) -> Column:
        return F.transform(states, lambda s: F.struct(F.lit(feature).alias("feature"), s.alias("state")))

    details = F.transform(attr.merged_attributes(), lambda a: F.struct(
        F.concat(F.lit("details_"), a["attribute"]).alias("feature"), F.when(a["value"].isNull(), "").otherwise("present").alias("state")))
    return records.select(F.inline(F.concat(
        named("price", F.array(bins)), details, *[named(name, _words(text)) for name, text in texts.items()])))


def scoring_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feature, how far the scoring feed's values have shifted from the labelled feed's, 0 to 1.

    Drift is half the summed difference between the shares that price bins, words or the presence of an
    attribute have in the two feeds.
    """
    feeds = [read_table(spark, tables_dir, name) for name in ("product_feed", "scoring_feed")]
    scaler = PriceScaler.fit(feeds[0])
    rows = [max(1, df.count()) for df in feeds]
    sides = [_states(df, scaler).withColumn("side", F.lit(i)) for i, df in enumerate(feeds)]
    counts = cut_lineage(sides[0].unionByName(sides[1]).groupBy("feature", "state").agg(
        F.count_if(F.col("side") == 0).alias("n0"), F.count_if(F.col("side") == 1).alias("n1")))
    # Records without an attribute at all don't show among the states.
    attribute = F.col("feature").startswith("details_")
    empty = F.col("state") == ""
    whole = counts.groupBy("feature").agg(*[x for i in (0, 1) for x in (
        F.sum(f"n{i}").alias(f"all{i}"),
        F.when(attribute, rows[i] - F.sum(F.when(empty, 0).otherwise(F.col(f"n{i}"))))
        .otherwise(F.sum(F.when(empty, F.col(f"n{i}")).otherwise(0))).alias(f"missing{i}"))])
    shares = [F.coalesce(F.try_divide(F.col(f"n{i}"), F.col(f"all{i}")), F.lit(0.0)) for i in (0, 1)]
    apart = counts.join(whole, "feature").groupBy("feature").agg(F.sum(F.abs(shares[0] - shares[1])).alias("apart"))
    missing = [F.col(f"missing{i}") / rows[i] for i in (0, 1)]
    drift = F.when(attribute, F.abs(missing[0] - missing[1])).otherwise(F.col("apart") / 2)
    return whole.join(apart, "feature").select(
        "feature", missing[0].alias("training_missing"), missing[1].alias("scored_missing"), drift.alias("drift"))


_SPACE = r"[\t-\r\x1C-\x20\x{85}\p{Z}]+"
_CLEANED = r"[^\p{L}\p{N}_\t-\r\x1C-\x20\x{85}\p{Z}.,;:!?''\x22\-]"

SCORING_DRIFT_SQL = rf"""
WITH bounds AS (SELECT min(ln(price)) AS lo, max(ln(price)) AS hi FROM product_feed WHERE price > 0),
feeds AS (SELECT 0 AS side, title, features, description, details, price FROM product_feed
          UNION ALL SELECT 1, title, features, description, details, price FROM scoring_feed),
n AS (SELECT count(*) FILTER (WHERE side = 0) AS n0, count(*) FILTER (WHERE side = 1) AS n1 FROM feeds),
prices AS (SELECT side, ((CASE WHEN price > 0 THEN ln(price) END - lo) / (hi - lo))::FLOAT::DOUBLE AS p FROM feeds, bounds),
texts AS (
  SELECT side, 'title' AS feature, title AS text FROM feeds
  UNION ALL SELECT side, 'features', regexp_replace(array_to_string(features, ' '), '{_CLEANED}', ' ', 'g') FROM feeds
  UNION ALL SELECT side, 'description', regexp_replace(array_to_string(description, ' '), '{_CLEANED}', ' ', 'g') FROM feeds),
words AS (SELECT side, feature, list_filter(regexp_split_to_array(lower(coalesce(text, '')), '{_SPACE}'), lambda w: w <> '') AS found
          FROM texts),
states AS (
  SELECT side, 'price' AS feature, CASE WHEN p IS NULL THEN '' WHEN p < 0 THEN 'below' WHEN p > 1 THEN 'above'
         ELSE least(floor(p * 10), 9)::INT::VARCHAR END AS state FROM prices
  UNION ALL SELECT side, feature, unnest(CASE WHEN len(found) > 0 THEN found ELSE [''] END) FROM words),
counts AS (SELECT feature, state, count(*) FILTER (WHERE side = 0) AS c0, count(*) FILTER (WHERE side = 1) AS c1
           FROM states GROUP BY 1, 2),
shares AS (SELECT *, c0 / sum(c0) OVER (PARTITION BY feature) AS s0, c1 / sum(c1) OVER (PARTITION BY feature) AS s1 FROM counts),
entries AS (SELECT row_number() OVER () AS id, side, map_entries(details) AS given FROM feeds),
keys AS (SELECT id, side, unnest(given) AS e FROM entries),
attributes AS (SELECT id, side, lower(regexp_replace(e.key, '[^a-zA-Z0-9]', '_', 'g')) AS name, count(e.value) > 0 AS present
               FROM keys GROUP BY 1, 2, 3),
given AS (SELECT 'details_' || name AS feature, 1 - count(*) FILTER (WHERE side = 0 AND present) / any_value(n0) AS m0,
                 1 - count(*) FILTER (WHERE side = 1 AND present) / any_value(n1) AS m1 FROM attributes, n GROUP BY 1)
SELECT feature, coalesce(sum(c0) FILTER (WHERE state = ''), 0) / any_value(n0) AS training_missing,
       coalesce(sum(c1) FILTER (WHERE state = ''), 0) / any_value(n1) AS scored_missing, sum(abs(s0 - s1)) / 2 AS drift
FROM shares, n GROUP BY 1
UNION ALL SELECT feature, m0, m1, abs(m0 - m1) FROM given
"""
