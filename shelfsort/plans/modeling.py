"""Feature, training, scoring and explanation jobs.

A model store is a folder holding one sub-folder per training run (fitted feature
transforms, trees and label dictionary as small JSON documents) and an append-only run
log (Parquet). Scoring and explanation always use the latest run, picked by the time
stamp in its model name.
"""

from __future__ import annotations

import hashlib
import json
import math
import time
import warnings
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict
from datetime import datetime, timezone

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsort.operators import attributes, boost, catalog, sampling
from shelfsort.operators import features as feat
from shelfsort.operators import linalg, task_fits
from shelfsort.operators.importance import with_class_names
from shelfsort.operators.shap import mean_attributions, shap_values
from shelfsort.plans import splits
from shelfsort.session import (checkpoint_dir, cut_lineage, path_exists, read_text, ship_package, spread,
                               work_path, write_text)
from shelfsort.sources import labels as labelio
from shelfsort.sources import runs as runlog
from shelfsort.sources.tables import read_table, table_state, write_csv, write_table

SEED = 42

#: Boosting passes over its rows in every round, so it takes a sample of about this many products at most.
FIT_PRODUCTS = 1_000_000
#: Each partition sends a histogram per node, so there are no more of them than memory and cores ask for.
PRODUCTS_PER_PARTITION = 50_000
#: Classifiers fitted side by side by jobs that need several.
FITS_AT_ONCE = 4

# Settings of the final classifier: early stopping on the validation split picks the
# number of rounds.
FINAL_PARAMS = dict(n_estimators=200, max_depth=4, learning_rate=0.3, min_child_weight=1.0, gamma=0.0,
                    subsample=0.8, colsample_bytree=0.9, early_stopping_rounds=10)

# Settings of the early-stopped fit report (the best published setting).
EARLY_STOP_PARAMS = dict(n_estimators=300, max_depth=8, learning_rate=0.05, min_child_weight=1.0, gamma=0.0,
                         subsample=0.8, colsample_bytree=0.9, early_stopping_rounds=50)


# --- data ---------------------------------------------------------------------------------

def split_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current labelled products with class_id and split (train / validation / test).

    The split is drawn from a narrow table of products, so the feed's wide columns are read
    once: for the current row of each product that has a split.
    """
    pop = splits.population(spark, tables_dir)
    drawn = sampling.train_val_test(pop.select("product_id", "category"), "category", "product_id", seed=SEED)
    split = cut_lineage(drawn.select("product_id", "split").join(pop.select("product_id", "class_id"), "product_id"))
    return catalog.latest_per_key(read_table(spark, tables_dir, "product_feed")).join(split, "product_id")


def boosted(x: DataFrame, products: int, params: dict, num_class: int, names: list[str]
            ) -> tuple[boost.BoostedModel, list[tuple[int, float]]]:
    """Trees for feature rows with a role, of which there are ``products``, and their validation errors."""
    return boosted_together(x, products, [params], num_class, names)[0]


def boosted_together(x: DataFrame, products: int, fits: list[dict], num_class: int, names: list[str]
                     ) -> list[tuple[boost.BoostedModel, list[tuple[int, float]]]]:
    """Trees and validation errors for each of the settings, all fitted on the same training rows.

    Only settings that stop early look at validation rows. Few products are fitted inside tasks, more of them in jobs over
    partitions, which makes no difference to the trees. At most about FIT_PRODUCTS of them, drawn by a
    hash of their ids, are fitted on.
    """
    params = [boost.BoostParams(**p) for p in fits]
    if products <= task_fits.MOST_ROWS:
        return task_fits.train_side_by_side(x, params, num_class, names, label="class_id")
    share = min(1.0, FIT_PRODUCTS / products)
    drawn = x.where(F.pmod(F.xxhash64("product_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    parts = max(x.sparkSession.sparkContext.defaultParallelism, math.ceil(products * share / PRODUCTS_PER_PARTITION))
    rows = drawn.repartition(parts, "product_id")
    return [boost.train(rows if p.early_stopping_rounds else rows.where("role = 'train'"), p, num_class, names, label="class_id")
            for p in params]


def fit_bundle(spark: SparkSession, data: DataFrame, labels: DataFrame) -> "Bundle":
    """The final classifier's recipe, transforms included, on records with product_id and class_id only.

    A fifth of them, drawn by a hash of their ids, tells when to stop.
    """
    fm = feat.FeatureModel.fit(data)
    role = F.when(F.pmod(F.xxhash64("product_id", F.lit("stop")), F.lit(5)) == 0, "validation").otherwise("train")
    x = fm.transform(data, ["product_id", "class_id"]).withColumn("role", role).persist()
    model, _ = boosted(x, x.count(), FINAL_PARAMS, num_classes(labels), fm.names)
    x.unpersist()
    return Bundle(fm, model, labels)


def fit_bundles(spark: SparkSession, samples: list[DataFrame], labels: DataFrame) -> "list[Bundle]":
    """A classifier for each set of records. Their jobs run side by side, since most of them are too short to fill all cores."""
    ship_package(spark)
    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        return [*pool.map(lambda data: fit_bundle(spark, data, labels), samples)]


def num_classes(labels: DataFrame) -> int:
    return int(labels.agg(F.max("class_id")).first()[0]) + 1


# --- model store ----------------------------------------------------------------------------

class Bundle:
    """What scoring needs. Without labels, scores carry class ids only."""

    def __init__(self, features: feat.FeatureModel, booster: boost.BoostedModel, labels: DataFrame | None):
        self.features, self.booster, self.labels = features, booster, labels


def save_bundle(spark: SparkSession, folder: str, bundle: Bundle) -> None:
    write_text(spark, f"{folder}/features.json", bundle.features.to_json())
    write_text(spark, f"{folder}/booster.json", bundle.booster.to_json())
    if bundle.labels is not None:
        labelio.save_labels(spark, bundle.labels, f"{folder}/labels.json")


def load_bundle(spark: SparkSession, folder: str) -> Bundle:
    """A saved run. A label dictionary that is missing or isn't valid JSON only costs a warning."""
    fm = feat.FeatureModel.from_json(read_text(spark, f"{folder}/features.json"))
    bm = boost.BoostedModel.from_json(read_text(spark, f"{folder}/booster.json"))
    path = f"{folder}/labels.json"
    try:
        readable = path_exists(spark, path) and isinstance(json.loads(read_text(spark, path)), dict)
    except ValueError:
        readable = False
    if not readable:
        warnings.warn(f"could not load the label dictionary {path}; scores will have class ids only", stacklevel=2)
    return Bundle(fm, bm, labelio.load_labels(spark, path) if readable else None)


def new_run_name(spark: SparkSession, store: str) -> tuple[str, datetime]:
    while True:
        when = datetime.now(timezone.utc)
        name = runlog.model_file_name(when)
        if not path_exists(spark, f"{store}/{name[:-4]}"):
            return name, when
        time.sleep(1.0)


def runs_path(store: str) -> str:
    return f"{store}/runs"


def latest_bundle(spark: SparkSession, store: str) -> tuple[Bundle, str]:
    runs = spark.read.schema(runlog.RUNS_SCHEMA).parquet(runs_path(store))
    row = runlog.latest_run_row(runs)
    return load_bundle(spark, f"{store}/{row['model_file'][:-4]}"), row["model_file"]


def store_for(spark: SparkSession, tables_dir: str, store: str | None) -> str:
    """The given store, or else the session's own for the training tables as they are now.

    Changed tables lead to another store, so no job scores with a model of older data.
    """
    if store:
        return store
    state = "|".join(table_state(spark, tables_dir, t) for t in ("product_feed", "category_labels"))
    return f"{checkpoint_dir(spark).rstrip('/')}/model_store-{hashlib.sha256(state.encode()).hexdigest()[:16]}"


def trained_bundle(spark: SparkSession, tables_dir: str, store: str | None = None) -> Bundle:
    """The latest run of the store; trains one first if it has none."""
    store = store_for(spark, tables_dir, store)
    if not path_exists(spark, runs_path(store)):
        fit_classifier(spark, tables_dir, store)
    return latest_bundle(spark, store)[0]


# --- training -----------------------------------------------------------------------------

def training_rows(spark: SparkSession, tables_dir: str) -> tuple[feat.FeatureModel, DataFrame]:
    """Transforms fitted on non-test products, and the model inputs of all, cached, with their split as role."""
    current = split_population(spark, tables_dir).persist()
    current.count()
    data = spread(current, "product_id")
    fm = feat.FeatureModel.fit(data.where(F.col("split") != "test"))
    x = fm.transform(data, ["product_id", "class_id", "split"]).withColumnRenamed("split", "role").persist()
    x.count()
    current.unpersist()
    return fm, x


def fit_and_save(spark: SparkSession, fm: feat.FeatureModel, x: DataFrame, labels: DataFrame, store: str, params: dict,
                 grid: dict | None = None, cv_score: float | None = None) -> DataFrame:
    """Train on role 'train', stop early on 'validation', score 'test'; returns the holdout predictions."""
    fitted = x.where(F.col("role") != "test")
    model, history = boosted(fitted, fitted.count(), params, num_classes(labels), fm.names)
    return save_run(spark, fm, x, labels, store, model, history, params, grid, cv_score)


def save_run(spark: SparkSession, fm: feat.FeatureModel, x: DataFrame, labels: DataFrame, store: str,
             model: boost.BoostedModel, history: list[tuple[int, float]], params: dict, grid: dict | None = None,
             cv_score: float | None = None) -> DataFrame:
    """Save a run (transforms, trees, dictionary) and its holdout with features in the store, and log it.

    Returns the holdout predictions. Without a search, the run's score is the best accuracy on validation rows.
    """
    test = x.where(F.col("role") == "test")
    name, when = new_run_name(spark, store)
    folder = f"{store}/{name[:-4]}"
    save_bundle(spark, folder, Bundle(fm, model, labels))
    holdout = boost.predict(test, model, keep=["product_id", "class_id"])
    write_table(holdout.select("product_id", F.col("class_id").alias("y_test"), "y_pred", "proba"),
                f"{folder}/holdout_predictions")
    write_table(test.select("product_id", "features"), f"{folder}/holdout_features")
    if cv_score is None and history:
        cv_score = 1.0 - min(e for _, e in history)
    all_params = asdict(boost.BoostParams(**params))
    setting = {k: all_params[k] for k, _ in runlog.PARAM_TYPES}
    record = runlog.make_run_record(spark, name, setting, cv_score, grid or {k: [v] for k, v in setting.items()},
                                    x.where(F.col("role") == "train").count(), when)
    runlog.append_run(record, runs_path(store))
    return spark.read.parquet(f"{folder}/holdout_predictions")


def fit_classifier(spark: SparkSession, tables_dir: str, store: str | None = None,
                   params: dict | None = None) -> tuple[str, DataFrame]:
    """Fit and save a classifier of the current labelled products; returns (store, holdout predictions)."""
    store = store_for(spark, tables_dir, store)
    fm, x = training_rows(spark, tables_dir)
    holdout = fit_and_save(spark, fm, x, read_table(spark, tables_dir, "category_labels"), store, params or FINAL_PARAMS)
    x.unpersist()
    return store, holdout


def train_final_classifier(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Holdout class probabilities of a classifier trained on the current labelled records."""
    _, holdout = fit_classifier(spark, tables_dir, store)
    return holdout


def early_stopped_fit(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Validation error per boosting round until 50 rounds pass without improvement."""
    labels = read_table(spark, tables_dir, "category_labels")
    K = num_classes(labels)
    fm, x = training_rows(spark, tables_dir)
    fitted = x.where(F.col("role") != "test")
    model, history = boosted(fitted, fitted.count(), EARLY_STOP_PARAMS, K, fm.names)
    store = store or work_path(spark, "early_stopped_model")
    name, _ = new_run_name(spark, store)
    save_bundle(spark, f"{store}/{name[:-4]}", Bundle(fm, model, labels))
    x.unpersist()
    best = min(history, key=lambda h: (h[1], h[0]))[0] if history else None
    rows = [(r, float(e), r == best) for r, e in history]
    return spark.createDataFrame(rows, "round int, validation_error double, best boolean")


# --- scoring ---------------------------------------------------------------------------------

def score_records(spark: SparkSession, records: DataFrame, bundle: Bundle) -> DataFrame:
    """product_id, category (name of y_pred or null), y_pred, proba for every record.

    There is no category column if the bundle has no labels.
    """
    x = bundle.features.transform(records, ["product_id"])
    scored = boost.predict(x, bundle.booster, keep=["product_id"])
    if bundle.labels is None:
        return scored.select("product_id", "y_pred", "proba")
    names = bundle.labels.select(F.col("class_id").alias("y_pred"),
                                             F.col("class_name").alias("category"))  # one row per class
    return (scored.join(names, "y_pred", "left")
            .select("product_id", "category", "y_pred", "proba"))


def write_scored(scored: DataFrame, out: str, num_class: int) -> None:
    """Scores once, to Parquet; the CSV is made from that."""
    write_table(scored, f"{out}/parquet")
    stored = scored.sparkSession.read.parquet(f"{out}/parquet")
    named = ["category"] if "category" in stored.columns else []
    wide = stored.select(*named, "y_pred", *[F.col("proba")[i].alias(f"y_proba_{i}") for i in range(num_class)],
                         "product_id")
    write_csv(wide, f"{out}/csv")


def apply_model(spark: SparkSession, tables_dir: str, store: str | None = None, out_dir: str | None = None
                ) -> DataFrame:
    """Score the unlabelled records with the latest saved run; write Parquet and CSV."""
    bundle = trained_bundle(spark, tables_dir, store)
    scored = score_records(spark, read_table(spark, tables_dir, "scoring_feed"), bundle)
    out = out_dir or work_path(spark, "scored")
    write_scored(scored, out, bundle.booster.num_class)
    return spark.read.parquet(f"{out}/parquet")


# --- explanation -----------------------------------------------------------------------------

def tree_shap_values(spark: SparkSession, tables_dir: str, store: str | None = None,
                     out_dir: str | None = None, n: int | None = 100) -> DataFrame:
    """Shapley values of the latest model's margins for the sampled held-out products."""
    bundle = trained_bundle(spark, tables_dir, store)
    sample = sampling.seeded_pick(read_table(spark, tables_dir, "holdout_scores"), "product_id", n, SEED, "shap")
    picked = read_table(spark, tables_dir, "product_feed").join(sample, "product_id", "left_semi")
    x = bundle.features.transform(catalog.latest_per_key(picked), ["product_id"])
    shap = shap_values(x, bundle.booster)
    out = out_dir or work_path(spark, "attributions")
    write_table(shap, out)
    return spark.read.parquet(out)


def holdout_importance(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """How much each model input moves each class, on average over all held-out products.

    A sample of products shows what matters to frequent classes; small classes need the whole holdout.
    """
    bundle = trained_bundle(spark, tables_dir, store)
    held_out = read_table(spark, tables_dir, "product_feed").join(
        read_table(spark, tables_dir, "holdout_scores"), "product_id", "left_semi")
    x = cut_lineage(bundle.features.transform(catalog.latest_per_key(held_out), ["product_id"]))
    return with_class_names(mean_attributions(spread(x, "product_id"), bundle.booster), read_table(spark, tables_dir, "category_labels"))


# --- feature jobs ----------------------------------------------------------------------------

def engineer_features(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every labelled record to its 201 model inputs and category; stored as Parquet.

    The transforms are fitted on the current labelled products and saved beside the table.
    """
    feed = read_table(spark, tables_dir, "product_feed")
    pop = catalog.labelled_population(feed, read_table(spark, tables_dir, "category_labels"))
    fm = feat.FeatureModel.fit(pop)
    x = fm.transform(feed, ["product_id", "received_at", "category"])
    out = out_dir or work_path(spark, "engineered_features")
    write_table(feat.wide_features(x, fm.names, ["product_id", "received_at", "category"]), f"{out}/table")
    write_text(spark, f"{out}/transforms.json", fm.to_json())
    return spark.read.parquet(f"{out}/table")


def encode_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title, joined bullet points and joined description as fixed-length vectors."""
    feed = read_table(spark, tables_dir, "product_feed")
    enc = feat.HashingTextEncoder().fit(feed.select(*feat.text_inputs(feed)), [f for f, _ in feat.TEXT_FIELDS])
    return feat.encode_texts(feed, enc, ["product_id", "received_at"])


def attribute_sparse_pca(spark: SparkSession, tables_dir: str, k: int = 50, alpha: float = 1.0) -> DataFrame:
    """50 sparse principal component scores of each record's attribute presence flags."""
    feed = read_table(spark, tables_dir, "product_feed")
    return with_attribute_components(feed.select("product_id", "received_at", "details"), k, alpha).drop("details")


def with_attribute_components(records: DataFrame, k: int, alpha: float = 1.0) -> DataFrame:
    """Adds ``components``: sparse principal component scores of the records' attribute flags."""
    vocab = attributes.attribute_vocabulary(records)
    if not vocab:
        return records.withColumn("components", F.array_repeat(F.lit(0.0).cast("float"), k))
    flagged = attributes.with_presence_vector(records, vocab, "__present")
    projection, mean = linalg.fit_sparse_pca(flagged, "__present", len(vocab), k, alpha)
    return flagged.withColumn("components", linalg.project_sparse("__present", projection, k, mean)).drop("__present")


def fit_embedding_svd(embeddings: DataFrame, k: int = 50) -> dict:
    """Per field: the top right singular vectors (k x width) of its non-null embeddings."""
    known = embeddings.select("field", F.col("embedding").cast("array<double>").alias("e")).where("e IS NOT NULL")
    vectors = {}
    for (field,) in known.select("field").distinct().collect():
        xtx, _, n = linalg.gram(known.where(F.col("field") == field), "e")
        vectors[field] = linalg.top_right_singular_vectors(xtx, n, k)
    return vectors


def embedding_svd(spark: SparkSession, tables_dir: str, k: int = 50, out_dir: str | None = None) -> DataFrame:
    """Each text field's embeddings projected on that field's top right singular vectors.

    Every row stays; rows without an embedding get null components.
    """
    emb = read_table(spark, tables_dir, "text_embeddings")
    vectors = fit_embedding_svd(emb, k)
    out = out_dir or work_path(spark, "embedding_svd")
    write_text(spark, f"{out}/vectors.json", json.dumps({f: v.tolist() for f, v in vectors.items()}))
    saved = {f: np.asarray(v).T for f, v in json.loads(read_text(spark, f"{out}/vectors.json")).items()}
    ship_package(spark)
    return emb.select("product_id", "field", linalg.project_by_group("field", "embedding", saved).alias("components"))


def feature_table_assembly(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """One model-input row per labelled record: scaled price, attribute components and the
    reduced text embeddings of its product, with its label.

    Text components come from the stored encoder output (``text_embeddings``), reduced per
    field; records of products without embeddings get missing (NaN) text inputs.
    """
    from shelfsort.functions.price import PriceScaler
    feed = read_table(spark, tables_dir, "product_feed")
    scaler = PriceScaler.fit(feed)
    records = feed.select("product_id", "received_at", "category", "details", scaler.column("price").alias("__price"))
    base = with_attribute_components(records, k).withColumnRenamed("components", "__details").drop("details")
    reduced = embedding_svd(spark, tables_dir, k)
    nan_vec = F.array_repeat(F.lit(float("nan")).cast("float"), k)

    def pick(field):
        return F.max(F.when(F.col("field") == field, F.col("components"))).alias(field)

    # Three rows per product become one (grouped by product; at most three rows per key).
    text = reduced.where(F.col("components").isNotNull()).groupBy("product_id").agg(
        pick("title"), pick("features"), pick("description"))
    joined = base.join(text, "product_id", "left")

    def padded(c):
        return F.coalesce(F.concat(F.col(c), F.array_repeat(F.lit(0.0).cast("float"), k - F.size(F.col(c)))),
                          nan_vec)

    features = F.concat(F.array(F.coalesce(F.col("__price"), F.lit(float("nan")).cast("float"))),
                        F.col("__details"), padded("title"), padded("features"), padded("description"))
    x = joined.select("product_id", "received_at", "category", features.alias("features"))
    return feat.wide_features(x, feat.feature_names(k), ["product_id", "received_at", "category"])
