"""Learn a text encoder from the catalogue, and encode every product's texts with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsort.operators import catalog
from shelfsort.operators import features as feat
from shelfsort.operators.word_vectors import WordVectors, learn_word_vectors
from shelfsort.plans.modeling import FIT_PRODUCTS
from shelfsort.session import work_path
from shelfsort.sources.tables import read_table

FIELDS = ("title", "features", "description")


def train_text_encoder(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Vectors of the title, bullet points and description of every current product.

    Each text of a product is learned from together with its others, so that words are related across
    fields. At most about FIT_PRODUCTS products, drawn by a hash of their ids, are learned from. The
    encoder is saved as ``encoder.json`` in the output folder and read back for encoding.
    """
    current = catalog.latest_per_key(read_table(spark, tables_dir, "product_feed"))
    texts = current.select("product_id", *feat.text_inputs(current))
    share = min(1.0, FIT_PRODUCTS / max(1, texts.count()))
    drawn = texts.where(F.pmod(F.xxhash64("product_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    path = f"{out_dir or work_path(spark, 'text-encoder')}/encoder.json"
    learn_word_vectors(drawn.select(F.concat_ws(" ", *FIELDS).alias("text")), "text").save(spark, path)
    encoder = WordVectors.load(spark, path)
    long = texts.unpivot("product_id", [*FIELDS], "field", "text")
    return long.select("product_id", "field", encoder.encode(F.col("text"), spark).alias("embedding"))
