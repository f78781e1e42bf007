import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfsort.operators.word_vectors import WordVectors, learn_word_vectors
from shelfsort.plans import text_encoder


def test_related_words_are_near_without_common_words(spark):
    rng = np.random.default_rng(0)
    topics = [[f"{t}{i}" for i in range(30)] for t in ("tool", "book")]
    texts = [(" ".join(rng.choice([*topic, "the", "and", "with"], 25)),) for _ in range(150) for topic in topics]
    encoder = learn_word_vectors(spark.createDataFrame(texts, "text string"), "text", width=3)
    asked = ["TOOL1 tool2", "tool3, Tool4!", "book1 book2", "", None, "unheard", "tool3 tool4 " * 20000]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(asked)], "i int, text string")
    a, b, c, *none, long = [np.array(r["v"]) for r in table.select("i", encoder.encode(F.col("text"), spark).alias("v")).orderBy("i").collect()]
    assert a @ b > 0.8 and a @ c < 0.2 and b @ long > 0.999
    assert all(len(v) == 3 and not v.any() for v in none)
    assert learn_word_vectors(spark.createDataFrame([(None,), ("once",)], "text string"), "text").vectors == {}


def test_titles_of_a_category_are_nearer(spark, medium_dir, scratch):
    rows = text_encoder.train_text_encoder(spark, medium_dir, scratch).where("field = 'title'")
    feed = spark.read.parquet(f"{medium_dir}/product_feed.parquet")
    latest = feed.groupBy("product_id").agg(F.max_by("title", F.struct("received_at", "listed_at")).alias("title"), F.max("category").alias("category"))
    found = rows.join(latest, "product_id").where("category IS NOT NULL").orderBy("product_id").collect()
    assert len(found) > 1000
    vectors = np.array([r["embedding"] for r in found])
    words = [set(re.findall(r"[^\W_]+", r["title"].lower())) for r in found]
    rng = np.random.default_rng(1)
    same, other = [], []
    while min(len(same), len(other)) < 1500:
        i, j = rng.integers(0, len(found), 2)
        pairs = same if found[i]["category"] == found[j]["category"] else other
        if i != j and not words[i] & words[j]:
            pairs.append(vectors[i] @ vectors[j])
    nearer = np.mean(np.array(same[:1500]) > np.array(other[:1500]))
    print("nearer", nearer)
    assert nearer >= 0.7
    encoder = WordVectors.load(spark, f"{scratch}/encoder.json")
    one = feed.where(F.col("product_id") == found[0]["product_id"]).select(encoder.encode(F.lit(found[0]["title"]), spark).alias("v")).first()
    assert one["v"] == found[0]["embedding"]
