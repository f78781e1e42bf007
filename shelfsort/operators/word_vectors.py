"""A text encoder learned from plain texts: words that keep similar company get similar vectors.

Spark counts how often each word stands within a few words of each of the most frequent ones, the
contexts. The counts become positive pointwise mutual information (Levy and Goldberg, 2014), and the
leading singular vectors of that words-by-contexts matrix reduce it to WIDTH numbers a word. The driver holds
a contexts-by-contexts matrix and the finished vectors of a bounded vocabulary, never texts.

A text is the weighted sum of its words' vectors, rare words counting most, scaled to length one.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfsort.operators import linalg
from shelfsort.session import cut_lineage, read_text, ship_package, write_text

WIDTH = 64
#: The most frequent words that are learned, and how many of them serve as contexts.
WORDS = 50_000
CONTEXTS = 1_000
LEAST_COUNT = 3
#: How far a context may be from its word.
REACH = 8
#: Words of this share of all words count half as much as rare ones.
HALF_WEIGHT = 1e-3


def words_of(text: Column) -> Column:
    """Runs of letters and digits, without regard to case."""
    return F.regexp_extract_all(F.lower(F.upper(F.coalesce(text, F.lit("")))), F.lit(r"([\p{L}\p{N}]+)"))


class WordVectors:
    """Encodes texts by word; null and unknown texts get zeros."""

    def __init__(self, vectors: dict[str, list[float]], width: int):
        self.vectors, self.width = vectors, width

    def save(self, spark: SparkSession, path: str) -> None:
        write_text(spark, path, json.dumps({"width": self.width, "vectors": self.vectors}))

    @staticmethod
    def load(spark: SparkSession, path: str) -> "WordVectors":
        saved = json.loads(read_text(spark, path))
        return WordVectors(saved["vectors"], saved["width"])

    def encode(self, text: Column, spark: SparkSession) -> Column:
        """array<float> of unit length. It depends on nothing but the text."""
        ship_package(spark)
        rows = {word: i for i, word in enumerate(self.vectors)}
        matrix = np.array([*self.vectors.values()], "float32").reshape(-1, self.width)
        shared = spark.sparkContext.broadcast((rows, matrix))

        @F.pandas_udf("array<float>")
        def add_up(texts: pd.Series) -> pd.Series:
            known, vectors = shared.value
            sums = np.zeros((len(texts), vectors.shape[1]))
            for i, words in enumerate(texts):
                at = [known[w] for w in words if w in known]
                if at:
                    sums[i] = vectors[at].sum(axis=0, dtype="float64")
            lengths = np.linalg.norm(sums, axis=1, keepdims=True)
            return pd.Series([*(sums / np.where(lengths > 0, lengths, 1)).astype("float32")])

        return add_up(words_of(text))


def learn_word_vectors(texts: DataFrame, text: str, words: int = WORDS, contexts: int = CONTEXTS, width: int = WIDTH) -> WordVectors:
    """Word vectors from all texts in the column ``text``; none if no word is frequent enough."""
    ship_package(texts.sparkSession)
    split = texts.select(words_of(F.col(text)).alias("words"))
    counts = split.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    frequent = counts.where(F.col("n") >= LEAST_COUNT).orderBy(F.desc("n"), "word").limit(words)
    # A bounded vocabulary, numbered by frequency.
    vocabulary = cut_lineage(frequent.withColumn("at", F.row_number().over(Window.orderBy(F.desc("n"), "word")) - 1))
    n_contexts = vocabulary.where(F.col("at") < contexts).count()
    if not n_contexts:
        return WordVectors({}, width)

    def neighbours(word: Column, i: Column) -> Column:
        first = F.greatest(i - REACH, F.lit(0))
        before = F.slice("words", first + 1, i - first)
        return F.struct(word.alias("word"), F.concat(before, F.slice("words", i + 2, F.lit(REACH))).alias("near"))

    pairs = split.select(F.inline(F.transform("words", neighbours))).select("word", F.explode("near").alias("context"))
    held = F.broadcast(vocabulary.where(F.col("at") < contexts).select(F.col("word").alias("context"), "at"))
    met = cut_lineage(
        pairs.join(held, "context").groupBy("word", "at").agg(F.count("*").alias("n"))
        .join(vocabulary.select("word", F.col("n").alias("frequency")), "word")
    )
    by_word, by_context = met.groupBy("word").agg(F.sum("n").alias("of_word")), met.groupBy("at").agg(F.sum("n").alias("of_context"))
    # Counts of contexts are flattened, or rare ones would weigh too much.
    smoothed = F.pow("of_context", F.lit(0.75))
    total = by_context.agg(F.sum(smoothed)).first()[0]
    information = F.log(F.col("n") * F.lit(total) / (F.col("of_word") * smoothed))
    cells = met.join(by_word, "word").join(F.broadcast(by_context), "at").select("word", "frequency", "at", information.alias("v")).where("v > 0")

    @F.udf(VectorUDT())
    def sparse(entries):
        return Vectors.sparse(n_contexts, sorted((e["at"], e["v"]) for e in entries))

    rows = cut_lineage(cells.groupBy("word", "frequency").agg(sparse(F.collect_list(F.struct("at", "v"))).alias("row")))
    xtx, _, n = linalg.gram(rows, "row")
    if not n:
        return WordVectors({}, width)
    axes = linalg.top_right_singular_vectors(xtx, n, width)
    # Between the plain projection and equal weight for every direction.
    strength = np.sqrt(np.maximum(np.einsum("ij,jk,ik->i", axes, xtx, axes), 1e-12))
    found = rows.select("word", "frequency", linalg.project_sparse("row", (axes / np.sqrt(strength)[:, None]).T, width).alias("v")).toPandas()
    found = found.sort_values("word")
    vectors = np.array([*found["v"]], "float64")
    share = found["frequency"].to_numpy("float64") / found["frequency"].sum()
    vectors -= share @ vectors  # what all texts have in common tells none apart
    vectors *= (HALF_WEIGHT / (HALF_WEIGHT + share))[:, None]
    return WordVectors(dict(zip(found["word"], np.round(vectors, 6).tolist())), width)
