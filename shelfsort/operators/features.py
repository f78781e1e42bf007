"""The feature job: raw product records to 201 model inputs.

Inputs per record: scaled log price (1), sparse principal components of the attribute
presence flags (50), and three reduced text vectors of 50 components each (title raw;
bullet points and description joined and cleaned).

Text encoding. Texts go through a token-hashing encoder built from Spark ML's
JVM transformers (``RegexTokenizer`` -> ``HashingTF`` -> IDF weights -> ``Normalizer``):
each text becomes an L2-normalized, IDF-weighted bag of hashed tokens (the IDF weights
are fitted once per field). It is a deterministic, offline substitute
for a pretrained transformer and has different semantics.

Fitting reads only aggregated statistics (price bounds, the attribute vocabulary, Gram
matrices), all sized by features; the fitted state is a small JSON document saved with
the model and reused unchanged when scoring.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF, Normalizer, RegexTokenizer
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsort.functions.price import PriceScaler
from shelfsort.functions.text import clean_text, join_text
from shelfsort.operators import attributes as attr
from shelfsort.operators import linalg

TEXT_FIELDS = [("title", "title_emb"), ("features", "features_emb"), ("description", "desc_emb")]
TOKEN_PATTERN = r"[^\p{L}\p{N}]+"


def feature_names(k: int = 50) -> list[str]:
    names = ["price_log_norm"] + [f"details_{i}" for i in range(k)]
    for _, prefix in TEXT_FIELDS:
        names += [f"{prefix}_{i}" for i in range(k)]
    return names


def text_inputs(df: DataFrame) -> list[Column]:
    """title raw; bullet points and description joined and cleaned. Null text becomes ''."""
    return [F.coalesce(F.col("title"), F.lit("")).alias("title"),
            F.coalesce(clean_text(join_text("features")), F.lit("")).alias("features"),
            F.coalesce(clean_text(join_text("description")), F.lit("")).alias("description")]


class HashingTextEncoder:
    """Bag of hashed tokens (lower-cased letter/number runs), IDF-weighted per field and
    L2-normalized, as array<float>. The IDF weights are fitted once (Spark ML ``IDF``)."""

    def __init__(self, num_features: int = 1024, idf: dict | None = None):
        self.num_features = num_features
        self.idf = idf or {}

    def counted(self, df: DataFrame, text_cols: list[str]) -> DataFrame:
        """Texts replaced by their token counts, which the other methods take as well."""
        for c in text_cols:
            df = self._tf(df, c).drop(c).withColumnRenamed("__tf", c)
        return df

    def _tf(self, df: DataFrame, text_col: str) -> DataFrame:
        if isinstance(df.schema[text_col].dataType, VectorUDT):
            return df.withColumn("__tf", F.col(text_col))
        tok = RegexTokenizer(inputCol=text_col, outputCol="__tok", pattern=TOKEN_PATTERN, gaps=True,
                             toLowercase=True, minTokenLength=1)
        tf = HashingTF(inputCol="__tok", outputCol="__tf", numFeatures=self.num_features)
        return tf.transform(tok.transform(df)).drop("__tok")

    def fit(self, df: DataFrame, text_cols: list[str]) -> "HashingTextEncoder":
        idf = {}
        for c in text_cols:
            model = IDF(inputCol="__tf", outputCol="__w").fit(self._tf(df.select(c), c))
            idf[c] = [float(v) for v in model.idf.toArray()]
        return HashingTextEncoder(self.num_features, idf)

    def vectors(self, df: DataFrame, text_col: str, out_col: str, field: str | None = None) -> DataFrame:
        """Adds the text as a sparse vector."""
        out = self._tf(df, text_col)
        weights = self.idf.get(field or text_col)
        src = "__tf"
        if weights is not None:
            out = ElementwiseProduct(scalingVec=Vectors.dense(weights), inputCol="__tf",
                                     outputCol="__tfidf").transform(out)
            src = "__tfidf"
        return Normalizer(inputCol=src, outputCol=out_col, p=2.0).transform(out).drop("__tf", "__tfidf")

    def encode(self, df: DataFrame, text_col: str, out_col: str, field: str | None = None) -> DataFrame:
        """Adds the text as an array of floats."""
        out = self.vectors(df, text_col, "__vec", field)
        return out.withColumn(out_col, vector_to_array("__vec", "float32")).drop("__vec")

    def to_dict(self) -> dict:
        return {"kind": "hashing", "num_features": self.num_features, "idf": self.idf}


def encoder_from_dict(d: dict) -> HashingTextEncoder:
    return HashingTextEncoder(d["num_features"], d["idf"])


def encode_texts(df: DataFrame, encoder, keep: list[str]) -> DataFrame:
    """keep..., title_vec, features_vec, description_vec."""
    x = df.select(*keep, *text_inputs(df))
    for field, _ in TEXT_FIELDS:
        x = encoder.encode(x, field, f"{field}_vec", field)
    return x.drop(*[f for f, _ in TEXT_FIELDS])


class FeatureModel:
    """Fitted state of the feature job (bounds, vocabulary, projections)."""

    def __init__(self, state: dict):
        self.state = state
        self.k = state["k"]
        self.names = feature_names(self.k)

    @staticmethod
    def fit(df: DataFrame, k: int = 50, alpha: float = 1.0, encoder=None) -> "FeatureModel":
        """Fit every transform on ``df``. Only the texts' token counts, the attribute bag and
        the price are kept, cached once for the fitting passes and released after."""
        fields = [f for f, _ in TEXT_FIELDS]
        encoder = encoder or HashingTextEncoder()
        src = encoder.counted(df.select(*text_inputs(df), "details", "price"), fields).persist()
        try:
            encoder = encoder.fit(src, fields)
            scaler = PriceScaler.fit(src)
            vocab = attr.attribute_vocabulary(src)
            state: dict = {"k": k, "price": scaler.to_dict(), "vocab": vocab, "encoder": encoder.to_dict()}
            if vocab:
                present = attr.with_presence_vector(src.select("details"), vocab, "p")
                projection, mean = linalg.fit_sparse_pca(present, "p", len(vocab), k, alpha)
                state["pca_mean"], state["pca_proj"] = mean.tolist(), projection.tolist()
            state["svd"] = {}
            for field in fields:
                xtx, _, n = linalg.gram(encoder.vectors(src.select(field), field, "v"), "v")
                state["svd"][field] = linalg.top_right_singular_vectors(xtx, n, k).tolist()
        finally:
            src.unpersist()
        return FeatureModel(state)

    def transform(self, df: DataFrame, keep: list[str]) -> DataFrame:
        """keep... plus ``features`` (array<float> of the 201 inputs; NaN = missing price)."""
        s = self.state
        k = self.k
        scaler = PriceScaler.from_dict(s["price"])
        encoder = encoder_from_dict(s["encoder"])
        x = df.select(*keep, "details", scaler.column("price").alias("__price"), *text_inputs(df))
        details = F.array_repeat(F.lit(0.0).cast("float"), k)
        if s["vocab"]:
            x = attr.with_presence_vector(x, s["vocab"], "__pres")
            details = linalg.project_sparse("__pres", np.asarray(s["pca_proj"]), k, np.asarray(s["pca_mean"]))
        x = x.withColumn("__details", details)
        parts = []
        for field, _ in TEXT_FIELDS:
            x = encoder.vectors(x, field, f"__{field}_vec", field)
            v = np.asarray(s["svd"][field])
            matrix = v.T if v.size else np.zeros((encoder.num_features, 0))
            parts.append(linalg.project_sparse(f"__{field}_vec", matrix, k))
        price = F.array(F.coalesce(F.col("__price"), F.lit(float("nan")).cast("float")))
        feats = F.concat(price, F.col("__details"), *parts)
        return x.select(*keep, feats.alias("features"))

    def to_json(self) -> str:
        return json.dumps(self.state)

    @staticmethod
    def from_json(text: str) -> "FeatureModel":
        return FeatureModel(json.loads(text))


def wide_features(df: DataFrame, names: list[str], keep: list[str]) -> DataFrame:
    """One column per model input (null for a missing price), in a single projection."""
    cols = [F.col("features")[i].alias(n) for i, n in enumerate(names)]
    cols[0] = F.when(F.isnan(F.col("features")[0]), F.lit(None).cast("float")).otherwise(
        F.col("features")[0]).alias(names[0])
    return df.select(*keep, *cols)
