"""The corpus operators as jobs over a folder of tables.

Each job reads ``<tables_dir>/<table>.parquet`` whole and returns one row per document, page
or query, with digests in place of long results.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsort.llm import (
    byte_bpe, decontamination, language, line_dedup, nearest, packing, personal_data, phrases, quality, simhash,
    url_filter, whitening,
)
from shelfsort.session import work_path

RANKS = "byte_bpe_50k.tiktoken"
VOCABULARY = "byte_bpe_50k.json"
URL_RULES = [
    url_filter.Rule("net/", "block"),
    url_filter.Rule("example.net/en/", "allow"),
    url_filter.Rule("example.com/de/", "block"),
    url_filter.Rule("org/fr/", "allow"),
]


def _read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def _fold(key: str, folds: int) -> Column:
    """A fold that depends on the key alone, so that held-out rows stay held out."""
    return F.crc32(F.col(key).cast("string")) % folds


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest doc_id among its near-duplicates."""
    found = simhash.near_duplicates(_read(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learned from two thirds of the labelled ones."""
    documents = _read(spark, tables_dir, "documents")
    held_out = _fold("doc_id", 3) == 1
    model = language.learn_languages(documents.where(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"), model.predict(F.col("text")).alias("found")).select(
        "doc_id", "held_out", "found.*"
    )


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of each document, and digests of its token ids and of what they decode to."""
    tokenizer = byte_bpe.Tokenizer(spark, RANKS)
    encoded = _read(spark, tables_dir, "documents").select("doc_id", tokenizer.round_trip(F.col("text")).alias("found"))
    return encoded.select("doc_id", "found.*").select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors for every fiftieth one."""
    vectors = _read(spark, tables_dir, "embeddings")
    return nearest.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page may be used, by rule or by its host's standing."""
    return url_filter.judge_pages(_read(spark, tables_dir, "pages"), URL_RULES)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each benchmark item that a document quotes, with the edits between them."""
    hits = decontamination.benchmark_hits(_read(spark, tables_dir, "benchmark"), F.col("text"))
    found = _read(spark, tables_dir, "documents").select("doc_id", hits.alias("hits"))
    return found.select("doc_id", F.inline("hits"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document has and loses, and a digest of what it keeps."""
    documents = _read(spark, tables_dir, "documents").select("doc_id", "text")
    kept = line_dedup.with_kept_lines(documents, line_dedup.dropped_lines(documents), "kept")
    n_lines = F.size(line_dedup.lines_of(F.col("text"))).cast("long")
    return kept.select(
        "doc_id",
        n_lines.alias("n_lines"),
        (n_lines - F.size("kept")).alias("n_dropped"),
        F.sha2(F.array_join("kept", "\n"), 256).alias("kept_sha256"),
    )


def counted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of each document with its source and language, stored for the store of totals to take in."""
    tokenizer = byte_bpe.Tokenizer(spark, RANKS)
    counted = _read(spark, tables_dir, "documents").select(
        "doc_id", "source", "lang", F.lit(tokenizer.version).alias("tokenizer"), tokenizer.count(F.col("text")).alias("n_tokens")
    )
    path = work_path(spark, "counted-documents")
    counted.write.parquet(path)
    return spark.read.parquet(path)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: plain finds by kind, their digest, and all spans."""
    found = _read(spark, tables_dir, "documents").select(
        "doc_id", personal_data.find_personal_data(spark, F.col("text")).alias("found")
    )
    plain = F.filter("found", lambda s: ~s["disguised"])

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    return found.select(
        "doc_id",
        *[count(kind) for kind in personal_data.KINDS],
        F.sha2(listed(plain), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document, learned from three quarters of the labels."""
    documents = _read(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _read(spark, tables_dir, "labels").select("doc_id", "quality").where("quality IS NOT NULL")
    held_out = _fold("doc_id", 4) == 2
    model = quality.learn_quality(documents, labels.where(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score")).select(
        "*", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def frequent_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's 2,000 phrases whose words keep closest company."""
    return phrases.collocations(_read(spark, tables_dir, "documents"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 16 whitened components of each vector."""
    return whitening.whitened(_read(spark, tables_dir, "embeddings"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which training sequence of 1,024 tokens each document is in, and where; ids as a checksum."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    pieces = packing.packed_pieces(_read(spark, tables_dir, "documents"), path)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
