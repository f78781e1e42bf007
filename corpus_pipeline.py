"""From raw documents to token ids: five stages over the documents table.

Each stage takes (spark, docs, sf_dir) and returns what the next one works on. ``run`` applies
them in order, writing every stage's result to the session's shared folder and reading it
back, so that a lost executor repeats a part of one stage at most.

Every row of documents goes through, with or without doc_id; extra columns are carried along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsort.llm import byte_bpe, decontamination, language, line_dedup, simhash
from shelfsort.session import work_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give each document the language of its text; those in no known language are dropped.

    Where two languages fit equally well, the given ``lang`` decides. Null texts, texts without letters and texts that
    neither tells the language of go. If there are no labelled texts to learn from, all texts with letters stay as they are.
    """
    judged = "_".join(["judged", *docs.columns])  # a name that no column has
    found = docs.where(F.col("text").rlike(r"\p{L}")).withColumn(judged, language.learn_languages(docs).predict(F.col("text")))
    name, score = F.col(judged)["lang_pred"], F.col(judged)["score"]
    lang = F.when(score > 0, name).otherwise(F.col("lang"))
    return found.withColumn("lang", lang).where((name == language.UNKNOWN) | F.col("lang").isNotNull()).select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave long lines that many documents share in one of them; documents left blank go."""
    lines = "_".join(["kept", *docs.columns])  # a name that no column has
    kept = line_dedup.with_kept_lines(docs, line_dedup.dropped_lines(docs), lines)
    texts = kept.withColumn("text", F.array_join(lines, "\n")).withColumn("n_chars", F.length("text").cast("long"))
    return texts.select(*docs.columns).where(F.trim("text", F.lit(" \t\n\x0b\x0c\r")) != "")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: one with the smallest doc_id, if any has one.

    Ids may be missing or repeated, so each row gets a number, which is stored with it to stay the same.
    """
    path = work_path(spark, "numbered-documents")
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")).write.parquet(path)
    numbered = spark.read.parquet(path)
    key = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id", "row")
    groups = simhash.near_duplicates(numbered.select(key.alias("doc_id"), "doc.text"))
    others = groups.where("doc_id.row != component_id.row").select("doc_id.row")
    return numbered.join(others, "row", "left_anti").select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return docs.where(F.size(decontamination.benchmark_hits(benchmark, F.col("text"))) == 0)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text, packed as little-endian unsigned 32-bit integers."""
    tokenizer = byte_bpe.Tokenizer(spark, "byte_bpe_50k.tiktoken")
    encoded = docs.select("doc_id", "lang", "source", tokenizer.encode(F.col("text")).alias("ids"))
    return encoded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("language", keep_known_languages),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``<sf_dir>/documents.parquet``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
