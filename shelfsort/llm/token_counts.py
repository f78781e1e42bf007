"""Token totals by source, language and tokenizer, kept up to date from changes.

A store is a folder of batches. A batch holds, per group, what it adds to the totals:
inserted documents count plus their tokens, deleted ones minus, revised ones both. Totals
are sums over batches, so a change costs what the change is, not what the corpus is. A
batch lies under its own name, each commit of it in a folder of its own, and only its last finished
commit counts. So a job that failed halfway or ran twice leaves right totals.
"""

from __future__ import annotations

import re
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsort.session import path_exists

GROUP = ("source", "lang", "tokenizer")
_DELTAS = "source string, lang string, tokenizer string, documents long, tokens long"


def signed_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of (source, lang, tokenizer, n_tokens, sign) that turn ``before`` into ``after``.

    Both hold counted documents: (doc_id, source, lang, tokenizer, n_tokens). Documents
    only in ``after`` are inserted, only in ``before`` deleted; what stays the same adds up
    to nothing when it is committed, so either may hold whole tables or only what changed.
    """
    signed = [df.select(*GROUP, "n_tokens", F.lit(sign).alias("sign")) for df, sign in ((before, -1), (after, 1))]
    return signed[0].unionByName(signed[1])


def inserts(counted: DataFrame) -> DataFrame:
    """Changes that only insert."""
    return counted.select(*GROUP, "n_tokens", F.lit(1).alias("sign"))


def commit_batch(changes: DataFrame, store: str, batch: str) -> None:
    """Add signed changes to the store's totals as the batch of this name, once however often.

    Null sources and languages are groups of their own; a null count is no tokens.
    """
    if not re.fullmatch(r"[\w-]+", batch):
        raise ValueError(f"a batch's name has letters, digits, _ and - only: {batch!r}")
    sign = F.col("sign").cast("long")
    deltas = changes.groupBy(*GROUP).agg(
        F.sum(sign).alias("documents"), F.coalesce(F.sum(sign * F.col("n_tokens")), F.lit(0)).cast("long").alias("tokens")
    )
    # A commit without changes must be seen as well, hence the row that changes nothing.
    nothing = changes.sparkSession.createDataFrame([(None, None, None, 0, 0)], _DELTAS)
    kept = deltas.where("documents != 0 OR tokens != 0").unionByName(nothing)
    kept.write.parquet(f"{store}/batch={batch}/commit={time.time_ns()}")


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens of each group over all batches; groups that ran empty are left out."""
    if not path_exists(spark, store):
        return spark.createDataFrame([], _DELTAS)
    stored = spark.read.schema(_DELTAS + ", batch string, commit long").parquet(store)
    last = stored.groupBy("batch").agg(F.max("commit").alias("commit"))
    summed = stored.join(last, ["batch", "commit"]).groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return summed.where("documents != 0 OR tokens != 0")
