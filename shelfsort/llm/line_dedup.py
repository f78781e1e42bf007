"""Drop lines that many documents share from all of them but one.

Only hashes of lines travel, never their text. They are range-partitioned and sorted by
hash, then document, so that the first occurrence of a line streams past before the
others, which are marked as dropped. The marks come back as one compressed bitmap for each
document that loses lines: a map from the number of a 64-line word to its bits.

A line that a third of all documents share doesn't end up in one task. Each hash is first
sorted in SALTS parts, where all but the first few occurrences can be judged already; only
those few meet again by hash alone.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Shorter lines (headings, list items, single words) may repeat freely.
SHORTEST_LINE = 40
#: A line is boilerplate if at least this many documents hold it.
DOCUMENTS = 5
SALTS = 64

_BLANK = " \t\n\x0b\x0c\r"


def _stripped(line: Column) -> Column:
    return F.trim(line, F.lit(_BLANK))


def line_key(line: Column) -> Column:
    """What makes two lines the same: the line without blanks around it, A-Z in lower case."""
    return F.translate(_stripped(line), ascii_uppercase, ascii_lowercase)


def lines_of(text: Column) -> Column:
    """A null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _version() -> Column:
    """Tells apart rows that share a doc_id but not their text."""
    return F.xxhash64("text").alias("version")


def dropped_lines(
    documents: DataFrame, shortest_line: int = SHORTEST_LINE, min_documents: int = DOCUMENTS, salts: int = SALTS
) -> DataFrame:
    """``doc_id``, ``version`` and ``dropped``, a map from i to the bits of lines 64 i to 64 i + 63.

    Lines stay in the largest doc_id that holds them, all of them if it repeats them.
    Documents that lose nothing have no row. Rows that repeat a doc_id and its text are one
    document, with another text they are another; rows without doc_id are left alone.
    """
    lines = (
        documents.where("doc_id IS NOT NULL")
        .select("doc_id", _version(), lines_of(F.col("text")).alias("lines"))
        .select("doc_id", "version", F.posexplode("lines").alias("line", "text"))
        .where(F.length(_stripped(F.col("text"))) >= shortest_line)
        .select("doc_id", "version", "line", line_key(F.col("text")).alias("key"))
    )
    held = lines.groupBy(
        F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("more"), "doc_id", "version"
    ).agg(F.collect_list(F.col("line")).alias("lines"))

    def judged(rows: DataFrame, *keys: str) -> DataFrame:
        """Adds whether enough documents of the group hold the line, and whether this one comes first.

        Looking a few rows up and down is enough to tell, so that no group is held in memory.
        """
        order = Window.partitionBy(*keys).orderBy(F.desc("doc_id"), "version")
        near = order.rowsBetween(1 - min_documents, min_documents - 1)
        return rows.withColumns(
            {"shared": F.sum("weight").over(near) >= min_documents, "first": F.row_number().over(order) == 1}
        )

    part = ("hash", "more", "salt")
    salted = held.withColumns({"salt": F.pmod(F.xxhash64("doc_id"), F.lit(salts)), "weight": F.lit(1)})
    streamed = judged(salted.repartitionByRange(*part), *part)
    settled = F.col("shared") & ~F.col("first")
    # The first of a part that is enough by itself stands for the whole part. Rows that are
    # settled go their own ways.
    again = streamed.select(
        "hash", "more", "doc_id", "version", "lines", settled.alias("settled"),
        F.when(settled, F.xxhash64("doc_id", "version")).alias("own"),
        F.when(F.col("shared"), min_documents).otherwise(1).alias("weight"),
    )
    dropped = judged(again, "hash", "more", "own").where(F.col("settled") | (F.col("shared") & ~F.col("first")))
    return (
        dropped.select("doc_id", "version", F.explode("lines").alias("line"))
        .groupBy("doc_id", "version", F.expr("cast(line div 64 as int)").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, line % 64)")).alias("bits"))
        .groupBy("doc_id", "version")
        .agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))
    )


def with_kept_lines(documents: DataFrame, dropped: DataFrame, name: str = "kept_lines") -> DataFrame:
    """The documents with an array of the lines that ``dropped`` leaves them, in order."""
    own = "_".join(["marks", *documents.columns])  # a name that no column has
    marks = dropped.select(F.struct("*").alias(own))
    joined = documents.join(
        marks, (documents["doc_id"] == marks[own]["doc_id"]) & (F.xxhash64(documents["text"]) == marks[own]["version"]), "left"
    )
    bits = F.col(own)["dropped"]
    kept = F.filter(
        lines_of(F.col("text")),
        lambda _, i: F.coalesce(F.getbit(bits[F.floor(i / 64).cast("int")], i % 64), F.lit(0)) == 0,
    )
    whole = F.when(bits.isNull(), lines_of(F.col("text"))).otherwise(kept)
    return joined.withColumn(name, whole).drop(own)
