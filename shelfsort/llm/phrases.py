"""Phrases whose words occur together far more often than their parts would by chance.

Only the longest windows are counted: each word with the words that follow it in the same
piece of text, padded at the end. Sums over ever shorter beginnings of the windows (a SQL
ROLLUP) are then the counts of all shorter phrases.

Most windows of natural text are unique and would be shuffled for nothing. So a first pass
counts the phrases at every word in a table of fixed size, by hash. A window ends where its
beginning gets to a place that stays below the least count asked for: nothing longer can be
frequent. Phrases that share a place only make windows longer than needed, so all counts that
are returned are exact. The table tells rare phrases well up to about PLACES * least / 16
words; beyond that, ask for a higher least count or more places, or more windows travel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfsort.session import ship_package, work_path

LONGEST = 5
LEAST = 100
TOP = 2_000

#: Places in the table of phrase counts, and how many of them travel as one row.
PLACES = 1 << 25
_CHUNK = 1 << 16
#: Texts are cut into words about so many bytes at a time; a longer text is taken whole.
_BYTES_AT_ONCE = 1 << 21
#: A task sums up its windows whenever it has so many.
_WINDOWS_AT_ONCE = 500_000
_SALTS = 64

_SPACE, _STOP = 32, 10
_CHARS = np.arange(256, dtype="uint8")
_CHARS[ord("A") : ord("Z") + 1] += 32
_CHARS[9] = _SPACE
_CHARS[[*b".,;:!?\n\x0b\x0c\r"]] = _STOP


class _Words:
    """The words of some texts: a dictionary, and each word's code, text and whether the next belongs to its piece."""

    def __init__(self, texts: pa.Array):
        offsets = np.frombuffer(texts.buffers()[1], "int32")[texts.offset : texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        chars = _CHARS[np.frombuffer(data, "uint8")[offsets[0] : offsets[-1]] if data else np.zeros(0, "uint8")]
        first = offsets[:-1] - offsets[0]
        inside = (chars != _SPACE) & (chars != _STOP)
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        here = first[first < len(chars)]
        starts[here] = inside[here]
        at = np.flatnonzero(starts)
        ends = np.append(np.cumsum(inside, dtype="int32")[at] - 1, inside.sum()).astype("int32")
        words = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(ends), pa.py_buffer(chars[inside])])
        coded = words.dictionary_encode()
        self.dictionary, self.codes = coded.dictionary, coded.indices.to_numpy(zero_copy_only=False)
        self.text = np.searchsorted(first, at, "right") - 1
        stops = np.cumsum(chars == _STOP, dtype="int32")[at]
        self.goes_on = np.zeros(len(at), bool)
        self.goes_on[:-1] = (stops[1:] == stops[:-1]) & (self.text[1:] == self.text[:-1])

    def places(self, langs: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For phrases of 1 word, 2 words and so on: the words they start at, and where they are counted.

        ``langs`` has a hash for each text. Words may be left out of the longer phrases by sending those to go on with.
        """
        words = pd.util.hash_array(np.array([*self.dictionary.to_pylist(), b""], object), categorize=False)[self.codes]
        starts, hashes = np.arange(len(words)), words ^ langs[self.text]
        for length in range(1, longest + 1):
            with np.errstate(over="ignore"):
                hashes = (hashes ^ hashes >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
            wanted = yield starts, (hashes >> np.uint64(65 - PLACES.bit_length())).astype("int64")
            more = self.goes_on[starts + length - 1]
            if wanted is not None:
                more &= wanted
            starts, hashes = starts[more], hashes[more] + words[starts[more] + length]


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Words, pa.Array, np.ndarray]]:
    """Words, languages and the languages' hashes, a few texts at a time."""
    for batch in batches:
        langs, texts = batch.column("lang"), batch.column("text")
        sizes = np.cumsum(np.diff(np.frombuffer(texts.buffers()[1], "int32")[texts.offset : texts.offset + len(texts) + 1]))
        start = 0
        while start < len(texts):
            done = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, done + _BYTES_AT_ONCE, "right")))
            part = langs.slice(start, stop - start)
            yield _Words(texts.slice(start, stop - start)), part, pd.util.hash_array(np.array(part.to_pylist(), object))
            start = stop


def _frequent_places(texts: DataFrame, longest: int, least: int) -> np.ndarray:
    """For each place, whether the phrases counted there come to ``least`` in all, as bits."""
    step = 1 << 15

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # No partition needs to tell more than that it has enough by itself.
        counts = np.zeros(PLACES, np.min_scalar_type(least + step))
        for words, _, langs in _parts(batches):
            for _, places in words.places(langs, longest):
                for i in range(0, len(places), step):
                    some = places[i : i + step]
                    np.add.at(counts, some, 1)
                    counts[some] = np.minimum(counts[some], least)
        chunks = counts.astype(np.min_scalar_type(least)).reshape(-1, _CHUNK)
        for i in np.flatnonzero(chunks.any(axis=1)):
            yield pa.RecordBatch.from_pydict({"chunk": pa.array([i], "int32"), "counts": [chunks[i].tobytes()]})

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch["chunk"], batch["counts"]):
                total = sums.setdefault(chunk, np.zeros(_CHUNK, "int64"))
                total += np.frombuffer(counts, np.min_scalar_type(least))
        yield pd.DataFrame({"chunk": [*sums], "enough": [np.packbits(s >= least).tobytes() for s in sums.values()]})

    counted = texts.mapInArrow(count, "chunk int, counts binary").repartition("chunk")
    enough = np.zeros((PLACES // _CHUNK, _CHUNK // 8), "uint8")
    for row in counted.mapInPandas(add_up, "chunk int, enough binary").collect():
        enough[row["chunk"]] = np.frombuffer(row["enough"], "uint8")
    return enough.ravel()


def _windows(texts: DataFrame, longest: int, least: int) -> DataFrame:
    """``lang``, ``w1`` to the longest and ``n``: how often the windows occur, as far as they may be frequent.

    The window of a word that is too rare is all padding.
    """
    columns = [f"w{i + 1}" for i in range(longest)]
    enough = texts.sparkSession.sparkContext.broadcast(_frequent_places(texts, longest, least))

    def held(places: np.ndarray) -> np.ndarray:
        return (enough.value[places >> 3] >> (7 - (places & 7)).astype("uint8") & 1).astype(bool)

    def windows(words: _Words, langs: pa.Array, hashes: np.ndarray) -> pa.Table:
        size = np.zeros(len(words.codes), "int8")
        phrases = words.places(hashes, longest)
        starts, places = next(phrases)
        for length in range(1, longest + 1):
            frequent = held(places)
            size[starts[frequent]] = length
            if length < longest:
                starts, places = phrases.send(frequent)
        coded = langs.dictionary_encode()
        window = {"lang": coded.indices.take(pa.array(words.text))}
        for i, column in enumerate(columns):
            window[column] = pa.array(np.append(words.codes[i:], words.codes[:i]), mask=size <= i)
        found = pa.table(window).group_by(["lang", *columns], use_threads=False).aggregate([([], "count_all")])
        names = words.dictionary.cast(pa.string())
        named = [names.take(found[column].combine_chunks()) for column in columns]
        return pa.table([coded.dictionary.take(found["lang"].combine_chunks()), *named, found["count_all"]], ["lang", *columns, "n"])

    def summed(tables: list[pa.Table]) -> pa.Table:
        sums = pa.concat_tables(tables).group_by(["lang", *columns], use_threads=False).aggregate([("n", "sum")])
        return sums.rename_columns(["lang", *columns, "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[pa.Table] = []
        for words, langs, hashes in _parts(batches):
            found.append(windows(words, langs, hashes))
            if sum(map(len, found)) > _WINDOWS_AT_ONCE:
                found = [summed(found)]
                if len(found[0]) > _WINDOWS_AT_ONCE / 2:
                    yield from found.pop().to_batches()
        if found:
            yield from summed(found).to_batches()

    return texts.mapInArrow(count, ", ".join(f"{c} string" for c in ["lang", *columns]) + ", n long")


def phrase_counts(documents: DataFrame, longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """``lang``, ``words`` and ``n`` of every phrase of up to ``longest`` words that occurs ``least`` times.

    Texts are lower-cased (A-Z only) and end a piece at punctuation and line breaks; phrases don't
    span pieces. The row without words counts all words of the language. A null language is
    ``und``, a null text has no words.
    """
    ship_package(documents.sparkSession)
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    columns = [f"w{i + 1}" for i in range(longest)]
    windows = _windows(texts, longest, least).groupBy("lang", *columns).agg(F.sum("n").alias("n"))
    sums = windows.rollup("lang", *columns).agg(F.sum("n").alias("n"), F.grouping_id().alias("summed"))
    # The last columns are summed over: none for the longest phrases, all for the language's words.
    last: Column = F.lit(True)
    for i, column in enumerate(columns):
        last = F.when(F.col("summed") == 2 ** (longest - 1 - i) - 1, F.col(column).isNotNull() & (F.col("n") >= least)).otherwise(last)
    return sums.where(last & (F.col("summed") < 2**longest)).select("lang", F.array_compact(F.array(*columns)).alias("words"), "n")


def collocations(
    documents: DataFrame, longest: int = LONGEST, least: int = LEAST, top: int = TOP, inside_percent: int = 100
) -> DataFrame:
    """Each language's ``top`` phrases: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    A phrase of a occurrences, cut in two parts of l and r, scores floor(1000 a n / (l r)) among the
    language's n words. The cut that scores lowest counts, the first of equal ones. Phrases go
    if a longer one around them has at least ``inside_percent`` of their occurrences. Higher scores come
    first, then more frequent phrases, then phrases in byte order. Without texts there are no rows.
    """
    spark = documents.sparkSession
    path = work_path(spark, "phrase-counts")
    phrase_counts(documents, longest, least).select(
        "lang", "words", F.array_join("words", " ").alias("phrase"), "n"
    ).write.parquet(path)
    counted = spark.read.parquet(path)
    phrases = counted.where(F.size("words") > 0)
    candidates = phrases.where(F.size("words") > 1).withColumnRenamed("n", "a")

    def part(start: Column, size: Column) -> Column:
        return F.array_join(F.slice("words", start, size), " ")

    cut, size = F.col("cut"), F.size("words")
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", part(F.lit(1), cut).alias("left"), part(cut + 1, size - cut).alias("right")
    )
    # One language may have most phrases, so each is dealt to several tasks.
    salt = F.pmod(F.xxhash64("phrase"), F.lit(_SALTS)).alias("salt")
    salts = F.array(*[F.lit(i).cast("long") for i in range(_SALTS)])
    total = counted.where(F.size("words") == 0).select("lang", "n", F.explode(salts).alias("salt"))
    scored = (
        cuts.join(phrases.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
        .join(phrases.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
        .select("*", salt).join(total, ["lang", "salt"])
        .withColumn("score", F.expr("CAST(1000 * a AS DECIMAL(19)) * CAST(n AS DECIMAL(19)) DIV (CAST(l AS DECIMAL(19)) * CAST(r AS DECIMAL(19)))"))
        .groupBy("lang", "salt", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    )

    starts = F.sequence(F.lit(1), size - 1)
    inner = F.flatten(F.transform(starts, lambda i: F.transform(F.sequence(F.lit(2), size - i + 1), lambda k: part(i, k))))
    around = (
        candidates.where(size > 2).select("lang", F.col("phrase").alias("longer"), "a", F.explode(F.array_distinct(inner)).alias("phrase"))
        .where("phrase != longer").groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    )
    kept = scored.join(around, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("around") < inside_percent * F.col("a"), F.lit(True))
    )
    order = [F.desc("score"), F.desc("a"), "phrase"]
    flat = kept.select("lang", "salt", "phrase", "a", "best.l", "best.r", "n", "best.score")
    first = flat.withColumn("place", F.row_number().over(Window.partitionBy("lang", "salt").orderBy(*order))).where(F.col("place") <= top)
    return (
        first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
