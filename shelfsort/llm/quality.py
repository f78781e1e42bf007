"""Text quality by compression.

Two zstandard dictionaries are built, one from texts labelled good and one from texts
labelled bad. A text that compresses better with the good dictionary reads more like good
text. The difference of the two compressed sizes, relative to their sum, becomes a
probability by logistic regression on labelled texts that the dictionaries did not see.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsort.session import cut_lineage, ship_package

#: Each label is learned from about this many rows, drawn by a hash of the key.
ROWS_PER_LABEL = 3_000
#: Its dictionary is built from about this many pieces of their texts, drawn from all over them.
PIECES_PER_LABEL = 20_000
DICTIONARY_BYTES = 112_640
LEVEL = 3

_PIECE = 1_024


@dataclass(frozen=True)
class QualityModel:
    """Both dictionaries and the line from size difference to log odds."""

    good: bytes
    bad: bytes
    slope: float
    offset: float

    def score(self, text: Column) -> Column:
        """Probability, 0 to 1, that the text is good; null and empty texts get the offset's."""
        odds = F.lit(self.slope) * _gains(self.good, self.bad, text) + F.lit(self.offset)
        return 1 / (1 + F.exp(-odds))


def _gains(good: bytes, bad: bytes, text: Column) -> Column:
    @F.pandas_udf("double")
    def gains(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        compressors = _compressors(good, bad)
        for texts in batches:
            yield pd.Series([_gain(t, compressors) for t in texts], dtype="float64")

    return gains(text)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


_COMPRESSORS: dict[str, list[zstandard.ZstdCompressor]] = {}


def _compressors(*dictionaries: bytes) -> list[zstandard.ZstdCompressor]:
    key = hashlib.sha256(b"|".join(dictionaries)).hexdigest()
    if key not in _COMPRESSORS:
        _COMPRESSORS.clear()
        made = []
        for data in dictionaries:
            words = zstandard.ZstdCompressionDict(data)
            words.precompute_compress(level=LEVEL)
            made.append(zstandard.ZstdCompressor(dict_data=words, write_content_size=False, write_dict_id=False))
        _COMPRESSORS[key] = made
    return _COMPRESSORS[key]


def _gain(text: str | None, compressors: list[zstandard.ZstdCompressor]) -> float:
    """How much smaller the good dictionary makes the text, relative to both sizes.

    Long texts are compressed piece by piece: over a whole one the compressor would learn
    the text itself, and the dictionaries would stop to matter.
    """
    data = (text or "").encode()
    if not data:
        return 0.0
    pieces = [data[i : i + _PIECE] for i in range(0, len(data), _PIECE)]
    good, bad = (sum(len(c.compress(p)) for p in pieces) for c in compressors)
    return (bad - good) / (bad + good)


def _dictionary(pieces: list[bytes]) -> bytes:
    """A dictionary for texts like these; their plain text if there are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(pieces)[-DICTIONARY_BYTES:] or b"no text"


def _calibrate(gains: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a lightly damped logistic regression, by Newton's method."""
    x = np.column_stack([gains, np.ones(len(gains))])
    weights, damping = np.zeros(2), np.diag([1e-4, 1e-2])
    for _ in range(50):
        p = _sigmoid(x @ weights)
        slope = x.T @ (good - p) - damping @ weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + damping, slope)
        weights += step
        if np.abs(step).max() < 1e-9:
            break
    return float(weights[0]), float(weights[1])


def _draw(*keys: Column | str) -> Column:
    """An even number from 0 to 1 that depends on the keys alone."""
    return F.pmod(F.xxhash64(*keys), F.lit(1_000_000)) / 1e6


def _share(rows: DataFrame, wanted: int) -> Column:
    """The share of each label's rows that makes about as many as wanted."""
    counts = {r["good"]: r["count"] for r in rows.groupBy("good").count().collect()}
    return F.when(F.col("good") == 1, wanted / counts.get(1, wanted)).otherwise(wanted / counts.get(0, wanted))


def learn_quality(
    documents: DataFrame,
    labels: DataFrame,
    rows_per_label: int = ROWS_PER_LABEL,
    pieces_per_label: int = PIECES_PER_LABEL,
) -> QualityModel:
    """Learn from the text of documents (doc_id, text) with labels (doc_id, quality), 1 good and 0 bad.

    Labels are drawn evenly by a hash of doc_id. Two of three build the dictionaries, the
    third calibrates. Null or empty texts and other labels teach nothing; with no or one
    label only, every score is one half or that label's.
    """
    ship_package(documents.sparkSession)
    known = labels.select("doc_id", F.col("quality").cast("int").alias("good")).where("good IN (0, 1)")
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(3)).alias("part")
    # The draw bounds these rows, whatever the size of the corpus.
    drawn = F.broadcast(known.where(_draw("doc_id") < _share(known, rows_per_label)).select("doc_id", "good", part))
    texts = cut_lineage(documents.select("doc_id", "text").where("text != ''").join(drawn, "doc_id"))

    cut = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_PIECE}}}"), F.lit(0))
    pieces = texts.where("part != 0").select("doc_id", "good", F.posexplode(cut).alias("place", "piece"))
    taken = pieces.where(_draw("doc_id", "place", F.lit("piece")) < _share(pieces, pieces_per_label))
    sample = sorted((r["good"], r["piece"]) for r in taken.select("good", "piece").collect())
    made = [_dictionary([piece.encode() for good, piece in sample if good == label]) for label in (1, 0)]

    gains = texts.select("part", "good", _gains(*made, F.col("text")).alias("gain"))
    held = sorted(tuple(r) for r in gains.where("part = 0").select("gain", "good").collect())
    held = held or sorted(tuple(r) for r in gains.select("gain", "good").collect())
    if not held:
        return QualityModel(*made, 0.0, 0.0)
    return QualityModel(*made, *_calibrate(*np.array(held, "float64").T))
