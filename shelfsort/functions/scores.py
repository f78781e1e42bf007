"""Column expressions over class-probability arrays and feature names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def argmax(proba: Column | str) -> Column:
    """0-based index of the largest entry; the lowest index wins a tie. Null for empty."""
    p = F.col(proba) if isinstance(proba, str) else proba
    return (F.array_position(p, F.array_max(p)) - F.lit(1)).cast("int")


def top_k_hit(proba: Column | str, label: Column | str, k: int) -> Column:
    """True when the label is among the k most probable classes.

    A class j outranks the label when proba[j] > proba[label], or when they are equal and
    j > label (ties go to the higher id). A label outside the array never hits.
    """
    p = F.col(proba) if isinstance(proba, str) else proba
    y = F.col(label) if isinstance(label, str) else label
    inside = (y >= 0) & (y < F.size(p))
    py = F.try_element_at(p, y + 1)
    ahead = F.size(F.filter(p, lambda v, j: (v > py) | ((v == py) & (j > y))))
    return F.when(inside, ahead < F.lit(k)).otherwise(F.lit(False))


def feature_group(name: Column | str) -> Column:
    """Source field of a model input name: 'desc_emb_49' -> 'desc_emb', 'details_3' -> 'details'."""
    n = F.col(name) if isinstance(name, str) else name
    return F.when(
        F.instr(n, "_emb") > 0, F.concat(F.substring_index(n, "_emb", 1), F.lit("_emb"))
    ).otherwise(F.substring_index(n, "_", 1))


def run_id_from_name(name: Column | str) -> Column:
    """'YYYYMMDD_HHMMSS' when the model file name carries the run time stamp, else ''."""
    n = F.col(name) if isinstance(name, str) else name
    return F.regexp_extract(n, r"boost_best_model_(\d{8}_\d{6})\.pkl", 1)


def run_id_from_time(ts: Column | str) -> Column:
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(t, "yyyyMMdd_HHmmss")
