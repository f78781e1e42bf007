"""Column-level reshaping: name normalization, widening and column selection.

All of these are single projections planned by Catalyst; only column names (schema
metadata) are handled on the driver.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfsort.operators.attributes import merged_attributes


def normalized(name: str) -> str:
    """Lower-case, then each character outside ASCII a-z and 0-9 becomes '_'."""
    return re.sub(r"[^a-z0-9]", "_", name.lower())


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its normalized name in one projection."""
    return df.toDF(*[normalized(c) for c in df.columns])


def wide_attributes(df: DataFrame, names: list[str], col: str = "details", prefix: str = "details_",
                    keep: list[str] | None = None) -> DataFrame:
    """One string column per merged attribute name (prefix + name), null when absent."""
    keep = keep if keep is not None else [c for c in df.columns if c != col]
    merged = F.map_from_entries(merged_attributes(col))
    x = df.select(*keep, merged.alias("__m"))
    return x.select(*keep, *[F.try_element_at(F.col("__m"), F.lit(n)).alias(prefix + n) for n in names])


def select_columns(df: DataFrame, numeric: bool = False, prefix: str | None = None,
                   contains: str | None = None) -> DataFrame:
    """Columns that are numeric, start with ``prefix`` or contain ``contains``."""
    picked = []
    for f in df.schema.fields:
        if numeric and not isinstance(f.dataType, T.NumericType):
            continue
        if prefix is not None and not f.name.startswith(prefix):
            continue
        if contains is not None and contains not in f.name:
            continue
        picked.append(f.name)
    return df.select(*picked)


def array_to_columns(df: DataFrame, col: str, prefix: str, n: int, keep: list[str] | None = None) -> DataFrame:
    """Widen an array (or ML vector) column into prefix_0 .. prefix_{n-1}; null past its end."""
    from pyspark.ml.functions import vector_to_array
    from pyspark.ml.linalg import VectorUDT
    keep = keep if keep is not None else [c for c in df.columns if c != col]
    src = F.col(col)
    if isinstance(df.schema[col].dataType, VectorUDT):
        src = vector_to_array(src)
    return df.select(*keep, *[F.try_element_at(src, F.lit(i + 1)).alias(f"{prefix}_{i}") for i in range(n)])
