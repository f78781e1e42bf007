"""Jobs over the training-run log: the runs table, the latest run and search settings."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsort.operators.sampling import draw_hash
from shelfsort.sources import runs as runlog
from shelfsort.sources.runs import PARAM_TYPES
from shelfsort.sources.tables import read_table


def runs_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runlog.runs_table(read_table(spark, tables_dir, "model_runs"))


_RUN_ID = ("coalesce(regexp_extract(model_file, 'boost_best_model_([0-9]{8}_[0-9]{6})\\.pkl', 1), '')")


def _num(name: str, typ: str) -> str:
    raw = f"json_extract(best_params, '$.{name}')"
    return (f"CASE WHEN json_type({raw}) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') "
            f"THEN ({raw})::DOUBLE::{typ.upper()} END")


RUNS_TABLE_SQL = ("SELECT model_file, " + _RUN_ID + " AS run_id, best_cv_score, " +
                  ", ".join(f"{_num(n, t)} AS {n}" for n, t in PARAM_TYPES) +
                  ", train_rows FROM model_runs")


def latest_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs = read_table(spark, tables_dir, "model_runs")
    runlog.latest_run_row(runs)  # fails on an empty log
    return runlog.latest_run(runs)


LATEST_RUN_SQL = (f"SELECT model_file, {_RUN_ID} AS run_id, training_date, best_cv_score FROM model_runs "
                  "ORDER BY run_id DESC, model_file DESC LIMIT 1")


def search_grid(runs: DataFrame) -> DataFrame:
    """Every setting of the latest run's grid, with its 0-based position in grid order.

    The grid is the product of seven candidate lists; position i is decoded in mixed
    radix (the last name varies fastest), so no join is needed to enumerate it.
    """
    latest = runlog.latest_run(runs).select("model_file")
    grid = runs.join(latest, "model_file", "left_semi").limit(1).select(
        F.from_json("grid_search_params", "map<string,array<double>>").alias("g"))
    names = [n for n, _ in PARAM_TYPES]
    lists = [F.coalesce(F.col("g")[n], F.array().cast("array<double>")) for n in names]
    sizes = [F.size(lst) for lst in lists]
    total = sizes[0]
    for s in sizes[1:]:
        total = total * s
    x = grid.select(*[lst.alias(f"l_{n}") for n, lst in zip(names, lists)],
                    F.explode(F.sequence(F.lit(0), total - 1)).alias("idx"))
    x = x.where(total > 0)
    cols, stride = [], F.lit(1)
    for n, typ in reversed(PARAM_TYPES):
        size = F.size(F.col(f"l_{n}"))
        pos = ((F.col("idx") / stride).cast("long") % size).cast("int")
        cols.append(F.col(f"l_{n}")[pos].cast(typ).alias(n))
        stride = stride * size
    return x.select(F.col("idx").cast("long").alias("grid_index"), *reversed(cols))


def sample_settings(runs: DataFrame, n_iter: int = 25, seed: int = 42) -> DataFrame:
    """min(n_iter, grid size) distinct settings drawn uniformly without replacement."""
    grid = search_grid(runs)
    return grid.orderBy(draw_hash("grid_index", seed, "settings"), "grid_index").limit(n_iter)


def sample_search_settings(spark: SparkSession, tables_dir: str, n_iter: int = 25) -> DataFrame:
    s = sample_settings(read_table(spark, tables_dir, "model_runs"), n_iter)
    return s.select(*[n for n, _ in PARAM_TYPES])


def grid_dict(runs: DataFrame) -> dict:
    latest = runlog.latest_run_row(runs)
    row = runs.where(F.col("model_file") == latest["model_file"]).select("grid_search_params").first()
    return json.loads(row[0])
