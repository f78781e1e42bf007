from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shelfsort.plans import monitoring

KINDS = {
    "number": ["12", " +3.50 ", "-0", " 7 "],
    "measure": ["12.5 ounces", "3\tKG"],
    "date": ["March 5, 2019", "march 05, 2019", "2020-02-29", " DECEMBER 31, 1999"],
    "boolean": ["Yes", "no ", "TRUE", "false"],
    "object": ['{"a": 1}', ' {"a": {"b": [1, null]}} ', "{}"],
    "text": ["1,000", ".5", "5.", "3 fl oz", "3kg", "February 30, 2019", "2019-02-29", "2019-2-3", "Mar 5, 2019", "{", '{"a": 1} x',
             '{"a": 1}, {"b": 2}', "[1]", "yes!", "٣"],
    None: [None, "", " 　\t"],
}


def test_kinds_of_values(spark):
    rows = [(kind, value) for kind, values in KINDS.items() for value in values]
    table = spark.createDataFrame(rows, "kind string, value string")
    wrong = table.select("kind", "value", monitoring.value_kind(F.col("value")).alias("found")).where("NOT kind <=> found")
    assert wrong.collect() == []


def test_types_add_up(spark, small_dir):
    found = monitoring.attribute_types(spark, small_dir).collect()
    feed = spark.read.parquet(f"{small_dir}/product_feed.parquet")
    held = defaultdict(int)
    for (details,) in feed.select("details").collect():
        for key, value in (details or {}).items():
            held[key] += bool((value or "").strip())
    assert {r["attribute"]: sum(r[f"{k}s"] for k in monitoring.KINDS) for r in found} == held
    assert {r["main_type"] for r in found} >= {"text", "measure"}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_distinct_values_grow_by_day(spark, data_dir, scratch, tables):
    feed = spark.read.parquet(f"{data_dir}/{tables}/product_feed.parquet")
    seen, expected = defaultdict(set), {}
    by_day = defaultdict(list)
    for r in feed.withColumn("day", F.to_date("received_at")).where("day IS NOT NULL").collect():
        by_day[r["day"]].append(r)
    for day in sorted(by_day):
        for r in by_day[day]:
            for c in monitoring.GROWTH_COLUMNS:
                seen["root", c] |= {r[c]} - {None}
            for key, value in (r["details"] or {}).items():
                if value is not None:
                    seen["attribute", key].add(value)
        expected |= {(day, *k): len(v) for k, v in seen.items()}
    store = f"{scratch}/store"
    half = sorted(by_day)[len(by_day) // 2]
    day = F.to_date("received_at")
    for part in (day >= F.lit(half), day < F.lit(half), day == F.lit(half)):  # in any order, one day twice
        monitoring.add_days(feed.where(part), store)
    found = {tuple(r)[:3]: r["distinct_count"] for r in monitoring.growth(spark, store).collect()}
    assert found.keys() == expected.keys()
    wrong = {k: (n, found[k]) for k, n in expected.items() if abs(found[k] - n) > (0.05 * n if n > 100 else 0)}
    assert not wrong
