import gzip
import json

from shelfsort.sources.tables import FEED_SCHEMA, read_records


def test_json_array_keeps_case_distinct_keys(spark, scratch):
    # Made-up product records for the test.
    records = [
        {"product_id": 1, "category": "Toys", "title": "Kite", "features": ["light", None], "description": [],
         "details": {"Color": "red", "color": "blue", "Dims": {"Length": "2 in"}, "Empty": ""},
         "price": None, "sku": "A-1", "manufacturer": "Acme",
         "listed_at": "2024-01-01T00:00:00Z", "received_at": "2024-01-01T00:05:00Z"},
        {"product_id": 2, "category": None, "title": "Cup", "features": None, "description": ["x"],
         "details": None, "price": 3.5, "sku": "A-2", "manufacturer": " acme",
         "listed_at": "2024-01-02T00:00:00Z", "received_at": "2024-01-09T00:00:00Z"},
    ]
    path = f"{scratch}/records.json.gz"
    with gzip.open(path, "wt", encoding="utf-8") as f:
        json.dump(records, f)
    rows = {r["product_id"]: r for r in read_records(spark, path, FEED_SCHEMA, "json-array").collect()}
    d = rows[1]["details"]
    assert d["Color"] == "red" and d["color"] == "blue" and d["Empty"] == ""
    assert json.loads(d["Dims"]) == {"Length": "2 in"}  # a nested object stays JSON text
    assert rows[1]["features"] == ["light", None] and rows[1]["description"] == []
    assert rows[2]["details"] is None and rows[2]["features"] is None and rows[2]["category"] is None
    lines = f"{scratch}/records.jsonl"
    with open(lines, "w", encoding="utf-8") as f:
        for r in records:
            f.write(json.dumps(r) + "\n")
    assert read_records(spark, lines, FEED_SCHEMA, "json").count() == 2
