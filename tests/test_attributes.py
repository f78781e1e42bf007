from shelfsort.operators import attributes as attr


def test_merge_prefers_first_non_null_in_code_point_order(spark):
    df = spark.createDataFrame([(1, {"Color": None, "color": "red"}), (2, {"B x": "1", "b-x": "2"})],
                               "product_id long, details map<string,string>")
    got = {(r["product_id"], r["attribute"]): r["value"]
           for r in attr.flatten_details(df, keep=["product_id"]).collect()}
    assert got == {(1, "color"): "red", (2, "b_x"): "1"}


def test_presence_flags(spark):
    df = spark.createDataFrame([({"a": "", "b": None},), (None,), ({},)], "details map<string,string>")
    vocab = attr.attribute_vocabulary(df)
    assert vocab == ["a", "b"]
    got = [r["p"] for r in attr.with_presence(df, vocab, "p").collect()]
    assert got == [[1, 0], [0, 0], [0, 0]]


def test_collisions(spark):
    df = spark.createDataFrame([({"Special Features": "a", "Special features": "b"},),
                                ({"Special Features": "a", "Special features": None},),
                                ({"Item-Weight": "1"},), ({"Item Weight": "2"},)],
                               "details map<string,string>")
    got = {r["normalized_key"]: (r["raw_keys"], r["rows_with_conflict"]) for r in attr.key_collisions(df).collect()}
    assert got == {"special_features": (["Special Features", "Special features"], 1),
                   "item_weight": (["Item Weight", "Item-Weight"], 0)}
