from shelfsort.operators import reshape


def test_normalize_columns(spark):
    df = spark.createDataFrame([(1, 2)], "`Item Weight` int, `Rare (Key)` int")
    assert reshape.normalize_columns(df).columns == ["item_weight", "rare__key_"]


def test_wide_attributes_merge(spark):
    df = spark.createDataFrame([(1, {"Color": None, "color": "red", "Size": ""}), (2, None)],
                               "product_id long, details map<string,string>")
    rows = reshape.wide_attributes(df, ["color", "size", "weight"]).orderBy("product_id").collect()
    assert (rows[0]["details_color"], rows[0]["details_size"], rows[0]["details_weight"]) == ("red", "", None)
    assert rows[1]["details_color"] is None


def test_select_and_widen(spark):
    df = spark.createDataFrame([(1, "a", 2.0, [0.1, 0.2])], "emb_id int, name string, price double, v array<double>")
    assert reshape.select_columns(df, numeric=True).columns == ["emb_id", "price"]
    assert reshape.select_columns(df, contains="emb").columns == ["emb_id"]
    wide = reshape.array_to_columns(df, "v", "y_proba", 3, keep=["emb_id"]).first()
    assert (wide["y_proba_0"], wide["y_proba_1"], wide["y_proba_2"]) == (0.1, 0.2, None)
