from pyspark.sql import functions as F

from shelfsort.functions.text import clean_text, is_blank, join_text, normalize_name


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


def test_clean_text_cases(spark):
    cases = [
        ("【Hot】 50% off!", "Hot  50  off!"),
        ("café ½ in.", "café ½ in."),
        ("a\u0301b", "a b"),  # a combining accent is not a letter
        ("\tA&B\n", "A B"),
        ("★★★", ""),
        ("it's 3\"-wide; ok?", "it's 3\"-wide; ok?"),
        ("  keep inner  spaces  ", "keep inner  spaces"),
    ]
    for raw, want in cases:
        assert _one(spark, clean_text, raw) == want, raw


def test_join_text_nulls(spark):
    df = spark.createDataFrame([(["a", None, "b"],), ([],), (None,)], "v array<string>")
    got = [r["r"] for r in df.select(join_text("v").alias("r")).collect()]
    assert got == ["a b", "", None]


def test_normalize_name(spark):
    assert _one(spark, normalize_name, "Rare (Key)") == "rare__key_"
    assert _one(spark, normalize_name, "Ünit Count") == "_nit_count"
    assert _one(spark, normalize_name, "Batteries Required?") == "batteries_required_"


def test_blank_titles(spark):
    df = spark.createDataFrame([("",), (" \t\u3000\u2028",), ("x",), ("\u200b",)], "v string")
    got = [r["r"] for r in df.select(is_blank("v").alias("r")).collect()]
    # U+200B (zero-width space) is not a Unicode White_Space character.
    assert got == [True, True, False, False]
