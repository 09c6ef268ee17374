import datetime as dt

from pyspark.sql import functions as F

from tablewright.functions import like_ci, split_first_space, sql_substring, text_key


def test_split_first_space(spark):
    df = spark.createDataFrame(
        [("Ana Kovac",), ("Ana de Luca",), ("Ana",), (None,), (" Ana",)], "name STRING"
    )
    first, last = split_first_space("name")
    got = [tuple(r) for r in df.select(first, last).collect()]
    assert got == [("Ana", "Kovac"), ("Ana", "de Luca"), ("", "Ana"), (None, None), ("", "Ana")]


def test_sql_substring_counts_from_one(spark):
    df = spark.createDataFrame([("Maria Anders",)], "s STRING")
    row = df.select(sql_substring("s", 0, 6).alias("a"), sql_substring("s", 1, 5).alias("b")).first()
    assert row.a == "Maria" and row.b == "Maria"


def test_like_ignores_case_and_trailing_spaces(spark):
    df = spark.createDataFrame([("Mr.",), ("MR. ",), ("mr",), ("Mrs.",), (None,)], "t STRING")
    got = [r[0] for r in df.select(like_ci("t", "Mr.")).collect()]
    assert got == [True, True, False, False, None]


def test_text_key(spark):
    df = spark.createDataFrame([("AbC  ",), (" x",)], "t STRING")
    assert [r[0] for r in df.select(text_key("t")).collect()] == ["abc", " x"]


def test_decimal_cast_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([("70.40",), ("1.005",), ("-1.005",)], "v STRING")
    price = F.col("v").cast("decimal(18,2)")
    got = [str(r[0]) for r in df.select((price - price * F.lit(0.10).cast("decimal(3,2)")).cast("decimal(18,2)")).collect()]
    assert got[0] == "63.36"
    got = [str(r[0]) for r in df.select(F.col("v").cast("decimal(19,4)").cast("decimal(18,2)")).collect()]
    assert got == ["70.40", "1.01", "-1.01"]
