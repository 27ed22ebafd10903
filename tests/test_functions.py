from pyspark.sql import functions as F

from martkit.functions.text import (
    cast_int,
    first_token,
    is_blank,
    parse_decimal,
    round_half_even,
    split_item,
    split_once,
)


def one(spark, value, expr, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_split_item_and_split_once(spark):
    assert one(spark, "1,2,3", lambda c: split_item(c, 1)) == "2"
    assert one(spark, "1", lambda c: split_item(c, 1)) is None
    assert one(spark, "1,2,3", lambda c: split_once(c)[1]) == "2,3"
    assert one(spark, "1", lambda c: split_once(c)[1]) is None


def test_first_token_is_untrimmed(spark):
    assert one(spark, " Carton ,Plastique", first_token) == " Carton "
    assert one(spark, "Verre", first_token) == "Verre"


def test_parse_decimal(spark):
    assert one(spark, "x", parse_decimal) is None
    assert one(spark, "", parse_decimal) is None
    assert one(spark, " 2.5 ", parse_decimal) == 2.5
    assert one(spark, "-2", parse_decimal) == -2.0
    assert one(spark, "1e5", parse_decimal) is None
    assert one(spark, "NaN", parse_decimal) is None


def test_cast_int_truncates_toward_zero(spark):
    assert one(spark, 2.7, cast_int, "double") == 2
    assert one(spark, -2.7, cast_int, "double") == -2


def test_round_half_even_matches_pandas(spark):
    got = [one(spark, v, round_half_even, "double") for v in (0.125, 0.545, 0.575, 1.015)]
    assert got == [0.12, 0.55, 0.57, 1.01]


def test_is_blank(spark):
    assert one(spark, " \t\n", is_blank) is True
    assert one(spark, "", is_blank) is True
    assert one(spark, " a ", is_blank) is False
