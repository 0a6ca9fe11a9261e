import datetime

from pyspark.sql import functions as F

from kasztel.functions.text import (
    date_parse, guide_coordinates, icon_score, manor_coordinates, null_if_sentinel, parse_plain_decimal,
)
from kasztel.operators.pages import trim_text


def _eval(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v")).alias("o")).collect()]


def test_manor_coordinates(spark):
    values = ["52.1°N, 19.2°E", "52.1;19.2", "52.1 19.2 7", "52,1 19,2", "52.1", "52.1° N 19.2° E", "",
              "\xa052.1\t 19.2 "]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    lat, lon = manor_coordinates(F.col("v"))
    got = [(r[0], r[1]) for r in df.select(lat, lon).collect()]
    assert got == [(52.1, 19.2), (52.1, 19.2), (52.1, 19.2), (52.0, 1.0), (None, None), (None, None),
                   (None, None), (52.1, 19.2)]


def test_guide_coordinates(spark):
    values = ["E (19.2) N (52.1)", "(52.1) (52.1) (19.2)", "(60.1) (19.2)", "(52) (19)", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    lat, lon, status = guide_coordinates(F.col("v"))
    got = [tuple(r) for r in df.select(lat, lon, status).collect()]
    assert got == [(52.1, 19.2, "located"), (None, None, "unparsed"), (None, None, "unparsed"),
                   (None, None, "unparsed"), (None, None, "missing")]


def test_icon_score(spark):
    assert _eval(spark, ["o4.gif", "o10.gif", "o4.jpeg", "ab", None], icon_score) == [4.0, 0.0, None, None, None]


def test_dates(spark):
    values = ["0000-00-00", "2020-02-30", "", "2020-02-29", "2020", "20200105", "2020-2-1"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    value, valid = date_parse(F.col("v"))
    got = [tuple(r) for r in df.select(value, valid).collect()]
    assert got == [(None, True), (None, False), (None, False), (datetime.date(2020, 2, 29), True),
                   (None, False), (None, False), (None, False)]


def test_plain_decimal_and_sentinels(spark):
    assert _eval(spark, ["52.1", "-1", "1e5", "nan", "52,1", "1.", ".5"], parse_plain_decimal) == [
        52.1, -1.0, None, None, None, None, None]
    assert _eval(spark, ["---", "", "--", None], null_if_sentinel) == [None, None, "--", None]


def test_trim_unicode_whitespace(spark):
    assert _eval(spark, ["\xa0 a b\t\n", " x　", "plain"], trim_text) == ["a b", "x", "plain"]
