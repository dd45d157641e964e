"""Column expressions on boundary and null cases."""

import pytest
from pyspark.sql import functions as F

from crossrate.functions.bands import (RUNTIME_EDGES, RUNTIME_LABELS, age_band, bucketize, quartile,
                                       vote_band)
from crossrate.functions.ids import canonical_key, extract_numeric_id, null_sentinels
from crossrate.functions.labels import normalize_age_rating, strip_whitespace
from crossrate.functions.numeric import pct


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).collect()[0]["r"]


@pytest.mark.parametrize("raw,key", [("0000202", "tt0000202"), ("202", "tt0000202"), ("12345678", "tt12345678"),
                                     ("abc", None), (None, None), ("-5", None)])
def test_canonical_key(spark, raw, key):
    assert _one(spark, canonical_key, raw) == key


@pytest.mark.parametrize("raw,value", [("123", 123), ("123-some-title", 123), ("https://meta.example/movie/77", 77),
                                       ("Q42", None), (None, None), ("12a", None), ("", None)])
def test_extract_numeric_id(spark, raw, value):
    assert _one(spark, extract_numeric_id, raw) == value


def test_null_sentinels(spark):
    assert _one(spark, null_sentinels, "<http://kg.example/.well-known/genid/abc>") is None
    assert _one(spark, null_sentinels, "film:123") == "film:123"
    assert _one(spark, null_sentinels, None) is None


@pytest.mark.parametrize("raw,norm", [("LIVRE", "L"), (" e livre ", "L"), ("12 ANOS", "12"), ("E 14", "14"),
                                      (" 16 ", "16"), ("18", "18"), ("PG", None), ("", None), ("13", None),
                                      ("12  ANOS", None), (None, None)])
def test_normalize_age_rating(spark, raw, norm):
    # certificate texts made up for the test
    assert _one(spark, normalize_age_rating, raw) == norm


def test_strip_whitespace(spark):
    assert _one(spark, strip_whitespace, "\t 12 \n") == "12"


@pytest.mark.parametrize("a,b,expected", [(1, 3, 33.3), (2, 3, 66.7), (1, 8, 12.5), (1, 16, 6.3), (0, 5, 0.0),
                                          (5, 5, 100.0), (1, 0, None), (1, 200, 0.5), (1, 2000, 0.1)])
def test_pct_rounds_half_up_exactly(spark, a, b, expected):
    r = spark.createDataFrame([(a, b)], "a bigint, b bigint").select(pct("a", "b").alias("p")).collect()[0]["p"]
    assert r == expected


def test_bands(spark):
    df = spark.createDataFrame([(v,) for v in (0, 89, 90, 120, 121, 10000, 10001, None)], "v int")
    got = [r["b"] for r in df.select(bucketize("v", RUNTIME_EDGES, RUNTIME_LABELS, closed="right").alias("b")).collect()]
    assert got == [None, "short", "medium", "medium", "long", "long", None, None]
    q = spark.createDataFrame([(x,) for x in (0.0, 0.25, 0.4999, 0.75, 1.0, None)], "v double")
    assert [r["q"] for r in q.select(quartile("v").alias("q")).collect()] == ["q1", "q2", "q2", "q4", "q4", None]
    v = spark.createDataFrame([(x,) for x in (5000, 24999, 25000, 100000)], "v int")
    assert [r["b"] for r in v.select(vote_band("v").alias("b")).collect()] == \
        ["c. 5k-25k", "c. 5k-25k", "b. 25k-100k", "a. 100k+"]


def test_age_band_unknown_code_is_null(spark):
    df = spark.createDataFrame([(1,), (56,), (99,), (None,)], "v int")
    assert [r["b"] for r in df.select(age_band("v").alias("b")).collect()] == ["<18", "56+", None, None]


def test_utc_year_ignores_the_session_zone(spark):
    from crossrate.functions.dates import utc_year
    df = spark.createDataFrame([(946684799,), (946684800,), (-1,)], "e bigint")
    assert [r["y"] for r in df.select(utc_year("e").alias("y")).collect()] == [1999, 2000, 1969]
