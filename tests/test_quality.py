"""Every quality rule catches a violation planted for it."""

import pytest
from pyspark.sql import functions as F

from crossrate.operators import quality as q
from crossrate.plans import checks
from crossrate.plans.lake import FilmLake


def _counts(df):
    return {r["rule"]: (r["violations"], r["passed"]) for r in q.with_verdict(df).collect()}


def test_row_rules_count_each_planted_violation(spark):
    # made up for the test: one duplicate key, one value outside its set, one out of range, one null
    df = spark.createDataFrame([("a", "x", 1.0), ("a", "x", 2.0), ("b", "bad", 0.5), ("c", None, None)],
                               "k string, dom string, v double")
    got = _counts(q.row_rules(df, {
        "unique": q.expect_unique(["k"]),
        "domain": q.expect_in_set("dom", ["x"], null_passes=True),
        "domain_strict": q.expect_in_set("dom", ["x"]),
        "range": q.expect_range("v", 1.0, 5.0),
        "range_nullable": q.expect_range("v", 1.0, 5.0, nullable=True),
    }))
    assert got["unique"] == (1, False)
    assert got["domain"] == (1, False)
    assert got["domain_strict"] == (2, False)
    assert got["range"] == (2, False)
    assert got["range_nullable"] == (1, False)


def test_one_to_one_counts_per_side(spark):
    # made up for the test: 'b' twice on one side and missing on the other
    a = spark.createDataFrame([("a",), ("b",), ("b",)], "k string")
    b = spark.createDataFrame([("a",)], "k string")
    assert _counts(q.expect_one_to_one("r", a, b, "k"))["r"] == (1, False)


def test_foreign_key_counts_null_keys(spark):
    child = spark.createDataFrame([("a",), (None,), ("z",)], "k string")
    parent = spark.createDataFrame([("a",)], "k string")
    assert _counts(q.expect_foreign_key("r", child, parent, "k"))["r"] == (2, False)


def test_null_count_fails(spark):
    df = spark.createDataFrame([("r", None)], "rule string, violations bigint")
    assert _counts(df)["r"] == (None, False)
    with pytest.raises(q.QualityGateError):
        q.enforce(q.with_verdict(df))


def test_gate_has_26_rules_and_planted_duplicates_fail(spark, sf001):
    lake = FilmLake(spark, sf001)
    rules = {r["rule"]: r for r in checks.lake_rules(lake, min_titles=1).collect()}
    assert len(rules) == 26
    assert rules["unique_title"]["violations"] == 0
    # plant a duplicated population title and a fact row outside its scale and its source set
    clean = FilmLake(spark, sf001)
    planted = FilmLake(spark, sf001)
    planted.population_full = clean.population_full.unionByName(clean.population_full.limit(1))
    planted.rating_fact = clean.rating_fact.unionByName(
        clean.rating_fact.limit(1).withColumn("score", F.lit(99.0)).withColumn("source", F.lit("other")))
    got = {r["rule"]: r for r in checks.lake_rules(planted, min_titles=1).collect()}
    assert got["unique_title"]["violations"] == 1 and not got["unique_title"]["passed"]
    assert got["score_in_scale"]["violations"] >= 1
    assert got["source_domain"]["violations"] == 1


def test_min_titles_rule(spark, sf001):
    lake = FilmLake(spark, sf001)
    low = {r["rule"]: r["violations"] for r in checks.population_rules(lake, min_titles=1).collect()}
    high = {r["rule"]: r["violations"] for r in checks.population_rules(lake, min_titles=10 ** 9).collect()}
    assert low["min_titles"] == 0 and high["min_titles"] == 1
