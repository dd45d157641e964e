"""Facts, reports and analyses on hand-made rows, with the rows each rule must give.  All titles and ids are made up."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from crossrate.functions.labels import origin_class
from crossrate.operators import analysis as an
from crossrate.operators import coverage as cov
from crossrate.operators import facts as fx
from crossrate.operators import identity as idn
from crossrate.operators import normalize as nz


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


def near(found, want):
    assert len(found) == len(want)
    for a, b in zip(found, want):
        assert list(a) == [pytest.approx(x, abs=1e-12) if isinstance(x, float) else x for x in b]


@pytest.fixture()
def cells(spark):
    """Two titles; codes 1 and 25 are age bands; user 9 is unknown and item 3 has no title."""
    ratings = spark.createDataFrame([(1, 10, 5), (2, 10, 3), (3, 10, 1), (1, 20, 4), (9, 10, 5), (1, 30, 5)], "user_id long, movie_id long, rating int")
    users = spark.createDataFrame([(1, "F", 1), (2, "M", 1), (3, "M", 25)], "user_id long, gender string, age int")
    return fx.segment_cells(ratings, users, spark.createDataFrame([("t1", 10), ("t2", 20)], "tconst string, movieId long"))


def test_segments_sum_known_users_of_linked_titles(cells):
    assert rows(cells, "tconst", "age_code", "gender", "n_ratings", "sum_rating") == [
        ("t1", 1, "F", 1, 5.0), ("t1", 1, "M", 1, 3.0), ("t1", 25, "M", 1, 1.0), ("t2", 1, "F", 1, 4.0)]
    fact = fx.segment_fact(cells, dt.date(2003, 2, 28))
    assert rows(fact, "tconst", "age_code", "mean_rating", "collected_on")[0] == ("t1", 1, 3.0, dt.date(2003, 2, 28))


def test_segments_are_compared_within_a_title(cells):
    assert rows(fx.segment_deviation(cells), "tconst", "age_code", "n_ratings", "mean_rating", "mean_deviation") == [
        ("t1", 1, 2, 4.0, 1.0), ("t1", 25, 1, 1.0, -2.0), ("t2", 1, 1, 4.0, 0.0)]


def test_gradient_weighs_each_rating_once(cells):
    found = fx.segment_gradient(cells)
    assert rows(found, "age_code", "ratings", "titles", "raw_mean", "deviation", "deviation_f", "deviation_m") == [
        (1, 3, 2, 4.0, 0.667, 1.0, 0.0), (25, 1, 1, 1.0, -2.0, None, -2.0)]


def test_segment_report_counts_titles_once(spark, cells):
    people = spark.createDataFrame([("t1",), ("t2",), ("t3",)], "tconst string")
    assert rows(fx.segment_report(fx.segment_fact(cells, dt.date(2003, 2, 28)), people)) == [(4, 2, 66.7, 4)]


def test_countries_of_a_title(spark):
    titles = spark.createDataFrame([("t1", ["US"]), ("t2", ["FR", "US"]), ("t3", []), ("t4", None), ("t5", ["FR"])],
                                   "tconst string, production_countries array<string>")
    assert rows(fx.membership_attributes(titles)) == [
        ("t1", 1, "US", True), ("t2", 2, None, True), ("t3", 0, None, False), ("t4", 0, None, False), ("t5", 1, "FR", False)]
    assert rows(fx.explode_membership(titles, "tconst", "production_countries")) == [("t1", "US"), ("t2", "FR"), ("t2", "US"), ("t5", "FR")]


def test_origin_is_the_sole_country_or_a_co_production(spark):
    df = spark.createDataFrame([(0, None, False), (1, "FR", False), (2, None, True), (3, None, False)], "n int, sole string, us boolean")
    split, joint = origin_class("n", "sole", "us"), origin_class("n", "sole", "us", split=False)
    assert [tuple(r) for r in df.orderBy("n").select(split, joint).collect()] == [
        (None, None), ("FR", "FR"), ("co-production with US", "co-production"), ("co-production without US", "co-production")]


def test_drift_is_measured_from_the_weighted_mean(spark):
    rollup = spark.createDataFrame([(1, 2000, 30, 4.0), (1, 2001, 10, 2.0), (2, 2000, 100, 3.0), (9, 2000, 5, 1.0)],
                                   "movieId long, rating_year int, n_ratings long, mean_rating double")
    drift = fx.temporal_drift(rollup, spark.createDataFrame([("t1", 1), ("t2", 2)], "tconst string, movieId long"))
    assert rows(drift, "tconst", "rating_year", "title_mean", "deviation") == [("t1", 2000, 3.5, 0.5), ("t1", 2001, 3.5, -1.5), ("t2", 2000, 3.0, 0.0)]
    assert rows(fx.period_volume(drift)) == [(2000, 2, 130, 2, 1), (2001, 1, 10, 0, 0)]


def test_sources_are_summed_up_by_their_own_rows(spark):
    fact = spark.createDataFrame([("t1", "a", 2.0, 10, 0.0, 10.0), ("t2", "a", 4.0, 30, 0.0, 10.0), ("t1", "b", 3.0, 50, 1.0, 5.0)],
                                 "tconst string, source string, score double, votes long, scale_min double, scale_max double")
    people = spark.createDataFrame([(f"t{k}",) for k in range(4)], "tconst string")
    assert rows(fx.source_summary(fact, people)) == [("a", 2, 50.0, 3.0, 1.414, 20.0, 1, 0.0, 10.0), ("b", 1, 25.0, 3.0, None, 50.0, 0, 1.0, 5.0)]
    assert rows(fx.sources_per_entity(fact)) == [(1, 1), (2, 1)]
    scored = nz.normalize_scores(fact, min_votes=10)
    assert rows(nz.normalized_summary(scored)) == [("a", 2, 3.0, 1.414, -0.71, 0.71), ("b", 1, 3.0, None, None, None)]


def test_cell_means_are_taken_off_before_levels_are_compared(spark):
    df = spark.createDataFrame([(1990, "q1", "x", 1.0), (1990, "q1", "y", 3.0), (1990, None, "x", 5.0), (2000, "q1", None, 7.0)],
                               "decade int, quartile string, origin string, gap_z double")
    freed = an.demean_by_cell(df, "gap_z", ["decade", "quartile"])
    assert rows(freed, "gap_z", "residual") == [(1.0, -1.0), (3.0, 1.0), (5.0, 0.0), (7.0, 0.0)]
    half = 1.96 * math.sqrt(0.5) / math.sqrt(2)
    near(rows(an.controlled_effect(freed, "origin", min_n=2)), [("x", 2, -0.5, math.sqrt(0.5), half)])
    near(rows(an.raw_vs_controlled(freed, "origin"), "origin", "n", "raw_mean", "ctrl_mean", "ctrl_half"),
         [("x", 2, 3.0, -0.5, half), ("y", 1, 3.0, 1.0, None)])


def test_agreement_of_a_pair(spark):
    pairs = spark.createDataFrame([("a", "b", -1.0, 1.0, 2.0), ("a", "b", 0.0, 0.0, 0.0), ("a", "b", 1.0, -1.0, -2.0), ("a", "c", 1.0, 1.0, 0.0)],
                                  "source_a string, source_b string, z_a double, z_b double, gap_z double")
    assert rows(an.pair_agreement(pairs)) == [("a", "b", 3, -1.0, 2.0, 1.333), ("a", "c", 1, None, None, 0.0)]


def test_names_match_in_the_same_year_and_the_most_rated_wins(spark):
    left = spark.createDataFrame([("t1", "Alpha", 1990), ("t2", "ALPHA", 1991), ("t3", "Beta", None), ("t4", None, 1990)],
                                 "tconst string, primaryTitle string, startYear int")
    right = spark.createDataFrame([("a", "alpha", 1990, 5), ("b", "Alpha", 1990, 9), ("c", "alpha", 1990, 9), ("d", "beta", None, 1)],
                                  "film_id string, film_name string, year int, n_ratings long")
    assert rows(idn.match_by_name_year(left, right), "tconst", "film_id", "n_ratings") == [("t1", "b", 9)]


def test_regions_whose_title_is_the_original(spark):
    titles = spark.createDataFrame([("t1", "Alpha"), ("t2", "Beta"), ("t3", "Gamma")], "tconst string, originalTitle string")
    aliases = spark.createDataFrame([("t1", "ALPHA", "FR"), ("t1", "alpha", "FR"), ("t1", "other", "US"), ("t2", "beta", "US"), ("t2", "Beta", "DE"),
                                     ("t3", "gamma", None)], "titleId string, title string, region string")
    assert rows(idn.infer_from_aliases(aliases, titles)) == [("t1", ["FR"], 1, "FR"), ("t2", ["DE", "US"], 2, "(ambiguous: 2 regions)")]


def test_releases_are_compared_by_item(spark):
    old = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, None)], "id long, title string")
    new = spark.createDataFrame([(1, "a"), (2, "B"), (4, "d"), (5, "e")], "key long, name string")
    assert rows(idn.compare_versions(old, new, "id", "title", "key", "name")) == [(4, 3, 1, 1)]
    assert rows(idn.version_differences(old, new, "id", "title", "key", "name"), "id", "old_value", "new_value") == [(2, "b", "B")]


def test_counts_at_several_grains(spark):
    df = spark.createDataFrame([(1990, "x", True), (1990, None, False), (2000, "x", True)], "decade int, kind string, hit boolean")
    found = cov.grouped_counts(df, {"all": None, "decade": "decade", "kind": "kind"}, {"hits": F.count_if("hit")})
    assert rows(found) == sorted([("all", None, 3, 2), ("decade", "1990", 2, 1), ("decade", "2000", 1, 1), ("kind", "x", 2, 2), ("kind", None, 1, 0)], key=repr)
    assert rows(cov.add_pcts(found, {"pct": "hits"}).filter("grouping = 'all'"), "pct") == [(66.7,)]
    assert rows(cov.value_shares(df, ["kind"])) == [("x", 2, 66.7), (None, 1, 33.3)]


def test_small_cells_and_ranks(spark):
    df = spark.createDataFrame([("a", 1, 5.0), ("a", 9, 6.0), ("b", 9, 7.0)], "g string, n int, m double")
    assert rows(cov.small_cell_guard(df, "n", 5), "m", "small") == [(5.0, True), (6.0, False), (7.0, False)]
    assert rows(cov.small_cell_guard(df, "n", 5, "drop"), "m") == [(6.0,), (7.0,)]
    assert rows(cov.small_cell_guard(df, "n", 5, "null", "m"), "n", "m") == [(1, None), (9, 6.0), (9, 7.0)]
    assert rows(cov.top_n_within(df, "g", [F.col("m").desc()], 1), "m", "rank") == [(5.0, 2), (6.0, 1), (7.0, 1)]
    assert [r.m for r in cov.top_k(df, [F.col("n").desc(), F.col("m")], 2).collect()] == [6.0, 7.0]
