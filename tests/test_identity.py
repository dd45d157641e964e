"""Identity resolution on hand-made rows, with the rows each rule must give.  All ids are made up."""

import pytest

from crossrate.operators import facts as fx
from crossrate.operators import identity as idn


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


@pytest.fixture()
def pairs(spark):
    """One title with two slugs, a slug that two titles share, a repeated row, and rows that don't name a title."""
    return idn.clean_id_pairs(spark.createDataFrame(
        [("tt01", "Alpha", 7), ("tt01", "alpha", 5), ("tt01", "alpha", 5), ("tt01", "beta", None), ("tt02", "beta", 9),
         ("nm03", "gamma", 1), (None, "delta", 1), ("tt04", None, 1)], "imdb_id string, letterboxd_slug string, tmdb_id long"))


def test_pairs_keep_the_smallest_id_and_flag_ambiguity(pairs):
    assert rows(pairs, "imdb_id", "slug", "tmdb_id", "n_tmdb", "slug_ambiguous", "slug_shared") == [
        ("tt01", "alpha", 5, 2, True, False), ("tt01", "beta", None, 0, True, True), ("tt02", "beta", 9, 1, False, True)]


@pytest.mark.parametrize("catalog, volume, best", [
    (["beta"], [("alpha", 100)], "beta"),                 # in the catalogue beats more ratings
    (["alpha", "beta"], [("beta", 3)], "beta"),           # then more ratings, none counting as zero
    (["alpha", "beta", "beta"], [], "alpha"),             # then the alphabet
])
def test_best_slug_of_a_title(spark, pairs, catalog, volume, best):
    found = idn.best_alias(pairs, spark.createDataFrame([(c,) for c in catalog], "slug string"),
                           spark.createDataFrame(volume, "slug string, n_slug_ratings long"))
    assert dict(rows(found, "tconst", "slug")) == {"tt01": best, "tt02": "beta"}


def test_links_keep_the_lowest_local_id_under_a_padded_key(spark):
    links = spark.createDataFrame([(9, "0000012", 1), (4, "12", 2), (5, "12345678", None), (6, "x1", 3), (7, None, 4)],
                                  "movieId long, imdbId string, tmdbId long")
    assert rows(idn.dedup_links(links), "tconst", "movieId", "tmdbId") == [("tt0000012", 4, 2), ("tt12345678", 5, None)]


def test_bridge_names_where_each_id_came_from(spark):
    titles = spark.createDataFrame([(f"t{k}",) for k in range(5)], "tconst string")
    primary = spark.createDataFrame([("t0", 1, 10), ("t1", 2, 11), ("t2", 3, 12), ("t3", 4, None)], "tconst string, movieId long, tmdbId long")
    secondary = spark.createDataFrame([("t0", "a", 10, False, True), ("t1", "b", 99, True, False), ("t3", "c", 13, False, False)],
                                      "tconst string, slug string, tmdb_id_graph long, slug_ambiguous boolean, slug_shared boolean")
    bridge = idn.build_bridge(titles, primary, secondary)
    assert rows(bridge, "tconst", "tmdb_id", "slug", "method", "slug_ambiguous", "slug_shared") == [
        ("t0", 10, "a", "ambos", False, True), ("t1", 11, "b", "divergente", True, False), ("t2", 12, None, "movielens", False, False),
        ("t3", 13, "c", "wikidata", False, False), ("t4", None, None, "nenhum", False, False)]
    assert rows(idn.bridge_conflicts(bridge), "tconst", "kind", "primary_id", "secondary_id") == [("t1", "conflict", 11, 99)]


def test_the_verified_record_is_that_of_the_chosen_id(spark):
    """A valid response that names no requested id must not lend its record to the title."""
    bridge = spark.createDataFrame([("t1", 11, "ambos"), ("t2", 21, "divergente"), ("t3", None, "nenhum"), ("t4", 41, "ambos"), ("t5", None, "nenhum")],
                                   "tconst string, tmdb_id long, method string")
    parsed = spark.createDataFrame(
        [("t1", None, "t1", "wrong"), ("t1", 11, "t1", "right"), ("t1", 5, "t1", "smaller"), ("t2", 21, "t9", "other title"), ("t2", 23, "t2", "second"),
         ("t2", 22, "t2", "first"), ("t3", 31, "t3", "found"), ("t4", None, "t4", "no id")],
        "tconst_esperado string, tmdb_id long, imdb_id string, title string")
    found = idn.verify_bridge(bridge, parsed)
    assert rows(found, "tconst", "tmdb_id", "method", "n_valid", "record.title") == [
        ("t1", 11, "ambos", 2, "right"), ("t2", 22, "arbitrado_tmdb", 2, "first"), ("t3", 31, "tmdb_find", 1, "found"),
        ("t4", 41, "nao_validado", 0, None), ("t5", None, "nenhum", 0, None)]


def test_arbitration_tells_which_source_was_right(spark):
    bridge = spark.createDataFrame([("a", 1, 2), ("b", 1, 2), ("c", 1, 2), ("d", 1, 2), ("e", 1, 1), ("f", 1, None)],
                                   "tconst string, primary_id long, secondary_id long")
    verified = spark.createDataFrame([("a", 1, "arbitrado_tmdb"), ("b", 2, "arbitrado_tmdb"), ("c", 3, "arbitrado_tmdb"), ("d", 1, "nao_validado")],
                                     "tconst string, tmdb_id long, method string")
    assert rows(idn.arbitrate_sources(bridge, verified), "tconst", "right_source") == [
        ("a", "primary"), ("b", "secondary"), ("c", "other"), ("d", "neither")]


def test_rollup_counts_repeats_and_nulls_by_utc_year(spark):
    ratings = spark.createDataFrame([(1, 1, 4.0, 946684799), (2, 1, 3.0, 946684800), (2, 1, 3.0, 946684800), (3, 1, None, 946684801)],
                                    "userId long, movieId long, rating double, timestamp long")
    assert rows(fx.period_rollup(ratings), "movieId", "rating_year", "n_ratings", "mean_rating") == [(1, 1999, 1, 4.0), (1, 2000, 3, 3.0)]

