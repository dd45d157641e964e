"""Every report over a lake of eight titles, with its rows worked out by hand.

All titles, users, ratings and responses are made up for the test.  The five
titles of the study population are:

=========  =========  ======  ===============  ==========================================
title      votes      rank    ratings by slug  provider record
=========  =========  ======  ===============  ==========================================
Alpha      200,000    1       40 of 3.0        id 101, US, certificate 14 (cinema)
Beta        30,000    2/3     100 of 4.0       id 202 (the link file says 102), FR and US
Gamma        6,000    0       one, empty       id 103, FR, certificate that means nothing
Delta        6,000    0       slug unknown     none
Epsilon      5,000    0       no slug          none
=========  =========  ======  ===============  ==========================================
"""

import json
import math
from decimal import Decimal

import pytest

from crossrate.sources.raw import RAW_SCHEMAS, raw_path
from tests.compare import diff_rows
from tests.jobs import JOBS

A, B, C, D, E = (f"tt000000{k}" for k in range(1, 6))
ROOT2 = math.sqrt(2)
T1995, T1996 = 800_000_000, 830_000_000


def response(title, number, score, votes, countries, certificates=()):
    releases = [{"iso_3166_1": c, "release_dates": [{"certification": text, "type": kind}]} for c, text, kind in certificates]
    body = {"id": number, "title": f"Film {number}", "external_ids": {"imdb_id": title}, "vote_average": score, "vote_count": votes,
            "production_countries": [{"iso_3166_1": c, "name": c} for c in countries], "release_dates": {"results": releases}}
    return json.dumps({"tipo": "movie", "tconst_esperado": title, "tmdb_id_consultado": number, "status_http": 200, "resposta": body})


def slug_ratings():
    for slug, n, rating in (("alpha", 40, "3.0"), ("beta", 100, "4.0"), ("gamma", 1, None), ("zeta", 30, "2.5"), ("omega", 5, "5.0")):
        yield from ((f"user{k}", slug, rating and Decimal(rating)) for k in range(n))


TABLES = {
    "title_basics": [
        (A, "movie", "Alpha", "Alpha", False, 1991, None, 90, "Drama,Comedy"), (B, "movie", "Beta", "Beta", False, 1992, None, 100, "Drama"),
        (C, "movie", "Gamma", "Gamma", False, 1993, None, None, "Comedy"), (D, "movie", "Delta", "Delta", False, 1994, None, 80, None),
        (E, "movie", "Epsilon", "Epsilon", False, 2001, None, 130, "Drama,Drama"),
        ("tt0000006", "movie", "Zeta", "Zeta", True, 2002, None, 95, None),           # a vote short of the population
        ("tt0000007", "tvEpisode", "Eta", "Eta", False, 2003, None, 30, "Drama"),
        ("tt0000008", "movie", "Theta", "Theta", False, None, None, 95, "Drama")],
    "title_ratings": [(f"tt000000{k}", Decimal(score), votes) for k, score, votes in (
        (1, "8.0", 200_000), (2, "6.0", 30_000), (3, "7.0", 6_000), (4, "5.0", 6_000), (5, "9.0", 5_000), (6, "4.0", 4_999), (7, "3.0", 9_000), (8, "2.0", 7_000))],
    "alt_titles": [(A, 1, "ALPHA", "US", None, None, None, 0), (A, 2, "Alfa", "BR", None, None, None, 0), (A, 3, "Alpha", None, None, None, None, 1),
                   (B, 1, "Beta", "FR", None, None, None, 0), ("tt0000007", 1, "Eta", "US", None, None, None, 0)],
    "id_links": [(11, "0000001", 101), (12, "0000002", 102), (13, "0000003", None), (14, "0000003", 999), (16, "0000006", 106),
                 (17, "0000007", 107), (99, "9999999", 1)],
    "id_pairs": [(A, "alpha", "101"), (A, "alpha", "101"), (B, "beta", "202"), (C, "gamma", "103-gamma"), (D, "delta", None), ("nm1", "Alpha", None), (None, "null", "7")],
    "slug_films": [("alpha", "Alpha", 1991, None), ("beta", "BETA", 1992, None), ("gamma", "Gamma", 1993, None), ("zeta", "Zeta", 2002, None)],
    "slug_ratings": list(slug_ratings()),
    "timed_ratings": [(1, 11, Decimal("4.0"), T1995), (2, 11, Decimal("2.0"), T1995), (1, 11, Decimal("5.0"), T1996), (1, 12, Decimal("3.0"), T1995),
                      (2, 12, Decimal("3.0"), T1996)],
    "panel_users": [(1, "F", 1, 0, "1"), (2, "M", 25, 0, "2"), (3, "M", 25, 0, "3")],
    "panel_ratings": [(1, 11, 5, T1995), (2, 11, 3, T1995), (1, 12, 4, T1995), (2, 12, 4, T1996), (2, 99, 1, T1996)],
    "panel_items": [(11, "Alpha (1991)", "Drama"), (12, "Beta (1990)", "Drama"), (55, "Kappa (1980)", "Drama")],
    "request_log": [("movie-000.jsonl", k, line) for k, line in enumerate([
        response(A, 101, 7.0, 50, ["US"], [("BR", "14", 3)]), response(B, 202, 8.0, 40, ["FR", "US"], [("US", "R", 3)]),
        response(B, 102, 1.0, 1, []).replace(f'"imdb_id": "{B}"', '"imdb_id": "tt0000077"'),
        response(C, 103, 6.0, 10, ["FR"], [("BR", "unclear", 1)])], 1)],
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("by-hand"))
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.parquet(raw_path(folder, name))
    return folder


def funnel(kind, value, *counts):
    """Titles and how many reach each step, with the shares of the steps that have one."""
    share = [round(100 * counts[k] / counts[0], 1) for k in (1, 2, 4, 5)]
    return (kind, value, *counts, *share)


BANDS = ("a. 100k+", "b. 25k-100k", "c. 5k-25k")
REPORTS = [
    ("build_population", {}, [(A, "Alpha", "Alpha", 1991, 1990, 90, "Drama,Comedy", 1.0), (B, "Beta", "Beta", 1992, 1990, 100, "Drama", 2 / 3),
                              (C, "Gamma", "Gamma", 1993, 1990, None, "Comedy", 0.0), (D, "Delta", "Delta", 1994, 1990, 80, None, 0.0),
                              (E, "Epsilon", "Epsilon", 2001, 2000, 130, "Drama,Drama", 0.0)]),
    ("arbitration_tally", {}, [("secondary", 1)]),
    ("rejected_certificates", {}, [("unclear", 1)]),
    ("identity_check", {}, [(B, 102, "tt0000077", "Film 102", None, "different")]),
    ("bridge_method_shares", {}, [("before", "ambos", 1, 20.0), ("before", "divergente", 1, 20.0), ("before", "wikidata", 1, 20.0), ("before", "nenhum", 2, 40.0),
                                  ("after", "ambos", 1, 20.0), ("after", "arbitrado_tmdb", 1, 20.0), ("after", "wikidata", 1, 20.0), ("after", "nenhum", 2, 40.0)]),
    ("country_strata", {"min_sole": 1}, [("US", 2, 1, 0, 1, 50.0), ("FR", 2, 1, 1, 0, 50.0)]),
    ("sources_per_title", {}, [(1, 2), (3, 1), (4, 2)]),
    ("source_summary", {}, [("imdb", 5, 100.0, 7.0, 1.581, 6000.0, 0, 1.0, 10.0), ("letterboxd", 3, 60.0, 3.5, 0.707, 40.0, 1, 0.5, 5.0),
                            ("tmdb", 3, 60.0, 7.0, 1.0, 40.0, 1, 0.0, 10.0), ("ml32", 2, 40.0, 3.333, 0.471, 2.5, 2, 0.5, 5.0)]),
    ("coverage_funnel", {}, [funnel("total", None, 5, 4, 3, 3, 2, 1), funnel("decade", "1990", 4, 4, 3, 3, 2, 1), funnel("decade", "2000", 1, 0, 0, 0, 0, 0),
                             funnel("vote_band", BANDS[0], 1, 1, 1, 1, 1, 0), funnel("vote_band", BANDS[1], 1, 1, 1, 1, 1, 1),
                             funnel("vote_band", BANDS[2], 3, 2, 1, 1, 0, 0)]),
    ("coverage_crosstab", {"min_n": 2}, [
        (1990, "vote_band", BANDS[0], 1, True, 1, 0, 100.0, 0.0), (1990, "vote_band", BANDS[1], 1, True, 1, 1, 100.0, 100.0),
        (1990, "vote_band", BANDS[2], 2, False, 0, 0, 0.0, 0.0), (2000, "vote_band", BANDS[2], 1, True, 0, 0, 0.0, 0.0),
        (1990, "quartile", "q4 top 25%", 1, True, 1, 0, 100.0, 0.0), (1990, "quartile", "q3", 1, True, 1, 1, 100.0, 100.0),
        (1990, "quartile", "q1 base 25%", 2, False, 0, 0, 0.0, 0.0), (2000, "quartile", "q1 base 25%", 1, True, 0, 0, 0.0, 0.0)]),
    ("coverage_top_n", {"n": 1}, [(1990, 4, 1, 50.0, 25.0, 100.0, 0.0), (2000, 1, 1, 0.0, 0.0, 0.0, 0.0)]),
    ("top_lost_titles", {}, [("no_slug", 1, E, "Epsilon", 2001, 5000, None), ("not_in_catalog", 1, D, "Delta", 1994, 6000, "delta")]),
    ("attribute_coverage", {}, [("total", None, 5, 3, 3, 2, 2, 1, 1, 1, 1, 60.0, 60.0, 20.0, 20.0), ("decade", 1990, 4, 3, 3, 2, 2, 1, 1, 1, 1, 75.0, 75.0, 25.0, 25.0),
                                ("decade", 2000, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0.0, 0.0, 0.0, 0.0)]),
    ("top_countries", {}, [("FR", 2, 40.0, 1), ("US", 2, 40.0, 1)]),
    ("top_countries", {"k": 1}, [("FR", 2, 40.0, 1)]),
    ("certificate_distribution", {}, [("14", 14, 1, 100.0, 1)]),
    ("link_coverage", {}, [("total", None, 5, 3, 2, 3, 3, 60.0), ("vote_band", BANDS[0], 1, 1, 1, 0, 1, 100.0), ("vote_band", BANDS[1], 1, 1, 1, 0, 1, 100.0),
                           ("vote_band", BANDS[2], 3, 1, 0, 3, 1, 33.3)]),
    ("reverse_link_coverage", {}, [("movie", 5, 71.4), ("tvEpisode", 1, 14.3), ("missing", 1, 14.3)]),
    ("name_year_match", {}, [(A, 200_000, 1991, "alpha", 40), (B, 30_000, 1992, "beta", 100), (C, 6_000, 1993, "gamma", 1), ("tt0000006", 4_999, 2002, "zeta", 30)]),
    ("match_coverage", {}, [("band", BANDS[0], 1, 1, 1, 0, 0, 0.0), ("band", BANDS[1], 1, 1, 1, 1, 0, 100.0), ("band", BANDS[2], 4, 1, 0, 0, 0, 0.0),
                            ("band", "d. 1k-5k", 1, 1, 1, 0, 0, 0.0), ("decade", "1990", 4, 3, 2, 1, 0, 25.0), ("decade", "2000", 2, 1, 1, 0, 0, 0.0),
                            ("decade", None, 1, 0, 0, 0, 0, 0.0)]),
    ("key_profile", {}, [(7, 5, 6, 5, 6, 1, 1, 0, 1)]),
    ("duplicate_causes", {}, [("imdb", "identical rows", 1, 2), ("slug", "same imdb", 1, 2)]),
    ("column_profile", {}, [(176, 100, 5, 1, 2.5, 5.0, 3.543, 0, 5)]),
    ("decade_profile", {}, [(1990, 4, 6.5, 60_500, 18_000.0), (2000, 2, 6.5, 5_000, 4_999.5)]),
    ("threshold_sweep", {}, [(1990, 4, 4, 4, 2, 1), (2000, 2, 2, 1, 0, 0)]),
    ("vote_threshold_calibration", {}, [(BANDS[0], 1, 1, 8.0, None), (BANDS[1], 1, 2, 6.0, None), (BANDS[2], 4, 6, 5.75, 2.99), ("d. 1k-5k", 1, 7, 4.0, None)]),
    ("rating_volume_histogram", {}, [("b. 100-1000", 1, 100), ("c. 30-100", 2, 70), ("e. <10", 2, 6)]),
    ("panel_rater_profile", {}, [(1, "<18", 1, 33.3, 1, 2, 4.5), (25, "25-34", 2, 66.7, 0, 3, 2.667)]),
    ("panel_time_window", {}, [(1995, 3, 2, 60.0), (1996, 2, 1, 40.0)]),
    ("region_reach", {}, [("BR", 1, 14.3), ("FR", 1, 14.3), ("US", 1, 14.3), (None, 1, 14.3)]),
    ("region_fanout", {}, [(2, 1.5, 1.5, 1, 2, 50.0, 50.0)]),
    ("original_title_region", {}, [("FR", 1), ("US", 1)]),
    ("original_title_regions_for", {"keys": [A, E]}, [(A, "US", "US")]),
    ("item_release_compare", {}, [(3, 2, 1, 1)]),
    ("row_counts", {}, [(name, len(rows)) for name, rows in TABLES.items()]),
    ("canon_trend", {}, [(1990, "imdb", 1, 8.0, 1 / math.sqrt(2.5)), (1990, "letterboxd", 1, 3.0, -1 / ROOT2), (1990, "tmdb", 1, 7.0, -1 / ROOT2)]),
    ("gap_by_cell", {"min_n": 1}, [("imdb_letterboxd", 1990, "q4", 1, -ROOT2, False), ("imdb_letterboxd", 1990, "q3", 1, ROOT2, False)]),
    ("quartile_gap_pivot", {"min_n": 1}, [(1990, None, None, ROOT2, -ROOT2)]),
    ("quartile_gap_pivot", {"min_n": 2}, [(1990, None, None, None, None)]),
    ("pair_dispersion", {"min_n": 2}, [("imdb", "letterboxd", 1990, "all", 2, 2.0), ("imdb", "tmdb", 1990, "all", 2, 2.0), ("letterboxd", "tmdb", 1990, "all", 2, 0.0)]),
    ("origin_effect", {"min_n": 1}, [("US", 1, 0.0, None, None), ("co-production with US", 1, 0.0, None, None)]),
    ("us_presence_gap", {}, [(1990, True, 1, -ROOT2, None, None)]),
    ("visibility_ratio", {}, [(A, 1990, "q4", 200_000, 40, 0.2), (B, 1990, "q3", 30_000, 100, 10 / 3), (C, 1990, "q1", 6_000, 1, 1 / 6), (D, 1990, "q1", 6_000, 0, 0.0),
                              (E, 2000, "q1", 5_000, 0, 0.0)]),
    ("visibility_profile", {"min_n": 1}, [
        ("cell", 1990, "q4", None, 1, 0.2), ("cell", 1990, "q3", None, 1, 10 / 3), ("cell", 1990, "q1", None, 2, 1 / 12), ("cell", 2000, "q1", None, 1, 0.0),
        ("origin", None, None, "US", 1, 0.2), ("origin", None, None, "FR", 1, 1 / 6), ("origin", None, None, "co-production", 1, 10 / 3)]),
    ("temporal_drift", {}, [(A, 1995, 2, 3.0, 11 / 3, -2 / 3), (A, 1996, 1, 5.0, 11 / 3, 4 / 3), (B, 1995, 1, 3.0, 3.0, 0.0), (B, 1996, 1, 3.0, 3.0, 0.0)]),
    ("drift_curve", {"min_ratings": 1, "min_n": 1}, [(4, "canon", 1, -2 / 3), (5, "canon", 1, 4 / 3), (3, "other", 1, 0.0), (4, "other", 1, 0.0)]),
    ("drift_curve", {"min_ratings": 2, "min_n": 2}, [(4, "canon", 1, None)]),
    ("balanced_panel_drift", {"min_ratings": 1, "horizon": 10}, []),
    ("genre_age_deviation", {"min_ratings": 1, "min_n": 2}, [("Drama", 1, "<18", 2, 2, 0.5), ("Drama", 25, "25-34", 2, 2, -0.5)]),
    ("first_genre_age_deviation", {"min_n": 1}, [("Drama", 1, "<18", 2, 2, 0.5), ("Drama", 25, "25-34", 2, 2, -0.5)]),
    ("segment_fact_report", {}, [(4, 2, 40.0, 4)]),
]


@pytest.mark.parametrize("name, options, want", REPORTS, ids=[f"{name}-{k}" for k, (name, *_) in enumerate(REPORTS)])
def test_report(spark, root, name, options, want):
    assert not diff_rows(JOBS[name](spark, root, **options).collect(), want)
