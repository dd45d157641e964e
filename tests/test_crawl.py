"""A five-title crawl replayed from its log: state, plan, resumption, parse and verification."""

import json

import pytest
from pyspark.sql import functions as F

from crossrate.operators import identity as idn
from crossrate.operators import payloads as pl


def _line(tipo, tconst, tmdb, status, body):
    return json.dumps({"tipo": tipo, "tconst_esperado": tconst, "tmdb_id_consultado": tmdb, "status_http": status,
                       "tentativas": 1, "duracao_segundos": 0.1, "capturado_em": "2026-09-13T10:00:00+00:00",
                       "erro": None, "resposta": body})


def _detail(tmdb, imdb, **extra):
    body = {"id": tmdb, "title": f"Film {tmdb}", "external_ids": {"imdb_id": imdb}}
    body.update(extra)
    return body


# Made up for the test: five titles taking five paths through the crawl.
#   tt0000001  bridge id 11, confirmed
#   tt0000002  conflicting ids 21 and 22; 21 echoes another title, 22 fails once then succeeds
#   tt0000003  no id; lookup finds 31, whose detail sits in a file cut short (.part)
#   tt0000004  bridge id 41, only server errors so far
#   tt0000005  no id; lookup finds nothing
LOG = [
    ("find-000.jsonl", 1, _line("find", "tt0000003", None, 200, {"movie_results": [{"id": 31}]})),
    ("find-000.jsonl", 2, _line("find", "tt0000005", None, 200, {"movie_results": []})),
    ("movie-000.jsonl", 1, _line("movie", "tt0000001", 11, 200, _detail(11, "tt0000001", release_date="2001-02-03",
        release_dates={"results": [{"iso_3166_1": "BR", "release_dates": [
            {"certification": " 14 ", "type": 1, "release_date": "2001-01-01"},
            {"certification": "12", "type": 3, "release_date": None},
            {"certification": "", "type": 3, "release_date": "2000-01-01"}]}]},
        credits={"cast": [{"name": "A"}, {"name": ""}, {"name": "C"}, {"name": None}, {"name": "E"}, {"name": "F"}],
                 "crew": [{"job": "Writer", "name": "W"}, {"job": "Director", "name": "D1"},
                          {"job": "Director", "name": ""}, {"job": "Director", "name": "D2"}]}))),
    ("movie-000.jsonl", 2, _line("movie", "tt0000002", 21, 200, _detail(21, "tt9999999"))),
    ("movie-000.jsonl", 3, _line("movie", "tt0000002", 22, 429, None)),
    ("movie-000.jsonl", 4, _line("movie", "tt0000004", 41, 500, None)),
    ("movie-000.jsonl", 5, '{"tipo": "movie", "tconst_esperado": "tt0000004", "tmdb_id_cons'),
    ("movie-001.jsonl", 1, _line("movie", "tt0000002", 22, 200, _detail(22, "tt0000002", release_date="2004-13-40"))),
    ("movie-001.jsonl", 2, _line("movie", "tt0000001", 11, 200, {})),
    ("movie-002.jsonl.part", 1, _line("movie", "tt0000003", 31, 200, _detail(31, "tt0000003"))),
    ("movie-000.jsonl", 6, _line("movie", "tt0000001", 11, 500, None)),
]

BRIDGE = [("tt0000001", 11, "ambos"), ("tt0000002", 21, "divergente"), ("tt0000003", None, "nenhum"),
          ("tt0000004", 41, "movielens"), ("tt0000005", None, "nenhum")]
PAIRS = [("tt0000002", "slug-2", 22), ("tt0000002", "slug-2b", 21), ("tt0000002", "slug-2c", None)]


@pytest.fixture()
def log(spark):
    return spark.createDataFrame(LOG, "file_name string, line_no bigint, line string")


@pytest.fixture()
def bridge(spark):
    return spark.createDataFrame(BRIDGE, "tconst string, tmdb_id bigint, method string").select(
        "tconst", "tmdb_id", F.lit(None).cast("string").alias("slug"), "method",
        F.lit(False).alias("slug_ambiguous"), F.lit(False).alias("slug_shared"))


def test_state_keeps_the_last_record_of_any_status(log):
    s = {(r.tipo, r.tconst_esperado, r.tmdb_id): r for r in pl.request_state(log).collect()}
    # the last record is a success with an empty body: not done, whatever came before
    assert s[("movie", "tt0000001", 11)].status == 200 and not s[("movie", "tt0000001", 11)].has_body
    assert not s[("movie", "tt0000001", 11)].done
    assert s[("movie", "tt0000004", 41)].status == 500 and not s[("movie", "tt0000004", 41)].done
    assert s[("movie", "tt0000002", 22)].status == 200 and s[("movie", "tt0000002", 22)].done
    assert s[("find", "tt0000003", None)].hits == [31]
    assert s[("find", "tt0000005", None)].hits == []
    assert s[("movie", "tt0000003", 31)].echoed_key == "tt0000003"


def test_plan_and_resume(spark, log, bridge):
    pairs = spark.createDataFrame(PAIRS, "imdb_id string, letterboxd_slug string, tmdb_id bigint")
    state = pl.request_state(log)
    plan = {tuple(r) for r in pl.plan_requests(bridge, pairs, state).collect()}
    assert plan == {("find", "tt0000003", None), ("find", "tt0000005", None), ("movie", "tt0000001", 11),
                    ("movie", "tt0000002", 21), ("movie", "tt0000002", 22), ("movie", "tt0000004", 41),
                    ("movie", "tt0000003", 31)}
    pending = {tuple(r) for r in pl.pending_requests(pl.plan_requests(bridge, pairs, state), state).collect()}
    assert pending == {("movie", "tt0000001", 11), ("movie", "tt0000004", 41)}
    # the crawl resumes: the pending calls finish (one success, one 404)
    more = spark.createDataFrame([
        ("movie-003.jsonl", 1, _line("movie", "tt0000001", 11, 200, _detail(11, "tt0000001"))),
        ("movie-003.jsonl", 2, _line("movie", "tt0000004", 41, 404, None))], "file_name string, line_no bigint, line string")
    state2 = pl.request_state(log.unionByName(more))
    assert pl.pending_requests(pl.plan_requests(bridge, pairs, state2), state2).count() == 0


def test_parse_keeps_last_success_in_log_order(log):
    p = {(r.tconst_esperado, r.tmdb_id): r for r in pl.parse_request_log(log).collect()}
    assert set(p) == {("tt0000001", 11), ("tt0000002", 21), ("tt0000002", 22), ("tt0000003", 31)}
    first = p[("tt0000001", 11)]
    assert first.cert_br == "12" and first.cert_br_type == 3          # type 3 beats type 1; blank skipped
    assert first.directors == ["D1", "D2"] and first.director == "D1"
    assert first.top_cast == ["A", "C", "E"]                           # first five, then unnamed dropped
    assert str(first.release_date) == "2001-02-03"
    assert p[("tt0000002", 22)].release_date is None                   # invalid date
    assert p[("tt0000002", 22)].genres == [] and p[("tt0000002", 22)].keywords == []


def test_verification_and_summary(spark, log, bridge):
    parsed = pl.parse_request_log(log)
    v = {r.tconst: r for r in idn.verify_bridge(bridge, parsed).collect()}
    assert (v["tt0000001"].tmdb_id, v["tt0000001"].method) == (11, "ambos")
    assert (v["tt0000002"].tmdb_id, v["tt0000002"].method) == (22, "arbitrado_tmdb")
    assert (v["tt0000003"].tmdb_id, v["tt0000003"].method) == (31, "tmdb_find")
    assert (v["tt0000004"].tmdb_id, v["tt0000004"].method) == (41, "nao_validado")
    assert (v["tt0000005"].tmdb_id, v["tt0000005"].method) == (None, "nenhum")
    assert v["tt0000002"].record.tmdb_id == 22 and v["tt0000004"].record is None
    unverified = {r.tconst for r in pl.unverified_entities(bridge, pl.request_state(log)).collect()}
    assert unverified == {"tt0000001", "tt0000004", "tt0000005"}
    s = pl.request_summary(bridge, pl.request_state(log), parsed).collect()[0]
    assert (s.titles, s.verified, s.unverified) == (5, 2, 3)
    assert (s.wrong_identity, s.not_found, s.failed, s.parsed_rows) == (2, 0, 1, 4)


def test_broken_and_empty_bodies_are_skipped(log):
    from crossrate.sources.request_log import broken_lines, parse_envelopes
    assert broken_lines(log).count() == 1
    env = parse_envelopes(log)
    assert env.filter((F.col("tconst_esperado") == "tt0000001") & ~F.col("has_body")
                      & (F.col("status_http") == 200)).count() == 1
