"""Readers of the raw delimited and JSONL formats, by exact round trips."""

import os

from crossrate.sources import delimited
from crossrate.sources.raw import RAW_SCHEMAS
from crossrate.sources.request_log import read_request_log_files


def _write(path, text, encoding="utf-8"):
    with open(path, "w", encoding=encoding, newline="") as f:
        f.write(text)
    return path


def test_unquoted_tsv_keeps_quotes_nulls_and_booleans(spark, tmp_path):
    # rows made up for the test: an unbalanced quote, accents, \N nulls and 0/1 flags
    text = ("tconst\ttitleType\tprimaryTitle\toriginalTitle\tisAdult\tstartYear\tendYear\truntimeMinutes\tgenres\n"
            'tt0000001\tmovie\t"Quiet Mountain\t"Quiet Mountain\t0\t1999\t\\N\t95\tDrama,Crime\n'
            "tt10000002\tshort\tFaçade\tFaçade\t1\t\\N\t\\N\t\\N\t\\N\n")
    path = _write(tmp_path / "basics.tsv", text)
    rows = delimited.read_unquoted_tsv(spark, str(path), RAW_SCHEMAS["title_basics"]).collect()
    assert rows[0].primaryTitle == '"Quiet Mountain' and rows[0].isAdult is False and rows[0].endYear is None
    assert rows[1].isAdult is True and rows[1].startYear is None and rows[1].genres is None
    assert rows[1].primaryTitle == "Façade" and rows[1].tconst == "tt10000002"


def test_typed_csv_keeps_padding_and_literal_null_key(spark, tmp_path):
    # made up for the test
    path = _write(tmp_path / "films.csv", 'film_id,film_name,year,poster_url\nnull,"Say ""Hi""",2001,\n'
                                           'film:12,"A, B",,http://x\n')
    rows = delimited.read_typed_csv(spark, str(path), RAW_SCHEMAS["slug_films"]).collect()
    assert rows[0].film_id == "null" and rows[0].film_name == 'Say "Hi"' and rows[0].poster_url is None
    assert rows[1].film_name == "A, B" and rows[1].year is None
    links = _write(tmp_path / "links.csv", "movieId,imdbId,tmdbId\n1,0000001,31\n2,12345678,\n")
    lrows = delimited.read_typed_csv(spark, str(links), RAW_SCHEMAS["id_links"]).collect()
    assert lrows[0].imdbId == "0000001" and lrows[1].tmdbId is None


def test_multichar_latin1(spark, tmp_path):
    # made up for the test
    path = _write(tmp_path / "movies.dat", "1::Façade, The (1999)::Drama|Crime\n2::Zoë (2001)::(no genres listed)\n",
                  encoding="latin-1")
    rows = delimited.read_multichar(spark, str(path), RAW_SCHEMAS["panel_items"], encoding="ISO-8859-1").collect()
    assert rows[0].title == "Façade, The (1999)" and rows[1].genres == "(no genres listed)"


def test_quoted_tsv_positional(spark, tmp_path):
    path = _write(tmp_path / "pairs.tsv", '?imdb\t?lb\t?tmdb\n"tt0000001"\t"slug-a"\t"31"\n"tt2"\t"b"\t\n')
    rows = delimited.read_quoted_tsv(spark, str(path), ["imdb", "lb", "tmdb"]).collect()
    assert (rows[0].imdb, rows[0].lb, rows[0].tmdb) == ("tt0000001", "slug-a", "31")


def test_infer_and_describe(spark, tmp_path):
    path = _write(tmp_path / "x.csv", "a,b,c\n1,2.5,x\n2,,y\n")
    rows = {r.column: r.type for r in delimited.infer_and_describe(spark, str(path)).collect()}
    assert rows == {"a": "int", "b": "double", "c": "string"}


def test_jsonl_files_are_numbered_per_file(spark, tmp_path):
    d = tmp_path / "log"
    os.makedirs(d)
    _write(d / "movie-000.jsonl", '{"a": 1}\n{"a": 2}\n{"a": 3}\n')
    _write(d / "movie-001.jsonl.part", '{"a": 4}\n{"a": ')
    rows = sorted(tuple(r) for r in read_request_log_files(spark, str(d)).collect())
    assert rows == [("movie-000.jsonl", 1, '{"a": 1}'), ("movie-000.jsonl", 2, '{"a": 2}'),
                    ("movie-000.jsonl", 3, '{"a": 3}'), ("movie-001.jsonl.part", 1, '{"a": 4}'),
                    ("movie-001.jsonl.part", 2, '{"a": ')]


def test_log_lines_keep_their_numbers_when_files_are_read_in_blocks(spark, tmp_path):
    d = tmp_path / "log"
    os.makedirs(d)
    for name, n in (("a.jsonl", 500), ("b.jsonl.part", 301)):
        _write(d / name, "\n".join(f'{{"n": {k}, "pad": "{"x" * (k % 37)}"}}' for k in range(1, n + 1)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        log = read_request_log_files(spark, str(d))
        rows = log.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r.file_name, r.line_no) for r in rows) == [("a.jsonl", k) for k in range(1, 501)] + [("b.jsonl.part", k) for k in range(1, 302)]
    assert all(r.line.startswith(f'{{"n": {r.line_no},') for r in rows)
