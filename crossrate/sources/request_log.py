"""The metadata crawl's request log: reading, ordering and envelope parsing.

A log is a set of JSONL files.  Finished files are named ``*.jsonl``; a file
cut short by a stop is ``*.jsonl.part``.  Log order is: finished files by
name, then partial files by name, then line number.  Lines that are not a
valid JSON object (for instance a line cut off mid-write) are skipped.

The body (``resposta``) is kept as raw JSON text in the envelope so that an
empty object ``{}`` can be told apart from a body with content; it is parsed
with its own declared schema only where needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()


def _arr(*fields) -> T.ArrayType:
    return T.ArrayType(T.StructType([T.StructField(n, t) for n, t in fields]))


# Envelope fields are read as text and cast afterwards, so that a value of an
# unexpected type nulls one field instead of discarding a valid JSON line.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField(name, S) for name in (
        "tipo", "tconst_esperado", "tmdb_id_consultado", "status_http", "tentativas",
        "duracao_segundos", "capturado_em", "erro", "resposta")
])

BODY_SCHEMA = T.StructType([
    T.StructField("id", L), T.StructField("title", S), T.StructField("original_title", S),
    T.StructField("release_date", S), T.StructField("original_language", S),
    T.StructField("status", S), T.StructField("vote_average", D),
    T.StructField("vote_count", L), T.StructField("popularity", D),
    T.StructField("runtime", I), T.StructField("budget", L), T.StructField("revenue", L),
    T.StructField("external_ids", T.StructType([T.StructField("imdb_id", S)])),
    T.StructField("genres", _arr(("name", S))),
    T.StructField("keywords", T.StructType([
        T.StructField("keywords", _arr(("name", S))),
        T.StructField("results", _arr(("name", S)))])),
    T.StructField("production_countries", _arr(("iso_3166_1", S), ("name", S))),
    T.StructField("production_companies", _arr(("name", S))),
    T.StructField("spoken_languages", _arr(("iso_639_1", S))),
    T.StructField("credits", T.StructType([
        T.StructField("cast", _arr(("name", S))),
        T.StructField("crew", _arr(("job", S), ("name", S)))])),
    T.StructField("release_dates", T.StructType([
        T.StructField("results", T.ArrayType(T.StructType([
            T.StructField("iso_3166_1", S),
            T.StructField("release_dates", _arr(("certification", S), ("type", I),
                                                ("release_date", S)))])))])),
    T.StructField("movie_results", _arr(("id", L))),
])

_JSON_OPTS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}
_ENVELOPE_WITH_CORRUPT = T.StructType(ENVELOPE_SCHEMA.fields + [T.StructField("_corrupt", S)])


def read_request_log_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Read JSONL files into (file_name, line_no, line) rows.

    ``line_no`` counts from 1 within each file.  Spark reads a large file in
    blocks; a line's number is its place in its block plus the lines of the
    file's earlier blocks, so no task has to hold a whole file.
    """
    lines = spark.read.text(pattern).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line"), F.monotonically_increasing_id().alias("_pos"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_n")).select(
        "file_name", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("file_name", "_block").orderBy("_pos"))
    return (lines.withColumn("_place", place).join(blocks, ["file_name", "_block"])
            .select("file_name", (F.col("_before") + F.col("_place")).alias("line_no"), "line"))


def log_order(file_name: Column | str = "file_name", line_no: Column | str = "line_no") -> Column:
    """Sort key of a line in log order: finished files, then partial ones."""
    fn = F.col(file_name) if isinstance(file_name, str) else file_name
    ln = F.col(line_no) if isinstance(line_no, str) else line_no
    return F.struct(fn.endswith(".part").alias("is_part"), fn.alias("file"), ln.alias("line"))


def parse_envelopes(log: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """Parse each line's envelope; broken lines are dropped.

    Output: the envelope fields, ``body`` (raw JSON text of ``resposta``),
    ``has_body`` (body neither null nor an empty object), ``ord`` (the
    log-order key) and the envelope fields that ``more`` names, as text.
    """
    schema = _ENVELOPE_WITH_CORRUPT
    parsed = log.select(
        log_order().alias("ord"),
        F.from_json(F.col("line"), schema, _JSON_OPTS).alias("e"),
        F.trim(F.col("line")).startswith("{").alias("_is_object"))
    valid = parsed.filter(F.col("e").isNotNull() & F.col("e._corrupt").isNull() & F.col("_is_object"))
    body = F.col("e.resposta")
    empty_body = F.regexp_replace(body, r"\s", "") == F.lit("{}")
    return valid.select(
        "ord",
        F.col("e.tipo").alias("tipo"),
        F.col("e.tconst_esperado").alias("tconst_esperado"),
        F.col("e.tmdb_id_consultado").try_cast("bigint").alias("tmdb_id_consultado"),
        F.col("e.status_http").try_cast("int").alias("status_http"),
        F.col("e.capturado_em").alias("capturado_em"),
        body.alias("body"),
        (body.isNotNull() & ~F.coalesce(empty_body, F.lit(False))).alias("has_body"),
        *[F.col(f"e.{name}").alias(name) for name in more])


def broken_lines(log: DataFrame) -> DataFrame:
    """Lines that are not a valid JSON object (cut off, garbled)."""
    e = F.from_json(F.col("line"), _ENVELOPE_WITH_CORRUPT, _JSON_OPTS)
    return log.filter(e.isNull() | e["_corrupt"].isNotNull() | ~F.trim(F.col("line")).startswith("{"))


def parse_body(body: Column) -> Column:
    return F.from_json(body, BODY_SCHEMA)
