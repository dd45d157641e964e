"""Declared schemas of the raw inputs and a reader that applies them.

Raw inputs are never inferred: every reader states the column types, so a
drifting file fails loudly instead of changing a downstream type.  Inputs are
stored one table per folder or file, ``<root>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, B = T.StringType(), T.IntegerType(), T.LongType(), T.BooleanType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    # title dump and its vote counts
    "title_basics": _schema(("tconst", S), ("titleType", S), ("primaryTitle", S),
                            ("originalTitle", S), ("isAdult", B), ("startYear", I),
                            ("endYear", I), ("runtimeMinutes", I), ("genres", S)),
    "title_ratings": _schema(("tconst", S), ("averageRating", T.DecimalType(3, 1)),
                             ("numVotes", I)),
    "alt_titles": _schema(("titleId", S), ("ordering", L), ("title", S), ("region", S),
                          ("language", S), ("types", S), ("attributes", S),
                          ("isOriginalTitle", L)),
    # link file of the timed and panel sources; imdbId keeps its zero padding
    "id_links": _schema(("movieId", L), ("imdbId", S), ("tmdbId", L)),
    # knowledge-graph export, all text
    "id_pairs": _schema(("imdb", S), ("lb", S), ("tmdb", S)),
    "slug_films": _schema(("film_id", S), ("film_name", S), ("year", I), ("poster_url", S)),
    "slug_ratings": _schema(("user_name", S), ("film_id", S), ("rating", T.DecimalType(2, 1))),
    "timed_ratings": _schema(("userId", L), ("movieId", L), ("rating", T.DecimalType(2, 1)),
                             ("timestamp", L)),
    "panel_users": _schema(("user_id", L), ("gender", S), ("age", I), ("occupation", I),
                           ("zip", S)),
    "panel_ratings": _schema(("user_id", L), ("movie_id", L), ("rating", I), ("ts", L)),
    "panel_items": _schema(("movie_id", L), ("title", S), ("genres", S)),
    # the metadata crawl's JSONL lines, one row per line
    "request_log": _schema(("file_name", S), ("line_no", L), ("line", S)),
}

RAW_TABLES = tuple(RAW_SCHEMAS)


def raw_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw input with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(raw_path(root, name))


def register_layers(spark: SparkSession, tables: dict[str, DataFrame]) -> list[str]:
    """Expose DataFrames as temporary views for ad-hoc SQL; returns the names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return sorted(tables)


def read_layer(spark: SparkSession, root: str, names, columns: dict | None = None) -> dict[str, DataFrame]:
    """Scan written Parquet tables, whole or by column list."""
    out = {}
    for name in names:
        df = spark.read.parquet(f"{root.rstrip('/')}/{name}")
        cols = (columns or {}).get(name)
        out[name] = df.select(*cols) if cols else df
    return out
