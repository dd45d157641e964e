"""The raw inputs as their publishers deliver them: one file format per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crossrate.sources.delimited import read_multichar, read_quoted_tsv, read_typed_csv, read_unquoted_tsv
from crossrate.sources.raw import RAW_SCHEMAS
from crossrate.sources.request_log import read_request_log_files

TITLE_DUMP = ("title_basics", "title_ratings", "alt_titles")
CSV_FILES = ("id_links", "slug_films", "slug_ratings", "timed_ratings")
PANEL_FILES = ("panel_users", "panel_ratings", "panel_items")


def read_raw_file(spark: SparkSession, name: str, path: str) -> DataFrame:
    """One raw table from its delivered file, files or folder, with its declared schema.

    The title dump is unquoted TSV, the panel's files are Latin-1 with ``::``
    between fields, the ID export is quoted TSV, the request log is JSONL and
    all others are quoted CSV.
    """
    if name == "request_log":
        return read_request_log_files(spark, path)
    schema = RAW_SCHEMAS[name]
    if name == "id_pairs":
        return read_quoted_tsv(spark, path, schema.names)
    if name in TITLE_DUMP:
        return read_unquoted_tsv(spark, path, schema)
    if name in PANEL_FILES:
        return read_multichar(spark, path, schema, encoding="ISO-8859-1")
    if name in CSV_FILES:
        return read_typed_csv(spark, path, schema)
    raise ValueError(f"unknown raw table {name}")


def read_raw_files(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    """Raw tables by name, for ``run_lake(tables=...)``."""
    return {name: read_raw_file(spark, name, path) for name, path in paths.items()}
