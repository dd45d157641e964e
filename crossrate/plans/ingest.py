"""Bronze jobs: load raw inputs with declared schemas, unchanged in content.

Each ``ingest_*`` function returns the DataFrame its report shows;
:func:`crossrate.plans.refresh.run_lake` writes the bronze tables themselves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossrate.functions.scalars import with_totals
from crossrate.plans.lake import FilmLake
from crossrate.plans.snapshots import column_fill
from crossrate.sources.files import read_raw_files
from crossrate.sources.raw import RAW_TABLES
from crossrate.sources.sinks import LayerStore


def ingest_title_dump(spark: SparkSession, root: str) -> DataFrame:
    """Title dump rows with their vote counts (exact key match, null when absent)."""
    lake = FilmLake(spark, root)
    r = lake.raw("title_ratings").select("tconst", "averageRating", "numVotes")
    return lake.raw("title_basics").join(r, "tconst", "left")


def ingest_id_pairs(spark: SparkSession, root: str) -> DataFrame:
    """The knowledge-graph ID export typed: blank nodes become null, provider ids integers."""
    return FilmLake(spark, root).id_pairs_typed


def ingest_links_and_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Slug catalogue rows with their rating counts (0 when none)."""
    lake = FilmLake(spark, root)
    vol = lake.slug_volume.withColumnRenamed("slug", "film_id")
    return (lake.raw("slug_films").join(vol, "film_id", "left")
            .select("film_id", "film_name", "year", "poster_url",
                    F.coalesce("n_slug_ratings", F.lit(0)).cast("bigint").alias("n_ratings")))


def ingest_panel(spark: SparkSession, root: str) -> DataFrame:
    """Panel users with their rating counts (0 when none); age codes kept as given."""
    lake = FilmLake(spark, root)
    n = lake.raw("panel_ratings").groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    return (lake.raw("panel_users").join(n, "user_id", "left")
            .select("user_id", "gender", "age", "occupation", "zip",
                    F.coalesce("n_ratings", F.lit(0)).cast("bigint").alias("n_ratings")))


def ingest_timed_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Per-film yearly rollup of the timed ratings."""
    r = FilmLake(spark, root).timed_rollup
    return r.select("movieId", F.col("rating_year").cast("int").alias("rating_year"),
                    "n_ratings", "mean_rating")


def row_counts(spark: SparkSession, root: str, tables=RAW_TABLES) -> DataFrame:
    """One labelled row count per raw input table."""
    lake = FilmLake(spark, root)
    parts = [lake.raw(t).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(t).alias("table_name"), "n_rows")
             for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_files(spark: SparkSession, paths: dict[str, str], out_root: str, rejected: dict[str, DataFrame]) -> DataFrame:
    """Load delivered files, write one bronze table for each, and report what arrived in every column.

    ``paths`` maps raw table names to files or folders in their publisher's
    format; ``rejected`` holds the rows of each table that its file couldn't
    carry.  Per table and column: rows loaded and rejected, nulls and distinct
    values, counted on the written table.
    """
    store = LayerStore(spark, out_root)
    bronze = store.put_many([("bronze", name, df) for name, df in read_raw_files(spark, paths).items()])
    parts = [with_totals(column_fill(df), rejected[name].agg(F.count(F.lit(1)).alias("n_rejected"))).select(
        F.lit(name).alias("table_name"), "column_name", "n_rows", "n_rejected", "n_null", "n_distinct") for name, df in bronze.items()]
    return reduce(DataFrame.unionByName, parts)
