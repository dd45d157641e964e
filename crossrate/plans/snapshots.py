"""Questions to published snapshots: what is in one, and what changed between two."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossrate.operators.normalize import updated_counts, value_counts, with_counted_rank, with_rank
from crossrate.operators.summaries import quantiles, summarise
from crossrate.sources.raw import raw_path, register_layers
from crossrate.sources.sinks import written

# Published tables: the stored table of each, and its key within a version.
PUBLISHED = {
    "population": ("snapshot_population", ["tconst"]),
    "verified_bridge": ("snapshot_bridge", ["tconst"]),
    "rating_fact": ("snapshot_ratings", ["tconst", "source"]),
}


def snapshot_tables(spark: SparkSession, root: str, version: str) -> dict[str, DataFrame]:
    """One version's tables by their published names."""
    return {name: spark.read.parquet(raw_path(root, stored)).filter(F.col("version") == version).drop("version")
            for name, (stored, _) in PUBLISHED.items()}


def table_changes(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Keys added, removed or changed between two versions of a table, and which columns differ.

    Null equals null and NaN equals NaN; nothing else is tolerated.
    """
    values = sorted(c for c in new.columns if c not in keys)
    a = old.select(*[F.col(c).alias(f"_a_{c}") for c in old.columns], F.lit(True).alias("_in_a"))
    b = new.select(*[F.col(c).alias(f"_b_{c}") for c in new.columns], F.lit(True).alias("_in_b"))
    both = a.join(b, [F.col(f"_a_{k}").eqNullSafe(F.col(f"_b_{k}")) for k in keys], "full_outer")
    change = F.when(F.col("_in_a").isNull(), "added").when(F.col("_in_b").isNull(), "removed").otherwise("changed")
    differing = F.array_compact(F.array(*[F.when(~F.col(f"_a_{c}").eqNullSafe(F.col(f"_b_{c}")), F.lit(c)) for c in values]))
    rows = both.select(*[F.coalesce(f"_a_{k}", f"_b_{k}").alias(k) for k in keys], change.alias("change"), differing.alias("_differing"))
    return rows.filter((F.col("change") != "changed") | (F.size("_differing") > 0)).select(
        *keys, "change", F.when(F.col("change") == "changed", F.col("_differing")).otherwise(F.array().cast("array<string>")).alias("changed_columns"))


def lake_snapshot_diff(spark: SparkSession, root: str, old_version: str = "2026-09-13",
                       new_version: str = "2026-10-11") -> DataFrame:
    """Rows added, removed and changed between two published versions, table by table."""
    old, new = snapshot_tables(spark, root, old_version), snapshot_tables(spark, root, new_version)
    out = None
    for name, (_, keys) in PUBLISHED.items():
        source = F.col("source") if "source" in keys else F.lit(None).cast("string")
        part = table_changes(old[name], new[name], keys).select(
            F.lit(name).alias("table_name"), "tconst", source.alias("source"), "change", "changed_columns")
        out = part if out is None else out.unionByName(part)
    return out


def column_fill(df: DataFrame, *by: str) -> DataFrame:
    """Per column in order: type, rows, nulls and distinct values; of each group if ``by`` names columns."""
    filled = [(name, kind) for name, kind in df.dtypes if name not in by]
    counts = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(f"_n_{c}") for c, _ in filled],
                                *[F.count_distinct(c).alias(f"_d_{c}") for c, _ in filled])
    lines = [F.struct(F.lit(name).alias("column_name"), F.lit(k).alias("position"), F.lit(kind).alias("data_type"),
                      F.col("_rows").alias("n_rows"), (F.col("_rows") - F.col(f"_n_{name}")).alias("n_null"),
                      F.col(f"_d_{name}").alias("n_distinct")) for k, (name, kind) in enumerate(filled, 1)]
    return counts.select(*by, F.inline(F.array(*lines)))


def snapshot_dictionary(spark: SparkSession, root: str, version: str = "2026-10-11") -> DataFrame:
    """Every column of a published version and how well it is filled.

    Afterwards the version's tables answer SQL under their published names.
    """
    tables = snapshot_tables(spark, root, version)
    register_layers(spark, tables)
    out = None
    for name, df in tables.items():
        part = column_fill(df).select(F.lit(name).alias("table_name"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def _ranked_scores(spark: SparkSession, root: str, version: str, min_votes: int) -> DataFrame:
    """The scores of one published version that take a place within their source."""
    rows = snapshot_tables(spark, root, version)["rating_fact"]
    return rows.filter((F.col("votes") >= min_votes) & F.col("score").isNotNull() & ~F.isnan("score")).select("tconst", "source", "score")


def position_moves(spark: SparkSession, root: str, old_version: str = "2026-09-13", new_version: str = "2026-10-11",
                   min_votes: int = 30) -> DataFrame:
    """Each title's position within its source in two published versions, how it moved, and whether its own score did."""
    def ranked(version: str, side: str) -> DataFrame:
        rows = _ranked_scores(spark, root, version, min_votes)
        return with_rank(rows, ["source"], "score", f"{side}_position").withColumnRenamed("score", f"_{side}_score")

    both = ranked(old_version, "old").join(ranked(new_version, "new"), ["tconst", "source"], "full_outer")
    old, new = F.col("old_position"), F.col("new_position")
    cause = (F.when(old.isNull(), "entered").when(new.isNull(), "left").when(F.col("_old_score") != F.col("_new_score"), "own score")
             .when(old != new, "others").otherwise("none"))
    return both.select("tconst", "source", old, new, (new - old).alias("move"), cause.alias("cause"))


def updated_positions(spark: SparkSession, root: str, old_version: str = "2026-09-13", new_version: str = "2026-10-11",
                      min_votes: int = 30) -> DataFrame:
    """Each title's position within its source in the new version, from the old version's counts and the rows that changed.

    The counts of the old version are stored; only added, removed and changed
    scores are counted again, so a refresh that touches few titles counts few rows.
    """
    old, new = (_ranked_scores(spark, root, version, min_votes) for version in (old_version, new_version))
    stored = written(value_counts(old, ["source"], "score"), "score-counts")
    row = ["tconst", "source", "score"]
    counts = written(updated_counts(stored, old.join(new, row, "left_anti"), new.join(old, row, "left_anti"), ["source"], "score"), "score-counts")
    return with_counted_rank(new, counts, ["source"], "score", "position")


VOTE_SHARES = {"lowest_tenth": 0.1, "lower_quarter": 0.25, "median": 0.5, "upper_quarter": 0.75, "highest_tenth": 0.9}


def vote_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """How votes are spread over titles, per source and version and, with a null version, over all versions of a source.

    One summary per source and version is stored; everything is read from
    those, so a new version never needs the rows of earlier ones.
    """
    ratings = spark.read.parquet(raw_path(root, PUBLISHED["rating_fact"][0]))
    stored = written(summarise(ratings, ["source", "version"], "votes"), "vote-summaries")
    merged = quantiles(stored, ["source"], VOTE_SHARES).withColumn("version", F.lit(None).cast("string"))
    return quantiles(stored, ["source", "version"], VOTE_SHARES).unionByName(merged)
