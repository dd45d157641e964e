"""The lake's 26 quality rules, grouped by the tables they read.

Row rules over one table run as one fused aggregation; each rule reports a
violation count and ``passed`` (violations exactly 0; a null count fails).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossrate.functions.scalars import with_totals
from crossrate.operators import quality as q
from crossrate.plans.lake import BRIDGE_METHODS, SOURCES, YEARS, FilmLake

MIN_TITLES = 15000
AGE_RATINGS = ("L", "10", "12", "14", "16", "18")


def population_rules(lake: FilmLake, min_titles: int = MIN_TITLES) -> DataFrame:
    # a title listed twice must count as one repeat, not as every pairing of its rows
    pop = lake.population.join(lake.title_countries.dropDuplicates(["tconst"]), "tconst", "left")
    yr, dec = F.col("year"), F.col("decade")
    rows = q.row_rules(pop, {
        "min_titles": F.when(F.count(F.lit(1)) < min_titles, 1).otherwise(0),
        "unique_title": q.expect_unique(["tconst"]),
        "year_decade": q.count_unless(yr.between(*YEARS) & (dec == (F.floor(yr / 10) * 10))),
        "rank_range": q.expect_range("vote_rank", 0.0, 1.0),
        "sole_iff_one": q.count_unless((F.col("n_countries") == 1) == F.col("sole_country").isNotNull()),
    })
    members = lake.title_country_members
    recount = members.groupBy("tconst").agg(F.count(F.lit(1)).alias("n_countries"),
                                            F.bool_or(F.col("country") == "US").alias("has_anchor"))
    recount = lake.population.select("tconst").join(recount, "tconst", "left").select(
        "tconst", F.coalesce("n_countries", F.lit(0)).cast("bigint").alias("n_countries"),
        F.coalesce("has_anchor", F.lit(False)).alias("has_anchor"))
    reconcile = q.expect_reconciles("countries_reconcile", lake.title_countries, recount, ["tconst"],
                                    ["n_countries", "has_anchor"])
    unique_members = q.row_rules(members, {"member_unique": q.expect_unique(["tconst", "country"])})
    return rows.unionByName(reconcile).unionByName(unique_members)


def bridge_rules(lake: FilmLake) -> DataFrame:
    vb, rec = lake.verified_bridge, lake.verified_records
    one = q.expect_one_to_one("bridge_one_to_one", lake.population, vb, "tconst")
    method = q.row_rules(vb, {"method_domain": q.expect_in_set("method", BRIDGE_METHODS)})
    records = q.row_rules(rec, {
        "record_unique_echo": q.expect_unique(["tconst"]) + q.count_unless(F.col("imdb_id") == F.col("tconst")),
        "rating_domain": q.expect_in_set("rating_br", AGE_RATINGS, null_passes=True),
    })
    return one.unionByName(method).unionByName(records)


def fact_rules(lake: FilmLake) -> DataFrame:
    fact, seg = lake.rating_fact, lake.segment_fact
    orphan = q.expect_foreign_key("fact_orphan", fact, lake.population, "tconst")
    # one aggregation per table; the cross-table rules combine their one-row results
    f = fact.agg(
        q.expect_unique(["tconst", "source"]).alias("fact_unique"),
        q.expect_in_set("source", SOURCES).alias("source_domain"),
        q.count_unless(F.col("score").between(F.col("scale_min"), F.col("scale_max"))).alias("score_in_scale"),
        q.count_unless(F.col("votes") > 0).alias("votes_positive"),
        q.count_unless(F.col("collected_on").isNotNull() & (F.col("measure") == "acumulado")).alias("dated"),
        F.count_if(F.col("source") == "imdb").alias("_imdb"))
    s = seg.agg(
        q.expect_unique(["tconst", "age_code", "gender"]).alias("segment_unique"),
        q.count_unless(F.col("mean_rating").between(1, 5) & (F.col("n_ratings") > 0)
                       & (F.col("measure") == "janela")).alias("segment_range"),
        F.coalesce(F.sum("n_ratings"), F.lit(0)).alias("_seg"))
    pop = lake.population.agg(F.count(F.lit(1)).alias("_pop"))
    joined = lake.joined_panel_ratings.agg(F.count(F.lit(1)).alias("_joined"))
    names = ["fact_unique", "source_domain", "score_in_scale", "votes_positive", "dated", "anchor_covers",
             "segment_unique", "segment_range", "segment_reconciles"]
    one = with_totals(f, s, pop, joined).select(
        *[F.col(n).cast("bigint").alias(n) for n in names
          if n not in ("anchor_covers", "segment_reconciles")],
        F.abs(F.col("_imdb") - F.col("_pop")).cast("bigint").alias("anchor_covers"),
        F.abs(F.col("_seg") - F.col("_joined")).cast("bigint").alias("segment_reconciles"))
    return orphan.unionByName(one.unpivot([], names, "rule", "violations"))


def gold_rules(lake: FilmLake) -> DataFrame:
    z = F.col("z")
    normalized = q.row_rules(lake.normalized, {
        "normalized_valid": F.count_if((F.col("votes") < 30) | F.isnan(z) | (F.abs(z) == float("inf"))
                                       | ~F.coalesce(F.col("pct").between(0, 1), F.lit(False)))})
    pairs = q.row_rules(lake.pairs, {
        "pair_order_unique": F.count_if(F.col("source_a") >= F.col("source_b"))
        + q.expect_unique(["tconst", "source_a", "source_b"]),
        "gap_identity": F.count_if(F.abs(F.col("gap_z") - (F.col("z_b") - F.col("z_a"))) > 1e-9),
    })
    drift = q.row_rules(lake.drift, {
        "drift_valid": F.count_if((F.col("n_ratings") <= 0) | ~F.col("rating_year").between(1995, 2023))})
    bands = q.row_rules(lake.age_gradient, {"seven_bands": F.abs(F.count(F.lit(1)) - 7)})
    return normalized.unionByName(pairs).unionByName(drift).unionByName(bands)


# Layers that each group of rules reads many times.
TITLE_LAYERS = ("population_full", "bridge_full", "verification")
FACT_LAYERS = (*TITLE_LAYERS, "rating_fact_full", "segment_cells")
ALL_LAYERS = (*FACT_LAYERS, "drift_full")


def _lake(spark: SparkSession, root: str, layers: tuple[str, ...]) -> FilmLake:
    """The lake with the layers that the rules share checkpointed, and no others."""
    return FilmLake(spark, root).checkpoint_layers(layers)


def check_population(spark: SparkSession, root: str, min_titles: int = MIN_TITLES) -> DataFrame:
    """Quality rules on the population and its countries."""
    return q.with_verdict(population_rules(_lake(spark, root, TITLE_LAYERS), min_titles))


def check_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Quality rules on the verified bridge and provider records."""
    return q.with_verdict(bridge_rules(_lake(spark, root, TITLE_LAYERS)))


def check_facts(spark: SparkSession, root: str) -> DataFrame:
    """Quality rules on the rating fact and the segment fact."""
    return q.with_verdict(fact_rules(_lake(spark, root, FACT_LAYERS)))


def check_gold(spark: SparkSession, root: str) -> DataFrame:
    """Quality rules on normalised scores, pair divergence, drift and the age gradient."""
    return q.with_verdict(gold_rules(_lake(spark, root, ALL_LAYERS)))


def lake_rules(lake: FilmLake, min_titles: int = MIN_TITLES) -> DataFrame:
    return q.run_checks([population_rules(lake, min_titles), bridge_rules(lake), fact_rules(lake),
                         gold_rules(lake)])


def quality_gate(spark: SparkSession, root: str, min_titles: int = MIN_TITLES) -> DataFrame:
    """All 26 rules; the run passes only when every rule passes (see :func:`enforce`)."""
    return lake_rules(_lake(spark, root, ALL_LAYERS), min_titles)


enforce = q.enforce
