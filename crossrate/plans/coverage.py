"""Coverage jobs: how much of the population each link step and each
provider attribute reaches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossrate.functions.bands import (PROFILE_VOTE_EDGES, PROFILE_VOTE_LABELS, decade,
                                       quartile_long, vote_band)
from crossrate.functions.labels import rating_sort_order
from crossrate.functions.numeric import pct
from crossrate.functions.scalars import with_totals
from crossrate.operators import identity as idn
from crossrate.operators.coverage import (add_pcts, grouped_counts, pivot_report, top_k, top_n_within,
                                          value_shares)
from crossrate.plans.lake import FilmLake

QUARTILE_LABELS = ("q1 base 25%", "q2", "q3", "q4 top 25%")


def link_flags(spark: SparkSession, root: str) -> DataFrame:
    """Per population title: vote band and whether each link step to the slug source holds."""
    return FilmLake(spark, root).link_flags


def _funnel_counts():
    return {"has_slug": F.count_if("has_slug"), "in_catalog": F.count_if("in_catalog"),
            "has_1": F.count_if("has_1"), "has_30": F.count_if("has_30"), "has_100": F.count_if("has_100")}


def coverage_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Counts and percentages of each link step: overall, by decade, by vote band."""
    return funnel_table(FilmLake(spark, root))


def funnel_table(lake: FilmLake) -> DataFrame:
    flags = lake.link_flags
    g = grouped_counts(flags, {"total": None, "decade": "decade", "vote_band": "vote_band"}, _funnel_counts())
    return add_pcts(g, {"pct_slug": "has_slug", "pct_catalog": "in_catalog", "pct_30": "has_30",
                        "pct_100": "has_100"})


def coverage_crosstab(spark: SparkSession, root: str, min_n: int = 30) -> DataFrame:
    """Slug-source coverage per decade crossed with vote band and with quartile."""
    return crosstab_table(FilmLake(spark, root), min_n)


def crosstab_table(lake: FilmLake, min_n: int = 30) -> DataFrame:
    flags = lake.link_flags_full
    by_band = flags.select("decade", F.lit("vote_band").alias("col_kind"), F.col("vote_band").alias("col_value"),
                           "has_30", "has_100")
    by_q = flags.select("decade", F.lit("quartile").alias("col_kind"), quartile_long("vote_rank").alias("col_value"),
                        "has_30", "has_100")
    g = by_band.unionByName(by_q).groupBy("decade", "col_kind", "col_value").agg(
        F.count(F.lit(1)).alias("titles"), F.count_if("has_30").alias("has_30"),
        F.count_if("has_100").alias("has_100"))
    return g.select("decade", "col_kind", "col_value", "titles", (F.col("titles") < min_n).alias("small"),
                    "has_30", "has_100", pct("has_30", "titles").alias("pct_30"),
                    pct("has_100", "titles").alias("pct_100"))


def coverage_quartile_wide(spark: SparkSession, root: str) -> DataFrame:
    """Wide decade-by-quartile view of the 100-rating coverage."""
    return quartile_wide_table(crosstab_table(FilmLake(spark, root)))


def quartile_wide_table(crosstab: DataFrame) -> DataFrame:
    x = crosstab.filter(F.col("col_kind") == "quartile")
    return pivot_report(x, "decade", "col_value", "pct_100", QUARTILE_LABELS)


def coverage_top_n(spark: SparkSession, root: str, n: int = 200) -> DataFrame:
    """Per decade, coverage of the n most voted titles beside that of the whole decade.

    The rank filter sits directly on the window, so Spark keeps at most n
    rows per decade in each task before the shuffle (a group limit); the
    whole-decade counts are a plain aggregation.
    """
    flags = FilmLake(spark, root).link_flags_full
    top = top_n_within(flags, "decade", [F.col("numVotes").desc(), F.col("tconst").asc()], n) \
        .filter(F.col("rank") <= n)
    t = top.groupBy("decade").agg(F.count(F.lit(1)).alias("top_titles"), F.count_if("has_30").alias("_t30"),
                                  F.count_if("has_100").alias("_t100"))
    a = flags.groupBy("decade").agg(F.count(F.lit(1)).alias("titles"), F.count_if("has_30").alias("_a30"),
                                    F.count_if("has_100").alias("_a100"))
    g = a.join(t, "decade", "left").fillna(0, ["top_titles", "_t30", "_t100"])
    return g.select("decade", "titles", "top_titles", pct("_a30", "titles").alias("pct_30_all"),
                    pct("_a100", "titles").alias("pct_100_all"), pct("_t30", "top_titles").alias("pct_30_top"),
                    pct("_t100", "top_titles").alias("pct_100_top"))


def top_lost_titles(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """The most voted population titles lost at each link step, for review."""
    j = FilmLake(spark, root).link_flags_full
    step = F.when(~F.col("has_slug"), "no_slug").when(~F.col("in_catalog"), "not_in_catalog")
    lost = j.withColumn("step", step).filter(F.col("step").isNotNull())
    ranked = top_n_within(lost, "step", [F.col("numVotes").desc(), F.col("tconst").asc()], k)
    return ranked.filter(F.col("rank") <= k).select("step", F.col("rank").cast("int").alias("rank"), "tconst",
                                                    "title", "year", "numVotes", "slug")


def attribute_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Population coverage of verified provider records: record, countries, certificates."""
    lake = FilmLake(spark, root)
    rec = lake.verified_records.select("tconst", F.lit(True).alias("_rec"), "production_countries",
                                       "cert_br", "cert_br_type", "rating_br", "cert_us")
    j = lake.population.select("tconst", "decade").join(rec, "tconst", "left")
    n_pc = F.coalesce(F.size("production_countries"), F.lit(0))
    counts = {
        "with_record": F.count_if(F.col("_rec").isNotNull()),
        "with_country": F.count_if(n_pc > 0),
        "one_country": F.count_if(n_pc == 1),
        "with_cert_br": F.count_if(F.col("cert_br").isNotNull()),
        "with_rating_br": F.count_if(F.col("rating_br").isNotNull()),
        "cinema_rating_br": F.count_if(F.col("rating_br").isNotNull() & F.col("cert_br_type").isin(2, 3)),
        "with_cert_us": F.count_if(F.col("cert_us").isNotNull()),
        "only_cert_us": F.count_if(F.col("cert_br").isNull() & F.col("cert_us").isNotNull()),
    }
    g = grouped_counts(j, {"total": None, "decade": "decade"}, counts)
    g = g.withColumn("decade", F.col("group_value").cast("int")).drop("group_value")
    g = g.select("grouping", "decade", "titles", *counts)
    return add_pcts(g, {"pct_record": "with_record", "pct_country": "with_country",
                        "pct_rating_br": "with_rating_br", "pct_cert_us": "with_cert_us"})


def top_countries(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Most frequent production countries, a co-production counting for each member."""
    lake = FilmLake(spark, root)
    rec = lake.verified_records.select("tconst", "production_countries")
    m = rec.select(F.explode("production_countries").alias("country"),
                   (F.size("production_countries") == 1).alias("_sole"))
    g = m.groupBy("country").agg(F.count(F.lit(1)).alias("titles"), F.count_if("_sole").alias("as_sole"))
    pop = lake.population.agg(F.count(F.lit(1)).alias("_pop"))
    top = top_k(g, [F.col("titles").desc(), F.col("country").asc()], k)
    return with_totals(top, pop).select("country", "titles", pct("titles", "_pop").alias("pct_population"), "as_sole")


def certificate_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of normalised Brazilian age ratings, with cinema releases."""
    r = FilmLake(spark, root).verified_records.filter(F.col("rating_br").isNotNull())
    g = r.groupBy("rating_br").agg(F.count(F.lit(1)).alias("titles"),
                                   F.count_if(F.col("cert_br_type").isin(2, 3)).alias("cinema"))
    tot = g.agg(F.sum("titles").alias("_total"))
    return with_totals(g, tot).select("rating_br", rating_sort_order("rating_br").alias("sort_order"), "titles",
                                   pct("titles", "_total").alias("pct"), "cinema")


def link_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How many population titles the link file reaches and with a provider id."""
    lake = FilmLake(spark, root)
    via = lake.slug_per_key.filter(F.col("in_catalog")).select("tconst", F.lit(True).alias("_via"))
    # the bridge carries each title's lowest-movieId link: its movieId and its tmdbId (primary_id)
    j = (lake.bridge_full.select("tconst", vote_band("numVotes").alias("band"), "movieId", "primary_id")
         .join(via, "tconst", "left"))
    counts = {"linked": F.count_if(F.col("movieId").isNotNull()),
              "with_provider_id": F.count_if(F.col("primary_id").isNotNull()),
              "needs_lookup": F.count_if(F.col("primary_id").isNull()),
              "via_slug": F.count_if(F.col("_via").isNotNull())}
    g = grouped_counts(j, {"total": None, "vote_band": "band"}, counts, value="band")
    return add_pcts(g, {"pct_linked": "linked"})


def reverse_link_coverage(spark: SparkSession, root: str) -> DataFrame:
    """What kind of title each link row points at ('missing' for unknown titles)."""
    lake = FilmLake(spark, root)
    keyed = idn.keyed_links(lake.raw("id_links")).select("tconst")
    j = keyed.join(lake.raw("title_basics").select("tconst", "titleType"), "tconst", "left")
    return value_shares(j.select(F.coalesce("titleType", F.lit("missing")).alias("kind")), ["kind"], "links")


def _match_left(lake: FilmLake) -> DataFrame:
    return lake.movies.filter(F.col("numVotes") >= 1000).select("tconst", "primaryTitle", "startYear", "numVotes")


def _catalog_with_volume(lake: FilmLake) -> DataFrame:
    vol = lake.slug_volume.withColumnRenamed("slug", "film_id")
    return lake.raw("slug_films").join(vol, "film_id", "left").select(
        "film_id", "film_name", "year", F.coalesce("n_slug_ratings", F.lit(0)).cast("bigint").alias("n_ratings"))


def name_year_match(spark: SparkSession, root: str) -> DataFrame:
    """Fallback title-to-catalogue link on lower-cased name and exact year."""
    lake = FilmLake(spark, root)
    m = idn.match_by_name_year(_match_left(lake), _catalog_with_volume(lake))
    return m.select("tconst", "numVotes", F.col("startYear").alias("year"), "film_id", "n_ratings")


def match_coverage(spark: SparkSession, root: str, floors=(30, 100, 1000)) -> DataFrame:
    """Yield of the name-and-year match by vote band and by decade, at three floors."""
    lake = FilmLake(spark, root)
    left = _match_left(lake)
    m = idn.match_by_name_year(left, _catalog_with_volume(lake)).select("tconst", "n_ratings")
    j = left.join(m, "tconst", "left").select(
        vote_band("numVotes", PROFILE_VOTE_EDGES[:3], PROFILE_VOTE_LABELS[:4]).alias("band"),
        decade("startYear").cast("string").alias("dec"), "n_ratings")
    counts = {"matched": F.count_if(F.col("n_ratings").isNotNull())}
    counts.update({f"m{f}": F.count_if(F.col("n_ratings") >= f) for f in floors})
    g = grouped_counts(j, {"band": "band", "decade": "dec"}, counts)
    return add_pcts(g, {"pct_100": "m100"})
