"""Silver jobs: the study population, the ID bridge, crawl replay and verification, facts."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crossrate.functions.bands import RUNTIME_EDGES, RUNTIME_LABELS, bucketize
from crossrate.functions.ids import matches_key_pattern
from crossrate.functions.numeric import pct
from crossrate.operators import facts as fx
from crossrate.operators import identity as idn
from crossrate.operators import payloads as pl
from crossrate.operators.forecast import forecast_label
from crossrate.operators.graph import connected
from crossrate.operators.matching import near_keys, with_name_key
from crossrate.operators.reliability import Reliability, learn_reliability, likely_values
from crossrate.plans.lake import FilmLake
from crossrate.sources.raw import raw_path
from crossrate.sources.sinks import written

log = logging.getLogger(__name__)


# ---- population and bridge --------------------------------------------------
def build_population(spark: SparkSession, root: str) -> DataFrame:
    """Films with enough votes in the year range, with decade and within-decade vote rank."""
    return FilmLake(spark, root).population


def clean_id_pairs(spark: SparkSession, root: str) -> DataFrame:
    """The many-to-many ID export reduced to one row per (title key, slug) with ambiguity flags."""
    return FilmLake(spark, root).clean_pairs


def slug_per_title(spark: SparkSession, root: str) -> DataFrame:
    """One slug per population title: in the catalogue, then most ratings, then alphabetical."""
    return FilmLake(spark, root).slug_per_title


def build_id_bridge(spark: SparkSession, root: str) -> DataFrame:
    """One row per population title with provider id, slug and provenance."""
    return FilmLake(spark, root).bridge


def bridge_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Titles whose two id sources disagree, and slugs chosen by several titles."""
    return idn.bridge_conflicts(FilmLake(spark, root).bridge_full)


def id_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Title keys, slugs and provider ids that links join, each with its cluster and what that holds.

    The table is written; how many clusters hold several titles, a sign of a
    wrong link, is logged.
    """
    lake = FilmLake(spark, root)

    def node(kind: str, value: Column) -> Column:
        return F.concat(F.lit(f"{kind}:"), value.cast("string"))

    pairs = lake.id_pairs_typed.select(
        node("title", F.when(matches_key_pattern("imdb_id"), F.col("imdb_id"))).alias("t"),
        node("slug", F.lower("letterboxd_slug")).alias("s"), node("provider", F.col("tmdb_id")).alias("p"))
    linked = idn.keyed_links(lake.raw("id_links")).select(
        node("title", F.col("tconst")).alias("t"), F.lit(None).cast("string").alias("s"), node("provider", F.col("tmdbId")).alias("p"))
    known = pairs.unionByName(linked.filter("t is not null")).select(F.array_compact(F.array("t", "s", "p")).alias("ids")).filter("size(ids) > 0")
    # an id alone is linked to itself
    roots = written(connected(known.select(F.explode("ids").alias("b"), F.col("ids")[0].alias("a"))), "id-roots")
    kind, value = F.substring_index("node", ":", 1), F.expr("substring(node, locate(':', node) + 1)")
    sizes = roots.groupBy("root").agg(F.min("node").alias("cluster"), *(
        F.count_if(kind == k).alias(f"n_{k}s") for k in ("title", "slug", "provider")))
    found = written(roots.join(sizes, "root").select(kind.alias("kind"), value.alias("id"), "cluster", "n_titles", "n_slugs", "n_providers"), "id-clusters")
    mixed = found.filter("n_titles > 1").agg(F.count_distinct("cluster").alias("clusters"), F.max("n_titles").alias("most")).first()
    log.info("%d clusters hold more than one title, the largest %s", mixed["clusters"], mixed["most"])
    return found


def box_office_match(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per name and year in the daily box office, with the film that the name most likely means.

    Names are compared by their letters and digits, with one edit allowed for
    each ten; a film can't earn before its year.  The table is written, and
    the share of revenue with a film is logged.
    """
    lake = FilmLake(spark, root)
    daily = spark.read.schema("date date, title string, revenue bigint").parquet(raw_path(root, "box_office"))
    names = written(daily.groupBy("title", F.year("date").alias("year")).agg(F.count(F.lit(1)).alias("n_rows"), F.sum("revenue").alias("revenue")), "box-office-names")
    films = (lake.raw("title_basics").filter((F.col("titleType") == "movie") & F.col("startYear").isNotNull())
             .join(lake.raw("title_ratings").select("tconst", "numVotes"), "tconst", "left")
             .select("tconst", "startYear", F.coalesce("numVotes", F.lit(0)).alias("votes"), F.explode(F.array("primaryTitle", "originalTitle")).alias("name")))
    asked = with_name_key(names, "title", "asked")
    keyed = films.join(with_name_key(films, "name", "known"), "name").select("tconst", "startYear", "votes", "known").distinct()
    near = near_keys(asked.select("asked"), keyed.select("known"))
    best = F.min(F.struct("edits", -F.col("startYear"), -F.col("votes"), "tconst")).alias("best")
    found = (names.select("title", "year").filter("year is not null").join(asked, "title").join(near, "asked").join(keyed, "known")
             .filter("startYear <= year").groupBy("title", "year").agg(best))
    result = written(names.join(found, ["title", "year"], "left").select("title", "year", "n_rows", "revenue", F.col("best.tconst").alias("tconst"), F.col("best.edits").alias("edits")), "box-office-films")
    total = result.agg(F.sum("revenue").alias("all"), F.sum(F.when(F.col("tconst").isNotNull(), F.col("revenue"))).alias("matched")).first()
    log.info("films found for %.1f %% of the revenue", 100 * (total["matched"] or 0) / (total["all"] or 1))
    return result


# ---- crawl log --------------------------------------------------------------
def parse_request_log(spark: SparkSession, root: str) -> DataFrame:
    """Detail responses flattened to one typed row per (title key, provider id)."""
    return FilmLake(spark, root).parsed


def extract_credits(spark: SparkSession, root: str) -> DataFrame:
    """Directors, first director and leading cast of each kept response."""
    return FilmLake(spark, root).parsed.select("tconst_esperado", "tmdb_id", "director", "directors", "top_cast")


def pick_certificate(spark: SparkSession, root: str) -> DataFrame:
    """Brazilian and US age certificates of each kept response, with their release types."""
    return FilmLake(spark, root).parsed.select("tconst_esperado", "tmdb_id", "cert_br", "cert_br_type",
                                               "cert_us", "cert_us_type")


def request_state(spark: SparkSession, root: str) -> DataFrame:
    """Latest state of every request in the crawl log."""
    return FilmLake(spark, root).state


def plan_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every API request the crawl needs, given the bridge, raw pairs and lookup hits."""
    lake = FilmLake(spark, root)
    return pl.plan_requests(lake.bridge, lake.id_pairs_typed, lake.state)


def pending_requests(spark: SparkSession, root: str) -> DataFrame:
    """Planned requests not done yet: what a resumed crawl still has to call."""
    lake = FilmLake(spark, root)
    return pl.pending_requests(pl.plan_requests(lake.bridge, lake.id_pairs_typed, lake.state), lake.state)


def unverified_titles(spark: SparkSession, root: str) -> DataFrame:
    """Bridge titles no detail response has confirmed yet."""
    lake = FilmLake(spark, root)
    return pl.unverified_entities(lake.bridge, lake.state)


def request_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row summary of the crawl."""
    lake = FilmLake(spark, root)
    return pl.request_summary(lake.bridge, lake.state, lake.parsed)


def identity_check(spark: SparkSession, root: str) -> DataFrame:
    """Parsed responses whose echoed key is not the requested key."""
    return pl.verify_identity(FilmLake(spark, root).parsed)


# ---- verification -----------------------------------------------------------
def verify_bridge(spark: SparkSession, root: str) -> DataFrame:
    """The bridge re-labelled with verified provider ids."""
    return FilmLake(spark, root).verified_bridge


def verified_records(spark: SparkSession, root: str) -> DataFrame:
    """Each verified title's provider record with its normalised Brazilian age rating."""
    return FilmLake(spark, root).verified_records


def arbitration_report(spark: SparkSession, root: str) -> DataFrame:
    """Where the two id sources disagreed, which one verification proved right."""
    lake = FilmLake(spark, root)
    return idn.arbitrate_sources(lake.bridge_full, lake.verified_bridge)


def arbitration_tally(spark: SparkSession, root: str) -> DataFrame:
    """Number of conflicts each source won."""
    return arbitration_report(spark, root).groupBy("right_source").agg(F.count(F.lit(1)).alias("titles"))


def multi_valid_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Titles the provider confirmed under more than one id."""
    lake = FilmLake(spark, root)
    # the verification rows carry the population's title
    return lake.verification.filter(F.col("n_valid") > 1).select(
        "tconst", "title", "old_id", F.col("tmdb_id").alias("chosen_id"), "candidates")


def rejected_certificates(spark: SparkSession, root: str) -> DataFrame:
    """Raw Brazilian certificate texts that normalisation rejected, with counts."""
    r = FilmLake(spark, root).verified_records
    return (r.filter(F.col("cert_br").isNotNull() & F.col("rating_br").isNull())
            .groupBy("cert_br").agg(F.count(F.lit(1)).alias("titles")))


def bridge_method_shares(spark: SparkSession, root: str) -> DataFrame:
    """Provenance labels before and after verification, with shares."""
    lake = FilmLake(spark, root)
    before = lake.bridge.select(F.lit("before").alias("stage"), "method")
    after = lake.verified_bridge.select(F.lit("after").alias("stage"), "method")
    rows = before.unionByName(after)
    g = rows.groupBy("stage", "method").agg(F.count(F.lit(1)).alias("titles"))
    # one row per stage: a bounded table
    tot = g.groupBy("stage").agg(F.sum("titles").alias("_total"))
    return g.join(F.broadcast(tot), "stage").select("stage", "method", "titles", pct("titles", "_total").alias("pct"))


ID_SOURCES = ("link_file", "knowledge_graph", "lookup")


def _id_claims(lake: FilmLake) -> tuple[DataFrame, Reliability]:
    """What each id source says about every title, what the provider confirmed, and how reliable that makes the sources."""
    hit = (lake.state.filter((F.col("tipo") == "find") & (F.col("status") == 200))
           .select(F.col("tconst_esperado").alias("tconst"), F.array_min("hits").alias("lookup")))
    hit = hit.groupBy("tconst").agg(F.min("lookup").alias("lookup"))
    said = lake.verification.select("tconst", F.col("primary_id").alias("link_file"), F.col("secondary_id").alias("knowledge_graph"), "candidates")
    claims = written(said.join(hit, "tconst", "left"), "id-claims")
    return claims, learn_reliability(claims, ID_SOURCES, "candidates")


def id_source_reliability(spark: SparkSession, root: str) -> DataFrame:
    """How often each source of provider ids is right, from what the provider confirmed and from where the sources agree."""
    return _id_claims(FilmLake(spark, root))[1].sources


def likely_ids(spark: SparkSession, root: str) -> DataFrame:
    """For titles that no response has confirmed: the likeliest provider id, and how likely it is right."""
    claims, model = _id_claims(FilmLake(spark, root))
    return likely_values(claims, "tconst", ID_SOURCES, "candidates", model).withColumnRenamed("value", "tmdb_id")


AGE_RATINGS = ("L", "10", "12", "14", "16", "18")


def age_rating_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Brazilian age rating of every verified title as known, and as titles like it suggest.

    Logs how many titles of each known rating are forecast rightly.
    """
    lake = FilmLake(spark, root)
    titles = lake.population.select("tconst", "decade", F.col("runtime").alias("_minutes"))
    none = F.array().cast("array<string>")

    def named(kind: str, values: Column) -> Column:
        return F.coalesce(F.transform(values, lambda v: F.concat(F.lit(f"{kind}="), v.cast("string"))), none)

    band = bucketize("_minutes", RUNTIME_EDGES, RUNTIME_LABELS, closed="right")
    traits = F.concat(named("us", F.array("cert_us")), named("genre", F.col("genres")), named("keyword", F.col("keywords")),
                      named("country", F.col("production_countries")), named("language", F.array("original_language")),
                      named("decade", F.array("decade")), named("runtime", F.array(band)))
    rows = written(lake.verified_records.join(titles, "tconst", "left").select("tconst", "rating_br", traits.alias("traits")), "age-rating-traits")
    found = written(forecast_label(rows, "tconst", "rating_br", "traits", AGE_RATINGS), "age-rating-forecasts")
    for r in found.filter("rating_br is not null").groupBy("rating_br").agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col("rating_br") == F.col("forecast")).alias("right")).orderBy("rating_br").collect():
        log.info("age rating %s: %d of %d titles forecast rightly", r["rating_br"], r["right"], r["n"])
    return found


# ---- countries and facts ----------------------------------------------------
def title_countries(spark: SparkSession, root: str) -> DataFrame:
    """Per population title: member count, sole country and presence of the US."""
    return FilmLake(spark, root).title_countries


def country_strata(spark: SparkSession, root: str, min_sole: int = 30) -> DataFrame:
    """Per country: titles, sole-country titles, co-productions with and without the US."""
    lake = FilmLake(spark, root)
    j = lake.title_country_members.select("tconst", "country").distinct().join(lake.title_countries, "tconst")
    n, anchor, us = F.col("n_countries"), F.col("has_anchor"), F.col("country") == "US"
    g = j.groupBy("country").agg(
        F.count(F.lit(1)).alias("titles"),
        F.count_if(n == 1).alias("sole"),
        F.count_if((n >= 2) & anchor & ~us).alias("coprod_with_anchor"),
        F.count_if((n >= 2) & (~anchor | us)).alias("coprod_without_anchor"))
    return g.filter(F.col("sole") >= min_sole).select("*", pct("sole", "titles").alias("pct_sole"))


def build_rating_fact(spark: SparkSession, root: str) -> DataFrame:
    """Long rating fact: one row per (population title, source)."""
    return FilmLake(spark, root).rating_fact


def source_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per source: titles, share of population, score mean and spread, median votes, thin titles."""
    lake = FilmLake(spark, root)
    return fx.source_summary(lake.rating_fact, lake.population)


def sources_per_title(spark: SparkSession, root: str) -> DataFrame:
    """How many titles have one, two, three or four sources."""
    return fx.sources_per_entity(FilmLake(spark, root).rating_fact)


def build_segment_fact(spark: SparkSession, root: str) -> DataFrame:
    """Panel ratings per (population title, age band, gender)."""
    return FilmLake(spark, root).segment_fact


def segment_fact_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows, titles, share of the population and ratings of the segment fact."""
    lake = FilmLake(spark, root)
    return fx.segment_report(lake.segment_fact, lake.population)


def slug_recovery_table(lake: FilmLake) -> DataFrame:
    """Titles without a slug in the catalogue, with every catalogue film of their name and year."""
    slugs = lake.slug_per_title.select("tconst", F.col("slug").alias("old_slug"), "in_catalog")
    open_titles = (lake.population.select("tconst", "title", "year").join(slugs, "tconst", "left")
                   .filter(~F.coalesce("in_catalog", F.lit(False))))
    films = lake.raw("slug_films").filter(F.col("year").isNotNull()).select(
        "film_id", F.lower("film_name").alias("_name"), F.col("year").alias("_year")).distinct()
    found = open_titles.join(films, (F.lower("title") == F.col("_name")) & (F.col("year") == F.col("_year")), "left")
    volume = lake.slug_volume.select(F.col("slug").alias("film_id"), "n_slug_ratings")
    # an open title's own slug is in no catalogue, so a catalogue film that is a slug belongs to another title
    taken = lake.slug_per_title.select(F.col("slug").alias("film_id")).distinct().withColumn("_taken", F.lit(True))
    known = F.col("film_id").isNotNull()
    return found.join(volume, "film_id", "left").join(taken, "film_id", "left").select(
        "tconst", "title", "year", "old_slug", "film_id",
        F.when(known, F.coalesce("n_slug_ratings", F.lit(0))).cast("bigint").alias("n_ratings"),
        F.when(known, F.coalesce("_taken", F.lit(False))).alias("taken"))


def slug_recovery_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Review list for titles whose slug is missing or unknown to the catalogue."""
    return slug_recovery_table(FilmLake(spark, root))
