"""Gold jobs: normalised scores, pairwise divergence, drift, age segments and
the controlled analyses built on them."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crossrate.functions.bands import RUNTIME_EDGES, RUNTIME_LABELS, bucketize, quartile
from crossrate.functions.dates import utc_year
from crossrate.functions.labels import origin_class
from crossrate.functions.numeric import half_width
from crossrate.operators import analysis as an
from crossrate.operators import facts as fx
from crossrate.operators import normalize as nz
from crossrate.operators.coverage import pivot_report, small_cell_guard, top_n_within
from crossrate.operators.matching import nearest_by_value
from crossrate.operators.resampling import mean_intervals
from crossrate.operators.series import cut_series
from crossrate.operators.tastes import forecast_held_out, hold_out_latest
from crossrate.functions.bands import AGE_BANDS
from crossrate.plans.lake import CANON_RANK, SOURCES, FilmLake
from crossrate.sources.sinks import written

log = logging.getLogger(__name__)

CENTRAL_PAIR = ("imdb", "letterboxd")
QUARTILES = ("q1", "q2", "q3", "q4")
Z_SOURCES = ("imdb", "letterboxd", "ml32", "tmdb")
PAIRS = [f"{a}_{b}" for i, a in enumerate(sorted(SOURCES)) for b in sorted(SOURCES)[i + 1:]]


# ---- normalisation and divergence -----------------------------------------
def normalize_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each title's z-score and percent rank within its source (titles with >= 30 votes)."""
    return FilmLake(spark, root).normalized


def normalized_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per source after normalisation: count, score mean and spread, z range."""
    return nz.normalized_summary(FilmLake(spark, root).normalized)


def pair_divergence(spark: SparkSession, root: str) -> DataFrame:
    """For each source pair and shared title, the gap between within-pair positions."""
    return FilmLake(spark, root).pairs


def pair_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Per source pair: shared titles, correlation of z, spread and size of the gap."""
    return an.pair_agreement(FilmLake(spark, root).pairs)


def normalization_cross_check(spark: SparkSession, root: str) -> DataFrame:
    """z and percent rank computed in two ways, from the rows and from counts of values: largest difference."""
    lake = FilmLake(spark, root)
    other = nz.normalize_from_counts(lake.rating_fact)
    return nz.max_abs_diff(lake.normalized, other, ["tconst", "source"], ["z", "pct"])


# ---- drift -------------------------------------------------------------------
def temporal_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per title and rating year: the year's mean against the title's overall mean."""
    return FilmLake(spark, root).drift


def drift_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Per rating year: titles, ratings, titles reaching 30 and 100 ratings."""
    return fx.period_volume(FilmLake(spark, root).drift)


def _drift_rows(lake: FilmLake, min_ratings: int) -> DataFrame:
    d = lake.drift_full.withColumn("distance", (F.col("rating_year") - F.col("year")).cast("int"))
    d = d.filter((F.col("n_ratings") >= min_ratings) & (F.col("distance") >= 0))
    return d.withColumn("canon_group", F.when(F.col("vote_rank") >= CANON_RANK, "canon").otherwise("other"))


def drift_breaks(spark: SparkSession, root: str, min_ratings: int = 30, penalty: float = 10.0) -> DataFrame:
    """Each title's yearly deviations cut into level stretches, where a new stretch has to explain more than ``penalty``."""
    rows = FilmLake(spark, root).drift.filter(F.col("n_ratings") >= min_ratings)
    found = cut_series(rows, "tconst", "rating_year", "n_ratings", "deviation", penalty)
    return found.withColumnsRenamed({"first": "first_year", "last": "last_year", "total": "n_ratings"})


def drift_curve(spark: SparkSession, root: str, min_ratings: int = 30, min_n: int = 30) -> DataFrame:
    """Mean yearly deviation by years since release, canon versus the rest; thin cells masked."""
    d = _drift_rows(FilmLake(spark, root), min_ratings)
    g = d.groupBy("distance", "canon_group").agg(F.count_distinct("tconst").alias("n_titles"),
                                                  F.avg("deviation").alias("mean_deviation"))
    return small_cell_guard(g, "n_titles", min_n, mode="null", measure="mean_deviation")


def balanced_panel_drift(spark: SparkSession, root: str, horizon: int = 10,
                         min_ratings: int = 30) -> DataFrame:
    """The drift curve for titles observed at every distance 0..horizon."""
    d = _drift_rows(FilmLake(spark, root), min_ratings).filter(F.col("distance") <= horizon)
    full = (d.groupBy("tconst").agg(F.count_distinct("distance").alias("_k"))
            .filter(F.col("_k") == horizon + 1).select("tconst"))
    d = d.join(full, "tconst", "left_semi")
    return d.groupBy("distance", "canon_group").agg(F.count_distinct("tconst").alias("n_titles"),
                                                     F.avg("deviation").alias("mean_deviation"))


# ---- age segments --------------------------------------------------------------
def age_band_deviation(spark: SparkSession, root: str) -> DataFrame:
    """Per title and age band: deviation of the band's ratings from the title mean."""
    return FilmLake(spark, root).age_band_deviation


def age_gradient(spark: SparkSession, root: str) -> DataFrame:
    """Per age band: raw mean against mean within-title deviation, overall and by gender."""
    return FilmLake(spark, root).age_gradient


def _genre_bands(rows: DataFrame, genre, min_n: int) -> DataFrame:
    g = rows.withColumn("genre", genre).filter(F.col("genre").isNotNull()) \
        .groupBy("genre", "age_code", "age_band").agg(
            F.count_distinct("tconst").alias("n_titles"),
            F.sum("n_ratings").cast("bigint").alias("n_ratings"),
            F.avg("mean_deviation").alias("mean_deviation"))
    smallest = g.groupBy("genre").agg(F.min("n_titles").alias("_min"))
    keep = smallest.filter(F.col("_min") >= min_n).select("genre")
    return g.join(keep, "genre", "left_semi")


def genre_age_deviation(spark: SparkSession, root: str, min_ratings: int = 10,
                        min_n: int = 50) -> DataFrame:
    """Within-title deviation per (genre, age band), a title counting in each of its genres."""
    lake = FilmLake(spark, root)
    rows = (lake.age_band_deviation.filter(F.col("n_ratings") >= min_ratings)
            .join(lake.population.select("tconst", "genres"), "tconst")
            .withColumn("_g", F.explode(F.array_distinct(F.transform(F.split("genres", ","), F.trim)))))
    return _genre_bands(rows, F.col("_g"), min_n)


def first_genre_age_deviation(spark: SparkSession, root: str, min_n: int = 30) -> DataFrame:
    """Within-title deviation per (first listed genre, age band)."""
    lake = FilmLake(spark, root)
    rows = lake.age_band_deviation.join(lake.population.select("tconst", "genres"), "tconst")
    return _genre_bands(rows, F.split(F.col("genres"), ",", 2)[0], min_n)


# ---- controlled analyses --------------------------------------------------------
def canon_trend(spark: SparkSession, root: str, min_rank: float = CANON_RANK) -> DataFrame:
    """Per decade and source: raw mean score and mean z of the most visible quarter."""
    lake = FilmLake(spark, root)
    j = lake.normalized_full
    return j.filter(F.col("vote_rank") >= min_rank).groupBy("decade", "source").agg(
        F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score"), F.avg("z").alias("mean_z"))


def gap_by_cell(spark: SparkSession, root: str, source_a: str = CENTRAL_PAIR[0],
                source_b: str = CENTRAL_PAIR[1], min_n: int = 30) -> DataFrame:
    """Mean gap of one pair per (decade, visibility quartile), small cells flagged."""
    rows = FilmLake(spark, root).pair_rows(source_a, source_b)
    g = rows.groupBy("decade", "quartile").agg(F.count(F.lit(1)).alias("n"), F.avg("gap_z").alias("mean_gap"))
    g = small_cell_guard(g, "n", min_n, mode="flag", out="small")
    return g.select(F.lit(f"{source_a}_{source_b}").alias("pair"), "decade", "quartile", "n", "mean_gap", "small")


def quartile_gap_pivot(spark: SparkSession, root: str, min_n: int = 30) -> DataFrame:
    """The central pair's mean gap: one row per decade, one column per quartile."""
    cells = gap_by_cell(spark, root, min_n=min_n)
    cells = cells.withColumn("mean_gap", F.when(~F.col("small"), F.col("mean_gap")))
    return pivot_report(cells, "decade", "quartile", "mean_gap", QUARTILES)


def pair_dispersion(spark: SparkSession, root: str, min_n: int = 30) -> DataFrame:
    """Spread of the gap per pair and decade, for all titles and the most visible quarter."""
    lake = FilmLake(spark, root)
    j = lake.pairs_full
    subset = F.explode(F.when(F.col("vote_rank") >= CANON_RANK, F.array(F.lit("all"), F.lit("canon")))
                       .otherwise(F.array(F.lit("all"))))
    g = j.select("source_a", "source_b", "decade", "gap_z", subset.alias("subset")) \
        .groupBy("source_a", "source_b", "decade", "subset") \
        .agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("gap_z").alias("sd_gap"))
    return g.filter(F.col("n") >= min_n)


def pair_dispersion_wide(spark: SparkSession, root: str, min_n: int = 30) -> DataFrame:
    """Spread of the gap over all titles: one row per decade, one column per source pair."""
    d = pair_dispersion(spark, root, min_n).filter(F.col("subset") == "all") \
        .withColumn("pair", F.concat_ws("_", "source_a", "source_b"))
    return pivot_report(d, "decade", "pair", "sd_gap", PAIRS)


def source_pair_heatmap(spark: SparkSession, root: str, min_n: int = 30) -> DataFrame:
    """Mean gap: one row per decade, one column per source pair; null where titles are too few."""
    g = (FilmLake(spark, root).pairs_full.groupBy("decade", F.concat_ws("_", "source_a", "source_b").alias("pair"))
         .agg(F.count(F.lit(1)).alias("n"), F.avg("gap_z").alias("mean_gap")))
    return pivot_report(small_cell_guard(g, "n", min_n, mode="null", measure="mean_gap"), "decade", "pair", "mean_gap", PAIRS)


def most_divergent_titles(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """The k titles with the widest gap for each source pair and direction."""
    lake = FilmLake(spark, root)
    rows = lake.pairs.filter(F.col("gap_z") != 0).withColumn(
        "higher", F.when(F.col("gap_z") > 0, F.col("source_b")).otherwise(F.col("source_a")))
    order = [F.abs("gap_z").desc(), F.col("tconst")]
    top = top_n_within(rows, ["source_a", "source_b", "higher"], order, k, "position").filter(F.col("position") <= k)
    return top.join(lake.population.select("tconst", "title", "year"), "tconst").select(
        "source_a", "source_b", "higher", "position", "tconst", "title", "year", "gap_z", "votes_a", "votes_b")


def genre_age_wide(spark: SparkSession, root: str) -> DataFrame:
    """Within-title deviation per genre: one row per genre, one column per age band."""
    g = genre_age_deviation(spark, root).filter(F.col("age_band").isNotNull())
    return pivot_report(g, "genre", "age_band", "mean_deviation", [AGE_BANDS[k] for k in sorted(AGE_BANDS)])


def _controlled_rows(lake: FilmLake, source_a: str, source_b: str) -> DataFrame:
    rows = an.demean_by_cell(lake.pair_rows(source_a, source_b), "gap_z", ["decade", "quartile"])
    return rows.join(lake.title_countries, "tconst", "left")


def origin_effect(spark: SparkSession, root: str, source_a: str = CENTRAL_PAIR[0],
                  source_b: str = CENTRAL_PAIR[1], min_n: int = 100) -> DataFrame:
    """Gap by country of origin after removing each (decade, quartile) cell's mean gap."""
    rows = _controlled_rows(FilmLake(spark, root), source_a, source_b)
    rows = rows.withColumn("origin", origin_class("n_countries", "sole_country", "has_anchor"))
    return an.controlled_effect(rows, "origin", "residual", min_n)


def runtime_effect(spark: SparkSession, root: str, source_a: str = CENTRAL_PAIR[0],
                   source_b: str = CENTRAL_PAIR[1]) -> DataFrame:
    """Gap by runtime band, raw and after removing the (decade, quartile) cell mean."""
    rows = _controlled_rows(FilmLake(spark, root), source_a, source_b)
    rows = rows.withColumn("band", bucketize("runtime", RUNTIME_EDGES, RUNTIME_LABELS, closed="right"))
    return an.raw_vs_controlled(rows, "band")


def us_presence_gap(spark: SparkSession, root: str, source_a: str = CENTRAL_PAIR[0],
                    source_b: str = CENTRAL_PAIR[1]) -> DataFrame:
    """Mean gap of the most visible quarter per decade, split by US presence."""
    lake = FilmLake(spark, root)
    rows = lake.pair_rows(source_a, source_b).filter(F.col("vote_rank") >= CANON_RANK) \
        .join(lake.title_countries, "tconst", "left")
    g = rows.groupBy("decade", "has_anchor").agg(F.count(F.lit(1)).alias("n"),
                                                  F.avg("gap_z").alias("mean_gap"),
                                                  F.stddev_samp("gap_z").alias("sd"))
    return g.select("decade", "has_anchor", "n", "mean_gap", "sd", half_width("sd", "n").alias("half_width"))


def us_gap_intervals(spark: SparkSession, root: str, source_a: str = CENTRAL_PAIR[0], source_b: str = CENTRAL_PAIR[1],
                     resamples: int = 2000) -> DataFrame:
    """The mean gaps of :func:`us_presence_gap` with the interval that resampling the titles gives each."""
    lake = FilmLake(spark, root)
    rows = lake.pair_rows(source_a, source_b).filter(F.col("vote_rank") >= CANON_RANK).join(lake.title_countries, "tconst", "left")
    found = mean_intervals(rows, ["decade", "has_anchor"], "tconst", "gap_z", resamples)
    return found.withColumnRenamed("mean", "mean_gap")


def _gaps_with_genres(lake: FilmLake) -> DataFrame:
    """The central pair's titles with a gap, and the genres, countries and cell of each."""
    genres = lake.population.select("tconst", genre_names("genres").alias("genres"))
    return lake.pair_rows(*CENTRAL_PAIR).filter(F.col("gap_z").isNotNull()).join(genres, "tconst")


def matched_origin_gap(spark: SparkSession, root: str, min_n: int = 30) -> DataFrame:
    """Each US film's gap beside that of the film made without the US that is most like it.

    Alike are films of one decade and visibility quartile with a genre in
    common; the closest vote count decides.  Cells with few titles are left
    out, and the mean difference is logged.
    """
    lake = FilmLake(spark, root)
    rows = small_cell_guard(_gaps_with_genres(lake).join(lake.title_countries, "tconst"), None, min_n, mode="members", by=["decade", "quartile"])
    rows = written(rows.select("tconst", "decade", "quartile", "genres", "votes_a", "gap_z", "n_countries", "sole_country", "has_anchor"), "origin-gaps")
    films = rows.filter("sole_country = 'US'")
    each = rows.filter("n_countries >= 1 and not has_anchor").withColumn("genre", F.explode("genres"))
    near = nearest_by_value(films.withColumn("genre", F.explode("genres")), each, ["decade", "quartile", "genre"], "votes_a", "tconst")
    other = rows.select(F.col("tconst").alias("match_tconst"), F.col("gap_z").alias("match_gap_z"))
    found = (films.join(near.withColumnRenamed("match", "match_tconst"), "tconst", "left").join(other, "match_tconst", "left")
             .select("tconst", "decade", "quartile", "gap_z", "match_tconst", "match_gap_z", (F.col("gap_z") - F.col("match_gap_z")).alias("difference")))
    found = written(found, "matched-origin-gaps")
    mean = found.agg(F.avg("difference").alias("mean"), F.count("difference").alias("n")).first()
    log.info("mean difference over %d matched films: %s", mean["n"], mean["mean"])
    return found


def gap_by_combination(spark: SparkSession, root: str, min_n: int = 30) -> DataFrame:
    """Mean gap of the central pair for every combination of country, genre, decade and quartile that enough titles share."""
    lake = FilmLake(spark, root)
    countries = lake.title_country_members.groupBy("tconst").agg(F.collect_set("country").alias("countries"))

    def named(kind: str, values: Column) -> Column:
        return F.transform(values, lambda v: F.concat(F.lit(f"{kind}="), v.cast("string")))

    none = F.array().cast("array<string>")
    traits = F.concat(F.coalesce(named("country", F.col("countries")), none), named("genre", F.col("genres")),
                      named("decade", F.array("decade")), named("quartile", F.array("quartile")))
    rows = _gaps_with_genres(lake).join(countries, "tconst", "left").select("tconst", "gap_z", F.array_compact(traits).alias("traits"))
    return an.shared_combinations(rows, "traits", "gap_z", min_n).withColumnRenamed("mean", "mean_gap")


def _visibility_ratio(lake: FilmLake, a: str = "imdb", b: str = "letterboxd", min_votes: int = 0) -> DataFrame:
    fact = lake.rating_fact_full
    va = fact.filter((F.col("source") == a) & (F.col("votes") >= min_votes)).select(
        "tconst", "decade", "vote_rank", F.col("votes").alias("votes_a"))
    vb = fact.filter(F.col("source") == b).select("tconst", F.col("votes").alias("votes_b"))
    j = va.join(vb, "tconst", "left")
    votes_b = F.coalesce("votes_b", F.lit(0)).cast("bigint")
    return j.select("tconst", "decade", quartile("vote_rank").alias("quartile"),
                    F.col("votes_a").cast("bigint").alias("votes_a"), votes_b.alias("votes_b"),
                    F.try_divide(votes_b * 1000.0, F.col("votes_a").cast("double")).alias("ratio"))


def visibility_ratio(spark: SparkSession, root: str, min_votes: int = 0) -> DataFrame:
    """Per title: second-source votes per thousand first-source votes."""
    return _visibility_ratio(FilmLake(spark, root), min_votes=min_votes)


def _exact_medians(ratios: DataFrame, *by: str) -> DataFrame:
    return nz.with_median(ratios.groupBy(*by).agg(F.count(F.lit(1)).alias("n")), ratios, by, "ratio", "median_ratio")


def _approx_medians(ratios: DataFrame, *by: str) -> DataFrame:
    return ratios.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), an.approx_median("ratio").alias("median_ratio"))


def _visibility_profile(spark: SparkSession, root: str, medians, min_n: int = 100) -> DataFrame:
    lake = FilmLake(spark, root)
    ratios = _visibility_ratio(lake)
    cells = medians(ratios, "decade", "quartile").select(F.lit("cell").alias("grouping"), "decade", "quartile",
                                                         F.lit(None).cast("string").alias("origin"), "n", "median_ratio")
    o = ratios.join(lake.title_countries, "tconst").filter(F.col("n_countries") >= 1)
    o = o.withColumn("origin", F.when(F.col("n_countries") >= 2, F.lit("co-production"))
                     .otherwise(F.col("sole_country")))
    origins = medians(o, "origin").filter(F.col("n") >= min_n)
    origins = origins.select(F.lit("origin").alias("grouping"), F.lit(None).cast("int").alias("decade"),
                             F.lit(None).cast("string").alias("quartile"), "origin", "n", "median_ratio")
    return cells.unionByName(origins)


def visibility_profile(spark: SparkSession, root: str, min_n: int = 100) -> DataFrame:
    """Exact median visibility ratio per (decade, quartile) and per origin with enough titles."""
    return _visibility_profile(spark, root, _exact_medians, min_n)


def approx_visibility_profile(spark: SparkSession, root: str, min_n: int = 100) -> DataFrame:
    """The visibility profile with approximate medians (bounded memory per group)."""
    return _visibility_profile(spark, root, _approx_medians, min_n)


# ---- modelling ------------------------------------------------------------------
def rater_adjusted_drift(spark: SparkSession, root: str) -> DataFrame:
    """Deviation from a title's mean by years since release, raw and with each rater's leniency taken off.

    A rating's offset is how far the same rater's other ratings lie from
    their titles' means; a rater's only rating can't be adjusted and is left out.
    """
    lake = FilmLake(spark, root)
    titles = lake.title_links.select("tconst", "movieId").join(lake.population.select("tconst", "year", "vote_rank"), "tconst")
    return fx.rater_adjusted_drift(lake.raw("timed_ratings"), titles, CANON_RANK)


def genre_names(joined: str) -> Column:
    """The distinct names of a comma-joined list in order; none for null."""
    names = F.filter(F.transform(F.split(joined, ","), F.trim), lambda g: g != "")
    return F.coalesce(F.array_sort(F.array_distinct(names)), F.array().cast("array<string>"))


def feature_table(lake: FilmLake) -> DataFrame:
    """One row per population title: attributes and its z in every source."""
    titles = lake.population.select("tconst", "decade", quartile("vote_rank").alias("quartile"), "runtime",
                                    genre_names("genres").alias("genres"))
    z = lake.normalized.groupBy("tconst").agg(*[F.max(F.when(F.col("source") == s, F.col("z"))).alias(f"z_{s}") for s in Z_SOURCES])
    origin = lake.title_countries.select("tconst", origin_class("n_countries", "sole_country", "has_anchor").alias("origin"))
    found = sum(F.col(f"z_{s}").isNotNull().cast("int") for s in Z_SOURCES)
    return (titles.join(origin, "tconst", "left").join(lake.verified_records.select("tconst", "rating_br"), "tconst", "left")
            .join(z, "tconst", "left").select("tconst", "decade", "quartile", "runtime", "genres", "origin", "rating_br",
                                              *[f"z_{s}" for s in Z_SOURCES], found.alias("n_sources")))


def title_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Wide table of every title's attributes and its position in all four sources, for grouping and modelling."""
    return feature_table(FilmLake(spark, root))


def gap_model(spark: SparkSession, root: str, penalty: float = 1.0) -> DataFrame:
    """Effect of each attribute on the central pair's gap, the others held equal."""
    lake = FilmLake(spark, root)
    a, b = CENTRAL_PAIR
    gaps = lake.pairs.filter((F.col("source_a") == a) & (F.col("source_b") == b) & F.col("gap_z").isNotNull()).select("tconst", "gap_z")
    band = bucketize("runtime", RUNTIME_EDGES, RUNTIME_LABELS, closed="right")
    values = {"decade": F.col("decade").cast("string"), "quartile": F.col("quartile"), "origin": F.col("origin"),
              "rating_br": F.col("rating_br"), "runtime_band": band}

    def term(family: str, value) -> Column:
        return F.struct(F.lit(family).alias("family"), value.cast("string").alias("value"))

    single = F.filter(F.array(*[term(f, v) for f, v in values.items()]), lambda t: t["value"].isNotNull())
    terms = F.concat(single, F.transform("genres", lambda g: term("genre", g)))
    return an.penalised_effects(feature_table(lake).join(gaps, "tconst").select(terms.alias("terms"), "gap_z"), "terms", "gap_z", penalty)


def source_profile_clusters(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Kinds of titles by how the four sources rate them: each title's cluster and its distance from the cluster's mean."""
    z = [f"z_{s}" for s in Z_SOURCES]
    return an.clusters(title_feature_table(spark, root).select("tconst", *z).dropna(), "tconst", z, k).select("tconst", "cluster", "distance", *z)


def source_profile_means(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """What each kind of title is like: its number of titles and their mean position in every source."""
    return an.cluster_means(source_profile_clusters(spark, root, k), [f"z_{s}" for s in Z_SOURCES])


def rating_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each rater's latest timed rating beside its film's mean and what shared tastes make of it.

    The factors of films and raters are written, and the mean squared errors
    of both forecasts are logged.
    """
    rated = hold_out_latest(FilmLake(spark, root).raw("timed_ratings"), "userId", "movieId", "rating", "timestamp")
    found, raters, films = forecast_held_out(rated, "userId", "movieId", "rating")
    written(raters, "rater-factors")
    written(films, "film-factors")
    found = written(found.withColumnRenamed("item_mean", "film_mean"), "rating-forecasts")
    errors = found.agg(*[F.avg(F.pow(F.col("rating").cast("double") - F.col(c), 2)).alias(c) for c in ("film_mean", "forecast")]).first()
    log.info("mean squared error: film means %s, forecasts %s", errors["film_mean"], errors["forecast"])
    return found
