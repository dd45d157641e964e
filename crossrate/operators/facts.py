"""Dimensions and facts: rollups, memberships, the long rating fact, segments, drift.

Raw rating tables are always aggregated per item before they are joined to
the bridge or the population: the join then sees one row per item instead
of one per rating, and a popular item is reduced map-side instead of
landing whole in one join task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crossrate.functions.bands import age_band
from crossrate.functions.dates import utc_year
from crossrate.functions.numeric import pct, round_half_away
from crossrate.functions.scalars import with_totals
from crossrate.operators.normalize import with_median


def period_rollup(ratings: DataFrame, item: str = "movieId", epoch: str = "timestamp",
                  value: str = "rating", places: int = 4) -> DataFrame:
    """Count and mean per (item, UTC calendar year of an epoch-seconds column).

    Counts include repeated rows and null values; the mean is over non-null
    values, rounded half away from zero to ``places`` (later steps use the
    rounded mean).
    """
    year = utc_year(epoch).alias("rating_year")
    return (ratings.groupBy(F.col(item), year)
            .agg(F.count(F.lit(1)).alias("n_ratings"),
                 round_half_away(F.avg(F.col(value).cast("double")), places).alias("mean_rating")))


def item_totals(ratings: DataFrame, item: str, value: str = "rating") -> DataFrame:
    """Per item: rows (repeats and nulls count), non-null values and their sum."""
    return ratings.groupBy(item).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(value).alias("n_values"),
        F.sum(F.col(value).cast("double")).alias("sum_values"))


def membership_attributes(entities: DataFrame, members_array: str = "production_countries",
                          anchor: str = "US") -> DataFrame:
    """Member count (0 when none), sole member when there is exactly one, and anchor presence."""
    arr = F.coalesce(F.col(members_array), F.array().cast("array<string>"))
    n = F.size(arr).cast("bigint")
    return entities.select(
        "tconst", n.alias("n_countries"),
        F.when(n == 1, F.array_min(arr)).alias("sole_country"),
        F.array_contains(arr, F.lit(anchor)).alias("has_anchor"))


def explode_membership(df: DataFrame, key: str, array: str, out: str = "country") -> DataFrame:
    """One row per (entity, member); repeats kept, empty lists give no row."""
    return df.select(key, F.explode(array).alias(out))


def segment_cells(ratings: DataFrame, users: DataFrame, title_links: DataFrame,
                  item: str = "movie_id", user: str = "user_id") -> DataFrame:
    """Panel ratings summed per (entity, age code, gender).

    Ratings are first joined to users (one row per user) and summed per
    (item, age, gender); only that smaller table meets ``title_links``
    (tconst, movieId) of the entities in scope.  Output: tconst, age_code,
    age_band, gender, n_ratings, sum_rating.
    """
    per_item = (ratings.join(users.select(F.col(user), F.col("age").alias("age_code"), "gender"), user)
                .groupBy(item, "age_code", "gender")
                .agg(F.count(F.lit(1)).alias("n_ratings"),
                     F.sum(F.col("rating").cast("double")).alias("sum_rating")))
    j = per_item.join(title_links.select(F.col("movieId").alias(item), "tconst"), item)
    return j.groupBy("tconst", "age_code", "gender").agg(
        F.sum("n_ratings").alias("n_ratings"), F.sum("sum_rating").alias("sum_rating")) \
        .withColumn("age_band", age_band("age_code"))


def segment_fact(cells: DataFrame, collected_on: dt.date, measure: str = "janela") -> DataFrame:
    return cells.select(
        "tconst", "age_band", "age_code", "gender",
        (F.col("sum_rating") / F.col("n_ratings")).alias("mean_rating"),
        F.col("n_ratings").cast("bigint").alias("n_ratings"),
        F.lit(collected_on).alias("collected_on"), F.lit(measure).alias("measure"))


def segment_report(fact: DataFrame, population: DataFrame) -> DataFrame:
    """Rows, entities, share of the population and ratings of a segment fact."""
    f = fact.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("tconst").alias("titles"),
                 F.sum("n_ratings").alias("ratings"))
    p = population.agg(F.count(F.lit(1)).alias("population"))
    return with_totals(f, p).select("rows", "titles", pct("titles", "population").alias("pct_population"),
                                 "ratings")


def with_entity_mean(cells: DataFrame) -> DataFrame:
    """Add each entity's mean over all its raters (``title_mean``)."""
    w = Window.partitionBy("tconst")
    return cells.withColumn("title_mean", F.sum("sum_rating").over(w) / F.sum("n_ratings").over(w))


def segment_deviation(cells: DataFrame) -> DataFrame:
    """Per (entity, age band): count, mean, entity mean and mean deviation from it."""
    c = with_entity_mean(cells)
    g = c.groupBy("tconst", "age_code", "age_band").agg(
        F.sum("n_ratings").alias("n_ratings"), F.sum("sum_rating").alias("_s"),
        F.first("title_mean").alias("title_mean"))
    mean = F.col("_s") / F.col("n_ratings")
    return g.select("tconst", "age_code", "age_band", F.col("n_ratings").cast("bigint").alias("n_ratings"),
                    mean.alias("mean_rating"), "title_mean",
                    (mean - F.col("title_mean")).alias("mean_deviation"))


def segment_gradient(cells: DataFrame, places: int = 3) -> DataFrame:
    """Per age band, each rating weighing one: raw mean and mean within-entity
    deviation, overall and per gender."""
    c = with_entity_mean(cells).withColumn("_dev", F.col("sum_rating") - F.col("n_ratings") * F.col("title_mean"))

    def wmean(num, den, cond=None):
        if cond is not None:
            num, den = F.when(cond, num), F.when(cond, den)
        return F.sum(num) / F.sum(den)

    g = c.groupBy("age_code", "age_band").agg(
        F.sum("n_ratings").cast("bigint").alias("ratings"),
        F.count_distinct("tconst").alias("titles"),
        wmean(F.col("sum_rating"), F.col("n_ratings")).alias("raw_mean"),
        wmean(F.col("_dev"), F.col("n_ratings")).alias("deviation"),
        wmean(F.col("_dev"), F.col("n_ratings"), F.col("gender") == "F").alias("deviation_f"),
        wmean(F.col("_dev"), F.col("n_ratings"), F.col("gender") == "M").alias("deviation_m"))
    return g.select("age_code", "age_band", "ratings", "titles",
                    *[round_half_away(c_, places).alias(c_) for c_ in
                      ("raw_mean", "deviation", "deviation_f", "deviation_m")])


def temporal_drift(rollup: DataFrame, title_links: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Per (entity, year): the year's mean against the entity's overall mean.

    ``title_links`` maps each entity in scope to its one local item
    (tconst, movieId, and the ``carry`` attributes).  The entity mean is
    sum(n * mean) / sum(n) over its years; the window is partitioned by
    entity, whose rows are its rating years (bounded).
    """
    j = rollup.join(title_links.select("tconst", "movieId", *carry), "movieId")
    w = Window.partitionBy("tconst")
    weighted = (F.col("n_ratings") * F.col("mean_rating")).cast("decimal(28,8)")  # exact in any order of the years
    title_mean = F.sum(weighted).over(w).cast("double") / F.sum("n_ratings").over(w)
    out = j.select("tconst", F.col("rating_year").cast("int").alias("rating_year"),
                   F.col("n_ratings").cast("bigint").alias("n_ratings"), "mean_rating",
                   title_mean.alias("title_mean"), *carry)
    return out.withColumn("deviation", F.col("mean_rating") - F.col("title_mean"))


def rater_adjusted_drift(ratings: DataFrame, titles: DataFrame, canon_rank: float) -> DataFrame:
    """Mean deviation per (years since release, canon group), raw and less each rater's leniency.

    ``titles`` has one row per title in scope: tconst, movieId, year and
    vote_rank.  Title and rater means are grouped sums joined back.  The
    joins hash the titles and the raters, so ratings stream past them: a task
    holds no more for a popular title, and ratings are never sorted.
    """
    rated = ratings.filter(F.col("rating").isNotNull()).select(
        "userId", "movieId", F.col("rating").cast("double").alias("_rating"), utc_year("timestamp").alias("_year"))
    means = titles.join(rated.groupBy("movieId").agg(F.avg("_rating").alias("_mean")), "movieId")
    group = F.when(F.col("vote_rank") >= canon_rank, "canon").otherwise("other")
    rows = rated.join(means.hint("shuffle_hash"), "movieId").select(
        "userId", "tconst", (F.col("_year") - F.col("year")).cast("int").alias("distance"), group.alias("canon_group"),
        (F.col("_rating") - F.col("_mean")).alias("_raw")).repartition("userId")
    raters = rows.groupBy("userId").agg(F.sum("_raw").alias("_sum"), F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    offset = (F.col("_sum") - F.col("_raw")) / (F.col("_n") - 1)
    return (rows.join(raters.hint("shuffle_hash"), "userId").withColumn("_adjusted", F.col("_raw") - offset)
            .filter(F.col("distance") >= 0).groupBy("distance", "canon_group").agg(
                F.count(F.lit(1)).alias("n_ratings"), F.count_distinct("tconst").alias("n_titles"),
                F.avg("_raw").alias("raw_deviation"), F.avg("_adjusted").alias("adjusted_deviation")))


def period_volume(drift: DataFrame, floors: Sequence[int] = (30, 100)) -> DataFrame:
    """Per year: entities, ratings, and entities reaching each floor."""
    return drift.groupBy("rating_year").agg(
        F.count(F.lit(1)).alias("titles"), F.sum("n_ratings").cast("bigint").alias("ratings"),
        *[F.count_if(F.col("n_ratings") >= f).alias(f"titles_{f}") for f in floors])


def source_summary(fact: DataFrame, population: DataFrame, thin: int = 30) -> DataFrame:
    """Per source: entities, % of population, mean, sd, exact median votes, thin entities, scale."""
    n_pop = population.agg(F.count(F.lit(1)).alias("_pop"))
    g = fact.groupBy("source").agg(
        F.count(F.lit(1)).alias("titles"),
        F.round(F.avg("score"), 3).alias("mean_score"),
        F.round(F.stddev_samp("score"), 3).alias("sd_score"),
        F.count_if(F.col("votes") < thin).alias("under_30"),
        F.min("scale_min").alias("scale_min"), F.max("scale_max").alias("scale_max"))
    g = with_median(g, fact, ["source"], "votes", "median_votes")
    return with_totals(g, n_pop).select("source", "titles", pct("titles", "_pop").alias("pct_population"),
                                     "mean_score", "sd_score", "median_votes", "under_30",
                                     "scale_min", "scale_max")


def sources_per_entity(fact: DataFrame) -> DataFrame:
    per = fact.groupBy("tconst").agg(F.count(F.lit(1)).alias("n_sources"))
    return per.groupBy("n_sources").agg(F.count(F.lit(1)).alias("titles"))
