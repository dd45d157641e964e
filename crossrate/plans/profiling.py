"""Profiling jobs: what the raw inputs hold before any business rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crossrate.functions.bands import (PROFILE_VOTE_EDGES, PROFILE_VOTE_LABELS, VOLUME_EDGES,
                                       VOLUME_LABELS, age_band, decade, vote_band)
from crossrate.functions.dates import utc_year
from crossrate.functions.numeric import pct, round_half_away
from crossrate.functions.scalars import with_totals
from crossrate.operators import identity as idn
from crossrate.operators.analysis import approx_median, exact_median
from crossrate.operators.coverage import top_k
from crossrate.operators.normalize import with_median
from crossrate.operators.quality import profile_values
from crossrate.plans.lake import MIN_VOTES, FilmLake

KEY_PATTERN = r"^tt[0-9]+\z"


def key_profile(spark: SparkSession, root: str) -> DataFrame:
    """Cardinality profile of the typed ID export: keys, pairs, nulls, malformed keys."""
    p = FilmLake(spark, root).id_pairs_typed
    imdb, slug = F.col("imdb_id"), F.col("letterboxd_slug")
    return p.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(imdb).alias("distinct_imdb"),
        F.count_distinct(slug).alias("distinct_slug"),
        F.count_distinct(F.lower(slug)).alias("distinct_slug_lower"),
        F.count_distinct(F.struct(imdb, slug)).alias("distinct_pairs"),
        F.count_if(imdb.isNull()).alias("imdb_null"),
        F.count_if(imdb.isNotNull() & ~imdb.rlike(KEY_PATTERN)).alias("imdb_not_tt"),
        F.count_if(slug.isNull()).alias("slug_null"),
        F.count_if(slug == "null").alias("slug_literal_null"))


def duplicate_causes(spark: SparkSession, root: str) -> DataFrame:
    """Repeated keys of the ID export, classified by which attributes differ."""
    p = FilmLake(spark, root).id_pairs_typed
    by_imdb = (p.filter(F.col("imdb_id").isNotNull()).groupBy("imdb_id")
               .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("letterboxd_slug").alias("s"),
                    F.count_distinct("tmdb_id").alias("t"))
               .filter(F.col("n") > 1))
    cause_i = (F.when((F.col("s") > 1) & (F.col("t") > 1), "slug and tmdb differ")
               .when(F.col("s") > 1, "slug differs").when(F.col("t") > 1, "tmdb differs")
               .otherwise("identical rows"))
    side_i = by_imdb.select(F.lit("imdb").alias("side"), cause_i.alias("cause"), "n")
    by_slug = (p.filter(F.col("letterboxd_slug").isNotNull()).groupBy("letterboxd_slug")
               .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("imdb_id").alias("i"))
               .filter(F.col("n") > 1))
    cause_s = F.when(F.col("i") > 1, "different imdb").otherwise("same imdb")
    side_s = by_slug.select(F.lit("slug").alias("side"), cause_s.alias("cause"), "n")
    return side_i.unionByName(side_s).groupBy("side", "cause").agg(
        F.count(F.lit(1)).alias("keys"), F.sum("n").cast("bigint").alias("rows"))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile of the slug ratings: counts, distincts, nulls, range, mean, orphans."""
    lake = FilmLake(spark, root)
    r = lake.raw("slug_ratings")
    rating = F.col("rating")
    bad = rating.isNotNull() & (~rating.between(0.5, 5.0) | ((rating * 2) % 1 != 0))
    main = r.agg(
        F.count(F.lit(1)).alias("ratings"), F.count_distinct("user_name").alias("users"),
        F.count_distinct("film_id").alias("films"), F.count_if(rating.isNull()).alias("null_rating"),
        F.min(rating).alias("min_rating"), F.max(rating).alias("max_rating"),
        F.round(F.avg(rating.cast("double")), 3).alias("mean_rating"), F.count_if(bad).alias("out_of_range"))
    orphans = r.select("film_id").join(lake.raw("slug_films").select("film_id"), "film_id", "left_anti") \
        .agg(F.count(F.lit(1)).alias("orphan_rows"))
    return with_totals(main, orphans)


def _profile_movies(lake: FilmLake) -> DataFrame:
    return lake.movies.select("tconst", "startYear", "averageRating", "numVotes")


def _decade_films(spark: SparkSession, root: str) -> DataFrame:
    return _profile_movies(FilmLake(spark, root)).filter(
        (F.col("numVotes") >= 1000) & F.col("startYear").isNotNull() & (F.col("startYear") >= 1920)) \
        .withColumn("decade", decade("startYear"))


def _decade_means(films: DataFrame, *more: Column) -> DataFrame:
    return films.groupBy("decade").agg(
        F.count(F.lit(1)).alias("films"),
        F.round(F.avg(F.col("averageRating").cast("double")), 2).alias("mean_score"),
        round_half_away(F.avg(F.col("numVotes").cast("double")), 0).alias("mean_votes"), *more)


def decade_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per decade: films, mean score, mean and exact median votes."""
    films = _decade_films(spark, root)
    return with_median(_decade_means(films), films, ["decade"], "numVotes", "median_votes")


def approx_vote_medians(spark: SparkSession, root: str) -> DataFrame:
    """The decade profile with approximate median votes."""
    return _decade_means(_decade_films(spark, root), approx_median("numVotes").alias("median_votes"))


def threshold_sweep(spark: SparkSession, root: str, cuts=(100, 1000, 5000, 25000, 100000)) -> DataFrame:
    """Films surviving each candidate vote cut, per decade, in one pass."""
    names = {100: "v100", 1000: "v1k", 5000: "v5k", 25000: "v25k", 100000: "v100k"}
    m = _profile_movies(FilmLake(spark, root)).filter(
        F.col("startYear").isNotNull() & (F.col("startYear") >= 1900))
    return m.groupBy(decade("startYear").alias("decade")).agg(
        *[F.count_if(F.col("numVotes") >= c).alias(names.get(c, f"v{c}")) for c in cuts])


def vote_threshold_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Per vote band: films, score mean and spread, and films a cut at the band's floor keeps."""
    m = _profile_movies(FilmLake(spark, root))
    g = m.groupBy(vote_band("numVotes", PROFILE_VOTE_EDGES, PROFILE_VOTE_LABELS).alias("band")).agg(
        F.count(F.lit(1)).alias("films"),
        F.round(F.avg(F.col("averageRating").cast("double")), 2).alias("mean_score"),
        F.round(F.stddev_samp(F.col("averageRating").cast("double")), 2).alias("sd_score"))
    # a running sum over at most six aggregated rows
    w = Window.orderBy("band").rowsBetween(Window.unboundedPreceding, 0)
    return g.select("band", "films", F.sum("films").over(w).alias("cumulative"), "mean_score", "sd_score")


def rating_volume_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Slug-site films and ratings per ratings-per-film band."""
    per_film = FilmLake(spark, root).slug_volume
    band = vote_band("n_slug_ratings", VOLUME_EDGES, VOLUME_LABELS)
    return per_film.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("films"), F.sum("n_slug_ratings").cast("bigint").alias("ratings"))


def panel_rater_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per panel age code: users, share, women, ratings and mean; users without ratings count."""
    lake = FilmLake(spark, root)
    per_user = lake.raw("panel_ratings").groupBy("user_id").agg(
        F.count("rating").alias("_n"), F.sum(F.col("rating").cast("double")).alias("_s"))
    j = lake.raw("panel_users").join(per_user, "user_id", "left")
    g = j.groupBy(F.col("age").alias("age_code")).agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct(F.when(F.col("gender") == "F", F.col("user_id"))).alias("women"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("ratings"),
        F.sum("_s").alias("_s"))
    total = lake.raw("panel_users").agg(F.count_distinct("user_id").alias("_all"))
    return with_totals(g, total).select(
        "age_code", age_band("age_code").alias("age_band"), "users", pct("users", "_all").alias("pct_users"),
        "women", "ratings", F.round(F.try_divide(F.col("_s"), F.col("ratings")), 3).alias("mean_rating"))


def panel_time_window(spark: SparkSession, root: str) -> DataFrame:
    """Panel ratings per UTC calendar year: ratings, raters and share."""
    r = FilmLake(spark, root).raw("panel_ratings")
    g = r.groupBy(utc_year("ts").alias("rating_year")).agg(
        F.count(F.lit(1)).alias("ratings"), F.count_distinct("user_id").alias("users"))
    tot = g.agg(F.sum("ratings").alias("_total"))
    return with_totals(g, tot).select("rating_year", "ratings", "users", pct("ratings", "_total").alias("pct"))


def _visible_movies(lake: FilmLake) -> DataFrame:
    return lake.movies.filter(F.col("numVotes") >= 1000).select("tconst", "originalTitle")


def region_reach(spark: SparkSession, root: str, k: int = 25) -> DataFrame:
    """Regions reached by the localised titles of visible films: films and share, top k."""
    lake = FilmLake(spark, root)
    movies = _visible_movies(lake)
    alts = lake.raw("alt_titles").join(movies.select(F.col("tconst").alias("titleId")), "titleId", "left_semi")
    g = alts.groupBy("region").agg(F.count_distinct("titleId").alias("films"))
    top = top_k(g, [F.col("films").desc(), F.col("region").asc_nulls_last()], k)
    n = movies.agg(F.count(F.lit(1)).alias("_movies"))
    return with_totals(top, n).select("region", "films", pct("films", "_movies").alias("pct"))


def region_fanout(spark: SparkSession, root: str) -> DataFrame:
    """How many regions each visible film's localised titles reach."""
    lake = FilmLake(spark, root)
    movies = _visible_movies(lake)
    alts = lake.raw("alt_titles").join(movies.select(F.col("tconst").alias("titleId")), "titleId", "left_semi")
    per = alts.groupBy("titleId").agg(
        F.count_distinct("region").alias("n_regions"),
        F.coalesce(F.bool_or(F.col("region") == "US"), F.lit(False)).alias("has_us"),
        F.coalesce(F.bool_or(F.col("isOriginalTitle") == 1), F.lit(False)).alias("has_original"))
    g = per.agg(F.count(F.lit(1)).alias("films"),
                F.round(F.avg("n_regions"), 1).alias("mean_regions"),
                exact_median("n_regions").alias("median_regions"),
                F.count_if(F.col("n_regions") == 1).alias("one_region"),
                F.count_if(F.col("n_regions") <= 3).alias("up_to_3"),
                F.count_if("has_us").alias("_us"), F.count_if("has_original").alias("_orig"))
    return g.select("films", "mean_regions", "median_regions", "one_region", "up_to_3",
                    pct("_us", "films").alias("pct_us"), pct("_orig", "films").alias("pct_original"))


def _title_regions(lake: FilmLake) -> DataFrame:
    return idn.infer_from_aliases(lake.raw("alt_titles"), _visible_movies(lake))


def original_title_region(spark: SparkSession, root: str, k: int = 30) -> DataFrame:
    """Country guessed from regions whose localised title equals the original title."""
    g = _title_regions(FilmLake(spark, root)).groupBy("label").agg(F.count(F.lit(1)).alias("films"))
    return top_k(g, [F.col("films").desc(), F.col("label").asc()], k)


def original_title_regions_for(spark: SparkSession, root: str, keys: list[str]) -> DataFrame:
    """For chosen title keys, the sorted comma-joined candidate regions."""
    keys_df = spark.createDataFrame([(k,) for k in keys], "tconst string")
    r = _title_regions(FilmLake(spark, root)).join(keys_df, "tconst")
    return r.select("tconst", "label", F.array_join("regions", ",").alias("regions"))


def item_release_compare(spark: SparkSession, root: str) -> DataFrame:
    """Do the panel's local film ids keep their meaning in the link file's release?

    The newer release's item title is rebuilt from the link file and the title
    dump in the panel's own format, 'Name (Year)' with a leading English
    article moved to the end ('Name, The (Year)').  One row: items, found,
    same title, different title.
    """
    return idn.compare_versions(FilmLake(spark, root).raw("panel_items"), _link_release(spark, root),
                                "movie_id", "title", "movieId", "title")


def item_release_differences(spark: SparkSession, root: str) -> DataFrame:
    """Items whose title differs between the two releases, for review."""
    return idn.version_differences(FilmLake(spark, root).raw("panel_items"), _link_release(spark, root),
                                   "movie_id", "title", "movieId", "title")


def _link_release(spark: SparkSession, root: str) -> DataFrame:
    lake = FilmLake(spark, root)
    keyed = idn.keyed_links(lake.raw("id_links")).select("movieId", "tconst")
    t = keyed.join(lake.raw("title_basics").select("tconst", "primaryTitle", "startYear"), "tconst")
    name = F.col("primaryTitle")
    art = F.regexp_extract(name, r"^(The|A|An) (.+)$", 1)
    rest = F.regexp_extract(name, r"^(The|A|An) (.+)$", 2)
    shown = F.when(art != "", F.concat(rest, F.lit(", "), art)).otherwise(name)
    title = F.when(F.col("startYear").isNotNull(),
                   F.concat(shown, F.lit(" ("), F.col("startYear").cast("string"), F.lit(")"))).otherwise(shown)
    return t.select("movieId", title.alias("title"))


def catalog_recent_years(spark: SparkSession, root: str, from_year: int = 2021) -> DataFrame:
    """Films and their non-null ratings per recent year of the slug catalogue.

    Years with many films and hardly any ratings hold placeholders for films
    that aren't out yet.
    """
    lake = FilmLake(spark, root)
    films = lake.raw("slug_films").filter(F.col("year") >= from_year).select("film_id", "year").distinct()
    rated = lake.raw("slug_ratings").groupBy("film_id").agg(F.count("rating").alias("_n"))
    return films.join(rated, "film_id", "left").groupBy("year").agg(
        F.count(F.lit(1)).alias("films"), F.coalesce(F.sum("_n"), F.lit(0)).alias("ratings"))


def adults_by_cut(movies: DataFrame, min_votes: int, cut: int) -> DataFrame:
    """Films with at least ``min_votes``, and the adult ones among them, on each side of ``cut``."""
    return movies.filter(F.col("numVotes") >= min_votes).groupBy((F.col("numVotes") >= cut).alias("above_cut")).agg(
        F.count_if("isAdult").alias("adults"), F.count(F.lit(1)).alias("films"))


def adult_titles_by_cut(spark: SparkSession, root: str, min_votes: int = 1000, cut: int = MIN_VOTES) -> DataFrame:
    """Adult films above and below the vote cut, to tell whether the population needs a filter for them."""
    return adults_by_cut(FilmLake(spark, root).movies, min_votes, cut)


def link_key_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per title key of the link file: the largest provider id and how many rows a join would give."""
    keyed = idn.keyed_links(FilmLake(spark, root).raw("id_links")).filter(F.col("tconst").isNotNull())
    return keyed.groupBy("tconst").agg(F.max("tmdbId").alias("tmdb_id"), F.count(F.lit(1)).alias("n_links"))


def title_kind_profile(spark: SparkSession, root: str) -> DataFrame:
    """How many titles of each kind there are and how well they are filled and rated; a null kind for rated titles the dump lacks."""
    lake = FilmLake(spark, root)
    known = lake.raw("title_basics").withColumn("_known", F.lit(True))
    rated = lake.raw("title_ratings").select("tconst", "numVotes", F.lit(True).alias("_rated"))
    every = known.join(rated, "tconst", "full_outer")

    def missing(column: str) -> Column:
        return F.count_if(F.col("_known") & F.col(column).isNull())

    return every.groupBy(F.col("titleType").alias("kind")).agg(
        F.count("_known").alias("titles"), missing("startYear").alias("no_year"), F.min("startYear").alias("first_year"),
        F.max("startYear").alias("last_year"), missing("runtimeMinutes").alias("no_runtime"), F.avg("runtimeMinutes").alias("mean_runtime"),
        missing("genres").alias("no_genres"), F.count_if("isAdult").alias("adults"), F.count("_rated").alias("rated"),
        F.coalesce(F.sum("numVotes"), F.lit(0)).cast("bigint").alias("votes"))


def localised_title_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per region of the localised titles: how well their columns are filled, their ranges, and titles that the dump lacks."""
    lake = FilmLake(spark, root)
    return profile_values(lake.raw("alt_titles"), ["titleId", "ordering", "language", "isOriginalTitle"], by=["region"],
                          valid={"titleId": F.col("titleId").rlike(r"^tt[0-9]+\z"), "ordering": F.col("ordering") > 0, "isOriginalTitle": F.col("isOriginalTitle").isin(0, 1)},
                          parents={"titleId": lake.raw("title_basics").select("tconst")})
