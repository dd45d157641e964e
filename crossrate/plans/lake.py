"""The film rating lake: raw inputs to bronze, silver and gold tables.

:class:`FilmLake` is one configuration of the generic operators.  Each
property is a lazy DataFrame built from the raw inputs under ``root``; the
same property returns the same plan object, so a job that uses a table twice
lets Spark reuse the exchange.  Nothing here triggers an action.

Sources of the rating fact and their scales:

* ``imdb``        title dump vote counts, 1-10, collected 2026-09-13
* ``tmdb``        metadata provider records, 0-10, collected 2026-09-13
* ``letterboxd``  slug-keyed rating site, 0.5-5, collected 2023-10-10
* ``ml32``        large timed rating source, 0.5-5, collected 2023-10-13
* panel           demographic panel (segment fact), collected 2003-02-28
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossrate.functions.bands import AGE_BANDS, decade, quartile, vote_band
from crossrate.functions.ids import extract_numeric_id, null_sentinels
from crossrate.functions.labels import normalize_age_rating
from crossrate.operators import facts as fx
from crossrate.operators import identity as idn
from crossrate.operators import normalize as nz
from crossrate.operators import payloads as pl
from crossrate.sources.raw import read_raw

# Collection dates of each source, as published in the snapshot manifest.
COLLECTED_ON = {
    "imdb": dt.date(2026, 9, 13),
    "tmdb": dt.date(2026, 9, 13),
    "letterboxd": dt.date(2023, 10, 10),
    "ml32": dt.date(2023, 10, 13),
    "panel": dt.date(2003, 2, 28),
}
SOURCES = ("imdb", "tmdb", "letterboxd", "ml32")
SCALES = {"imdb": (1.0, 10.0), "tmdb": (0.0, 10.0), "letterboxd": (0.5, 5.0), "ml32": (0.5, 5.0)}

# Population attributes carried along the fact, pair and drift tables, so
# reports group by them without joining the population again.
TITLE_ATTRS = ("decade", "vote_rank", "year", "runtime")
FACT_COLUMNS = ("tconst", "source", "score", "scale_min", "scale_max", "votes", "collected_on", "measure")
PAIR_COLUMNS = ("tconst", "source_a", "source_b", "score_a", "score_b", "votes_a", "votes_b", "z_a", "z_b",
                "pct_a", "pct_b", "gap_z", "gap_pct")

# Study population parameters.
KIND = "movie"
MIN_VOTES = 5000
YEARS = (1930, 2023)
CANON_RANK = 0.75
ANCHOR_COUNTRY = "US"

# Methods a bridge row may carry before and after verification.
BRIDGE_METHODS = ("ambos", "wikidata", "movielens", "tmdb_find", "arbitrado_tmdb",
                  "corrigido_tmdb", "nenhum", "nao_validado")


class FilmLake:
    """Lazy tables of the film lake over the raw inputs under ``root``.
    """

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._tables = dict(tables or {})
        self._written: set[str] = set()

    def checkpoint_layers(self, names=("population_full", "bridge_full", "verification", "rating_fact_full",
                                       "segment_cells", "drift_full")) -> "FilmLake":
        """Cut lineage at the shared layers, for jobs that read each of them many times.

        Each named table is checkpointed once (an eager write into the
        session's checkpoint folder) and later tables are built on the
        checkpoint.  Without a checkpoint folder the tables stay lazy.
        """
        try:
            has_dir = bool(self.spark.sparkContext.getCheckpointDir())
        except Exception:
            has_dir = False
        for name in names if has_dir else ():
            if name not in self._written:
                setattr(self, name, getattr(self, name).checkpoint(eager=True))
                self._written.add(name)
        return self

    def raw(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_raw(self.spark, self.root, name)
        return self._tables[name]

    # ---- bronze -------------------------------------------------------
    @cached_property
    def id_pairs_typed(self) -> DataFrame:
        """The knowledge-graph export typed: blank nodes to null, provider ids to integers."""
        p = self.raw("id_pairs")
        return p.select(null_sentinels("imdb").alias("imdb_id"),
                        null_sentinels("lb").alias("letterboxd_slug"),
                        extract_numeric_id("tmdb").alias("tmdb_id"))

    @cached_property
    def timed_rollup(self) -> DataFrame:
        """Per (film, UTC year) count and 4-place mean of the timed ratings."""
        return fx.period_rollup(self.raw("timed_ratings"))

    @cached_property
    def slug_volume(self) -> DataFrame:
        """Rows per slug-site film id (repeats and null ratings count)."""
        return idn.count_by(self.raw("slug_ratings"), "film_id", "n_slug_ratings").withColumnRenamed("film_id", "slug")

    # ---- population ---------------------------------------------------
    @cached_property
    def movies(self) -> DataFrame:
        """Titles of the chosen kind joined to their vote counts."""
        b = self.raw("title_basics").filter(F.col("titleType") == KIND)
        return b.join(self.raw("title_ratings"), "tconst")

    @cached_property
    def population_full(self) -> DataFrame:
        """The population with its vote count and average rating kept for reports."""
        kept = self.movies.filter((F.col("numVotes") >= MIN_VOTES)
                                  & F.col("startYear").between(*YEARS))
        pop = kept.select(
            "tconst", F.col("primaryTitle").alias("title"),
            F.col("originalTitle").alias("original_title"), F.col("startYear").alias("year"),
            decade("startYear").alias("decade"), F.col("runtimeMinutes").alias("runtime"),
            "genres", "numVotes", "averageRating")
        return nz.cohort_rank(pop, "decade", "numVotes", "vote_rank")

    @cached_property
    def population(self) -> DataFrame:
        return self.population_full.select("tconst", "title", "original_title", "year", "decade",
                                           "runtime", "genres", "vote_rank")

    # ---- identity -----------------------------------------------------
    @cached_property
    def clean_pairs(self) -> DataFrame:
        return idn.clean_id_pairs(self.id_pairs_typed)

    @cached_property
    def slug_per_key(self) -> DataFrame:
        """Best slug for every title key of the cleaned pairs (not only the population)."""
        catalog = self.raw("slug_films").select(F.col("film_id").alias("slug"))
        return idn.best_alias(self.clean_pairs, catalog, self.slug_volume)

    @cached_property
    def slug_per_title(self) -> DataFrame:
        """Best slug per population title."""
        return self.slug_per_key.join(self.population.select("tconst"), "tconst", "left_semi")

    @cached_property
    def links(self) -> DataFrame:
        """Lowest-movieId link per canonical title key."""
        return idn.dedup_links(self.raw("id_links"))

    @cached_property
    def bridge_full(self) -> DataFrame:
        """The bridge with both source ids and the population and link columns carried along."""
        return idn.build_bridge(self.population_full, self.links, self.slug_per_key)

    @cached_property
    def bridge(self) -> DataFrame:
        return self.bridge_full.select("tconst", "tmdb_id", "slug", "method", "slug_ambiguous", "slug_shared")

    # ---- enrichment ---------------------------------------------------
    @cached_property
    def parsed(self) -> DataFrame:
        return pl.parse_request_log(self.raw("request_log"))

    @cached_property
    def state(self) -> DataFrame:
        return pl.request_state(self.raw("request_log"))

    @cached_property
    def verification(self) -> DataFrame:
        """One row per population title: the bridge, its verified id and method, and the verified record."""
        return idn.verify_bridge(self.bridge_full, self.parsed)

    @cached_property
    def verified_bridge_full(self) -> DataFrame:
        """Verified bridge with the old id and method and the sorted valid candidates."""
        return self.verification

    @cached_property
    def verified_bridge(self) -> DataFrame:
        return self.verified_bridge_full.select("tconst", "tmdb_id", "slug", "method", "slug_ambiguous",
                                                "slug_shared", "n_valid")

    @cached_property
    def verified_records(self) -> DataFrame:
        return self._records(self.verification)

    @staticmethod
    def _records(verification: DataFrame) -> DataFrame:
        v = verification.filter(~F.col("method").isin("nenhum", "nao_validado") & F.col("record").isNotNull())
        return v.select("tconst", "record.*").withColumn("rating_br", normalize_age_rating("cert_br"))

    @cached_property
    def title_countries(self) -> DataFrame:
        v = self.verification
        verified = ~F.col("method").isin("nenhum", "nao_validado") & F.col("record").isNotNull()
        recs = v.select("tconst", F.when(verified, F.col("record.production_countries")).alias("production_countries"))
        return fx.membership_attributes(recs, anchor=ANCHOR_COUNTRY)

    @cached_property
    def title_country_members(self) -> DataFrame:
        """Long (title, country) table; repeats kept."""
        return fx.explode_membership(self.verified_records, "tconst", "production_countries", "country")

    @cached_property
    def population_with_countries(self) -> DataFrame:
        """The population rewritten with its country columns (a new version of it)."""
        return self.population.join(self.title_countries, "tconst", "left")

    # ---- facts --------------------------------------------------------
    @cached_property
    def rating_fact_full(self) -> DataFrame:
        """Long rating fact, fanned out from one row per title, with the title's attributes.

        Every source's figures are first joined to the title's verification
        row (rating inputs pre-aggregated per film), then one ``explode``
        turns the row into one fact row per source present.
        """
        slug_totals = fx.item_totals(self.raw("slug_ratings"), "film_id").select(
            F.col("film_id").alias("slug"), F.col("n_rows").alias("lb_votes"),
            F.try_divide(F.col("sum_values"), F.col("n_values")).alias("lb_score"))
        timed_totals = fx.item_totals(self.raw("timed_ratings"), "movieId").select(
            "movieId", F.col("n_rows").alias("ml_votes"),
            F.try_divide(F.col("sum_values"), F.col("n_values")).alias("ml_score"))
        v = self.verification
        verified = ~F.col("method").isin("nenhum", "nao_validado") & F.col("record").isNotNull()
        t = (v.select("tconst", "slug", "movieId", "averageRating", "numVotes", *TITLE_ATTRS,
                      F.when(verified, F.col("record.vote_average")).alias("tmdb_score"),
                      F.when(verified, F.col("record.vote_count")).alias("tmdb_votes"))
             .join(slug_totals, "slug", "left").join(timed_totals, "movieId", "left"))

        def entry(source, score, votes):
            lo, hi = SCALES[source]
            return F.struct(F.lit(source).alias("source"), F.col(score).cast("double").alias("score"),
                            F.lit(lo).alias("scale_min"), F.lit(hi).alias("scale_max"),
                            F.col(votes).cast("bigint").alias("votes"),
                            F.lit(COLLECTED_ON[source]).alias("collected_on"),
                            F.lit("acumulado").alias("measure"))
        rows = F.array(entry("imdb", "averageRating", "numVotes"), entry("tmdb", "tmdb_score", "tmdb_votes"),
                       entry("letterboxd", "lb_score", "lb_votes"), entry("ml32", "ml_score", "ml_votes"))
        fact = t.select("tconst", F.explode(rows).alias("f"), *TITLE_ATTRS).select("tconst", "f.*", *TITLE_ATTRS)
        return fact.filter(F.col("votes") > 0)

    @cached_property
    def rating_fact(self) -> DataFrame:
        return self.rating_fact_full.select(*FACT_COLUMNS)

    @cached_property
    def title_links(self) -> DataFrame:
        """Each population title's lowest-movieId link, with the title's attributes."""
        return self.bridge_full.filter(F.col("movieId").isNotNull()).select("tconst", "movieId", *TITLE_ATTRS)

    @cached_property
    def segment_cells(self) -> DataFrame:
        return fx.segment_cells(self.raw("panel_ratings"), self.raw("panel_users"), self.title_links)

    @cached_property
    def segment_fact(self) -> DataFrame:
        return fx.segment_fact(self.segment_cells, COLLECTED_ON["panel"])

    @cached_property
    def joined_panel_ratings(self) -> DataFrame:
        """Panel ratings that reach a population title (recounted from raw rows)."""
        r = self.raw("panel_ratings").join(self.raw("panel_users").select("user_id"), "user_id")
        return r.join(self.title_links.select(F.col("movieId").alias("movie_id"), "tconst"), "movie_id")

    # ---- gold ---------------------------------------------------------
    @cached_property
    def normalized_full(self) -> DataFrame:
        return nz.normalize_scores(self.checkpoint_layers(("rating_fact_full",)).rating_fact_full)

    @cached_property
    def normalized(self) -> DataFrame:
        return self.normalized_full.select("tconst", "source", "score", "votes", "scale_min", "scale_max", "z", "pct")

    @cached_property
    def source_pairs(self) -> DataFrame:
        """Every two sources' scores of one title, before they are placed within their pair."""
        return nz.source_pairs(self.rating_fact_full, carry=TITLE_ATTRS)

    @cached_property
    def pairs_full(self) -> DataFrame:
        return nz.pair_gaps(self.checkpoint_layers(("source_pairs",)).source_pairs, carry=TITLE_ATTRS)

    @cached_property
    def pairs(self) -> DataFrame:
        return self.pairs_full.select(*PAIR_COLUMNS)

    @cached_property
    def drift_full(self) -> DataFrame:
        return fx.temporal_drift(self.timed_rollup, self.title_links, carry=TITLE_ATTRS)

    @cached_property
    def drift(self) -> DataFrame:
        return self.drift_full.select("tconst", "rating_year", "n_ratings", "mean_rating", "title_mean", "deviation")

    @cached_property
    def age_band_deviation(self) -> DataFrame:
        return fx.segment_deviation(self.segment_cells)

    @cached_property
    def age_gradient(self) -> DataFrame:
        return fx.segment_gradient(self.segment_cells)

    # ---- shared report inputs ------------------------------------------
    @cached_property
    def link_flags_full(self) -> DataFrame:
        """Link flags with the title's votes, rank, name, year and slug kept for reports."""
        spt = self.slug_per_key.select("tconst", "in_catalog", "n_slug_ratings")
        j = self.bridge_full.select("tconst", "decade", "numVotes", "vote_rank", "title", "year", "slug") \
            .join(spt, "tconst", "left")
        n = F.coalesce("n_slug_ratings", F.lit(0)).cast("bigint")
        return j.select(
            "tconst", "decade", vote_band("numVotes").alias("vote_band"),
            F.col("slug").isNotNull().alias("has_slug"),
            F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
            (n >= 1).alias("has_1"), (n >= 30).alias("has_30"), (n >= 100).alias("has_100"),
            n.alias("n_slug_ratings"), "numVotes", "vote_rank", "title", "year", "slug")

    @cached_property
    def link_flags(self) -> DataFrame:
        return self.link_flags_full.select("tconst", "decade", "vote_band", "has_slug", "in_catalog", "has_1",
                                           "has_30", "has_100", "n_slug_ratings")

    def pair_rows(self, source_a: str = "imdb", source_b: str = "letterboxd") -> DataFrame:
        """One pair's divergence rows with the population's attributes and quartile."""
        p = self.pairs_full.filter((F.col("source_a") == source_a) & (F.col("source_b") == source_b))
        return p.withColumn("quartile", quartile("vote_rank"))


AGE_CODES = tuple(AGE_BANDS)
