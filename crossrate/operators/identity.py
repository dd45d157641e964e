"""Identity resolution across ID systems, with provenance.

All operators are joins and grouped aggregations.  "Best row per key" picks
use ``min`` over a struct whose field order is the ranking, which Spark
evaluates as a partial (map-side) aggregation instead of sorting each group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossrate.functions.ids import canonical_key, matches_key_pattern


def clean_id_pairs(typed: DataFrame, key: str = "imdb_id", alias: str = "letterboxd_slug",
                   ext_id: str = "tmdb_id", key_pattern: str = r"^tt[0-9]+\z") -> DataFrame:
    """One row per (key, lower-cased alias) with the smallest external ID and
    the number of distinct external IDs, plus ambiguity flags.

    ``slug_ambiguous``: the key has more than one alias in the output;
    ``slug_shared``: the alias has more than one key.  Both are counted over
    the whole output as grouped counts joined back, so even an alias shared
    by a huge number of keys is counted map-side, never gathered in one task.
    """
    # repeated rows change neither the minimum nor the set of ids, so no separate de-duplication
    pairs = (typed.filter(matches_key_pattern(key, key_pattern) & F.col(alias).isNotNull())
             .select(F.col(key).alias("imdb_id"), F.lower(F.col(alias)).alias("slug"),
                     F.col(ext_id).alias("tmdb_id")))
    per_pair = pairs.groupBy("imdb_id", "slug").agg(
        F.min("tmdb_id").alias("tmdb_id"), F.count_distinct("tmdb_id").alias("n_tmdb"))
    slugs_per_key = per_pair.groupBy("imdb_id").agg((F.count(F.lit(1)) > 1).alias("slug_ambiguous"))
    keys_per_slug = per_pair.groupBy("slug").agg((F.count(F.lit(1)) > 1).alias("slug_shared"))
    return (per_pair.join(slugs_per_key, "imdb_id").join(keys_per_slug, "slug")
            .select("imdb_id", "slug", "tmdb_id", "n_tmdb", "slug_ambiguous", "slug_shared"))


def count_by(df: DataFrame, key: str, out: str) -> DataFrame:
    """Rows per key (repeats and null values count)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(out))


def best_alias(pairs: DataFrame, catalog_keys: DataFrame, volume: DataFrame) -> DataFrame:
    """One alias per entity key: in the catalogue first, then most ratings
    (missing is 0), then alphabetical by code point.

    ``catalog_keys`` has one column ``slug`` of catalogue keys; ``volume`` has
    ``slug, n_slug_ratings``.
    """
    cat = catalog_keys.select("slug").distinct().withColumn("in_catalog", F.lit(True))
    cand = (pairs.join(cat, "slug", "left")
            .join(volume, "slug", "left")
            .select(F.col("imdb_id").alias("tconst"), "slug", "tmdb_id", "n_tmdb",
                    "slug_ambiguous", "slug_shared",
                    F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
                    F.coalesce("n_slug_ratings", F.lit(0)).cast("bigint").alias("n_slug_ratings")))
    best = cand.groupBy("tconst").agg(F.min(F.struct(
        (~F.col("in_catalog")).alias("k1"), (-F.col("n_slug_ratings")).alias("k2"),
        F.col("slug").alias("k3"), F.struct(*[c for c in cand.columns if c != "tconst"]).alias("row")
    )).alias("best"))
    return best.select("tconst", "best.row.*").select(
        "tconst", "slug", F.col("tmdb_id").alias("tmdb_id_graph"), "n_tmdb", "slug_ambiguous",
        "slug_shared", "in_catalog", "n_slug_ratings")


def keyed_links(links: DataFrame, raw_key: str = "imdbId") -> DataFrame:
    """Every link row with its canonical title key (null when not an integer)."""
    return links.withColumn("tconst", canonical_key(raw_key))


def dedup_links(links: DataFrame, raw_key: str = "imdbId", local_id: str = "movieId",
                ext_id: str = "tmdbId") -> DataFrame:
    """One link per canonical key: the row with the lowest local ID."""
    keyed = keyed_links(links, raw_key).filter(F.col("tconst").isNotNull())
    best = keyed.groupBy("tconst").agg(F.min(F.struct(F.col(local_id).alias("movieId"),
                                                      F.col(ext_id).alias("tmdbId"))).alias("b"))
    return best.select("tconst", "b.movieId", "b.tmdbId")


def build_bridge(population: DataFrame, primary: DataFrame, secondary: DataFrame) -> DataFrame:
    """One row per entity; the primary ID wins.

    ``primary``: (tconst, movieId, tmdbId); ``secondary``: slug-per-title rows.
    method: 'ambos' (equal), 'divergente' (both, different), 'movielens'
    (primary only), 'wikidata' (secondary only), 'nenhum'.  The entity's own
    columns and the link's local id are carried along.
    """
    p = primary.select("tconst", "movieId", F.col("tmdbId").alias("_p"))
    s = secondary.select("tconst", "slug", F.col("tmdb_id_graph").alias("_s"),
                         "slug_ambiguous", "slug_shared")
    j = population.join(p, "tconst", "left").join(s, "tconst", "left")
    extra = [c for c in population.columns if c != "tconst"] + ["movieId"]
    method = (F.when(F.col("_p").isNotNull() & (F.col("_p") == F.col("_s")), "ambos")
              .when(F.col("_p").isNotNull() & F.col("_s").isNotNull(), "divergente")
              .when(F.col("_p").isNotNull(), "movielens")
              .when(F.col("_s").isNotNull(), "wikidata")
              .otherwise("nenhum"))
    return j.select("tconst", F.coalesce("_p", "_s").alias("tmdb_id"), "slug",
                    method.alias("method"),
                    F.coalesce("slug_ambiguous", F.lit(False)).alias("slug_ambiguous"),
                    F.coalesce("slug_shared", F.lit(False)).alias("slug_shared"),
                    F.col("_p").alias("primary_id"), F.col("_s").alias("secondary_id"), *extra)


def bridge_conflicts(bridge: DataFrame) -> DataFrame:
    """Entities whose two ID sources disagree, and aliases chosen by several entities."""
    per_slug = bridge.filter(F.col("slug").isNotNull()).groupBy("slug") \
        .agg(F.count(F.lit(1)).alias("n_titles_on_slug"))
    j = bridge.join(per_slug, "slug", "left")
    conflict = F.col("method") == "divergente"
    shared = F.coalesce(F.col("n_titles_on_slug") > 1, F.lit(False))
    kind = F.when(conflict & shared, "both").when(conflict, "conflict").when(shared, "shared_slug")
    return j.filter(conflict | shared).select(
        "tconst", kind.alias("kind"), "primary_id", "secondary_id", "slug",
        F.col("n_titles_on_slug").cast("bigint").alias("n_titles_on_slug"))


def verify_bridge(bridge: DataFrame, parsed: DataFrame) -> DataFrame:
    """Re-label the bridge with verified provider IDs and attach the verified record.

    The id is chosen first, from ids alone, and the record joined after.  Valid candidates are responses requested for the
    entity whose echoed key equals it.  ``chosen`` is the bridge ID if valid,
    else the smallest valid one, else null; ``n_valid`` counts valid
    candidates and ``candidates`` lists them sorted.  Method, first rule that
    applies: no ID at all -> 'nenhum'; nothing verified -> 'nao_validado'
    (old ID kept); was 'divergente' -> 'arbitrado_tmdb'; was 'nenhum' ->
    'tmdb_find'; ID changed -> 'corrigido_tmdb'; else unchanged.  ``record``
    is the chosen candidate's parsed row (null when nothing is verified).
    All bridge columns are carried through.
    """
    valid = parsed.filter((F.col("imdb_id") == F.col("tconst_esperado")) & F.col("tmdb_id").isNotNull())
    known = valid.groupBy("tconst_esperado").agg(F.array_sort(F.collect_set("tmdb_id")).alias("candidates"))
    j = bridge.join(known.withColumnRenamed("tconst_esperado", "tconst"), "tconst", "left")
    candidates, old = F.coalesce("candidates", F.array().cast("array<bigint>")), F.col("tmdb_id")
    chosen = F.when(F.array_contains(candidates, old), old).otherwise(F.try_element_at(candidates, F.lit(1)))
    method = (F.when(F.col("chosen").isNull() & old.isNull(), "nenhum")
              .when(F.col("chosen").isNull(), "nao_validado")
              .when(F.col("method") == "divergente", "arbitrado_tmdb")
              .when(F.col("method") == "nenhum", "tmdb_find")
              .when(F.col("chosen") != old, "corrigido_tmdb")
              .otherwise(F.col("method")))
    keep = [c for c in bridge.columns if c not in ("tconst", "tmdb_id", "method")]
    picked = j.withColumn("candidates", candidates).withColumn("chosen", chosen).select(
        "tconst", *keep, F.coalesce("chosen", old).alias("tmdb_id"), method.alias("method"),
        F.size("candidates").cast("bigint").alias("n_valid"), old.alias("old_id"),
        F.col("method").alias("old_method"), "candidates", "chosen")
    # the record is joined by title and chosen id, so only columns that are used later travel
    record = F.struct(*[c for c in parsed.columns if c != "tconst_esperado"]).alias("record")
    records = valid.select(F.col("tconst_esperado").alias("_title"), F.col("tmdb_id").alias("_id"), record)
    match = (F.col("tconst") == F.col("_title")) & (F.col("chosen") == F.col("_id"))
    return picked.join(records, match, "left").drop("_title", "_id", "chosen")


def arbitrate_sources(bridge: DataFrame, verified: DataFrame) -> DataFrame:
    """Where both ID sources gave different non-null IDs, which one verification proved right."""
    conflicts = bridge.filter(F.col("primary_id").isNotNull() & F.col("secondary_id").isNotNull()
                              & (F.col("primary_id") != F.col("secondary_id")))
    v = verified.select("tconst", F.col("tmdb_id").alias("winner_id"), F.col("method").alias("_vm"))
    j = conflicts.join(v, "tconst", "left")
    right = (F.when(F.col("_vm") == "nao_validado", "neither")
             .when(F.col("winner_id") == F.col("primary_id"), "primary")
             .when(F.col("winner_id") == F.col("secondary_id"), "secondary")
             .otherwise("other"))
    return j.select("tconst", "primary_id", "secondary_id", "winner_id", right.alias("right_source"))


def match_by_name_year(left: DataFrame, right: DataFrame, left_name: str = "primaryTitle",
                       left_year: str = "startYear", right_name: str = "film_name",
                       right_year: str = "year", volume: str = "n_ratings",
                       right_key: str = "film_id") -> DataFrame:
    """Fallback link on lower-cased name and exact year; the highest volume wins.

    The right side is first reduced to its best row per (name, year), so a
    common name cannot multiply the left side's rows in the join.
    """
    r = right.filter(F.col(right_year).isNotNull()).select(
        F.lower(F.col(right_name)).alias("_name"), F.col(right_year).alias("_year"),
        F.col(right_key).alias("_key"), F.col(volume).alias("_vol"))
    best = r.groupBy("_name", "_year").agg(
        F.min(F.struct((-F.col("_vol")).alias("k1"), F.col("_key").alias("k2"),
                       F.col("_vol").alias("vol"))).alias("b"))
    best = best.select("_name", "_year", F.col("b.k2").alias(right_key), F.col("b.vol").alias(volume))
    l_ = left.filter(F.col(left_year).isNotNull()).withColumn("_name", F.lower(F.col(left_name))) \
        .withColumn("_year", F.col(left_year))
    return l_.join(best, ["_name", "_year"]).drop("_name", "_year")


def infer_from_aliases(aliases: DataFrame, entities: DataFrame, key: str = "titleId",
                       alias_name: str = "title", region: str = "region",
                       entity_key: str = "tconst", entity_name: str = "originalTitle") -> DataFrame:
    """Distinct regions whose local name equals the entity's original name,
    ignoring case: (tconst, regions sorted, n_regions, label)."""
    e = entities.select(F.col(entity_key).alias("_k"), F.lower(F.col(entity_name)).alias("_n"))
    a = aliases.filter(F.col(region).isNotNull()).select(
        F.col(key).alias("_k"), F.lower(F.col(alias_name)).alias("_n"), F.col(region).alias("_r"))
    cand = e.join(a, ["_k", "_n"]).groupBy("_k").agg(F.array_sort(F.collect_set("_r")).alias("regions"))
    n = F.size("regions")
    label = F.when(n == 1, F.col("regions")[0]).otherwise(
        F.format_string("(ambiguous: %d regions)", n))
    return cand.select(F.col("_k").alias(entity_key), "regions", n.cast("bigint").alias("n_regions"),
                       label.alias("label"))


def compare_versions(old: DataFrame, new: DataFrame, key: str, attr: str,
                     new_key: str | None = None, new_attr: str | None = None) -> DataFrame:
    """ID stability between two releases: items, found in the new one, same and different value."""
    nk, na = new_key or key, new_attr or attr
    n = new.select(F.col(nk).alias("_k"), F.col(na).alias("_new"))
    j = old.select(F.col(key).alias("_k"), F.col(attr).alias("_old")).join(n, "_k", "left")
    found = F.col("_new").isNotNull()
    return j.agg(F.count(F.lit(1)).alias("items"), F.count_if(found).alias("found"),
                 F.count_if(found & (F.col("_old") == F.col("_new"))).alias("same_value"),
                 F.count_if(found & (F.col("_old") != F.col("_new"))).alias("different_value"))


def version_differences(old: DataFrame, new: DataFrame, key: str, attr: str,
                        new_key: str | None = None, new_attr: str | None = None) -> DataFrame:
    """Items whose value differs between releases, for manual review."""
    nk, na = new_key or key, new_attr or attr
    n = new.select(F.col(nk).alias(key), F.col(na).alias("new_value"))
    return (old.select(key, F.col(attr).alias("old_value")).join(n, key)
            .filter(F.col("old_value") != F.col("new_value")))

