"""Nested API responses and request-log state, as native Spark expressions.

The crawl's log is replayed with grouped ``max_by`` over the log-order key;
response bodies are flattened with higher-order array functions, so no row
leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossrate.functions.labels import strip_whitespace
from crossrate.functions.scalars import with_totals
from crossrate.sources.request_log import parse_body, parse_envelopes

# Release types in order of preference when picking a certificate
# (theatrical, limited, digital, physical, TV, premiere); others come last.
RELEASE_TYPE_PRIORITY = (3, 2, 4, 5, 6, 1)


def pluck(arr: Column, field: str) -> Column:
    """Array of objects to the array of their non-empty ``field`` values, order kept; null gives []."""
    vals = F.transform(F.coalesce(arr, F.array()), lambda x: x[field])
    return F.filter(vals, lambda v: v.isNotNull() & (v != F.lit("")))


def _keywords(body: Column) -> Column:
    kw = body["keywords"]["keywords"]
    res = body["keywords"]["results"]
    use = F.when(kw.isNull() | (F.size(kw) == 0), res).otherwise(kw)
    return pluck(use, "name")


def credits(body: Column, job: str = "Director", top: int = 5) -> dict[str, Column]:
    """Named people with ``job`` in crew order, the first of them, and the
    first ``top`` cast entries (sliced before unnamed entries are dropped)."""
    crew = F.coalesce(body["credits"]["crew"], F.array())
    directors = F.transform(
        F.filter(crew, lambda x: (x["job"] == F.lit(job)) & x["name"].isNotNull() & (x["name"] != F.lit(""))),
        lambda x: x["name"])
    cast = F.slice(F.coalesce(body["credits"]["cast"], F.array()), 1, top)
    top_cast = pluck(cast, "name")
    return {"director": F.get(directors, 0), "directors": directors, "top_cast": top_cast}


def pick_by_priority(body: Column, country: str) -> Column:
    """Best non-blank certificate of ``country`` with its release type.

    Order: release type priority, then release date text (missing last), then
    position in the body.  Returns a struct (cert, type) or null.
    """
    results = F.coalesce(body["release_dates"]["results"], F.array())
    prio = F.create_map(*[x for i, t in enumerate(RELEASE_TYPE_PRIORITY) for x in (F.lit(t), F.lit(i))])
    per_result = F.transform(results, lambda r, i: F.transform(
        F.coalesce(r["release_dates"], F.array()),
        lambda d, j: F.struct(
            r["iso_3166_1"].alias("country"),
            F.coalesce(F.try_element_at(prio, d["type"]), F.lit(len(RELEASE_TYPE_PRIORITY))).alias("p"),
            F.when(d["release_date"].isNull() | (d["release_date"] == F.lit("")), F.lit(1))
             .otherwise(F.lit(0)).alias("missing"),
            F.coalesce(d["release_date"], F.lit("")).alias("date"),
            i.alias("i"), j.alias("j"),
            strip_whitespace(d["certification"]).alias("cert"),
            d["type"].alias("type"))))
    cands = F.filter(F.flatten(per_result),
                     lambda c: (c["country"] == F.lit(country)) & c["cert"].isNotNull() & (c["cert"] != F.lit("")))
    best = F.array_min(cands)
    return F.when(F.size(cands) > 0, F.struct(best["cert"].alias("cert"), best["type"].alias("type")))


def release_date(text: Column) -> Column:
    """'YYYY-MM-DD' text to a date; null when empty or invalid."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))


def latest(rows: DataFrame, keys: list[str], order: str = "ord") -> DataFrame:
    """The last row of each key by ``order``, without that column; null keys are equal."""
    fields = [c for c in rows.columns if c not in (*keys, order)]
    last = rows.groupBy(*keys).agg(F.max_by(F.struct(*fields), order).alias("_last"))
    return last.select(*keys, "_last.*")


def successes(envelopes: DataFrame, kind: str = "movie") -> DataFrame:
    """Successful calls with a body as typed rows, with their log-order key ``ord``.

    The response's text ends here: what is shuffled later are its fields.
    """
    ok = envelopes.filter((F.col("tipo") == kind) & (F.col("status_http") == 200) & F.col("has_body"))
    return flatten_payload(ok.select("tconst_esperado", F.col("tmdb_id_consultado").alias("tmdb_id"), "body",
                                     F.col("capturado_em").alias("captured_at"), "ord"), "ord")


def latest_success(envelopes: DataFrame, kind: str = "movie") -> DataFrame:
    """Last (in log order) successful call with a body per (entity, candidate).

    The filter comes first, so a later failure does not erase a success.
    """
    return latest(successes(envelopes, kind), ["tconst_esperado", "tmdb_id"])


def flatten_payload(responses: DataFrame, *carry: str) -> DataFrame:
    """Detail responses to the 28-column typed table, with any columns to ``carry`` along."""
    b = parse_body(F.col("body")).alias("b")
    df = responses.select("tconst_esperado", "tmdb_id", "captured_at", b, *carry)
    body = F.col("b")
    cr = credits(body)
    br = pick_by_priority(body, "BR")
    us = pick_by_priority(body, "US")
    return df.select(
        "tconst_esperado", F.col("tmdb_id").cast("bigint").alias("tmdb_id"),
        body["external_ids"]["imdb_id"].alias("imdb_id"),
        body["title"].alias("title"), body["original_title"].alias("original_title"),
        release_date(body["release_date"]).alias("release_date"),
        body["vote_average"].alias("vote_average"), body["vote_count"].alias("vote_count"),
        body["popularity"].alias("popularity"), body["runtime"].alias("runtime"),
        body["budget"].alias("budget"), body["revenue"].alias("revenue"),
        body["original_language"].alias("original_language"), body["status"].alias("status"),
        pluck(body["genres"], "name").alias("genres"),
        _keywords(body).alias("keywords"),
        pluck(body["production_countries"], "iso_3166_1").alias("production_countries"),
        pluck(body["production_countries"], "name").alias("production_country_names"),
        pluck(body["production_companies"], "name").alias("production_companies"),
        pluck(body["spoken_languages"], "iso_639_1").alias("spoken_languages"),
        cr["director"].alias("director"), cr["directors"].alias("directors"),
        cr["top_cast"].alias("top_cast"),
        br["cert"].alias("cert_br"), br["type"].alias("cert_br_type"),
        us["cert"].alias("cert_us"), us["type"].alias("cert_us_type"),
        "captured_at", *carry)


def parse_request_log(log: DataFrame) -> DataFrame:
    """Raw log lines to one typed row per requested (entity, candidate)."""
    return latest_success(parse_envelopes(log))


def request_state(log: DataFrame) -> DataFrame:
    """Last record of any status per (kind, entity, candidate), null ids equal."""
    env = parse_envelopes(log).withColumn("b", parse_body(F.col("body")))
    body, status = F.col("b"), F.col("status")
    hits = F.filter(F.transform(F.coalesce(body["movie_results"], F.array()), lambda x: x["id"]),
                    lambda v: v.isNotNull())
    calls = env.select(
        "tipo", "tconst_esperado", F.col("tmdb_id_consultado").alias("tmdb_id"), F.col("status_http").alias("status"),
        "has_body", body["external_ids"]["imdb_id"].alias("echoed_key"), hits.cast("array<bigint>").alias("hits"), "ord")
    return latest(calls, ["tipo", "tconst_esperado", "tmdb_id"]).withColumn(
        "done", F.coalesce((status == 404) | ((status == 200) & F.col("has_body")), F.lit(False)))


def plan_requests(bridge: DataFrame, typed_pairs: DataFrame, state: DataFrame) -> DataFrame:
    """Every API request the crawl needs: lookups for entities with no ID;
    detail calls for each bridge ID, each raw candidate of a conflicted
    entity, and each lookup hit so far.  Distinct."""
    lookups = bridge.filter(F.col("tmdb_id").isNull()).select(
        F.lit("find").alias("tipo"), "tconst", F.lit(None).cast("bigint").alias("tmdb_id"))
    details = bridge.filter(F.col("tmdb_id").isNotNull()).select(
        F.lit("movie").alias("tipo"), "tconst", "tmdb_id")
    conflicted = bridge.filter(F.col("method") == "divergente").select("tconst")
    raw = typed_pairs.filter(F.col("tmdb_id").isNotNull()).select(
        F.col("imdb_id").alias("tconst"), "tmdb_id")
    raw_cands = raw.join(conflicted, "tconst", "left_semi").select(
        F.lit("movie").alias("tipo"), "tconst", "tmdb_id")
    hits = state.filter((F.col("tipo") == "find") & (F.col("status") == 200)).select(
        F.lit("movie").alias("tipo"), F.col("tconst_esperado").alias("tconst"),
        F.explode("hits").alias("tmdb_id"))
    return lookups.unionByName(details).unionByName(raw_cands).unionByName(hits).distinct()


def pending_requests(plan: DataFrame, state: DataFrame) -> DataFrame:
    """Plan minus what is done, matching null candidates to null."""
    done = state.filter(F.col("done")).select(
        F.col("tipo").alias("_t"), F.col("tconst_esperado").alias("_c"), F.col("tmdb_id").alias("_i"))
    cond = [(F.col("tipo") == F.col("_t")), (F.col("tconst") == F.col("_c")),
            F.col("tmdb_id").eqNullSafe(F.col("_i"))]
    return plan.join(done, cond, "left_anti")


def verified_keys(state: DataFrame) -> DataFrame:
    """Entities with a successful detail response echoing their own key."""
    return state.filter((F.col("tipo") == "movie") & (F.col("status") == 200)
                        & (F.col("echoed_key") == F.col("tconst_esperado"))) \
        .select(F.col("tconst_esperado").alias("tconst")).distinct()


def unverified_entities(bridge: DataFrame, state: DataFrame) -> DataFrame:
    return bridge.join(verified_keys(state), "tconst", "left_anti").select("tconst", "tmdb_id", "method")


def request_summary(bridge: DataFrame, state: DataFrame, parsed: DataFrame) -> DataFrame:
    """One-row summary of the crawl."""
    movie = state.filter(F.col("tipo") == "movie")
    st = F.col("status")
    s = movie.agg(
        F.count_distinct(F.when((st == 200) & (F.col("echoed_key") == F.col("tconst_esperado")),
                                F.col("tconst_esperado"))).alias("verified"),
        F.count_if((st == 200) & ~F.coalesce(F.col("echoed_key") == F.col("tconst_esperado"), F.lit(False)))
        .alias("wrong_identity"),
        F.count_if(st == 404).alias("not_found"),
        F.count_if(~F.coalesce(st.isin(200, 404), F.lit(False))).alias("failed"))
    t = bridge.agg(F.count(F.lit(1)).alias("titles"))
    p = parsed.agg(F.count(F.lit(1)).alias("parsed_rows"),
                   F.count_if(F.col("cert_br").isNotNull()).alias("with_cert_br"),
                   F.count_if(F.size("production_countries") > 0).alias("with_country"))
    return with_totals(t, s, p).select(
        "titles", "verified", (F.col("titles") - F.col("verified")).alias("unverified"),
        "wrong_identity", "not_found", "failed", "parsed_rows", "with_cert_br", "with_country")


def verify_identity(parsed: DataFrame) -> DataFrame:
    """Parsed rows whose echoed key differs from the requested one, null included."""
    return parsed.filter(~F.col("imdb_id").eqNullSafe(F.col("tconst_esperado"))).select(
        "tconst_esperado", "tmdb_id", "imdb_id", "title", "release_date",
        F.when(F.col("imdb_id").isNull(), "missing").otherwise("different").alias("outcome"))
