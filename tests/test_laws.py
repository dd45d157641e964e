"""Laws the normalised tables must obey, on the sf0.01 tables and on small built rows."""

import math
import random

import pytest
from pyspark.sql import functions as F

from crossrate.operators import normalize as nz
from crossrate.plans.lake import FilmLake
from tests.compare import diff_rows


@pytest.fixture(scope="module")
def lake(spark, sf001):
    return FilmLake(spark, sf001)


def test_z_has_mean_zero_and_unit_sd_per_source(lake):
    rows = lake.normalized.groupBy("source").agg(F.avg("z").alias("m"), F.stddev_samp("z").alias("s"),
                                                 F.count("z").alias("n")).collect()
    assert rows
    for r in rows:
        if r["n"] > 1:
            assert abs(r["m"]) < 1e-9 and abs(r["s"] - 1) < 1e-9


def test_pct_in_unit_interval_and_ties_share_rank(lake):
    n = lake.normalized
    assert n.filter((F.col("pct") < 0) | (F.col("pct") > 1)).count() == 0
    ties = n.groupBy("source", "score").agg(F.count_distinct("pct").alias("k"))
    assert ties.filter(F.col("k") > 1).count() == 0


def test_mean_gap_is_zero_per_pair(lake):
    for r in lake.pairs.groupBy("source_a", "source_b").agg(F.avg("gap_z").alias("g")).collect():
        if r["g"] is not None:
            assert abs(r["g"]) < 1e-9


def test_gap_identity_and_order(lake):
    p = lake.pairs
    assert p.filter(F.col("source_a") >= F.col("source_b")).count() == 0
    assert p.filter(F.abs(F.col("gap_z") - (F.col("z_b") - F.col("z_a"))) > 1e-12).count() == 0


def _fact(spark, rows):
    return spark.createDataFrame(rows, "tconst string, source string, score double, votes bigint")


# made up for the test: three sources with ties, a null score and a thin title
FACT_ROWS = [
    ("t1", "a", 7.0, 100), ("t2", "a", 7.0, 50), ("t3", "a", 5.5, 40), ("t4", "a", 9.0, 31), ("t5", "a", None, 60),
    ("t6", "a", 8.0, 10),
    ("t1", "b", 3.5, 100), ("t2", "b", 4.0, 30), ("t3", "b", 4.0, 90), ("t4", "b", 2.5, 80), ("t5", "b", 3.0, 35),
    ("t1", "c", 60.0, 300), ("t3", "c", 75.0, 300), ("t4", "c", 75.0, 300),
]


def test_pairs_flip_sign_when_sides_swap(spark):
    fact = _fact(spark, FACT_ROWS)
    renamed = fact.withColumn("source", F.when(F.col("source") == "a", "z").otherwise(F.col("source")))
    base = {(r.tconst, r.source_b): r for r in nz.pair_divergence(fact).filter(F.col("source_a") == "a").collect()}
    swapped = {(r.tconst, r.source_a): r for r in nz.pair_divergence(renamed).filter(F.col("source_b") == "z").collect()}
    assert base.keys() == swapped.keys() and base
    for k, r in base.items():
        s = swapped[k]
        for col in ("gap_z", "gap_pct"):
            if r[col] is None:
                assert s[col] is None
            else:
                assert math.isclose(r[col], -s[col], abs_tol=1e-12)


def test_positive_rescaling_changes_nothing(spark):
    fact = _fact(spark, FACT_ROWS)
    scaled = fact.withColumn("score", F.when(F.col("source") == "c", F.col("score") / 20 + 1).otherwise(F.col("score")))
    cols = ["tconst", "source", "z", "pct"]
    a = nz.normalize_scores(fact).select(cols).collect()
    b = nz.normalize_scores(scaled).select(cols).collect()
    assert not diff_rows(a, b, tol=1e-9)
    pcols = ["tconst", "source_a", "source_b", "z_a", "z_b", "pct_a", "pct_b", "gap_z"]
    assert not diff_rows(nz.pair_divergence(fact).select(pcols).collect(),
                         nz.pair_divergence(scaled).select(pcols).collect(), tol=1e-9)


def _brute_positions(rows, min_votes=30):
    """Direct definition: z with the sample sd, pct = (r - 1)/(n - 1), r = 1 + strictly lower."""
    out = {}
    kept = [r for r in rows if r[3] >= min_votes]
    for src in {r[1] for r in kept}:
        g = [r for r in kept if r[1] == src]
        vals = [r[2] for r in g if r[2] is not None]
        mean = sum(vals) / len(vals)
        sd = math.sqrt(sum((v - mean) ** 2 for v in vals) / (len(vals) - 1)) if len(vals) > 1 else None
        n = len(g)
        for r in g:
            z = (r[2] - mean) / sd if (sd and r[2] is not None) else None
            rank = 1 if r[2] is None else 1 + sum(1 for v in vals if v < r[2])
            out[(r[0], src)] = (z, (rank - 1) / (n - 1) if n > 1 else 0.0)
    return out


@pytest.mark.parametrize("normalize", [nz.normalize_scores, nz.normalize_from_counts])
def test_positions_match_the_definition(spark, normalize):
    expected = _brute_positions(FACT_ROWS)
    got = {(r.tconst, r.source): (r.z, r.pct) for r in normalize(_fact(spark, FACT_ROWS)).collect()}
    assert got.keys() == expected.keys()
    for k, (z, p) in expected.items():
        gz, gp = got[k]
        assert (z is None and gz is None) or math.isclose(z, gz, abs_tol=1e-12), k
        assert math.isclose(p, gp, abs_tol=1e-12), k


def test_repartitioning_changes_nothing(spark):
    fact = _fact(spark, FACT_ROWS)
    a = nz.pair_divergence(fact).collect()
    b = nz.pair_divergence(fact.repartition(7, "tconst")).collect()
    assert not diff_rows(a, b, tol=1e-12)


def test_drift_and_band_deviations_sum_to_zero_per_title(lake):
    d = lake.drift.filter(F.col("mean_rating").isNotNull()).groupBy("tconst").agg(
        F.sum(F.col("n_ratings") * F.col("deviation")).alias("s"), F.count_if(F.col("deviation").isNull()).alias("nulls"))
    for r in d.filter(F.col("nulls") == 0).collect():
        assert abs(r["s"]) < 1e-6
    a = lake.age_band_deviation.groupBy("tconst").agg(F.sum(F.col("n_ratings") * F.col("mean_deviation")).alias("s"))
    assert a.count() > 0
    for r in a.collect():
        assert abs(r["s"]) < 1e-9


def test_cross_check_routes_agree(spark, sf001):
    from crossrate.plans.gold import normalization_cross_check
    r = normalization_cross_check(spark, sf001).collect()[0]
    assert r["only_one"] == 0 and r["matched"] > 0
    assert r["max_diff_z"] < 1e-9 and r["max_diff_pct"] < 1e-9


def _median_rank_ok(values, approx, slack=0.01):
    """The approximate median is a value of the group whose rank is near ceil(n/2)."""
    vals = sorted(values)
    n = len(vals)
    target = math.ceil(n / 2)
    ranks = [i + 1 for i, v in enumerate(vals) if v == approx]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= slack * n


def test_approximate_medians_are_near_the_median_rank(spark, sf001):
    from crossrate.plans import profiling
    exact = {r.decade: r for r in profiling.decade_profile(spark, sf001).collect()}
    approx = {r.decade: r for r in profiling.approx_vote_medians(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    lake = FilmLake(spark, sf001)
    votes = {}
    for r in lake.movies.filter((F.col("numVotes") >= 1000) & (F.col("startYear") >= 1920)).select(
            (F.floor(F.col("startYear") / 10) * 10).cast("int").alias("d"), "numVotes").collect():
        votes.setdefault(r.d, []).append(r.numVotes)
    for d, r in approx.items():
        assert r.films == exact[d].films and r.mean_score == exact[d].mean_score
        assert _median_rank_ok(votes[d], r.median_votes)


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_ranks_match_the_definition_whatever_the_plan(spark, reuse):
    # made up for the test: one large group with many ties and nulls, one tiny group, one lone row
    rows = [("big", float(i % 97) if i % 13 else None) for i in range(2000)] + [("small", 1.0), ("small", 1.0),
                                                                               ("lone", 5.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    settings = {"spark.sql.exchange.reuse": reuse, "spark.sql.adaptive.coalescePartitions.enabled": reuse}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        got = {(r.g, r.v): r.pct for r in nz.rank_table(df, ["g"], "v").collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    for g in ("big", "small", "lone"):
        vals = [v for gg, v in rows if gg == g]
        n = len(vals)
        for v in set(vals):
            r = 1 if v is None else 1 + sum(1 for x in vals if x is not None and x < v)
            assert math.isclose(got[(g, v)], (r - 1) / (n - 1) if n > 1 else 0.0, abs_tol=1e-12), (g, v)


def test_buckets_never_fall_as_values_rise(spark):
    rng = random.Random(5)
    values = sorted({rng.uniform(-10, 10) * 10 ** rng.randint(-3, 7) for _ in range(5000)} | {0.0, 1.0, 2.0, 1024.0, -1.0})
    got = spark.createDataFrame([(v,) for v in values], "v double").select("v", nz.value_bucket(F.col("v")).alias("b")).collect()
    buckets = [r.b for r in sorted(got, key=lambda r: r.v)]
    assert buckets == sorted(buckets)
    assert len({b for b in buckets if 1 <= b < 2}) <= 256
