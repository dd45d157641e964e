"""Forecast labels, learned reliability, stored summaries and ranks kept up to date, against planted truths and plain counting."""

import random

import numpy as np
from pyspark.sql import functions as F

from crossrate.operators import normalize, reliability, summaries
from crossrate.plans import silver, snapshots

LABELS = ["a", "b", "c"]


def right_and_sure(found):
    known = [r for r in found.values() if r.label]
    return np.mean([r.label == r.forecast for r in known]), np.mean([r.probability for r in known])


def test_planted_error_rates_are_recovered(spark):
    rng = random.Random(8)
    rates, rows = (0.95, 0.85, 0.7), []
    for k in range(6000):
        said = [(k if rng.random() < r else rng.randrange(10**6, 10**6 + 1000)) if rng.random() < 0.8 else None for r in rates]
        rows.append((k, *said, [k] if k % 20 == 0 else None))
    table = spark.createDataFrame(rows, "k long, x long, y long, z long, proven array<long>")
    model = reliability.learn_reliability(table, ["x", "y", "z"], "proven")
    found = model.sources.collect()
    assert all(abs(r.reliability - rate) < 0.03 for r, rate in zip(found, rates))
    assert [r.n_claims for r in found] == [sum(row[i] is not None for row in rows) for i in (1, 2, 3)]
    picks = reliability.likely_values(table, "k", ["x", "y", "z"], "proven", model).collect()
    assert len(picks) == sum(not row[4] and any(v is not None for v in row[1:4]) for row in rows)
    assert abs(np.mean([r.k == r.value for r in picks]) - np.mean([r.probability for r in picks])) < 0.02
    empty = reliability.learn_reliability(table.limit(0), ["x", "y", "z"], "proven")
    assert reliability.likely_values(table.limit(0), "k", ["x", "y", "z"], "proven", empty).count() == 0


def test_merged_summaries_keep_their_rank_error(spark):
    rng = np.random.default_rng(9)
    values = np.concatenate([rng.exponential(1000, 30_000), np.full(10_000, 7.0)]).round(3)
    rows = spark.createDataFrame([("s", int(k % 3), float(v)) for k, v in enumerate(values)] + [("s", 0, None), ("none", 0, None)], "g string, part int, v double")
    stored = summaries.summarise(rows, ["g", "part"], "v")
    [found] = summaries.quantiles(stored, ["g"], {"low": 0.1, "middle": 0.5, "high": 0.9}).collect()
    assert found.n == len(values)
    for name, share in (("low", 0.1), ("middle", 0.5), ("high", 0.9)):
        assert (values < found[name]).mean() - 0.01 <= share <= (values <= found[name]).mean() + 0.01


def test_ranks_from_changes_equal_a_full_ranking(spark):
    rng = random.Random(10)
    old = [(k, rng.choice("pq"), float(rng.randrange(12))) for k in range(300)]
    new = [(k, g, v if k % 7 else v + 1) for k, g, v in old if k % 11] + [(1000 + k, "new", 1.0 * k) for k in range(5)]
    a, b = (spark.createDataFrame(rows, "k long, g string, v double") for rows in (old, new))
    counts = normalize.updated_counts(normalize.value_counts(a, ["g"], "v"), a.exceptAll(b), b.exceptAll(a), ["g"], "v")
    found = normalize.with_counted_rank(b, counts, ["g"], "v", "r")
    assert sorted(found.collect()) == sorted(normalize.with_rank(b, ["g"], "v", "r").collect())


def test_jobs_on_whole_tables(spark, sf001):
    moves = snapshots.position_moves(spark, sf001).filter("new_position is not null").select("tconst", "source", F.col("new_position").alias("position"))
    updated = snapshots.updated_positions(spark, sf001).select("tconst", "source", "position")
    assert updated.count() and not moves.exceptAll(updated).count() and not updated.exceptAll(moves).count()
    votes = snapshots.vote_quantiles(spark, sf001).collect()
    assert {r.version for r in votes} == {None, "2026-09-13", "2026-10-11"} and all(r.lower_quarter <= r.median <= r.upper_quarter for r in votes)
    forecasts = silver.age_rating_forecast(spark, sf001)
    records = silver.verified_records(spark, sf001).select("tconst", "rating_br")
    assert forecasts.filter("probability between 0 and 1").count() == records.count()
    assert not records.exceptAll(forecasts.select("tconst", "rating_br")).count()
    sources = silver.id_source_reliability(spark, sf001).collect()
    assert [r.source for r in sources] == list(silver.ID_SOURCES) and all(0 < r.reliability < 1 for r in sources)
    assert silver.likely_ids(spark, sf001).filter("probability is null or tmdb_id is null").count() == 0
