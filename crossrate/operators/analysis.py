"""Controlled analyses: the tables behind the study's charts.

Cell means (decade x quartile) are computed once over all rows and joined
back; their table holds one row per cell, a bounded size (decades times
four quartiles), so it is broadcast.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crossrate.functions.numeric import half_width, pearson, round_half_away, steady_sum
from crossrate.sources.sinks import written

log = logging.getLogger(__name__)


def demean_by_cell(df: DataFrame, value: str, cells: Sequence[str], out: str = "residual") -> DataFrame:
    """Value minus its cell mean, the mean taken over all rows before any filter."""
    means = df.groupBy(*cells).agg(F.avg(value).alias("_cell_mean"))
    means = F.broadcast(means.select(*[F.col(c).alias(f"_cell_{c}") for c in cells], "_cell_mean"))
    cond = [F.col(c).eqNullSafe(F.col(f"_cell_{c}")) for c in cells]
    j = df.join(means, cond, "left").drop(*[f"_cell_{c}" for c in cells])
    return j.withColumn(out, F.col(value) - F.col("_cell_mean")).drop("_cell_mean")


def pair_agreement(pairs: DataFrame, places: int = 3) -> DataFrame:
    """Per pair: rows, Pearson correlation of z, sd of the gap, mean absolute gap."""
    return pairs.groupBy("source_a", "source_b").agg(
        F.count(F.lit(1)).alias("n"),
        round_half_away(pearson("z_a", "z_b"), places).alias("correlation"),
        round_half_away(F.stddev_samp("gap_z"), places).alias("sd_gap"),
        round_half_away(F.avg(F.abs("gap_z")), places).alias("mean_abs_gap"))


def controlled_effect(rows: DataFrame, factor: str, value: str = "residual", min_n: int = 100) -> DataFrame:
    """Per factor level (nulls left out): n, mean, sd and half-width; levels with n >= min_n."""
    g = rows.filter(F.col(factor).isNotNull()).groupBy(factor).agg(
        F.count(F.lit(1)).alias("n"), F.avg(value).alias("effect"), F.stddev_samp(value).alias("sd"))
    return g.filter(F.col("n") >= min_n).select(factor, "n", "effect", "sd",
                                                half_width("sd", "n").alias("half_width"))


def raw_vs_controlled(rows: DataFrame, factor: str, raw: str = "gap_z", ctrl: str = "residual") -> DataFrame:
    """Per factor level: n, and mean, sd and half-width of the raw and the controlled value."""
    g = rows.filter(F.col(factor).isNotNull()).groupBy(factor).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(raw).alias("raw_mean"), F.stddev_samp(raw).alias("raw_sd"),
        F.avg(ctrl).alias("ctrl_mean"), F.stddev_samp(ctrl).alias("ctrl_sd"))
    return g.select(factor, "n", "raw_mean", "raw_sd", half_width("raw_sd", "n").alias("raw_half"),
                    "ctrl_mean", "ctrl_sd", half_width("ctrl_sd", "n").alias("ctrl_half"))


def penalised_effects(rows: DataFrame, terms: str, value: str, penalty: float) -> DataFrame:
    """Least-squares effect of each term on ``value``, all terms together: family, value, n, effect.

    ``terms`` lists a row's distinct (family, value) pairs; squared effects
    cost ``penalty`` each, that of the constant nothing.  Spark counts how
    often two terms meet; the driver solves a system with one equation per
    distinct term, whose number must be small.  The share of variance
    explained is logged.
    """
    constant = F.array(F.struct(F.lit("constant").alias("family"), F.lit(None).cast("string").alias("value")))
    full = rows.select(F.concat(constant, terms).alias("_t"), F.col(value).alias("_y"))
    met = (full.select(F.explode("_t").alias("a"), "_t", "_y").select("a", F.explode("_t").alias("b"), "_y")
           .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"), F.sum("_y").alias("sum"), F.sum(F.col("_y") * F.col("_y")).alias("squares")).collect())
    schema = "family string, value string, n bigint, effect double"
    if not met:
        return rows.sparkSession.createDataFrame([], schema)
    own = {tuple(r.a): r for r in met if r.a == r.b}
    names = sorted(own, key=lambda t: (t[0] != "constant", t[0], t[1] or ""))
    place = {name: k for k, name in enumerate(names)}
    together = np.zeros((len(names), len(names)))
    for r in met:
        together[place[tuple(r.a)], place[tuple(r.b)]] = r.n
    sums = np.array([own[name]["sum"] for name in names])
    effects = np.linalg.solve(together + penalty * np.diag([0.0] + [1.0] * (len(names) - 1)), sums)
    total = own[names[0]]["squares"] - sums[0] ** 2 / together[0, 0]
    left = own[names[0]]["squares"] - 2 * effects @ sums + effects @ together @ effects
    log.info("share of variance explained: %.3f", 1 - left / total if total > 0 else 0.0)
    return rows.sparkSession.createDataFrame([(*name, own[name]["n"], float(e)) for name, e in zip(names, effects)], schema)


def shared_combinations(rows: DataFrame, traits: str, value: str, min_n: int) -> DataFrame:
    """``traits, n, mean``: every set of traits that at least ``min_n`` rows have in common, and their mean ``value``.

    Sets grow by one trait a round.  A row carries only those of its sets that
    are common enough, since a larger set is never more common than its parts.
    """
    own = F.array_sort(F.array_distinct(traits))
    held = rows.select(own.alias("_own"), F.col(value).alias("_v"), F.array().cast("array<string>").alias("traits"))
    found = None
    while True:
        after = F.filter("_own", lambda t: F.coalesce(t > F.try_element_at("traits", F.lit(-1)), F.lit(True)))
        longer = written(held.select("_own", "_v", F.explode(F.transform(after, lambda t: F.array_append("traits", t))).alias("traits")), "trait-sets")
        common = longer.groupBy("traits").agg(F.count(F.lit(1)).alias("n"), (steady_sum("_v") / F.count("_v")).alias("mean")).filter(F.col("n") >= min_n)
        common = written(common, "common-sets")
        found = common if found is None else found.unionByName(common)
        if common.isEmpty():
            return found
        held = longer.join(common.select("traits"), "traits", "left_semi")


CLUSTER_ROWS = 250_000  # about as many rows are read by one task of each k-means step


def clusters(rows: DataFrame, key: str, values: Sequence[str], k: int, seeds: int = 5) -> DataFrame:
    """Add each row's ``cluster`` (from 1) and its ``distance`` to the mean of that cluster's rows.

    k-means runs from several starts and the tightest result is kept.  Rows
    are dealt by ``key`` and put in order first, so a rerun groups them alike;
    clusters are numbered by their means.  The rows are written before: each
    of the many short steps then runs a few tasks that report on one scan, not
    on everything that led to the rows.
    """
    rows = written(rows, "cluster-rows")
    parts = rows.count() // CLUSTER_ROWS + 1
    rows = written(rows.repartition(parts, key).sortWithinPartitions(key, *values), "cluster-points")
    points = VectorAssembler(inputCols=list(values), outputCol="_point").transform(rows)
    if points.isEmpty():
        return rows.select("*", F.lit(1).alias("cluster"), F.lit(0.0).alias("distance"))
    models = [KMeans(k=k, seed=seed, maxIter=200, tol=1e-6, featuresCol="_point", predictionCol="_found").fit(points) for seed in range(seeds)]
    best = min(models, key=lambda m: m.summary.trainingCost)
    found = best.transform(points).drop("_point")
    means = found.groupBy("_found").agg(*[F.avg(v).alias(f"_mean_{v}") for v in values])
    means = means.withColumn("cluster", F.row_number().over(Window.orderBy(*[f"_mean_{v}" for v in values])))  # at most k rows
    distance = F.sqrt(sum(F.pow(F.col(v) - F.col(f"_mean_{v}"), 2) for v in values))
    return found.join(F.broadcast(means), "_found").select(*rows.columns, "cluster", distance.alias("distance"))


def cluster_means(found: DataFrame, values: Sequence[str]) -> DataFrame:
    """Per cluster of :func:`clusters`: its size, the mean of each value and the mean distance of its rows."""
    return found.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), *[F.avg(v).alias(f"mean_{v}") for v in values],
                                        F.avg("distance").alias("mean_distance"))


def exact_median(col: str) -> Column:
    """Exact median (mean of the two middle values when the count is even)."""
    return F.median(F.col(col).cast("double"))


def approx_median(col: str, accuracy: int = 10000) -> Column:
    """A value of the column whose rank is within n/accuracy of the median rank."""
    return F.percentile_approx(F.col(col).cast("double"), 0.5, accuracy)
