"""How certain a mean is, judged by drawing the rows anew many times."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossrate.functions.numeric import steady_sum


def poisson_weight(*identity: Column) -> Column:
    """How often a resample draws a row: Poisson with mean 1, fixed by what identifies row and resample."""
    place = F.xxhash64(*identity).cast("double") / 2.0**64 + 0.5
    steps, reached, chance = [], 0.0, math.exp(-1)
    for k in range(1, 14):
        reached += chance
        chance /= k
        steps.append((place >= reached).cast("int"))
    return reduce(Column.__add__, steps)


def mean_intervals(rows: DataFrame, by: Sequence[str], key: str, value: str, resamples: int = 2000, tail: float = 0.025) -> DataFrame:
    """Per group: ``n``, ``mean``, and between which means (``low``, ``high``) all but ``tail`` on either side of the resamples lie.

    Every row takes part in every resample with a weight of its own, as if it
    had been drawn that often, so one pass of sums serves all of them and no
    group is gathered.  Weights follow from ``key``: a rerun gives the same
    interval.  Rows without a value don't count.
    """
    v = F.col(value).cast("double")
    drawn = rows.filter(v.isNotNull()).select(*by, key, v.alias("_v"), F.explode(F.sequence(F.lit(0), F.lit(resamples))).alias("_draw"))
    weight = F.when(F.col("_draw") == 0, 1).otherwise(poisson_weight(F.col(key), F.col("_draw")))  # draw 0 is the rows themselves
    sums = (drawn.withColumn("_w", weight).filter("_w > 0").groupBy(*by, "_draw")
            .agg(steady_sum(F.col("_w") * F.col("_v")).alias("_sum"), F.sum("_w").alias("_n"), F.min("_v").alias("_min"), F.max("_v").alias("_max"))
            .withColumn("_mean", F.least("_max", F.greatest("_min", F.col("_sum") / F.col("_n")))))
    own = F.col("_draw") == 0
    ends = F.percentile(F.when(~own, F.col("_mean")), F.array(F.lit(tail), F.lit(1 - tail)))
    found = sums.groupBy(*by).agg(F.max(F.when(own, F.col("_n"))).alias("n"), F.max(F.when(own, F.col("_mean"))).alias("mean"), ends.alias("_ends"))
    return found.select(*by, "n", "mean", *(F.coalesce(F.get("_ends", F.lit(k)), F.col("mean")).alias(name) for k, name in enumerate(("low", "high"))))
