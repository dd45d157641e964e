"""Quantiles from small stored summaries, which can be merged without the rows behind them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def summarise(rows: DataFrame, by: Sequence[str], value: str, size: int = 400) -> DataFrame:
    """One KLL sketch of ``value`` per group, to be stored: ``by..., summary``; nulls don't count.

    With the default ``size`` a quantile's rank is off by less than 1 % of
    the group's rows; a sketch takes a few kilobytes whatever their number.
    """
    filled = rows.filter(F.col(value).isNotNull())
    return filled.groupBy(*by).agg(F.kll_sketch_agg_double(F.col(value).cast("double"), size).alias("summary"))


def quantiles(summaries: DataFrame, by: Sequence[str], shares: dict[str, float]) -> DataFrame:
    """Merge stored summaries by ``by`` and read from each the number of values ``n`` and a column for each of ``shares``."""
    merged = summaries.groupBy(*by).agg(F.kll_merge_agg_double("summary").alias("_merged"))
    return merged.select(*by, F.kll_sketch_get_n_double("_merged").alias("n"),
                         *[F.kll_sketch_get_quantile_double("_merged", F.lit(share)).alias(name) for name, share in shares.items()])
