"""Attaching one-row aggregates (totals, counts) to another table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_totals(df: DataFrame, *one_row: DataFrame) -> DataFrame:
    """Add the columns of one-row aggregate tables to every row of ``df``.

    Each argument must be a global aggregation (exactly one row).  It is
    broadcast, so Spark attaches it row by row on the side of ``df`` (a
    broadcast nested-loop join with a one-row build side): the output has
    exactly the rows of ``df``, never a product of two large tables.
    """
    out = df
    for t in one_row:
        out = out.crossJoin(F.broadcast(t))
    return out
