"""Coverage reports: how far each link step reaches, overall and by group.

Reports that need the same counts at several grains use one
``groupingSets`` aggregation rather than one query per grain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crossrate.functions.numeric import pct
from crossrate.functions.scalars import with_totals


def grouped_counts(df: DataFrame, groupings: dict[str, str | None], counts: dict[str, Column],
                   label: str = "grouping", value: str = "group_value") -> DataFrame:
    """Counts at several grains in one pass.

    ``groupings`` maps a grouping label to a column name, or to None for the
    grand total.  Output: label, the grouping column's value as text, and the
    counts (``titles`` is always included).
    """
    cols = [c for c in groupings.values() if c]
    sets = [[c] if c else [] for c in groupings.values()]
    aggs = [F.count(F.lit(1)).alias("titles")] + [expr.alias(name) for name, expr in counts.items()]
    gid = F.grouping_id(*cols) if cols else F.lit(0)
    g = df.groupingSets(sets, *cols).agg(*aggs, gid.alias("_gid"))
    # grouping_id sets bit (n-1-i) for each column i left out of the set
    label_expr, value_expr = None, None
    n = len(cols)
    for name, col in groupings.items():
        if col:
            i = cols.index(col)
            want = (2 ** n - 1) - (1 << (n - 1 - i))
        else:
            want = 2 ** n - 1
        cond = F.col("_gid") == want
        v = F.col(col).cast("string") if col else F.lit(None).cast("string")
        label_expr = F.when(cond, F.lit(name)) if label_expr is None else label_expr.when(cond, F.lit(name))
        value_expr = F.when(cond, v) if value_expr is None else value_expr.when(cond, v)
    return g.select(label_expr.alias(label), value_expr.alias(value), "titles", *counts.keys())


def add_pcts(df: DataFrame, spec: dict[str, str], base: str = "titles") -> DataFrame:
    """Add ``pct_x = 100 * count / base`` (half up, one decimal) for each entry."""
    return df.select("*", *[pct(src, base).alias(name) for name, src in spec.items()])


def top_n_within(df: DataFrame, by: str | list[str], order: Sequence[Column], n: int, out: str = "rank") -> DataFrame:
    """Rank rows within ``by`` by ``order``; rows with rank <= n are the top n."""
    w = Window.partitionBy(by).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows in a total order (finish ``order`` with a key)."""
    return df.orderBy(*order).limit(k)


def value_shares(df: DataFrame, by: Sequence[str], count_name: str = "titles") -> DataFrame:
    """Frequency table with each value's share of the total.

    The share is computed on the small aggregated table, joined to its
    one-row total.
    """
    g = df.groupBy(*by).agg(F.count(F.lit(1)).alias(count_name))
    total = g.agg(F.sum(count_name).alias("_total"))
    return with_totals(g, total).select(*by, count_name, pct(count_name, "_total").alias("pct"))


def pivot_report(df: DataFrame, row: str, col: str, value: str, labels: Sequence[str]) -> DataFrame:
    """Long to wide: one row per ``row``, one column per label of ``col``."""
    return df.groupBy(row).pivot(col, list(labels)).agg(F.first(value, ignorenulls=True))


def small_cell_guard(df: DataFrame, n_col: str | None, min_n: int, mode: str = "flag",
                     measure: str | None = None, out: str = "small", by: Sequence[str] = ()) -> DataFrame:
    """Treat cells with fewer than ``min_n`` members: flag, drop, or null the measure.

    With mode ``members``, ``df`` holds the members themselves, and those of
    thin cells, told apart by the columns ``by``, are dropped.
    """
    if mode == "members":
        thick = df.groupBy(*[F.col(c).alias(f"_c_{c}") for c in by]).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= min_n)
        return df.join(thick, [F.col(c).eqNullSafe(F.col(f"_c_{c}")) for c in by], "left_semi")
    small = F.col(n_col) < min_n
    if mode == "flag":
        return df.withColumn(out, small)
    if mode == "drop":
        return df.filter(~small)
    if mode == "null":
        return df.withColumn(measure, F.when(~small, F.col(measure)))
    raise ValueError(mode)
