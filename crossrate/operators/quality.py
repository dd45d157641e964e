"""Data-quality rules that each yield a violation count.

Row-level rules over one table are fused into a single aggregation (one scan)
and unpivoted to one row per rule; rules that need a join produce their own
one-row result.  A rule whose count is null counts as failed, never as
passed.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class QualityGateError(RuntimeError):
    """Raised when a quality rule has violations and the caller asked to stop."""

    def __init__(self, failed: list[tuple[str, int | None]]):
        super().__init__("quality rules failed: " + ", ".join(f"{r}={v}" for r, v in failed))
        self.failed = failed


def count_unless(predicate: Column) -> Column:
    """Rows where ``predicate`` is not true (a null predicate is a violation)."""
    return F.count_if(~F.coalesce(predicate, F.lit(False)))


def expect_unique(keys: Sequence[str]) -> Column:
    """Rows minus distinct keys; a key holding a null still counts as a value."""
    return F.count(F.lit(1)) - F.count_distinct(F.struct(*keys))


def expect_in_set(col: str, values: Iterable, null_passes: bool = False) -> Column:
    c = F.col(col)
    ok = c.isin(*values)
    if null_passes:
        ok = c.isNull() | ok
    return count_unless(ok)


def expect_range(col: str, lo=None, hi=None, nullable: bool = False) -> Column:
    c = F.col(col)
    ok = F.lit(True)
    if lo is not None:
        ok = ok & (c >= (lo if isinstance(lo, Column) else F.lit(lo)))
    if hi is not None:
        ok = ok & (c <= (hi if isinstance(hi, Column) else F.lit(hi)))
    if nullable:
        ok = c.isNull() | ok
    return count_unless(ok)


def row_rules(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Evaluate several aggregate violation counts in one pass: (rule, violations)."""
    agg = df.agg(*[expr.cast("bigint").alias(name) for name, expr in rules.items()])
    return agg.unpivot([], list(rules), "rule", "violations")


def scalar_rule(name: str, one_row: DataFrame, expr: Column) -> DataFrame:
    """A rule whose count comes from a one-row DataFrame."""
    return one_row.select(F.lit(name).alias("rule"), expr.cast("bigint").alias("violations"))


def expect_foreign_key(name: str, child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows with no parent row, by anti join (a null key is an orphan)."""
    orphans = child.select(key).join(parent.select(key).distinct(), key, "left_anti")
    return orphans.agg(F.count(F.lit(1)).cast("bigint").alias("violations")) \
        .select(F.lit(name).alias("rule"), "violations")


def expect_one_to_one(name: str, a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Keys that do not appear exactly once on each side, counted per side."""
    tagged = (a.select(key, F.lit(1).alias("_a"), F.lit(0).alias("_b"))
              .unionByName(b.select(key, F.lit(0).alias("_a"), F.lit(1).alias("_b"))))
    per = tagged.groupBy(key).agg(F.sum("_a").alias("na"), F.sum("_b").alias("nb"))
    return per.agg(F.count_if((F.col("na") != 1) | (F.col("nb") != 1)).cast("bigint").alias("violations")) \
        .select(F.lit(name).alias("rule"), "violations")


def expect_reconciles(name: str, stored: DataFrame, recomputed: DataFrame, keys: Sequence[str],
                      cols: Sequence[str]) -> DataFrame:
    """Stored rows whose columns differ from a recomputation (missing counts as differing)."""
    r = recomputed.select(*keys, *[F.col(c).alias(f"_r_{c}") for c in cols])
    j = stored.select(*keys, *cols).join(r, list(keys), "left")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(c).eqNullSafe(F.col(f"_r_{c}"))
    return j.agg(F.count_if(~same).cast("bigint").alias("violations")).select(F.lit(name).alias("rule"), "violations")


def with_verdict(results: DataFrame) -> DataFrame:
    """Add ``passed``: violations is exactly 0 (null fails)."""
    return results.select("rule", "violations",
                          F.coalesce(F.col("violations") == 0, F.lit(False)).alias("passed"))


def run_checks(parts: Sequence[DataFrame]) -> DataFrame:
    """Union rule results and decide each one."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return with_verdict(out)


def enforce(results: DataFrame) -> None:
    """Raise :class:`QualityGateError` if any rule failed (an action on the small result)."""
    failed = [(r["rule"], r["violations"]) for r in results.filter(~F.col("passed")).collect()]
    if failed:
        raise QualityGateError(failed)


def profile_values(df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), valid: dict[str, Column] | None = None,
                   parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """One row per group of ``by`` and column: rows, nulls, distinct values, range, mean, flagged and orphaned rows.

    ``valid`` says of a column which of its values are right, others are
    flagged; ``parents`` has a table of one column whose values it may refer
    to.  Nulls are neither flagged nor orphans.  Texts have no mean.  Columns
    are counted one after another, so no row is multiplied.
    """
    out = None
    for name in columns:
        value, kind = F.col("_value"), df.schema[name].dataType.simpleString()
        rows = df.select(*by, F.col(name).alias("_value"), (~(valid or {}).get(name, F.lit(True))).alias("_bad"))
        if name in (parents or {}):
            parent = parents[name]
            known = parent.select(F.col(parent.columns[0]).alias("_parent")).distinct()
            rows = rows.join(known, value == F.col("_parent"), "left")
        else:
            rows = rows.withColumn("_parent", value)
        part = rows.groupBy(*by).agg(
            F.lit(name).alias("column_name"), F.count(F.lit(1)).alias("n_rows"), F.count_if(value.isNull()).alias("n_null"),
            F.count_distinct(value).alias("n_distinct"), F.min(value).cast("string").alias("lowest"), F.max(value).cast("string").alias("highest"),
            (F.lit(None) if kind in ("string", "date") else F.avg(value.cast("double"))).cast("double").alias("mean"),
            F.count_if(value.isNotNull() & F.col("_bad")).alias("n_flagged"), F.count_if(value.isNotNull() & F.col("_parent").isNull()).alias("n_orphans"))
        out = part if out is None else out.unionByName(part)
    return out
