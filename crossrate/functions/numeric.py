"""Numeric helpers: exact percentages, rounding, safe statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def pct(part, whole) -> Column:
    """``100 * part / whole`` rounded half up to one decimal, computed in integers.

    ``floor((2000 * part + whole) / (2 * whole)) / 10`` avoids the binary
    rounding ties that a double ``round`` would hit.  Null when ``whole`` is 0.
    """
    a = _c(part).cast("bigint")
    b = _c(whole).cast("bigint")
    num = a * 2000 + b
    return F.when(b > 0, (F.floor(num / (b * 2)) / 10).cast("double"))


def round_half_away(col, places: int) -> Column:
    """Round half away from zero, on the decimal value of a double."""
    return F.round(_c(col).cast("double"), places)


def steady_sum(col) -> Column:
    """Sum of doubles below 1e19, taken to 18 decimals: the same in whatever order rows arrive."""
    return F.sum(_c(col).cast("decimal(38,18)")).cast("double")


def zscore(value, mean, sd) -> Column:
    """``(value - mean) / sd``; null when the sd is null or zero."""
    s = _c(sd)
    return F.when(s.isNotNull() & (s != 0), (_c(value) - _c(mean)) / s)


def rank_fraction(r, n) -> Column:
    """``(r - 1) / (n - 1)``, 0 for a lone row."""
    return F.when(_c(n) > 1, (_c(r) - 1).cast("double") / (_c(n) - 1)).otherwise(F.lit(0.0))


def half_width(sd, n, z: float = 1.96) -> Column:
    """Half-width of a normal interval for a mean: ``z * sd / sqrt(n)``."""
    return F.lit(z) * _c(sd) / F.sqrt(_c(n).cast("double"))


def pearson(x, y) -> Column:
    """Pearson correlation over rows where both are non-null.

    Null when either side has zero variance or fewer than two rows; the
    division is guarded instead of raising on a constant column.
    """
    both = _c(x).isNotNull() & _c(y).isNotNull()
    xs, ys = F.when(both, _c(x)), F.when(both, _c(y))
    den = F.stddev_samp(xs) * F.stddev_samp(ys)
    return F.when(den > 0, F.covar_samp(xs, ys) / den)
