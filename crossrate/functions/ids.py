"""Column expressions that clean identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Blank-node URIs of the knowledge-graph export stand for "unknown".
BLANK_NODE_MARK = "/.well-known/genid/"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def null_sentinels(col, prefix: str = "<", marker: str = BLANK_NODE_MARK) -> Column:
    """Null for values starting with ``prefix`` and containing ``marker``; others stay."""
    c = _c(col)
    return F.when(~(c.startswith(prefix) & c.contains(marker)), c)


def extract_numeric_id(col) -> Column:
    """Integer provider id from loosely formatted text; first rule that applies.

    All digits gives the number; digits followed by ``-`` give the leading
    digits; text containing ``movie/`` followed by digits gives those digits;
    anything else gives null.
    """
    c = _c(col)
    digits = F.when(c.rlike(r"^[0-9]+\z"), c) \
        .when(c.rlike(r"^[0-9]+-"), F.regexp_extract(c, r"^([0-9]+)-", 1)) \
        .when(c.rlike(r"movie/[0-9]"), F.regexp_extract(c, r"movie/([0-9]+)", 1))
    return digits.try_cast("bigint")


def canonical_key(col, prefix: str = "tt", width: int = 7) -> Column:
    """``prefix`` + the value read as an integer, zero-padded to at least ``width`` digits.

    Values that are not integers give null.  Longer numbers keep all their
    digits (no truncation).
    """
    n = _c(col).try_cast("bigint")
    return F.when(n.isNotNull() & (n >= 0), F.format_string(f"{prefix}%0{width}d", n))


def matches_key_pattern(col, pattern: str = r"^tt[0-9]+\z") -> Column:
    return F.coalesce(_c(col).rlike(pattern), F.lit(False))
