"""Label normalisation and classification expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


# Free-text Brazilian age certificates meaning "general audience".
GENERAL_AUDIENCE = ("L", "LIVRE", "E LIVRE")
# Numeric certificates, optionally written "E 12" or "12 ANOS".
AGE_CERT_PATTERN = r"^(E )?(10|12|14|16|18)( ANOS)?\z"


def normalize_age_rating(col) -> Column:
    """Normalised certificate: 'L', '10', '12', '14', '16', '18' or null.

    The raw text is trimmed of leading and trailing spaces and upper-cased.
    """
    v = F.upper(F.btrim(_c(col), F.lit(" ")))
    return (F.when(v.isin(*GENERAL_AUDIENCE), F.lit("L"))
            .when(v.rlike(AGE_CERT_PATTERN), F.regexp_extract(v, AGE_CERT_PATTERN, 2)))


def rating_sort_order(col) -> Column:
    c = _c(col)
    return F.when(c == "L", F.lit(0)).otherwise(c.try_cast("int"))


def strip_whitespace(col) -> Column:
    """Remove leading and trailing whitespace of any kind (not only spaces)."""
    return F.regexp_replace(_c(col), r"^\s+|\s+\z", "")


def origin_class(n_members, sole, has_anchor, split: bool = True,
                 with_label: str = "co-production with US",
                 without_label: str = "co-production without US",
                 joint_label: str = "co-production") -> Column:
    """Country of origin class: sole country, co-production (optionally split
    by presence of the anchor country), or null when there is no country."""
    n = _c(n_members)
    if split:
        coprod = F.when(_c(has_anchor), F.lit(with_label)).otherwise(F.lit(without_label))
    else:
        coprod = F.lit(joint_label)
    return F.when(n >= 2, coprod).when(n == 1, _c(sole))
