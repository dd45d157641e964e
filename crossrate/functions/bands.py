"""Ordered bands and code decoding as column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def bucketize(col, edges: Sequence[float], labels: Sequence[str], closed: str = "left",
              descending: bool = False) -> Column:
    """Label a value by the band it falls in.

    ``closed='left'``: ``labels[i]`` covers ``[edges[i], edges[i+1])``, with the
    last band open-ended above.  ``closed='right'``: ``labels[i]`` covers
    ``(edges[i], edges[i+1]]`` and values outside ``(edges[0], edges[-1]]`` get
    null.  ``descending=True`` takes ``edges`` from high to low with
    ``labels[i]`` meaning ``>= edges[i]``; a final extra label catches the rest.
    A null value stays null.
    """
    c = _c(col)
    if descending:
        expr = None
        for edge, label in zip(edges, labels):
            expr = (F.when(c >= edge, label) if expr is None else expr.when(c >= edge, label))
        if len(labels) > len(edges):
            expr = expr.when(c.isNotNull(), labels[len(edges)])
        return expr
    if closed == "left":
        expr = None
        for i in range(len(edges) - 1, -1, -1):
            cond = c >= edges[i]
            expr = F.when(cond, labels[i]) if expr is None else expr.when(cond, labels[i])
        return expr
    expr = None
    for i in range(len(edges) - 1):
        cond = (c > edges[i]) & (c <= edges[i + 1])
        expr = F.when(cond, labels[i]) if expr is None else expr.when(cond, labels[i])
    return expr


# Vote bands of the population (numVotes >= 5000 by construction).
POPULATION_VOTE_EDGES = (100000, 25000)
POPULATION_VOTE_LABELS = ("a. 100k+", "b. 25k-100k", "c. 5k-25k")

# Vote bands of the wider movie profile.
PROFILE_VOTE_EDGES = (100000, 25000, 5000, 1000, 100)
PROFILE_VOTE_LABELS = ("a. 100k+", "b. 25k-100k", "c. 5k-25k", "d. 1k-5k", "e. 100-1k", "f. <100")

# Ratings-per-film bands.
VOLUME_EDGES = (1000, 100, 30, 10)
VOLUME_LABELS = ("a. 1000+", "b. 100-1000", "c. 30-100", "d. 10-30", "e. <10")

# Runtime bands, right-closed: (0, 89], (89, 120], (120, 10000].
RUNTIME_EDGES = (0, 89, 120, 10000)
RUNTIME_LABELS = ("short", "medium", "long")


def vote_band(col, edges=POPULATION_VOTE_EDGES, labels=POPULATION_VOTE_LABELS) -> Column:
    return bucketize(col, edges, labels, descending=True)


def quartile(col) -> Column:
    """Visibility quartile of a rank in [0, 1], left-closed: q1 .. q4."""
    return bucketize(col, (0.0, 0.25, 0.5, 0.75), ("q1", "q2", "q3", "q4"))


def quartile_long(col) -> Column:
    """Quartile labels used by the coverage crosstab."""
    c = _c(col)
    return (F.when(c >= 0.75, "q4 top 25%").when(c >= 0.5, "q3").when(c >= 0.25, "q2")
            .when(c.isNotNull(), "q1 base 25%"))


def decade(col) -> Column:
    c = _c(col)
    return (F.floor(c / 10) * 10).cast("int")


# Age codes of the demographic panel and their band labels.
AGE_BANDS = {1: "<18", 18: "18-24", 25: "25-34", 35: "35-44", 45: "45-49", 50: "50-55", 56: "56+"}


def decode_codes(col, mapping: dict) -> Column:
    """Label for a code; unknown codes give null (the code itself stays as sort key)."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), _c(col))


def age_band(col) -> Column:
    return decode_codes(col, AGE_BANDS)
