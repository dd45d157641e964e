"""Calendar expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_year(epoch_seconds) -> Column:
    """UTC calendar year of an epoch-seconds value, whatever the session time zone."""
    c = F.col(epoch_seconds) if isinstance(epoch_seconds, str) else epoch_seconds
    return F.year(F.date_from_unix_date(F.floor(c / 86400).cast("int")))
