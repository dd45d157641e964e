"""Matching by likeness: names with a few letters wrong, and nearest neighbours within a group."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def name_key(name: str) -> str:
    """Letters and decimal digits of a name, accents taken off, in lower case."""
    return "".join(c for c in unicodedata.normalize("NFD", name).lower() if c.isalpha() or c.isdecimal())


def with_name_key(names: DataFrame, name: str, out: str = "name_key") -> DataFrame:
    """``name, out``: the :func:`name_key` of every distinct name; nulls are left out."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.array(map(name_key, batch.column(0).to_pylist()), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), keys], [name, out])

    return names.select(name).filter(F.col(name).isNotNull()).distinct().mapInArrow(read, f"`{name}` string, `{out}` string")


def near_keys(asked: DataFrame, known: DataFrame, per_edit: int = 10) -> DataFrame:
    """``asked, known, edits``: all pairs of keys that are at most one edit per ``per_edit`` letters of ``asked`` apart.

    An edit inserts, deletes or replaces one character.  A key of length n
    that allows k edits is cut into k + 1 parts: in a match at least one part
    stands unchanged, moved by k places at most.  Every known key is listed
    under the parts it holds for each length that may ask for it, so keys meet
    by equality, no match is lost, and only those that share a part are compared.
    """
    size, k = "length(known)", f"n div {per_edit}"
    start, end = f"i * n div ({k} + 1)", f"(i + 1) * n div ({k} + 1)"
    lengths = f"filter(sequence(greatest(1, {size} - {size} div {per_edit} - 1), {size} + {size} div ({per_edit} - 1) + 1), n -> abs({size} - n) <= {k})"
    moves = f"filter(sequence(-({k}), {k}), m -> abs(m) + abs({size} - n - m) <= {k} and {start} + m >= 0 and {end} + m <= {size})"
    part = f"struct(n, i, substring(known, int({start} + m + 1), int({end} - {start})) as part)"
    held = f"flatten(transform({lengths}, n -> flatten(transform(sequence(0, int({k})), i -> transform({moves}, m -> {part})))))"
    own = f"transform(sequence(0, int({k})), i -> struct(n, i, substring(asked, int({start} + 1), int({end} - {start})) as part))"
    keys = known.select(F.col(known.columns[0]).alias("known")).filter("known <> ''").distinct()
    index = keys.select("known", F.explode(F.array_distinct(F.expr(held))).alias("p"))
    wanted = asked.select(F.col(asked.columns[0]).alias("asked")).filter("asked <> ''").distinct().withColumn("n", F.length("asked"))
    pairs = wanted.select("asked", F.explode(F.expr(own)).alias("p")).join(index, "p").select("asked", "known").distinct()
    edits = pairs.withColumn("edits", F.levenshtein("asked", "known"))
    return edits.filter(F.col("edits") * per_edit <= F.length("asked"))


def nearest_by_value(rows: DataFrame, others: DataFrame, by: Sequence[str], value: str, key: str) -> DataFrame:
    """``key, match``: for each row the key of the one of ``others`` in the same group whose whole-numbered ``value`` is closest.

    A row may stand in several groups and gets the closest over all of them;
    ties go to the smallest key.  Rows without others in their groups are
    absent.  Only distinct values are put in order, each with its smallest
    key, so a group takes no more room than it has different values.
    """
    points = others.groupBy(*by, value).agg(F.min(key).alias("_key")).unionByName(
        rows.select(*by, value).distinct().withColumn("_key", F.lit(None).cast(others.schema[key].dataType)))
    points = points.groupBy(*by, value).agg(F.min("_key").alias("_key"))
    here = F.when(F.col("_key").isNotNull(), F.struct(value, "_key"))
    order = Window.partitionBy(*by).orderBy(value)
    lower = F.last(here, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    upper = F.first(here, ignorenulls=True).over(order.rowsBetween(0, Window.unboundedFollowing))
    near = points.select(*by, value, F.array(lower, upper).alias("_near")).withColumn("_near", F.explode(F.array_compact("_near")))
    near = near.withColumn("_near", F.struct(F.abs(F.col(f"_near.{value}") - F.col(value)).alias("gap"), F.col("_near._key").alias("key")))
    return rows.join(near, [*by, value]).groupBy(key).agg(F.min("_near").alias("_best")).select(key, F.col("_best.key").alias("match"))
