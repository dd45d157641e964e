"""Positions within a group: percent rank, z-score and pairwise gaps.

A group may be a whole source or a pair of sources and hold any share of the
rows, so none is gathered in one task.  Equal values are counted first, then
dealt into buckets of neighbouring values; a rank is what lies in lower
buckets plus what lies below the value in its own.
A bucket follows from the value alone, so the result doesn't depend on how
Spark partitions or repeats a stage.  z-scores use grouped moments.

A null value has rank 1 and counts in n; z is null when the sample sd is null
or 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crossrate.functions.numeric import rank_fraction, steady_sum, zscore


def value_bucket(value: Column) -> Column:
    """``value`` rounded to eight significant binary digits: never lower for a higher value.

    That leaves at most 256 buckets between a number and its double, at any
    scale.
    """
    v = value.cast("double")
    scaled = v * F.lit(float(2**45 + 1))
    return scaled - (scaled - v)


def rank_table(df: DataFrame, by: Sequence[str], value: str, out: str = "pct", bucket=value_bucket) -> DataFrame:
    """(by..., value, out): percent rank of each distinct value within its group.

    The rank of a value is 1 + the number of rows of its group with a strictly
    lower value.  ``bucket`` may be any function that never falls as the value
    rises.  Only the buckets' sizes, whose number is bounded for each
    group, are summed group by group.
    """
    counts = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_cnt"))
    n = counts.groupBy(*by).agg(F.sum("_cnt").alias("_n"))
    filled = counts.filter(F.col(value).isNotNull()).withColumn("_bucket", bucket(F.col(value)))
    lower = Window.partitionBy(*by, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    inside = filled.withColumn("_inside", F.coalesce(F.sum("_cnt").over(lower), F.lit(0)))
    sizes = filled.groupBy(*by, "_bucket").agg(F.sum("_cnt").alias("_size"))
    earlier = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    below = sizes.select(*by, "_bucket", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_below"))
    ranked = inside.join(below, [*by, "_bucket"]).select(*by, value, (F.col("_inside") + F.col("_below") + 1).alias("_r"))
    nulls = counts.filter(F.col(value).isNull()).select(*by, value, F.lit(1).cast("bigint").alias("_r"))
    return (ranked.unionByName(nulls).join(n, list(by))
            .select(*by, value, rank_fraction("_r", "_n").alias(out)))


def _join_ranks(df: DataFrame, ranks: DataFrame, by: Sequence[str], value: str, out: str) -> DataFrame:
    ranks = ranks.select(*[F.col(b).alias(f"_rb_{b}") for b in by], F.col(value).alias("_rv"), out)
    cond = [F.col(b) == F.col(f"_rb_{b}") for b in by] + [F.col(value).eqNullSafe(F.col("_rv"))]
    return df.join(ranks, cond, "left").drop("_rv", *[f"_rb_{b}" for b in by])


def value_counts(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """``by..., value, _cnt``: how many rows of each group hold each value; small enough to store between runs."""
    return df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_cnt"))


def updated_counts(counts: DataFrame, removed: DataFrame, added: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Stored :func:`value_counts` brought up to date with the rows that went and came; a changed row is both."""
    gone = value_counts(removed, by, value).withColumn("_cnt", -F.col("_cnt"))
    moved = counts.unionByName(gone).unionByName(value_counts(added, by, value))
    return moved.groupBy(*by, value).agg(F.sum("_cnt").alias("_cnt")).filter(F.col("_cnt") > 0)


def value_places(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """One row per group and distinct ``value`` with its percent rank ``_pct``.

    Rows are counted before anything is put in order, so equal values never
    share a task.
    """
    return count_places(value_counts(df, by, value), by, value)


def count_places(counts: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """The result of :func:`value_places` from counted values."""
    counts = counts.withColumn("_bucket", value_bucket(F.col(value)))
    filled = F.when(F.col(value).isNotNull(), F.col("_cnt"))
    group, start = Window.partitionBy(*by), Window.unboundedPreceding
    sizes = counts.groupBy(*by, "_bucket").agg(F.sum("_cnt").alias("_size"), F.sum(filled).alias("_filled"))
    below = F.coalesce(F.sum("_filled").over(group.orderBy("_bucket").rowsBetween(start, -1)), F.lit(0))
    offsets = sizes.select(*[F.col(b).alias(f"_rb_{b}") for b in by], F.col("_bucket").alias("_rv"), below.alias("_below"),
                           F.sum("_size").over(group).alias("_n"))
    inside = F.coalesce(F.sum(filled).over(Window.partitionBy(*by, "_bucket").orderBy(value).rowsBetween(start, -1)), F.lit(0))
    cond = [F.col(b).eqNullSafe(F.col(f"_rb_{b}")) for b in by] + [F.col("_bucket").eqNullSafe(F.col("_rv"))]
    rank = F.when(F.col(value).isNull(), F.lit(1)).otherwise(F.col("_inside") + F.col("_below") + 1)
    return (counts.withColumn("_inside", inside).join(offsets, cond)
            .select(*by, value, rank_fraction(rank, F.col("_n")).alias("_pct")))


def _join_places(df: DataFrame, places: DataFrame, by: Sequence[str], value: str, out: str) -> DataFrame:
    """Add the percent rank of ``value_places`` to the rows of ``df``."""
    keys = [*by, value]
    places = places.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_pct").alias(out))
    return df.join(places, [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys], "left").select(*df.columns, out)


def with_rank(df: DataFrame, by: Sequence[str], value: str, out: str) -> DataFrame:
    """Add the percent rank of ``value`` within ``by``; ``df`` is read once for the rows and once for the counts."""
    return _join_places(df, value_places(df, by, value), by, value, out)


def with_counted_rank(df: DataFrame, counts: DataFrame, by: Sequence[str], value: str, out: str) -> DataFrame:
    """Add the percent rank of ``value`` within ``by``, read from counts that already cover the rows of ``df``."""
    return _join_places(df, count_places(counts, by, value), by, value, out)


def with_median(groups: DataFrame, df: DataFrame, by: Sequence[str], value: str, out: str) -> DataFrame:
    """Add to ``groups``, one row per ``by``, the exact median of ``value`` over the rows of ``df``.

    With an even count it is the mean of the two middle values; nulls don't
    count, and a group without values gets null.  The buckets' sizes tell
    which one or two buckets hold the middle, and only their values are put
    in order.
    """
    v = F.col(value).cast("double")
    counts = (df.filter(F.col(value).isNotNull()).groupBy(*by, v.alias("_v")).agg(F.count(F.lit(1)).alias("_cnt"))
              .withColumn("_bucket", value_bucket(F.col("_v"))))
    sizes = counts.groupBy(*by, "_bucket").agg(F.sum("_cnt").alias("_size"))
    group = Window.partitionBy(*by)
    upto = F.sum("_size").over(group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0))
    placed = sizes.withColumn("_below", upto - F.col("_size")).withColumn("_n", F.sum("_size").over(group))
    low, high = F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1

    def covers(position: Column, size: str) -> Column:
        return (F.col("_below") < position) & (position <= F.col("_below") + F.col(size))

    def same(other: str) -> list[Column]:
        return [F.col(b).eqNullSafe(F.col(f"{other}{b}")) for b in by]

    middle = placed.filter(covers(low, "_size") | covers(high, "_size")).select(
        *[F.col(b).alias(f"_m_{b}") for b in by], F.col("_bucket").alias("_m_bucket"), "_below", "_n")
    lower = Window.partitionBy(*by, "_bucket").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    near = (counts.join(middle, [*same("_m_"), F.col("_bucket") == F.col("_m_bucket")])
            .withColumn("_below", F.col("_below") + F.coalesce(F.sum("_cnt").over(lower), F.lit(0))))
    medians = near.groupBy(*[F.col(b).alias(f"_g_{b}") for b in by]).agg(
        (F.min(F.when(covers(low, "_cnt"), F.col("_v"))) * 0.5 + F.min(F.when(covers(high, "_cnt"), F.col("_v"))) * 0.5).alias(out))
    return groups.join(medians, same("_g_"), "left").drop(*[f"_g_{b}" for b in by])


def attach_positions(df: DataFrame, by: Sequence[str], values: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Add z and percent rank within ``by`` for each ``(value, z_out, pct_out)``.

    Means and squared distances from them are summed as decimals, so two runs
    give the same digits in whatever order rows arrive; values lie below 1e19.
    """
    def v(i: int) -> Column:
        return F.col(values[i][0]).cast("double")

    def joined(moments: DataFrame) -> DataFrame:  # one row per group
        moments = F.broadcast(moments.withColumnsRenamed({b: f"_mb_{b}" for b in by}))
        return df.join(moments, [F.col(b).eqNullSafe(F.col(f"_mb_{b}")) for b in by], "left").drop(*[f"_mb_{b}" for b in by])

    each = range(len(values))
    means = [(steady_sum(v(i)) / F.nullif(F.count(v(i)), F.lit(0))).alias(f"_mean{i}") for i in each]
    gaps = [F.sqrt(steady_sum(F.pow(v(i) - F.col(f"_mean{i}"), 2)) / F.nullif(F.count(v(i)) - 1, F.lit(0))).alias(f"_sd{i}") for i in each]
    out = joined(joined(df.groupBy(*by).agg(*means)).groupBy(*by, *[f"_mean{i}" for i in each]).agg(*gaps))
    out = out.select(*df.columns, *[zscore(v(i), f"_mean{i}", f"_sd{i}").alias(values[i][1]) for i in each])
    for value, _, pct_out in values:
        out = _join_places(out, value_places(df, by, value), by, value, pct_out)
    return out


def cohort_rank(df: DataFrame, cohort: str, volume: str, out: str = "vote_rank") -> DataFrame:
    """(rank - 1)/(n - 1) of ``volume`` within ``cohort``; ties share the lowest rank, a lone row gives 0."""
    return with_rank(df, [cohort], volume, out)


def normalize_scores(fact: DataFrame, by: str = "source", value: str = "score",
                     votes: str = "votes", min_votes: int = 30) -> DataFrame:
    """Filter on votes first, then z and percent rank of ``value`` within ``by``."""
    return attach_positions(fact.filter(F.col(votes) >= min_votes), [by], [(value, "z", "pct")])


def normalize_from_counts(fact: DataFrame, by: str = "source", value: str = "score",
                          votes: str = "votes", min_votes: int = 30) -> DataFrame:
    """As ``normalize_scores``, computed another way: everything from the counts of distinct values."""
    kept = fact.filter(F.col(votes) >= min_votes)
    v, c = F.col(value).cast("double"), F.col("_c")
    counts = kept.filter(F.col(value).isNotNull()).groupBy(by, value).agg(F.count(F.lit(1)).alias("_c"))
    means = counts.groupBy(by).agg((F.sum(v * c) / F.sum(c)).alias("_mean"))
    spread = counts.join(means, by).groupBy(by, "_mean").agg(
        F.sqrt(F.try_divide(F.sum(c * F.pow(v - F.col("_mean"), 2)), F.sum(c) - 1)).alias("_sd"))
    ranks = rank_table(kept, [by], value, "pct", bucket=lambda x: F.floor(x * 100))
    return (_join_ranks(kept.join(spread, by, "left"), ranks, [by], value, "pct")
            .withColumn("z", zscore(v, "_mean", "_sd")).drop("_mean", "_sd"))


def source_pairs(fact: DataFrame, key: str = "tconst", source: str = "source", value: str = "score",
                 votes: str = "votes", min_votes: int = 30, carry: Sequence[str] = ()) -> DataFrame:
    """Every two rows of one entity from different sources, both over the vote floor, with ``source_a < source_b``.

    An entity has at most one row per source, so its rows meet in one array
    and the fact is shuffled once.  ``carry`` names entity attributes (equal
    on every row of an entity) to keep.
    """
    row = F.struct(F.col(source).alias("source"), F.col(value).cast("double").alias("score"),
                   F.col(votes).cast("bigint").alias("votes"), *carry)
    sides = (fact.filter((F.col(votes) >= min_votes) & F.col(key).isNotNull())
             .groupBy(key).agg(F.collect_list(row).alias("_rows")).filter(F.size("_rows") > 1))
    each = sides.select(key, F.explode("_rows").alias("a"), "_rows")
    pairs = each.select(key, "a", F.explode(F.filter("_rows", lambda b: b["source"] > F.col("a.source"))).alias("b"))
    return pairs.select(key, *[F.col(f"{side}.{c}").alias(f"{c}_{side}") for c in ("source", "score", "votes") for side in ("a", "b")],
                        *[F.col(f"a.{c}") for c in carry])


def pair_gaps(pairs: DataFrame, key: str = "tconst", carry: Sequence[str] = ()) -> DataFrame:
    """Gap between two sources' positions, taken over the rows that their pair shares.

    ``gap_z = z_b - z_a`` and ``gap_pct = pct_b - pct_a`` (positive: b places
    the entity higher).  ``pairs`` comes from :func:`source_pairs` and is read
    once for its rows and once for the counts of each side's scores.
    """
    placed = attach_positions(pairs, ["source_a", "source_b"], [("score_a", "z_a", "pct_a"), ("score_b", "z_b", "pct_b")])
    return placed.select(
        key, "source_a", "source_b", "score_a", "score_b", "votes_a", "votes_b", "z_a", "z_b", "pct_a", "pct_b",
        (F.col("z_b") - F.col("z_a")).alias("gap_z"), (F.col("pct_b") - F.col("pct_a")).alias("gap_pct"), *carry)


def pair_divergence(fact: DataFrame, min_votes: int = 30, carry: Sequence[str] = ()) -> DataFrame:
    """:func:`pair_gaps` of a rating fact's :func:`source_pairs`."""
    return pair_gaps(source_pairs(fact, min_votes=min_votes, carry=carry), carry=carry)


def normalized_summary(normalized: DataFrame, by: str = "source") -> DataFrame:
    """Per group: n, mean and sample sd of the score (3 places), lowest and highest z (2 places)."""
    return normalized.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.round(F.avg("score"), 3).alias("mean_score"),
        F.round(F.stddev_samp("score"), 3).alias("sd_score"),
        F.round(F.min("z"), 2).alias("z_min"),
        F.round(F.max("z"), 2).alias("z_max"))


def max_abs_diff(a: DataFrame, b: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Compare two computations of the same columns: matched rows, rows in one
    side only, and the largest absolute difference per column (0 when equal)."""
    left = a.select(*keys, *[F.col(c).alias(f"_a_{c}") for c in cols], F.lit(True).alias("_in_a"))
    right = b.select(*keys, *[F.col(c).alias(f"_b_{c}") for c in cols], F.lit(True).alias("_in_b"))
    both = left.join(right, on=list(keys), how="full_outer")
    matched = F.col("_in_a").isNotNull() & F.col("_in_b").isNotNull()
    aggs = [F.count_if(matched).alias("matched"), F.count_if(~matched).alias("only_one")]
    for c in cols:
        diff = F.when(matched, F.abs(F.col(f"_a_{c}") - F.col(f"_b_{c}")))
        aggs.append(F.coalesce(F.max(diff), F.lit(0.0)).alias(f"max_diff_{c}"))
    return both.agg(*aggs)
