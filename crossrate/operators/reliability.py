"""How often each of several sources is right, learned from where they agree and from what is proven."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Reliability:
    """Claims, proven claims and the share of right claims of each source, and the verdict on each pattern of agreement."""

    sources: DataFrame  # source, n_claims, n_proven, reliability
    patterns: DataFrame  # _same, _right, _best, probability


def _patterns(rows: DataFrame, sources: Sequence[str], proven: str) -> DataFrame:
    """Add which earlier source each one agrees with (0: no claim), and which are proven right (null: nothing is proven)."""
    same = [F.when(F.col(s).isNull(), 0).otherwise(F.coalesce(*[F.when(F.col(t) == F.col(s), k) for k, t in enumerate(sources[:i + 1], 1)]))
            for i, s in enumerate(sources)]
    right = F.when(F.size(proven) > 0, F.array(*[F.coalesce(F.array_contains(proven, F.col(s)), F.lit(False)) for s in sources]))
    return rows.withColumn("_same", F.array(*same)).withColumn("_right", right)


def _chances(same: Sequence[int], right: Sequence[bool] | None, rates: Sequence[float], wrong_values: int) -> dict[int, float]:
    """How likely each claimed value is the true one, by the first source that claims it; 0 stands for a value nobody claims."""
    if right is not None:
        return {k: float(right[k - 1]) for k in set(same) if k}
    values = sorted({k for k in same if k})
    logs = {}
    for v in [0, *values]:
        logs[v] = math.log(max(wrong_values + 1 - len(values), 1)) if v == 0 else 0.0
        logs[v] += sum(math.log(rate if k == v else (1 - rate) / wrong_values) for k, rate in zip(same, rates) if k)
    top = max(logs.values())
    total = sum(math.exp(x - top) for x in logs.values())
    return {v: math.exp(x - top) / total for v, x in logs.items() if v}


def learn_reliability(rows: DataFrame, sources: Sequence[str], proven: str, wrong_values: int = 1000, rounds: int = 500) -> Reliability:
    """Learn how often each column of ``sources`` holds the true value.

    ``proven`` is an array of values known to be right, empty or null where
    nothing is known.  Elsewhere the truth is estimated: sources err on their
    own, each into any of ``wrong_values`` values, so those that agree are
    probably right.  Expectation and maximisation take turns over the counts
    of patterns of agreement.  Their number depends on the number of sources,
    which must be small, and not on that of the rows.
    """
    spark = rows.sparkSession
    counts = [(tuple(r["_same"]), r["_right"] and tuple(r["_right"]), r["n"]) for r in
              _patterns(rows, sources, proven).groupBy("_same", "_right").agg(F.count(F.lit(1)).alias("n")).collect()]
    counts.sort(key=str)
    rates = [0.8] * len(sources)
    for _ in range(rounds):
        hits, claims = [1.0] * len(sources), [2.0] * len(sources)  # one right and one wrong claim to begin with
        for same, right, n in counts:
            chances = _chances(same, right, rates, wrong_values)
            for i, k in enumerate(same):
                if k:
                    hits[i] += n * chances[k]
                    claims[i] += n
        before, rates = rates, [h / c for h, c in zip(hits, claims)]
        if max(abs(a - b) for a, b in zip(before, rates)) < 1e-12:
            break
    found = [(s, sum(n for same, _, n in counts if same[i]), sum(n for same, right, n in counts if same[i] and right), rates[i])
             for i, s in enumerate(sources)]
    verdicts = []
    for same, right, _ in counts:
        chances = _chances(same, right, rates, wrong_values)
        if right is None and chances:
            best = max(chances, key=lambda v: (chances[v], -v))
            verdicts.append((list(same), best, chances[best]))
    return Reliability(spark.createDataFrame(found, "source string, n_claims long, n_proven long, reliability double"),
                       spark.createDataFrame(verdicts, "_same array<int>, _best int, probability double"))


def likely_values(rows: DataFrame, key: str, sources: Sequence[str], proven: str, model: Reliability) -> DataFrame:
    """``key, value, probability``: the likeliest claim for every row with a claim and nothing proven."""
    open_rows = _patterns(rows, sources, proven).filter(F.col("_right").isNull())
    judged = open_rows.join(F.broadcast(model.patterns), "_same")  # one row for each pattern of agreement
    return judged.select(key, F.get(F.array(*sources), F.col("_best") - 1).alias("value"), "probability")
