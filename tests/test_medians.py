"""Exact medians equal the sorted middle, whatever the scale, ties and nulls."""

import random
import statistics

import pytest

from crossrate.operators.normalize import with_median


@pytest.mark.parametrize("partitions", [1, 5])
def test_medians_equal_the_sorted_middle(spark, partitions):
    rng = random.Random(3)
    groups = {("a", 1): [rng.lognormvariate(8, 3) for _ in range(501)], ("a", None): [float(rng.randint(-5, 5)) for _ in range(400)],
              (None, 2): [7.0], ("b", 1): [1.0, 2.0], ("b", 2): [0.0, 1e9], ("c", 1): []}
    rows = [(*g, v) for g, values in groups.items() for v in [*values, None]]
    df = spark.createDataFrame(rows, "g string, h int, v double").repartition(partitions)
    found = with_median(df.groupBy("g", "h").count(), df, ["g", "h"], "v", "median").collect()
    assert {(r.g, r.h): r["median"] for r in found} == {g: statistics.median(v) if v else None for g, v in groups.items()}
    assert all(r["count"] == len(groups[r.g, r.h]) + 1 for r in found)
