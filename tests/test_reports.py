"""Wide report views hold the values of their long tables."""

import pytest
from pyspark.sql import functions as F

from crossrate.plans import coverage, gold


def test_pair_dispersion_wide_matches_long(spark, sf001):
    long = {(r.decade, f"{r.source_a}_{r.source_b}"): r.sd_gap
            for r in gold.pair_dispersion(spark, sf001).filter(F.col("subset") == "all").collect()}
    wide = gold.pair_dispersion_wide(spark, sf001).collect()
    got = {(r.decade, c): r[c] for r in wide for c in r.asDict() if c != "decade" and r[c] is not None}
    assert got == pytest.approx(long, abs=1e-12)  # two runs may add up in another order


def test_quartile_views_match(spark, sf001):
    cross = coverage.coverage_crosstab(spark, sf001).filter(F.col("col_kind") == "quartile").collect()
    long = {(r.decade, r.col_value): r.pct_100 for r in cross}
    wide = coverage.coverage_quartile_wide(spark, sf001).collect()
    got = {(r.decade, c): r[c] for r in wide for c in r.asDict() if c != "decade" and r[c] is not None}
    assert got == long


def test_quartile_gap_pivot_masks_small_cells(spark, sf001):
    cells = gold.gap_by_cell(spark, sf001).collect()
    wide = {r.decade: r for r in gold.quartile_gap_pivot(spark, sf001).collect()}
    for c in cells:
        v = wide[c.decade][c.quartile]
        assert (v is None) if c.small else abs(v - c.mean_gap) < 1e-12
