"""The whole-lake refresh and the gated snapshot."""

import uuid

import pytest
from pyspark.sql import functions as F

from crossrate.plans import refresh
from crossrate.plans.lake import FilmLake
from crossrate.sources.raw import RAW_TABLES, read_raw
from crossrate.sources.sinks import TableExistsError
from tests.compare import diff_rows


@pytest.fixture(scope="module")
def out(spark):
    return f"{spark.conf.get('spark.checkpoint.dir')}/lake-{uuid.uuid4().hex[:8]}"


def test_two_runs_write_new_versions_with_the_same_rows(spark, sf001, out):
    a = refresh.run_lake(spark, sf001, out_root=out)
    b = refresh.run_lake(spark, sf001, out_root=out)
    assert a.store.version != b.store.version
    assert sorted(tuple(r) for r in a.counts.collect()) == sorted(tuple(r) for r in b.counts.collect())
    counts = dict(tuple(r) for r in a.counts.collect())
    lake = FilmLake(spark, sf001)
    assert counts["population"] == lake.population.count()
    assert counts["rating_fact"] == lake.rating_fact.count()
    assert counts["quality_checks"] == 26
    assert a.passed is False                       # min_titles is 15000 by default
    for name in ("pair_divergence", "normalized_scores", "temporal_drift"):
        one, two = a.store.get(name), b.store.get(name)
        assert one.exceptAll(two).count() == 0 and two.exceptAll(one).count() == 0, name
    # the refresh ranks without windows; its written tables equal the on-the-fly ones
    for table, lazy, cols in [("pair_divergence", lake.pairs, lake.pairs.columns),
                              ("normalized_scores", lake.normalized, lake.normalized.columns),
                              ("population", lake.population, lake.population.columns)]:
        written = spark.read.parquet(a.store.written[table]).select(*cols).collect()
        assert not diff_rows(written, lazy.collect(), tol=1e-9), table


def test_a_version_is_never_written_over(spark, sf001, out):
    store = refresh.run_lake(spark, sf001, out_root=out).store
    with pytest.raises(TableExistsError):
        store.put("silver", "population", FilmLake(spark, sf001).population)


def test_empty_request_log_stops_after_the_bridge(spark, sf001, tmp_path):
    raw = str(tmp_path / "raw")
    for t in RAW_TABLES:   # a copy of the inputs whose crawl log is empty
        df = read_raw(spark, sf001, t)
        (df.limit(0) if t == "request_log" else df).write.parquet(f"{raw}/{t}.parquet")
    r = refresh.run_lake(spark, raw, out_root=f"{tmp_path}/lake")
    names = {row.table_name for row in r.counts.collect()}
    assert "id_bridge" in names and "verified_bridge" not in names and "quality_checks" not in names
    assert r.passed is None


def test_snapshot_refuses_on_failed_gate_and_publishes_when_clean(spark, sf001, tmp_path):
    assert refresh.publish_snapshot(spark, sf001, version="v1", out_root=str(tmp_path / "snap")).count() == 0
    raw = str(tmp_path / "clean")
    for t in RAW_TABLES:   # drop panel users with an age code outside the seven bands
        df = read_raw(spark, sf001, t)
        if t == "panel_users":
            df = df.filter(F.col("age").isin(1, 18, 25, 35, 45, 50, 56))
        df.write.parquet(f"{raw}/{t}.parquet")
    manifest = refresh.publish_snapshot(spark, raw, version="v1", out_root=str(tmp_path / "snap"), min_titles=1)
    rows = {r.table_name: r for r in manifest.collect()}
    assert set(rows) == set(refresh.SNAPSHOT_TABLES)
    assert all(r.checks_passed and r.version == "v1" for r in rows.values())
    assert rows["population"].n_rows == FilmLake(spark, raw).population.count()
    with pytest.raises(TableExistsError):
        refresh.publish_snapshot(spark, raw, version="v1", out_root=str(tmp_path / "snap"), min_titles=1)
