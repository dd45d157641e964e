"""Whole-lake refresh and gated snapshot publication.

:func:`run_lake` runs every layer in dependency order.  Each table is written
once, to its own folder under a fresh version, and the next step reads the
written table back: no step ever overwrites what it reads, a rerun writes a
new version, and the lineage Spark would have to recompute after a lost
executor stops at the last written table.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossrate.operators import identity as idn
from crossrate.operators import payloads as pl
from crossrate.operators import quality as q
from crossrate.plans import checks, coverage, gold, silver
from crossrate.plans.lake import COLLECTED_ON, FilmLake
from crossrate.session import shared_folder
from crossrate.sources.raw import RAW_TABLES
from crossrate.sources.sinks import LayerStore, TableExistsError, _exists, new_version, write_table

log = logging.getLogger(__name__)

COUNTS_SCHEMA = "table_name string, n_rows bigint"
MANIFEST_SCHEMA = ("table_name string, n_rows bigint, version string, source_dates string, "
                   "checks_passed boolean")
SOURCE_DATES = "; ".join(f"{k} {v.isoformat()}" for k, v in COLLECTED_ON.items())

# Tables a snapshot publishes by default, with the lake attribute holding each.
SNAPSHOT_TABLES = {
    "population": "population",
    "verified_bridge": "verified_bridge",
    "verified_records": "verified_records",
    "rating_fact": "rating_fact",
    "segment_fact": "segment_fact",
    "normalized_scores": "normalized",
    "pair_divergence": "pairs",
    "temporal_drift": "drift",
    "age_band_deviation": "age_band_deviation",
}


@dataclass
class RefreshResult:
    counts: DataFrame
    checks: DataFrame | None
    passed: bool | None
    store: LayerStore


def run_lake(spark: SparkSession, root: str, out_root: str | None = None, version: str | None = None,
             min_titles: int = checks.MIN_TITLES, strict: bool = False,
             tables: dict[str, DataFrame] | None = None) -> RefreshResult:
    """Run the lake from raw inputs to gold and checks; returns written tables and row counts.

    ``tables`` gives raw inputs that aren't Parquet tables under ``root``,
    such as those of :func:`crossrate.sources.files.read_raw_files`.  With an
    empty request log the run stops after the ID bridge.  With
    ``strict`` a failed quality rule raises :class:`QualityGateError` after
    the check results are written.
    """
    base = out_root or f"{shared_folder(spark)}/crossrate-lake"
    store = LayerStore(spark, base, version)
    raw = FilmLake(spark, root, tables)
    # each wave holds tables that depend only on earlier waves; a wave's tables are written concurrently
    bronze = store.put_many([("bronze", name, raw.raw(name)) for name in RAW_TABLES])
    lake = FilmLake(spark, root, tables=bronze)
    has_log = not bronze["request_log"].isEmpty()
    w = store.put_many([("bronze", "id_pairs_typed", lake.id_pairs_typed),
                        ("bronze", "timed_rollup", lake.timed_rollup),
                        ("silver", "slug_volume", lake.slug_volume),
                        ("silver", "population", lake.population_full),
                        ("silver", "links", lake.links)]
                       + ([("silver", "parsed_responses", lake.parsed), ("silver", "request_state", lake.state)]
                          if has_log else []))
    lake.id_pairs_typed, lake.timed_rollup, lake.slug_volume = w["id_pairs_typed"], w["timed_rollup"], w["slug_volume"]
    lake.population_full, lake.links = w["population"], w["links"]
    if has_log:
        lake.parsed, lake.state = w["parsed_responses"], w["request_state"]
    lake.clean_pairs = store.put("silver", "clean_id_pairs", lake.clean_pairs)
    lake.slug_per_key = store.put("silver", "slug_per_key", lake.slug_per_key)
    w = store.put_many([("silver", "slug_per_title", lake.slug_per_title),
                        ("silver", "slug_review", silver.slug_recovery_table(lake)),
                        ("silver", "id_bridge", lake.bridge_full)])
    lake.bridge_full = w["id_bridge"]

    checks_df, passed = None, None
    if has_log:
        plan = pl.plan_requests(lake.bridge_full, lake.id_pairs_typed, lake.state)
        w = store.put_many([("silver", "verification", lake.verification),
                            ("silver", "pending_requests", pl.pending_requests(plan, lake.state)),
                            ("silver", "segment_cells", lake.segment_cells),
                            ("gold", "temporal_drift", lake.drift_full)])
        lake.verification, lake.segment_cells, lake.drift_full = w["verification"], w["segment_cells"], w["temporal_drift"]
        w = store.put_many([("silver", "verified_bridge", lake.verified_bridge),
                            ("silver", "arbitration", idn.arbitrate_sources(lake.bridge_full, lake.verified_bridge)),
                            ("silver", "verified_records", lake.verified_records),
                            ("silver", "title_countries", lake.title_countries),
                            ("silver", "rating_fact", lake.rating_fact_full, ["source"]),
                            ("silver", "segment_fact", lake.segment_fact),
                            ("gold", "age_band_deviation", lake.age_band_deviation),
                            ("gold", "age_gradient", lake.age_gradient),
                            ("gold", "link_flags", lake.link_flags_full)])
        lake.verified_bridge, lake.verified_records = w["verified_bridge"], w["verified_records"]
        lake.title_countries, lake.rating_fact_full, lake.segment_fact = (
            w["title_countries"], w["rating_fact"], w["segment_fact"])
        lake.age_band_deviation, lake.age_gradient, lake.link_flags_full = (
            w["age_band_deviation"], w["age_gradient"], w["link_flags"])
        w = store.put_many([("silver", "title_country", lake.title_country_members),
                            ("silver", "population_with_countries", lake.population_with_countries),
                            ("gold", "normalized_scores", lake.normalized_full),
                            ("gold", "pair_divergence", lake.pairs_full),
                            ("gold", "coverage_funnel", coverage.funnel_table(lake)),
                            ("gold", "coverage_crosstab", coverage.crosstab_table(lake))])
        lake.title_country_members, lake.normalized_full, lake.pairs_full = (
            w["title_country"], w["normalized_scores"], w["pair_divergence"])
        store.put_many([("gold", "coverage_quartile_wide", coverage.quartile_wide_table(w["coverage_crosstab"])),
                        ("gold", "title_features", gold.feature_table(lake)),
                        ("gold", "quality_checks", checks.lake_rules(lake, min_titles))])
        checks_df = store.get("quality_checks")
        failed = checks_df.filter(~F.col("passed")).select("rule", "violations").collect()
        passed = not failed
        if failed:
            log.warning("quality gate failed: %s", ", ".join(f"{r.rule}={r.violations}" for r in failed))
    counts = store.row_counts()
    result = RefreshResult(spark.createDataFrame(counts, COUNTS_SCHEMA), checks_df, passed, store)
    if strict and passed is False:
        q.enforce(checks_df)
    return result


def lake_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole lake from raw inputs to gold and checks; one row per written table."""
    return run_lake(spark, root).counts


def publish_snapshot(spark: SparkSession, root: str, version: str | None = None,
                     tables: dict[str, str] | None = None, out_root: str | None = None,
                     min_titles: int = checks.MIN_TITLES) -> DataFrame:
    """Freeze the analysis tables under ``version`` with a manifest.

    The quality gate runs first; if any rule fails nothing is written and
    the result is empty.  An existing version is never written over.
    """
    version = version or new_version()
    lake = FilmLake(spark, root).checkpoint_layers()
    gate = checks.lake_rules(lake, min_titles)
    if gate.filter(~F.col("passed")).limit(1).count() > 0:
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    base = f"{out_root or shared_folder(spark) + '/crossrate-snapshots'}/{version}"
    if _exists(spark, base):
        raise TableExistsError(base)
    rows = []
    for name, attr in (tables or SNAPSHOT_TABLES).items():
        path = f"{base}/{name}"
        write_table(getattr(lake, attr), path)
        rows.append((name, spark.read.parquet(path).count(), version, SOURCE_DATES, True))
    manifest = spark.createDataFrame(rows, MANIFEST_SCHEMA)
    write_table(manifest, f"{base}/_manifest")
    return spark.read.parquet(f"{base}/_manifest")
