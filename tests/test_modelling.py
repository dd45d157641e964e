"""Snapshot changes, drift by rater, effects and clusters against plain computations on small rows.  All rows are made up."""

import collections
from decimal import Decimal

import numpy as np
import pytest

from crossrate.operators import analysis as an
from crossrate.operators import facts as fx
from crossrate.plans import profiling, silver, snapshots
from crossrate.plans.lake import FilmLake


def test_changes_between_versions(spark):
    schema = "tconst string, source string, score double, note string"
    old = spark.createDataFrame([("a", "x", 1.0, "n"), ("b", "x", None, "n"), ("c", "x", float("nan"), "n"), ("d", "x", 2.0, "n")], schema)
    new = spark.createDataFrame([("a", "x", 1.5, "N"), ("b", "x", None, "n"), ("c", "x", float("nan"), "n"), ("d", "y", 2.0, "n")], schema)
    keys = ["tconst", "source"]
    forth = {tuple(r)[:3]: r.changed_columns for r in snapshots.table_changes(old, new, keys).collect()}
    back = {tuple(r)[:3]: r.changed_columns for r in snapshots.table_changes(new, old, keys).collect()}
    assert forth == {("a", "x", "changed"): ["note", "score"], ("d", "x", "removed"): [], ("d", "y", "added"): []}
    assert back == {("a", "x", "changed"): ["note", "score"], ("d", "x", "added"): [], ("d", "y", "removed"): []}
    assert snapshots.table_changes(old, old, keys).isEmpty()


def test_fill_of_each_column(spark):
    df = spark.createDataFrame([("a", 1), ("A", None), ("a", None)], "name string, n int")
    assert [tuple(r) for r in snapshots.column_fill(df).collect()] == [("name", 1, "string", 3, 0, 2), ("n", 2, "int", 3, 2, 1)]
    assert [tuple(r) for r in snapshots.column_fill(df.limit(0)).collect()] == [("name", 1, "string", 0, 0, 0), ("n", 2, "int", 0, 0, 0)]
    assert sorted(tuple(r) for r in snapshots.column_fill(df, "name").collect()) == [("A", "n", 1, "int", 1, 1, 0), ("a", "n", 1, "int", 2, 1, 1)]


def test_drift_less_the_leniency_of_raters(spark):
    rng = np.random.default_rng(1)
    stamps = {1999: 930000000, 2001: 990000000, 2003: 1060000000}
    ratings = [(int(u), int(m), float(r), int(y)) for u, m, r, y in zip(rng.integers(0, 9, 80), rng.integers(1, 5, 80), rng.integers(1, 11, 80) / 2, rng.choice(list(stamps), 80))]
    ratings += [(99, 1, 5.0, 2003), ratings[0]]
    titles = {1: (2000, 0.9), 2: (2001, 0.1), 3: (1990, 0.75)}
    kept = [r for r in ratings if r[1] in titles]
    mean = {m: np.mean([r[2] for r in kept if r[1] == m]) for m in titles}
    raw = [r[2] - mean[r[1]] for r in kept]
    want = collections.defaultdict(list)
    for k, (user, movie, _, year) in enumerate(kept):
        others = [x for j, x in enumerate(raw) if j != k and kept[j][0] == user]
        if others and year >= titles[movie][0]:
            want[year - titles[movie][0], "canon" if titles[movie][1] >= 0.75 else "other"].append((movie, raw[k], raw[k] - np.mean(others)))
    df = spark.createDataFrame([(u, m, r, stamps[y]) for u, m, r, y in ratings] + [(1, 1, None, 0)], "userId long, movieId long, rating double, timestamp long")
    scope = spark.createDataFrame([(f"t{m}", m, *t) for m, t in titles.items()], "tconst string, movieId long, year int, vote_rank double")
    got = {(r.distance, r.canon_group): r for r in fx.rater_adjusted_drift(df, scope, 0.75).collect()}
    assert got.keys() == want.keys()
    for key, rows in want.items():
        assert (got[key].n_ratings, got[key].n_titles) == (len(rows), len({m for m, *_ in rows}))
        assert [got[key].raw_deviation, got[key].adjusted_deviation] == pytest.approx([np.mean([r[k] for r in rows]) for k in (1, 2)])


def test_ratings_stream_past_titles_and_raters(spark):
    ratings = spark.createDataFrame([(1, 1, 4.0, 990000000)], "userId long, movieId long, rating double, timestamp long")
    titles = spark.createDataFrame([("t1", 1, 2000, 0.9)], "tconst string, movieId long, year int, vote_rank double")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = fx.rater_adjusted_drift(ratings, titles, 0.75)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin [userId" not in plan
    assert "ShuffledHashJoin [userId" in plan and "ShuffledHashJoin [movieId" in plan


def test_effects_minimise_the_penalised_error(spark):
    rng = np.random.default_rng(2)
    rows = [([("genre", g) for g in "abc" if rng.random() < 0.5] + [("size", str(rng.choice(["s", "l"])))], float(rng.normal())) for _ in range(60)]
    got = {(r.family, r.value): (r.n, r.effect) for r in an.penalised_effects(
        spark.createDataFrame(rows, "terms array<struct<family:string,value:string>>, y double"), "terms", "y", 1.0).collect()}
    names = sorted({t for terms, _ in rows for t in terms})
    x = np.array([[1.0, *(float(n in terms) for n in names)] for terms, _ in rows])
    penalty = np.eye(len(names) + 1)[1:]
    want = np.linalg.lstsq(np.vstack([x, penalty]), np.array([y for _, y in rows] + [0.0] * len(names)), rcond=None)[0]
    assert got.keys() == {("constant", None), *names}
    for name, effect, n in zip([("constant", None), *names], want, x.sum(0)):
        assert got[name] == (n, pytest.approx(effect))


def test_clusters_hold_their_nearest_rows(spark):
    rng = np.random.default_rng(3)
    points = np.concatenate([rng.normal(c, 0.2, (20, 2)) for c in ([0, 0], [5, 5], [0, 5])])
    df = spark.createDataFrame([(f"t{k}", *map(float, p)) for k, p in enumerate(points)], "tconst string, x double, y double")
    found = {r.tconst: r for r in an.clusters(df, "tconst", ["x", "y"], 3).collect()}
    groups = [{found[f"t{k}"].cluster for k in range(a, a + 20)} for a in (0, 20, 40)]
    assert sorted(map(list, groups)) == [[1], [2], [3]] and len(found) == 60
    assert found["t0"].distance == pytest.approx(np.linalg.norm(points[0] - points[:20].mean(0)))
    means = an.cluster_means(an.clusters(df, "tconst", ["x", "y"], 3), ["x", "y"]).collect()
    assert sorted((r.n, round(r.mean_x), round(r.mean_y)) for r in means) == [(20, 0, 0), (20, 0, 5), (20, 5, 5)]
    same = spark.createDataFrame([("a", 1.0, 1.0), ("b", 1.0, 1.0)], df.schema)
    assert [(r.cluster, r.distance) for r in an.clusters(same, "tconst", ["x", "y"], 3).collect()] == [(1, 0.0)] * 2
    assert an.clusters(same.limit(0), "tconst", ["x", "y"], 3).isEmpty()


def test_steps_of_the_clustering_run_few_tasks(spark):
    df = spark.range(0, 400, 1, 8).selectExpr("id", "double(id % 7) x", "double(id % 5) y")
    context = spark.sparkContext
    context.setJobGroup("clusters", "clusters")
    try:
        an.clusters(df, "id", ["x", "y"], 3)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("clusters") for s in tracker.getJobInfo(job).stageIds]
    assert np.median([s.numTasks for s in stages if s]) == 1


def test_every_catalogue_film_of_the_name_and_year_is_a_candidate(spark):
    lake = FilmLake(spark, "unused")
    lake.population = spark.createDataFrame([("t1", "Alpha", 1990), ("t2", "Beta", 1990), ("t3", "Gamma", 1990), ("t4", "Delta", 1990)], "tconst string, title string, year int")
    lake.slug_per_title = spark.createDataFrame([("t2", "gone", False), ("t3", "alpha-2", True)], "tconst string, slug string, in_catalog boolean")
    lake.slug_volume = spark.createDataFrame([("alpha-1", 7)], "slug string, n_slug_ratings long")
    lake._tables["slug_films"] = spark.createDataFrame(
        [("alpha-1", "ALPHA", 1990), ("alpha-2", "alpha", 1990), ("alpha-3", "alpha", 1991), ("beta", "Beta", None)], "film_id string, film_name string, year int")
    assert {tuple(r) for r in silver.slug_recovery_table(lake).collect()} == {
        ("t1", "Alpha", 1990, None, "alpha-1", 7, False), ("t1", "Alpha", 1990, None, "alpha-2", 0, True),
        ("t2", "Beta", 1990, "gone", None, None, None), ("t4", "Delta", 1990, None, None, None, None)}


def test_catalogue_and_link_profiles(spark, tmp_path):
    def put(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    put("slug_films", [("a", "A", 2021, None), ("b", "B", 2021, None), ("c", "C", 2020, None), ("d", "D", None, None), ("e", "E", 2030, None)],
        "film_id string, film_name string, year int, poster_url string")
    put("slug_ratings", [("u", "a", Decimal(1)), ("u", "a", Decimal(1)), ("v", "a", None), ("u", "c", Decimal(2))], "user_name string, film_id string, rating decimal(2,1)")
    put("id_links", [(1, "0000012", 5), (2, "12", 9), (3, "13", None), (4, "x", 1)], "movieId long, imdbId string, tmdbId long")
    assert {tuple(r) for r in profiling.catalog_recent_years(spark, str(tmp_path)).collect()} == {(2021, 2, 2), (2030, 1, 0)}
    assert {tuple(r) for r in profiling.link_key_profile(spark, str(tmp_path)).collect()} == {("tt0000012", 9, 2), ("tt0000013", None, 1)}


def test_adult_films_on_both_sides_of_the_vote_cut(spark):
    rows = [("a", True, 4999), ("b", None, 4999), ("c", True, 5000), ("d", False, 9000), ("e", True, 999)]
    movies = spark.createDataFrame(rows, "tconst string, isAdult boolean, numVotes int")
    assert {tuple(r) for r in profiling.adults_by_cut(movies, 1000, 5000).collect()} == {(False, 1, 2), (True, 1, 2)}
