"""Matching, clusters, intervals, breaks and combinations against plain versions of their rules."""

import random
import statistics
import time
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from crossrate.operators import analysis, matching, quality, resampling
from crossrate.operators.coverage import small_cell_guard
from crossrate.operators.graph import connected
from crossrate.plans import gold, snapshots
from crossrate.sources.raw import RAW_SCHEMAS, raw_path, register_layers
from tests.test_jobs_by_hand import A, TABLES


# ---- resampling ----------------------------------------------------------------
def test_intervals_agree_with_plain_resampling_and_with_a_rerun(spark):
    rng = np.random.default_rng(4)
    values = {"wide": rng.normal(1, 3, 60), "skew": rng.exponential(1, 40), "one": np.array([2.5]), "equal": np.full(9, 0.1)}
    rows = [(g, f"{g}{i}", float(v)) for g, vs in values.items() for i, v in enumerate(vs)] + [(None, "x", 1.0), (None, "y", 3.0), ("wide", "none", None)]
    df = spark.createDataFrame(rows, "g string, k string, v double")
    found = {r.g: r for r in resampling.mean_intervals(df, ["g"], "k", "v").collect()}
    again = {r.g: r for r in resampling.mean_intervals(df.repartition(7).orderBy(F.rand(1)), ["g"], "k", "v").collect()}
    assert found == again and found["wide"].n == 60
    for g in ("wide", "skew"):
        draws = rng.choice(values[g], (100_000, len(values[g]))).mean(1)
        low, high = np.quantile(draws, [0.025, 0.975])
        assert abs(found[g].low - low) < 0.1 * (high - low) and abs(found[g].high - high) < 0.1 * (high - low)
    assert found["one"][2:] == (2.5, 2.5, 2.5) and found["equal"][2:] == (0.1, 0.1, 0.1)
    assert 1 <= found[None].low <= found[None].high <= 3


# ---- names ---------------------------------------------------------------------
def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_near_names_equal_an_exhaustive_comparison(spark):
    rng = random.Random(2)
    known = ["".join(rng.choices("abcé1", k=rng.randrange(1, 48))) for _ in range(150)] + ["", "same", "aaaaaaaaaaaaaaaaaaaa"]
    asked = ["", "same", "aaaaaaaaaaaaaaaaaaaaa", "aaaaaaaaaaaaaaaaaab"]
    for name in known[:120]:
        letters = list(name)
        for _ in range(rng.randrange(0, len(name) // 8 + 2)):
            at = rng.randrange(len(letters) + 1)
            letters[at : at + rng.randrange(2)] = rng.choice(["", "x", "a"])
        asked.append("".join(letters))
    want = {(a, k, edits(a, k)) for a in set(asked) for k in set(known) if a and k and 10 * edits(a, k) <= len(a)}
    one, two = (spark.createDataFrame([(x,) for x in names], "name string") for names in (asked, known))
    found = matching.near_keys(one, two).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want) and any(e > 2 for _, _, e in want)


def test_name_keys_keep_letters_and_digits_only():
    assert matching.name_key(" L'Été (2): ÎLE & Co. ") == "lete2ileco"
    assert matching.name_key("!?") == ""


def test_nearest_neighbours_equal_an_exhaustive_search(spark):
    rng = random.Random(6)
    rows = [(f"r{i:02}", rng.choice("ab"), rng.randrange(30)) for i in range(60)]
    others = [(f"o{i:02}", rng.choice("abc"), rng.randrange(30)) for i in range(25)]
    schema = "k string, g string, v bigint"
    twice = [(k, "c", v) for k, _, v in rows[:10]]  # these stand in two groups
    found = matching.nearest_by_value(spark.createDataFrame(rows + twice, schema), spark.createDataFrame(others, schema), ["g"], "v", "k").collect()
    want = {}
    for k, g, v in rows + twice:
        near = [(abs(v - w), o) for o, h, w in others if g == h]
        want[k] = min([*near, *([want[k]] if k in want else [])])
    assert {r.k: r.match for r in found} == {k: o for k, (_, o) in want.items()}


# ---- graphs --------------------------------------------------------------------
@pytest.mark.parametrize("links", [
    [(f"n{i:05}", f"n{i + 1:05}") for i in range(3000)],                                     # a long chain
    [("hub", f"leaf{i}") for i in range(3000)] + [("x", "y"), ("y", "x"), ("z", "z"), (None, "w")],  # one node with most links
    [(f"a{random.Random(i).randrange(400)}", f"a{random.Random(-i).randrange(400)}") for i in range(1, 260)],
])
def test_linked_nodes_share_a_root(spark, links):
    group = {n: {n} for link in links for n in link if n}
    for a, b in links:
        if a and b and group[a] is not group[b]:
            joined = group[a] | group[b]
            for n in joined:
                group[n] = joined
    found = {r.node: r.root for r in connected(spark.createDataFrame(links, "a string, b string")).collect()}
    assert found.keys() == group.keys()
    by_root = {}
    for node, root in found.items():
        by_root.setdefault(root, set()).add(node)
    assert {frozenset(g) for g in group.values()} == {frozenset(g) for g in by_root.values()}


def test_combinations_equal_plain_counting(spark):
    rng = random.Random(9)
    rows = [(rng.choices("abcdefg", k=rng.randrange(12)), rng.random()) for _ in range(80)]
    found = analysis.shared_combinations(spark.createDataFrame(rows, "t array<string>, v double"), "t", "v", 6).collect()
    want = {}
    for traits, v in rows:
        for k in range(1, 8):
            for c in combinations(sorted(set(traits)), k):
                want.setdefault(c, []).append(v)
    want = {c: (len(v), pytest.approx(statistics.mean(v))) for c, v in want.items() if len(v) >= 6}
    assert {tuple(r.traits): (r.n, r["mean"]) for r in found} == want and len(found) == len(want) and max(map(len, want)) > 2


def test_members_of_thin_cells_are_dropped(spark):
    rows = spark.createDataFrame([(1, None), (2, None), (3, "a"), (4, "b"), (5, "b")], "k int, g string")
    assert {r.k for r in small_cell_guard(rows, None, 2, "members", by=["g"]).collect()} == {1, 2, 4, 5}


# ---- rules and reports -----------------------------------------------------------
def test_a_planted_difference_fails_the_reconciliation(spark):
    stored = spark.createDataFrame([(1, 5, None), (2, 6, "x"), (3, 7, "y"), (4, 8, "z")], "k int, n int, s string")
    again = spark.createDataFrame([(1, 5, None), (2, 0, "x"), (3, 7, None), (9, 9, "q")], "k int, n int, s string")
    assert quality.expect_reconciles("sums", stored, stored, ["k"], ["n", "s"]).collect() == [("sums", 0)]
    assert quality.expect_reconciles("sums", stored, again, ["k"], ["n", "s"]).collect() == [("sums", 3)]


def test_registered_tables_answer_sql_by_name(spark):
    table = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n int")
    assert register_layers(spark, {"named_two": table, "named_one": table.limit(0)}) == ["named_one", "named_two"]
    assert spark.sql("select sum(n) from named_two where k = 'b'").collect() == [(2,)]


def test_values_are_profiled_by_group(spark):
    rows = spark.createDataFrame([("a", 1, "x"), ("a", 9, "y"), ("a", None, None), (None, 4, "x"), (None, 4, "x")], "g string, n int, p string")
    found = quality.profile_values(rows, ["n", "p"], by=["g"], valid={"n": F.col("n") < 5}, parents={"p": rows.select("p").filter("p = 'x'")}).collect()
    assert {tuple(r) for r in found} == {("a", "n", 3, 1, 2, "1", "9", 5.0, 1, 0), ("a", "p", 3, 1, 2, "x", "y", None, 0, 1),
                                         (None, "n", 2, 0, 1, "4", "4", 4.0, 0, 0), (None, "p", 2, 0, 1, "x", "x", None, 0, 0)}


def test_only_titles_rated_at_every_distance_stay_in_the_balanced_panel(spark, tmp_path):
    """Alpha (1991) is rated in 1991 and 1992; Beta (1992) in 1992 only. The ratings are made up."""
    def at(year):
        return (year - 1970) * 31_556_952 + 15_000_000

    ratings = [(1, 11, 4, at(1991)), (2, 11, 2, at(1992)), (1, 12, 5, at(1992)), (3, 12, 1, at(1995))]
    tables = TABLES | {"timed_ratings": [(u, m, Decimal(r), t) for u, m, r, t in ratings]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.parquet(raw_path(str(tmp_path), name))
    found = gold.balanced_panel_drift(spark, str(tmp_path), horizon=1, min_ratings=1).collect()
    assert {tuple(r) for r in found} == {(0, "canon", 1, 1.0), (1, "canon", 1, -1.0)} and A == "tt0000001"


def test_moves_between_snapshots_have_their_cause(spark, tmp_path):
    schema = "version string, tconst string, source string, score double, scale_min double, scale_max double, votes bigint, collected_on date, measure string"

    def row(version, title, score, votes=30):
        return (version, title, "s", score, 0.0, 9.0, votes, None, None)

    old = [row("v1", "a", 1.0), row("v1", "b", 2.0), row("v1", "c", 3.0), row("v1", "d", 4.0, 29), row("v1", "gone", 0.5)]
    new = [row("v2", "a", 1.0), row("v2", "b", 5.0), row("v2", "c", 3.0), row("v2", "d", 4.0), row("v2", "nan", float("nan"))]
    spark.createDataFrame(old + new, schema).write.parquet(raw_path(str(tmp_path), "snapshot_ratings"))
    for name in ("snapshot_population", "snapshot_bridge"):
        spark.createDataFrame([], "version string, tconst string").write.parquet(raw_path(str(tmp_path), name))
    found = {r.tconst: tuple(r[2:]) for r in snapshots.position_moves(spark, str(tmp_path), "v1", "v2").collect()}
    third = pytest.approx(1 / 3)
    assert found == {"a": (third, 0.0, pytest.approx(-1 / 3), "others"), "b": (pytest.approx(2 / 3), 1.0, third, "own score"),
                     "c": (1.0, third, pytest.approx(-2 / 3), "others"), "d": (None, pytest.approx(2 / 3), None, "entered"), "gone": (0.0, None, None, "left")}
