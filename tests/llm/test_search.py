"""Lexical search against a plain computation of every score."""

import math
import random
import re
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from crossrate.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_search(docs, queries, k):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    sizes = [sum(c.values()) for _, c in counts]
    total, length = sum(n > 0 for n in sizes), sum(sizes)
    held = Counter(t for _, c in counts for t in c)
    out = []
    for item in {i for i, _ in queries}:
        asked = {t for i, text in queries if i == item for t in terms(text)}
        found = []
        for (doc, c), n in zip(counts, sizes):
            norm = 50 + 50 * n * total // length if length else 0
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * norm))
                        for t in asked if c[t])
            if score > 0:
                found.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:k], 1)]
    return sorted(out, key=str)


def search(spark, docs, queries, k):
    index = lexical_search.build_index(spark.createDataFrame(docs, "doc_id long, text string"))
    return sorted(map(tuple, lexical_search.search(index, spark.createDataFrame(queries, "item_id long, text string"), k).collect()), key=str)


def test_scores_and_ranks_equal_a_plain_computation(spark):
    rng = random.Random(5)
    words = ["the", "of", "Élan", "ÉLAN", "x1", "naïve", "日本", "zeta", "eta", "theta", "iota", "kappa"]

    def text(most):
        return rng.choice([" ", ", ", "\n"]).join(rng.choices(words, [30, 20, *[2] * 10], k=rng.randrange(most)))

    docs = [(i, text(30)) for i in range(300)] + [(300, None), (301, ""), (302, "!!"), (303, "zeta " * 5000), (304, "THE zeta"), (305, "the ZETA")]
    queries = [(i, text(9)) for i in range(20)] + [(20, None), (21, "unknown"), (22, "zeta eta"), (22, "iota"), (None, "kappa")]
    assert search(spark, docs, queries, 7) == plain_search(docs, queries, 7)


def test_empty_tables_give_no_rows(spark):
    assert search(spark, [], [(1, "a")], 5) == []
    assert search(spark, [(1, "a")], [], 5) == []


def test_pairs_that_never_meet_bound_by_the_larger_weight():
    assert lexical_search.prefix_bounds([5, 7, 4], [5, 7, 7]) == [0, 5, 7, 11]
    assert lexical_search.prefix_bounds([5, 7, 4], [5, 12, 7]) == [0, 5, 12, 12]


def test_few_blocks_are_in_memory_together(spark):
    docs = spark.range(10).coalesce(1).select(F.col("id").alias("doc_id"), F.repeat(F.concat(F.lit("word"), "id", F.lit(" ")), 400_000).alias("text"))
    index = lexical_search.build_index(docs)
    files = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in index.inputFiles()]
    groups = [m.row_group(i).num_rows for m in files for i in range(m.num_row_groups)]
    assert sum(groups) == 10 and max(groups) <= lexical_search.GROUP_BLOCKS
