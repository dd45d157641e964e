"""Ranked search for many queries at once, with bounds for pairs of terms.

Documents are dealt into blocks, each with its own inverted lists.  For a set
of queries every block keeps the largest weight that each term, and each pair
of neighbouring terms, gives one of its documents.  Two terms that never meet
in a document bound a score by the larger of their weights, not by the sum,
so more lists and whole blocks can be left out without losing a result.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crossrate.llm.bpe import spread
from crossrate.llm.shared import stage, text_blocks

# Terms are runs of digits, letters and everything beyond ASCII; A-Z become a-z.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
PACK_TERMS = 400_000  # about as many query terms are searched for in one pass over the index
GROUP_BLOCKS = 4  # blocks that a task writes or reads at once, each of some megabytes
NO_ID = -(2**63)  # stands for a null doc_id
INDEX = "doc_ids array<long>, lengths array<int>, terms array<binary>, starts array<int>, docs array<int>, counts array<int>"
BOUNDED = ("doc_ids array<long>, starts array<int>, docs array<int>, weights array<long>, "
           "single array<long>, joint array<long>")


def terms_of(texts: list[bytes]) -> tuple[np.ndarray, pa.Array]:
    """The text that each term stands in, and the terms, of texts one after another."""
    lists = pc.split_pattern(pa.array([t.translate(TERM_BYTES) for t in texts], pa.large_binary()), b" ")
    words, sizes = lists.flatten(), pc.list_value_length(lists).to_numpy()
    solid = pc.greater(pc.binary_length(words), 0)
    return np.repeat(np.arange(len(texts)), sizes)[solid.to_numpy(zero_copy_only=False)], words.filter(solid)


def _lists(*columns: np.ndarray) -> list[pa.Array]:
    """One row holding each array as a list."""
    return [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c if isinstance(c, pa.Array) else pa.array(c)) for c in columns]


def build_index(docs: DataFrame) -> DataFrame:
    """Inverted lists of all terms, a row per block of documents; written once.

    ``lengths`` counts a document's terms, repeats included.  Term ``k`` of a
    block has its documents' places and its number of occurrences there at
    ``starts[k]`` to ``starts[k + 1]``.  Null texts have no terms; rows that
    repeat a doc_id count as documents of their own.
    """
    names = [f.split()[0] for f in INDEX.split(", ")]

    def invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches):
            owner, words = terms_of(texts)
            coded = words.dictionary_encode()
            found, counts = np.unique(coded.indices.to_numpy().astype(np.int64) * len(texts) + owner, return_counts=True)
            starts = np.searchsorted(found, np.arange(len(coded.dictionary) + 1) * len(texts))
            yield pa.RecordBatch.from_arrays(_lists(
                pc.fill_null(part.column("doc_id").cast(pa.int64()), NO_ID), np.bincount(owner, minlength=len(texts)).astype(np.int32), coded.dictionary.cast(pa.binary()),
                starts.astype(np.int32), (found % len(texts)).astype(np.int32), counts.astype(np.int32)), names)

    return stage(docs.select("doc_id", "text").mapInArrow(invert, INDEX), "term-index", GROUP_BLOCKS)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The lists of every row as arrays."""
    for batch in batches:
        for i in range(batch.num_rows):
            lists = [c.slice(i, 1).flatten() for c in batch.columns]
            yield [x if pa.types.is_binary(x.type) else x.to_numpy(zero_copy_only=False) for x in lists]


def document_counts(index: DataFrame, terms: list[bytes]) -> np.ndarray:
    """How many documents hold each of ``terms``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, asked = np.zeros(len(terms), np.int64), pa.array(terms, pa.binary())
        for known, starts in _rows(batches):
            place = pc.fill_null(pc.index_in(asked, value_set=known), -1).to_numpy()
            total += np.where(place >= 0, np.append(np.diff(starts), 0)[place], 0)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "n"])

    found = np.zeros(len(terms), np.int64)
    for row in index.select("terms", "starts").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        found[row.term] = row.n
    return found


def bound_index(index: DataFrame, terms: list[bytes], weights: np.ndarray, queries: list[np.ndarray], total: int, length: int) -> DataFrame:
    """The lists of ``terms`` with every document's weight, and the bounds of ``queries``; written once.

    ``single`` holds the largest weight of each query's terms in the block,
    query after query, and ``joint`` the largest sum that a term and the one
    before it give one document.
    """
    names = [f.split()[0] for f in BOUNDED.split(", ")]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = pa.array(terms, pa.binary())
        for doc_ids, lengths, known, starts, docs, counts in _rows(batches):
            place = pc.fill_null(pc.index_in(asked, value_set=known), -1).to_numpy()
            sizes = np.where(place >= 0, np.append(np.diff(starts), 0)[place], 0)
            at = spread(np.where(place >= 0, starts[place], 0).astype(np.int64), sizes)
            docs, tf = docs[at], counts[at].astype(np.int64)
            norm = 50 + 50 * lengths.astype(np.int64) * total // max(length, 1)
            gain = np.repeat(weights, sizes) * (1_000_000_000 * tf // (1000 * tf + 20 * norm[docs]))
            first = np.append(0, np.cumsum(sizes))
            single, joint = [], []
            for query in queries:
                before, best, pair = np.zeros(len(doc_ids), np.int64), [], []
                for term in query:
                    part = slice(first[term], first[term + 1])
                    best.append(gain[part].max(initial=0))
                    pair.append(max((before[docs[part]] + gain[part]).max(initial=0), before.max(initial=0)))
                    before = np.zeros(len(doc_ids), np.int64)
                    before[docs[part]] = gain[part]
                single += best
                joint += pair
            yield pa.RecordBatch.from_arrays(_lists(
                doc_ids, first.astype(np.int32), docs, gain, np.array(single, np.int64), np.array(joint, np.int64)), names)

    return stage(index.mapInArrow(weigh, BOUNDED), "bounded-index", GROUP_BLOCKS)


def prefix_bounds(single: list[int], joint: list[int]) -> list[int]:
    """The most that the first 0, 1, 2... terms add to any score, by the best choice of disjoint pairs."""
    bounds = [0]
    for k, (one, two) in enumerate(zip(single, joint)):
        alone = bounds[-1] + one
        bounds.append(min(alone, bounds[-2] + two) if k else alone)
    return bounds


def best_documents(bounded: DataFrame, items: list[int | None], queries: list[np.ndarray], k: int) -> DataFrame:
    """``item_id, doc_id, score``: what each task finds best for each query, k documents at most.

    The k-th best score so far lets a task pass over terms whose joint bound
    is lower: documents that hold no other term can't enter the result.
    """
    edges = np.append(0, np.cumsum([len(q) for q in queries]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in queries]  # heaps of (score, -doc_id)
        for doc_ids, starts, docs, weights, single, joint in _rows(batches):
            starts, sizes = starts.astype(np.int64), np.diff(starts)
            single, joint = single.tolist(), joint.tolist()
            for number, query in enumerate(queries):
                heap, span = best[number], slice(edges[number], edges[number + 1])
                least = heap[0][0] if len(heap) == k else 1
                bounds = prefix_bounds(single[span], joint[span])
                if bounds[-1] < least:
                    continue
                skipped = bisect_left(bounds, least) - 1  # terms that no result holds alone
                rare, common = (spread(starts[part], sizes[part]) for part in (query[skipped:], query[:skipped]))
                scores = np.bincount(docs[rare], weights[rare], len(doc_ids))  # whole numbers below 2**53
                held = np.flatnonzero((scores > 0) & (scores + bounds[skipped] >= least))
                if not len(held):
                    continue
                scores += np.bincount(docs[common], weights[common], len(doc_ids))
                held = held[scores[held] >= least]
                if len(held) > k:
                    held = held[np.lexsort([doc_ids[held], -scores[held]])[:k]]
                for score, doc in zip(scores[held].astype(np.int64).tolist(), doc_ids[held].tolist()):
                    (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, (score, -doc))
        found = [(item, -doc, score) for item, heap in zip(items, best) for score, doc in heap]
        yield pa.RecordBatch.from_arrays([pa.array([f[c] for f in found], pa.int64()) for c in range(3)], ["item_id", "doc_id", "score"])

    return bounded.mapInArrow(search, "item_id long, doc_id long, score long")


def query_terms(queries: DataFrame) -> DataFrame:
    """``item_id, term``: every item's terms, once each."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches):
            owner, words = terms_of(texts)
            yield pa.RecordBatch.from_arrays([part.column("item_id").cast(pa.int64()).take(pa.array(owner)), words.cast(pa.binary())], ["item_id", "term"])

    return queries.select("item_id", "text").mapInArrow(read, "item_id long, term binary").distinct()


def search(index: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """``item_id, rank, doc_id, score``: the k highest-scoring documents of each item, equal scores by doc_id.

    ``index`` comes from :func:`build_index`; ``queries`` has ``item_id`` and
    ``text``, and rows of one item ask together.  Rarer terms weigh more,
    repeats and short documents raise a score, and only documents with a
    score above 0 are returned: none for an item without terms.
    """
    size = index.select(F.explode("lengths").alias("n")).where("n > 0").agg(F.count("*").alias("docs"), F.sum("n").alias("terms")).first()
    total, length = size.docs, size.terms or 0
    asked = stage(query_terms(queries), "query-terms")
    packs = asked.count() // PACK_TERMS + 1
    found = None
    for pack in range(packs):
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(packs)) == pack).collect()
        terms = sorted({bytes(r.term) for r in rows})
        number = {t: i for i, t in enumerate(terms)}
        weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for n in document_counts(index, terms).tolist()], np.int64)
        sets: dict[int | None, list[int]] = {}
        for r in rows:
            sets.setdefault(r.item_id, []).append(number[bytes(r.term)])
        by_weight = [np.array(sorted(s, key=lambda t: (weights[t], t))) for s in sets.values()]  # common terms first
        best = best_documents(bound_index(index, terms, weights, by_weight, total, length), list(sets), by_weight, k)
        found = best if found is None else found.unionByName(best)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"))
