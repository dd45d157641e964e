"""Lines that many documents share, in an index that can take documents back.

The index has two parts.  A table counts for each line the documents that hold
it: exact, and changed by adding or subtracting documents.  Cuckoo filters, one
for each shard of the lines' hashes, hold the frequent lines and answer quickly
whether a line is worth dropping; they too support removal.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossrate.llm.shared import stage, text_blocks

BLANKS = b" \t\n\v\f\r"
SLOTS, KICKS = 4, 500  # entries of a bucket; moves before a filter counts as full
LINES_PER_TASK = 5_000_000  # lines that ask one copy of a filter
COUNTS = "high long, low long, n_docs long"


def line_key(line: bytes) -> bytes:
    """A line without blanks at its ends and with A-Z in lower case."""
    return line.strip(BLANKS).lower()


def long_enough(key: bytes, least: int) -> bool:
    return len(key) >= least and (least <= 1 or len(key.decode()) >= least)


def halves(key: bytes) -> tuple[int, int]:
    """The 128-bit hash of a line's key as two signed 64-bit numbers."""
    value = xxhash.xxh3_128_intdigest(key)
    return (value >> 64) - 2**63, (value & 2**64 - 1) - 2**63


class CuckooFilter:
    """A set of 64-bit hashes that may also claim a few others, with insertion and removal.

    ``table`` holds 32-bit fingerprints, zero where a slot is free.  A
    fingerprint lives in one of two buckets, each found from the other.
    """

    def __init__(self, table: np.ndarray):
        self.table, self.mask = table, len(table) - 1

    @classmethod
    def of(cls, hashes: np.ndarray) -> CuckooFilter:
        """A filter for these hashes, filled to three quarters at most and larger if they don't fit."""
        bits = max(2, int(np.ceil(np.log2(max(1, len(hashes)) / SLOTS / 0.75))))
        while True:
            made = cls(np.zeros((1 << bits, SLOTS), np.uint32))
            if all(made.insert(int(h)) for h in hashes):
                return made
            bits += 1

    @staticmethod
    def _print(value: int) -> int:
        return (value & 0xFFFFFFFF) or 1

    def _other(self, bucket, fingerprint):
        return (bucket ^ (fingerprint * 0x5BD1E995 >> 7)) & self.mask

    def insert(self, value: int) -> bool:
        """Add a hash; False if the filter is full."""
        mark, bucket = self._print(value), (value >> 32) & self.mask
        for turn in range(KICKS):
            for place in (bucket, self._other(bucket, mark)):
                free = np.flatnonzero(self.table[place] == 0)
                if len(free):
                    self.table[place, free[0]] = mark
                    return True
            bucket = self._other(bucket, mark)
            slot = turn % SLOTS
            mark, self.table[bucket, slot] = int(self.table[bucket, slot]), mark
            bucket = self._other(bucket, mark)
        return False

    def remove(self, value: int) -> bool:
        """Take back one insertion of a hash; False if it wasn't there."""
        mark, bucket = self._print(value), (value >> 32) & self.mask
        for place in (bucket, self._other(bucket, mark)):
            held = np.flatnonzero(self.table[place] == mark)
            if len(held):
                self.table[place, held[0]] = 0
                return True
        return False

    def may_hold(self, values: np.ndarray) -> np.ndarray:
        """For each hash whether it may be in the set; never False for one that is."""
        marks = np.maximum(values & 0xFFFFFFFF, 1)
        first = (values >> 32) & self.mask
        second = self._other(first, marks)
        return ((self.table[first] == marks[:, None]) | (self.table[second] == marks[:, None])).any(1)


@dataclass
class LineIndex:
    """``counts`` (high, low, n_docs) of every line, and ``filters`` (shard, table) of those in ``min_docs`` documents or more."""

    counts: DataFrame
    filters: DataFrame
    shards: int
    min_docs: int
    min_chars: int


def count_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """``high, low, n_docs``: how many documents hold each line, by the hash of its key."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_blocks(batches):
            found = Counter(key for text in texts for key in set(map(line_key, text.split(b"\n"))) if long_enough(key, min_chars))
            high, low = np.array([halves(k) for k in found] or np.zeros((0, 2)), np.int64).T
            yield pa.RecordBatch.from_arrays([pa.array(high), pa.array(low), pa.array(list(found.values()), pa.int64())],
                                             ["high", "low", "n_docs"])

    return docs.select("text").mapInArrow(read, COUNTS).groupBy("high", "low").agg(F.sum("n_docs").alias("n_docs"))


def _shard(shards: int):
    return F.pmod("high", F.lit(shards))


def build_index(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, per_shard: int = 200_000) -> LineIndex:
    """Index the lines of all documents; shards are as many as hold about ``per_shard`` frequent lines each."""
    counts = stage(count_lines(docs, min_chars), "line-counts")
    frequent = counts.where(F.col("n_docs") >= min_docs)
    shards = 1 + frequent.count() // per_shard

    def fill(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        made = CuckooFilter.of(rows["low"].to_numpy())
        return pa.table({"shard": [key[0].as_py()], "filter": [made.table.tobytes()]})

    filters = (frequent.select(_shard(shards).alias("shard"), "low").groupBy("shard")
               .applyInArrow(fill, "shard long, filter binary"))
    return LineIndex(counts, stage(filters, "line-filters"), shards, min_docs, min_chars)


def change_index(index: LineIndex, added: DataFrame | None = None, removed: DataFrame | None = None) -> LineIndex:
    """The index after some documents came and others went.

    Counts change by the documents' lines; lines that became frequent enter
    their shard's filter and lines that no longer are leave it.  Removing what
    was added gives the same index again.
    """
    parts = [count_lines(d, index.min_chars).withColumn("n_docs", sign * F.col("n_docs"))
             for d, sign in ((added, 1), (removed, -1)) if d is not None]
    change = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    both = (index.counts.withColumn("old", F.col("n_docs"))
            .unionByName(change.withColumn("old", F.lit(0).cast("long")))
            .groupBy("high", "low").agg(F.sum("n_docs").alias("n_docs"), F.sum("old").alias("old")))
    both = stage(both, "line-changes")
    is_in, was_in = F.col("n_docs") >= index.min_docs, F.col("old") >= index.min_docs
    moves = both.where(is_in != was_in).select(_shard(index.shards).alias("shard"), "low", is_in.alias("enters"))

    def apply(key: tuple[pa.Scalar, ...], old: pa.Table, rows: pa.Table) -> pa.Table:
        table = np.frombuffer(old["filter"][0].as_py(), np.uint32).reshape(-1, SLOTS).copy() if len(old) else np.zeros((4, SLOTS), np.uint32)
        held, enters = CuckooFilter(table), rows["enters"].to_numpy(zero_copy_only=False) if len(rows) else np.zeros(0, bool)
        low = rows["low"].to_numpy() if len(rows) else np.zeros(0, np.int64)
        for value in low[~enters]:
            held.remove(int(value))
        full = not all([held.insert(int(value)) for value in low[enters]])
        return pa.table({"shard": [key[0].as_py()], "filter": [held.table.tobytes()], "full": [full]})

    filters = stage(index.filters.groupBy("shard").cogroup(moves.groupBy("shard"))
                    .applyInArrow(apply, "shard long, filter binary, full boolean"), "line-filters")
    counts = both.where(F.col("n_docs") > 0).select("high", "low", "n_docs")
    if not filters.where("full").isEmpty():  # a filter outgrew its table: fill them anew from the exact counts
        return _refilled(counts, index)
    return LineIndex(counts, filters.drop("full"), index.shards, index.min_docs, index.min_chars)


def _refilled(counts: DataFrame, index: LineIndex) -> LineIndex:
    def fill(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        return pa.table({"shard": [key[0].as_py()], "filter": [CuckooFilter.of(rows["low"].to_numpy()).table.tobytes()]})

    frequent = counts.where(F.col("n_docs") >= index.min_docs).select(_shard(index.shards).alias("shard"), "low")
    filters = stage(frequent.groupBy("shard").applyInArrow(fill, "shard long, filter binary"), "line-filters")
    return LineIndex(counts, filters, index.shards, index.min_docs, index.min_chars)


def drop_frequent_lines(docs: DataFrame, index: LineIndex, max_filter_bytes: int = 64 << 20) -> DataFrame:
    """Remove from every text the lines that the index counts in ``min_docs`` documents or more.

    Returns ``doc_id, n_lines, n_dropped, kept_text``, a row for each row of
    ``docs``.  Null and empty texts are one empty line, which stays.  Repeated
    rows each count as a document.

    Filters of ``max_filter_bytes`` in all go to every task.  The few lines
    that a filter claims wrongly are known, since the index has all lines, and
    go along.  With larger indexes the documents' lines go to their shard's
    filter instead, and the exact counts confirm what it claims; the result is
    the same.
    """
    size = index.filters.agg(F.coalesce(F.sum(F.length("filter")), F.lit(0))).first()[0]
    if size > max_filter_bytes:
        return _drop_shard_by_shard(docs, index)
    spark = docs.sparkSession
    tables = {r.shard: np.frombuffer(r["filter"], np.uint32).reshape(-1, SLOTS) for r in index.filters.toLocalIterator()}
    shared, shards, least = spark.sparkContext.broadcast(tables), index.shards, index.min_chars

    def claimed(high: np.ndarray, low: np.ndarray) -> np.ndarray:
        out = np.zeros(len(high), bool)
        shard = high % shards
        for k, table in shared.value.items():
            at = np.flatnonzero(shard == k)
            out[at] = CuckooFilter(table).may_hold(low[at])
        return out

    def wrong(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.filter(pa.array(claimed(b.column("high").to_numpy(), b.column("low").to_numpy())))

    rare = index.counts.where(F.col("n_docs") < index.min_docs)
    mistaken = stage(rare.mapInArrow(wrong, COUNTS), "line-mistakes")
    if mistaken.count() * 16 > max_filter_bytes:
        return _drop_shard_by_shard(docs, index)
    except_for = spark.sparkContext.broadcast({(r.high, r.low) for r in mistaken.toLocalIterator()})

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches):
            lines = [t.split(b"\n") for t in texts]
            keys = {key for x in lines for key in map(line_key, x) if long_enough(key, least)}
            hashes = {key: halves(key) for key in keys}
            high, low = np.array(list(hashes.values()) or np.zeros((0, 2)), np.int64).T
            hit = {k for (k, h), c in zip(hashes.items(), claimed(high, low)) if c and h not in except_for.value}
            yield kept_lines(part, lines, hit)

    return docs.select("doc_id", "text").mapInArrow(drop, "doc_id long, n_lines long, n_dropped long, kept_text string")


def kept_lines(part: pa.RecordBatch, lines: list[list[bytes]], frequent: set[bytes]) -> pa.RecordBatch:
    kept = [[line for line in x if line_key(line) not in frequent] for x in lines]
    sizes = np.array([(len(x), len(x) - len(y)) for x, y in zip(lines, kept)], np.int64)
    texts = pa.array([b"\n".join(x) for x in kept], pa.binary())
    return pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sizes[:, 0]), pa.array(sizes[:, 1]), pc.cast(texts, pa.string())],
                                      ["doc_id", "n_lines", "n_dropped", "kept_text"])


def _drop_shard_by_shard(docs: DataFrame, index: LineIndex) -> DataFrame:
    """``drop_frequent_lines`` where no task can hold all filters: each line asks that of its shard, and the counts confirm it.

    A shard is asked by several tasks if many lines fall into it, each with a
    copy of its filter, so that a line which most documents share is split.
    """
    least = index.min_chars
    rows = stage(docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")), "line-texts")

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches):
            for row, text in zip(part.column("row").to_pylist(), texts):
                keys = {k for k in map(line_key, text.split(b"\n")) if long_enough(k, least)}
                high, low = np.array([halves(k) for k in keys] or np.zeros((0, 2)), np.int64).T
                yield pa.RecordBatch.from_pydict({"row": pa.array(np.full(len(high), row)), "high": high, "low": low})

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches):
            for k, (text, found) in enumerate(zip(texts, part.column("found").to_pylist())):
                lines, hit = text.split(b"\n"), {(f["high"], f["low"]) for f in found or ()}
                frequent = {key for key in map(line_key, lines) if hit and long_enough(key, least) and halves(key) in hit}
                yield kept_lines(part.slice(k, 1), [lines], frequent)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come shard by shard, each filter before the lines that ask it."""
        place, held = None, None
        for batch in batches:
            where = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("shard", "part", "asks")], 1)
            edges = [0, *(np.flatnonzero((where[1:] != where[:-1]).any(1)) + 1).tolist(), len(where)]
            for start, stop in zip(edges, edges[1:]):
                some, now = batch.slice(start, stop - start), tuple(where[start, :2])
                if not where[start, 2]:
                    place, held = now, CuckooFilter(np.frombuffer(some.column("filter")[0].as_py(), np.uint32).reshape(-1, SLOTS))
                elif now == place:
                    claimed = held.may_hold(some.column("low").to_numpy())
                    yield some.select(["row", "high", "low"]).filter(pa.array(claimed))

    lines = index.counts.agg(F.coalesce(F.sum("n_docs"), F.lit(0))).first()[0]
    parts = 1 + lines // (index.shards * LINES_PER_TASK)
    asked = (rows.select("row", "text").mapInArrow(hashes, "row long, high long, low long")
             .select("row", "high", "low", F.lit(None).cast("binary").alias("filter"), _shard(index.shards).cast("long").alias("shard"),
                     F.pmod(F.xxhash64("row"), F.lit(parts)).alias("part"), F.lit(True).alias("asks")))
    zero = F.lit(0).cast("long")
    held = index.filters.select(zero.alias("row"), zero.alias("high"), zero.alias("low"), "filter", "shard",
                                F.explode(F.sequence(zero, F.lit(parts - 1).cast("long"))).alias("part"), F.lit(False).alias("asks"))
    claimed = (held.unionByName(asked).repartition("shard", "part").sortWithinPartitions("shard", "part", "asks")
               .mapInArrow(ask, "row long, high long, low long"))
    frequent = index.counts.where(F.col("n_docs") >= index.min_docs).select("high", "low")
    found = claimed.join(frequent, ["high", "low"]).groupBy("row").agg(F.collect_list(F.struct("high", "low")).alias("found"))
    return (rows.join(found, "row", "left").select("doc_id", "text", "found")
            .mapInArrow(drop, "doc_id long, n_lines long, n_dropped long, kept_text string"))
