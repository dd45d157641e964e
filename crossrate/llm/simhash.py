"""Near duplicates by 64-bit SimHash fingerprints that differ in few bits.

Two fingerprints with at most three different bits have a half in which at
most one bit differs.  Each half is therefore indexed 32 times, with one bit
left out each time, so that such fingerprints share a key; all that share one
are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from crossrate.llm.components import components, stars
from crossrate.llm.shared import keep_rows, row_key, stage, text_blocks

SEED = 42
HALF = 32
LARGEST_RUN = 200_000  # fingerprints under one key that a task compares; more are indexed again in finer parts
ALL = np.uint64(2**64 - 1)


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of a text's word shingles, repeats included; zero for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(shingle))) if len(words) >= shingle else [words]
    count = max(1, len(words) - shingle + 1)
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), np.uint64, count)
    totals = np.zeros(64, np.int64)
    for start in range(0, count, 1 << 16):
        bits = np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1)
        totals += bits.sum(0, dtype=np.int32)
    return int(np.packbits(totals * 2 > count).view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3, key: Column | None = None) -> DataFrame:
    """``doc_id, key, fingerprint`` of every whole text, the fingerprint as a signed 64-bit number."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches):
            found = np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("key"), pa.array(found)], ["doc_id", "key", "fingerprint"])

    rows = docs.select("doc_id", (F.lit(None) if key is None else key).cast("string").alias("key"), "text")
    return rows.mapInArrow(read, "doc_id long, key string, fingerprint long")


def parts_of(free: int, count: int) -> list[int]:
    """The set bits of ``free`` dealt into ``count`` masks."""
    bits = [1 << k for k in range(64) if free >> k & 1]
    return [sum(bits[len(bits) * k // count : len(bits) * (k + 1) // count]) for k in range(count)]


def keyed(prints: np.ndarray, mask: int) -> np.ndarray:
    """One number for the bits under ``mask``, different for different masks."""
    mixed = (prints & np.uint64(mask)) * np.uint64(0x9E3779B97F4A7C15) ^ np.uint64(mask * 0xD6E8FEB86659FD93 & 2**64 - 1)
    return (mixed ^ mixed >> np.uint64(32)).view(np.int64)


def _first_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every fingerprint under the 64 keys of its halves with one bit left out."""
    halves = (2**HALF - 1, (2**HALF - 1) << HALF)
    masks = [half & ~(1 << bit) for half in halves for bit in range(64) if half >> bit & 1]
    yield from _keys(((b.column("fingerprint").to_numpy(), None) for b in batches), masks)


def _keys(prints, masks: list[int]) -> Iterator[pa.RecordBatch]:
    for found, _ in prints:
        for mask in masks:
            columns = [pa.array(keyed(found.view(np.uint64), mask)), pa.array(np.full(len(found), np.uint64(mask)).view(np.int64)), pa.array(found)]
            yield pa.RecordBatch.from_arrays(columns, ["key", "mask", "fingerprint"])


def linked_in_run(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of a run within ``distance`` of each other.

    Walks from one fingerprint to its neighbours; each is compared only with
    those not yet reached, so a dense group costs little more than its size.
    """
    left, ends = prints, ([], [])
    while len(left):
        wave, left = [left[0]], left[1:]
        while wave and len(left):
            one = wave.pop()
            near = np.bitwise_count(left ^ one) <= distance
            if near.any():
                found = left[near]
                ends[0].append(np.full(len(found), one))
                ends[1].append(found)
                wave.extend(found)
                left = left[~near]
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *ends[0]]), np.concatenate([none, *ends[1]])


def _compare(distance: int):
    """Reads fingerprints sorted by key and returns links (mask 0), or rows whose run is too long to compare (their mask)."""
    short = 32

    def links(keys: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        sizes = np.diff(np.append(starts, len(keys)))
        ends = [], []
        few = np.repeat(sizes <= short, sizes)
        at = np.flatnonzero(few)
        for lag in range(1, short):
            at = at[at + lag < len(keys)]
            at = at[keys[at] == keys[at + lag]]
            if not len(at):
                break
            near = at[np.bitwise_count(prints[at] ^ prints[at + lag]) <= distance]
            ends[0].append(prints[near])
            ends[1].append(prints[near + lag])
        for start, size in zip(starts[sizes > short], sizes[sizes > short]):
            a, b = linked_in_run(prints[start : start + size], distance)
            ends[0].append(a)
            ends[1].append(b)
        none = np.zeros(0, np.uint64)
        return np.concatenate([none, *ends[0]]), np.concatenate([none, *ends[1]])

    def found(keys, prints) -> pa.RecordBatch:
        a, b = stars(*(x.view(np.int64) for x in links(keys, prints.view(np.uint64))))
        return pa.RecordBatch.from_arrays([pa.array(np.zeros(len(a), np.int64)), pa.array(a), pa.array(b)], ["mask", "a", "b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = masks = prints = np.zeros(0, np.int64)
        long_key = None
        for batch in batches:
            new = [batch.column(c).to_numpy() for c in ("key", "mask", "fingerprint")]
            keys, masks, prints = (np.concatenate(x) for x in zip((keys, masks, prints), new))
            last = int(np.searchsorted(keys, keys[-1]))
            if long_key is not None or len(keys) - last > LARGEST_RUN:
                stop = int(np.searchsorted(keys, long_key, side="right")) if long_key is not None else len(keys)
                begin = 0 if long_key is not None else last
                yield found(keys[:begin], prints[:begin])
                yield pa.RecordBatch.from_arrays([pa.array(x[begin:stop]) for x in (masks, prints, prints)], ["mask", "a", "b"])
                long_key = keys[-1] if stop == len(keys) else None
                keys, masks, prints = keys[stop:], masks[stop:], prints[stop:]
            elif last:
                yield found(keys[:last], prints[:last])
                keys, masks, prints = keys[last:], masks[last:], prints[last:]
        yield found(keys, prints)

    return compare


def _finer_keys(distance: int):
    """Rows of long runs under finer keys: of ``distance + 1`` parts of the bits still free, one has no difference."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masks, prints = batch.column("mask").to_numpy(), batch.column("a").to_numpy()
            for mask in np.unique(masks):
                held = int(mask) & 2**64 - 1
                parts = [held | p for p in parts_of(~held & 2**64 - 1, distance + 1)]
                yield from _keys([(prints[masks == mask], None)], parts)

    return index


def link_fingerprints(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``distance`` bits of each other; 3 at most."""
    if not 0 <= distance <= 3:
        raise ValueError("halves with one bit left out find up to three different bits")
    schema = "key long, mask long, fingerprint long"
    rows, links = prints.select("fingerprint").distinct().mapInArrow(_first_keys, schema), None
    while True:
        sorted_rows = rows.repartition("key").sortWithinPartitions("key")
        found = stage(sorted_rows.mapInArrow(_compare(distance), "mask long, a long, b long"), "near-fingerprints")
        new = found.where("mask = 0").select("a", "b")
        links = new if links is None else links.unionByName(new)
        rest = found.where("mask <> 0")
        if rest.isEmpty():
            return links
        rows = rest.mapInArrow(_finer_keys(distance), schema)


def group_near_copies(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Documents are linked when their fingerprints differ in ``distance`` bits
    at most; ``component_id`` is the smallest doc_id that links reach.  Null,
    empty and blank texts have fingerprint zero and link like any other.
    Repeated rows come back as they are; a null doc_id is linked but never
    names a component unless it stands alone, which then has none.
    """
    return _grouped(stage(fingerprints(docs, shingle), "fingerprints"), "doc_id", distance).select(
        "doc_id", "fingerprint", F.col("best").alias("component_id"))


def _grouped(rows: DataFrame, order: str, distance: int) -> DataFrame:
    """Add ``best``, the smallest ``order`` among the near copies of each row of fingerprints."""
    reached = components(link_fingerprints(rows, distance)).withColumnRenamed("node", "fingerprint")
    each = rows.groupBy("fingerprint").agg(F.min(order).alias("first")).join(reached, "fingerprint", "left")
    each = each.withColumn("root", F.coalesce("root", "fingerprint"))
    named = each.groupBy("root").agg(F.min("first").alias("best"))
    return rows.join(each.join(named, "root").select("fingerprint", "best"), "fingerprint")


def drop_near_copies(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """One row of each group of near copies, the one with the smallest doc_id; all columns stay.

    Rows count by themselves, so an id that repeats or is null loses no text.
    """
    rows = stage(fingerprints(docs, shingle, row_key(docs)), "fingerprints")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    found = _grouped(rows.withColumn("order", order), "order", distance)
    return keep_rows(docs, found.select("key", (F.col("key") == F.col("best.key")).alias("kept")))
