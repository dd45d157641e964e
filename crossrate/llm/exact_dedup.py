"""Exact duplicates through recipes of content-defined chunks.

A text, white space aside, is cut where its own bytes say so.  Chunks are
reduced to verified identifiers once each, and texts are equal when their
ordered identifier lists are.  Only identifiers move between machines, never
the documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossrate.llm.shared import keep_rows, row_key, stage, text_blocks

BLANKS = b" \t\n\v\f\r"
WINDOW = 16  # bytes that decide whether a chunk ends
CHUNK_BITS = 11  # chunks are about 2**11 bytes long


def cut_points(data: np.ndarray) -> np.ndarray:
    """Positions in ``data`` after which a chunk may end; each depends on the WINDOW bytes before it only."""
    gear = np.random.default_rng(11).integers(0, 2**32, 256, dtype=np.uint32)
    sums, width = gear[data], 1
    while width < WINDOW:
        shifted = sums[:-width] << np.uint32(width)
        sums = sums.copy()
        sums[width:] += shifted
        width *= 2
    return np.flatnonzero(sums >> np.uint32(32 - CHUNK_BITS) == 0) + 1


def chunks_of(docs: DataFrame, key: Column) -> DataFrame:
    """``doc_id, key, n_chars, text_sha256, prints, proofs``: a quick fingerprint and a proof digest for each chunk in order."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches):
            solid = [t.translate(None, BLANKS) for t in texts]
            ends = np.cumsum([len(t) for t in solid])
            points = cut_points(np.frombuffer(b"".join(solid), np.uint8))
            prints, proofs, whole = [], [], []
            for text, end in zip(solid, ends):
                start = end - len(text)
                inner = points[np.searchsorted(points, start + WINDOW) : np.searchsorted(points, end)] - start
                edges = [0, *inner.tolist(), len(text)]
                pieces = [text[a:b] for a, b in zip(edges, edges[1:])]
                prints.append([xxhash.xxh3_64_intdigest(p) - 2**63 for p in pieces])
                proofs.append([hashlib.blake2b(p, digest_size=24).digest() for p in pieces])
                whole.append(hashlib.sha256(text).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in ("doc_id", "key", "n_chars")), pa.array(whole), pa.array(prints, pa.list_(pa.int64())),
                 pa.array(proofs, pa.list_(pa.binary()))], ["doc_id", "key", "n_chars", "text_sha256", "prints", "proofs"])

    rows = docs.select("doc_id", key.alias("key"), F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"), "text")
    return rows.mapInArrow(read, "doc_id long, key string, n_chars int, text_sha256 string, prints array<long>, proofs array<binary>")


def recipes(chunked: DataFrame) -> DataFrame:
    """Replace each document's fingerprints by its recipe, the ordered list of verified chunk identifiers.

    An identifier is the chunk's fingerprint and the place of its proof digest
    among the distinct digests with that fingerprint: 1, unless fingerprints
    of different chunks collide.
    """
    rows = chunked.withColumn("row", F.monotonically_increasing_id())
    chunk = rows.select("row", F.posexplode(F.arrays_zip("prints", "proofs"))).select(
        "row", "pos", F.col("col.prints").alias("print"), F.col("col.proofs").alias("proof"))
    known = chunk.groupBy("print").agg(F.sort_array(F.collect_set("proof")).alias("distinct"))
    collided = known.where(F.size("distinct") > 1)
    variants = (chunk.join(collided, "print")
                .groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct(
                    "pos", F.array_position("distinct", F.col("proof"))))).alias("variants")))
    first = F.transform("prints", lambda p, i: F.struct(
        p.alias("print"), F.coalesce(F.try_element_at("variants", i), F.lit(1)).alias("variant")))
    return rows.join(variants, "row", "left").select(*(c for c in chunked.columns if c not in ("prints", "proofs")), first.alias("recipe"))


def group_copies(docs: DataFrame) -> DataFrame:
    """Groups of documents whose whole texts are equal once white space is deleted.

    Returns one row per row of ``docs``: ``doc_id, keep_id, group_size, kept,
    text_sha256``.  Of equal texts the one with the most code points stays,
    then the smallest doc_id.  Null texts count as empty, and all empty texts
    are one group.  Rows that repeat a doc_id each count; if theirs is the
    document that stays, all of them are marked kept.  A null doc_id is used
    last and is never kept beside another.
    """
    rows = stage(recipes(stage(chunks_of(docs, F.lit(None).cast("string")), "chunks")), "recipes")
    best = F.min_by("doc_id", F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id")))
    groups = rows.groupBy("recipe").agg(best.alias("keep_id"), F.count("*").alias("group_size"))
    return rows.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """One row of each group of equal texts, the one that ``group_copies`` prefers; all columns stay.

    Rows count by themselves, so an id that repeats or is null loses no text.
    """
    rows = stage(recipes(stage(chunks_of(docs, row_key(docs)), "chunks")), "recipes")
    best = F.min_by("key", F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id"), F.col("key")))
    groups = rows.groupBy("recipe").agg(best.alias("best"))
    return keep_rows(docs, rows.join(groups, "recipe").select("key", (F.col("key") == F.col("best")).alias("kept")))
