"""The trie of conversations that begin alike, with what sharing their beginnings saves.

Every beginning of a conversation has a digest.  A count-min sketch of all
digests proves most of them to belong to one conversation only; such tails
are nodes as they stand.  Only beginnings that may be shared are grouped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crossrate.functions.scalars import with_totals
from crossrate.llm.shared import stage

WORD = r"[^\x20\x09-\x0D]+"
ROOT = bytes(16)
CHUNK = 1 << 16  # counters of the sketch that are merged together
LARGEST_SKETCH = 1 << 28  # counters in each of its two rows, one bit each once merged: 64 MB in all
IDS = 4096  # consecutive conversation ids that are joined into one text


def prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, node, parent, words, last`` for every beginning of every conversation.

    ``node`` is a digest of the first ``depth`` turns, ``words`` counts the
    words of the last of them.  Turns are reduced to digests before they are
    brought together, and a conversation is read turn by turn, so its length
    doesn't matter.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    own = F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256))
    rows = turns.select("conv_id", "turn", own.alias("own"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    schema = "conv_id long, depth long, node binary, parent binary, words long, last boolean"

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, depth, node, held = None, 0, ROOT, None
        for batch in batches:
            out = [held] if held else []
            for c, own, words in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "own", "words"))):
                if c != conv:
                    conv, depth, node = c, 0, ROOT
                parent, depth = node, depth + 1
                node = hashlib.blake2b(parent + own, digest_size=16).digest()
                out.append((c, depth, node, parent, words))
            held = out.pop() if out else None
            if out:
                yield _batch(out, held[0])
        if held:
            yield _batch([held], None)

    def _batch(rows: list[tuple], following: int | None) -> pa.RecordBatch:
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64()))]
        conv = [r[0] for r in rows]
        last = [a != b for a, b in zip(conv, [*conv[1:], following])]
        return pa.RecordBatch.from_arrays([*columns, pa.array(last)], ["conv_id", "depth", "node", "parent", "words", "last"])

    return rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "own").mapInArrow(chain, schema)


def cells(nodes: pa.Array, size: int) -> np.ndarray:
    """The counter of each digest in both rows of the sketch, the second row after the first."""
    halves = np.frombuffer(b"".join(nodes.to_pylist()), np.uint64).reshape(-1, 2) & np.uint64(size - 1)
    return halves.T.astype(np.int64) + np.array([[0], [size]])


def shared_cells(found: DataFrame, size: int) -> np.ndarray:
    """The sketch, reduced to one bit for each counter: whether it counted more than once."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, times = np.unique(cells(batch.column("node"), size), return_counts=True)
            starts = np.flatnonzero(np.append(True, cell[1:] // CHUNK != cell[:-1] // CHUNK))
            parts = [np.split(x, starts[1:]) for x in ((cell % CHUNK).astype(np.uint16), times > 1)]
            yield pa.RecordBatch.from_arrays([pa.array(cell[starts] // CHUNK), *(pa.array([p.tobytes() for p in x], pa.binary()) for x in parts)],
                                             ["chunk", "places", "many"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, often, chunk = np.zeros(CHUNK, bool), np.zeros(CHUNK, bool), None
        for batch in batches:
            for at, places, many in zip(*(c.to_pylist() for c in batch.columns)):
                if at != chunk:
                    if chunk is not None:
                        yield bits(chunk, often)
                    seen, often, chunk = np.zeros(CHUNK, bool), np.zeros(CHUNK, bool), at
                place = np.frombuffer(places, np.uint16)
                often[place] |= seen[place] | np.frombuffer(many, bool)
                seen[place] = True
        if chunk is not None:
            yield bits(chunk, often)

    def bits(chunk: int, often: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([chunk]), pa.array([np.packbits(often).tobytes()], pa.binary())], ["chunk", "bits"])

    counted = found.select("node").mapInArrow(count, "chunk long, places binary, many binary").repartition("chunk").sortWithinPartitions("chunk")
    sketch = np.zeros((2 * size // CHUNK, CHUNK // 8), np.uint8)
    for row in counted.mapInArrow(merge, "chunk long, bits binary").toLocalIterator():
        sketch[row.chunk] = np.frombuffer(row.bits, np.uint8)
    return sketch.reshape(-1)


def screen(found: DataFrame, turns: int) -> DataFrame:
    """Add ``alone`` and ``parent_alone``: whether the sketch proves that one conversation has the beginning.

    The sketch grows with the number of turns up to LARGEST_SKETCH; beyond
    that it proves less, and more beginnings are grouped.
    """
    size = CHUNK
    while size < min(8 * turns, LARGEST_SKETCH):
        size *= 2
    sketch = found.sparkSession.sparkContext.broadcast(shared_cells(found, size))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in ("node", "parent"):
                at = cells(batch.column(name), size)
                often = sketch.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1
                alone = (often == 0).any(0)
                if name == "parent":
                    alone &= batch.column("depth").to_numpy() > 1
                batch = batch.append_column("alone" if name == "node" else "parent_alone", pa.array(alone))
            yield batch

    schema = "conv_id long, depth long, node binary, parent binary, words long, last boolean, alone boolean, parent_alone boolean"
    return found.mapInArrow(look, schema)


def joined_ids(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256``: digest of the ascending, comma-joined ids of the conversations that end at each node."""
    part = ends.groupBy("node", F.floor(F.col("conv_id") / IDS).alias("part")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for at, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if at != node:
                    if state:
                        done.append((node, state.hexdigest()))
                    node, state = at, hashlib.sha256(ids.encode())
                else:
                    state.update(f",{ids}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], ["node", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([state.hexdigest()])], ["node", "ends_sha256"])

    return part.repartition("node").sortWithinPartitions("node", "part").select("node", "ids").mapInArrow(digest, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations, from the empty one (depth 0) on.

    ``turns`` has ``conv_id, turn, role, text``; null roles and texts are
    empty, a null turn comes first, and equal turn numbers are put in the
    order of their contents' digests.  ``conversations`` may name more
    ``conv_id`` that have no turn.  Rows without a conv_id belong to no
    conversation.  Returns ``conv_id`` (the smallest member), ``depth,
    parent_conv_id, n_convs, n_children, n_leaves, saved_tokens,
    ends_sha256``; no rows without conversations.

    Sums over subtrees need no walk through the trie: every node counts for
    its smallest member, and a node's subtree is what counts for its members
    from its depth on.
    """
    found = stage(prefixes(turns.where("conv_id is not null")), "prefixes")
    ids = found.select("conv_id").distinct().withColumn("turnless", F.lit(False))
    if conversations is not None:
        more = conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct()
        ids = ids.unionByName(more.join(ids, "conv_id", "left_anti").withColumn("turnless", F.lit(True)))
    marked = stage(screen(found, found.count()), "screened-prefixes")
    start = ids.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"),
                       F.lit(0).cast("long").alias("words"), F.col("turnless").alias("last"), F.lit(False).alias("parent_alone"))
    grouped = marked.where("not alone").select(*start.columns).unionByName(start)
    tails = marked.where("alone")

    nodes = stage(grouped.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"), F.min("words").alias("words"),
        F.count("*").alias("n_convs"), F.count_if("last").alias("n_ends"), F.min("parent_alone").alias("parent_alone")), "shared-prefixes")

    # what counts for each conversation at each depth, summed from its end up
    def worth(rows: DataFrame, saved: Column, leaves: Column) -> DataFrame:
        return rows.select("conv_id", "depth", F.lit(None).cast("binary").alias("node"), saved.cast("long").alias("saved"), leaves.cast("long").alias("leaves"))

    zero = F.lit(0)
    counted = (worth(nodes, (F.col("n_convs") - 1) * F.col("words"), (F.col("n_ends") == F.col("n_convs")).cast("int"))
               .unionByName(worth(tails.where("last"), zero, F.lit(1)))
               .unionByName(grouped.select("conv_id", "depth", "node", zero.cast("long").alias("saved"), zero.cast("long").alias("leaves"))))
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth"))  # rows of one depth count together
    sums = counted.withColumn("saved", F.sum("saved").over(below)).withColumn("leaves", F.sum("leaves").over(below)).where("node is not null")
    tops = tails.where("not parent_alone")
    children = nodes.where("depth > 0").select("parent").unionByName(tops.select("parent"))
    subtree = (sums.select("node", "saved", "leaves", zero.cast("long").alias("children"))
               .unionByName(children.select(F.col("parent").alias("node"), *(F.lit(n).cast("long").alias(c) for n, c in ((0, "saved"), (0, "leaves"), (1, "children")))))
               .groupBy("node").agg(F.sum("saved").alias("saved_tokens"), F.sum("leaves").alias("n_leaves"), F.sum("children").alias("n_children")))

    none = F.sha2(F.lit("").cast("binary"), 256)
    full = (nodes.join(subtree, "node").join(joined_ids(grouped.where("last").select("node", "conv_id")), "node", "left")
            .select("conv_id", "depth", "parent", "parent_alone", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", none).alias("ends_sha256")))
    own = F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)).otherwise(none)
    one = F.lit(1).cast("long")
    chain = tails.select("conv_id", "depth", "parent", "parent_alone", one.alias("n_convs"), (~F.col("last")).cast("long").alias("n_children"),
                         one.alias("n_leaves"), zero.cast("long").alias("saved_tokens"), own.alias("ends_sha256"))

    # a parent's smallest member: known for tails and the root, looked up for the rest
    rows = with_totals(full.unionByName(chain), ids.agg(F.min("conv_id").alias("first")))
    near = rows.where("parent_alone or depth < 2").withColumn(
        "parent_conv_id", F.when(F.col("parent_alone"), F.col("conv_id")).when(F.col("depth") == 1, F.col("first")))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    far = rows.where("not parent_alone and depth > 1").join(parents, "parent")
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return near.select(*names).unionByName(far.select(*names))
