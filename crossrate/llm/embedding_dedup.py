"""Near-duplicate embeddings through product quantisation.

Vectors are filed in lists under their nearest coarse centroid.  What is left
of a vector after its centroid is cut into subspaces and coded by the nearest
entry of a small codebook for each.  A search looks up distances to the coded
vectors in tables, in all lists that can hold a near one, and compares what
remains exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossrate.llm.components import components, stars
from crossrate.llm.shared import stage

CODES = 256
BLOCK = 4096  # coded vectors that a task holds at once
QUERIES = 256  # searched together
SIGMAS = 5.0  # how unusual a near vector's direction may be and still be looked for


@dataclass
class Quantiser:
    """Coarse centroids, and a codebook for each subspace of what is left."""

    centroids: np.ndarray  # lists x dimensions
    books: np.ndarray  # subspaces x codes x dimensions of a subspace
    spread: float  # how many dimensions the vectors really fill, at most all of them

    def nearest(self, units: np.ndarray) -> np.ndarray:
        return (units @ self.centroids.T - (self.centroids**2).sum(1) / 2).argmax(1)

    def parts(self, rest: np.ndarray) -> np.ndarray:
        return rest.reshape(len(rest), len(self.books), -1)

    def encode(self, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A code for each subspace, and how far the coded vector lies from the real one."""
        parts, codes = self.parts(rest), np.zeros((len(rest), len(self.books)), np.uint8)
        lost = np.zeros(len(rest))
        for k, book in enumerate(self.books):
            gaps = (parts[:, k] ** 2).sum(1)[:, None] - 2 * parts[:, k] @ book.T + (book**2).sum(1)
            codes[:, k] = gaps.argmin(1)
            lost += np.maximum(gaps.min(1), 0)
        return codes, np.sqrt(lost)

    def probes(self, units: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """(vector, list) for every list that may hold a vector within ``reach`` of it.

        Such a vector is nearer to that list's centroid than to the searching
        one's own.  Its step across the border between the two is at most
        ``reach``, and beyond SIGMAS / sqrt(filled dimensions) of it only if it
        points straight at the centroid.  Up to SIGMAS**2 filled dimensions
        the bound is exact.
        """
        fit = units @ self.centroids.T - (self.centroids**2).sum(1) / 2
        own = fit.argmax(1)
        squares = (self.centroids**2).sum(1)
        apart = np.sqrt(np.maximum(squares[own][:, None] + squares - 2 * self.centroids[own] @ self.centroids.T, 0))
        bound = reach * min(1.0, SIGMAS / np.sqrt(self.spread)) * apart
        return np.nonzero(fit[np.arange(len(units)), own][:, None] - fit <= bound + 1e-9)


def k_means(points: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """``count`` centroids of the points; fewer points are repeated."""
    rng = np.random.default_rng(3)
    centres = points[rng.permutation(len(points))[:count]] if len(points) >= count else points[np.arange(count) % len(points)]
    for _ in range(rounds):
        own = np.concatenate([(p @ centres.T - (centres**2).sum(1) / 2).argmax(1) for p in np.array_split(points, 1 + len(points) // 4096)])
        sizes = np.bincount(own, minlength=count)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def filled_dimensions(units: np.ndarray) -> float:
    """The number of equally long axes that would spread the vectors as much as theirs do."""
    around = units - units.mean(0)
    spread = around.T @ around
    return float(max(1.0, np.trace(spread) ** 2 / max((spread**2).sum(), 1e-300)))


def fit_quantiser(units: np.ndarray, lists: int) -> Quantiser:
    """Fit centroids and codebooks to sample vectors of length one."""
    size = units.shape[1]
    width = next(w for w in (4, 3, 2, 5, 7, 1) if size % w == 0)
    made = Quantiser(k_means(units, lists), np.zeros((size // width, CODES, width)), filled_dimensions(units))
    rest = made.parts(units - made.centroids[made.nearest(units)])[:20_000]
    made.books = np.stack([k_means(rest[:, k], CODES, 4) for k in range(size // width)])
    return made


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(np.float64)


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors**2).sum(1))[:, None]


def group_near_vectors(vectors: DataFrame, similarity: float = 0.95, sample: int = 20_000) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id, embedding``).

    Vectors are linked when their cosine, in double precision, is at least
    ``similarity``.  ``component_id`` is the smallest vec_id that links reach.
    Vectors that are null, zero, of another length than most, or hold null or
    non-finite components link with nothing.  Equal vectors are searched once;
    repeated rows each count as a vector.  Centroids and codebooks are fitted
    to at most ``sample`` vectors, and every vector is indexed.
    """
    spark, values = vectors.sparkSession, F.col("embedding")
    whole = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(~whole & F.exists(values, lambda x: x != 0), F.lit(False))
    digest = F.when(usable, F.struct(F.xxhash64(values), F.xxhash64(F.lit(1), values)))
    rows = vectors.select("vec_id", digest.alias("same"), F.when(usable, values).alias("embedding"))
    top = rows.where("same is not null").groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = top["size"] if top else 0
    fits = F.col("same").isNotNull() & (F.size("embedding") == size)
    distinct = stage(rows.where(fits).groupBy("same").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies"), F.any_value("embedding").alias("embedding"))
        .select(F.monotonically_increasing_id().alias("node"), "*"), "vectors")
    count = distinct.count()
    if not count:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    drawn = distinct.orderBy(F.xxhash64("same")).limit(sample).select("embedding").toArrow()["embedding"].combine_chunks()
    lists = int(np.clip(np.sqrt(count), 1, len(drawn)))
    quantiser = spark.sparkContext.broadcast(fit_quantiser(_units(_matrix(drawn)), lists))
    reach = float(np.sqrt(max(0.0, 2 - 2 * similarity)))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = quantiser.value.nearest(_units(_matrix(batch.column("embedding"))))
            yield batch.append_column("list", pa.array(own, pa.int64()))

    filed = stage(distinct.select("node", "copies", "embedding")
                  .mapInArrow(file, "node long, copies long, embedding array<float>, list long"), "inverted-lists")
    blocks = filed.groupBy("list").agg(F.ceil(F.count("*") / F.lit(BLOCK)).alias("blocks"))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole_batch in batches:
            for start in range(0, whole_batch.num_rows, 1024):
                batch = whole_batch.slice(start, 1024)
                which, lists = quantiser.value.probes(_units(_matrix(batch.column("embedding"))), reach)
                yield batch.select(["node", "copies", "embedding"]).take(pa.array(which)).append_column("list", pa.array(lists))

    held = (filed.join(blocks, "list").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks"))).drop("blocks")
            .withColumn("searches", F.lit(False)))
    asked = (filed.mapInArrow(probe, "node long, copies long, embedding array<float>, list long").join(blocks, "list")
             .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).drop("blocks")
             .withColumn("searches", F.lit(True)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come list by list and block by block, first those held and then those that search."""
        place, held, index = None, [], None
        for batch in batches:
            where = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("list", "block", "searches")], 1)
            edges = [0, *(np.flatnonzero((where[1:] != where[:-1]).any(1)) + 1).tolist(), len(where)]
            for start, stop in zip(edges, edges[1:]):
                part = batch.slice(start, stop - start)
                if (now := tuple(where[start, :2])) != place:
                    place, held, index = now, [], None
                if not where[start, 2]:
                    held.append(part)
                    continue
                index = index or Block(quantiser.value, place[0], held)
                yield from (index.search(part.slice(k, QUERIES), similarity, reach) for k in range(0, part.num_rows, QUERIES))

    schema = "node long, other long, found long"
    found = stage(held.unionByName(asked).repartition("list", "block").sortWithinPartitions("list", "block", "searches")
                  .mapInArrow(search, schema), "near-vectors")
    reached = components(found.where("other is not null").select(F.col("node").alias("a"), F.col("other").alias("b")))
    totals = found.where("found is not null").groupBy("node").agg(F.sum("found").alias("found"))
    each = (distinct.select("node", "same", "first", "copies").join(totals, "node", "left")
            .join(reached, "node", "left").withColumn("root", F.coalesce("root", "node")))
    named = each.groupBy("root").agg(F.min("first").alias("lowest"))
    known = each.join(named, "root").select("same", "lowest", (F.col("copies") - 1 + F.coalesce("found", F.lit(0))).alias("found"))
    component = F.when(fits, F.col("lowest")).otherwise(F.col("vec_id"))
    return (rows.join(known, "same", "left")
            .select("vec_id", F.when(fits, F.col("found")).otherwise(F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                    F.col("vec_id").eqNullSafe(component).alias("kept")))


class Block:
    """The coded vectors of one block of an inverted list."""

    def __init__(self, quantiser: Quantiser, number: int, parts: list[pa.RecordBatch]):
        self.quantiser, self.centroid = quantiser, quantiser.centroids[number]
        self.nodes, self.copies = (np.concatenate([p.column(c).to_numpy() for p in parts]) for c in ("node", "copies"))
        self.units = _units(np.concatenate([_matrix(p.column("embedding")) for p in parts]))
        self.codes, self.lost = quantiser.encode(self.units - self.centroid)

    def search(self, part: pa.RecordBatch, similarity: float, reach: float) -> pa.RecordBatch:
        """How many vectors each searching one is linked with here, and links that connect them."""
        nodes, units = part.column("node").to_numpy(), _units(_matrix(part.column("embedding")))
        rest = self.quantiser.parts(units - self.centroid)
        far = np.zeros((len(units), len(self.codes)), np.float32)
        for k, book in enumerate(self.quantiser.books):
            table = (rest[:, k] ** 2).sum(1)[:, None] - 2 * rest[:, k] @ book.T + (book**2).sum(1)
            far += table.astype(np.float32)[:, self.codes[:, k]]
        a, b = np.nonzero(far <= (reach + self.lost + 1e-3) ** 2)
        near = (units[a] * self.units[b]).sum(1) >= similarity
        a, b = a[near], b[near]
        other = nodes[a] != self.nodes[b]
        a, b = a[other], b[other]
        totals = np.bincount(a, self.copies[b], len(nodes)).astype(np.int64)
        some = np.flatnonzero(totals)
        left, right = stars(nodes[a], self.nodes[b])
        blank = [None]
        return pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([nodes[some], left])), pa.concat_arrays([pa.array(blank * len(some), pa.int64()), pa.array(right, pa.int64())]),
            pa.concat_arrays([pa.array(totals[some]), pa.array(blank * len(left), pa.int64())])], ["node", "other", "found"])
