"""Helpers that the corpus operators share: written stages and Arrow text blocks."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossrate.session import shared_folder

# Texts are handled in blocks of about this many bytes, so that a batch of
# very long documents needs no more working memory than one of short ones.
BLOCK_BYTES = 2 << 20


def stage(df: DataFrame, name: str, group_rows: int | None = None) -> DataFrame:
    """Write ``df`` once below ``spark.checkpoint.dir`` and read it back.

    Everything before it is computed once, and a lost executor costs nothing
    that was written.  Each call writes a new folder.  Spark writes and reads
    up to thousands of rows at once; where a row holds megabytes,
    ``group_rows`` says how many may be in memory together.
    """
    path = f"{shared_folder(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    (df.write.option("parquet.block.row.count.limit", group_rows) if group_rows else df.write).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(docs: DataFrame) -> Column:
    """Tells rows apart by their id and whole text; rows alike in both have the same key."""
    return F.sha2(F.concat_ws(":", F.coalesce(docs["doc_id"].cast("string"), F.lit("-")), F.coalesce(docs["text"], F.lit(""))), 256)


def keep_rows(docs: DataFrame, marked: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose key is ``kept`` in ``marked``, one for each key; all columns stay.

    ``marked`` has ``key`` and ``kept`` for every row of ``docs``.  Whole rows
    are compared only where a kept key repeats.
    """
    counts = marked.groupBy("key").agg(F.first("kept").alias("kept"), F.count("*").alias("n"))
    special = stage(counts.where("not kept or n > 1"), "dropped-keys")
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), row_key(docs).alias("key"))
    single = rows.join(special, "key", "left_anti")
    repeated = special.where("kept").select("key")
    if not repeated.isEmpty():
        single = single.unionByName(rows.join(repeated, "key", "left_semi").dropDuplicates(["key"]).select("row", "key"))
    return single.select("row.*")


def as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a string column; null counts as the empty text."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches, each with about BLOCK_BYTES of text, and their texts as bytes."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes.astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + BLOCK_BYTES, side="right")))
            part = batch.slice(start, stop - start)
            yield part, as_bytes(part.column(column))
            start = stop
