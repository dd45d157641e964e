"""Token ids in Arrow files of equal-length sequences.

One file per partition holds its documents' ids as one run, cut into sequences
of equal length, with a mask that tells ids from the padding of the last one.
Record batches hold equal numbers of sequences, so sequence ``n`` is row
``n % BATCH`` of batch ``n // BATCH``, read from the mapped file without a copy.
A second file lists where each document starts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crossrate.llm.bpe import Encoder, Vocabulary
from crossrate.llm.shared import stage, text_blocks
from crossrate.session import shared_folder

BATCH = 64
PLACES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


class SequenceWriter:
    """Appends ids to an Arrow file of sequences that are ``length`` ids long."""

    def __init__(self, sink, length: int, kind: pa.DataType):
        self.length, self.kind, self.left = length, kind, np.zeros(0, kind.to_pandas_dtype())
        self.schema = pa.schema([("ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.file = pa.ipc.new_file(sink, self.schema)

    def add(self, ids: np.ndarray) -> None:
        ids = np.concatenate([self.left, ids.astype(self.left.dtype)])
        size = self.length * BATCH
        full = len(ids) // size * size
        for start in range(0, full, size):
            self._write(ids[start : start + size], size)
        self.left = ids[full:]

    def _write(self, ids: np.ndarray, real: int) -> None:
        mask = np.arange(len(ids)) < real
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, mask)]
        self.file.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))

    def close(self) -> None:
        if real := len(self.left):
            self._write(np.pad(self.left, (0, -real % self.length)), real)
        self.file.close()


def write_token_files(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """Encode every whole text and write the ids in ascending order of doc_id.

    Returns the list of files: ``file, part, n_tokens``, in the order of
    ``part``.  Each document ends with ``end_id``; null and empty texts hold
    nothing else.  Rows with a null id come first, repeated rows one after
    another.  A task that is run again writes new files, and the list names
    those of the run that counted.
    """
    vocabulary = Vocabulary.from_file(tokenizer_path)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    folder = f"{shared_folder(docs.sparkSession)}/tokens-{uuid.uuid4().hex}"
    kind = pa.uint16() if len(vocabulary.tokens) <= 1 << 16 else pa.uint32()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = text_blocks(batches)
        if (first := next(blocks, None)) is None:
            return
        task = TaskContext.get()
        name = f"{task.partitionId():06d}-{task.taskAttemptId()}"
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        encoder, total = Encoder(shared.value), 0
        with store.open_output_stream(f"{path}/{name}.ids") as sink, store.open_output_stream(f"{path}/{name}.docs") as other:
            sequences, places = SequenceWriter(sink, length, kind), pa.ipc.new_file(other, PLACES)
            while first:
                part, texts = first
                ids, counts = encoder.encode(texts)
                sequences.add(np.insert(ids, np.cumsum(counts), end_id))
                starts = total + np.cumsum(counts + 1) - counts - 1
                places.write_batch(pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(starts), pa.array(counts + 1)], schema=PLACES))
                total += len(ids) + len(counts)
                first = next(blocks, None)
            sequences.close()
            places.close()
        yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{name}"], "part": [task.partitionId()], "n_tokens": [total]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stage(ordered.mapInArrow(write, "file string, part long, n_tokens long"), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document's ids from the listed files: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before it, over all files;
    ``ids`` is binary, each id a little-endian unsigned 32-bit integer.
    """
    before = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))  # one row per file
    listed = files.select("file", F.coalesce(before, F.lit(0)).alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_mapped(row["file"] + ".ids") as source, open_mapped(row["file"] + ".docs") as other:
                    yield from documents(pa.ipc.open_file(source), pa.ipc.open_file(other), row["before"])

    count = max(1, files.count())
    return (listed.repartition(count, "file")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary"))


def open_mapped(uri: str) -> pa.NativeFile:
    """A file for random access, mapped into memory where it is a local one."""
    store, path = fs.FileSystem.from_uri(uri)
    return pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path)


def read_sequence(file: str, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and mask of one sequence of a listed file, counted from 0; of a local file only its own pages are read."""
    with open_mapped(f"{file}.ids") as source:
        batch = pa.ipc.open_file(source).get_batch(number // BATCH)
        length = batch.schema.field("ids").type.list_size
        at = slice(number % BATCH * length, (number % BATCH + 1) * length)
        if at.start >= batch.num_rows * length:
            raise IndexError(f"{file} has no sequence {number}")
        ids, mask = (batch.column(c).flatten().to_numpy(zero_copy_only=False)[at] for c in ("ids", "mask"))
        return ids, mask


def documents(sequences: pa.RecordBatchFileReader, places: pa.RecordBatchFileReader, before: int) -> Iterator[pa.RecordBatch]:
    """The documents of one file, batch by batch."""
    size = sequences.schema.field("ids").type.list_size * BATCH
    for k in range(places.num_record_batches):
        batch = places.get_batch(k)
        starts, counts = (batch.column(c).to_numpy() for c in (1, 2))
        low, high = int(starts[0]), int(starts[-1] + counts[-1])
        parts = [sequences.get_batch(b).column("ids").flatten().to_numpy() for b in range(low // size, (high - 1) // size + 1)]
        ids = np.concatenate(parts)[low - low // size * size :][: high - low].astype("<u4")
        ends = np.append(0, np.cumsum(counts) * 4).astype(np.int32)
        packed = pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer(ids.view(np.uint8))])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(starts + before), batch.column(2), packed],
                                         ["doc_id", "start", "n_tokens", "ids"])
