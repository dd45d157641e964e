"""Encoding documents to token ids and back."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crossrate.llm import lexicon
from crossrate.llm.bpe import Encoder, Vocabulary
from crossrate.llm.shared import text_blocks


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Token ids of every whole text: ``doc_id, n_tokens, ids``.

    ``ids`` is binary, each id a little-endian unsigned 32-bit integer.  Words
    with a token of their own are found in a transducer that all tasks of a
    machine share; other words are merged exactly.  Null and empty texts have
    no tokens.  Rows are encoded one by one, so repeated rows and null ids
    come back as they are; columns other than doc_id and text are not read.
    """
    vocabulary = Vocabulary.from_file(tokenizer_path)
    spark = docs.sparkSession
    name = lexicon.publish(spark, lexicon.Lexicon.compile(vocabulary))
    shared = spark.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value, lexicon.mapped(name).pieces)
        for part, texts in text_blocks(batches):
            ids, counts = encoder.encode(texts)
            packed = ids.astype("<u4").view(np.uint8)
            ends = np.append(0, np.cumsum(counts) * 4).astype(np.int32)
            column = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends), pa.py_buffer(packed)])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(counts, pa.int64()), column],
                                             ["doc_id", "n_tokens", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, n_tokens long, ids binary")


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded``, the text that the ids stand for, special tokens included."""
    shared = encoded.sparkSession.sparkContext.broadcast(Vocabulary.from_file(tokenizer_path))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, packed in text_blocks(batches, "ids"):
            texts = [shared.value.decode(np.frombuffer(x, "<u4")) for x in packed]
            yield part.append_column("decoded", pa.array(texts, pa.string()))

    return encoded.mapInArrow(decode, "doc_id long, n_tokens long, ids binary, decoded string")
