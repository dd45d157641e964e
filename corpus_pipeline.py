"""From raw documents to token ids: the corpus operators one after another.

Each stage takes the documents that its predecessor kept, written and read
again, and returns documents with the same columns; the last returns tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossrate.llm import encoding, exact_dedup, mixing, quality, queries, simhash
from crossrate.llm.shared import stage


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier and their source's record speak for."""
    labels = queries.table(spark, sf_dir, "labels")
    return quality.drop_poor(docs, quality.score_quality(docs, labels, F.col("source"), F.col("lang")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_copies(docs, shingle=3, distance=3)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of languages with too few tokens repeated; every document stays at least once."""
    labelled = queries.labelled_languages(docs, queries.table(spark, sf_dir, "labels"))
    return mixing.mix(docs, mixing.mixing_rates(docs, labelled, queries.LANGUAGE_WEIGHTS, least=1.0))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    path = queries.tokenizer("word_bpe_49k.json")
    return encoding.decode_documents(encoding.encode_documents(docs, path), path)


STAGES = [
    ("quality", drop_poor_documents),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mixing", mix_languages),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
