"""The corpus operators applied to the tables of one folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crossrate.llm import (embedding_dedup, encoding, exact_dedup, language, lexical_search, line_dedup, mixing, quality, secrets,
                           simhash, token_files, toxicity)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def word_token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    path = tokenizer("word_bpe_49k.json")
    decoded = encoding.decode_documents(encoding.encode_documents(table(spark, root, "documents"), path), path)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


def token_file_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place and checksum of every document's ids, as read back from the written token files."""
    files = token_files.write_token_files(table(spark, root, "documents"), tokenizer("byte_bpe_50k.json"))
    return token_files.read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def unshared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that at least ten documents share."""
    docs = table(spark, root, "documents")
    kept = line_dedup.drop_frequent_lines(docs, line_dedup.build_index(docs, min_docs=10, min_chars=1))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    found = simhash.group_near_copies(table(spark, root, "documents"), shingle=3, distance=3)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def exact_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of equal texts of every document, and which of them stays."""
    return exact_dedup.group_copies(table(spark, root, "documents"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts by kind and all places."""
    docs = table(spark, root, "documents")
    found = secrets.secrets_by_document(docs, secrets.scan_unseen(docs))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    places = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *(count(kind) for kind, _, _ in secrets.RULES), F.sha2(F.encode(places, "UTF-8"), 256).alias("base_sha256"), places.alias("spans"))


LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}


def labelled_languages(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The labelled documents with their language as the domain."""
    return docs.select("doc_id", F.col("lang").alias("domain")).join(labels.select("doc_id"), "doc_id", "left_semi")


def language_mixing_rates(spark: SparkSession, root: str) -> DataFrame:
    """How often to read every document so that tokens are shared between languages as LANGUAGE_WEIGHTS says."""
    docs = table(spark, root, "documents")
    return mixing.mixing_rates(docs, labelled_languages(docs, table(spark, root, "labels")), LANGUAGE_WEIGHTS)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, with its source as the site and the source's languages as sections."""
    return quality.score_quality(table(spark, root, "documents"), table(spark, root, "labels"), F.col("source"), F.col("lang"))


def held_out() -> Column:
    """A quarter of the documents, by their ids, that models don't learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of the known ones."""
    docs = table(spark, root, "documents")
    model = language.learn(docs.where(~held_out()), F.col("lang"), tokenizer("byte_bpe_50k.json"))
    return language.predict_language(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    index = lexical_search.build_index(table(spark, root, "documents"))
    return lexical_search.search(index, table(spark, root, "benchmark"), k=50)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; labels of a quarter of the ids are held out of the learning."""
    docs = table(spark, root, "documents")
    model = toxicity.learn(docs, table(spark, root, "labels").where(~held_out()))
    return toxicity.score_toxicity(docs, model, threshold=0.3).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def near_vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Links and group of near-equal embeddings of every vector."""
    return embedding_dedup.group_near_vectors(table(spark, root, "embeddings"), similarity=0.95)
