"""Document quality from a text classifier and from what its site is like.

A classifier looks at each text alone.  The mean quality of a site, and of each
section of it, is then estimated from all their documents and drawn towards
the level above: the fewer documents, the more.  How strongly is itself
estimated from how much sites differ.  A document's score combines both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossrate.llm.shared import stage, text_blocks

UPPER = bytes(range(65, 91))
DIGITS = b"0123456789"
SIGNS = b"#$%&*@^~|<>{}[]\\/_=+"
PLAIN = b".,;:!?'\"()-"
FEATURES = 12


def features(text: bytes) -> list[float]:
    """Shares and logarithms that describe a whole text's form, independent of its language."""
    size = max(1, len(text))
    share = [1 - len(text.translate(None, group)) / size if text else 0.0 for group in (UPPER, DIGITS, SIGNS, PLAIN)]
    words = text.split()
    lines = text.split(b"\n")
    count = max(1, len(words))
    return [1.0, *share, np.log1p(len(words)), len(text) / count / 10, len(set(words)) / count, len(set(lines)) / len(lines),
            min(3.0, text.count(b"!!") / count * 3), min(3.0, text.count(b"|") / count * 3), float(count < 5)]


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; the first column is the constant."""
    weights = np.zeros(x.shape[1])
    ridge = np.eye(x.shape[1]) * penalty
    ridge[0, 0] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, x.T @ (y - p) - ridge @ weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> np.ndarray:
    """Classifier weights from at most ``max_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id, quality`` (0 or 1); rows with nulls are ignored.
    """
    sample = labels.select("doc_id", F.col("quality").cast("double").alias("quality")).dropna().orderBy(F.xxhash64("doc_id"), "quality").limit(max_rows)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches):
            yield pa.RecordBatch.from_arrays([part.column("quality"), pa.array([features(t) for t in texts], pa.list_(pa.float64()))],
                                             ["quality", "x"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("quality", "text")
            .mapInArrow(read, "quality double, x array<double>").toArrow())
    if not len(rows):
        return np.zeros(FEATURES)
    return fit_logistic(np.array(rows["x"].to_pylist()), rows["quality"].to_numpy())


def evidence(docs: DataFrame, weights: np.ndarray, site: Column, section: Column) -> DataFrame:
    """``doc_id, site, section, p``: the classifier's probability that each whole text is good."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches):
            p = 1 / (1 + np.exp(-np.clip(np.array([features(t) for t in texts]) @ weights, -12, 12)))
            yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(p)], ["doc_id", "site", "section", "p"])

    blank = F.lit("")
    rows = docs.select("doc_id", F.coalesce(site.cast("string"), blank).alias("site"), F.coalesce(section.cast("string"), blank).alias("section"), "text")
    return rows.mapInArrow(read, "doc_id long, site string, section string, p double")


def prior_strength(groups: DataFrame, mean: Column) -> float:
    """How many documents the level above counts for, from the spread of group means around ``mean``.

    ``groups`` has ``n`` and ``total``.  The spread that chance alone explains
    is taken off; groups that differ no more than that get a strong prior.
    """
    rate = F.col("total") / F.col("n")
    row = groups.agg(F.sum("n").alias("n"), F.count("*").alias("k"), F.sum(F.col("n") * F.pow(rate - mean, 2)).alias("spread"),
                     F.sum(mean * (1 - mean)).alias("chance"), F.avg(mean * (1 - mean)).alias("variance")).first()
    between = ((row["spread"] or 0) - (row["chance"] or 0)) / max(1, row["n"] or 0)
    return float(np.clip((row["variance"] or 0) / between if between > 0 else 1e4, 5, 1e4))


def score_quality(docs: DataFrame, labels: DataFrame, site: Column, section: Column, threshold: float = 0.5) -> DataFrame:
    """``doc_id, p, site_quality, section_quality, score, kept`` for every row of ``docs``.

    ``p`` judges the text alone; ``score`` moves it by how far the section's
    other documents lie above or below the corpus.  Documents scoring under
    ``threshold`` aren't kept.  Null texts count as empty; null sites and
    sections are groups of their own.  Without labels every ``p`` is one half
    and all are kept.
    """
    rows = stage(evidence(docs, train(docs, labels), site, section), "quality-evidence")
    sections = rows.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum("p").alias("total"))
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    whole = sites.agg(F.sum("total") / F.sum("n")).first()[0] or 0.5
    strength = prior_strength(sites, F.lit(whole))
    sites = sites.select("site", ((F.col("total") + strength * whole) / (F.col("n") + strength)).alias("site_quality"))
    sections = sections.join(sites, "site")
    strength = prior_strength(sections, F.col("site_quality"))

    def logit(x: Column) -> Column:
        return F.log(x / (1 - x))

    others = (F.col("total") - F.col("p") + strength * F.col("site_quality")) / (F.col("n") - 1 + strength)
    score = 1 / (1 + F.exp(-(logit(F.col("p")) + logit(F.col("section_quality")) - logit(F.lit(whole)))))
    return (rows.join(sections, ["site", "section"]).withColumn("section_quality", others).withColumn("score", score)
            .select("doc_id", "p", "site_quality", "section_quality", "score", (F.col("score") >= threshold).alias("kept")))


def drop_poor(docs: DataFrame, scored: DataFrame) -> DataFrame:
    """``docs`` without the documents that ``score_quality`` doesn't keep; all columns stay."""
    rejected = scored.groupBy("doc_id").agg(F.bool_or("kept").alias("kept")).where(~F.col("kept")).select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)
