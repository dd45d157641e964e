"""Toxicity from matched clauses, by a grammar of small weighted machines.

Each machine follows one thing through a clause: insults, threats, who is
meant, negation, reported speech.  They are composed into one machine whose
output for an insult depends on what came before it, so that a clause counts
rather than a word alone.  Insults and their weights are learned from labels,
as whole words or as common beginnings of words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossrate.llm.quality import fit_logistic
from crossrate.llm.shared import text_blocks

CLAUSE = re.compile(rb"[.!?;\n]+")
SIGNS = bytes.maketrans(b".,;:!?\"()[]|*", b" " * 13)
BEGINNINGS = (4, 5)  # bytes

INSULT, THREAT, TARGET, NEGATION, REPORT, WORD = range(6)
# Words of each class in English, German, French and Spanish.
CLASSES = {
    THREAT: "kill hurt shoot stab destroy töten umbringen erschießen tuer frapper détruire matar golpear disparar",
    TARGET: "you your yours u du dich dir euch ihr tu toi te vous ti usted ustedes vosotros",
    NEGATION: "not never no isn't aren't nicht kein keine nie pas jamais nunca jamás",
    REPORT: "said says called quoted wrote sagte schrieb nannte dit écrit dijo escribió llamó",
}
WORD_CLASS = {word.encode(): kind for kind, words in CLASSES.items() for word in words.split()}

# A machine maps (state, class) to (next state, factor on the word's weight, weight added); others leave it as it is.
# In this order: insults that pile up, insults after a target, negated ones, reported ones, and threats that name a target.
MACHINES = (
    {(0, INSULT): (1, 1, 0), (1, INSULT): (1, 1.5, 0)},
    {(0, TARGET): (1, 1, 0), (1, INSULT): (1, 1.5, 0)},
    {(0, NEGATION): (1, 1, 0), (1, INSULT): (0, 0.5, 0), (1, THREAT): (0, 1, 0)},
    {(0, REPORT): (1, 1, 0), (1, INSULT): (1, 0.6, 0)},
    {(0, THREAT): (1, 1, 0), (1, NEGATION): (0, 1, 0), (1, TARGET): (0, 1, 2)},
)


def compose(machines) -> dict[tuple, tuple]:
    """One machine that runs all the given ones side by side: factors multiply, added weights add up."""
    start = (0,) * len(machines)
    table, left = {}, [start]
    while left:
        state = left.pop()
        if (state, WORD) in table:
            continue
        for kind in range(6):
            moves = [m.get((s, kind), (s, 1, 0)) for m, s in zip(machines, state)]
            table[state, kind] = (tuple(m[0] for m in moves), float(np.prod([m[1] for m in moves])), sum(m[2] for m in moves))
            left.append(table[state, kind][0])
    return table


GRAMMAR = compose(MACHINES)


@dataclass
class ToxicityModel:
    """Weights of insulting words and beginnings, and how a text's total becomes a probability."""

    words: dict[bytes, float]
    beginnings: dict[bytes, float]
    curve: np.ndarray

    def weight(self, word: bytes) -> float:
        return max(self.words.get(word, 0.0), *(self.beginnings.get(word[:n], 0.0) for n in BEGINNINGS if len(word) > n), 0.0)

    def clause(self, words: list[bytes]) -> float:
        """Weight of one clause, read from left to right."""
        state, total = (0,) * len(MACHINES), 0.0
        for word in words:
            weight = self.weight(word)
            kind = INSULT if weight else WORD_CLASS.get(word, WORD)
            state, factor, added = GRAMMAR[state, kind]
            total += weight * factor + added
        return total

    def total(self, text: bytes) -> float:
        """Weight of all clauses of a whole text."""
        text = text.lower()
        words = set(text.translate(SIGNS).split())
        if words.isdisjoint(self.words) and words.isdisjoint(WORD_THREATS) and not any(
                not self.beginnings.keys().isdisjoint({w[:n] for w in words if len(w) > n}) for n in BEGINNINGS):
            return 0.0
        return sum(self.clause(c.translate(SIGNS).split()) for c in CLAUSE.split(text))

    def score(self, totals: np.ndarray) -> np.ndarray:
        x = np.stack([np.ones(len(totals)), np.log1p(totals), totals > 0], 1)
        return 1 / (1 + np.exp(-np.clip(x @ self.curve, -30, 30)))


WORD_THREATS = {w for w, kind in WORD_CLASS.items() if kind == THREAT}


def _terms(text: bytes) -> set[bytes]:
    """Words of a text and their beginnings, which end in ``*``."""
    words = set(text.lower().translate(SIGNS).split())
    return words | {w[:n] + b"*" for w in words for n in BEGINNINGS if len(w) > n}


def learn(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> ToxicityModel:
    """Learn from at most ``max_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id, toxic`` (0 or 1); rows with nulls are ignored.  A
    term is an insult if it stands in toxic documents far more often than in
    others, and after several different words, so that phrases which copies
    repeat don't count.  All such terms are kept; the labelled rows bound their number.
    """
    sample = (labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna()
              .orderBy(F.xxhash64("doc_id"), "toxic").limit(max_rows))
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("toxic", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches):
            found = Counter((t, y) for y, text in zip(part.column("toxic").to_pylist(), texts) for t in _terms(text))
            yield pa.RecordBatch.from_pydict({"term": pa.array([t for t, _ in found], pa.binary()),
                                              "toxic": pa.array([n * y for (_, y), n in found.items()], pa.int64()),
                                              "other": pa.array([n * (1 - y) for (_, y), n in found.items()], pa.int64())})

    sizes = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    toxic, other = sizes.get(1, 0) + 1, sizes.get(0, 0) + 1
    weight = F.log((F.col("toxic") + 0.5) / toxic) - F.log((F.col("other") + 0.5) / other)
    counts = (rows.mapInArrow(count, "term binary, toxic long, other long").groupBy("term")
              .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).withColumn("weight", weight))
    found = counts.where("toxic >= 3 and weight >= 3.5")
    terms = {bytes(r.term): r.weight for r in found.collect()}

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_blocks(batches):
            seen = set()
            for text in texts:
                words = text.lower().translate(SIGNS).split()
                for before, word in zip([b"", *words], words):
                    seen.update((t, before) for t in (word, *(word[:n] + b"*" for n in BEGINNINGS if len(word) > n)) if t in terms)
            yield pa.RecordBatch.from_pydict({k: pa.array([x[i] for x in seen], pa.binary()) for i, k in enumerate(("term", "before"))})

    varied = (rows.where("toxic = 1").select("text").mapInArrow(contexts, "term binary, before binary").distinct()
              .groupBy("term").count().where("count >= 3").collect())
    kept = {bytes(r.term): terms[bytes(r.term)] for r in varied}
    model = ToxicityModel({t: w for t, w in kept.items() if not t.endswith(b"*")},
                          {t[:-1]: w for t, w in kept.items() if t.endswith(b"*")}, np.array([-3.0, 1.0, 0.0]))

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches):
            yield pa.RecordBatch.from_arrays([part.column("toxic"), pa.array([model.total(t) for t in texts], pa.float64())], ["toxic", "total"])

    fit = rows.mapInArrow(totals, "toxic int, total double").toArrow()
    if len(sizes) == 2:
        total = fit["total"].to_numpy()
        model.curve = fit_logistic(np.stack([np.ones(len(total)), np.log1p(total), total > 0], 1), fit["toxic"].to_numpy().astype(float))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs``, from its whole text alone.

    ``predicted`` is 1 from ``threshold`` on.  Null texts count as empty and
    score as texts without any match.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches):
            found = shared.value.score(np.array([shared.value.total(t) for t in texts]))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found), pa.array((found >= threshold).astype(np.int32))],
                                             ["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, predicted int")
