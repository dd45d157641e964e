"""Mixing documents so that their domains' token totals match target weights.

A document belongs to every domain to some degree.  A classifier, learned from
labelled documents, gives the degrees; rates for the documents are then fitted
by projected gradient steps until the expected tokens of each domain match.
All of it is expressed with DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossrate.llm.shared import stage

WRITE_EVERY = 8  # steps between two written tables of rates, which keeps expressions short


def _words(text: Column) -> Column:
    return F.filter(F.split(F.replace(F.lower(F.coalesce(text, F.lit(""))), F.lit("\n"), F.lit(" ")), " "), lambda w: w != "")


def domain_words(docs: DataFrame, labelled: DataFrame, domains: list[str], max_rows: int = 20_000, min_count: int = 5) -> DataFrame:
    """Naive Bayes evidence of words, whatever their case: ``word, evidence``, a log likelihood for each domain.

    ``labelled`` has ``doc_id, domain``.  At most ``max_rows`` of its rows are
    used, chosen by a hash of their id, which bounds the number of words too.
    Words that stand there fewer than ``min_count`` times say nothing.
    """
    sample = (labelled.where(F.col("domain").isin(domains) & F.col("doc_id").isNotNull()).select("doc_id", "domain")
              .orderBy(F.xxhash64("doc_id"), "domain").limit(max_rows))
    found = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
             .select("domain", F.explode(_words(F.col("text"))).alias("word")))
    counts = found.groupBy("word").agg(*(F.count_if(F.col("domain") == d).alias(f"c{k}") for k, d in enumerate(domains)))
    total = sum(F.col(f"c{k}") for k in range(len(domains)))
    told = stage(counts.where(total >= min_count), "domain-words")
    *sums, size = told.agg(*(F.coalesce(F.sum(f"c{k}"), F.lit(0)) for k in range(len(domains))), F.count("*")).first()
    return told.select("word", F.array(*(F.log((F.col(f"c{k}") + 0.5) / (n + 0.5 * size)) for k, n in enumerate(sums))).alias("evidence"))


def memberships(docs: DataFrame, words: DataFrame, domains: list[str], strength: int = 30) -> DataFrame:
    """``doc_id, n_tokens, membership`` of every document; memberships are positive and sum to one.

    Evidence counts as that of ``strength`` words at most, so that long texts
    in several domains are shared between them.  Texts without a known word
    belong to all domains alike.  Rows that repeat a doc_id are one document.
    """
    rows = docs.select("doc_id", F.explode_outer(_words(F.col("text"))).alias("word"))
    sums = [F.sum(F.col("evidence")[k]).alias(f"e{k}") for k in range(len(domains))]
    each = (rows.join(F.broadcast(words), "word", "left").groupBy("doc_id")
            .agg(F.count("word").alias("n_tokens"), F.count("evidence").alias("known"), *sums))
    weight = F.least(F.lit(1.0), F.lit(strength) / F.greatest("known", F.lit(1)))
    scores = [F.coalesce(F.col(f"e{k}"), F.lit(0.0)) * weight for k in range(len(domains))]
    best = F.greatest(*scores) if len(scores) > 1 else scores[0]
    powers = [F.exp(s - best) for s in scores]
    return each.select("doc_id", "n_tokens", F.array(*(p / sum(powers) for p in powers)).alias("membership"))


def mixing_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], growth: float | None = None,
                 least: float = 0.0, steps: int = 60, tolerance: float = 1e-4) -> DataFrame:
    """How often each document should be read: ``doc_id, n_tokens, membership, rate``.

    ``targets`` gives each domain's share of the tokens; shares are scaled to
    sum to one.  ``growth`` is the size of the mixture relative to ``docs``;
    by default the smallest at which no domain shrinks.  No rate is below
    ``least``.  ``membership`` is in the order of ``targets``.

    Each step moves all rates along the gradient of the squared gaps between
    expected and target totals, every gap relative to its domain's size, and
    projects them onto the allowed range.  Only one number per domain passes
    between the steps.
    """
    domains = list(targets)
    shares = [targets[d] / sum(targets.values()) for d in domains]
    rows = stage(memberships(docs, domain_words(docs, labelled, domains), domains), "memberships")
    tokens = [F.col("n_tokens") * F.col("membership")[k] for k in range(len(domains))]
    present = [x or 0.0 for x in rows.agg(*(F.sum(t) for t in tokens)).first()]
    total = sum(present)
    if growth is None:
        growth = max((p / total / s for p, s in zip(present, shares) if s > 0), default=1.0) if total else 1.0
    rows, moves = rows.withColumn("rate", F.lit(max(least, growth))), []

    def rate() -> Column:
        """The rate after the moves since it was last written, each projected onto the allowed range."""
        now = F.col("rate")
        for move in moves:
            now = F.greatest(F.lit(least), now + sum(F.col("membership")[k] * F.lit(m) for k, m in enumerate(move)))
        return now

    for _ in range(steps if total else 0):
        now = rows.select("n_tokens", "membership", rate().alias("rate")).agg(*(F.sum(F.col("rate") * t) for t in tokens)).first()
        gaps = [(growth * total * s - n) / max(p, 1.0) for s, n, p in zip(shares, now, present)]
        if max(abs(g) * p for g, p in zip(gaps, present)) <= tolerance * growth * total:
            break
        moves.append(gaps)
        if len(moves) == WRITE_EVERY:
            rows, moves = stage(rows.withColumn("rate", rate()), "mixing-rates"), []
    return rows.withColumn("rate", rate())


def mix(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """``docs`` with every row repeated as often as its rate says; all columns stay.

    The fraction of a rate is the chance of one more copy, decided by a hash
    of the id, so that a second run gives the same rows.  Rows without a rate
    stay as they are.
    """
    chance = F.pmod(F.xxhash64(F.lit("mix"), "doc_id"), F.lit(1 << 20)) / F.lit(1 << 20)
    copies = rates.select("doc_id", (F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("int")).cast("int").alias("__copies"))
    repeated = docs.join(copies, "doc_id", "left").withColumn("__copy", F.explode(F.array_repeat(F.lit(1), F.coalesce("__copies", F.lit(1)))))
    return repeated.select(*docs.columns)
