"""Secrets in texts, found once per distinct content.

Every version of every text is addressed by its content's digest.  A ledger
keeps what each version of the rules found in each content, so that a run
scans only contents that its rules haven't seen, and findings are joined back
to all documents that hold the content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossrate.llm.shared import stage

RULES_VERSION = "1"
# Kind, pattern, and the capturing group that must be 6 characters or longer.
# Runs that are too short can't be part of a longer match, so the patterns of
# the other two kinds ask for the full length themselves.
RULES = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2),
    ("access", r"AKIA[A-Z0-9]{16,}", None),
    ("hex", r"[0-9a-f]{24,}", None),
)
LEDGER = "blob string, rules string, spans array<struct<start:int,rank:int,end:int>>"


def _spans(text: Column, rank: int) -> Column:
    """(start, rank, end) of every match of a rule, in code points.

    Splitting a text at the matches leaves the gaps between them; lengths of
    gaps and matches add up to the positions.
    """
    _, pattern, group = RULES[rank]
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group or 0))
    parts = F.arrays_zip(F.slice(F.split(text, pattern, -1), 1, F.size(whole)).alias("gap"), whole.alias("whole"), value.alias("value"))
    none = F.array().cast("array<struct<start:int,rank:int,end:int>>")

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["whole"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"))
        kept = F.when(F.length(part["value"]) >= 6, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda state: state["spans"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def _blob(text: Column) -> Column:
    return F.sha2(F.encode(F.coalesce(text, F.lit("")), "UTF-8"), 256)


def scan_unseen(docs: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """Scan every content that ``ledger`` doesn't hold for the present rules.

    Returns the new rows of the ledger, written once: ``blob, rules, spans``.
    Contents without secrets get a row too, so that they aren't scanned again.
    Null texts count as empty.
    """
    blobs = docs.select(_blob(F.col("text")).alias("blob"), "text").groupBy("blob").agg(F.any_value("text").alias("text"))
    if ledger is not None:
        blobs = blobs.join(ledger.where(F.col("rules") == RULES_VERSION).select("blob"), "blob", "left_anti")
    spans = F.sort_array(F.concat(*(_spans(F.coalesce("text", F.lit("")), k) for k in range(len(RULES)))))
    return stage(blobs.select("blob", F.lit(RULES_VERSION).alias("rules"), spans.alias("spans")), "secret-ledger")


def secrets_by_document(docs: DataFrame, ledger: DataFrame) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs``, from the ledger; spans are in order of start, then of kind.

    Repeated rows and null ids come back as they are.
    """
    known = ledger.where((F.col("rules") == RULES_VERSION) & (F.size("spans") > 0)).select("blob", "spans")
    rows = docs.select("doc_id", _blob(F.col("text")).alias("blob"))
    named = F.transform(F.coalesce("spans", F.array().cast("array<struct<start:int,rank:int,end:int>>")), lambda s: F.struct(
        F.element_at(F.array(*(F.lit(kind) for kind, _, _ in RULES)), s["rank"] + 1).alias("kind"), s["start"], s["end"]))
    return rows.join(known, "blob", "left").select("doc_id", named.alias("spans"))
