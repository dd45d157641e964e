"""Groups of things that are linked, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossrate.sources.sinks import written


def connected(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a`` and ``b``): linked nodes have the same root, others don't.

    Each round lets every node point to the one with the lowest random number
    among itself and its neighbours, and goes on with the nodes pointed to.
    That leaves a share of them, so even long chains take few rounds, and a
    node with any number of neighbours is one row of a grouped minimum.
    """
    edges = written(links.where("a is not null and b is not null and a <> b").select("a", "b").distinct(), "links")
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).where("node is not null").distinct()
    steps: list[DataFrame] = []
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))

        def lot(node: str, turn: int = len(steps)):
            return F.struct(F.xxhash64(node, F.lit(turn)).alias("lot"), F.col(node).alias("node"))

        lowest = both.groupBy("a").agg(F.min(lot("b")).alias("m"))
        steps.append(written(lowest.select(F.col("a").alias("node"), F.least(F.col("m"), lot("a"))["node"].alias("next")), "steps"))
        for end in ("a", "b"):
            step = steps[-1].select(F.col("node").alias(end), F.col("next").alias(f"next_{end}"))
            edges = edges.join(step, end)
        edges = written(edges.select(F.least("next_a", "next_b").alias("a"), F.greatest("next_a", "next_b").alias("b")).where("a <> b").distinct(), "links")
    roots = None
    for step in reversed(steps):
        if roots is None:
            roots = step.withColumnRenamed("next", "root")
        else:
            later = roots.select(F.col("node").alias("next"), "root")
            roots = written(step.join(later, "next", "left").select("node", F.coalesce("root", "next").alias("root")), "roots")
    if roots is None:
        return nodes.withColumn("root", F.col("node"))
    return nodes.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"))
