"""Connected components of a graph given by its edges, in rounds that grow with the logarithm of its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsight.llm._scratch import Scratch


def connected_components(edges: DataFrame, work: Scratch, name: str) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); component is the smallest node reachable.

    Each round links a node's larger neighbours, then its smaller ones, to the smallest of
    them, until all nodes of a component point at its smallest node. A round keeps
    its edges as a table and only ever aggregates by node, so a node with very many
    edges is summed up before it is shuffled.
    """
    now = work.keep(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{name}-0")
    before, turn = None, 0
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, turn = state, turn + 1
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = work.keep(larger.where("a <> b").distinct(), f"{name}-{turn}-larger")
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a")
        linked = smaller.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )
        after = work.keep(linked.where("a <> b").distinct(), f"{name}-{turn}")
        work.drop(f"{name}-{turn - 1}", f"{name}-{turn}-larger")
        now = after
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
