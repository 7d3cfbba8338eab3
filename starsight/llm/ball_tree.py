"""Exact top-k inner-product search with one ball tree per block of vectors.

Each block's vectors are split recursively into balls (centre, radius). For a
query q, no vector in a ball can score above ``q . centre + |q| * radius``, so
nodes are visited in the order of that bound and a node is skipped for every
query whose current k-th score it cannot reach. The k-th scores carry over from
block to block, so later trees are pruned by what earlier ones have found.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsight.llm._scratch import Scratch
from starsight.llm.vector_blocks import Best, pack, search

LEAF_ROWS = 128


class BallTree:
    """Balls over the rows of ``matrix``; nodes are (rows, centre, radius, children)."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray):
        self.ids, self.matrix, self.nodes = ids, matrix, []
        self._grow(np.arange(len(matrix)))

    def _grow(self, rows: np.ndarray) -> int:
        points = self.matrix[rows]
        centre = points.mean(axis=0)
        far = np.linalg.norm(points - centre, axis=1)
        at = len(self.nodes)
        self.nodes.append(None)
        children: tuple[int, ...] = ()
        if len(rows) > LEAF_ROWS and far.max() > 0:
            one = points[far.argmax()]
            other = points[np.linalg.norm(points - one, axis=1).argmax()]
            order = np.argsort(points @ (other - one), kind="stable")
            half = len(rows) // 2
            children = (self._grow(rows[order[:half]]), self._grow(rows[order[half:]]))
        self.nodes[at] = (rows, centre, float(far.max()), children)
        return at

    def search(self, queries: np.ndarray, best: Best, own: np.ndarray) -> None:
        """Add this tree's results; ``own`` is the row that is the query itself, or -1."""
        length = np.linalg.norm(queries, axis=1)
        slack = 1e-9 * (1 + length)  # rounding never prunes a tie

        def bound(node: int, active: np.ndarray) -> np.ndarray:
            _, centre, radius, _ = self.nodes[node]
            return queries[active] @ centre + length[active] * radius * (1 + 1e-9) + slack[active]

        everyone = np.arange(len(queries))
        waiting = [(-float(bound(0, everyone).max(initial=-np.inf)), 0, everyone)]
        while waiting:
            _, node, active = heapq.heappop(waiting)
            active = active[bound(node, active) >= best.worst[active]]
            if not len(active):
                continue
            rows, _, _, children = self.nodes[node]
            for child in children:
                heapq.heappush(waiting, (-float(bound(child, active).max()), child, active))
            if not children:
                score = queries[active] @ self.matrix[rows].T
                score[own[active][:, None] == rows[None, :]] = -np.inf
                best.add(active, self.ids[rows], score)


def exact_top_k(vectors: DataFrame, k: int = 20, every: int = 20) -> DataFrame:
    """The ``k`` vectors of highest inner product for each query: (query_id, rank, vec_id, score).

    ``vectors`` has vec_id and embedding; rows whose vec_id is divisible by
    ``every`` are the queries, every other row is a candidate. Ties go to the
    smaller vec_id, rows without one last. Null vectors and vectors with a null or
    non-finite component take no part; only vectors of equal length meet. A
    repeated row is a row of its own. An empty table gives an empty result.
    """
    work = Scratch(vectors.sparkSession)
    blocks = work.keep(pack(vectors, every, allow_zero=True), "blocks")
    return search(blocks, k, lambda ids, matrix: BallTree(ids, matrix).search)


def quantised_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Top 20 by integer inner product, with each vector component x stored as floor(64 x)."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double"))
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").where(finite)  # floor() would hide what isn't finite
    found = exact_top_k(vectors.select("vec_id", steps.alias("embedding")))
    return found.withColumn("score", F.col("score").cast("long"))
