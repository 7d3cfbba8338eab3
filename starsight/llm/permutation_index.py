"""Approximate nearest neighbours with a permutation index.

Every vector is described by its nearest pivots in order. Each pivot has an
inverted file of the vectors that list it, with the place at which they do; a
query reads the files of its own pivots and adds up how far the places differ,
which ranks all vectors by Spearman's footrule distance. The closest share of
each block is then ranked again by the exact inner product.

Only the pivots come from a bounded sample; every vector is indexed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsight.llm._scratch import Scratch
from starsight.llm.vector_blocks import Best, pack, search

PIVOTS = 256  # size of the sample that serves as pivots
PREFIX = 128  # nearest pivots that describe a vector
RERANK_SHARE = 0.2  # of each block, by footrule distance
RERANK_LEAST = 400  # vectors of a block that are always ranked again


class PermutationIndex:
    """Pivot inverted files over one block of vectors.

    Vectors get one more component that makes all lengths equal to ``longest``
    (zero for queries), so the nearest direction is the largest inner product.
    """

    def __init__(self, ids: np.ndarray, matrix: np.ndarray, pivots: np.ndarray, longest: float):
        self.ids, self.matrix, self.pivots = ids, matrix, pivots
        self.prefix = min(PREFIX, len(pivots))
        rest = np.sqrt(np.maximum(longest**2 - (matrix**2).sum(axis=1), 0))
        order = self._nearest(np.column_stack([matrix, rest]))
        # Half of all vectors list any pivot, so a file has a place for each; those that don't list it come last.
        self.files = np.full((len(pivots), len(matrix)), self.prefix, dtype=np.uint16)
        self.files[order, np.arange(len(matrix))[:, None]] = np.arange(self.prefix, dtype=np.uint16)

    def _nearest(self, rows: np.ndarray) -> np.ndarray:
        return np.argsort(-(rows @ self.pivots.T), axis=1, kind="stable")[:, : self.prefix]

    def search(self, queries: np.ndarray, best: Best, own: np.ndarray) -> None:
        take = min(len(self.ids), max(RERANK_LEAST, int(RERANK_SHARE * len(self.ids))))
        orders = self._nearest(np.column_stack([queries, np.zeros(len(queries))]))
        places = np.arange(self.prefix, dtype=np.uint16)[:, None]
        for q, order in enumerate(orders):
            # Footrule distance = 2 * (sum of the later places) - prefix * (prefix - 1); the sum is at most prefix ** 2.
            later = np.maximum(self.files[order], places).sum(axis=0, dtype=np.uint16)
            near = np.argpartition(later, take - 1)[:take]
            near = near[near != own[q]]
            score = np.einsum("ij,j->i", self.matrix[near], queries[q])
            best.add(np.array([q]), self.ids[near][None, :], score[None, :])


def nearest_neighbours(vectors: DataFrame, k: int = 20, every: int = 20) -> DataFrame:
    """The ``k`` nearest vectors found for each query: (query_id, rank, vec_id, score).

    Nearness is the inner product. ``vectors`` has vec_id and embedding; rows
    whose vec_id is divisible by ``every`` are the queries, every other row is a
    candidate. Ties go to the smaller vec_id, rows without one last. Null and zero
    vectors and vectors with a null or non-finite component take no part; only
    vectors of equal length meet. An empty table gives an empty result.
    """
    work = Scratch(vectors.sparkSession)
    blocks = work.keep(pack(vectors, every, allow_zero=False), "blocks")
    usable = vectors.where(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    ).select("embedding", F.size("embedding").alias("dim"))
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))
    longest = {r.dim: r.longest for r in usable.groupBy("dim").agg(F.max(norm).alias("longest")).collect()}
    sample = {
        dim: [r.embedding for r in usable.where(F.col("dim") == dim).orderBy(F.xxhash64("embedding")).limit(PIVOTS).collect()]
        for dim in longest
    }
    pivots = {}
    for dim, rows in sample.items():
        chosen = np.unique(np.array(rows, dtype=np.float64), axis=0)
        chosen /= np.linalg.norm(chosen, axis=1, keepdims=True)
        pivots[dim] = np.column_stack([chosen, np.zeros(len(chosen))])

    def prepare(ids: np.ndarray, matrix: np.ndarray):
        dim = matrix.shape[1]
        return PermutationIndex(ids, matrix, pivots[dim], longest[dim]).search

    return search(blocks, k, prepare)


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings found for every twentieth embedding."""
    return nearest_neighbours(spark.read.parquet(f"{root}/embeddings.parquet"))
