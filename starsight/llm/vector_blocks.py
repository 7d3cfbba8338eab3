"""Vectors packed into blocks, and block-by-block search of a query set against all of them.

A block is one row holding up to ``BLOCK_ROWS`` vectors of one length as
binary arrays, so a search compares whole blocks with numpy instead of
joining row pairs. Every (query block, vector block) pair is searched once;
the best results of each query are merged while a task moves through its
pairs and once more across tasks. Memory per task is bounded by two blocks
and ``k`` results a query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8192
NO_ID = np.iinfo(np.int64).max  # stands for a null id inside blocks: ties go to any other id first
BLOCK_SCHEMA = "block string, dim int, ids binary, vectors binary, queries binary"
FOUND_SCHEMA = "query_row string, query_id long, vec_id long, score double"


def pack(vectors: DataFrame, every: int, allow_zero: bool, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Blocks of ``vectors`` (vec_id, embedding); ``queries`` holds the positions of ids divisible by ``every``.

    Null vectors and vectors with a null or non-finite component are left out,
    and zero vectors unless ``allow_zero``.
    """

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        part, made = TaskContext.get().partitionId(), 0
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def block(dim: int) -> pd.DataFrame:
            nonlocal made
            ids = np.concatenate([i for i, _ in held[dim]])
            matrix = np.concatenate([m for _, m in held.pop(dim)])
            made += 1
            asked = np.flatnonzero((ids % every == 0) & (ids != NO_ID)).astype(np.int64)
            row = (f"{part}-{made}", dim, ids.tobytes(), matrix.tobytes(), asked.tobytes())
            return pd.DataFrame([row], columns=["block", "dim", "ids", "vectors", "queries"]).astype({"block": object})

        for batch in batches:
            batch = batch[batch.embedding.notna()]
            sizes = batch.embedding.map(len).to_numpy(dtype=np.int64)
            for dim in np.unique(sizes[sizes > 0]):
                rows = batch[sizes == dim]
                matrix = np.stack([np.asarray(v, dtype=np.float64) for v in rows.embedding])
                ids = np.array([NO_ID if pd.isna(i) else int(i) for i in rows.vec_id.astype(object)], dtype=np.int64)
                good = np.isfinite(matrix).all(axis=1)
                if not allow_zero:
                    good &= matrix.any(axis=1)
                for at in range(0, int(good.sum()), block_rows):
                    held.setdefault(int(dim), []).append(
                        (ids[good][at : at + block_rows], matrix[good][at : at + block_rows])
                    )
                    if sum(len(i) for i, _ in held[int(dim)]) >= block_rows:
                        yield block(int(dim))
        for dim in list(held):
            yield block(dim)

    return vectors.select("vec_id", "embedding").mapInPandas(blocks, BLOCK_SCHEMA)


class Best:
    """The ``k`` best results so far of each query of a block: highest score first, ties to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.score = np.full((queries, k), -np.inf)
        self.ids = np.full((queries, k), NO_ID, dtype=np.int64)

    @property
    def worst(self) -> np.ndarray:
        """Each query's current k-th score: what a new result has to reach."""
        return self.score[:, -1]

    def add(self, rows: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        """Merge ``score`` (one row per entry of ``rows``; -inf: no result) of the vectors ``ids``."""
        use = (score >= self.worst[rows, None]) & (score > -np.inf)
        keep = use.any(axis=1)
        if not keep.any():
            return
        rows, score = rows[keep], np.where(use[keep], score[keep], -np.inf)
        ids = np.broadcast_to(ids, (len(keep), ids.shape[-1]))[keep]
        if score.shape[1] > 4 * self.k:  # ties at the cut must all stay for the exact sort below
            cut = np.partition(score, -self.k, axis=1)[:, -self.k]
            width = int((score >= cut[:, None]).sum(axis=1).max())
            part = np.argpartition(-score, min(width, score.shape[1] - 1), axis=1)[:, :width]
            score, ids = np.take_along_axis(score, part, 1), np.take_along_axis(ids, part, 1)
        score = np.concatenate([self.score[rows], score], axis=1)
        ids = np.concatenate([self.ids[rows], ids], axis=1)
        order = np.lexsort((ids, -score), axis=1)[:, : self.k]
        self.score[rows] = np.take_along_axis(score, order, 1)
        self.ids[rows] = np.take_along_axis(ids, order, 1)


def search(
    blocks: DataFrame,
    k: int,
    searcher: Callable[[np.ndarray, np.ndarray], Callable[[np.ndarray, Best, np.ndarray], None]],
) -> DataFrame:
    """The ``k`` best vectors of every query: (query_id, rank, vec_id, score).

    ``searcher(ids, matrix)`` prepares one vector block and returns a function
    that adds its results for a query matrix to a :class:`Best`; its last
    argument has each query's own position in the block, or -1.
    """
    asked = blocks.where(F.length("queries") > 0).select(
        *[F.col(c).alias(f"q_{c}") for c in ("block", "dim", "ids", "vectors", "queries")]
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, best, queries, ids, at = None, None, None, None, None
        prepared: tuple[str, Callable] | None = None

        def found() -> pd.DataFrame:
            row, col = np.nonzero(best.score > -np.inf)
            got = best.ids[row, col]
            return pd.DataFrame(
                {
                    "query_row": [f"{current}:{at[r]}" for r in row],
                    "query_id": ids[row],
                    "vec_id": pd.array(np.where(got == NO_ID, 0, got), dtype="Int64").copy(),
                    "score": best.score[row, col],
                }
            ).assign(vec_id=lambda x: x.vec_id.mask(got == NO_ID)).astype({"query_row": object})

        for batch in batches:
            for pair in batch.itertuples(index=False):
                if pair.q_dim != pair.dim:
                    continue
                if pair.q_block != current:
                    if current is not None:
                        yield found()
                    current, at = pair.q_block, np.frombuffer(pair.q_queries, dtype=np.int64)
                    queries = np.frombuffer(pair.q_vectors).reshape(-1, pair.q_dim)[at]
                    ids, best = np.frombuffer(pair.q_ids, dtype=np.int64)[at], Best(len(at), k)
                if prepared is None or prepared[0] != pair.block:
                    matrix = np.frombuffer(pair.vectors).reshape(-1, pair.dim)
                    prepared = (pair.block, searcher(np.frombuffer(pair.ids, dtype=np.int64), matrix))
                prepared[1](queries, best, at if pair.block == current else np.full(len(at), -1))
        if current is not None:
            yield found()

    found = asked.crossJoin(blocks.drop("queries")).mapInPandas(compare, FOUND_SCHEMA)
    ranked = Window.partitionBy("query_row").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"))
    return (
        found.withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
