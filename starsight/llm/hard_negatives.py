"""Hard negatives for contrastive training, mined by a vertical scan of the vectors.

An anchor's positives are its best rows of the same label. For each of them, hard
negatives are the best rows of other labels that score between ``LOWEST`` and ``HIGHEST`` percent of the
positive: close enough to be hard, far enough not to be unlabelled positives.

Blocks hold their vectors by column. An anchor reads columns in the order of its own largest
components, since those decide most. What the columns not yet read can still add lies between
bounds from each column's smallest and largest value. A row leaves as soon as these bounds put it behind enough
others or outside of every window, so most columns are read for few rows only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsight.llm._scratch import Scratch

POSITIVES = 5  # of an anchor
NEGATIVES = 3  # of a positive
LOWEST, HIGHEST = 50, 95  # percent of the positive's score
EVERY = 50  # ids divisible by it are anchors
BLOCK_ROWS = 4096
COLUMNS = 4  # read between two looks at the bounds
ROUNDING = 1e-12  # of the largest possible score, by which sums in different order may differ
BLOCK = "dim int, rows binary, ids binary, labels binary, vectors binary, positives binary"


def _pack(rows: DataFrame) -> DataFrame:
    """Blocks of rows (row, vec_id, label, embedding, positives) with vectors of one length."""

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dim, some in batch.groupby(batch.embedding.map(len)):
                for at in range(0, len(some), BLOCK_ROWS):
                    part = some.iloc[at : at + BLOCK_ROWS]
                    held = [part[c].to_numpy(dtype=np.int64).tobytes() for c in ("row", "vec_id", "label")]
                    held += [np.stack(part[c]).astype(np.float64).tobytes() for c in ("embedding", "positives")]
                    yield pd.DataFrame([[dim, *held]], columns=[c.split()[0] for c in BLOCK.split(", ")])

    return rows.select("row", "vec_id", "label", "embedding", "positives").mapInPandas(blocks, BLOCK)


class Block:
    """Vectors by column, with each column's smallest and largest value."""

    def __init__(self, dim: int, rows: bytes, ids: bytes, labels: bytes, vectors: bytes):
        self.rows, self.ids, self.labels = (np.frombuffer(x, dtype=np.int64) for x in (rows, ids, labels))
        self.columns = np.ascontiguousarray(np.frombuffer(vectors).reshape(-1, dim).T)
        self.low, self.high = self.columns.min(axis=1), self.columns.max(axis=1)

    def scan(self, anchor: np.ndarray, left: np.ndarray, wanted: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The rows among ``left`` that stay, with their scores.

        ``wanted(least, most)`` says for which rows the bounds of their scores leave a chance.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort(np.stack([anchor * self.low, anchor * self.high])[:, order], axis=0)
        slack = ROUNDING * np.abs(ends).max(axis=0).sum()
        below, above = np.zeros((2, len(order) + 1))
        below[:-1], above[:-1] = np.cumsum(ends[:, ::-1], axis=1)[:, ::-1]
        score = np.zeros(len(left))
        for at in range(0, len(order), COLUMNS):
            for column in order[at : at + COLUMNS]:
                score += anchor[column] * self.columns[column, left]
            end = min(at + COLUMNS, len(order))
            keep = wanted(score + (below[end] - slack), score + (above[end] + slack))
            if not keep.all():
                left, score = left[keep], score[keep]
            if not len(left):
                break
        return left, score


def _least_of_best(scores: np.ndarray, k: int) -> float:
    """The k-th highest score, or no bound with fewer."""
    return np.partition(scores, -k)[-k] if len(scores) >= k else -np.inf


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> list[tuple[float, int]]:
    """The k best as (-score, id): highest score first, then the smallest id."""
    order = np.lexsort((ids, -scores))[:k]
    return list(zip((-scores[order]).tolist(), ids[order].tolist(), strict=True))


def _positives(block: Block, anchor: np.ndarray, row: int, label: int, known: list, _: np.ndarray) -> None:
    """Merge the best other rows of the anchor's label into ``known[0]``."""
    floor = -known[0][-1][0] if len(known[0]) == POSITIVES else -np.inf
    same = np.flatnonzero((block.labels == label) & (block.rows != row))
    left, score = block.scan(anchor, same, lambda least, most: most >= max(floor, _least_of_best(least, POSITIVES)))
    known[0] = sorted(known[0] + _best(block.ids[left], score, POSITIVES))[:POSITIVES]


def _negatives(block: Block, anchor: np.ndarray, row: int, label: int, known: list, positives: np.ndarray) -> None:
    """Merge the best rows of other labels within the window of each positive into its place of ``known``."""
    windows = [(LOWEST * p, HIGHEST * p) for p in positives.tolist()]
    floors = [-100 * found[-1][0] if len(found) == NEGATIVES else -np.inf for found in known[: len(windows)]]

    def wanted(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        least, most = 100 * least, 100 * most
        keep = np.zeros(len(least), dtype=bool)
        for (low, high), floor in zip(windows, floors, strict=True):
            inside = least[(least >= low) & (most <= high)]
            keep |= (most >= max(low, floor, _least_of_best(inside, NEGATIVES))) & (least <= high)
        return keep

    left, score = block.scan(anchor, np.flatnonzero(block.labels != label), wanted)
    for place, (low, high) in enumerate(windows):
        within = (100 * score >= low) & (100 * score <= high)
        if within.any():
            known[place] = sorted(known[place] + _best(block.ids[left[within]], score[within], NEGATIVES))[:NEGATIVES]


def _search(anchors: DataFrame, blocks: DataFrame, places: int, merge: Callable) -> DataFrame:
    """(row, place, found_id, score): what ``merge`` finds for each anchor, block by block.

    Results move on from block to block within a task, so later blocks start with
    the scores to beat. Each task still reports its own best.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, known, rows, block, of = None, [], [], None, None

        def found() -> pd.DataFrame:
            out = [(row, n, i, -s) for row, places in zip(rows, known, strict=True) for n, best in enumerate(places) for s, i in best]
            return pd.DataFrame(out, columns=["row", "place", "found_id", "score"])

        for batch in batches:
            for pair in batch.itertuples(index=False):
                if pair.a_dim != pair.dim:
                    continue
                if pair.a_rows != current:
                    yield found()
                    current, rows = pair.a_rows, np.frombuffer(pair.a_rows, dtype=np.int64).tolist()
                    known = [[[] for _ in range(places)] for _ in rows]
                    vectors = np.frombuffer(pair.a_vectors).reshape(len(rows), -1)
                    labels = np.frombuffer(pair.a_labels, dtype=np.int64).tolist()
                    positives = np.frombuffer(pair.a_positives).reshape(len(rows), -1)
                if pair.rows != of:
                    of, block = pair.rows, Block(pair.dim, pair.rows, pair.ids, pair.labels, pair.vectors)
                for n, row in enumerate(rows):
                    scores = positives[n][np.isfinite(positives[n])]
                    merge(block, vectors[n], row, labels[n], known[n], scores)
        yield found()

    asked = anchors.select(*[F.col(c).alias(f"a_{c}") for c in ("dim", "rows", "labels", "vectors", "positives")])
    return asked.crossJoin(blocks.drop("positives")).mapInPandas(compare, "row long, place int, found_id long, score double")


def mine_hard_negatives(vectors: DataFrame, every: int = EVERY) -> DataFrame:
    """Hard negatives of each anchor and positive: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``vectors`` has vec_id, embedding and a whole number as label; rows whose vec_id is divisible by
    ``every`` are anchors. Scores are inner products, ties go to the smaller vec_id. Rows with a null vec_id, label or vector,
    an empty vector, or a null or non-finite component take no part. Vectors of different lengths are not
    compared. Repeated rows each count, also as anchors of their own. A positive without any row in its window has no
    result. Other columns are ignored.
    """
    work = Scratch(vectors.sparkSession)
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    given = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))
    given = given.where("vec_id is not null and label is not null and size(embedding) > 0").where(sound)
    given = given.repartition(vectors.count() // BLOCK_ROWS + 1).withColumn("row", F.monotonically_increasing_id())
    rows = work.keep(given.withColumn("positives", F.array().cast("array<double>")), "rows")
    anchors = rows.where(F.col("vec_id") % every == 0)
    few = anchors.count() // BLOCK_ROWS + 1
    blocks = work.keep(_pack(rows), "blocks")

    best = Window.partitionBy("row").orderBy(F.desc("score"), "found_id")
    found = _search(_pack(anchors.repartition(few)), blocks, 1, _positives)
    found = found.withColumn("place", F.row_number().over(best) - 1).where(F.col("place") < POSITIVES)
    positives = work.keep(found.join(anchors.select("row", F.col("vec_id").alias("anchor_id")), "row"), "positives")
    # One score for each place, and not a number where an anchor has fewer positives.
    scores = [F.coalesce(F.max(F.when(F.col("place") == n, F.col("score"))), F.lit(float("nan"))) for n in range(POSITIVES)]
    scored = positives.groupBy("row").agg(F.array(*scores).alias("positives"))
    asking = _pack(anchors.drop("positives").join(scored, "row").repartition(few))
    best = Window.partitionBy("row", "place").orderBy(F.desc("score"), "found_id")
    found = _search(asking, blocks, POSITIVES, _negatives)
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= NEGATIVES)
    negatives = found.select("row", "place", "rank", F.col("found_id").alias("negative_id"), F.col("score").alias("negative_score"))
    named = positives.select("row", "place", "anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return named.join(negatives, ["row", "place"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
