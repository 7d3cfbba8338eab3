"""Hard negatives against a plain comparison of every anchor with every row."""

import math
import random

import numpy as np

from starsight.llm import hard_negatives
from starsight.llm.hard_negatives import Block, mine_hard_negatives
from tests.conftest import data_dir

SCHEMA = "vec_id long, embedding array<double>, label int, score string, row int"


def expected(rows, every=50):
    good = [(i, v, n) for i, v, n, *_ in rows if None not in (i, n) and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for at, (anchor, vector, label) in enumerate(good):
        if anchor % every:
            continue
        scored = [(-float(np.dot(vector, v)), i, n == label) for k, (i, v, n) in enumerate(good) if k != at and len(v) == len(vector)]
        scored.sort()
        for p, positive, _ in [s for s in scored if s[2]][:5]:
            within = [(s, i) for s, i, same in scored if not same and 50 * -p <= 100 * -s <= 95 * -p][:3]
            out += [(anchor, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(within, 1)]
    return sorted(out)


def test_odd_vectors(spark, monkeypatch):
    """Small whole numbers give many ties, equal scores and negative ones."""
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 128)
    rng = random.Random(2)
    rows = [(n, [float(rng.randint(-3, 4)) for _ in range(9)], rng.randint(0, 3), "x", n) for n in range(700)]
    rows += [rows[50], rows[51], (None, [9.0] * 9, 1, None, 0), (800, None, 1, "", 0), (850, [1.0] * 9, None, "", 0), (900, [], 1, "", 0)]
    rows += [(950, [math.nan] * 9, 1, "", 0), (1000, [1.0, None] + [0.0] * 7, 1, "", 0), (1050, [math.inf] * 9, 1, "", 0)]
    rows += [(1100, [2.0, 1.0], 1, "", 0), (1101, [2.0, 1.0], 1, "", 0), (1102, [1.0, 1.0], 2, "", 0), (1150, [0.0] * 9, 1, "", 0), (1200, [5.0] * 9, 77, "", 0)]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert sorted(map(tuple, found.collect())) == expected(rows)
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA)).collect() == []


def test_all_embeddings(spark):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir('sf0.01')}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    rows = [(i, [float(math.floor(256 * x)) for x in v], n) for i, v, n in rows if v]
    found = mine_hard_negatives(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_few_rows_are_read_to_the_end():
    """Where vectors form groups, the bounds leave few rows after half of the columns."""
    rng = np.random.default_rng(1)
    middles = rng.normal(size=(40, 32)) * np.linspace(3, 0.1, 32)
    matrix = np.repeat(middles, 100, axis=0) + rng.normal(size=(4000, 32)) * 0.05
    numbers = np.arange(4000, dtype=np.int64).tobytes()
    block, left = Block(32, numbers, numbers, numbers, matrix.tobytes()), []

    def wanted(least, most):
        left.append(int((most >= np.partition(least, -5)[-5]).sum()))
        return most >= np.partition(least, -5)[-5]

    _, scores = block.scan(matrix[0], np.arange(4000), wanted)
    assert left[len(left) // 2] < 400
    assert np.allclose(np.sort(scores)[-5:], np.sort(matrix @ matrix[0])[-5:])
