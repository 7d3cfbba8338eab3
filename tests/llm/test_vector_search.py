"""Both vector searches against a plain comparison of every query with every vector."""

import math

import numpy as np
import pytest

from starsight.llm.ball_tree import exact_top_k, quantised_neighbours
from starsight.llm.permutation_index import embedding_neighbours, nearest_neighbours
from tests.conftest import data_dir

SCHEMA = "vec_id long, embedding array<float>, score string, block int"


def made_rows(zero=True):
    rng = np.random.default_rng(3)
    rows = [(n, [float(x) for x in rng.integers(-3, 4, 6)], "x", n) for n in range(700)]  # small integers: many ties
    rows += [rows[20], rows[21], (None, [9.0] * 6, None, 0), (None, [1.0] * 6, None, 0)]
    rows += [(1000, None, "", 0), (1001, [1.0, None, 0.0, 0.0, 0.0, 0.0], "", 0), (1020, [math.nan] * 6, "", 0), (1040, [math.inf] * 6, "", 0)]
    rows += [(1060, [0.0] * 6, "zero", 1), (1080, [1.0, 2.0], "short", 1), (1081, [3.0, 4.0], "short", 1), (1100, [], "none", 1)]
    return rows


def best(rows, k=20, every=20, zero=True):
    """Sorted (query_id, rank, vec_id, score), comparing all pairs."""
    good = [r[:2] for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1]) and (zero or any(r[1]))]
    out = []
    for at, (query, one) in enumerate(good):
        if query is None or query % every:
            continue
        scored = [
            (-float(np.dot(one, other)), math.inf if vec is None else vec) for n, (vec, other) in enumerate(good) if n != at and len(other) == len(one)
        ]
        out += [(query, rank, None if vec == math.inf else vec, -score) for rank, (score, vec) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


def test_exact_search_of_odd_vectors(spark):
    rows = made_rows()
    found = exact_top_k(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert sorted(map(tuple, found.collect()), key=str) == best(rows)


@pytest.mark.parametrize("search", [exact_top_k, nearest_neighbours])
def test_no_vectors(spark, search):
    assert search(spark.createDataFrame([], SCHEMA)).collect() == []
    assert search(spark.createDataFrame([(20, None, "", 0)], SCHEMA)).collect() == []


def test_quantised_neighbours_of_all_embeddings(spark):
    root = data_dir("sf0.01")
    rows = [(r.vec_id, [float(math.floor(64 * x)) for x in r.embedding]) for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()]
    assert sorted(map(tuple, quantised_neighbours(spark, root).collect()), key=str) == [
        (q, rank, v, int(s)) for q, rank, v, s in best(rows)
    ]


def test_index_of_odd_vectors(spark):
    """With fewer vectors than are ranked again, the index is exact too."""
    rows = made_rows()[400:]
    found = nearest_neighbours(spark.createDataFrame(rows, SCHEMA).coalesce(1))
    assert sorted(map(tuple, found.collect()), key=str) == best(rows, zero=False)


def test_index_recall(spark):
    root = data_dir("sf0.1")
    rows = [tuple(r)[:2] for r in spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding").collect()]
    wanted = {(q, v): s for q, _, v, s in best(rows, zero=False)}
    found = {(r.query_id, r.vec_id): r.score for r in embedding_neighbours(spark, root).collect()}
    hits = wanted.keys() & found.keys()
    assert len(hits) >= 0.9 * len(wanted)
    assert all(abs(found[pair] - wanted[pair]) < 1e-12 for pair in hits)
