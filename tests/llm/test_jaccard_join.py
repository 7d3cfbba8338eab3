"""Near-duplicate classes against a comparison of all pairs of documents."""

import random
import re

import numpy as np
import pandas as pd
import pytest

from starsight.llm import jaccard_join
from starsight.llm.jaccard_join import near_duplicate_documents, similar_documents, without_near_duplicates
from starsight.llm.shingles import shingle_sets
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, component long, class string"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))} if words else set()


def classes(rows):
    """(doc_id, set size, smallest doc_id reachable) by comparing all pairs."""
    sets, leader = [shingles(r[1]) for r in rows], list(range(len(rows)))

    def of(x):
        while leader[x] != x:
            x = leader[x]
        return x

    for a, one in enumerate(sets):
        for b, other in enumerate(sets[:a]):
            if one and other and 3 * len(one) <= 4 * len(other) and 3 * len(other) <= 4 * len(one) and of(a) != of(b):
                both = len(one & other)
                if 100 * both >= 75 * (len(one) + len(other) - both):
                    leader[of(a)] = of(b)
    least = {}
    for n, row in enumerate(rows):
        least[of(n)] = min(least.get(of(n), row[0]), row[0])
    return sorted((row[0], len(sets[n]), least[of(n)]) for n, row in enumerate(rows))


def made_documents(seed, size=400):
    """Random texts, each drawn anew or an edit of an earlier one, some around a common passage."""
    rng, rows = random.Random(seed), []
    passage = " ".join(f"p{n}" for n in range(30))
    for n in range(size):
        if rows and rng.random() < 0.6:
            words = (rng.choice(rows)[1] or "").split(" ")
            for _ in range(rng.randint(0, 3)):
                at = rng.randint(0, len(words))
                words[at : at + rng.randint(0, 2)] = [f"w{rng.randint(0, 50)}"] * rng.randint(0, 2)
        else:
            words = [f"w{rng.randint(0, 50)}" for _ in range(rng.choice([1, 3, 4, 5, 6, 20, 60, 120]))]
            if rng.random() < 0.3:
                words[len(words) // 2 : len(words) // 2] = passage.split()
        rows.append((rng.randint(0, 10**6) * 1000 + n, " ".join(words), 1, "x"))
    return rows


def result(frame):
    return sorted((r.doc_id, r.n_shingles, r.component_id) for r in frame.collect())


@pytest.mark.parametrize(("seed", "block"), [(1, 256), (2, 3)])
def test_all_links_are_found(spark, monkeypatch, seed, block):
    """Also with blocks so small that most links lie across them."""
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", block)
    rows = made_documents(seed)
    rows += [(1, None, 0, ""), (2, "", 0, ""), (3, " \t\n", 0, ""), (4, "One", 0, ""), (5, "oNE\n", 0, ""), (6, "Été  ", 0, ""), (7, "été  ", 0, "")]
    assert result(similar_documents(spark.createDataFrame(rows, SCHEMA).repartition(6))) == classes(rows)


def test_exact_threshold(spark):
    """7 shingles with 6 shared of 8: three quarters exactly; one word less is below."""
    a, b = "a b c d e f g h i j k", "a b c d e f g h i j x"
    assert len(shingles(a)) == 7
    rows = [(1, a, 0, ""), (2, b, 0, ""), (3, "q b c d e f g h i", 0, ""), (4, "r b c d e f g h i", 0, "")]
    assert result(similar_documents(spark.createDataFrame(rows, SCHEMA))) == classes(rows)
    assert classes(rows)[:2] == [(1, 7, 1), (2, 7, 1)] and classes(rows)[3] == (4, 5, 4)


def test_all_documents(spark):
    root = data_dir("sf0.01")
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    assert result(near_duplicate_documents(spark, root)) == classes(rows)


def test_one_document_of_each_class_stays(spark):
    rows = [(5, "a b c d e f", 1, "x"), (3, "A b c d e f", 2, "y"), (3, "A b c d e f", 2, "y"), (None, "a b c d e f", 3, "z"), (9, None, 4, ""), (8, "", 4, "")]
    kept = without_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "component", "class"]
    assert sorted(map(tuple, kept.collect())) == [(3, "A b c d e f", 2, "y"), (8, "", 4, ""), (9, None, 4, "")]
    assert similar_documents(spark.createDataFrame([], SCHEMA)).collect() == []
    assert without_near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_each_shingle_is_counted_once_for_each_text():
    texts = [None, "", " \t", "a", "a a", "a b c d e " * 9, *(row[1] for row in made_documents(5, 60))]
    sets = list(shingle_sets(texts))
    assert [len(found) for found in sets] == [len(shingles(text)) for text in texts]
    assert all((found[1:] > found[:-1]).all() for found in sets)
    batches = [pd.DataFrame({"doc_id": range(3), "text": texts[n : n + 3], "mark": 0}) for n in (3, 6)]
    described = list(jaccard_join._describe(iter(batches)))
    counted = [np.frombuffer(row, dtype=np.uint32).sum() for part in described[2:] for row in part.counts]
    assert sum(counted) == sum(map(len, sets[3:9]))
