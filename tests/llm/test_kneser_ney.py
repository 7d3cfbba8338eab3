"""The quality model against a direct computation, and on documents whose quality is known."""

import math
import time
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starsight.llm import kneser_ney
from starsight.llm._scratch import Scratch
from starsight.llm.kneser_ney import document_quality, score_quality, trusted_documents
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, lang string, mark string"
TRUSTED = ["the cat sat on the mat", "the hat that the cat had", "a cat", "the cat sat on a hat"]
ASKED = ["the bat sat", "zzz", "the the the", "the cat sat on the mat", "on the cat"]


def model(trusted, order):
    """log p(text), by interpolated modified Kneser-Ney over its words and its end."""

    def grams(text):
        words = ["<"] * (order - 1) + text.split() + [">"]
        return [tuple(words[n : n + order]) for n in range(len(words) - order + 1)]

    seen = {order: Counter(g for text in trusted for g in grams(text))}
    for n in range(order - 1, 0, -1):
        seen[n] = Counter(g[1:] for g in seen[n + 1])

    def p(gram):
        if not gram:
            return 1 / (len(seen[1]) + 1)
        counts = seen[len(gram)]
        kinds = Counter(counts.values())
        rate = kinds[1] / (kinds[1] + 2 * kinds[2]) if kinds[1] and kinds[2] else 0.5
        cut = {n: min(max(n - (n + 1) * rate * kinds[n + 1] / kinds[n], 0.1), n - 0.1) if kinds[n] and kinds[n + 1] else 0.5 for n in (1, 2, 3)}
        after = [c for g, c in counts.items() if g[:-1] == gram[:-1]]
        if not after:
            return p(gram[1:])
        own = counts[gram] - cut[min(counts[gram], 3)] if gram in counts else 0
        return (own + sum(cut[min(c, 3)] for c in after) * p(gram[1:])) / sum(after)

    return lambda text: sum(math.log(p(gram)) for gram in grams(text))


@pytest.mark.parametrize("order", [2, 3])
def test_weights_add_up_to_log_probabilities(spark, monkeypatch, order):
    monkeypatch.setattr(kneser_ney, "ORDER", order)
    counts = spark.createDataFrame(pd.concat(kneser_ney._count(iter([pd.DataFrame({"text": TRUSTED})]))))
    weights, unseen, _ = kneser_ney._weights(counts, Scratch(spark))
    weight = Counter()
    for row in weights.collect():
        weight[row.gram % 2**64] += row.weight
    expected = model(TRUSTED, order)
    for text in ASKED:
        found = unseen * (len(text.split()) + 1) + sum(weight[int(g)] for g in kneser_ney._grams(kneser_ney._words(text)))
        assert found == pytest.approx(expected(text))


def test_perplexities(spark):
    """One trusted document serves as learnt and held-out text, so its mean is the prior of all."""
    trusted, prior = " . ".join(TRUSTED), kneser_ney.PRIOR_WORDS
    logp = model([trusted], kneser_ney.ORDER)
    rows = [(n, text, "en", "") for n, text in enumerate([trusted, *ASKED])]
    mean = logp(trusted) / len(trusted.split())
    for row in score_quality(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(0,)], "doc_id long")).collect():
        text = rows[row.doc_id][1]
        expected = math.exp(-(logp(text) + prior * mean) / (len(text.split()) + prior))
        assert row.words == len(text.split()) and row.perplexity == pytest.approx(expected, rel=1e-5)


def test_portions_do_not_change_results(spark, monkeypatch):
    root = data_dir("sf0.001")
    documents, trusted = spark.read.parquet(f"{root}/documents.parquet"), trusted_documents(spark, root)

    def scored():
        rows = score_quality(documents, trusted).collect()
        return sorted(((r.doc_id, r.mark, r.words, r.distinct, r.accepted) for r in rows), key=str), {(r.doc_id, r.mark): r.perplexity for r in rows}

    whole, expected = scored()
    monkeypatch.setattr(kneser_ney, "PORTION_DOCUMENTS", 1)
    parts, found = scored()
    assert parts == whole and found == pytest.approx(expected)


def test_written_tables_leave_no_shuffle_files(spark):
    def shuffle_files():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
        return {name for name in files.split("\n") if "shuffle_" in name}

    before = shuffle_files()
    kept = Scratch(spark, delete_shuffles=True).keep(spark.range(1000).repartition(8, "id"), "kept")
    until = time.monotonic() + 20  # executors delete files a moment later
    while shuffle_files() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffle_files() - before and kept.count() == 1000


def test_characters_without_spaces_are_words():
    assert len(kneser_ney._words("天気がいい ok")) == len(kneser_ney._words("a b c d e ok"))


def test_labelled_documents(spark):
    """Good documents stay, also those whose label was held back; most bad ones go."""
    root = data_dir("sf0.1")
    label = {r.doc_id: r.quality for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    trusted = trusted_documents(spark, root).where("doc_id % 2 = 0")
    verdict = defaultdict(list)
    for row in score_quality(spark.read.parquet(f"{root}/documents.parquet"), trusted).collect():
        if row.doc_id % 2 and row.doc_id in label:
            verdict[label[row.doc_id]].append(row.accepted)
    assert sum(verdict[1]) >= 0.98 * len(verdict[1])
    assert sum(verdict[0]) <= 0.05 * len(verdict[0])


def test_repeated_words_are_rejected(spark):
    """A common word over and over is easy to predict, yet no text. The repeating documents are made up for the test."""
    root = data_dir("sf0.01")
    repeated = [(-1, "the " * 500, "en", ""), (-2, "der " * 500, "de", ""), (-3, "que " * 500, "es", ""), (-4, "de la " * 300, "fr", "")]
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang", F.lit("").alias("mark"))
    found = score_quality(documents.unionByName(spark.createDataFrame(repeated, SCHEMA)), trusted_documents(spark, root))
    assert [r.accepted for r in found.where("doc_id < 0").collect()] == [False] * 4


def test_long_texts_may_use_phrases_again():
    phrases = np.arange(1, 151, dtype=np.uint64)
    assert kneser_ney._distinct(np.tile(phrases, 4)) == 3 * 150
    assert kneser_ney._distinct(np.tile(phrases[:2], 300)) == 3 * 2


def test_odd_documents(spark):
    rows = [(1, "good words here", "en", "x"), (1, "good words here", "en", "x"), (2, None, None, None), (None, "", "en", ""), (None, "more good words", None, ""), (3, "q" * 100_000, "de", "")]
    frame, trusted = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(1,), (77,)], "doc_id long")
    found = score_quality(frame, trusted).collect()
    assert len(found) == 6
    assert all(r.accepted for r in found if r.doc_id == 1) and not any(r.accepted for r in found if not r.words or r.doc_id == 3)
    assert {r.accepted for r in score_quality(frame, trusted.limit(0)).where("words > 0").collect()} == {True}
    assert score_quality(spark.createDataFrame([], SCHEMA), trusted).collect() == []


def test_every_document_is_rated(spark):
    root = data_dir("sf0.001")
    assert document_quality(spark, root).count() == spark.read.parquet(f"{root}/documents.parquet").count()
