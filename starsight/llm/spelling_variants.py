"""Spelling variants: rare words that one edit turns into a much more frequent one.

Two words are near if one inserted, deleted or replaced letter turns one into the other.
Such words agree before the edit and after it. So the vocabulary is dealt out by what agrees: with the longer
word cut in two, the edit lies in one half, and both words have the other half in common. All
words of a group have read the same when the group's automaton starts, which accepts what differs
between them; its composition with a one-edit transducer and itself gives the near pairs.

A half that very many words share is cut further: their differing parts are halved until
groups are small. At one letter, a group cannot outgrow the alphabet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsight.llm._scratch import Scratch
from starsight.llm.word_acceptor import Acceptor

LETTERS = "[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LETTERS, LEAST_COUNT = 6, 5  # of a word in the vocabulary
TIMES = 5  # as frequent as a word, at least, must its form be
GROUP_LETTERS = 500_000  # in the words of a group that is not cut further
GROUP = ["whole", "start", "end", "before", "after"]


def document_words(documents: DataFrame, least_letters: int = 1) -> DataFrame:
    """Every run of letters in the texts of ``documents`` (doc_id, text), with A-Z as a-z: doc_id, word.

    Shorter runs than ``least_letters`` are left out. A null text has none.
    """
    runs = documents.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    runs = runs.where(F.length("word") >= least_letters)
    return runs.select("doc_id", F.when(F.col("word").rlike("[A-Z]"), F.translate("word", CAPITALS, SMALL)).otherwise(F.col("word")).alias("word"))


def _grouped(words: DataFrame, start: Column, end: Column) -> DataFrame:
    """``words`` (word, n, whole), grouped by what they have before ``start`` and after ``end``.

    Places are those of a word of ``whole`` letters; in a word of one letter less, that letter is missing between them.
    """
    placed = words.withColumn("start", start).withColumn("end", end)
    rest, size = F.col("whole") - F.col("end"), F.length("word")
    return placed.select(
        "word", "n", "whole", "start", "end",
        F.col("word").substr(F.lit(1), F.col("start")).alias("before"),
        F.col("word").substr(size - rest + 1, rest).alias("after"),
    )


def _pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Near words of each group, the longer one first."""
    for batch in batches:
        found = []
        for group in batch.itertuples(index=False):
            rest = group.whole - group.end
            parts = sorted((w["word"][group.start : len(w["word"]) - rest], w["word"], w["n"]) for w in group.words)
            for one, two in Acceptor([part for part, _, _ in parts]).one_edit_apart():
                if len(parts[one][1]) == group.whole:  # pairs of shorter words belong to a group of their own length
                    found.append((*parts[one][1:], *parts[two][1:]))
        yield pd.DataFrame(found, columns=["word", "n", "near", "near_n"])


def near_words(vocabulary: DataFrame, work: Scratch) -> DataFrame:
    """(word, near, near_n) for all near words of ``vocabulary`` (distinct word, n), each pair in both directions."""
    size = F.length("word")
    words = vocabulary.select("word", "n", F.explode(F.array(size, size + 1)).alias("whole"))
    half = F.floor(F.col("whole") / 2).cast("int")
    open_groups = _grouped(words, F.lit(0), half).unionByName(_grouped(words, half, F.col("whole")))
    found = None
    for turn in count():
        posted = work.keep(open_groups, f"posted-{turn}")
        sizes = posted.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("words"), F.sum(F.length("word")).alias("letters")).where("words > 1")
        sizes = work.keep(sizes.withColumn("cut", (F.col("letters") > GROUP_LETTERS) & (F.col("end") - F.col("start") > 1)), f"sizes-{turn}")
        small = posted.join(sizes.where("not cut").select(*GROUP), GROUP, "left_semi")
        groups = small.groupBy(*GROUP).agg(F.collect_list(F.struct("word", "n")).alias("words"))
        pairs = groups.select("whole", "start", "end", "words").mapInPandas(_pairs, "word string, n long, near string, near_n long")
        found = pairs if found is None else found.unionByName(pairs)
        large = sizes.where("cut")
        if large.isEmpty():
            break
        large = posted.join(large.select(*GROUP), GROUP, "left_semi")
        middle = F.floor((F.col("start") + F.col("end")) / 2).cast("int")
        cut = large.withColumn("middle", middle)
        open_groups = _grouped(cut, F.col("start"), F.col("middle")).unionByName(_grouped(cut, F.col("middle"), F.col("end")))
    found = work.keep(found.distinct(), "pairs")
    return found.select("word", "near", "near_n").unionByName(found.select(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))


def _roots(forms: DataFrame, work: Scratch) -> DataFrame:
    """(word, root): where ``forms`` (word, form) lead in the end. Each turn doubles the steps taken."""
    now = work.keep(forms.select("word", F.col("form").alias("root")), "roots-0")
    for turn in count(1):
        onward = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        after = work.keep(now.join(onward, "root", "left"), f"roots-{turn}")
        now = after.select("word", F.coalesce("next", "root").alias("root"))
        if after.where("next is not null").isEmpty():
            return now


def spelling_variants(words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, times: int = TIMES) -> DataFrame:
    """One row per word: word, form, root, n, n_near, form_n.

    ``words`` has one row for each occurrence of a word; n is their number. Words of fewer than ``least_letters``
    letters or ``least_count`` occurrences are left out, and null. form is the most frequent near word,
    ties by code points, if it is at least ``times`` as frequent; form_n is its number. root follows forms to the last;
    a word without a form is its own root. n_near counts near words. Other columns are ignored.
    """
    work = Scratch(words.sparkSession)
    counted = words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = work.keep(counted.where(F.col("n") >= least_count), "vocabulary")
    near = near_words(vocabulary, work).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best")
    )
    joined = vocabulary.join(near, "word", "left")
    frequent = -F.col("best.minus_n") >= times * F.col("n")
    formed = joined.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.minus_n")).alias("form_n"),
    )
    formed = work.keep(formed, "formed")
    found = formed.join(_roots(formed.where("form is not null"), work), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
