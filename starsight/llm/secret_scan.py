"""Credentials in texts, with false positives removed by a random forest.

Patterns report every value that is assigned or quoted, whatever its characters, and every
long run of letters and digits. What they report is described by its length, its changes between kinds of characters, how much of it is
ordinary words, the path it was found under and the words around it; a random forest
trained on labelled findings tells secrets from look-alikes.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsight.llm._memory import releasing
from starsight.llm._scratch import Scratch
from starsight.llm.secret_findings import starter_findings

MOST_LABELLED = 100_000  # findings that the forest is trained on at most
# Values between quotes may hold spaces. Without quotes a value ends at white space, the next field or the next URL parameter.
QUOTED = re.compile(r"(?<![\w\\])([\"'])(?P<value>(?:(?!\1)[^\n\\]|\\.)+)\1")
ASSIGNED = re.compile(r"[=:][ \t]*(?P<value>(?![\"'=:])(?:(?![\"'](?:[\s,;:)\]}]|\Z)|[,;][\s\"']|&\w+=)\S)+)")
LONG = re.compile(r"(?P<value>[A-Za-z0-9+/_.@-]{16,}={0,2})")
AROUND = 40  # characters before and after a value whose words are looked at
PLACEHOLDER = "[secret]"
# Words that name credentials, words that name other long values, and words of test material.
SECRET_WORDS = re.compile(r"token|secret|passw|pwd|key|auth|bearer|credential|private|login")
OTHER_WORDS = re.compile(r"commit|sha|md5|checksum|digest|etag|uuid|version|build|revision|order|invoice|card|mail|phone|file|page")
TEST_WORDS = re.compile(r"test|example|sample|dummy|doc|fixture|placeholder|your|changeme|xxxx")
# Ordinary words that identifiers are made of.
COMMON_WORDS = re.compile(
    r"the|and|for|with|from|this|that|value|name|page|file|line|user|data|test|example|sample|here|your|index|home|news|image|mail|html|com|org"
    r"|http|www|note|when|after|before|see|was|set|change|password|secret|token|key"
)


def _kind(letter: str) -> str:
    return "d" if letter.isdigit() else "u" if letter.isupper() else "l" if letter.isalpha() else "s"


def values(text: str) -> list[tuple[int, int]]:
    """Where ``text`` has values that could be credentials: (start, end), some inside others that hold spaces."""
    found: set[tuple[int, int]] = set()
    whole = 0  # end of the last value without spaces, whose parts are no values of their own
    spans = sorted((m.start("value"), -m.end("value"), p is QUOTED) for p in (QUOTED, ASSIGNED, LONG) for m in p.finditer(text))
    for start, end, quoted in spans:
        end = -end
        while not quoted and end > start and text[end - 1] in ".,;":  # the end of a sentence
            end -= 1
        if end > max(start, whole):
            found.add((start, end))
            if not quoted or not any(c.isspace() for c in text[start:end]):
                whole = end
    return sorted(found)


def describe(text: str, start: int, end: int, path: str | None) -> list[float]:
    """The features of the value text[start:end] found under ``path``."""
    value, before, after = text[start:end], text[max(0, start - AROUND) : start].lower(), text[end : end + AROUND].lower()
    kinds = [_kind(c) for c in value]
    changes = Counter(a + b for a, b in zip(kinds, kinds[1:], strict=False) if a != b)
    counts, size = Counter(value), len(value)
    entropy = -sum(n / size * math.log2(n / size) for n in counts.values())
    lower = value.lower()
    near = before.rsplit(None, 3)[-3:]
    return [
        float(end - start),
        entropy,
        *[kinds.count(k) / size for k in "duls"],
        float("d" in kinds),
        sum(c.isspace() for c in value) / size,
        *[(changes[a + b] + changes[b + a]) / size for a, b in ("dl", "du", "ul", "sl", "sd")],
        sum(len(w) for w in COMMON_WORDS.findall(lower)) / size,
        float(all(c in "0123456789abcdef" for c in lower)),
        float("@" in value),
        float(bool(TEST_WORDS.search(lower))),
        float(bool(TEST_WORDS.search((path or "").lower()))),
        float(bool(SECRET_WORDS.search(" ".join(near)))),
        float(bool(OTHER_WORDS.search(" ".join(near)))),
        float(bool(re.search(r"[=:]\s*[\"']?$", before))),
        float(before[-1:] in ("'", '"') and after[:1] == before[-1:]),
    ]


def candidates(documents: DataFrame) -> DataFrame:
    """Every value that could be a credential: doc_id, mark (xxhash64 of the text), start, length, features.

    ``documents`` has doc_id, text and, as the path, source.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, mark, path, text in batch.astype({"doc_id": object, "path": object}).itertuples(index=False):
                known = path if isinstance(path, str) else None
                for start, end in values(text):
                    rows.append((None if pd.isna(doc_id) else int(doc_id), mark, start, end - start, describe(text, start, end, known)))
            yield pd.DataFrame(rows, columns=["doc_id", "mark", "start", "length", "features"]).astype({"doc_id": "Int64"})

    given = documents.where("text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("mark"), F.col("source").cast("string").alias("path"), "text"
    )
    return given.mapInPandas(releasing(find), "doc_id long, mark long, start int, length int, features array<double>")


def train_forest(findings: DataFrame, trees: int = 60, depth: int = 8) -> RandomForestClassificationModel:
    """A random forest from labelled findings (text, start, length, path, is_secret), at most ``MOST_LABELLED`` of them."""

    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            features = [describe(r.text, r.start, r.start + r.length, r.path) for r in batch.itertuples(index=False)]
            yield pd.DataFrame({"label": batch.is_secret.astype(float), "features": features})

    labelled = findings.where("text is not null and is_secret is not null").limit(MOST_LABELLED)
    rows = labelled.mapInPandas(described, "label double, features array<double>")
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=11).fit(rows.withColumn("features", array_to_vector("features")))


def find_secrets(documents: DataFrame, forest: RandomForestClassificationModel, least: float = 0.5) -> DataFrame:
    """The secrets in ``documents``: doc_id, mark, start (code points before it), length, probability.

    A null or empty text has none. Repeated rows repeat their findings; mark is xxhash64 of the text and tells
    rows that share a doc_id apart. A document may hold any number of secrets, and a quoted one may hold another.
    """
    rated = forest.transform(candidates(documents).withColumn("features", array_to_vector("features")))
    probability = vector_to_array("probability")[1]
    return rated.select("doc_id", "mark", "start", "length", probability.alias("probability")).where(F.col("probability") >= least)


def without_secrets(documents: DataFrame, forest: RandomForestClassificationModel) -> DataFrame:
    """``documents`` with each secret replaced by ``PLACEHOLDER``, and n_chars following the text; no row goes."""
    work = Scratch(documents.sparkSession)
    found = work.keep(find_secrets(documents, forest).select("mark", "start", "length").distinct(), "found")
    spans = found.groupBy("mark").agg(F.sort_array(F.collect_list(F.struct("start", "length"))).alias("spans"))
    rows = documents.select(F.struct("*").alias("row"), F.xxhash64("text").alias("mark")).join(spans, "mark", "left")
    given = F.col("row.text")

    def replaced(done: Column, span: Column) -> Column:
        """Text up to the span's end; a span that begins inside the one before only moves that end."""
        added = F.concat(done.text, F.substring(given, done.at + 1, span.start - done.at), F.lit(PLACEHOLDER))
        return F.struct(F.when(span.start < done.at, done.text).otherwise(added).alias("text"), F.greatest(done.at, span.start + span.length).alias("at"))

    begin = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    changed = F.aggregate("spans", begin, replaced, lambda done: F.concat(done.text, F.substring(given, done.at + 1, F.length(given))))
    text = F.when(F.col("spans").isNull(), given).otherwise(changed)
    fields = {c: F.col("row")[c] for c in documents.columns} | {"text": text}
    if "n_chars" in fields:
        kind = documents.schema["n_chars"].dataType
        fields["n_chars"] = F.when(F.col("spans").isNull(), F.col("row.n_chars")).otherwise(F.length(text).cast(kind))
    return rows.select(*[value.alias(name) for name, value in fields.items()])


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """The secrets in all documents, by a forest trained on the starter findings."""
    return find_secrets(spark.read.parquet(f"{root}/documents.parquet"), train_forest(starter_findings(spark)))
