"""Language of web pages by Bayesian fusion of text, markup, address and host evidence.

For each language l, the posterior is the product of
  - the likelihood of the page's text under l's character trigrams, counted over all texts of known language,
  - the likelihood of the language that the markup declares (sites often declare the wrong one),
  - the likelihood of the address suffix,
  - the prior of the page's host, smoothed towards its domain and that towards all pages.
The last three are learned from the pages themselves: grouped sums of what the texts alone say.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsight.llm._scratch import Scratch

BUCKETS = 1 << 15  # of trigrams, for each language
TEXT_POWER = 0.3  # trigrams overlap, so together they say less than independent ones would
HOST_WEIGHT = 5.0  # pages that a host or domain needs to count as much as what it is smoothed towards
EVIDENCE_WEIGHT = 1.0  # the same for declared languages and suffixes
HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|title)\b.*?(?:</\1\s*>|\Z)|<[^<>]*>", re.S | re.I)
HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]*)"
DECLARED = r"(?i)<html\b[^<>]*\blang\s*=\s*[\"']?([a-z]+)"


def _trigrams(text: str) -> np.ndarray:
    """Buckets of a text's letter trigrams; anything but letters is a space, and case does not count."""
    points = np.frombuffer(re.sub(r"[\W\d_]+", " ", f" {text} ").lower().encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    mixed = points[:-2] * np.uint64(0x9E3779B1) + points[1:-1] * np.uint64(0x85EBCA77) + points[2:] * np.uint64(0xC2B2AE3D)
    return ((mixed ^ (mixed >> np.uint64(17))) % np.uint64(BUCKETS)).astype(np.int64)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, texts in batch.groupby("lang").text:
            found = np.bincount(np.concatenate([_trigrams(t) for t in texts]), minlength=BUCKETS)
            counts[lang] = counts.get(lang, 0) + found
    yield pd.DataFrame({"lang": list(counts), "counts": [c.astype(np.int64).tobytes() for c in counts.values()]}).astype({"lang": object})


def _add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, some in zip(batch.lang, batch.counts, strict=True):
            counts[lang] = counts.get(lang, 0) + np.frombuffer(some, dtype=np.int64)
    yield pd.DataFrame({"lang": list(counts), "counts": [c.tobytes() for c in counts.values()]}).astype({"lang": object})


def trigram_model(texts: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their trigrams' log probabilities, from all ``texts`` (lang, text) of known language.

    The result has 32,768 numbers for each language, however many texts there are.
    """
    known = texts.where("lang is not null and text is not null").select("lang", "text")
    parts = known.mapInPandas(_count, "lang string, counts binary").repartition("lang")
    rows = sorted(parts.mapInPandas(_add, "lang string, counts binary").collect(), key=lambda r: r.lang)
    counts = np.array([np.frombuffer(r.counts, dtype=np.int64) for r in rows], dtype=float).reshape(len(rows), BUCKETS)
    return [r.lang for r in rows], np.log((counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True))


def identify_languages(pages: DataFrame, texts: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) as page_id, url, lang, probability, text_lang, declared.

    ``texts`` (lang, text) shows the languages to tell apart; without any, lang is null. text_lang is what
    the text alone says. A page without text, markup or address is judged by the rest, at worst by how common
    each language is; ties go to the first language by name. Repeated rows stay repeated.
    """
    work = Scratch(pages.sparkSession)
    langs, model = trigram_model(texts)
    kind = pages.schema["page_id"].dataType.simpleString()
    if not langs:
        none = F.lit(None).cast("string")
        return pages.select("page_id", "url", none.alias("lang"), F.lit(None).cast("double").alias("probability"), none.alias("text_lang"), none.alias("declared"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            heard = []
            for page in batch.html:
                score = TEXT_POWER * model[:, _trigrams(HIDDEN.sub(" ", page))].sum(axis=1)
                heard.append(score - np.logaddexp.reduce(score))
            yield batch.drop(columns="html").assign(heard=heard).astype({c: object for c in ("url", "host", "domain", "suffix", "declared")})

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), HOST, 1))
    given = pages.select(
        "page_id",
        "url",
        host.alias("host"),
        F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1).alias("domain"),
        F.regexp_extract(host, r"([^.]+)$", 1).alias("suffix"),
        F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), DECLARED, 1)).alias("declared"),
        F.coalesce("html", F.lit("")).alias("html"),
    )
    heard = given.mapInPandas(
        read, f"page_id {kind}, url string, host string, domain string, suffix string, declared string, heard array<double>"
    )
    heard = work.keep(heard, "heard")

    def sums(*by: str) -> DataFrame:
        return heard.groupBy(*by).agg(F.array(*[F.sum(F.exp(F.col("heard")[n])) for n in range(len(langs))]).alias("sums"))

    def smoothed(own: Column, towards: Column) -> Column:
        """Shares of ``own`` sums, drawn towards other shares where there are few pages."""
        pages_here = F.aggregate(own, F.lit(0.0), lambda a, x: a + x)
        return F.zip_with(own, towards, lambda x, t: (x + HOST_WEIGHT * t) / (pages_here + HOST_WEIGHT))

    total = [x + 1.0 for x in sums().first().sums if x is not None] or [1.0] * len(langs)
    everywhere = F.array(*[F.lit(x / sum(total)) for x in total])
    domains = sums("domain").select("domain", smoothed(F.col("sums"), everywhere).alias("domain_prior"))
    hosts = sums("host", "domain").join(domains, "domain").select("host", smoothed(F.col("sums"), F.col("domain_prior")).alias("prior"))

    def likelihood(column: str) -> DataFrame:
        """For each value of ``column``, how likely pages of each language have it."""
        shares = [(F.col("sums")[n] + EVIDENCE_WEIGHT * 0.1) / (total[n] + EVIDENCE_WEIGHT) for n in range(len(langs))]
        return sums(column).select(column, F.array(*shares).alias(f"{column}_likelihood"))

    joined = heard.join(hosts, "host").join(likelihood("declared"), "declared").join(likelihood("suffix"), "suffix")
    scores = [
        F.col("heard")[n] + F.log(F.col("prior")[n]) + F.log(F.col("declared_likelihood")[n]) + F.log(F.col("suffix_likelihood")[n])
        for n in range(len(langs))
    ]
    names = F.array(*map(F.lit, langs))
    judged = joined.withColumn("scores", F.array(*scores)).withColumn("best", F.array_max("scores"))
    evidence = F.aggregate("scores", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("best")))
    first = lambda of: F.element_at(names, F.array_position(of, F.array_max(of)).cast("int"))
    return judged.select(
        "page_id",
        "url",
        first(F.col("scores")).alias("lang"),
        (1 / evidence).alias("probability"),
        first(F.col("heard")).alias("text_lang"),
        F.nullif("declared", F.lit("")).alias("declared"),
    )


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every page, told apart by the documents of known language."""
    return identify_languages(spark.read.parquet(f"{root}/pages.parquet"), spark.read.parquet(f"{root}/documents.parquet"))
