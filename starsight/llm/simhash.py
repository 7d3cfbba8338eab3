"""Near-duplicate documents by SimHash fingerprints, found by multi-index hashing.

A fingerprint has 64 bits: bit n is 1 if more than half of the document's word shingles
have it in their hash. Documents are linked when their fingerprints differ in
``DISTANCE`` bits or fewer. Of two such fingerprints, either the second halves are
equal or the first ones differ in one bit at most. So every half is a table of its own,
looked up with the half itself and, in the first table, with its neighbours one bit away;
what is found there is compared in full.

Halves that very many fingerprints share would make all of those meet. Such
fingerprints are found by the small balls around whole fingerprints instead: two are
linked when one point lies within one bit of both. At most 65 share a point.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsight.llm._scratch import Scratch
from starsight.llm.components import connected_components

WIDTH = 3  # words in a shingle
SEED = 42
DISTANCE = 2  # bits
HALF = 32
CROWD = 256  # fingerprints with one half; more are found by whole fingerprints
STEP_BYTES = 1 << 21  # read at a time, which bounds memory for long texts
SPACE = re.compile(rb"[\x20\x09-\x0D]")


def fingerprint(text: str) -> int:
    """The SimHash of a text: words are runs of anything but white space, A-Z count as a-z.

    Repeated shingles count each time. Fewer words than a shingle has are taken as one; without words it is 0.
    """
    letters = text.encode("utf-8", "surrogatepass").lower()  # changes A-Z only
    ones, size, words, at = np.zeros(64, dtype=np.int64), 0, [], 0
    while at < len(letters):
        space = SPACE.search(letters, at + STEP_BYTES)
        end = space.start() if space else len(letters)
        words = words[1 - WIDTH :] + letters[at:end].split()
        shingles = map(b" ".join, zip(*(words[n:] for n in range(WIDTH)), strict=False))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        size, at = size + len(hashes), end
    if not size:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED) if words else 0
    return int(np.packbits(2 * ones > size, bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = np.array([fingerprint(text) for text in batch.text], dtype=np.uint64)
        yield pd.DataFrame({"doc_id": batch.doc_id.astype("Int64"), "print": found.view(np.int64)})


def _flipped(value: Column, bits: int) -> Column:
    """``value`` with each of its lowest ``bits`` bits changed, as an array."""
    masks = F.array(*[F.lit((1 << n) - (1 << 64 if n == 63 else 0)) for n in range(bits)])
    return F.transform(masks, value.bitwiseXOR)


def close_fingerprints(prints: DataFrame, work: Scratch) -> DataFrame:
    """Links (a, b) that connect all of the distinct ``prints`` (print) that differ in ``DISTANCE`` bits or fewer."""
    first, second = F.shiftrightunsigned("print", HALF), F.col("print").bitwiseAND((1 << HALF) - 1)
    halves = F.explode(F.array(F.struct(F.lit(0).alias("half"), first.alias("value")), F.struct(F.lit(1).alias("half"), second.alias("value"))))
    table = prints.select("print", halves.alias("h")).select("print", "h.*")
    # Of two neighbours, the one without the bit looks for the other.
    upward = F.filter(_flipped(F.col("value"), HALF), lambda other: other > F.col("value"))
    balls = table.where("half = 0").select("print", "half", F.explode(upward).alias("value"))
    asked = table.unionByName(balls)

    crowded = table.groupBy("half", "value").count().where(F.col("count") > CROWD).select("half", "value")
    crowded = work.keep(crowded, "crowded")
    usual = table.join(crowded, ["half", "value"], "left_anti").withColumnRenamed("print", "b")
    met = asked.withColumnRenamed("print", "a").join(usual, ["half", "value"])
    near = met.where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= DISTANCE))

    among = asked.join(crowded, ["half", "value"], "left_semi").select("print").distinct()
    points = F.explode(F.concat(F.array("print"), _flipped(F.col("print"), 64)))
    around = among.select("print", points.alias("point")).groupBy("point").agg(F.collect_set("print").alias("prints"))
    around = around.where(F.size("prints") > 1).select(F.array_min("prints").alias("a"), F.explode("prints").alias("b"))
    return near.select("a", "b").unionByName(around.where("a <> b"))


def similar_fingerprints(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hexadecimal digits), component_id.

    ``documents`` has doc_id and text. component_id is the smallest doc_id that links reach,
    itself included. A null text counts as empty; documents without words are linked with each other and
    with any fingerprint close to 0. A document without a doc_id links others like any document, but
    names no component; one of such documents alone is null. Repeated rows stay repeated. Other columns are ignored.
    """
    work = Scratch(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    found = work.keep(texts.mapInPandas(_fingerprints, "doc_id long, print long"), "found")
    prints = work.keep(found.groupBy("print").agg(F.min("doc_id").alias("first_id")), "prints")
    links = connected_components(close_fingerprints(prints.select("print"), work), work, "links")
    members = prints.join(links.withColumnRenamed("node", "print"), "print", "left")
    members = members.withColumn("component", F.coalesce("component", "print"))
    least = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = work.keep(members.join(least, "component").select("print", "component_id"), "named")
    digits = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return found.join(named, "print").select("doc_id", digits.alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of every document and the near-duplicates it belongs to."""
    return similar_fingerprints(spark.read.parquet(f"{root}/documents.parquet"))
