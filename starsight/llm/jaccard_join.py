"""Exact similarity join of documents by their word n-grams, grouped into near-duplicate classes.

Two documents are linked when their shingle sets have a Jaccard similarity of
``LEAST`` percent or more. All shingles have one global order, rare ones first, so
linked sets always share shingles within the first third of each (their
prefixes): a twentieth of the smaller set at least, which a common passage seldom reaches. Documents that meet there
are compared through a prefix tree, block by block:

1. Equal sets become one class, so copies are compared once.
2. Classes that share a prefix shingle are gathered around its smallest class, in
   blocks of bounded size, and joined within each block.
3. Where a prefix shingle still connects different components, the blocks
   that hold them are joined with each other. After that no link can be missing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsight.llm._memory import release_unused, releasing
from starsight.llm._scratch import Scratch
from starsight.llm.components import connected_components
from starsight.llm.prefix_tree import Groups, PrefixTree
from starsight.llm.shingles import shingle_sets

LEAST = 75  # percent
BLOCK_SETS = 256
COUNT_BITS = 22  # shingles are counted in 2^22 buckets, whatever the number of documents
HOT_SETS = 100_000  # a shingle whose bucket more sets share is summed up before it is shuffled
COUNT_PARTS = 64
ROW_BUCKETS = 1024  # whose counts travel in one row: 10,000 rows, which a worker may get at once, take 60 MB


def _describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The size and a hash of each document's set; at the end, how many sets had a shingle in each bucket."""
    counts = np.zeros(1 << COUNT_BITS, dtype=np.uint32)
    for batch in batches:
        sizes, marks, waiting, held = [], [], [], 0
        for tokens in shingle_sets(batch.text):
            sizes.append(len(tokens))
            marks.append(_set_hash(tokens))
            waiting.append((tokens >> np.uint64(64 - COUNT_BITS)).astype(np.int64))
            held += len(tokens)
            if held > 1 << COUNT_BITS or len(sizes) == len(batch):
                counts += np.bincount(np.concatenate(waiting), minlength=len(counts)).astype(np.uint32)
                waiting, held = [], 0
        yield pd.DataFrame({"doc_id": batch.doc_id.astype("Int64"), "mark": batch["mark"], "n_shingles": sizes, "class": marks, "part": None, "buckets": None, "counts": None})
    for part, some in enumerate(np.split(counts, COUNT_PARTS)):
        used = np.flatnonzero(some)
        rows = [used[at : at + ROW_BUCKETS] for at in range(0, len(used), ROW_BUCKETS)]
        if rows:
            packed = {"buckets": [u.astype(np.uint16).tobytes() for u in rows], "counts": [some[u].tobytes() for u in rows]}
            yield pd.DataFrame({"doc_id": None, "mark": 0, "n_shingles": 0, "class": 0, "part": part} | packed)


def _share(size):
    """How many shingles similar sets of at least ``size`` must share within their prefixes."""
    return size // 20 + 1


def _set_hash(tokens: np.ndarray) -> int:
    """A signed 64-bit hash of a set of evenly spread hashes."""
    squares = tokens * (tokens | np.uint64(1))
    return int((tokens.sum(dtype=np.uint64) ^ (squares ^ (squares >> np.uint64(29))).sum(dtype=np.uint64)).astype(np.int64))


def _add_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each part of the buckets, one byte a bucket: 4 log2(1 + sets)."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, buckets, counts in zip(batch.part, batch.buckets, batch.counts, strict=True):
            total = totals.setdefault(part, np.zeros((1 << COUNT_BITS) // COUNT_PARTS, dtype=np.uint64))
            total[np.frombuffer(buckets, dtype=np.uint16)] += np.frombuffer(counts, dtype=np.uint32)
    levels = [np.minimum(4 * np.log2(1.0 + t), 255).astype(np.uint8).tobytes() for t in totals.values()]
    yield pd.DataFrame({"part": list(totals), "levels": levels})


def _commonness(described: DataFrame) -> np.ndarray:
    """For each bucket of shingles, a number from 0 to 255 that grows with how many sets have them."""
    parts = described.where("part is not null").select("part", "buckets", "counts").repartition(COUNT_PARTS, "part")
    levels = np.zeros((COUNT_PARTS, (1 << COUNT_BITS) // COUNT_PARTS), dtype=np.uint8)
    for row in parts.mapInPandas(releasing(_add_counts), "part int, levels binary").collect():  # 4 MB at any input size
        levels[row.part] = np.frombuffer(row.levels, dtype=np.uint8)
    return levels.ravel()


def _ordered(tokens: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The set in the global order: numbers led by how common a shingle's bucket is."""
    led = common[tokens >> np.uint64(64 - COUNT_BITS)].astype(np.uint64) << np.uint64(56)
    return np.sort(led | (tokens & np.uint64((1 << 56) - 1)))


def _links(blocks: pd.DataFrame, common: np.ndarray, least: int) -> pd.DataFrame:
    """Links that join the similar classes of a block, as (a, b) with b the first of its group.

    With sides 0 and 1, only classes of different sides and different components are compared.
    """
    sets = [_ordered(tokens, common) for tokens in shingle_sets(blocks.text)]
    classes, sides = blocks["class"].tolist(), blocks.side.tolist()
    groups = Groups(len(sets))
    seen: dict[int, int] = {}
    for row, component in enumerate(blocks.component):
        groups.join(row, seen.setdefault(component, row))
    before = [groups.of(row) for row in range(len(sets))]
    tree = PrefixTree(sets, [row for row, side in enumerate(sides) if side == 0])
    for row, side in enumerate(sides):
        if side == max(sides):
            tree.link(row, least, groups)
    joined = [(classes[row], classes[groups.of(row)]) for row in range(len(sets)) if groups.of(row) != before[row]]
    if len(sets) >= BLOCK_SETS // 2:
        del tree, sets
        release_unused()
    return pd.DataFrame(joined, columns=["a", "b"], dtype="int64")


def similar_documents(documents: DataFrame, least: int = LEAST) -> DataFrame:
    """One row per document: doc_id, n_shingles (size of its set), component_id, component, mark.

    ``documents`` has doc_id and text. component_id is the smallest doc_id that links
    reach, itself included. A document without words has an empty set and is linked with
    nothing. A document without a doc_id takes the component of the documents equal
    to it, or null, and links nothing itself. Repeated rows stay repeated; rows that share a
    doc_id but not a text are documents of their own. ``component`` is a number for the class, null
    without words, and ``mark`` is xxhash64 of the text. Other columns are ignored.
    """
    spark = documents.sparkSession
    work = Scratch(spark)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = work.keep(
        texts.withColumn("mark", F.xxhash64("text")).mapInPandas(
            releasing(_describe), "doc_id long, mark long, n_shingles long, class long, part int, buckets binary, counts binary"
        ),
        "described",
    )
    common = spark.sparkContext.broadcast(_commonness(described))
    documents_of = described.where("part is null").drop("part", "buckets", "counts")
    classes = documents_of.where("n_shingles > 0").groupBy("class").agg(
        F.min("doc_id").alias("first_id"), F.max("n_shingles").alias("size")
    )
    classes = work.keep(classes.where("first_id is not null"), "classes")

    def prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for tokens in shingle_sets(batch.text):
                if len(tokens):
                    first = len(tokens) - -(-least * len(tokens) // 100) + _share(len(tokens))
                    rows.append((_set_hash(tokens), _ordered(tokens, common.value)[:first].view(np.int64)))
            yield pd.DataFrame(rows, columns=["class", "tokens"])

    posted = texts.where("doc_id is not null").select("text").mapInPandas(releasing(prefixes), "class long, tokens array<long>")
    posted = work.keep(posted.select("class", F.explode("tokens").alias("token")), "posted")
    # A token leads with how common its bucket is, which limits how many sets can have it.
    hot = F.shiftrightunsigned("token", 56) > int(4 * np.log2(HOT_SETS))
    of_token = Window.partitionBy("token")
    usual = posted.where(~hot).select("token", "class", F.min("class").over(of_token).alias("hub"), F.max("class").over(of_token).alias("last"))
    summed = posted.where(hot).groupBy("token").agg(F.min("class").alias("hub"), F.max("class").alias("last")).where("hub <> last")
    shared = usual.where("hub <> last").unionByName(posted.where(hot).join(summed, "token"))
    shared = work.keep(shared.select("token", "class").distinct(), "shared")
    work.drop("posted")
    smallest = F.floor((F.col("size") * least + 99) / 100)  # set that can be similar

    def meeting(rows: DataFrame) -> DataFrame:
        """``rows`` of the classes that share enough with others to be similar to any."""
        often = rows.groupBy("class").count().join(classes, "class").where(F.col("count") >= F.floor(smallest / 20) + 1)
        return rows.join(often.select("class"), "class", "left_semi")

    met = meeting(shared)
    hubs = met.groupBy("token").agg(F.min("class").alias("hub"), F.max("class").alias("last")).where("hub <> last")
    met = work.keep(met.join(hubs.drop("last"), "token"), "met")

    # Blocks around the hub of each class; the hub itself is in all of them.
    around = met.groupBy("class").agg(F.min("hub").alias("hub"))
    sizes = around.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SETS).alias("blocks"))
    placed = around.join(sizes, "hub").withColumn("block", F.pmod(F.xxhash64("class"), "blocks"))
    placed = work.keep(placed.select("class", "hub", "block"), "placed")
    found = placed.join(classes, "class").join(texts.withColumnRenamed("doc_id", "first_id"), "first_id")
    found = work.keep(found.select("class", "hub", "block", "text"), "found")
    hubs = placed.select("hub", "block").distinct().join(
        found.select(F.col("class").alias("hub"), "text").dropDuplicates(["hub"]), "hub"
    )
    members = found.unionByName(hubs.select(F.col("hub").alias("class"), "hub", "block", "text"))
    within = members.select("*", F.lit(0).alias("side"), F.col("class").alias("component"))
    links = "a long, b long"
    first = within.groupBy("hub", "block").applyInPandas(lambda rows: _links(rows, common.value, least), links)
    first = work.keep(first, "first")
    joined = work.keep(connected_components(first, work, "near"), "joined")

    # Prefix shingles whose classes are still apart: join the blocks that they connect.
    apart = met.select("class", "token").join(joined.withColumnRenamed("node", "class"), "class", "left")
    apart = apart.withColumn("component", F.coalesce("component", "class"))
    open_tokens = apart.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    apart = meeting(apart.join(open_tokens.select("token"), "token")).join(placed, "class")
    apart = work.keep(apart.select("token", "class", "component", "hub", "block"), "apart")
    held = apart.groupBy("token", F.struct("hub", "block").alias("b")).agg(F.min("component").alias("low"), F.max("component").alias("high"))
    mark = F.xxhash64("b", "low", "high")
    alike = held.groupBy("token").agg(F.bit_xor(mark).alias("x"), F.sum(mark.bitwiseAND(0xFFFFFFFF)).alias("y"))
    held = held.join(alike.groupBy("x", "y").agg(F.min("token").alias("token")).select("token"), "token")
    one, two = (held.select("token", *[F.col(c).alias(f"{c}{side}") for c in ("b", "low", "high")]) for side in (0, 1))
    differ = "b0 < b1 and (low0 <> high0 or low1 <> high1 or low0 <> low1)"
    pairs = work.keep(one.join(two, "token").where(differ).select("b0", "b1").distinct(), "pairs")
    open_classes = apart.select("class", "component").distinct()
    open_texts = found.join(open_classes, "class").select(F.struct("hub", "block").alias("b"), "class", "component", "text")
    sides = [
        pairs.withColumn("b", F.col(f"b{side}")).join(open_texts, "b").select("b0", "b1", F.lit(side).alias("side"), "class", "component", "text")
        for side in (0, 1)
    ]
    across = sides[0].unionByName(sides[1])
    second = across.groupBy("b0", "b1").applyInPandas(lambda rows: _links(rows, common.value, least), links)
    both = first.unionByName(second)
    final = work.keep(connected_components(both, work, "all"), "final")

    members = classes.join(final.withColumnRenamed("node", "class"), "class", "left")
    members = members.withColumn("component", F.coalesce("component", "class"))
    least_id = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = members.join(least_id, "component").select("class", "component", "component_id")
    result = documents_of.join(named, "class", "left")
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "class"))
    return result.select("doc_id", "n_shingles", own.alias("component_id"), component.alias("component"), "mark")


def without_near_duplicates(documents: DataFrame, least: int = LEAST) -> DataFrame:
    """``documents`` with one row of each near-duplicate class: the one with the smallest doc_id.

    Documents without a doc_id stay only where no similar document has one, and documents
    without words all stay.
    """
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "mark")
    found = similar_documents(documents, least).where("component is not null")
    first = found.groupBy("component").agg(F.min(order).alias("first")).select("first.doc_id", "first.mark")
    first = first.select(F.col("doc_id").alias("first_id"), F.col("mark").alias("first_mark"))
    rows = documents.select(F.struct("*").alias("row"), F.xxhash64("text").alias("mark"), F.col("text").rlike(r"[^\x20\x09-\x0D]").alias("words"))
    same = (F.col("mark") == F.col("first_mark")) & F.col("row.doc_id").cast("long").eqNullSafe(F.col("first_id"))
    kept = rows.where("words").join(first, same).dropDuplicates(["first_id", "first_mark"])
    return kept.select("row.*").unionByName(rows.where("not coalesce(words, false)").select("row.*"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return similar_documents(spark.read.parquet(f"{root}/documents.parquet"))
