"""Mixing sources to target weights without sorting documents.

Every document has a hash; a source fills its budget with the documents below
a hash threshold. The threshold comes from nested histograms: sizes summed by
source and leading hash bits show in which bucket the budget ends, and only that
bucket is split by the next bits. Documents are then filtered by comparing
their hash with the threshold. A source whose target exceeds its size repeats
all its documents as often as they fit and picks the rest this way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsight.llm._scratch import Scratch
from starsight.operators._prefix import prefix_totals

WEIGHTS = (5, 2, 1)  # of the sources in order, repeating
MOST_COPIES = 3
BITS, LEVELS = 13, 3  # hash bits of a histogram, and histograms nested in each other
PASSES = 3  # over the documents that still fit into what is left of a budget
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame) -> DataFrame:
    """Add target to ``sources`` (name, weight, source_size): weighted shares of the sum of all sizes.

    A target stops at ``MOST_COPIES`` times its source's size and the excess goes to the
    other sources by weight, until none is above. With u the final words per unit of weight, each
    target is the smaller of u times its weight and its stop; u follows from running
    totals over the sources ordered by stop per weight.
    """
    stop = F.col("source_size") * MOST_COPIES
    given = sources.withColumn("per_weight", stop / F.col("weight"))
    levels = given.groupBy("per_weight").agg(F.sum(stop).alias("stops"), F.sum("weight").alias("weights"))
    running = prefix_totals(levels, "per_weight", ["stops", "weights"])
    total = F.col("total_stops") / MOST_COPIES
    stopped = F.col("per_weight") * (F.col("total_weights") - F.col("before_weights")) <= total - F.col("before_stops")
    unit = running.agg(
        ((F.max(total) - F.coalesce(F.sum(F.when(stopped, F.col("stops"))), F.lit(0))) / F.sum(F.when(~stopped, F.col("weights")))).alias("unit")
    )
    target = F.least(stop.cast("double"), F.col("unit") * F.col("weight"))
    return given.crossJoin(unit).select(*sources.columns, target.alias("target"))


def _fill(rows: DataFrame, budgets: DataFrame, work: Scratch, label: str) -> DataFrame:
    """Where each source's budget (name, left) ends: (name, ends_at, left, next_size).

    ``rows`` has name, hash and size; rows of a source whose leading hash bits lie below
    ``ends_at`` fill all of its budget but ``left``; ``next_size`` is the size of the rows at ``ends_at``.
    """
    state = budgets.select("name", F.lit(0).cast("long").alias("ends_at"), "left")
    for level in range(1, LEVELS + 1):
        before = F.shiftright("hash", 63 - BITS * (level - 1)) if level > 1 else F.lit(0)
        inside = rows.join(state, "name").where(before == F.col("ends_at")).withColumn("bits", F.shiftright("hash", 63 - BITS * level))
        if level == 2:  # from here on only the boundary buckets are read
            inside = work.keep(inside, label)
            rows = inside.select("name", "hash", "size")
        buckets = inside.groupBy("name", "left", "bits").agg(F.sum("size").alias("next_size"))
        before = F.coalesce(
            F.sum("next_size").over(Window.partitionBy("name").orderBy("bits").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        )
        last = F.max_by(F.struct(F.col("bits").alias("ends_at"), (F.col("left") - F.col("before")).alias("left"), "next_size"), "bits")
        state = buckets.withColumn("before", before).where(F.col("before") <= F.col("left")).groupBy("name").agg(last.alias("x"))
        state = state.select("name", "x.*")
        if level < LEVELS:
            state = state.drop("next_size")
    return state


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``documents`` (doc_id, text, source) with size, source_size, target and copies, how often the mix takes each.

    Sizes are words. Sources ordered by name, null last, get ``weights`` in turn. A source's
    pick ends before the document that would exceed its budget; smaller documents and one of the right
    size then fill what is left, so the words taken come near the target. A null or empty text has
    size 0 and is picked by its hash like any other. Rows with equal doc_id and text share a
    hash and are taken together. Copies never exceed ``MOST_COPIES``. The result depends on the rows
    alone, so reruns agree. Columns named like the added ones are replaced.
    """
    work = Scratch(documents.sparkSession)
    name = F.when(F.col("source").isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), F.col("source")))  # null last
    mark = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1)
    given = documents.drop("size", "source_size", "target", "copies")
    rows = work.keep(given.select(name.alias("name"), mark.alias("hash"), word_count(F.col("text")).alias("size")), "rows")

    sources = rows.groupBy("name").agg(F.sum("size").alias("source_size"))
    ordered = prefix_totals(sources.withColumn("one", F.lit(1)), "name", ["one"])
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("before_one") % len(weights) + 1).cast("int"))
    targets = source_targets(ordered.select("name", weight.alias("weight"), "source_size"))
    copies = F.when(F.col("source_size") > 0, F.least(F.floor(F.col("target") / F.col("source_size")), F.lit(MOST_COPIES))).otherwise(0)
    budget = F.when(copies < MOST_COPIES, F.col("target") - copies * F.col("source_size")).otherwise(0.0)
    plan = work.keep(targets.select("*", copies.alias("all_copies"), budget.alias("budget")), "plan")

    # Each pass fills what the one before it left with smaller documents.
    cut, picked = F.shiftright("hash", 63 - BITS * LEVELS), F.lit(False)
    ends = plan.withColumn("left", F.col("budget"))
    for turn in range(PASSES):
        fitting = rows.join(ends.drop("source_size"), "name").where((F.col("size") <= F.col("left")) & ~picked)
        filled = _fill(fitting.select("name", "hash", "size"), ends, work, f"bucket-{turn}")
        filled = filled.select("name", F.col("ends_at").alias(f"end_{turn}"), F.col("left").alias("rest"))
        ends = ends.withColumnRenamed("left", f"most_{turn}").join(filled, "name", "left")
        ends = work.keep(ends.withColumn("left", F.coalesce("rest", f"most_{turn}")).drop("rest"), f"ends-{turn}")
        picked = picked | F.coalesce((F.col("size") <= F.col(f"most_{turn}")) & (cut < F.col(f"end_{turn}")), F.lit(False))
    # One more document, whose size is nearest to what is still left, if that comes nearer.
    others = rows.join(ends.drop("source_size"), "name").where(~picked & (F.col("size") > 0) & (F.col("size") < 2 * F.col("left")))
    closest = F.min_by("hash", F.struct(F.abs(F.col("size") - F.col("left")), "hash"))
    ends = work.keep(ends.join(others.groupBy("name").agg(closest.alias("closest")), "name", "left"), "ends")
    picked = picked | F.coalesce(F.col("hash") == F.col("closest"), F.lit(False))
    extra = F.when(picked, 1).otherwise(0)
    marked = given.select(F.struct("*").alias("row"), name.alias("name"), mark.alias("hash"), word_count(F.col("text")).alias("size"))
    added = (F.col("all_copies") + F.when(F.col("all_copies") < MOST_COPIES, extra).otherwise(0)).cast("int")
    return marked.join(ends, "name").select("row.*", "size", "source_size", "target", added.alias("copies"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    mixed = mix_sources(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
