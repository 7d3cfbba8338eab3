"""Distributed prefix sums over a sorted histogram.

Ranking questions ("how many customers spend less than this one?", "how
much revenue do the top 5% earn?") need running totals in value order. A
window ordered over the whole table would run in a single task; instead the
histogram is range-partitioned on the value, each partition computes its
local running totals, and a tiny table of per-partition totals (one row per
partition, so its size is bounded by the partition count) supplies the
offsets. The range-partitioned histogram is checkpointed so both passes see
the same partition assignment, and so a lost executor does not force the
ranges to be recomputed differently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsight.operators._checkpoint import materialize


def prefix_totals(hist: DataFrame, value: str, weights: list[str], partitions: int | None = None) -> DataFrame:
    """Add, for each row of ``hist`` (unique ``value``), the sums of ``weights``
    over all rows with a strictly smaller ``value`` (``before_<w>``) and over
    all rows (``total_<w>``).
    """
    spark = hist.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(hist.repartitionByRange(n, F.col(value)).withColumn("_part", F.spark_partition_id()))

    part_totals = ranged.groupBy("_part").agg(*[F.sum(w).alias(f"_pt_{w}") for w in weights])
    earlier_parts = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    all_parts = Window.partitionBy()
    offsets = part_totals.select(
        "_part",
        *[F.coalesce(F.sum(f"_pt_{w}").over(earlier_parts), F.lit(0)).alias(f"_off_{w}") for w in weights],
        *[F.sum(f"_pt_{w}").over(all_parts).alias(f"total_{w}") for w in weights],
    )

    earlier_rows = Window.partitionBy("_part").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select(
        "*", *[F.coalesce(F.sum(w).over(earlier_rows), F.lit(0)).alias(f"_loc_{w}") for w in weights]
    )
    joined = local.join(F.broadcast(offsets), "_part")
    return joined.select(
        *hist.columns,
        *[(F.col(f"_loc_{w}") + F.col(f"_off_{w}")).alias(f"before_{w}") for w in weights],
        *[F.col(f"total_{w}") for w in weights],
    )


def next_in_group(
    df: DataFrame, key: str, order: list[str], value: str, out: str, partitions: int | None = None
) -> DataFrame:
    """Add ``out`` = ``value`` of the next row of the same ``key`` in ``order`` (NULL on the last).

    Equivalent to ``lead(value) over (partition by key order by order)``
    without gathering one key's rows into one task: rows are range-partitioned
    on (key, order), so a key with very many rows spans several partitions;
    ``lead`` runs inside each (partition, key) slice, and the last row of a
    slice takes the first row of the next non-empty partition when that row
    has the same key. The boundary table has one row per partition.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [key, *order]
    ranged = materialize(
        df.repartitionByRange(n, *[F.col(c) for c in sort_cols]).withColumn("_part", F.spark_partition_id())
    )
    firsts = ranged.groupBy("_part").agg(
        F.min_by(F.struct(F.col(key).alias("k"), F.col(value).alias("v")), F.struct(*sort_cols)).alias("f")
    )
    following = firsts.select(
        "_part", F.lead("f").over(Window.orderBy("_part")).alias("_next")
    )
    local = ranged.withColumn(out, F.lead(value).over(Window.partitionBy("_part", key).orderBy(*order)))
    joined = local.join(F.broadcast(following), "_part", "left")
    carried = F.when(F.col("_next.k") == F.col(key), F.col("_next.v"))
    return joined.select(*df.columns, F.coalesce(F.col(out), carried).alias(out))


def _ranged(df: DataFrame, sort_cols: list[str], partitions: int | None) -> DataFrame:
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(
        df.repartitionByRange(n, *[F.col(c) for c in sort_cols]).withColumn("_part", F.spark_partition_id())
    )


def sessions_in_group(
    df: DataFrame, key: str, time: str, tiebreak: str, gap_seconds: int, out: str, partitions: int | None = None
) -> DataFrame:
    """Add ``out`` = start time of the row's session within ``key``.

    Rows of a key ordered by (``time``, ``tiebreak``) form sessions: a new
    session starts at a key's first row and wherever the gap to the previous
    row is ``gap_seconds`` or more. Like :func:`next_in_group` this never
    gathers a key into one task: rows are range-partitioned on (key, time),
    each (partition, key) slice finds its own previous rows and session
    starts, and a per-partition boundary table (one row per partition)
    supplies the previous row and the running session start across slices.
    """
    sort_cols = [key, time, tiebreak]
    ranged = _ranged(df, sort_cols, partitions)
    in_slice = Window.partitionBy("_part", key).orderBy(time, tiebreak)
    order = F.struct(*sort_cols)

    bounds = ranged.groupBy("_part").agg(
        F.min_by(F.col(key), order).alias("first_key"),
        F.max_by(F.struct(F.col(key).alias("k"), F.col(time).alias("t")), order).alias("last"),
    )
    by_part = Window.orderBy("_part")
    prev_row = bounds.select("_part", "first_key", F.lag("last").over(by_part).alias("prev_last"))

    local = ranged.withColumn("_prev", F.lag(time).over(in_slice)).join(F.broadcast(prev_row), "_part", "left")
    carried_prev = F.when(
        F.col("_prev").isNull() & (F.col("prev_last.k") == F.col(key)), F.col("prev_last.t")
    ).otherwise(F.col("_prev"))
    starts = carried_prev.isNull() | (F.col(time) - carried_prev >= F.make_dt_interval(secs=F.lit(gap_seconds)))
    flagged = local.withColumn("_start_here", F.when(starts, F.col(time)))
    running = flagged.withColumn(
        "_local_start",
        F.max("_start_here").over(in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )

    # Running session start carried from earlier partitions holding the same key.
    last_start = running.groupBy("_part").agg(
        F.max_by(F.struct(F.col(key).alias("k"), F.col("_local_start").alias("s")), order).alias("tail")
    )
    per_key_so_far = last_start.select(
        "_part",
        F.col("tail.k").alias("tail_key"),
        F.max("tail.s").over(Window.partitionBy("tail.k").orderBy("_part")).alias("tail_start"),
    )
    carry = per_key_so_far.select(
        "_part",
        F.lag("tail_key").over(by_part).alias("carry_key"),
        F.lag("tail_start").over(by_part).alias("carry_start"),
    )
    final = running.join(F.broadcast(carry), "_part", "left")
    start = F.coalesce(F.col("_local_start"), F.when(F.col("carry_key") == F.col(key), F.col("carry_start")))
    return final.select(*df.columns, start.alias(out))
