"""How many rows an update of a table removed and added."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsight.operators._split import split_by_keys

FIGURES = ["rows_before", "rows_removed", "rows_added", "rows_after"]


def table_changes(before: DataFrame, after: DataFrame, touched: DataFrame | None = None) -> DataFrame:
    """One row: rows_before, rows_removed, rows_added, rows_after.

    Rows are equal if all columns are, with NULL equal to NULL, and each repeated row needs a partner of its
    own: of two copies before and one after, one was removed. Equal rows are counted together before they are shuffled.
    If the update replaces only rows with certain keys, ``touched`` has these keys, each once, in a column named as in
    the table. Then only such rows are compared; the others are counted where they lie.
    """
    parts = []
    if touched is not None:
        (before, old_rest), (after, new_rest) = (split_by_keys(table, touched) for table in (before, after))
        parts = [rest.agg(F.count(F.lit(1)).alias(name)) for rest, name in ((old_rest, "rows_before"), (new_rest, "rows_after"))]
    both = before.withColumn("_old", F.lit(1)).unionByName(after.withColumn("_old", F.lit(0)))
    counted = both.groupBy(*before.columns).agg(F.sum("_old").alias("old"), F.sum(1 - F.col("_old")).alias("new"))
    compared = counted.select(
        F.col("old").alias("rows_before"),
        F.greatest(F.col("old") - F.col("new"), F.lit(0)).alias("rows_removed"),
        F.greatest(F.col("new") - F.col("old"), F.lit(0)).alias("rows_added"),
        F.col("new").alias("rows_after"),
    )
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts, compared)
    return rows.agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in FIGURES])
