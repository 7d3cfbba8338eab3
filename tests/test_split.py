"""Rows with certain keys are told from the others, few of which are joined."""

from __future__ import annotations

from pyspark.sql import functions as F

from starsight.operators._split import likely_rows, split_by_keys
from starsight.operators.table_changes import table_changes


def test_rows_without_the_keys_are_rarely_joined(spark):
    rows = spark.range(40_000).select(F.when(F.col("id") % 100 > 0, F.concat(F.lit("n"), "id")).alias("k"), "id")
    keys = spark.range(0, 60_000, 10).select(F.concat(F.lit("n"), "id").alias("k"))
    found, others = split_by_keys(rows, keys)
    assert {r.id for r in found.collect()} == {n for n in range(0, 40_000, 10) if n % 100}
    assert sorted(r.id for r in others.collect()) == [n for n in range(40_000) if n % 10 or not n % 100]
    likely, unlisted = likely_rows(rows, keys)
    assert likely.count() + unlisted.count() == 40_000
    assert 3_600 <= likely.count() < 3_600 + 0.1 * 36_000
    none, everything = split_by_keys(rows, keys.limit(0))
    assert (none.count(), everything.count()) == (0, 40_000)


def test_changes_of_touched_keys(spark):
    before, after = (spark.createDataFrame(rows, "k string, n int") for rows in (
        [("a", 1), ("a", 1), ("b", 2), (None, 3), ("c", 4), ("c", 4)], [("a", 1), ("a", 5), ("a", 6), (None, 3), ("c", 4), ("c", 4)]))
    touched = spark.createDataFrame([("a",), ("b",), ("z",)], "k string")
    assert table_changes(before, after, touched).collect() == table_changes(before, after).collect()
    assert tuple(table_changes(before, after, touched).first()) == (6, 2, 2, 6)
