"""Joining order lines to a dimension.

Every operator matches a fact row to *every* dimension row with its key
(left outer join): orphan lines keep NULL dimension columns and fall into
one NULL group, and a key repeated in the dimension counts its lines once
per copy. The dimension's own key is exposed (as ``dim_key``) so grouping
happens on the dimension side, as the reports require.

No broadcast is forced: adaptive execution broadcasts a dimension only when
its measured size is under the broadcast threshold and otherwise keeps a
sort-merge join, splitting skewed keys (one product holds a tenth of all
lines) with its skew-join handling.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsight.operators._split import likely_rows

DIM_KEY = "dim_key"


def match_dimension(fact: DataFrame, dim: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Left-join ``fact`` to ``dim`` on ``key``; adds ``dim_key`` and ``columns``."""
    d = dim.select(F.col(key).alias(DIM_KEY), *columns)
    return fact.join(d, fact[key] == d[DIM_KEY], "left")


def without_match(rows: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """The ``rows``, one for each ``key``, that no row of ``dim`` matches.

    An anti join would be moved below the aggregate that made ``rows`` and then shuffle every line.
    """
    known = dim.select(F.col(key).alias(DIM_KEY)).distinct()
    return rows.join(known, rows[key] == known[DIM_KEY], "left").where(F.col(DIM_KEY).isNull()).select(*rows.columns)


def distinct_counts(fact: DataFrame, dim: DataFrame, key: str, counted: dict[str, str]) -> DataFrame:
    """How many different values of some columns the rows of each ``key`` have: ``counted`` maps new names to columns.

    To be joined to ``dim``, where a group's number is the largest of its rows; each row has one number, the others are
    NULL. All keys that ``dim`` lacks form one group there, so a row with a NULL key counts over all of them at once.
    Their rows are told from most others before they are shuffled. The join that follows is an inner one, as a semi join
    would be moved below that step.
    """
    orphans = without_match(fact.select(key).distinct(), dim, key)
    likely, _ = likely_rows(fact.select(key, *counted.values()), orphans)
    lines = likely.join(orphans.withColumnRenamed(key, "_orphan"), F.col(key).eqNullSafe(F.col("_orphan")))
    numbers = {name: F.count_distinct(column).alias(name) for name, column in counted.items()}
    together = lines.agg(*numbers.values(), F.count(F.lit(1)).alias("_lines")).where("_lines > 0")
    together = together.select(F.lit(None).cast(fact.schema[key].dataType).alias(key), *counted)
    each = [fact.groupBy(key).agg(number) for number in numbers.values()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), each, together)


def dated(sales: DataFrame) -> DataFrame:
    """Order lines with an order date."""
    return sales.where(F.col("order_date").isNotNull())
