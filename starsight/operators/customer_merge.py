"""Merging the customer keys of the same person, and moving their sales to the key that stays.

Who is the same person comes from ``customer_clusters``. Only keys that change are joined to the
sales, and most persons have one key, so that join stays small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsight.functions import sum_long
from starsight.operators.customer_clusters import customer_duplicate_clusters


def replaced_keys(customers: DataFrame) -> DataFrame:
    """(old_key, new_key) for each key of a person with several keys, the one that stays included."""
    return customer_duplicate_clusters(customers).select(F.col("customer_key").alias("old_key"), F.col("cluster_id").alias("new_key"))


def _rekeyed(rows: DataFrame, keys: DataFrame) -> DataFrame:
    joined = rows.join(keys, rows["customer_key"] == keys["old_key"], "left")
    return joined.withColumn("customer_key", F.coalesce("new_key", "customer_key")).drop("old_key", "new_key")


def move_sales(sales: DataFrame, keys: DataFrame) -> DataFrame:
    """``sales`` with the key that stays in place of each replaced one; no line is lost or doubled."""
    return _rekeyed(sales, keys).select(*sales.columns)


def _best(name: str, kind: str) -> Column:
    """One stored value of a person's rows: a known one if any, then of the latest create_date, then the smallest."""
    value, made = F.col(name), F.col("create_date")
    unknown = value.isNull() | value.isin("", "n/a") if kind == "string" else value.isNull()
    order = F.struct(unknown.alias("u"), made.isNull().alias("m"), (-F.unix_date(made)).alias("d"), value.isNull().alias("n"), value.alias("v"))
    return F.min(order)["v"].alias(name)


def merge_customers(customers: DataFrame, keys: DataFrame) -> DataFrame:
    """One row per person: the customer columns, under the smallest key, and merged_keys, how many keys there were.

    create_date is the earliest; every other column is chosen on its own.
    """
    kept = [_best(name, kind) for name, kind in customers.dtypes if name not in ("customer_key", "create_date")]
    rows = _rekeyed(customers.withColumn("own_key", F.col("customer_key")), keys)
    merged = rows.groupBy("customer_key").agg(*kept, F.min("create_date").alias("create_date"), F.count_distinct("own_key").alias("merged_keys"))
    return merged.select(*customers.columns, "merged_keys")


def with_sales(merged: DataFrame, sales: DataFrame) -> DataFrame:
    """``merged`` customers with the number and the sum of their order lines."""
    totals = sales.groupBy("customer_key").agg(F.count(F.lit(1)).alias("order_lines"), sum_long("sales_amount").alias("total_sales"))
    return merged.join(totals, "customer_key", "left").select(*merged.columns, F.coalesce("order_lines", F.lit(0)).alias("order_lines"), "total_sales")
