"""Basket analysis: order sizes, product pairs and frequent itemsets.

A basket is the set of distinct product keys of one order. Sets grow by one
product at a time, and only from sets that are frequent already, since a set cannot be in
more orders than its parts. So rare products leave before any pair is formed, and no set larger
than asked for is ever built.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsight.operators._checkpoint import materialize

KEPT = StorageLevel.MEMORY_AND_DISK


def basket_size_distribution(sales: DataFrame) -> DataFrame:
    """Orders per number of lines, with the mean units per order."""
    per_order = (
        sales.where(F.col("order_number").isNotNull())
        .groupBy("order_number")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.coalesce(F.col("quantity").cast("bigint"), F.lit(0))).alias("units"),
        )
    )
    return per_order.groupBy("lines").agg(
        F.count(F.lit(1)).alias("orders"), F.avg(F.col("units").cast("double")).alias("avg_units")
    )


def _frequent_sets(sales: DataFrame, min_support: float, min_orders: int, max_size: int) -> tuple[DataFrame, int]:
    """(items, freq) for every set of up to ``max_size`` products in at least max(ceil(min_support * T), min_orders)
    orders, and T, the number of orders."""
    held = sales.where("order_number is not null").select("order_number", F.col("product_key").alias("last")).distinct().persist(KEPT)
    total = held.select("order_number").distinct().count()
    threshold = max(math.ceil(min_support * total - 1e-9), min_orders)
    found, kept = None, [held]
    held = held.withColumn("before", F.array().cast("array<bigint>"))  # a set: the products before the last, ascending
    for size in range(1, max_size + 1):
        frequent = held.groupBy("before", "last").agg(F.count(F.lit(1)).alias("freq")).where(F.col("freq") >= threshold)
        frequent = materialize(frequent)
        sets = frequent.select(F.concat("before", F.array("last")).alias("items"), "freq")
        found = sets if found is None else found.unionByName(sets)
        if size < max_size:
            # Sets of an order that differ in their last product only make the next larger ones.
            grown = held.join(frequent.select("before", "last"), ["before", "last"], "left_semi")
            grown = grown.groupBy("order_number", "before").agg(F.array_sort(F.collect_list("last")).alias("lasts")).where(F.size("lasts") > 1)
            grown = grown.select("order_number", "before", "lasts", F.posexplode("lasts").alias("at", "one"))
            later = F.explode(F.slice("lasts", F.col("at") + 2, F.size("lasts")))
            held = grown.select("order_number", F.concat("before", F.array("one")).alias("before"), later.alias("last")).persist(KEPT)
            kept.append(held)
    for rows in kept:  # the sets found are stored already
        rows.unpersist()
    return found, total


def frequent_product_pairs(sales: DataFrame, min_support: float = 0.001, min_orders: int = 2) -> DataFrame:
    """Product pairs bought in the same order, with support, confidence and lift."""
    itemsets, total = _frequent_sets(sales, min_support, min_orders, 2)
    singles = itemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("k"), F.col("freq").alias("n"))
    pairs = itemsets.where(F.size("items") == 2).select(
        F.array_min("items").alias("product_a"), F.array_max("items").alias("product_b"), F.col("freq").alias("pair_orders")
    )
    a = singles.select(F.col("k").alias("product_a"), F.col("n").alias("orders_a"))
    b = singles.select(F.col("k").alias("product_b"), F.col("n").alias("orders_b"))
    t = F.lit(float(total)) if total else F.lit(None).cast("double")
    return (
        pairs.join(a, "product_a")
        .join(b, "product_b")
        .select(
            "product_a",
            "product_b",
            "pair_orders",
            (F.col("pair_orders") / t).alias("support"),
            (F.col("pair_orders") / F.col("orders_a")).alias("confidence"),
            ((F.col("pair_orders") / t) / ((F.col("orders_a") / t) * (F.col("orders_b") / t))).alias("lift"),
        )
    )


def frequent_itemsets(
    sales: DataFrame, min_support: float = 0.002, min_orders: int = 2, max_size: int = 3
) -> DataFrame:
    """Every product set of up to ``max_size`` items in enough baskets."""
    itemsets, total = _frequent_sets(sales, min_support, min_orders, max_size)
    t = F.lit(float(total)) if total else F.lit(None).cast("double")
    return itemsets.select(
        F.array_sort("items").alias("items"),
        F.size("items").alias("size"),
        F.col("freq").alias("orders"),
        (F.col("freq") / t).alias("support"),
    )


BASKET_SIZE_DISTRIBUTION_SQL = """
WITH o AS (SELECT order_number, count(*) AS lines, sum(coalesce(quantity, 0)) AS units
           FROM fact_sales WHERE order_number IS NOT NULL GROUP BY 1)
SELECT lines, count(*) AS orders, avg(CAST(units AS DOUBLE)) AS avg_units FROM o GROUP BY 1
"""
_BASKETS_SQL = """
WITH b AS (SELECT DISTINCT order_number, product_key FROM fact_sales WHERE order_number IS NOT NULL),
t AS (SELECT count(DISTINCT order_number) AS t FROM b),
s AS (SELECT product_key, count(*) AS n FROM b GROUP BY 1)
"""
FREQUENT_PRODUCT_PAIRS_SQL = (
    _BASKETS_SQL
    + """
, p AS (SELECT x.product_key AS product_a, y.product_key AS product_b, count(*) AS pair_orders
        FROM b x JOIN b y ON x.order_number = y.order_number AND x.product_key < y.product_key GROUP BY 1, 2)
SELECT product_a, product_b, pair_orders, pair_orders / t AS support, pair_orders / sa.n AS confidence,
       (pair_orders / t) / ((sa.n / t) * (sb.n / t)) AS lift
FROM p, t, s sa, s sb
WHERE sa.product_key = product_a AND sb.product_key = product_b
  AND pair_orders >= 2 AND pair_orders >= ceil(0.001 * t - 1e-9)
"""
)
FREQUENT_ITEMSETS_SQL = (
    _BASKETS_SQL
    + """
, th AS (SELECT greatest(CAST(ceil(0.002 * t - 1e-9) AS BIGINT), 2) AS th FROM t),
i1 AS (SELECT [product_key] AS items, n AS orders FROM s),
i2 AS (SELECT [x.product_key, y.product_key] AS items, count(*) AS orders
       FROM b x JOIN b y ON x.order_number = y.order_number AND x.product_key < y.product_key GROUP BY 1),
i3 AS (SELECT [x.product_key, y.product_key, z.product_key] AS items, count(*) AS orders
       FROM b x JOIN b y ON x.order_number = y.order_number AND x.product_key < y.product_key
                JOIN b z ON z.order_number = x.order_number AND y.product_key < z.product_key GROUP BY 1),
a AS (SELECT * FROM i1 UNION ALL SELECT * FROM i2 UNION ALL SELECT * FROM i3)
SELECT items, CAST(len(items) AS INTEGER) AS size, orders, orders / t AS support
FROM a, t, th WHERE orders >= th
"""
)
