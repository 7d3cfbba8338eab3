"""Data-quality checks on the star schema.

The checks count what would otherwise silently skew figures: orphan keys,
undated and zero-quantity lines, amounts that disagree with quantity times
price, re-delivered rows and repeated dimension keys. Orphan checks compare
per-key line counts (one row per fact key) with the dimension's keys, so
the join moves keys, not lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsight.functions import sum_long
from starsight.operators._star import without_match


def _amount_mismatch() -> F.Column:
    return (
        F.col("sales_amount").isNotNull()
        & F.col("quantity").isNotNull()
        & F.col("price").isNotNull()
        & (F.col("sales_amount").cast("bigint") != F.col("quantity").cast("bigint") * F.col("price").cast("bigint"))
    )


def _orphan_lines(sales: DataFrame, dim: DataFrame, key: str, check: str) -> DataFrame:
    per_key = sales.groupBy(key).agg(F.count(F.lit(1)).alias("lines"))
    return without_match(per_key, dim, key).agg(
        F.lit(check).alias("check_name"), F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("bad_rows")
    )


def warehouse_integrity_check(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One row per known defect with its count; every check always appears."""
    line_checks = sales.agg(
        F.count_if(F.col("order_date").isNull()).alias("undated_line"),
        F.count_if(F.col("quantity") == 0).alias("zero_quantity"),
        F.count_if(_amount_mismatch()).alias("amount_mismatch"),
        F.count_if(F.col("shipping_date") < F.col("order_date")).alias("ship_before_order"),
        F.count(F.lit(1)).alias("_rows"),
    )
    repeated = sales.distinct().agg(F.count(F.lit(1)).alias("_distinct"))
    line_rows = line_checks.unpivot(
        [], ["undated_line", "zero_quantity", "amount_mismatch", "ship_before_order"], "check_name", "bad_rows"
    )
    repeated_row = (
        line_checks.select("_rows")
        .unionByName(repeated.select(F.col("_distinct").alias("_rows")).select((-F.col("_rows")).alias("_rows")))
        .agg(F.lit("repeated_line").alias("check_name"), F.sum("_rows").alias("bad_rows"))
    )
    dup_customers = customers.agg(
        F.lit("duplicate_customer_key").alias("check_name"),
        (F.count(F.lit(1)) - F.count_distinct("customer_key")).alias("bad_rows"),
    )
    dup_products = products.agg(
        F.lit("duplicate_product_key").alias("check_name"),
        (F.count(F.lit(1)) - F.count_distinct("product_key")).alias("bad_rows"),
    )
    parts = [
        _orphan_lines(sales, customers, "customer_key", "orphan_customer"),
        _orphan_lines(sales, products, "product_key", "orphan_product"),
        line_rows,
        repeated_row,
        dup_customers,
        dup_products,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("check_name", F.col("bad_rows").cast("bigint"))


def checked_order_lines(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Each distinct order line once, with the names of all its defects in ``defects`` (empty if it is sound).

    Keys are matched to the distinct keys of a dimension, so a repeated key never
    multiplies lines.
    """
    lines = sales.distinct()
    for dim, key in ((customers, "customer_key"), (products, "product_key")):
        known = dim.select(F.col(key).alias(f"_{key}")).distinct()
        lines = lines.join(known, F.col(key) == F.col(f"_{key}"), "left")
    defects = {
        "orphan_customer": F.col("_customer_key").isNull(),
        "orphan_product": F.col("_product_key").isNull(),
        "undated_line": F.col("order_date").isNull(),
        "zero_quantity": F.col("quantity") == 0,
        "amount_mismatch": _amount_mismatch(),
        "ship_before_order": F.col("shipping_date") < F.col("order_date"),
    }
    named = F.array_compact(F.array(*[F.when(found, F.lit(name)) for name, found in defects.items()]))
    return lines.select(*sales.columns, named.alias("defects"))


def sales_amount_mismatches(sales: DataFrame) -> DataFrame:
    """Order lines whose amount differs from quantity times price."""
    expected = F.col("quantity").cast("bigint") * F.col("price").cast("bigint")
    return sales.where(_amount_mismatch()).select(
        "order_number",
        "product_key",
        "customer_key",
        "order_date",
        "sales_amount",
        "quantity",
        "price",
        expected.alias("expected_amount"),
        (F.col("sales_amount").cast("bigint") - expected).alias("difference"),
    )


def latest_change_per_key(updates: DataFrame) -> DataFrame:
    """The winning change per customer key: latest ``changed_at``, ties by larger ``change_id``.

    An aggregate (``max_by``) rather than a window: partial aggregation keeps
    one candidate per key per task, so a key with many changes is cheap.
    """
    order = F.struct("changed_at", "change_id")
    return updates.groupBy("customer_key").agg(F.max_by(F.struct(*updates.columns), order).alias("w")).select("w.*")


def late_arriving_customer_keys(sales: DataFrame, customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Fact customer keys missing from the customer table, and whether a later
    change record (whose winner is an upsert) supplies them."""
    per_key = sales.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("lines"),
        sum_long("sales_amount").alias("total_sales"),
        F.min("order_date").alias("first_seen"),
    )
    missing = without_match(per_key, customers, "customer_key")
    winners = latest_change_per_key(updates).select("customer_key", F.col("op").alias("winner_op"))
    return missing.join(winners, "customer_key", "left").select(
        "customer_key",
        "lines",
        "total_sales",
        F.coalesce(F.col("winner_op") == "upsert", F.lit(False)).alias("resolved"),
        "first_seen",
    )


WAREHOUSE_INTEGRITY_CHECK_SQL = """
SELECT 'orphan_customer' AS check_name,
       (SELECT count(*) FROM fact_sales f WHERE NOT EXISTS
          (SELECT 1 FROM dim_customers c WHERE c.customer_key = f.customer_key)) AS bad_rows
UNION ALL SELECT 'orphan_product', (SELECT count(*) FROM fact_sales f WHERE NOT EXISTS
          (SELECT 1 FROM dim_products p WHERE p.product_key = f.product_key))
UNION ALL SELECT 'undated_line', (SELECT count(*) FROM fact_sales WHERE order_date IS NULL)
UNION ALL SELECT 'zero_quantity', (SELECT count(*) FROM fact_sales WHERE quantity = 0)
UNION ALL SELECT 'amount_mismatch', (SELECT count(*) FROM fact_sales
          WHERE sales_amount IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL
            AND CAST(sales_amount AS BIGINT) <> CAST(quantity AS BIGINT) * price)
UNION ALL SELECT 'repeated_line', (SELECT count(*) FROM fact_sales) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fact_sales))
UNION ALL SELECT 'duplicate_customer_key', (SELECT count(*) - count(DISTINCT customer_key) FROM dim_customers)
UNION ALL SELECT 'duplicate_product_key', (SELECT count(*) - count(DISTINCT product_key) FROM dim_products)
UNION ALL SELECT 'ship_before_order', (SELECT count(*) FROM fact_sales WHERE shipping_date < order_date)
"""
SALES_AMOUNT_MISMATCHES_SQL = """
SELECT order_number, product_key, customer_key, order_date, sales_amount, quantity, price,
       CAST(quantity AS BIGINT) * price AS expected_amount,
       CAST(sales_amount AS BIGINT) - CAST(quantity AS BIGINT) * price AS difference
FROM fact_sales
WHERE sales_amount IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL
  AND CAST(sales_amount AS BIGINT) <> CAST(quantity AS BIGINT) * price
"""
LATE_ARRIVING_CUSTOMER_KEYS_SQL = """
WITH k AS (
  SELECT customer_key, count(*) AS lines, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
         min(order_date) AS first_seen
  FROM fact_sales f WHERE NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_key = f.customer_key)
  GROUP BY customer_key),
w AS (
  SELECT customer_key, arg_max(op, (changed_at, change_id)) AS op FROM customer_updates GROUP BY customer_key)
SELECT k.customer_key, lines, total_sales, coalesce(w.op = 'upsert', false) AS resolved, first_seen
FROM k LEFT JOIN w USING (customer_key)
"""
CLEAN_SALES_FACT_SQL = """
SELECT DISTINCT * FROM fact_sales
WHERE customer_key IN (SELECT customer_key FROM dim_customers) AND product_key IN (SELECT product_key FROM dim_products)
  AND order_date IS NOT NULL AND coalesce(quantity, 1) <> 0 AND coalesce(shipping_date, order_date) >= order_date
  AND coalesce(sales_amount = CAST(quantity AS BIGINT) * price, true)
"""
