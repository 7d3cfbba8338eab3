"""Rankings: top and bottom products and customers.

Global top-n is ``orderBy(...).limit(n)``, which Spark plans as a
``TakeOrderedAndProject``: every task keeps its own n best rows and only
those are merged, so no task ever sorts the whole input. Ties are broken on
the group columns (ascending, NULL first) so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsight.functions import sum_long
from starsight.operators._star import DIM_KEY, distinct_counts, match_dimension
from starsight.operators.magnitude import revenue_by_customer


def _revenue_by_product_name(sales: DataFrame, products: DataFrame) -> DataFrame:
    per_product = sales.groupBy("product_key").agg(sum_long("sales_amount").alias("revenue"))
    return (
        match_dimension(per_product, products, "product_key", ["product_name"])
        .groupBy("product_name")
        .agg(F.sum("revenue").alias("total_revenue"))
    )


def top_products_by_revenue(sales: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """The n product names with the highest revenue, numbered 1..n."""
    order = [F.col("total_revenue").desc_nulls_last(), F.col("product_name").asc_nulls_first()]
    top = _revenue_by_product_name(sales, products).orderBy(*order).limit(n)
    return top.withColumn("rank_products", F.row_number().over(Window.orderBy(*order)).cast("bigint")).orderBy(
        "rank_products"
    )


def bottom_products_by_revenue(sales: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """The n lowest-revenue names among those that sold (NULL revenue first)."""
    return (
        _revenue_by_product_name(sales, products)
        .orderBy(F.col("total_revenue").asc_nulls_first(), F.col("product_name").asc_nulls_first())
        .limit(n)
    )


def _customer_ties() -> list[F.Column]:
    return [
        F.col("customer_key").asc_nulls_first(),
        F.col("first_name").asc_nulls_first(),
        F.col("last_name").asc_nulls_first(),
    ]


def top_customers_by_revenue(sales: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """The n customers (customer-table key and names) with the highest revenue."""
    return (
        revenue_by_customer(sales, customers)
        .orderBy(F.col("total_revenue").desc_nulls_last(), *_customer_ties())
        .limit(n)
    )


def orders_by_customer(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct orders per customer-table (key, first_name, last_name).

    Orders are counted per key before the join, so the join carries one row
    per key.
    """
    counts = distinct_counts(sales, customers, "customer_key", {"total_orders": "order_number"})
    return (
        match_dimension(counts, customers, "customer_key", ["first_name", "last_name"])
        .groupBy(F.col(DIM_KEY).alias("customer_key"), "first_name", "last_name")
        .agg(F.max("total_orders").alias("total_orders"))
    )


def top_customers_by_orders(
    sales: DataFrame, customers: DataFrame, n: int = 10, ascending: bool = False
) -> DataFrame:
    """The n customers with the most distinct orders (``ascending=True``: fewest)."""
    measure = F.col("total_orders").asc() if ascending else F.col("total_orders").desc()
    return orders_by_customer(sales, customers).orderBy(measure, *_customer_ties()).limit(n)


def bottom_customers_by_orders(sales: DataFrame, customers: DataFrame, n: int = 3) -> DataFrame:
    """The n ordering customers with the fewest distinct orders."""
    return top_customers_by_orders(sales, customers, n=n, ascending=True)


def top_products_per_category(
    sales: DataFrame, products: DataFrame, n: int = 3, buckets: int = 64
) -> DataFrame:
    """The n highest-revenue products of each category (orphan lines dropped).

    Ranking runs in two steps so a category holding most products is not
    sorted in one task: products are first ranked within (category, hash
    bucket of the key) and only each bucket's n best go on to the final
    per-category ranking.
    """
    per_product = sales.groupBy("product_key").agg(sum_long("sales_amount").alias("revenue"))
    p = products.select(F.col("product_key").alias("p_key"), "category", "product_name")
    grouped = (
        per_product.join(p, per_product["product_key"] == p["p_key"], "inner")
        .groupBy("category", F.col("p_key").alias("product_key"), "product_name")
        .agg(F.sum("revenue").alias("total_revenue"))
    )
    order = [
        F.col("total_revenue").desc_nulls_last(),
        F.col("product_key").asc_nulls_first(),
        F.col("product_name").asc_nulls_first(),
    ]
    bucket = F.pmod(F.xxhash64("product_key"), F.lit(buckets))
    local = (
        grouped.withColumn("_bucket", bucket)
        .withColumn("_r", F.row_number().over(Window.partitionBy("category", "_bucket").orderBy(*order)))
        .where(F.col("_r") <= n)
    )
    ranked = local.withColumn("rank_in_category", F.row_number().over(Window.partitionBy("category").orderBy(*order)))
    return ranked.where(F.col("rank_in_category") <= n).select(
        "category", "rank_in_category", "product_key", "product_name", "total_revenue"
    )


_PRODUCT_NAME_REVENUE = """
SELECT p.product_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
GROUP BY p.product_name
"""
TOP_PRODUCTS_BY_REVENUE_SQL = f"""
SELECT * FROM (
  SELECT product_name, total_revenue,
         row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, product_name ASC NULLS FIRST) AS rank_products
  FROM ({_PRODUCT_NAME_REVENUE})) WHERE rank_products <= 5 ORDER BY rank_products
"""
BOTTOM_PRODUCTS_BY_REVENUE_SQL = f"""
SELECT product_name, total_revenue FROM ({_PRODUCT_NAME_REVENUE})
ORDER BY total_revenue ASC NULLS FIRST, product_name ASC NULLS FIRST LIMIT 5
"""
_CUSTOMER_REVENUE = """
SELECT c.customer_key, c.first_name, c.last_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY c.customer_key, c.first_name, c.last_name
"""
_TIES_SQL = "customer_key ASC NULLS FIRST, first_name ASC NULLS FIRST, last_name ASC NULLS FIRST"
TOP_CUSTOMERS_BY_REVENUE_SQL = f"""
SELECT * FROM ({_CUSTOMER_REVENUE}) ORDER BY total_revenue DESC NULLS LAST, {_TIES_SQL} LIMIT 10
"""
_CUSTOMER_ORDERS = """
SELECT c.customer_key, c.first_name, c.last_name, count(DISTINCT f.order_number) AS total_orders
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY c.customer_key, c.first_name, c.last_name
"""
TOP_CUSTOMERS_BY_ORDERS_SQL = f"SELECT * FROM ({_CUSTOMER_ORDERS}) ORDER BY total_orders DESC, {_TIES_SQL} LIMIT 10"
BOTTOM_CUSTOMERS_BY_ORDERS_SQL = f"SELECT * FROM ({_CUSTOMER_ORDERS}) ORDER BY total_orders ASC, {_TIES_SQL} LIMIT 3"
TOP_PRODUCTS_PER_CATEGORY_SQL = """
SELECT category, CAST(rank_in_category AS INTEGER) AS rank_in_category, product_key, product_name, total_revenue
FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY total_revenue DESC NULLS LAST,
                                product_key ASC, product_name ASC NULLS FIRST) AS rank_in_category
  FROM (SELECT p.category, p.product_key, p.product_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
        FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key
        GROUP BY p.category, p.product_key, p.product_name))
WHERE rank_in_category <= 3
"""
