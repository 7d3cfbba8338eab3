"""Global measures: one-row totals over the fact or product table.

Each measure is a single aggregate, so Spark computes partial results in
every task and merges a handful of rows; distinct counts shuffle only the
distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsight.functions import avg4, sum_long
from starsight.functions.sql_text import avg4_sql


def total_sales(sales: DataFrame) -> DataFrame:
    """Total revenue (NULL when no amount is present)."""
    return sales.agg(sum_long("sales_amount").alias("total_sales"))


def total_quantity(sales: DataFrame) -> DataFrame:
    """Total items sold."""
    return sales.agg(sum_long("quantity").alias("total_quantity"))


def average_price(sales: DataFrame) -> DataFrame:
    """Mean line price, each line counted once whatever its quantity."""
    return sales.agg(avg4("price").alias("avg_price"))


def order_line_count(sales: DataFrame) -> DataFrame:
    """Lines carrying an order number (counts lines, not orders)."""
    return sales.agg(F.count("order_number").alias("total_orders"))


def order_count(sales: DataFrame) -> DataFrame:
    """Distinct order numbers."""
    return sales.agg(F.count_distinct("order_number").alias("total_orders"))


def product_count(products: DataFrame) -> DataFrame:
    """Product rows carrying a name."""
    return products.agg(F.count("product_name").alias("total_products"))


def product_name_count(products: DataFrame) -> DataFrame:
    """Distinct product names."""
    return products.agg(F.count_distinct("product_name").alias("total_products"))


def customer_line_count(sales: DataFrame) -> DataFrame:
    """Lines carrying a customer key (counts lines, not customers)."""
    return sales.agg(F.count("customer_key").alias("total_customers"))


def ordering_customer_count(sales: DataFrame) -> DataFrame:
    """Distinct customer keys on order lines, orphans included."""
    return sales.agg(F.count_distinct("customer_key").alias("total_customers"))


KPI_LABELS = {
    # Measure labels of the KPI list, exactly as published (mixed case included).
    "total_sales": "Total Sales",
    "total_quantity": "Total_quantity",
    "total_orders": "Total_orders",
    "total_products": "total_products",
    "total_customers": "Total_customers",
}


def kpi_summary(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Headline KPIs as (measure_name, measure_value) rows.

    The four fact measures come from one aggregate (one fact scan), unpivoted
    to rows, then unioned with the product-name count.
    """
    fact = sales.agg(
        sum_long("sales_amount").alias("total_sales"),
        sum_long("quantity").alias("total_quantity"),
        F.count_distinct("order_number").cast("bigint").alias("total_orders"),
        F.count_distinct("customer_key").cast("bigint").alias("total_customers"),
    )
    fact_rows = fact.unpivot(
        [], ["total_sales", "total_quantity", "total_orders", "total_customers"], "measure", "measure_value"
    )
    product_rows = products.agg(F.count_distinct("product_name").cast("bigint").alias("measure_value")).select(
        F.lit("total_products").alias("measure"), "measure_value"
    )
    labels = F.create_map(*[F.lit(x) for kv in KPI_LABELS.items() for x in kv])
    return fact_rows.unionByName(product_rows).select(
        labels[F.col("measure")].alias("measure_name"), F.col("measure_value").cast("bigint")
    )


TOTAL_SALES_SQL = "SELECT CAST(sum(sales_amount) AS BIGINT) AS total_sales FROM fact_sales"
TOTAL_QUANTITY_SQL = "SELECT CAST(sum(quantity) AS BIGINT) AS total_quantity FROM fact_sales"
AVERAGE_PRICE_SQL = f"SELECT {avg4_sql('price')} AS avg_price FROM fact_sales"
ORDER_LINE_COUNT_SQL = "SELECT count(order_number) AS total_orders FROM fact_sales"
ORDER_COUNT_SQL = "SELECT count(DISTINCT order_number) AS total_orders FROM fact_sales"
PRODUCT_COUNT_SQL = "SELECT count(product_name) AS total_products FROM dim_products"
PRODUCT_NAME_COUNT_SQL = "SELECT count(DISTINCT product_name) AS total_products FROM dim_products"
CUSTOMER_LINE_COUNT_SQL = "SELECT count(customer_key) AS total_customers FROM fact_sales"
ORDERING_CUSTOMER_COUNT_SQL = "SELECT count(DISTINCT customer_key) AS total_customers FROM fact_sales"
KPI_SUMMARY_SQL = """
SELECT 'Total Sales' AS measure_name, CAST(sum(sales_amount) AS BIGINT) AS measure_value FROM fact_sales
UNION ALL SELECT 'Total_quantity', CAST(sum(quantity) AS BIGINT) FROM fact_sales
UNION ALL SELECT 'Total_orders', count(DISTINCT order_number) FROM fact_sales
UNION ALL SELECT 'total_products', count(DISTINCT product_name) FROM dim_products
UNION ALL SELECT 'Total_customers', count(DISTINCT customer_key) FROM fact_sales
"""
