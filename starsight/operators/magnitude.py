"""Magnitude analysis: counts and sums broken down by a dimension attribute.

Additive measures are pre-aggregated on the fact's key *before* the join to
the dimension: the fact collapses to one row per key (map-side partial
aggregation absorbs hot keys), so the join and the final regrouping move
only one row per key however large the fact grows. Because the join keeps
every matching dimension row, a repeated dimension key still counts its
lines once per copy, exactly as a line-level join would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsight.functions import avg4, div4, sum_long
from starsight.functions.sql_text import avg4_sql, div4_sql
from starsight.operators._star import DIM_KEY, match_dimension


def customers_by_country(customers: DataFrame) -> DataFrame:
    """Customer rows with a key per country, largest first."""
    return (
        customers.groupBy("country")
        .agg(F.count("customer_key").alias("total_customers"))
        .orderBy(F.desc("total_customers"))
    )


def customers_by_gender(customers: DataFrame) -> DataFrame:
    """Customer rows with a key per gender value, largest first."""
    return (
        customers.groupBy("gender")
        .agg(F.count("customer_key").alias("total_customers"))
        .orderBy(F.desc("total_customers"))
    )


def products_by_category(products: DataFrame) -> DataFrame:
    """Product rows with a key per category, largest first."""
    return (
        products.groupBy("category")
        .agg(F.count("product_key").alias("total_products"))
        .orderBy(F.desc("total_products"))
    )


def average_cost_by_category(products: DataFrame) -> DataFrame:
    """Mean non-NULL cost per category to four decimals, highest first."""
    return products.groupBy("category").agg(avg4("cost").alias("avg_costs")).orderBy(F.desc("avg_costs"))


def _sum_by_key(sales: DataFrame, key: str, measure: str, alias: str) -> DataFrame:
    return sales.groupBy(key).agg(sum_long(measure).alias(alias))


def revenue_by_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per product category ('' and NULL separate; orphans in NULL)."""
    per_product = _sum_by_key(sales, "product_key", "sales_amount", "revenue")
    return (
        match_dimension(per_product, products, "product_key", ["category"])
        .groupBy("category")
        .agg(F.sum("revenue").alias("total_revenue"))
        .orderBy(F.desc("total_revenue"))
    )


def revenue_by_customer(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue per customer-table (key, first_name, last_name); orphans form one NULL row."""
    per_customer = _sum_by_key(sales, "customer_key", "sales_amount", "revenue")
    return (
        match_dimension(per_customer, customers, "customer_key", ["first_name", "last_name"])
        .groupBy(F.col(DIM_KEY).alias("customer_key"), "first_name", "last_name")
        .agg(F.sum("revenue").alias("total_revenue"))
        .orderBy(F.desc("total_revenue"))
    )


def items_sold_by_country(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Quantity sold per customer country; orphans fall into NULL."""
    per_customer = _sum_by_key(sales, "customer_key", "quantity", "items")
    return (
        match_dimension(per_customer, customers, "customer_key", ["country"])
        .groupBy("country")
        .agg(F.sum("items").alias("total_sold_items"))
        .orderBy(F.desc("total_sold_items"))
    )


def average_order_value_by_country(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct orders, revenue and mean order value per customer country.

    Lines first collapse to one row per (customer_key, order_number); the
    join then carries orders, not lines.
    """
    per_order = sales.groupBy("customer_key", "order_number").agg(sum_long("sales_amount").alias("revenue"))
    return (
        match_dimension(per_order, customers, "customer_key", ["country"])
        .groupBy("country")
        .agg(
            F.count_distinct("order_number").alias("total_orders"),
            F.sum("revenue").alias("total_sales"),
        )
        .select(
            "country",
            "total_orders",
            "total_sales",
            F.when(F.col("total_orders") > 0, div4("total_sales", "total_orders")).alias("avg_order_value"),
        )
    )


def country_category_revenue_rollup(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and quantity by (country, category), country subtotals and a grand total.

    ``country_level`` / ``category_level`` tell whether a row is broken down
    by that column, which distinguishes a rolled-up NULL from a NULL value.
    """
    per_pair = sales.groupBy("customer_key", "product_key").agg(
        sum_long("sales_amount").alias("revenue"), sum_long("quantity").alias("units")
    )
    c = customers.select(F.col("customer_key").alias("c_key"), "country")
    p = products.select(F.col("product_key").alias("p_key"), "category")
    joined = per_pair.join(c, per_pair["customer_key"] == c["c_key"], "left").join(
        p, per_pair["product_key"] == p["p_key"], "left"
    )
    return joined.rollup("country", "category").agg(
        (F.grouping("country") == 0).alias("country_level"),
        (F.grouping("category") == 0).alias("category_level"),
        F.sum("revenue").alias("total_sales"),
        F.sum("units").alias("total_quantity"),
    ).select("country", "category", "country_level", "category_level", "total_sales", "total_quantity")


CUSTOMERS_BY_COUNTRY_SQL = """
SELECT country, count(customer_key) AS total_customers FROM dim_customers GROUP BY country
ORDER BY total_customers DESC
"""
CUSTOMERS_BY_GENDER_SQL = """
SELECT gender, count(customer_key) AS total_customers FROM dim_customers GROUP BY gender
ORDER BY total_customers DESC
"""
PRODUCTS_BY_CATEGORY_SQL = """
SELECT category, count(product_key) AS total_products FROM dim_products GROUP BY category
ORDER BY total_products DESC
"""
AVERAGE_COST_BY_CATEGORY_SQL = f"""
SELECT category, {avg4_sql('cost')} AS avg_costs FROM dim_products GROUP BY category
ORDER BY avg_costs DESC NULLS LAST
"""
REVENUE_BY_CATEGORY_SQL = """
SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
GROUP BY p.category ORDER BY total_revenue DESC NULLS LAST
"""
REVENUE_BY_CUSTOMER_SQL = """
SELECT c.customer_key, c.first_name, c.last_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY c.customer_key, c.first_name, c.last_name ORDER BY total_revenue DESC NULLS LAST
"""
ITEMS_SOLD_BY_COUNTRY_SQL = """
SELECT c.country, CAST(sum(f.quantity) AS BIGINT) AS total_sold_items
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY c.country ORDER BY total_sold_items DESC NULLS LAST
"""
AVERAGE_ORDER_VALUE_BY_COUNTRY_SQL = f"""
SELECT country, total_orders, total_sales,
       CASE WHEN total_orders > 0 THEN {div4_sql('total_sales', 'total_orders')} END AS avg_order_value
FROM (SELECT c.country, count(DISTINCT f.order_number) AS total_orders,
             CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
      FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
      GROUP BY c.country)
"""
COUNTRY_CATEGORY_REVENUE_ROLLUP_SQL = """
SELECT c.country, p.category,
       grouping(c.country) = 0 AS country_level, grouping(p.category) = 0 AS category_level,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_sales, CAST(sum(f.quantity) AS BIGINT) AS total_quantity
FROM fact_sales f
LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
LEFT JOIN dim_products p ON f.product_key = p.product_key
GROUP BY ROLLUP (c.country, p.category)
"""
