"""Dimension and date exploration."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsight.functions import whole_months, whole_years
from starsight.functions.sql_text import months_sql

DEFAULT_AS_OF = dt.date(2025, 1, 1)


def distinct_countries(customers: DataFrame) -> DataFrame:
    """Each country value once, compared exactly; NULL is one row."""
    return customers.select("country").distinct()


def product_hierarchy(products: DataFrame) -> DataFrame:
    """Distinct (category, subcategory, product_name) triples."""
    return products.select("category", "subcategory", "product_name").distinct()


def order_date_range(sales: DataFrame) -> DataFrame:
    """First and last order date and the completed months between them."""
    return sales.agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    ).select(
        "first_order_date",
        "last_order_date",
        whole_months("first_order_date", "last_order_date").alias("order_range_months"),
    )


def customer_age_range(customers: DataFrame, as_of: dt.date = DEFAULT_AS_OF, unit: str = "month") -> DataFrame:
    """Earliest and latest birthdate with ages at ``as_of``.

    Ages are completed months by default (``unit="year"`` gives years).
    """
    diff = whole_months if unit == "month" else whole_years
    ref = F.lit(as_of)
    return customers.agg(
        F.min("birthdate").alias("oldest_birthdate"),
        F.max("birthdate").alias("youngest_birthdate"),
    ).select(
        "oldest_birthdate",
        "youngest_birthdate",
        diff("oldest_birthdate", ref).alias("oldest_age"),
        diff("youngest_birthdate", ref).alias("youngest_age"),
    )


DISTINCT_COUNTRIES_SQL = "SELECT DISTINCT country FROM dim_customers"

PRODUCT_HIERARCHY_SQL = "SELECT DISTINCT category, subcategory, product_name FROM dim_products"

ORDER_DATE_RANGE_SQL = f"""
SELECT first_order_date, last_order_date,
       CAST({months_sql('first_order_date', 'last_order_date')} AS BIGINT) AS order_range_months
FROM (SELECT min(order_date) AS first_order_date, max(order_date) AS last_order_date FROM fact_sales)
"""

CUSTOMER_AGE_RANGE_SQL = f"""
SELECT oldest_birthdate, youngest_birthdate,
       CAST({months_sql('oldest_birthdate', "DATE '2025-01-01'")} AS BIGINT) AS oldest_age,
       CAST({months_sql('youngest_birthdate', "DATE '2025-01-01'")} AS BIGINT) AS youngest_age
FROM (SELECT min(birthdate) AS oldest_birthdate, max(birthdate) AS youngest_birthdate FROM dim_customers)
"""
