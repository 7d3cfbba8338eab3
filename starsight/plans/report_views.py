"""The customer and product reports as catalog views, computed whenever they are read.

A view follows its tables and, unless ``as_of`` fixes a day, the date of the read. It gives the rows
and columns of ``operators.reports``, which describes the figures. Here too, lines are reduced to
sums and numbers per key before they meet the dimension. The keys that it lacks form one group, whose orders
are counted together: their number is the largest of the group. A bitmap of these keys finds their lines (see
``operators._split``), so that other lines are not shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from starsight.operators import order_feed
from starsight.operators._split import BITMAP_BITS, LISTED, bits_for
from starsight.operators.reports import DEFAULT_AS_OF
from starsight.plans._tables import replace_table, table_name
from starsight.sources.tables import Star, read_table, table_path
from starsight.sources.warehouse import publish_version

CUSTOMERS_VIEW, PRODUCTS_VIEW = "gold_report_customers", "gold_report_products"

REDUCED = """
WITH lines AS (SELECT * FROM {sales} WHERE order_date IS NOT NULL),
orphans AS (
  SELECT f.{key} FROM (SELECT DISTINCT {key} FROM lines) f LEFT JOIN (SELECT DISTINCT {key} FROM {dimension}) d ON f.{key} = d.{key}
  WHERE d.{key} IS NULL),
bitmaps AS (
  SELECT _bitmap, bitmap_construct_agg(_bit) AS _bits
  FROM (SELECT /*+ REPARTITION(_bitmap) */ floor(place / {bitmap_bits}) AS _bitmap, place % {bitmap_bits} AS _bit
        FROM (SELECT pmod(xxhash64({key}), {bits}) AS place FROM orphans))
  GROUP BY _bitmap),
likely AS (
  SELECT /*+ BROADCAST(bitmaps) */ {key}, order_number, {other}
  FROM (SELECT *, floor(place / {bitmap_bits}) AS _bitmap, place % {bitmap_bits} AS _bit
        FROM (SELECT {key}, order_number, {other}, pmod(xxhash64({key}), {bits}) AS place FROM lines)) JOIN bitmaps USING (_bitmap)
  WHERE {listed}),
reduced AS (
  SELECT {key} AS fact_key, NULL AS orders, NULL AS others, sum(sales_amount) AS sales, sum(quantity) AS units,
         min(order_date) AS first_day, max(order_date) AS last_day,
         sum(sales_amount / nullif(CAST(quantity AS INT), 0)) AS prices, count(sales_amount / nullif(CAST(quantity AS INT), 0)) AS priced
  FROM lines GROUP BY {key}
  UNION ALL
  SELECT {key}, count(DISTINCT order_number), NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM lines GROUP BY {key}
  UNION ALL
  SELECT {key}, NULL, count(DISTINCT {other}), NULL, NULL, NULL, NULL, NULL, NULL FROM lines GROUP BY {key}
  UNION ALL
  SELECT NULL, count(DISTINCT order_number), count(DISTINCT {other}), NULL, NULL, NULL, NULL, NULL, NULL
  FROM likely JOIN orphans ON likely.{key} <=> orphans.{key} HAVING count(*) > 0),
"""
RATIO = "CAST(round(try_divide(CAST({0} AS DECIMAL(19,0)), CAST({1} AS DECIMAL(20,0))), 4) AS DECIMAL(23,4))"
PER_ORDER = f"CASE WHEN total_orders = 0 THEN CAST(0 AS DECIMAL(23,4)) ELSE {RATIO.format('total_sales', 'total_orders')} END"
PER_MONTH = f"CASE WHEN lifespan = 0 THEN CAST(total_sales AS DECIMAL(23,4)) ELSE {RATIO.format('total_sales', 'lifespan')} END"

CUSTOMER_REPORT = (
    REDUCED
    + f"""
totals AS (
  SELECT c.customer_key, c.customer_number, concat_ws(' ', c.first_name, c.last_name) AS customer_name,
         timestampdiff(YEAR, c.birthdate, {{as_of}}) AS age, max(orders) AS total_orders, sum(sales) AS total_sales,
         sum(units) AS total_quantity, max(others) AS total_products, max(last_day) AS last_order_date,
         timestampdiff(MONTH, min(first_day), max(last_day)) AS lifespan
  FROM reduced LEFT JOIN {{dimension}} c ON c.customer_key = fact_key GROUP BY ALL)
SELECT customer_key, customer_number, customer_name, age,
       CASE WHEN age < 20 THEN 'Under 20' WHEN age < 30 THEN '20 - 29' WHEN age < 40 THEN '30 - 39' WHEN age < 50 THEN '40 - 49'
            ELSE '50 and above' END AS age_group,
       CASE WHEN lifespan >= 12 AND total_sales > 5000 THEN 'VIP' WHEN lifespan >= 12 AND total_sales IS NOT NULL THEN 'Regular'
            ELSE 'New' END AS customer_segment,
       last_order_date, timestampdiff(MONTH, last_order_date, {{as_of}}) AS recency, total_orders, total_sales, total_quantity, total_products,
       lifespan, {PER_ORDER} AS avg_order_value, {PER_MONTH} AS avg_monthly_spend
FROM totals
"""
)
PRODUCT_REPORT = (
    REDUCED
    + f"""
totals AS (
  SELECT p.product_key, p.product_name, p.category, p.subcategory, p.cost, max(last_day) AS last_sale_date,
         timestampdiff(MONTH, min(first_day), max(last_day)) AS lifespan, max(orders) AS total_orders,
         sum(sales) AS total_sales, sum(units) AS total_quantity, max(others) AS total_customers,
         bround(try_divide(sum(prices), sum(priced)), 1) AS avg_selling_price
  FROM reduced LEFT JOIN {{dimension}} p ON p.product_key = fact_key GROUP BY ALL)
SELECT product_key, product_name, category, subcategory, cost, last_sale_date,
       timestampdiff(MONTH, last_sale_date, {{as_of}}) AS recency_in_months,
       CASE WHEN total_sales > 50000 THEN 'High-Performer' WHEN total_sales >= 10000 THEN 'Mid-Range' ELSE 'Low-Performer' END AS product_segment,
       lifespan, total_orders, total_sales, total_quantity, total_customers, avg_selling_price,
       {PER_ORDER} AS avg_order_revenue, {PER_MONTH} AS avg_monthly_revenue
FROM totals
"""
)
REPORTS = {  # text, key of the dimension, key that is counted
    CUSTOMERS_VIEW: (CUSTOMER_REPORT, "customer_key", "product_key"),
    PRODUCTS_VIEW: (PRODUCT_REPORT, "product_key", "customer_key"),
}


def create_report_view(spark: SparkSession, view: str, sales: str, dimension: str, as_of: dt.date | None = None) -> DataFrame:
    """Create or replace one report's view over two tables, given by name or as ``parquet.`<path>``; return what it reads."""
    text, key, other = REPORTS[view]
    day = f"DATE '{as_of.isoformat()}'" if as_of else "current_date()"
    bitmap = {"bits": bits_for("(SELECT count(*) FROM orphans)"), "bitmap_bits": BITMAP_BITS, "listed": LISTED}
    query = text.format(sales=sales, dimension=dimension, key=key, other=other, as_of=day, **bitmap)
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")
    return spark.table(view)


def _stored(root: str, name: str) -> str:
    return f"parquet.`{table_path(root, name)}`"


def publish_customer_report(spark: SparkSession, root: str, as_of: dt.date | None = DEFAULT_AS_OF) -> DataFrame:
    """The customer report over the tables under ``root`` as view ``gold_report_customers``.

    With ``as_of=None`` each read reports as of its own date.
    """
    return create_report_view(spark, CUSTOMERS_VIEW, _stored(root, "fact_sales"), _stored(root, "dim_customers"), as_of)


def publish_product_report(spark: SparkSession, root: str, as_of: dt.date | None = DEFAULT_AS_OF) -> DataFrame:
    """The same for the product report, as ``gold_report_products``."""
    return create_report_view(spark, PRODUCTS_VIEW, _stored(root, "fact_sales"), _stored(root, "dim_products"), as_of)


def publish_report_views(spark: SparkSession, root: str) -> DataFrame:
    """Publish both reports and read the customer report back by name."""
    publish_product_report(spark, root)
    return publish_customer_report(spark, root)


def live_report_views(spark: SparkSession, root: str) -> DataFrame:
    """Publish both reports, then add the online orders to the sales they read; return the product report, which follows."""
    star = Star.load(spark, root)
    sales, customers, products = (table_name(kind, root) for kind in ("live_sales", "live_customers", "live_products"))
    replace_table(spark, star.sales.withColumn("quantity", star.sales["quantity"].cast("int")), sales)
    publish_version(spark, customers, table_path(root, "dim_customers"))
    publish_version(spark, products, table_path(root, "dim_products"))
    create_report_view(spark, CUSTOMERS_VIEW, sales, customers, DEFAULT_AS_OF)
    create_report_view(spark, PRODUCTS_VIEW, sales, products, DEFAULT_AS_OF)
    replace_table(spark, order_feed.load_online_orders(spark.table(sales), read_table(spark, root, "sales_feed")), sales)
    return spark.table(PRODUCTS_VIEW)
