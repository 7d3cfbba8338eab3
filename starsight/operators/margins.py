"""What sales leave over: margins, discounts, and what long-standing customers bring.

All operators take lines with an order date and sum them up by the key of
the fact table before they meet a dimension, so a join moves one row for each key and period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsight.functions import sum_long, whole_years
from starsight.operators._star import dated, match_dimension


def category_margin_by_year(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales, product cost and margin per order year and category.

    Lines whose product has no known cost, or is no product at all, are counted apart as uncosted. Of the others,
    those without an amount or a quantity are left out.
    """
    whole = F.col("sales_amount").isNotNull() & F.col("quantity").isNotNull()
    per_product = dated(sales).groupBy(F.year("order_date").alias("order_year"), "product_key").agg(
        F.count(F.lit(1)).alias("lines"),
        sum_long("sales_amount").alias("sales"),
        sum_long(F.when(whole, F.col("sales_amount"))).alias("whole_sales"),
        sum_long(F.when(whole, F.col("quantity"))).alias("units"),
    )
    known = F.col("cost").isNotNull()
    joined = match_dimension(per_product, products, "product_key", ["category", "cost"])
    found = joined.groupBy("order_year", "category").agg(
        F.sum(F.when(known, F.col("whole_sales"))).alias("costed_sales"),
        F.sum(F.when(known, F.col("units") * F.col("cost"))).alias("product_cost"),
        F.coalesce(F.sum(F.when(~known, F.col("lines"))), F.lit(0)).alias("uncosted_lines"),
        F.sum(F.when(~known, F.col("sales"))).alias("uncosted_sales"),
    )
    margin = (F.col("costed_sales") - F.col("product_cost")).alias("margin")
    return found.select("order_year", "category", "costed_sales", "product_cost", margin, "uncosted_lines", "uncosted_sales")


def customer_tenure_revenue(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue per order year and completed years since the customer was created.

    -1 stands for orders before that day, NULL for an unknown customer or day.
    """
    per_day = dated(sales).groupBy("customer_key", "order_date").agg(sum_long("sales_amount").alias("sales"))
    tenure = F.when(F.col("order_date") < F.col("create_date"), -1).otherwise(whole_years("create_date", "order_date"))
    joined = match_dimension(per_day, customers, "customer_key", ["create_date"])
    return joined.groupBy(F.year("order_date").alias("order_year"), tenure.cast("int").alias("tenure_years")).agg(F.sum("sales").alias("total_sales"))


def discount_cost_by_product(sales: DataFrame) -> DataFrame:
    """Revenue lost to prices below a product's usual one, per order year and product.

    The usual price is the one on most lines of the year, of equally frequent ones the highest.
    """
    lines = dated(sales).where("price is not null and quantity is not null")
    per_price = lines.groupBy(F.year("order_date").alias("order_year"), "product_key", "price").agg(
        F.count(F.lit(1)).alias("lines"), sum_long("quantity").alias("units")
    )
    usual = F.max(F.struct("lines", "price")).over(Window.partitionBy("order_year", "product_key"))["price"]
    below = F.col("price") < F.col("usual_price")
    lost = (F.col("usual_price").cast("bigint") - F.col("price")) * F.col("units")
    return per_price.withColumn("usual_price", usual).groupBy("order_year", "product_key", "usual_price").agg(
        F.sum("lines").alias("order_lines"),
        F.sum(F.when(below, F.col("lines")).otherwise(0)).alias("discounted_lines"),
        F.sum(F.when(below, lost).otherwise(0)).alias("discount_cost"),
    )


# The same line by line.
CATEGORY_MARGIN_BY_YEAR_SQL = """
WITH l AS (
  SELECT CAST(year(order_date) AS INTEGER) AS order_year, category, cost, sales_amount, quantity,
         cost IS NOT NULL AND sales_amount IS NOT NULL AND quantity IS NOT NULL AS costed
  FROM fact_sales LEFT JOIN dim_products USING (product_key) WHERE order_date IS NOT NULL)
SELECT order_year, category,
       CAST(sum(sales_amount) FILTER (costed) AS BIGINT) AS costed_sales,
       CAST(sum(CAST(quantity AS BIGINT) * cost) FILTER (costed) AS BIGINT) AS product_cost,
       CAST(sum(sales_amount - CAST(quantity AS BIGINT) * cost) FILTER (costed) AS BIGINT) AS margin,
       count(*) FILTER (cost IS NULL) AS uncosted_lines,
       CAST(sum(sales_amount) FILTER (cost IS NULL) AS BIGINT) AS uncosted_sales
FROM l GROUP BY ALL
"""
CUSTOMER_TENURE_REVENUE_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(CASE WHEN order_date < create_date THEN -1
                 ELSE year(order_date) - year(create_date)
                      - CAST(strftime(order_date, '%m%d') < strftime(create_date, '%m%d') AS INTEGER) END AS INTEGER) AS tenure_years,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales
FROM fact_sales LEFT JOIN dim_customers USING (customer_key) WHERE order_date IS NOT NULL GROUP BY ALL
"""
DISCOUNT_COST_BY_PRODUCT_SQL = """
WITH l AS (
  SELECT CAST(year(order_date) AS INTEGER) AS order_year, product_key, price, quantity FROM fact_sales
  WHERE order_date IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL),
u AS (
  SELECT order_year, product_key, price AS usual_price FROM l GROUP BY order_year, product_key, price
  QUALIFY row_number() OVER (PARTITION BY order_year, product_key ORDER BY count(*) DESC, price DESC) = 1)
SELECT order_year, product_key, usual_price, count(*) AS order_lines, count(*) FILTER (price < usual_price) AS discounted_lines,
       CAST(sum(greatest(usual_price - price, 0) * CAST(quantity AS BIGINT)) AS BIGINT) AS discount_cost
FROM l JOIN u USING (order_year, product_key) GROUP BY ALL
"""
