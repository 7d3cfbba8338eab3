"""Estimates that stay cheap at any scale: sketches and sampling.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and
percentiles use Spark's mergeable quantile summaries
(``percentile_approx``): each task builds a fixed-size sketch and only the
sketches are shuffled, so memory per group does not grow with its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsight.functions import sum_long
from starsight.operators._star import match_dimension

DISTINCT_RSD = 0.01
PERCENTILE_ACCURACY = 100_000


def approx_monthly_distinct_customers(sales: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Lines and estimated distinct customer keys per calendar month."""
    lines = sales.where(F.col("order_date").isNotNull() & F.col("customer_key").isNotNull())
    return lines.groupBy(
        F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month")
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("customer_key", rsd).cast("double").alias("approx_customers"),
    )


def approx_order_value_quantiles(
    sales: DataFrame, customers: DataFrame, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Orders and estimated 50th/90th/99th percentile order value per customer country.

    Orders are valued once (one row per order number and customer key) before
    they meet the customer table, so the join carries orders, not lines. An
    order whose key has rows in several countries counts once per country.
    """
    per_order_key = (
        sales.where(F.col("order_number").isNotNull())
        .groupBy("order_number", "customer_key")
        .agg(sum_long("sales_amount").alias("value"))
    )
    whole = F.sum("value").over(Window.partitionBy("order_number"))
    by_key = per_order_key.withColumn("value", whole).where(F.col("value").isNotNull())
    countries = customers.select("customer_key", "country").distinct()
    per_country = (
        match_dimension(by_key, countries, "customer_key", ["country"])
        .select("order_number", "value", "country")
        .distinct()
    )
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return per_country.groupBy("country").agg(F.count(F.lit(1)).alias("orders"), q.alias("q")).select(
        "country",
        "orders",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def approx_price_percentiles_by_category(
    sales: DataFrame, products: DataFrame, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Lines and estimated median and 95th percentile price per product category."""
    lines = match_dimension(sales.where(F.col("price").isNotNull()), products, "product_key", ["category"])
    q = F.percentile_approx("price", [0.5, 0.95], accuracy)
    return lines.groupBy("category").agg(F.count(F.lit(1)).alias("lines"), q.alias("q")).select(
        "category",
        "lines",
        F.col("q")[0].cast("double").alias("p50_price"),
        F.col("q")[1].cast("double").alias("p95_price"),
    )


def approx_top_products(sales: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products on at least ``min_share`` of all order lines, with their line counts.

    Counting per product is a partial aggregate (one row per product per
    task), which is both exact and as cheap as a sketch; the total line count
    is a scalar subquery, not a join.
    """
    total = sales.select(F.count(F.lit(1))).scalar()
    counts = sales.groupBy("product_key").agg(F.count(F.lit(1)).alias("lines"))
    return counts.where(F.col("lines") >= F.lit(min_share) * total).select(
        "product_key",
        F.col("lines").cast("double").alias("approx_lines"),
        (F.col("lines") / total).alias("approx_share"),
    )


def sampled_revenue_estimate(
    sales: DataFrame, products: DataFrame, fraction: float = 0.01, seed: int = 17
) -> DataFrame:
    """Revenue per category estimated from a Bernoulli sample of order lines.

    The sample is drawn per task (no shuffle) and scaled by ``1 / fraction``;
    the estimate is unbiased and its relative error shrinks with the square
    root of the sampled lines per category.
    """
    sample = sales.sample(withReplacement=False, fraction=fraction, seed=seed)
    per_product = sample.groupBy("product_key").agg(
        F.count(F.lit(1)).alias("lines"), sum_long("sales_amount").alias("revenue")
    )
    return (
        match_dimension(per_product, products, "product_key", ["category"])
        .groupBy("category")
        .agg(F.sum("lines").alias("sampled_lines"), F.sum("revenue").alias("sampled_revenue"))
        .withColumn("estimated_revenue", F.col("sampled_revenue") / F.lit(fraction))
    )
