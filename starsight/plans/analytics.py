"""Batch analytics jobs over the star schema stored under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsight.operators import (
    baskets,
    customer_value,
    explore,
    magnitude,
    margins,
    measures,
    order_feed,
    quality,
    ranking,
    reports,
    segments,
    sketches,
    trends,
)
from starsight.sources.tables import Star, read_table


def _star(spark: SparkSession, root: str) -> Star:
    return Star.load(spark, root)


# Dimension and date exploration
def distinct_countries(spark: SparkSession, root: str) -> DataFrame:
    return explore.distinct_countries(_star(spark, root).customers)


def product_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    return explore.product_hierarchy(_star(spark, root).products)


def order_date_range(spark: SparkSession, root: str) -> DataFrame:
    return explore.order_date_range(_star(spark, root).sales)


def customer_age_range(spark: SparkSession, root: str) -> DataFrame:
    return explore.customer_age_range(_star(spark, root).customers)


# Global measures
def total_sales(spark: SparkSession, root: str) -> DataFrame:
    return measures.total_sales(_star(spark, root).sales)


def total_quantity(spark: SparkSession, root: str) -> DataFrame:
    return measures.total_quantity(_star(spark, root).sales)


def average_price(spark: SparkSession, root: str) -> DataFrame:
    return measures.average_price(_star(spark, root).sales)


def order_line_count(spark: SparkSession, root: str) -> DataFrame:
    return measures.order_line_count(_star(spark, root).sales)


def order_count(spark: SparkSession, root: str) -> DataFrame:
    return measures.order_count(_star(spark, root).sales)


def product_count(spark: SparkSession, root: str) -> DataFrame:
    return measures.product_count(_star(spark, root).products)


def product_name_count(spark: SparkSession, root: str) -> DataFrame:
    return measures.product_name_count(_star(spark, root).products)


def customer_line_count(spark: SparkSession, root: str) -> DataFrame:
    return measures.customer_line_count(_star(spark, root).sales)


def ordering_customer_count(spark: SparkSession, root: str) -> DataFrame:
    return measures.ordering_customer_count(_star(spark, root).sales)


def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return measures.kpi_summary(s.sales, s.products)


# Magnitudes
def customers_by_country(spark: SparkSession, root: str) -> DataFrame:
    return magnitude.customers_by_country(_star(spark, root).customers)


def customers_by_gender(spark: SparkSession, root: str) -> DataFrame:
    return magnitude.customers_by_gender(_star(spark, root).customers)


def products_by_category(spark: SparkSession, root: str) -> DataFrame:
    return magnitude.products_by_category(_star(spark, root).products)


def average_cost_by_category(spark: SparkSession, root: str) -> DataFrame:
    return magnitude.average_cost_by_category(_star(spark, root).products)


def revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return magnitude.revenue_by_category(s.sales, s.products)


def revenue_by_customer(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return magnitude.revenue_by_customer(s.sales, s.customers)


def items_sold_by_country(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return magnitude.items_sold_by_country(s.sales, s.customers)


def average_order_value_by_country(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return magnitude.average_order_value_by_country(s.sales, s.customers)


def country_category_revenue_rollup(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return magnitude.country_category_revenue_rollup(s.sales, s.customers, s.products)


# Rankings
def top_products_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return ranking.top_products_by_revenue(s.sales, s.products)


def bottom_products_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return ranking.bottom_products_by_revenue(s.sales, s.products)


def top_customers_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return ranking.top_customers_by_revenue(s.sales, s.customers)


def top_customers_by_orders(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return ranking.top_customers_by_orders(s.sales, s.customers)


def bottom_customers_by_orders(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return ranking.bottom_customers_by_orders(s.sales, s.customers)


def top_products_per_category(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return ranking.top_products_per_category(s.sales, s.products)


# Trends, performance and shares
def monthly_sales_trend(spark: SparkSession, root: str) -> DataFrame:
    return trends.monthly_sales_trend(_star(spark, root).sales)


def monthly_sales_trend_filled(spark: SparkSession, root: str) -> DataFrame:
    return trends.monthly_sales_trend_filled(_star(spark, root).sales)


def cumulative_sales(spark: SparkSession, root: str) -> DataFrame:
    return trends.cumulative_sales(_star(spark, root).sales)


def yearly_product_performance(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return trends.yearly_product_performance(s.sales, s.products)


def yearly_category_performance(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return trends.yearly_category_performance(s.sales, s.products)


def category_sales_share(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return trends.category_sales_share(s.sales, s.products)


def monthly_category_trend(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return trends.monthly_category_trend(s.sales, s.products)


def order_fulfilment_times(spark: SparkSession, root: str) -> DataFrame:
    return trends.order_fulfilment_times(_star(spark, root).sales)


# Segments
def product_cost_segments(spark: SparkSession, root: str) -> DataFrame:
    return segments.product_cost_segments(_star(spark, root).products)


def customer_spend_segments(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return segments.customer_spend_segments(s.sales, s.customers)


# Reports
def customer_report(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return reports.customer_report(s.sales, s.customers)


def product_report(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return reports.product_report(s.sales, s.products)


def revenue_by_customer_segment(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return reports.revenue_by_customer_segment(reports.customer_report(s.sales, s.customers))


def customer_report_summary(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return reports.customer_report_summary(reports.customer_report(s.sales, s.customers))


def product_report_summary(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return reports.product_report_summary(reports.product_report(s.sales, s.products))


# Customer value
def rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    return customer_value.rfm_scores(_star(spark, root).sales)


def customer_revenue_pareto(spark: SparkSession, root: str) -> DataFrame:
    return customer_value.customer_revenue_pareto(_star(spark, root).sales)


def repeat_purchase_rate(spark: SparkSession, root: str) -> DataFrame:
    return customer_value.repeat_purchase_rate(_star(spark, root).sales)


def new_vs_returning_revenue(spark: SparkSession, root: str) -> DataFrame:
    return customer_value.new_vs_returning_revenue(_star(spark, root).sales)


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return customer_value.customer_cohort_retention(_star(spark, root).sales)


def customer_segment_migration(spark: SparkSession, root: str) -> DataFrame:
    return segments.customer_segment_migration(_star(spark, root).sales)


def rolling_active_customers(spark: SparkSession, root: str) -> DataFrame:
    return trends.rolling_active_customers(_star(spark, root).sales)


def customer_tenure_revenue(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return margins.customer_tenure_revenue(s.sales, s.customers)


# Margins and seasons
def category_margin_by_year(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return margins.category_margin_by_year(s.sales, s.products)


def discount_cost_by_product(spark: SparkSession, root: str) -> DataFrame:
    return margins.discount_cost_by_product(_star(spark, root).sales)


def category_seasonality(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return trends.category_seasonality(s.sales, s.products)


# Data quality
def warehouse_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return quality.warehouse_integrity_check(s.sales, s.customers, s.products)


def sales_amount_mismatches(spark: SparkSession, root: str) -> DataFrame:
    return quality.sales_amount_mismatches(_star(spark, root).sales)


def late_arriving_customer_keys(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return quality.late_arriving_customer_keys(s.sales, s.customers, read_table(spark, root, "customer_updates"))


# Baskets
def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    return baskets.basket_size_distribution(_star(spark, root).sales)


def frequent_product_pairs(spark: SparkSession, root: str) -> DataFrame:
    return baskets.frequent_product_pairs(_star(spark, root).sales)


def frequent_itemsets(spark: SparkSession, root: str) -> DataFrame:
    return baskets.frequent_itemsets(_star(spark, root).sales)


# Estimates
def approx_monthly_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_monthly_distinct_customers(_star(spark, root).sales)


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return sketches.approx_order_value_quantiles(s.sales, s.customers)


def approx_price_percentiles_by_category(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return sketches.approx_price_percentiles_by_category(s.sales, s.products)


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_top_products(_star(spark, root).sales)


def sampled_revenue_estimate(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return sketches.sampled_revenue_estimate(s.sales, s.products)


def product_launch_performance(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return trends.product_launch_performance(s.sales, s.products)


def channel_mix_by_month(spark: SparkSession, root: str) -> DataFrame:
    return order_feed.channel_mix_by_month(read_table(spark, root, "sales_feed"))
