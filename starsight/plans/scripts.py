"""The two analysis scripts run end to end, each as one Spark application.

Every step is an ordinary job over the tables under ``root``; the run
writes each step's result as a Parquet table under one run folder (so a
reader can open any of them later) and returns a manifest with one row per
step: its name, the rows it produced and where they were written. Steps
share the session, so dimension scans and broadcast exchanges are planned
independently per step but the tables are read from the same files.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from starsight.plans import analytics, report_views
from starsight.plans._paths import shared_folder

Step = Callable[[SparkSession, str], DataFrame]

EXPLORATION_STEPS: list[tuple[str, Step]] = [
    ("distinct_countries", analytics.distinct_countries),
    ("product_hierarchy", analytics.product_hierarchy),
    ("order_date_range", analytics.order_date_range),
    ("customer_age_range", analytics.customer_age_range),
    ("total_sales", analytics.total_sales),
    ("total_quantity", analytics.total_quantity),
    ("average_price", analytics.average_price),
    ("order_line_count", analytics.order_line_count),
    ("order_count", analytics.order_count),
    ("product_count", analytics.product_count),
    ("product_name_count", analytics.product_name_count),
    ("customer_line_count", analytics.customer_line_count),
    ("ordering_customer_count", analytics.ordering_customer_count),
    ("kpi_summary", analytics.kpi_summary),
    ("customers_by_country", analytics.customers_by_country),
    ("customers_by_gender", analytics.customers_by_gender),
    ("products_by_category", analytics.products_by_category),
    ("average_cost_by_category", analytics.average_cost_by_category),
    ("revenue_by_category", analytics.revenue_by_category),
    ("revenue_by_customer", analytics.revenue_by_customer),
    ("items_sold_by_country", analytics.items_sold_by_country),
    ("top_products_by_revenue", analytics.top_products_by_revenue),
    ("bottom_products_by_revenue", analytics.bottom_products_by_revenue),
    ("top_customers_by_revenue", analytics.top_customers_by_revenue),
    ("top_customers_by_orders", analytics.top_customers_by_orders),
]


ADVANCED_STEPS: list[tuple[str, Step]] = [
    ("monthly_sales_trend", analytics.monthly_sales_trend),
    ("cumulative_sales", analytics.cumulative_sales),
    ("yearly_product_performance", analytics.yearly_product_performance),
    ("category_sales_share", analytics.category_sales_share),
    ("product_cost_segments", analytics.product_cost_segments),
    ("customer_spend_segments", analytics.customer_spend_segments),
    ("gold_report_customers", report_views.publish_customer_report),
    ("gold_report_products", report_views.publish_product_report),
]


def run_steps(
    spark: SparkSession, root: str, steps: list[tuple[str, Step]], out: str, parallel: int = 4
) -> DataFrame:
    """Run ``steps``, writing each result under ``out``; return the manifest in step order.

    Steps are independent, so up to ``parallel`` of them are submitted at
    once from driver threads; Spark schedules their tasks side by side,
    which keeps the cluster busy while small steps wait on their last task.
    """

    def run(step: tuple[str, Step]) -> tuple[str, int, str]:
        name, job = step
        path = f"{out}/{name}"
        job(spark, root).write.mode("errorifexists").parquet(path)
        return name, spark.read.parquet(path).count(), path

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        manifest = list(pool.map(run, steps))
    rows = [(i + 1, name, n, path) for i, (name, n, path) in enumerate(manifest)]
    return spark.createDataFrame(rows, "step_no int, step string, rows bigint, output string")


def _run_folder(spark: SparkSession, script: str) -> str:
    stamp = dt.datetime.now(dt.UTC).strftime("%Y%m%dT%H%M%S")
    return shared_folder(spark, "script_runs", script, f"{stamp}-{uuid.uuid4().hex[:8]}")


def exploratory_analysis_run(spark: SparkSession, root: str) -> DataFrame:
    """Dimension and date exploration, measures, magnitudes and rankings, in one run."""
    return run_steps(spark, root, EXPLORATION_STEPS, _run_folder(spark, "exploratory"))


def advanced_analytics_run(spark: SparkSession, root: str) -> DataFrame:
    """Trends, cumulative figures, performance, shares, segments and both report views, in one run."""
    return run_steps(spark, root, ADVANCED_STEPS, _run_folder(spark, "advanced"))
