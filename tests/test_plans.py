"""Physical plans have the shape the operators are written for."""

from __future__ import annotations

import pytest

from starsight.plans import analytics as jobs
from starsight.plans import report_views
from tests.conftest import data_dir

BATCH_JOBS = [
    name
    for name in dir(jobs)
    if not name.startswith("_") and callable(getattr(jobs, name)) and name not in {"Star", "read_table", "DataFrame", "SparkSession"}
    and getattr(getattr(jobs, name), "__module__", "") == jobs.__name__
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(BATCH_JOBS))
def test_no_cartesian_products_or_python_udfs(spark, name):
    if name == "publish_report_views":
        pytest.skip("reads a view")
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan, f"{name}: {node}"


@pytest.mark.parametrize(
    "name", ["bottom_products_by_revenue", "top_customers_by_revenue", "top_customers_by_orders", "top_products_by_revenue"]
)
def test_rankings_use_top_k(spark, name):
    assert "TakeOrderedAndProject" in plan_of(getattr(jobs, name)(spark, data_dir("sf0.001")))


def test_fact_scan_reads_only_needed_columns(spark):
    plan = plan_of(jobs.revenue_by_category(spark, data_dir("sf0.001")))
    fact_scan = [line for line in plan.splitlines() if "fact_sales" in line][0]
    assert "ReadSchema: struct<product_key:bigint,sales_amount:int>" in fact_scan


def test_date_filter_reaches_the_scan(spark):
    plan = plan_of(jobs.monthly_sales_trend(spark, data_dir("sf0.001")))
    fact_scan = [line for line in plan.splitlines() if "fact_sales" in line][0]
    assert "PushedFilters: [IsNotNull(order_date)]" in fact_scan


def test_filled_trend_reads_the_order_lines_once(spark):
    assert plan_of(jobs.monthly_sales_trend_filled(spark, data_dir("sf0.001"))).count("FileScan") == 1


def measured_orders(plan: str) -> list[str]:
    """Aggregates that keep sums for each order."""
    return [line for line in plan.splitlines() if "order_number" in line.split("functions=")[0] and "sum(" in line.partition("functions=")[2]]


@pytest.mark.parametrize("name", ["customer_report", "product_report"])
def test_reports_shuffle_orders_without_measures(spark, name):
    assert not measured_orders(plan_of(getattr(jobs, name)(spark, data_dir("sf0.001"))))


@pytest.mark.parametrize("name", ["publish_customer_report", "publish_product_report"])
def test_report_views_shuffle_orders_without_measures(spark, name):
    assert not measured_orders(plan_of(getattr(report_views, name)(spark, data_dir("sf0.001"))))


def test_unknown_keys_are_sought_among_sums(spark):
    assert "LeftAnti" not in plan_of(jobs.late_arriving_customer_keys(spark, data_dir("sf0.001")))


def test_orders_are_counted_before_they_meet_customers(spark):
    plan = plan_of(jobs.top_customers_by_orders(spark, data_dir("sf0.001")))
    assert not [line for line in plan.splitlines() if "keys=" in line and "order_number" in line and "first_name" in line]


def test_orders_are_valued_without_a_join_to_themselves(spark):
    assert plan_of(jobs.approx_order_value_quantiles(spark, data_dir("sf0.001"))).count("fact_sales") == 1


@pytest.mark.parametrize(
    "job", [jobs.customer_report, jobs.product_report, jobs.top_customers_by_orders, report_views.publish_customer_report, report_views.publish_product_report]
)
def test_lines_of_unknown_keys_are_found_before_they_are_shuffled(spark, job):
    """A join that compares keys null-safely reads lines that met the bitmap of unknown keys."""
    lines = plan_of(job(spark, data_dir("sf0.001"))).splitlines()
    joins = [n for n, line in enumerate(lines) if "Join [coalesce(" in line]
    assert joins
    for n in joins:
        scan = next(m for m in range(n, len(lines)) if "FileScan" in lines[m])
        assert any("BroadcastHashJoin [_bitmap" in line for line in lines[n:scan])
