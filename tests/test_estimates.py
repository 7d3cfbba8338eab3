"""Sketch-based estimates stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import pytest

from starsight.plans import analytics as jobs
from tests.compare import duck
from tests.conftest import data_dir


def nearest_rank(values: list[float], p: float) -> float:
    s = sorted(values)
    return s[max(math.ceil(p * len(s)), 1) - 1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_monthly_distinct_customers_within_five_percent(spark, folder):
    root = data_dir(folder)
    got = {(r.order_year, r.order_month): r for r in jobs.approx_monthly_distinct_customers(spark, root).collect()}
    exact = duck(root).execute(
        "SELECT year(order_date), month(order_date), count(*), count(DISTINCT customer_key) FROM fact_sales "
        "WHERE order_date IS NOT NULL AND customer_key IS NOT NULL GROUP BY 1, 2"
    ).fetchall()
    assert len(got) == len(exact)
    for y, m, lines, n in exact:
        r = got[(y, m)]
        assert r.lines == lines
        assert abs(r.approx_customers - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_order_value_quantiles_within_two_percent(spark, folder):
    root = data_dir(folder)
    got = {r.country: r for r in jobs.approx_order_value_quantiles(spark, root).collect()}
    rows = duck(root).execute(
        """
        WITH o AS (SELECT order_number, sum(sales_amount) AS v FROM fact_sales
                   WHERE order_number IS NOT NULL GROUP BY 1 HAVING sum(sales_amount) IS NOT NULL),
        k AS (SELECT DISTINCT order_number, customer_key FROM fact_sales WHERE order_number IS NOT NULL),
        c AS (SELECT DISTINCT customer_key, country FROM dim_customers)
        SELECT DISTINCT o.order_number, c.country, o.v
        FROM o JOIN k USING (order_number) LEFT JOIN c ON k.customer_key = c.customer_key
        """
    ).fetchall()
    by_country: dict = {}
    for _, country, v in rows:
        by_country.setdefault(country, []).append(float(v))
    assert set(by_country) == set(got)
    for country, values in by_country.items():
        r = got[country]
        assert r.orders == len(values)
        for p, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact = nearest_rank(values, p)
            assert abs(est - exact) <= 0.02 * abs(exact), (country, p, est, exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_percentiles_within_two_percent(spark, folder):
    root = data_dir(folder)
    got = {r.category: r for r in jobs.approx_price_percentiles_by_category(spark, root).collect()}
    rows = duck(root).execute(
        "SELECT p.category, f.price FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key "
        "WHERE f.price IS NOT NULL"
    ).fetchall()
    by_cat: dict = {}
    for cat, price in rows:
        by_cat.setdefault(cat, []).append(float(price))
    assert set(by_cat) == set(got)
    for cat, values in by_cat.items():
        r = got[cat]
        assert r.lines == len(values)
        for p, est in ((0.5, r.p50_price), (0.95, r.p95_price)):
            exact = nearest_rank(values, p)
            assert abs(est - exact) <= 0.02 * abs(exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_products_are_the_heavy_hitters(spark, folder):
    root = data_dir(folder)
    got = {r.product_key: r for r in jobs.approx_top_products(spark, root).collect()}
    con = duck(root)
    n = con.execute("SELECT count(*) FROM fact_sales").fetchall()[0][0]
    counts = dict(con.execute("SELECT product_key, count(*) FROM fact_sales GROUP BY 1").fetchall())
    must = {k for k, c in counts.items() if c >= 0.01 * n}
    assert must <= set(got)
    for k, r in got.items():
        assert counts[k] >= 0.009 * n
        assert abs(r.approx_lines - counts[k]) <= 0.001 * n
        assert r.approx_share == pytest.approx(r.approx_lines / n)


def test_sampled_revenue_is_close_on_the_largest_category(spark):
    root = data_dir("sf0.1")
    est = {r.category: r.estimated_revenue for r in jobs.sampled_revenue_estimate(spark, root).collect()}
    exact = dict(
        duck(root)
        .execute(
            "SELECT p.category, sum(f.sales_amount) FROM fact_sales f "
            "LEFT JOIN dim_products p ON f.product_key = p.product_key GROUP BY 1"
        )
        .fetchall()
    )
    top = max(exact, key=lambda c: exact[c] or 0)
    assert est[top] == pytest.approx(float(exact[top]), rel=0.15)
