"""Hand-derived answers on a tiny made-up star: orphans, repeated keys, ties,
empty input and every documented option."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from starsight.operators import explore, magnitude, ranking
from starsight.sources import schemas

D = dt.date


@pytest.fixture(scope="module")
def star(spark):
    # Made-up rows. Customer 2 appears twice (exact copy); product name 'Bike' has two keys;
    # line SO4 points to a product that does not exist, SO5 to a customer that does not exist.
    customers = spark.createDataFrame(
        [
            (1, 101, "C1", "Ana", "Lee", "Spain", "Single", "Female", D(1990, 6, 15), D(2019, 1, 1)),
            (2, 102, "C2", "Bo", None, "France", "Married", "Male", None, D(2019, 1, 1)),
            (2, 102, "C2", "Bo", None, "France", "Married", "Male", None, D(2019, 1, 1)),
            (3, 103, "C3", None, None, None, "n/a", None, D(2000, 1, 1), D(2019, 1, 1)),
        ],
        schemas.CUSTOMERS,
    )
    products = spark.createDataFrame(
        [
            (10, 1, "P10", "Bottle", "GE", "Gear", "Bottles", "No", 5, "Road", D(2019, 1, 1)),
            (11, 2, "P11", "Bike", "CY", "Cycles", "Road", "Yes", 500, "Road", D(2019, 1, 1)),
            (12, 3, "P12", "Bike", "CY", "Cycles", "Road", "Yes", 700, "Road", D(2020, 1, 1)),
            (13, 4, "P13", "Pedal", "", "", "", "", None, "n/a", None),
        ],
        schemas.PRODUCTS,
    )
    sales = spark.createDataFrame(
        [
            ("SO1", 10, 1, D(2020, 1, 10), None, None, 10, 2, 5),
            ("SO1", 11, 1, D(2020, 1, 10), None, None, 500, 1, 500),
            ("SO2", 12, 2, D(2021, 3, 5), None, None, 700, 1, 700),
            ("SO3", 13, 3, D(2022, 7, 1), None, None, 30, 3, 10),
            ("SO4", 99, 1, D(2022, 8, 1), None, None, 40, 1, 40),
            ("SO5", 10, 77, None, None, None, 15, 3, 5),
        ],
        schemas.SALES,
    )
    return customers, products, sales


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_revenue_by_category_orphans_and_repeated_keys(star):
    _, products, sales = star
    assert rows(magnitude.revenue_by_category(sales, products)) == [("Cycles", 1200), (None, 40), ("", 30), ("Gear", 25)]


def test_revenue_by_customer_counts_a_repeated_key_per_copy(star):
    customers, _, sales = star
    got = set(rows(magnitude.revenue_by_customer(sales, customers)))
    assert got == {(2, "Bo", None, 1400), (1, "Ana", "Lee", 550), (3, None, None, 30), (None, None, None, 15)}


def test_fewest_orders_breaks_ties_on_the_key_with_null_first(star):
    customers, _, sales = star
    got = rows(ranking.top_customers_by_orders(sales, customers, n=3, ascending=True))
    assert got == [(None, None, None, 1), (2, "Bo", None, 1), (3, None, None, 1)]
    assert rows(ranking.bottom_customers_by_orders(sales, customers)) == got


def test_top_products_merge_names_across_keys(star):
    _, products, sales = star
    assert rows(ranking.top_products_by_revenue(sales, products, n=2)) == [("Bike", 1200, 1), (None, 40, 2)]


def test_age_range_in_months_or_years(star):
    customers, _, _ = star
    months = explore.customer_age_range(customers).first()
    assert (months.oldest_age, months.youngest_age) == (414, 300)
    years = explore.customer_age_range(customers, unit="year").first()
    assert (years.oldest_age, years.youngest_age) == (34, 25)
