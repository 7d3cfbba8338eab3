"""Orders of keys that a dimension lacks are counted once, however many of these keys they have."""

from __future__ import annotations

import datetime as dt

import pytest

from starsight.operators import ranking
from starsight.sources import schemas

DAY = dt.date(2024, 3, 1)


@pytest.fixture()
def star(spark):
    """Made-up lines: customers 8, 9 and NULL are unknown, customer 1 is listed twice under different names."""
    lines = [("A", 1), ("A", 1), ("B", 1), ("C", 8), ("C", 9), ("D", 9), ("D", None), (None, 8)]
    sales = spark.createDataFrame([(order, 5 + n % 2, key, DAY, None, None, 10, 1, 10) for n, (order, key) in enumerate(lines)], schemas.SALES)
    customers = spark.createDataFrame([(1, 1, "N1", name, "X", None, None, None, None, None) for name in ("Ann", "Anna")], schemas.CUSTOMERS)
    return sales, customers


def test_orders_of_unknown_customers(star):
    got = {(r.customer_key, r.first_name): r.total_orders for r in ranking.orders_by_customer(*star).collect()}
    assert got == {(1, "Ann"): 2, (1, "Anna"): 2, (None, None): 2}
    known = star[0].where("customer_key = 1")
    assert {r.customer_key for r in ranking.orders_by_customer(known, star[1]).collect()} == {1}
