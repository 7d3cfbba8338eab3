"""A twelve-line made-up star with answers worked out by hand (as of 2014-03-31)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from starsight.operators import explore, measures
from starsight.sources import schemas

D = dt.date
AS_OF = D(2014, 3, 31)


def _customers(spark):
    rows = [
        (1, "Ana", "Ruiz", D(1994, 4, 1)),
        (2, "Bo", "Lind", D(1994, 3, 31)),
        (3, "Cy", None, D(1974, 4, 1)),
        (4, "Di", "Oke", None),
        (5, "Ed", "Voss", D(1964, 4, 1)),
        (6, "Flo", "Hart", D(1964, 3, 31)),
    ]
    full = [(k, None, None, f, l, None, None, None, b, None) for k, f, l, b in rows]
    return spark.createDataFrame(full, schemas.CUSTOMERS)


def _products(spark):
    rows = [
        (10, "Frame", "Parts", 99),
        (11, "Frame", "Kits", 100),
        (12, "Bike", "Bikes", 500),
        (13, "Pedal", "", 1000),
        (14, "Cap", "Wear", None),
        (15, "Tandem", "Bikes", 1001),
    ]
    full = [(k, None, None, n, None, c, None, None, cost, None, None) for k, n, c, cost in rows]
    return spark.createDataFrame(full, schemas.PRODUCTS)


def _sales(spark):
    rows = [
        ("N1", 10, 1, D(2012, 1, 31), 2500, 1, 2500),
        ("N2", 11, 1, D(2013, 1, 31), 2500, 2, 1250),
        ("N3", 10, 2, D(2012, 2, 29), 7500, 3, 2500),
        ("N4", 12, 2, D(2013, 2, 28), 20000, 4, 5000),
        ("N5", 12, 3, D(2012, 6, 15), 30000, 6, 5000),
        ("N6", 13, 3, D(2014, 1, 15), 49, 4, 12),
        ("N6", 14, 3, D(2014, 1, 15), 50001, 1, 50001),
        ("N7", 13, 4, D(2012, 5, 5), 0, 0, 12),
        ("N8", 14, 5, None, 700, 1, 700),
        ("N9", 99, 5, D(2013, 7, 1), 30, 1, 30),
        ("N10", 98, 77, D(2013, 8, 1), 10, 1, 10),
        ("N11", 98, 78, D(2013, 9, 1), None, 1, None),
    ]
    full = [(o, p, c, d, None, None, a, q, pr) for o, p, c, d, a, q, pr in rows]
    return spark.createDataFrame(full, schemas.SALES)


@pytest.fixture(scope="module")
def edge(spark):
    return _customers(spark), _products(spark), _sales(spark)


def dec(x: str) -> Decimal:
    return Decimal(x)


def test_age_range_in_months(edge):
    customers, _, _ = edge
    r = explore.customer_age_range(customers, as_of=AS_OF).first()
    assert (r.oldest_age, r.youngest_age) == (600, 239)


def test_kpi_summary(edge):
    _, products, sales = edge
    got = dict(tuple(r) for r in measures.kpi_summary(sales, products).collect())
    assert got == {"Total Sales": 113290, "Total_quantity": 25, "Total_orders": 11, "total_products": 5,
                   "Total_customers": 7}
