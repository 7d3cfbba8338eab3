"""Figures from different operators agree with each other."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from starsight.plans import analytics
from starsight.sources.tables import Star
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def star(spark):
    s = Star.load(spark, data_dir("sf0.01"))
    # The invariants hold for unique dimension keys, so keep one row per key.
    return Star(
        customers=s.customers.dropDuplicates(["customer_key"]),
        products=s.products.dropDuplicates(["product_key"]),
        sales=s.sales,
    )


def total(df, col) -> int:
    return df.agg(F.sum(col)).first()[0]


def test_every_customer_stays_until_the_next_year(spark):
    rows = analytics.customer_segment_migration(spark, data_dir("sf0.01")).collect()
    for year in {r.year for r in rows} - {max(r.year for r in rows)}:
        ends, starts = Counter(), Counter()
        for r in rows:
            ends[r.to_segment] += r.customers * (r.year == year)
            starts[r.from_segment] += r.customers * (r.year == year + 1 and r.from_segment is not None)
        assert +ends == +starts


def test_seasonal_indexes_add_up_to_twelve(spark):
    total = Counter()
    for r in analytics.category_seasonality(spark, data_dir("sf0.01")).collect():
        total[r.category] += r.seasonal_index
    assert total and all(abs(t - 12) < 1e-9 for t in total.values())
