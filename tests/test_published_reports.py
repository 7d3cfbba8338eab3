"""Published reports are views that other sessions read by name and that follow their tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from starsight.plans import analytics, customers
from starsight.plans.report_views import live_report_views, publish_customer_report, publish_report_views
from starsight.sources.tables import Star
from tests.compare import rows_of_spark
from tests.conftest import data_dir


def same(found, wanted):
    assert found.dtypes == wanted.dtypes
    return Counter(rows_of_spark(found)) == Counter(rows_of_spark(wanted))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_another_session_reads_both_reports(spark, folder):
    root, other = data_dir(folder), spark.newSession()
    for _ in range(2):  # publishing again replaces
        assert same(publish_report_views(spark, root), analytics.customer_report(spark, root))
    assert same(other.table("gold_report_customers"), analytics.customer_report(spark, root))
    assert same(other.table("gold_report_products"), analytics.product_report(spark, root))


def test_report_of_the_day(spark):
    row = publish_customer_report(spark, data_dir("sf0.001"), as_of=None).where("recency is not null").first()
    months = (dt.date.today().year - row.last_order_date.year) * 12 + dt.date.today().month - row.last_order_date.month
    assert row.recency in (months, months - 1)
