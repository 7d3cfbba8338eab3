"""The online shop's orders in the fact table, and its cancelled lines, however the events arrive."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starsight.operators.order_feed import CANCELLED_LINES_SQL, cancelled_lines, load_online_orders, sales_feed_merge
from starsight.plans import customers, streams
from starsight.sources import schemas
from starsight.sources.tables import read_table
from starsight.streaming import feed as fs
from tests.compare import duck, rows_of_spark, same_rows
from tests.conftest import data_dir

DAY = dt.datetime(2024, 11, 1)


def event(number, hour, op, line=1, quantity=1, amount=10, channel="web", ingest=None, order="WO1"):
    """A made-up event."""
    arrived = DAY + dt.timedelta(hours=hour if ingest is None else ingest)
    return (number, DAY + dt.timedelta(hours=hour), arrived, op, order, line, 5, 6, quantity, 10, amount, channel)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_online_orders_replace_theirs(spark, folder):
    root = data_dir(folder)
    sales, feed = read_table(spark, root, "fact_sales"), read_table(spark, root, "sales_feed")
    combined = customers.load_online_orders(spark, root)
    assert combined.columns == sales.columns and dict(combined.dtypes)["quantity"] == "int"
    again = load_online_orders(combined, feed)
    assert Counter(rows_of_spark(again)) == Counter(rows_of_spark(combined))
    # An order of the fact table that the feed names too gives way to its online lines.
    taken = feed.select("order_number").limit(1).collect()[0][0]
    both = sales.unionByName(sales.limit(3).withColumn("order_number", F.lit(taken)))
    assert Counter(rows_of_spark(load_online_orders(both, feed))) == Counter(rows_of_spark(combined))


def test_orders_without_number_and_cancelled_orders(spark):
    line = (None, 1, 2, None, None, None, 5, 1, 5)
    sales = spark.createDataFrame([line, line, ("WO2", *line[1:]), ("S1", *line[1:])], schemas.SALES)
    feed = spark.createDataFrame([event(1, 0, "insert"), event(2, 1, "insert", order="WO2"), event(3, 2, "cancel", order="WO2")], schemas.SALES_FEED)
    found = load_online_orders(sales, feed).select("order_number", "order_date", "quantity").collect()
    assert sorted(map(tuple, found), key=str) == [("S1", None, 1), ("WO1", DAY.date(), 1), (None, None, 1), (None, None, 1)]


def test_first_event_of_equal_times(spark):
    """An insert comes before an update of the same time, whichever has the smaller number."""
    events = [event(9, 0, "insert", channel="store"), event(1, 0, "update", channel="phone", quantity=2)]
    (row,) = sales_feed_merge(spark.createDataFrame(events, schemas.SALES_FEED)).collect()
    assert (row.channel, row.quantity) == ("store", 2)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cancelled_lines_of_the_feed(spark, folder):
    root = data_dir(folder)
    for _ in range(2):  # a second run finds nothing new
        ok, detail = same_rows(streams.stream_cancelled_lines(spark, root), duck(root), CANCELLED_LINES_SQL)
        assert ok, detail


def test_any_arrival_gives_the_same_cancellations(spark, scratch_dir):
    events = [
        event(1, 0, "insert", 1, 2, 20), event(2, 1, "update", 1, 3, 30), event(3, 5.5, "cancel", 1, None, None),
        event(4, 0, "insert", 2), event(5, 1, "cancel", 2, None, None), event(6, 2, "update", 2),  # revived
        event(7, 3, "cancel", 3, None, None),  # its line never comes
        event(8, 1, "cancel", 4, None, None), event(9, 1.25, "insert", 4, None, 7),  # the insert is later: live
        event(10, 4, "insert", 5, 1, 9), event(10, 4, "insert", 5, 8, 8, ingest=30), event(11, 4, "cancel", 5, None, None),  # delivered again, with other measures
    ]
    wanted = [(1, 19800, 3, 30), (3, None, None, None), (5, 0, 1, 9)]
    frame = spark.createDataFrame(events, schemas.SALES_FEED)
    assert sorted(map(tuple, cancelled_lines(frame).select("line_number", "seconds_to_cancel", "lost_quantity", "lost_amount").collect())) == wanted
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for seed in (1, 2):
            spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # the clocks change within the events' days
            random.Random(seed).shuffle(events)
            root = f"{scratch_dir}/{seed}"
            for n in range(0, len(events), 4):
                spark.createDataFrame(events[n : n + 4], schemas.SALES_FEED).coalesce(1).write.parquet(f"{root}/in/{n:02d}")
            lines = fs.CancelledLines(spark, f"{root}/out")
            lines.run(fs.read_feed(spark, f"{root}/in/*", max_files_per_trigger=1))
            found = lines.table().select("line_number", "seconds_to_cancel", "lost_quantity", "lost_amount").collect()
            assert sorted(map(tuple, found)) == wanted
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


