"""Streamed views equal the same figures computed over the whole feed at once."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starsight.plans import streams
from starsight.sources import schemas
from starsight.sources.tables import read_table, table_path
from starsight.streaming import feed as fs
from starsight.streaming import sql
from tests.compare import duck, rows_of_spark, same_rows
from tests.conftest import data_dir

CASES = {
    "stream_order_line_dedup": (streams.stream_order_line_dedup, sql.STREAM_ORDER_LINE_DEDUP_SQL),
    "stream_hourly_revenue": (streams.stream_hourly_revenue, sql.STREAM_HOURLY_REVENUE_SQL),
    "stream_late_event_report": (streams.stream_late_event_report, sql.STREAM_LATE_EVENT_REPORT_SQL),
    "stream_daily_product_bookings": (streams.stream_daily_product_bookings, sql.STREAM_DAILY_PRODUCT_BOOKINGS_SQL),
    "stream_running_category_totals": (streams.stream_running_category_totals, sql.STREAM_RUNNING_CATEGORY_TOTALS_SQL),
    "stream_feed_quarantine": (streams.stream_feed_quarantine, sql.STREAM_FEED_QUARANTINE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_matches_reference_sql(spark, name, folder):
    job, query = CASES[name]
    root = data_dir(folder)
    ok, detail = same_rows(job(spark, root), duck(root), query)
    assert ok, detail


def brute_force_sessions(root: str) -> list[tuple]:
    rows = duckdb.sql(
        f"SELECT arg_min(customer_key, ingest_time), arg_min(event_time, ingest_time) AS t, "
        f"arg_min(order_number, ingest_time) AS o "
        f"FROM read_parquet('{root}/sales_feed.parquet') GROUP BY event_id"
    ).fetchall()
    by_customer: dict = {}
    for k, t, o in rows:
        by_customer.setdefault(k, []).append((t, o))
    gap = dt.timedelta(minutes=30)
    out = []
    for k, evs in by_customer.items():
        evs.sort()
        start, last, n, orders = evs[0][0], evs[0][0], 0, set()
        for t, o in evs:
            if t - last >= gap:
                out.append((k, start.isoformat(), (last + gap).isoformat(), n, len(orders)))
                start, n, orders = t, 0, set()
            last = t
            n += 1
            orders.add(o)
        out.append((k, start.isoformat(), (last + gap).isoformat(), n, len(orders)))
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sessions_match_brute_force(spark, folder):
    root = data_dir(folder)
    got = sorted(rows_of_spark(streams.stream_customer_sessions(spark, root)))
    assert got == brute_force_sessions(root)


def land_feed(spark, root: str, landing: str, parts: int) -> list[str]:
    """Write the feed as ``parts`` files in ingest order, as an upstream system would deliver it."""
    feed = read_table(spark, root, "sales_feed")
    ordered = feed.withColumn("_part", F.ntile(parts).over(Window.orderBy("ingest_time", "event_id")))
    staged = os.path.join(landing, "_staged")
    ordered.write.partitionBy("_part").parquet(staged)
    files = []
    for i in range(1, parts + 1):
        files.append(os.path.join(staged, f"_part={i}"))
    return files


def test_restart_midway_gives_the_uninterrupted_table(spark, scratch_dir):
    root = data_dir("odd")
    parts = land_feed(spark, root, scratch_dir, 6)
    inbox = os.path.join(scratch_dir, "inbox")
    products = read_table(spark, root, "dim_products")
    views = {
        "hourly": fs.refresh_hourly_revenue,
        "late": fs.refresh_late_events,
        "bookings": fs.refresh_daily_product_bookings,
        "sessions": fs.refresh_sessions,
        "totals": fs.category_totals_refresher(products),
        "quarantine": fs.refresh_quarantine,
    }
    pipeline = fs.FeedPipeline(spark, os.path.join(scratch_dir, "pipeline"), views)
    for i, part in enumerate(parts[:3]):
        spark.read.parquet(part).write.parquet(os.path.join(inbox, f"delivery-{i}"))
    pipeline.run(fs.read_feed(spark, inbox + "/*", max_files_per_trigger=1))
    for i, part in enumerate(parts[3:], start=3):
        spark.read.parquet(part).write.parquet(os.path.join(inbox, f"delivery-{i}"))
    pipeline.run(fs.read_feed(spark, inbox + "/*", max_files_per_trigger=1))
    ok, detail = same_rows(pipeline.events(), duck(root), sql.STREAM_ORDER_LINE_DEDUP_SQL)
    assert ok, detail
    ok, detail = same_rows(
        spark.read.parquet(pipeline.view_path("hourly_revenue")).drop("event_date"), duck(root), sql.STREAM_HOURLY_REVENUE_SQL
    )
    assert ok, detail
    con = duck(root)
    for view, query in (
        ("late_events", sql.STREAM_LATE_EVENT_REPORT_SQL),
        ("daily_product_bookings", sql.STREAM_DAILY_PRODUCT_BOOKINGS_SQL),
    ):
        table = spark.read.parquet(pipeline.view_path(view))
        ok, detail = same_rows(table.select(*[c for c in table.columns if c not in ("event_date", "part_date")]), con, query)
        assert ok, (view, detail)
    ok, detail = same_rows(fs.latest_category_totals(pipeline), con, sql.STREAM_RUNNING_CATEGORY_TOTALS_SQL)
    assert ok, detail
    quarantine = spark.read.parquet(pipeline.view_path("quarantine")).drop(fs.BATCH)
    ok, detail = same_rows(quarantine, con, sql.STREAM_FEED_QUARANTINE_SQL)
    assert ok, detail
    assert sorted(rows_of_spark(fs.customer_sessions(pipeline))) == brute_force_sessions(root)
    before = sorted(rows_of_spark(pipeline.events()), key=repr)
    last = spark.read.parquet(parts[-1])
    pipeline.process_batch(last.select(*[f.name for f in read_table(spark, root, "sales_feed").schema]), 5)
    assert sorted(rows_of_spark(pipeline.events()), key=repr) == before


def test_watermarked_hourly_revenue_closes_windows(spark):
    out = streams.stream_watermarked_hourly_revenue(spark, data_dir("sf0.01")).collect()
    assert out, "closed hours are emitted"
    starts = [r.window_start for r in out]
    assert len(starts) == len(set(starts)), "each hour is emitted once"
    assert all(r.lines > 0 and r.window_end - r.window_start == dt.timedelta(hours=1) for r in out)


def test_watermarked_hourly_revenue_drops_late_events(spark, scratch_dir):
    """An event within the two-hour allowance counts, one beyond it does not, whatever batch they come in."""
    ten, minutes = dt.datetime(2024, 3, 5, 10), lambda n: dt.timedelta(minutes=n)
    like = read_table(spark, data_dir("sf0.01"), "sales_feed").where("op = 'insert'").limit(1).collect()[0].asDict()
    times = [(ten, 1), (ten + minutes(10), 119), (ten + minutes(20), 121), (ten + minutes(30), 3000)]
    times += [(ten + minutes(60 * n), 1) for n in range(1, 60)]
    rows = [like | {"event_id": n, "event_time": t, "ingest_time": t + minutes(delay)} for n, (t, delay) in enumerate(times)]
    feed = spark.createDataFrame([tuple(r[f.name] for f in schemas.SALES_FEED) for r in rows], schemas.SALES_FEED)
    feed.write.parquet(table_path(scratch_dir, "sales_feed"))
    lines = {r.window_start: r.lines for r in streams.stream_watermarked_hourly_revenue(spark, scratch_dir).collect()}
    assert lines[ten] == 2
    assert all(lines[ten + minutes(60 * n)] == 1 for n in range(1, 56))


def test_session_gaps_and_time_zones(spark):
    """A gap of exactly 30 minutes starts a new session; times stay wall-clock times where clocks change."""
    start = dt.datetime(2024, 3, 10, 1, 10)
    gaps = [dt.timedelta(minutes=29, seconds=59), dt.timedelta(minutes=30), dt.timedelta(minutes=30, seconds=1)]
    times = [start, start + gaps[0], start + gaps[0] + gaps[1], start + sum(gaps, dt.timedelta())]
    events = spark.createDataFrame(
        [(n, 7, f"o{n}", t, t + dt.timedelta(hours=2, seconds=n), False) for n, t in enumerate(times)],
        "event_id long, customer_key long, order_number string, event_time timestamp_ntz, ingest_time timestamp_ntz, again boolean",
    )
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            found = fs.sessions_of(events).orderBy("session_start").collect()
            assert [(r.session_start, r.session_end, r.events) for r in found] == [
                (times[0], times[1] + gaps[1], 2), (times[2], times[2] + gaps[1], 1), (times[3], times[3] + gaps[1], 1)
            ]
            late = fs.late_events_of(events).orderBy("window_start").collect()
            assert [(r.window_start.hour, r.late_events, r.max_delay_seconds) for r in late] == [(1, 2, 7201), (2, 2, 7203)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def made_events(spark, times, first_id=0):
    """Made-up order lines of customer 7, one at each time, received a second later."""
    blank = dict.fromkeys(f.name for f in schemas.SALES_FEED) | {"op": "insert", "customer_key": 7, "product_key": 1, "line_number": 1}
    rows = [
        blank | {"event_id": first_id + n, "order_number": f"o{first_id + n}", "event_time": t, "ingest_time": t + dt.timedelta(seconds=1)}
        for n, t in enumerate(times)
    ]
    return spark.createDataFrame([tuple(r[f.name] for f in schemas.SALES_FEED) for r in rows], schemas.SALES_FEED)


def test_late_event_joins_sessions_of_two_days(spark, scratch_dir):
    """A late event closes the gap across midnight; a replay of its batch over a half-written view mends it."""
    evening, night = dt.datetime(2024, 3, 31, 23, 40), dt.datetime(2024, 4, 1, 0, 20)
    gap, far = dt.timedelta(minutes=30), dt.datetime(2024, 3, 2, 12)
    pipeline = fs.FeedPipeline(spark, scratch_dir, {"sessions": fs.refresh_sessions})

    def sessions():
        return sorted(tuple(r)[1:] for r in fs.customer_sessions(pipeline).collect())

    pipeline.process_batch(made_events(spark, [far, evening, night]), 0)
    apart = [(far, far + gap, 1, 1), (evening, evening + gap, 1, 1), (night, night + gap, 1, 1)]
    assert sessions() == apart
    late = made_events(spark, [evening + dt.timedelta(minutes=20)], first_id=10)
    pipeline.process_batch(late, 1)
    joined = [(far, far + gap, 1, 1), (evening, night + gap, 3, 3)]
    assert sessions() == joined
    lost = spark.createDataFrame([(None, None, None, None, None, evening.date())], fs.with_day(fs.SESSIONS_SCHEMA))
    fs.overwrite_partitions(lost, pipeline.view_path("sessions"), fs.DAY)
    pipeline.process_batch(late, 1)
    assert sessions() == joined


def test_replaced_feed_file_is_read_again(spark, scratch_dir):
    path, start = table_path(scratch_dir, "sales_feed"), dt.datetime(2024, 3, 5, 10)
    made_events(spark, [start, start]).coalesce(1).write.parquet(path)
    assert streams.stream_order_line_dedup(spark, scratch_dir).count() == 2
    made_events(spark, [start], first_id=5).coalesce(1).write.mode("append").parquet(path)
    assert streams.stream_order_line_dedup(spark, scratch_dir).count() == 3
    (file,) = [f for f in os.listdir(path) if f.endswith(".parquet") and spark.read.parquet(f"{path}/{f}").count() == 1]
    other = os.path.join(scratch_dir, "other")
    made_events(spark, [start] * 4, first_id=20).coalesce(1).write.parquet(other)
    (new,) = [f for f in os.listdir(other) if f.endswith(".parquet")]
    os.replace(os.path.join(other, new), os.path.join(path, file))
    os.remove(os.path.join(path, f".{file}.crc"))
    assert streams.stream_order_line_dedup(spark, scratch_dir).count() == 6
