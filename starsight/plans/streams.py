"""Streaming jobs over the order-line feed stored under ``root``.

Each job reads ``sales_feed`` as a stream (fixed schema), runs the feed
pipeline until everything available is processed, and returns its view.
Checkpoints and tables live under the shared folder, keyed by job and
input root, so rerunning a job resumes from its checkpoint and adds nothing.
If a feed file was replaced since, the job ingests the feed anew.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsight.plans._paths import shared_folder
from starsight.sources.tables import read_table, table_path
from starsight.streaming import feed as fs

DELIVERIES = 6  # that the watermarked stream gets the feed in


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return fs.read_feed(spark, fs.as_glob(table_path(root, "sales_feed")))


def _folder(spark: SparkSession, root: str, name: str) -> str:
    digest = hashlib.sha1(root.encode()).hexdigest()[:10]
    return fs.run_folder(spark, shared_folder(spark, "streams", name, digest), table_path(root, "sales_feed"))


def _run(spark: SparkSession, root: str, name: str, views: dict) -> fs.FeedPipeline:
    p = fs.FeedPipeline(spark, _folder(spark, root, name), views)
    p.run(_feed(spark, root))
    return p


def stream_order_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The event table: every event id once, from its earliest delivery."""
    return _run(spark, root, "order_line_dedup", {}).events()


def stream_hourly_revenue(spark: SparkSession, root: str) -> DataFrame:
    p = _run(spark, root, "hourly_revenue", {"hourly_revenue": fs.refresh_hourly_revenue})
    return spark.read.parquet(p.view_path("hourly_revenue")).select("window_start", "lines", "orders", "units", "revenue")


def stream_late_event_report(spark: SparkSession, root: str) -> DataFrame:
    p = _run(spark, root, "late_events", {"late_events": fs.refresh_late_events})
    return spark.read.parquet(p.view_path("late_events")).select(
        "window_start", "events", "late_events", "max_delay_seconds", "redelivered"
    )


def stream_customer_sessions(spark: SparkSession, root: str) -> DataFrame:
    p = _run(spark, root, "sessions", {"sessions": fs.refresh_sessions})
    return fs.customer_sessions(p)


def stream_daily_product_bookings(spark: SparkSession, root: str) -> DataFrame:
    p = _run(spark, root, "daily_product_bookings", {"bookings": fs.refresh_daily_product_bookings})
    return spark.read.parquet(p.view_path("daily_product_bookings")).select(
        "booking_date", "product_key", "lines", "units", "revenue", "customers"
    )


def stream_running_category_totals(spark: SparkSession, root: str) -> DataFrame:
    products = read_table(spark, root, "dim_products")
    p = _run(spark, root, "category_totals", {"totals": fs.category_totals_refresher(products)})
    return fs.latest_category_totals(p)


def stream_feed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    p = _run(spark, root, "quarantine", {"quarantine": fs.refresh_quarantine})
    return fs.read_table_or_empty(spark, p.view_path("quarantine"), fs.with_batch(fs.QUARANTINE_SCHEMA)).drop(
        fs.BATCH
    )


def stream_cancelled_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each cancelled online order line with the time taken and the revenue lost."""
    lines = fs.CancelledLines(spark, _folder(spark, root, "cancelled_lines"))
    lines.run(_feed(spark, root))
    return lines.table()


def stream_watermarked_hourly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Hourly bookings closed after a two-hour lateness allowance (append mode).

    The feed is delivered in ranges of its time of arrival, each a batch of its own, so hours
    close while later events still arrive. Every run starts anew in its own folder.
    """
    digest = hashlib.sha1(root.encode()).hexdigest()[:10]
    base = shared_folder(spark, "streams", "watermarked_hourly", digest, uuid.uuid4().hex)
    for n, part in enumerate(fs.arrival_ranges(read_table(spark, root, "sales_feed"), DELIVERIES)):
        part.write.parquet(f"{base}/inbox/delivery-{n:03d}")
        query = (
            fs.watermarked_hourly_revenue(fs.read_feed(spark, f"{base}/inbox/*"))
            .writeStream.format("parquet")
            .outputMode("append")
            .option("path", f"{base}/table")
            .option("checkpointLocation", f"{base}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    return spark.read.parquet(f"{base}/table").orderBy(F.col("window_start"))
