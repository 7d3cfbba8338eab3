"""Ingesting the order-line event feed as a stream, and the views kept from it.

The feed is read with a fixed schema by Spark's file stream source. Every
micro-batch goes through :func:`FeedPipeline.process_batch`:

1. each event's earliest delivery that was not stored before is added to
   the *events* table (re-deliveries in any later batch add nothing);
2. each registered view refreshes the days the batch touched.

The events table is partitioned by month and batch id, views by day, and all are
written with dynamic partition overwrite, so if a batch is replayed after a
failure it rewrites exactly its own partitions: the stream's checkpoint
plus these idempotent writes give exactly-once tables across restarts.
Views recompute the touched days from the events table rather than
adding deltas, so late and re-delivered events never double count, and read no
other month of it, however long the history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DateType, LongType, StructField, StructType

from starsight.operators._checkpoint import materialize
from starsight.operators._prefix import sessions_in_group
from starsight.operators.order_feed import cancelled_lines, first_deliveries
from starsight.sources import schemas

BATCH = "batch"
DAY = "event_date"
MONTH = "event_month"
SESSION_GAP_MINUTES = 30


def as_glob(path: str) -> str:
    """A glob matching exactly ``path``; the file stream source accepts a
    single file (or a folder of that name) only through a glob."""
    if any(ch in path for ch in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_feed(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed files at ``source`` (a folder, glob or file) as a stream with the fixed feed schema."""
    reader = spark.readStream.schema(schemas.SALES_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def arrival_ranges(feed: DataFrame, ranges: int) -> list[DataFrame]:
    """``feed`` in up to ``ranges`` parts of about equal size, in the order of arrival.

    Events without a time of arrival come first.
    """
    ends = feed.agg(F.percentile_approx("ingest_time", [n / ranges for n in range(1, ranges)])).first()[0] or []
    arrived, ends = F.col("ingest_time"), sorted(set(ends))
    parts = []
    for after, until in zip([None, *ends], [*ends, None], strict=True):
        inside = F.lit(True) if until is None else arrived <= F.lit(until).cast("timestamp_ntz")
        if after is not None:
            inside &= arrived > F.lit(after).cast("timestamp_ntz")
        parts.append(feed.where(inside if after is not None else inside | arrived.isNull()))
    return parts


def with_batch(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField(BATCH, LongType(), True)])


def with_day(schema: StructType, name: str = DAY) -> StructType:
    return StructType([*schema.fields, StructField(name, DateType(), True)])


EVENTS_SCHEMA = with_batch(with_day(schemas.SALES_FEED, MONTH))
REDELIVERED_SCHEMA = with_batch(StructType([schemas.SALES_FEED["event_id"], schemas.SALES_FEED["event_time"]]))


def read_table_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A partitioned table, or an empty one with ``schema`` if nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def overwrite_partitions(df: DataFrame, path: str, *partition: str) -> None:
    """Replace exactly the partitions present in ``df`` (others stay).

    Rows are gathered by partition first, so a small partition is one file; adaptive execution splits large ones.
    """
    (
        df.hint("rebalance", *[F.col(c) for c in partition]).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition)
        .parquet(path)
    )


def run_folder(spark: SparkSession, base: str, source: str) -> str:
    """The folder under ``base`` of the ingestion that can go on with the feed files at ``source``.

    A stream reads no file twice. So once a file that it has seen was replaced by another of the
    same name, the feed is ingested anew, in the next folder. New files are
    taken up by the ingestion as it is; files that are gone don't matter.
    """
    files = spark.read.format("binaryFile").load(source).select("path", "modificationTime", "length")
    number = 0
    while True:
        folder = f"{base}/run-{number}"
        seen = read_table_or_empty(spark, f"{folder}/files", "path string, modificationTime timestamp, length long")
        before = seen.select("path", F.struct("modificationTime", "length").alias("before"))
        replaced = files.join(before, "path").where(F.col("before") != F.struct("modificationTime", "length"))
        if replaced.isEmpty():
            files.join(seen, "path", "left_anti").write.mode("append").parquet(f"{folder}/files")
            return folder
        number += 1


ViewRefresh = Callable[["FeedPipeline", DataFrame, DataFrame, int], None]


@dataclass
class FeedPipeline:
    """Tables of one feed ingestion, all under ``root``."""

    spark: SparkSession
    root: str
    views: dict[str, ViewRefresh] = field(default_factory=dict)

    @property
    def events_path(self) -> str:
        return f"{self.root}/events"

    @property
    def checkpoint_path(self) -> str:
        return f"{self.root}/checkpoint"

    def view_path(self, name: str) -> str:
        return f"{self.root}/views/{name}"

    def stored(self) -> DataFrame:
        return read_table_or_empty(self.spark, self.events_path, EVENTS_SCHEMA)

    def events(self, days: list[dt.date] | None = None) -> DataFrame:
        """Every event once, at its earliest delivery, or those of ``days``, for which only their months are read."""
        stored = self.stored()
        if days is not None:
            months = sorted({day.replace(day=1) for day in days})
            stored = stored.where(F.col(MONTH).isin(months) & F.to_date("event_time").isin(days))
        return stored.drop(BATCH, MONTH)

    def stored_among(self, ids: DataFrame) -> DataFrame:
        """Stored events whose event_id is in ``ids``.

        The semi-join lets the ids, a part of one batch, be broadcast, so the
        stored table is never shuffled. Their range (two scalars) also reaches
        the Parquet scan, which skips the row groups outside it.
        """
        lo, hi = ids.agg(F.min("event_id"), F.max("event_id")).first()
        near = F.lit(False) if lo is None else F.col("event_id").between(lo, hi)
        return self.stored().where(near).join(ids.select("event_id"), "event_id", "left_semi")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        firsts = first_deliveries(batch)
        seen = self.stored_among(batch.select("event_id")).where(F.col(BATCH) < batch_id)
        new = firsts.join(seen.select("event_id"), "event_id", "left_anti")
        new = new.withColumns({MONTH: F.trunc("event_time", "month"), BATCH: F.lit(batch_id)})
        overwrite_partitions(new, self.events_path, MONTH, BATCH)
        new_events = self.stored().where(F.col(BATCH) == batch_id).drop(BATCH, MONTH)
        for refresh in self.views.values():
            refresh(self, new_events, batch, batch_id)

    def start(self, feed: DataFrame, available_now: bool = True) -> StreamingQuery:
        writer = feed.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", self.checkpoint_path)
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def run(self, feed: DataFrame) -> None:
        """Process everything available now, then stop."""
        self.start(feed, available_now=True).awaitTermination()


# ---------------------------------------------------------------------------
# Views. Each recomputes the days touched by the batch from the events table
# and overwrites only their partitions.


def _event_date(c: str = "event_time") -> F.Column:
    return F.to_date(F.col(c))


def touched_days(events: DataFrame) -> list[dt.date]:
    """The calendar days of ``events``: a short list, however many events there are."""
    return [r.day for r in events.select(_event_date().alias("day")).where("day IS NOT NULL").distinct().collect()]


def _hour(c: str = "event_time") -> F.Column:
    """The wall-clock hour, whatever the session's time zone."""
    return F.to_date(c).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(c))


def hourly_revenue_of(events: DataFrame) -> DataFrame:
    inserts = events.where(F.col("op") == "insert")
    return inserts.groupBy(_hour().alias("window_start")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_number").alias("orders"),
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        F.sum(F.col("sales_amount").cast("bigint")).alias("revenue"),
    )


def refresh_hourly_revenue(p: FeedPipeline, new_events: DataFrame, _raw: DataFrame, _batch_id: int) -> None:
    days = touched_days(new_events.where(F.col("op") == "insert"))
    if not days:
        return
    out = hourly_revenue_of(p.events(days)).withColumn(DAY, F.to_date("window_start"))
    overwrite_partitions(out, p.view_path("hourly_revenue"), DAY)


def late_events_of(events: DataFrame) -> DataFrame:
    """Per hour of event time: events, late ones, largest delay, re-delivered ones.

    Input: one row per event (its first delivery) with the flag ``again``: it was
    delivered more than once.
    """
    delay = F.col("ingest_time") - F.col("event_time")  # of wall-clock times: no time zone takes part
    longest = F.max("delay")
    seconds = sum(F.extract(F.lit(unit), longest) * size for unit, size in (("DAY", 86400), ("HOUR", 3600), ("MINUTE", 60), ("SECOND", 1)))
    return (
        events.select(_hour().alias("window_start"), delay.alias("delay"), "again")
        .groupBy("window_start")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("delay") > F.expr("INTERVAL '1' HOUR")).alias("late_events"),
            F.floor(seconds).cast("bigint").alias("max_delay_seconds"),
            F.count_if("again").alias("redelivered"),
        )
    )


def refresh_late_events(p: FeedPipeline, new_events: DataFrame, raw: DataFrame, batch_id: int) -> None:
    """Recompute the days of the batch's new events and of those it delivers again.

    The ids of events delivered again are kept with the time of the event, so no batch
    reads the deliveries of earlier ones.
    """
    path = p.view_path("redelivered")
    once = new_events.select("event_id", F.lit(1).alias("new"))
    times = raw.groupBy("event_id").agg(F.count(F.lit(1)).alias("times")).join(once, "event_id", "left")
    again = p.stored_among(times.where((F.col("times") > 1) | F.col("new").isNull()))
    overwrite_partitions(again.select("event_id", "event_time", F.lit(batch_id).alias(BATCH)), path, BATCH)
    redelivered = read_table_or_empty(p.spark, path, REDELIVERED_SCHEMA)
    here = redelivered.where(F.col(BATCH) == batch_id)
    days = touched_days(new_events.select("event_time").unionByName(here.select("event_time")))
    if not days:
        return
    flags = redelivered.where(F.to_date("event_time").isin(days)).select("event_id").distinct().withColumn("again", F.lit(True))
    out = late_events_of(p.events(days).join(flags, "event_id", "left")).withColumn(DAY, F.to_date("window_start"))
    overwrite_partitions(out, p.view_path("late_events"), DAY)


def sessions_of(events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Sessions per customer; a gap of ``gap_minutes`` or more starts a new one.

    Session starts are found over ranges of (customer, time), so the events of one
    customer can spread over many tasks.
    """
    starts = sessions_in_group(
        events.select("customer_key", "event_time", "event_id", "order_number"),
        "customer_key",
        "event_time",
        "event_id",
        gap_minutes * 60,
        "session_start",
    )
    return starts.groupBy("customer_key", "session_start").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("order_number").alias("orders"),
        (F.max("event_time") + F.expr(f"INTERVAL {gap_minutes} MINUTES")).alias("session_end"),
    ).select("customer_key", "session_start", "session_end", "events", "orders")


SESSIONS_SCHEMA = StructType(
    [
        StructField("customer_key", LongType(), True),
        StructField("session_start", schemas.SALES_FEED["event_time"].dataType, True),
        StructField("session_end", schemas.SALES_FEED["event_time"].dataType, True),
        StructField("events", LongType(), True),
        StructField("orders", LongType(), True),
    ]
)


def customer_sessions(p: FeedPipeline) -> DataFrame:
    """The sessions view; a row without a customer only marks a day whose sessions have all moved."""
    return _stored_sessions(p).drop(DAY)


def _stored_sessions(p: FeedPipeline) -> DataFrame:
    stored = read_table_or_empty(p.spark, p.view_path("sessions"), with_day(SESSIONS_SCHEMA))
    return stored.where(F.col("customer_key").isNotNull())


def refresh_sessions(p: FeedPipeline, new_events: DataFrame, _raw: DataFrame, batch_id: int) -> None:
    """Recompute the sessions around this batch's events, from the events of those days alone.

    For each customer, the time from the first to the last new event is widened to the ends of the
    stored sessions that it reaches. All other sessions are at least a gap away, so they stay. The
    view is stored by the day on which a session starts.

    The new content of the touched days is staged before it replaces them. If the batch is
    replayed after a failure in between, the staged rows are used, since the view may hold a mix.
    """
    staged, mark = f"{p.root}/staged/sessions", f"{p.root}/staged/sessions_batch"
    done = read_table_or_empty(p.spark, mark, "staged_batch long, slot int")
    if done.where(F.col("staged_batch") == batch_id).isEmpty():
        content = _sessions_around(p, new_events)
        if content is None:
            return
        overwrite_partitions(content.withColumn("slot", F.lit(0)), staged, "slot")
        overwrite_partitions(p.spark.range(1).select(F.lit(batch_id).cast("long").alias("staged_batch"), F.lit(0).alias("slot")), mark, "slot")
    content = p.spark.read.schema(with_day(SESSIONS_SCHEMA)).parquet(f"{staged}/slot=0")
    overwrite_partitions(content, p.view_path("sessions"), DAY)


def _sessions_around(p: FeedPipeline, new_events: DataFrame) -> DataFrame | None:
    """The whole new content of the days on which sessions near ``new_events`` start (None without events)."""
    gap = F.expr(f"INTERVAL {SESSION_GAP_MINUTES} MINUTES")
    first, last = new_events.agg(F.min("event_time"), F.max("event_time")).first()
    if first is None:
        return None
    stored = _stored_sessions(p)
    # These two limits reach the Parquet scan, which skips the days before by their latest session end.
    near = stored.where((F.col("session_end") > F.lit(first).cast("timestamp_ntz")) & (F.col("session_start") < F.lit(last).cast("timestamp_ntz") + gap))
    spans = new_events.groupBy("customer_key").agg(F.min("event_time").alias("since"), F.max("event_time").alias("until"))
    reached = near.join(spans, "customer_key").where((F.col("session_start") < F.col("until") + gap) & (F.col("session_end") > F.col("since")))
    ends = reached.select("customer_key", F.col("session_start").alias("since"), (F.col("session_end") - gap).alias("until"))
    spans = materialize(spans.unionByName(ends).groupBy("customer_key").agg(F.min("since").alias("since"), F.max("until").alias("until")))
    days = touched_days(spans.select(F.explode(F.sequence(F.to_date("since"), F.to_date("until"))).alias("event_time")))

    fresh = sessions_of(p.events(days).alias("e").join(spans.alias("span"), _within_span("e.customer_key", "event_time"), "left_semi"))
    same_days = stored.where(F.col(DAY).isin(days)).drop(DAY)
    kept = same_days.alias("s").join(spans.alias("span"), _within_span("s.customer_key", "session_start"), "left_anti")
    content = fresh.unionByName(kept).withColumn(DAY, F.to_date("session_start"))
    marks = p.spark.createDataFrame([(day,) for day in days], f"{DAY} date")
    return content.unionByName(marks, allowMissingColumns=True)


def _within_span(customer: str, time: str) -> F.Column:
    return (F.col(customer) == F.col("span.customer_key")) & F.col(time).between(F.col("span.since"), F.col("span.until"))


def daily_product_bookings_of(events: DataFrame) -> DataFrame:
    inserts = events.where(F.col("op") == "insert")
    return inserts.groupBy(_event_date().alias("booking_date"), "product_key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        F.sum(F.col("sales_amount").cast("bigint")).alias("revenue"),
        F.count_distinct("customer_key").alias("customers"),
    )


def refresh_daily_product_bookings(p: FeedPipeline, new_events: DataFrame, _raw: DataFrame, _batch_id: int) -> None:
    days = touched_days(new_events.where(F.col("op") == "insert"))
    if not days:
        return
    out = daily_product_bookings_of(p.events(days)).withColumn("part_date", F.col("booking_date"))
    overwrite_partitions(out, p.view_path("daily_product_bookings"), "part_date")


def category_totals_of(events: DataFrame, products: DataFrame) -> DataFrame:
    inserts = events.where(F.col("op") == "insert")
    p = products.select(F.col("product_key").alias("p_key"), "category")
    matched = inserts.join(p, inserts["product_key"] == p["p_key"], "left")
    return matched.groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        F.sum(F.col("sales_amount").cast("bigint")).alias("revenue"),
        F.max("event_time").alias("last_event_time"),
    )


def category_totals_refresher(products: DataFrame) -> ViewRefresh:
    """Running totals per category: snapshot N = snapshot N-1 plus batch N's events.

    Totals are kept as one snapshot per batch id, so a replayed batch
    recomputes its snapshot from the previous one instead of adding twice.
    """

    def refresh(p: FeedPipeline, new_events: DataFrame, _raw: DataFrame, batch_id: int) -> None:
        path = p.view_path("category_totals")
        schema = with_batch(CATEGORY_TOTALS_SCHEMA)
        history = read_table_or_empty(p.spark, path, schema).where(F.col(BATCH) < batch_id)
        last = history.agg(F.max(BATCH)).first()[0]
        previous = history.where(F.col(BATCH) == last).drop(BATCH) if last is not None else None
        delta = category_totals_of(new_events, products)
        combined = delta if previous is None else previous.unionByName(delta)
        totals = combined.groupBy("category").agg(
            F.sum("lines").alias("lines"),
            F.sum("units").alias("units"),
            F.sum("revenue").alias("revenue"),
            F.max("last_event_time").alias("last_event_time"),
        )
        overwrite_partitions(totals.withColumn(BATCH, F.lit(batch_id)), path, BATCH)

    return refresh


CATEGORY_TOTALS_SCHEMA = StructType(
    [
        StructField("category", schemas.PRODUCTS["category"].dataType, True),
        StructField("lines", LongType(), True),
        StructField("units", LongType(), True),
        StructField("revenue", LongType(), True),
        StructField("last_event_time", schemas.SALES_FEED["event_time"].dataType, True),
    ]
)


def latest_category_totals(p: FeedPipeline) -> DataFrame:
    path = p.view_path("category_totals")
    snapshots = read_table_or_empty(p.spark, path, with_batch(CATEGORY_TOTALS_SCHEMA))
    last = snapshots.select(F.max(BATCH)).scalar()
    return snapshots.where(F.col(BATCH) == last).drop(BATCH)


QUARANTINE_REASONS = ("bad_op", "bad_measure", "amount_mismatch", "cancel_with_measures")


def quarantine_reason() -> F.Column:
    """The first feed rule an event breaks, or NULL for a valid event."""
    op = F.col("op")
    live = op.isin("insert", "update")
    qty, price, amount = F.col("quantity"), F.col("price"), F.col("sales_amount")
    bad_measure = qty.isNull() | price.isNull() | (qty <= 0) | (price <= 0)
    mismatch = amount.isNull() | (amount.cast("bigint") != qty.cast("bigint") * price.cast("bigint"))
    return (
        F.when(op.isNull() | ~op.isin("insert", "update", "cancel"), "bad_op")
        .when(live & bad_measure, "bad_measure")
        .when(live & mismatch, "amount_mismatch")
        .when((op == "cancel") & (qty.isNotNull() | price.isNotNull() | amount.isNotNull()), "cancel_with_measures")
    )


def refresh_quarantine(p: FeedPipeline, new_events: DataFrame, _raw: DataFrame, batch_id: int) -> None:
    checked = new_events.withColumn("reason", quarantine_reason())
    failures = F.filter(F.array(F.col("reason")), lambda r: r.isNotNull())
    invalid = checked.select(
        "event_id", "op", "order_number", "line_number", F.explode(failures).alias("reason")
    )
    overwrite_partitions(invalid.withColumn(BATCH, F.lit(batch_id)), p.view_path("quarantine"), BATCH)
    valid = checked.where(F.col("reason").isNull()).drop("reason")
    overwrite_partitions(valid.withColumn(BATCH, F.lit(batch_id)), p.view_path("valid_events"), BATCH)


QUARANTINE_SCHEMA = StructType(
    [
        StructField("event_id", LongType(), True),
        StructField("op", schemas.SALES_FEED["op"].dataType, True),
        StructField("order_number", schemas.SALES_FEED["order_number"].dataType, True),
        StructField("line_number", schemas.SALES_FEED["line_number"].dataType, True),
        StructField("reason", schemas.SALES_FEED["op"].dataType, True),
    ]
)


def watermarked_hourly_revenue(feed: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Hourly bookings emitted once per hour after ``lateness``; later events are dropped.

    An event is late by the time from ``event_time`` to ``ingest_time``, so what is dropped does
    not depend on how the feed is cut into batches.

    Native event-time processing: the watermark trails the latest event time
    by ``lateness``; deduplication and the hourly windows keep state only
    until the watermark passes them, so state stays bounded, and append mode
    emits each hour exactly once when it closes.
    """
    # Watermarks run on zoned timestamps; the feed's wall-clock times are
    # read in the session time zone and the window bounds cast back.
    in_time = F.col("ingest_time") <= F.col("event_time") + F.expr(f"INTERVAL {lateness}")
    inserts = (
        feed.where(F.coalesce(in_time, F.lit(True)))
        .withColumn("event_ts", F.col("event_time").cast("timestamp"))
        .withWatermark("event_ts", lateness)
        .dropDuplicatesWithinWatermark(["event_id"])
        .where(F.col("op") == "insert")
    )
    return inserts.groupBy(F.window("event_ts", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        F.sum(F.col("sales_amount").cast("bigint")).alias("revenue"),
        F.approx_count_distinct("order_number").alias("approx_orders"),
    ).select(
        F.col("w.start").cast("timestamp_ntz").alias("window_start"),
        F.col("w.end").cast("timestamp_ntz").alias("window_end"),
        "lines",
        "units",
        "revenue",
        "approx_orders",
    )


# ---------------------------------------------------------------------------
# Cancelled lines: keyed state instead of a table of all events.


@dataclass
class CancelledLines:
    """Cancelled order lines, kept up to date from the feed.

    The stream's state holds the deliveries of each line, which are few. A batch hands on only
    the lines that it touched, with all of their deliveries, and stores for each whether it is cancelled now. So
    a cancellation can come before its line, a later update takes a cancellation back, and no
    batch reads what earlier ones stored. A re-delivered event belongs to the same line.
    """

    spark: SparkSession
    root: str

    def _store(self, touched: DataFrame, batch_id: int) -> None:
        events = touched.select("order_number", "line_number", F.explode("deliveries").alias("d"))
        events = events.select("order_number", "line_number", "d.*")
        lines = touched.select(F.col("order_number").alias("o"), F.col("line_number").alias("l"))
        cancelled = cancelled_lines(events)
        same = F.col("o").eqNullSafe(F.col("order_number")) & F.col("l").eqNullSafe(F.col("line_number"))
        now = lines.join(cancelled, same, "left").select(
            F.col("o").alias("order_number"), F.col("l").alias("line_number"), F.col("cancelled_at").isNotNull().alias("cancelled"),
            *cancelled.columns[2:], F.lit(batch_id).cast("long").alias(BATCH),
        )
        overwrite_partitions(now, f"{self.root}/lines", BATCH)

    def run(self, feed: DataFrame) -> None:
        """Process everything available now, then stop."""
        delivery = F.struct(*[c for c in feed.columns if c not in ("order_number", "line_number")])
        lines = feed.groupBy("order_number", "line_number").agg(F.collect_set(delivery).alias("deliveries"))
        writer = lines.writeStream.outputMode("update").foreachBatch(self._store)
        writer.option("checkpointLocation", f"{self.root}/checkpoint").trigger(availableNow=True).start().awaitTermination()

    def table(self) -> DataFrame:
        """The lines that are cancelled as of the last batch that touched each."""
        empty = cancelled_lines(self.spark.createDataFrame([], schemas.SALES_FEED)).schema
        schema = StructType([*empty.fields[:2], StructField("cancelled", BooleanType()), *empty.fields[2:], StructField(BATCH, LongType())])
        stored = read_table_or_empty(self.spark, f"{self.root}/lines", schema)
        last = stored.groupBy("order_number", "line_number").agg(F.max_by(F.struct("cancelled", *empty.fieldNames()[2:]), BATCH).alias("now"))
        return last.where("now.cancelled").select("order_number", "line_number", *[f"now.{c}" for c in empty.fieldNames()[2:]])
