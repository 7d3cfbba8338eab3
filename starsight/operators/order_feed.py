"""Current state of online order lines from the order-line event feed.

Events are 'insert', 'update' (restating quantity and amount) and 'cancel'.
For each (order_number, line_number) the winning event is the latest by
``event_time``, then insert < update < cancel, then larger ``event_id``;
the line keeps the channel and date of its earliest event in the same order.

The state is a table of per-line *summaries* (winning event and earliest
event). Merging is ``max_by`` / ``min_by`` over summaries, which is
associative, commutative and idempotent: merging a batch twice, merging
batches out of order, or receiving a re-delivered or late event all give
the same state. Cancelled lines stay in the state as tombstones (so an
older event arriving late cannot resurrect them) and are hidden from the
published order lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsight.operators._split import split_by_keys

STATE_COLUMNS = [
    "order_number",
    "line_number",
    "w_event_time",
    "w_op_rank",
    "w_event_id",
    "w_op",
    "product_key",
    "customer_key",
    "quantity",
    "price",
    "sales_amount",
    "first_event_time",
    "first_op_rank",
    "first_event_id",
    "first_channel",
]

OP_RANK = {"insert": 0, "update": 1, "cancel": 2}


def _op_rank(op: F.Column) -> F.Column:
    return F.when(op == "insert", 0).when(op == "update", 1).when(op == "cancel", 2).otherwise(-1)


def events_as_summaries(events: DataFrame) -> DataFrame:
    """Each event as a one-event line summary, in the state's columns."""
    return events.select(
        "order_number",
        "line_number",
        F.col("event_time").alias("w_event_time"),
        _op_rank(F.col("op")).alias("w_op_rank"),
        F.col("event_id").alias("w_event_id"),
        F.col("op").alias("w_op"),
        "product_key",
        "customer_key",
        "quantity",
        "price",
        "sales_amount",
        F.col("event_time").alias("first_event_time"),
        _op_rank(F.col("op")).alias("first_op_rank"),
        F.col("event_id").alias("first_event_id"),
        F.col("channel").alias("first_channel"),
    )


def first_deliveries(feed: DataFrame) -> DataFrame:
    """Each event once, as its earliest delivery (smallest ``ingest_time``).

    An aggregate per ``event_id`` (``min_by``), so re-deliveries collapse
    inside each task before the shuffle.
    """
    return feed.groupBy("event_id").agg(F.min_by(F.struct(*feed.columns), "ingest_time").alias("e")).select("e.*")


def merge_line_state(state: DataFrame | None, events: DataFrame) -> DataFrame:
    """Fold a batch of *distinct* events (one delivery per event id) into the
    line state (``state`` may be None)."""
    incoming = events_as_summaries(events)
    rows = incoming if state is None else state.select(*STATE_COLUMNS).unionByName(incoming)
    winner = F.struct("w_event_time", "w_op_rank", "w_event_id")
    first = F.struct("first_event_time", "first_op_rank", "first_event_id")
    winner_fields = ["w_event_time", "w_op_rank", "w_event_id", "w_op", "product_key", "customer_key",
                     "quantity", "price", "sales_amount"]
    merged = rows.groupBy("order_number", "line_number").agg(
        F.max_by(F.struct(*winner_fields), winner).alias("w"),
        F.min_by(F.struct("first_event_time", "first_op_rank", "first_event_id", "first_channel"), first).alias("f"),
    )
    return merged.select("order_number", "line_number", "w.*", "f.*").select(*STATE_COLUMNS)


def current_order_lines(state: DataFrame) -> DataFrame:
    """Published order lines: live lines only, with the winning measures."""
    return state.where(F.col("w_op") != "cancel").select(
        "order_number",
        "line_number",
        "product_key",
        "customer_key",
        F.to_date("first_event_time").alias("order_date"),
        "quantity",
        "price",
        "sales_amount",
        F.col("first_channel").alias("channel"),
    )


def sales_feed_merge(events: DataFrame) -> DataFrame:
    """Current order lines from a complete feed (state built from scratch)."""
    return current_order_lines(merge_line_state(None, first_deliveries(events)))


SALES_FEED_MERGE_SQL = """
WITH d AS (SELECT arg_min(s, ingest_time) AS s FROM sales_feed s GROUP BY event_id),
e AS (
  SELECT s.*, CASE s.op WHEN 'insert' THEN 0 WHEN 'update' THEN 1 WHEN 'cancel' THEN 2 ELSE -1 END AS r
  FROM d),
g AS (
  SELECT order_number, line_number,
         arg_max((op, product_key, customer_key, quantity, price, sales_amount), (event_time, r, event_id)) AS w,
         arg_min((event_time, channel), (event_time, r, event_id)) AS f
  FROM e GROUP BY 1, 2)
SELECT order_number, line_number, w[2] AS product_key, w[3] AS customer_key, CAST(f[1] AS DATE) AS order_date,
       w[4] AS quantity, w[5] AS price, w[6] AS sales_amount, f[2] AS channel
FROM g WHERE w[1] <> 'cancel'
"""


def online_order_numbers(feed: DataFrame) -> DataFrame:
    """The number of each order that the feed names."""
    return feed.where("order_number is not null").select("order_number").distinct()


def load_online_orders(sales: DataFrame, feed: DataFrame) -> DataFrame:
    """The order lines ``sales`` with the current online lines of ``feed`` in place of their orders.

    All lines of an order that the feed names are replaced by its live lines, so an order whose lines are
    all cancelled has none, and loading the same feed again changes nothing. Other lines stay as they are,
    repeated ones and those without an order number too, and are not shuffled. Online lines have no shipping or due date yet.
    """
    _, others = split_by_keys(sales, online_order_numbers(feed))
    day = F.lit(None).cast("date")
    added = sales_feed_merge(feed).withColumns({"shipping_date": day, "due_date": day}).select(*sales.columns)
    return others.unionByName(added)


def cancelled_lines(events: DataFrame) -> DataFrame:
    """Order lines whose winning event is a cancellation: what was cancelled when, and what it would have brought.

    ``events`` holds every delivery of a line's events, in any order. ordered_at is the time of the line's earliest 'insert';
    the lost quantity and amount are those of its latest 'insert' or 'update'. What no event
    tells is NULL.
    """
    order = F.struct("event_time", _op_rank(F.col("op")), "event_id")
    lines = first_deliveries(events).groupBy("order_number", "line_number").agg(
        F.max_by(F.struct("op", "product_key", "customer_key", "event_time"), order).alias("w"),
        F.min(F.when(F.col("op") == "insert", F.col("event_time"))).alias("ordered_at"),
        F.max_by(F.struct("quantity", "sales_amount"), F.when(F.col("op").isin("insert", "update"), order)).alias("sold"),
    )
    cancelled = lines.where("w.op = 'cancel'").withColumn("taken", F.col("w.event_time") - F.col("ordered_at"))
    seconds = sum(F.extract(F.lit(unit), F.col("taken")) * size for unit, size in (("DAY", 86400), ("HOUR", 3600), ("MINUTE", 60), ("SECOND", 1)))
    return cancelled.select(
        "order_number", "line_number", "w.product_key", "w.customer_key", "ordered_at", F.col("w.event_time").alias("cancelled_at"),
        seconds.cast("bigint").alias("seconds_to_cancel"),
        F.col("sold.quantity").alias("lost_quantity"), F.col("sold.sales_amount").alias("lost_amount"),
    )


# The same by ranking each line's events instead of summing them up.
CANCELLED_LINES_SQL = """
WITH e AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_time) AS delivery FROM sales_feed)
  WHERE delivery = 1),
ranked AS (
  SELECT *, row_number() OVER (line ORDER BY event_time DESC, list_position(['insert', 'update', 'cancel'], op) DESC, event_id DESC) AS place,
         min(event_time) FILTER (WHERE op = 'insert') OVER (line) AS ordered_at
  FROM e WINDOW line AS (PARTITION BY order_number, line_number)),
sold AS (
  SELECT order_number, line_number, quantity, sales_amount,
         row_number() OVER (PARTITION BY order_number, line_number ORDER BY place) AS nth
  FROM ranked WHERE op <> 'cancel')
SELECT r.order_number, r.line_number, r.product_key, r.customer_key, r.ordered_at, r.event_time AS cancelled_at,
       CAST(trunc(epoch_us(r.event_time) / 1000000.0 - epoch_us(r.ordered_at) / 1000000.0) AS BIGINT) AS seconds_to_cancel,
       s.quantity AS lost_quantity, s.sales_amount AS lost_amount
FROM ranked r LEFT JOIN sold s
  ON s.order_number = r.order_number AND s.line_number = r.line_number AND s.nth = 1
WHERE r.place = 1 AND r.op = 'cancel'
"""


def channel_mix_by_month(events: DataFrame) -> DataFrame:
    """Online order lines per order month and channel: live and cancelled lines,
    live units and revenue, and the cancelled share of all lines.

    Built on the line state, so each line counts once with its winning event
    and the channel and month of its first event.
    """
    state = merge_line_state(None, first_deliveries(events))
    cancelled = F.col("w_op") == "cancel"
    return (
        state.groupBy(
            F.trunc(F.to_date("first_event_time"), "month").alias("month_start"),
            F.col("first_channel").alias("channel"),
        )
        .agg(
            F.count_if(~cancelled).alias("live_lines"),
            F.count_if(cancelled).alias("cancelled_lines"),
            F.sum(F.when(~cancelled, F.col("quantity").cast("bigint"))).alias("units"),
            F.sum(F.when(~cancelled, F.col("sales_amount").cast("bigint"))).alias("revenue"),
        )
        .withColumn("cancel_share", F.col("cancelled_lines") / (F.col("live_lines") + F.col("cancelled_lines")))
    )


CHANNEL_MIX_BY_MONTH_SQL = """
WITH d AS (SELECT arg_min(s, ingest_time) AS s FROM sales_feed s GROUP BY event_id),
e AS (
  SELECT s.*, CASE s.op WHEN 'insert' THEN 0 WHEN 'update' THEN 1 WHEN 'cancel' THEN 2 ELSE -1 END AS r FROM d),
g AS (
  SELECT order_number, line_number,
         arg_max((op, quantity, sales_amount), (event_time, r, event_id)) AS w,
         arg_min((event_time, channel), (event_time, r, event_id)) AS f
  FROM e GROUP BY 1, 2)
SELECT CAST(date_trunc('month', CAST(f[1] AS DATE)) AS DATE) AS month_start, f[2] AS channel,
       count(*) FILTER (WHERE w[1] <> 'cancel' OR w[1] IS NULL) AS live_lines,
       count(*) FILTER (WHERE w[1] = 'cancel') AS cancelled_lines,
       CAST(sum(CASE WHEN w[1] <> 'cancel' OR w[1] IS NULL THEN w[2] END) AS BIGINT) AS units,
       CAST(sum(CASE WHEN w[1] <> 'cancel' OR w[1] IS NULL THEN w[3] END) AS BIGINT) AS revenue,
       count(*) FILTER (WHERE w[1] = 'cancel') / count(*) AS cancel_share
FROM g GROUP BY 1, 2
"""
