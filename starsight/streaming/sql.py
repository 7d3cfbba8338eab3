"""Reference SQL for the streamed views: what each returns once the whole feed is in."""

_FIRST = """
WITH d AS (SELECT arg_min(s, ingest_time) AS e FROM sales_feed s GROUP BY event_id),
ev AS (SELECT e.* FROM d)
"""

STREAM_ORDER_LINE_DEDUP_SQL = _FIRST + "SELECT * FROM ev"

STREAM_HOURLY_REVENUE_SQL = (
    _FIRST
    + """
SELECT CAST(date_trunc('hour', event_time) AS TIMESTAMP) AS window_start, count(*) AS lines,
       count(DISTINCT order_number) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(sales_amount) AS BIGINT) AS revenue
FROM ev WHERE op = 'insert' GROUP BY 1
"""
)

STREAM_LATE_EVENT_REPORT_SQL = """
WITH e AS (SELECT event_id, arg_min(event_time, ingest_time) AS t, min(ingest_time) AS i, count(*) AS n
           FROM sales_feed GROUP BY event_id)
SELECT CAST(date_trunc('hour', t) AS TIMESTAMP) AS window_start, count(*) AS events,
       count(*) FILTER (WHERE epoch_us(i) - epoch_us(t) > 3600000000) AS late_events,
       CAST(floor(max(epoch_us(i) - epoch_us(t)) / 1000000) AS BIGINT) AS max_delay_seconds,
       count(*) FILTER (WHERE n > 1) AS redelivered
FROM e GROUP BY 1
"""

STREAM_DAILY_PRODUCT_BOOKINGS_SQL = (
    _FIRST
    + """
SELECT CAST(event_time AS DATE) AS booking_date, product_key, count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(sales_amount) AS BIGINT) AS revenue,
       count(DISTINCT customer_key) AS customers
FROM ev WHERE op = 'insert' GROUP BY 1, 2
"""
)

STREAM_RUNNING_CATEGORY_TOTALS_SQL = (
    _FIRST
    + """
SELECT p.category, count(*) AS lines, CAST(sum(ev.quantity) AS BIGINT) AS units,
       CAST(sum(ev.sales_amount) AS BIGINT) AS revenue, max(ev.event_time) AS last_event_time
FROM ev LEFT JOIN dim_products p ON ev.product_key = p.product_key
WHERE ev.op = 'insert' GROUP BY 1
"""
)

STREAM_FEED_QUARANTINE_SQL = (
    _FIRST
    + """
SELECT event_id, op, order_number, line_number, reason FROM (
  SELECT *, CASE
    WHEN op IS NULL OR op NOT IN ('insert', 'update', 'cancel') THEN 'bad_op'
    WHEN op IN ('insert', 'update') AND (quantity IS NULL OR price IS NULL OR quantity <= 0 OR price <= 0)
      THEN 'bad_measure'
    WHEN op IN ('insert', 'update') AND (sales_amount IS NULL OR CAST(sales_amount AS BIGINT) <> CAST(quantity AS BIGINT) * price)
      THEN 'amount_mismatch'
    WHEN op = 'cancel' AND (quantity IS NOT NULL OR price IS NOT NULL OR sales_amount IS NOT NULL)
      THEN 'cancel_with_measures' END AS reason
  FROM ev)
WHERE reason IS NOT NULL
"""
)
