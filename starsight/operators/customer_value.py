"""Customer value analytics: RFM scores, revenue concentration, cohorts,
first-time versus returning revenue, and repeat purchasing.

All of these work on the fact's own customer key (orphan keys included),
so no dimension join is needed. Per-customer figures are one ``groupBy``;
rank-style scores use histogram prefix sums (see ``_prefix``) rather than a
window ordered over every customer, which would run in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsight.functions import month_start, sum_long, whole_months
from starsight.functions.sql_text import months_sql
from starsight.operators._checkpoint import materialize
from starsight.operators._prefix import prefix_totals
from starsight.operators._star import dated

DEFAULT_AS_OF = dt.date(2025, 1, 1)
PARETO_PERCENTS = (1, 5, 10, 20, 50)


def _score_against(per_customer: DataFrame, value: str, worse_is_larger: bool) -> DataFrame:
    """Per distinct ``value``: how many customers are strictly worse on it."""
    key = F.col(value) if not worse_is_larger else -F.col(value)
    hist = per_customer.groupBy(key.alias("_v")).agg(F.count(F.lit(1)).alias("n"))
    ranked = prefix_totals(hist, "_v", ["n"])
    score = (1 + F.floor(F.lit(5) * F.col("before_n") / F.col("total_n"))).cast("int")
    original = F.col("_v") if not worse_is_larger else -F.col("_v")
    return ranked.select(original.alias(value), score.alias("score"))


def rfm_scores(sales: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary scores (1..5) for every ordering customer.

    A score is ``1 + floor(5 * b / N)`` where ``b`` counts customers strictly
    worse on that measure, so equal values always share a score.
    """
    lines = dated(sales).where(F.col("customer_key").isNotNull())
    # Used by three score histograms and the final join: compute it once.
    per_customer = materialize(
        lines.groupBy("customer_key").agg(
            F.datediff(F.lit(as_of), F.max("order_date")).alias("recency_days"),
            F.count_distinct("order_number").alias("frequency"),
            F.coalesce(sum_long("sales_amount"), F.lit(0)).alias("monetary"),
        )
    )
    r = _score_against(per_customer, "recency_days", worse_is_larger=True).withColumnRenamed("score", "r_score")
    f = _score_against(per_customer, "frequency", worse_is_larger=False).withColumnRenamed("score", "f_score")
    m = _score_against(per_customer, "monetary", worse_is_larger=False).withColumnRenamed("score", "m_score")
    scored = per_customer.join(r, "recency_days").join(f, "frequency").join(m, "monetary")
    return scored.select(
        "customer_key",
        F.col("recency_days").cast("int"),
        "frequency",
        "monetary",
        "r_score",
        "f_score",
        "m_score",
        F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string"))
        .alias("rfm"),
    )


def customer_revenue_pareto(sales: DataFrame, percents: tuple[int, ...] = PARETO_PERCENTS) -> DataFrame:
    """Share of revenue earned by the top p percent of customers, for each p.

    The top ``k = ceil(N * p / 100)`` customers' revenue is summed from a
    histogram of revenue values in descending order: a value contributes
    ``value * clamp(k - customers_above, 0, customers_at_value)``, which is
    the same sum whatever order ties take.
    """
    lines = sales.where(F.col("customer_key").isNotNull() & F.col("sales_amount").isNotNull())
    per_customer = lines.groupBy("customer_key").agg(sum_long("sales_amount").alias("revenue"))
    hist = per_customer.groupBy((-F.col("revenue")).alias("_v")).agg(F.count(F.lit(1)).alias("n"))
    ranked = prefix_totals(hist.withColumn("r", -F.col("_v") * F.col("n")), "_v", ["n", "r"])
    pcts = F.explode(F.array(*[F.lit(p) for p in percents])).alias("top_percent")
    per_pct = ranked.select("*", pcts).withColumn(
        "k", F.ceil(F.col("total_n") * F.col("top_percent") / F.lit(100)).cast("bigint")
    )
    take = F.least(F.greatest(F.col("k") - F.col("before_n"), F.lit(0)), F.col("n"))
    return per_pct.groupBy("top_percent").agg(
        F.first("k").alias("customers"),
        F.try_divide(F.sum(-F.col("_v") * take).cast("double"), F.nullif(F.first("total_r"), F.lit(0))).alias(
            "revenue_share"
        ),
    ).select(F.col("top_percent").cast("int"), "customers", "revenue_share")


def repeat_purchase_rate(sales: DataFrame) -> DataFrame:
    """Per year: ordering customers and those with two or more distinct orders."""
    lines = dated(sales).where(F.col("customer_key").isNotNull() & F.col("order_number").isNotNull())
    per_buyer = lines.groupBy(F.year("order_date").alias("order_year"), "customer_key").agg(
        F.count_distinct("order_number").alias("orders")
    )
    return (
        per_buyer.groupBy("order_year")
        .agg(F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("orders") >= 2).alias("repeat_buyers"))
        .withColumn("repeat_rate", F.col("repeat_buyers") / F.col("buyers"))
    )


def _customer_months(sales: DataFrame) -> DataFrame:
    """One row per (customer_key, order month) with revenue, plus the customer's first month.

    The first month is a window over one customer's months (at most one row
    per calendar month), partitioned like the aggregate that produced them.
    """
    lines = dated(sales).where(F.col("customer_key").isNotNull())
    per_month = lines.groupBy("customer_key", month_start("order_date").alias("month_start")).agg(
        sum_long("sales_amount").alias("sales")
    )
    return per_month.withColumn("first_month", F.min("month_start").over(Window.partitionBy("customer_key")))


def new_vs_returning_revenue(sales: DataFrame) -> DataFrame:
    """Monthly customers and revenue split by first-time versus returning buyers."""
    cm = _customer_months(sales)
    is_new = F.col("month_start") == F.col("first_month")
    return cm.groupBy("month_start").agg(
        F.count_if(is_new).alias("new_customers"),
        F.coalesce(F.sum(F.when(is_new, F.col("sales"))), F.lit(0)).cast("bigint").alias("new_sales"),
        F.count_if(~is_new).alias("returning_customers"),
        F.coalesce(F.sum(F.when(~is_new, F.col("sales"))), F.lit(0)).cast("bigint").alias("returning_sales"),
    )


def customer_cohort_retention(sales: DataFrame) -> DataFrame:
    """Active customers per first-order cohort month and months since it."""
    cm = _customer_months(sales).select(
        F.col("first_month").alias("cohort_month"),
        whole_months("first_month", "month_start").cast("int").alias("months_since"),
    )
    active = cm.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = active.where(F.col("months_since") == 0).select(
        "cohort_month", F.col("active_customers").alias("cohort_size")
    )
    return active.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


RFM_SCORES_SQL = """
WITH c AS (
  SELECT customer_key, CAST(DATE '2025-01-01' - max(order_date) AS INTEGER) AS recency_days,
         count(DISTINCT order_number) AS frequency, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS monetary
  FROM fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL GROUP BY customer_key),
s AS (
  SELECT *,
         CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / count(*) OVER ()) AS INTEGER) AS r_score,
         CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / count(*) OVER ()) AS INTEGER) AS f_score,
         CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / count(*) OVER ()) AS INTEGER) AS m_score
  FROM c)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm FROM s
"""
CUSTOMER_REVENUE_PARETO_SQL = """
WITH c AS (
  SELECT customer_key, sum(sales_amount) AS revenue FROM fact_sales
  WHERE customer_key IS NOT NULL AND sales_amount IS NOT NULL GROUP BY customer_key),
r AS (SELECT revenue, row_number() OVER (ORDER BY revenue DESC) AS rn, count(*) OVER () AS n,
             sum(revenue) OVER () AS total FROM c),
p AS (SELECT unnest([1, 5, 10, 20, 50]) AS top_percent)
SELECT CAST(p.top_percent AS INTEGER) AS top_percent, CAST(ceil(max(n) * p.top_percent / 100) AS BIGINT) AS customers,
       CAST(sum(CASE WHEN rn <= ceil(n * p.top_percent / 100) THEN revenue END) AS DOUBLE) / nullif(max(total), 0)
         AS revenue_share
FROM p, r GROUP BY p.top_percent
"""
REPEAT_PURCHASE_RATE_SQL = """
WITH b AS (
  SELECT CAST(year(order_date) AS INTEGER) AS order_year, customer_key, count(DISTINCT order_number) AS orders
  FROM fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL AND order_number IS NOT NULL
  GROUP BY 1, 2)
SELECT order_year, count(*) AS buyers, count(*) FILTER (WHERE orders >= 2) AS repeat_buyers,
       count(*) FILTER (WHERE orders >= 2) / count(*) AS repeat_rate
FROM b GROUP BY 1
"""
_CUSTOMER_MONTHS_SQL = """
WITH cm AS (
  SELECT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS month_start, sum(sales_amount) AS sales
  FROM fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL GROUP BY 1, 2),
f AS (SELECT *, min(month_start) OVER (PARTITION BY customer_key) AS first_month FROM cm)
"""
NEW_VS_RETURNING_REVENUE_SQL = (
    _CUSTOMER_MONTHS_SQL
    + """
SELECT month_start,
       count(*) FILTER (WHERE month_start = first_month) AS new_customers,
       CAST(coalesce(sum(sales) FILTER (WHERE month_start = first_month), 0) AS BIGINT) AS new_sales,
       count(*) FILTER (WHERE month_start <> first_month) AS returning_customers,
       CAST(coalesce(sum(sales) FILTER (WHERE month_start <> first_month), 0) AS BIGINT) AS returning_sales
FROM f GROUP BY 1
"""
)
CUSTOMER_COHORT_RETENTION_SQL = (
    _CUSTOMER_MONTHS_SQL
    + f"""
, a AS (
  SELECT first_month AS cohort_month, CAST({months_sql('first_month', 'month_start')} AS INTEGER) AS months_since,
         count(*) AS active_customers
  FROM f GROUP BY 1, 2)
SELECT a.cohort_month, a.months_since, s.active_customers AS cohort_size, a.active_customers,
       a.active_customers / s.active_customers AS retention
FROM a JOIN a s ON s.cohort_month = a.cohort_month AND s.months_since = 0
"""
)
