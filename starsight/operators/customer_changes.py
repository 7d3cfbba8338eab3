"""Applying customer change records: latest-wins upsert and versioned history.

Change records carry a key, an operation ('upsert' or 'delete'), a change
time and, for upserts, the customer's full new state. The winning change
of a key is the latest by ``changed_at``, ties going to the larger
``change_id``; it is found with an aggregate (``max_by``), which combines
partial winners inside each task instead of sorting a key's changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsight.operators._prefix import next_in_group
from starsight.operators.quality import latest_change_per_key
from starsight.sources import schemas

ATTRIBUTES = ["customer_number", "first_name", "last_name", "country", "marital_status", "gender", "birthdate"]


def apply_customer_changes(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """The customer table after applying the change records.

    Keys without changes keep all their rows. A key whose winner is a delete
    has no row; a key whose winner is an upsert has exactly one row with the
    winner's attributes (untrimmed), the largest old ``customer_id`` (NULL for
    a new key) and the earliest old ``create_date`` (else the date of the
    key's first upsert). Applying the same changes again changes nothing.
    """
    winners = latest_change_per_key(updates)
    unchanged = customers.join(winners.select("customer_key"), "customer_key", "left_anti")
    changed_keys = winners.where(F.col("op") == "upsert").select("customer_key", *ATTRIBUTES)
    old = (
        customers.join(winners.select("customer_key"), "customer_key", "left_semi")
        .groupBy("customer_key")
        .agg(F.max("customer_id").alias("customer_id"), F.min("create_date").alias("old_create_date"))
    )
    first_upsert = (
        updates.where(F.col("op") == "upsert")
        .groupBy("customer_key")
        .agg(F.to_date(F.min("changed_at")).alias("first_upsert_date"))
    )
    upserted = (
        changed_keys.join(old, "customer_key", "left")
        .join(first_upsert, "customer_key", "left")
        .withColumn("create_date", F.coalesce("old_create_date", "first_upsert_date"))
    )
    columns = [f.name for f in schemas.CUSTOMERS.fields]
    return unchanged.select(*columns).unionByName(upserted.select(*columns))


def customer_history(updates: DataFrame) -> DataFrame:
    """One row per upsert with its validity interval ``[valid_from, valid_to)``.

    A version ends at the key's next change of either kind; a delete only
    closes the open version. Versions of zero length are kept. The next
    change is found without gathering a key's changes into one task
    (see ``next_in_group``), so a key with very many changes stays parallel.
    """
    changes = updates.select("change_id", "customer_key", "op", *ATTRIBUTES, "changed_at")
    ordered = next_in_group(changes, "customer_key", ["changed_at", "change_id"], "changed_at", "valid_to")
    return ordered.withColumnRenamed("changed_at", "valid_from").where(F.col("op") == "upsert").select(
        "change_id",
        "customer_key",
        *ATTRIBUTES,
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


CUSTOMER_DIM_UPSERT_SQL = """
WITH w AS (
  SELECT customer_key, arg_max(op, (changed_at, change_id)) AS op,
         arg_max((customer_number, first_name, last_name, country, marital_status, gender, birthdate),
                 (changed_at, change_id)) AS a
  FROM customer_updates GROUP BY customer_key),
o AS (SELECT customer_key, max(customer_id) AS customer_id, min(create_date) AS cd FROM dim_customers GROUP BY 1),
f AS (SELECT customer_key, CAST(min(changed_at) AS DATE) AS fd FROM customer_updates WHERE op = 'upsert' GROUP BY 1)
SELECT c.* FROM dim_customers c WHERE c.customer_key NOT IN (SELECT customer_key FROM w)
UNION ALL
SELECT w.customer_key, o.customer_id, w.a[1], w.a[2], w.a[3], w.a[4], w.a[5], w.a[6], w.a[7], coalesce(o.cd, f.fd)
FROM w LEFT JOIN o USING (customer_key) LEFT JOIN f USING (customer_key) WHERE w.op = 'upsert'
"""
CUSTOMER_DIM_HISTORY_SQL = """
SELECT change_id, customer_key, customer_number, first_name, last_name, country, marital_status, gender, birthdate,
       valid_from, valid_to, valid_to IS NULL AS is_current
FROM (SELECT *, changed_at AS valid_from,
             lead(changed_at) OVER (PARTITION BY customer_key ORDER BY changed_at, change_id) AS valid_to
      FROM customer_updates)
WHERE op = 'upsert'
"""
