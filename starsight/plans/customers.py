"""Jobs that maintain customer and order-line tables from change feeds.

Each job replaces its catalog table as a whole (see ``plans._tables``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsight.operators import conform, customer_changes, customer_clusters, customer_merge, order_feed
from starsight.plans._tables import replace_table, table_name
from starsight.sources.tables import read_table


def customer_dim_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Apply the change records to the current customer table; the stored result is replaced and returned."""
    merged = customer_changes.apply_customer_changes(read_table(spark, root, "dim_customers"), read_table(spark, root, "customer_updates"))
    return replace_table(spark, merged, table_name("customers", root))


def customer_dim_history(spark: SparkSession, root: str) -> DataFrame:
    """Write the versioned customer history table and return it."""
    history = customer_changes.customer_history(read_table(spark, root, "customer_updates"))
    return replace_table(spark, history, table_name("customer_history", root))


def sales_feed_merge(spark: SparkSession, root: str) -> DataFrame:
    """Fold the whole order-line feed into the line-state table; return the live lines."""
    table = table_name("order_line_summaries", root)
    state = spark.table(table) if spark.catalog.tableExists(table) else None
    events = order_feed.first_deliveries(read_table(spark, root, "sales_feed"))
    merged = order_feed.merge_line_state(state, events)
    return order_feed.current_order_lines(replace_table(spark, merged, table))


def load_online_orders(spark: SparkSession, root: str) -> DataFrame:
    """Store and return the order lines of both channels: the fact table with the feed's current lines."""
    combined = order_feed.load_online_orders(read_table(spark, root, "fact_sales"), read_table(spark, root, "sales_feed"))
    return replace_table(spark, combined, table_name("sales_all_channels", root))


def customer_duplicate_clusters(spark: SparkSession, root: str) -> DataFrame:
    return customer_clusters.customer_duplicate_clusters(read_table(spark, root, "dim_customers"))


def conform_customer_values(spark: SparkSession, root: str) -> DataFrame:
    """The customers with one spelling for each country, gender and marital status."""
    return conform.conform_customer_values(read_table(spark, root, "dim_customers"))


def merge_duplicate_customers(spark: SparkSession, root: str) -> DataFrame:
    """Merge the keys of each person; return the merged customers with their sales.

    Stores the merged customers, the order lines with the keys that stay, and the list of old and new keys,
    as tables ``customers_merged_``, ``sales_merged_`` and ``customer_keys_<digest of root>``.
    """
    customers, sales = read_table(spark, root, "dim_customers"), read_table(spark, root, "fact_sales")
    keys = replace_table(spark, customer_merge.replaced_keys(customers), table_name("customer_keys", root))
    merged = replace_table(spark, customer_merge.merge_customers(customers, keys), table_name("customers_merged", root))
    moved = replace_table(spark, customer_merge.move_sales(sales, keys), table_name("sales_merged", root))
    return customer_merge.with_sales(merged, moved)
