"""The nightly update: customer changes, delivered product files and online orders, in one run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsight.operators.customer_changes import apply_customer_changes
from starsight.operators.order_feed import load_online_orders, online_order_numbers
from starsight.operators.table_changes import table_changes
from starsight.plans._tables import replace_table, table_name
from starsight.plans.warehouse import delivered_products
from starsight.sources.product_files import current_catalog
from starsight.sources.tables import Star, read_table


def update_products(products: DataFrame, catalog: DataFrame) -> DataFrame:
    """``products`` with the rows of ``catalog`` in place of those with the same keys."""
    others = products.join(catalog.select("product_key"), "product_key", "left_anti")
    return others.select(*products.columns).unionByName(catalog)


def nightly_warehouse_update(spark: SparkSession, root: str) -> DataFrame:
    """Update customers, products and sales and report for each table how many rows went and came.

    The new tables are stored as ``nightly_customers_``, ``nightly_products_`` and ``nightly_sales_<digest of root>``, bad product
    records as ``catalog_rejects_<digest of root>``. Running it on its own result changes nothing.
    """
    star = Star.load(spark, root)
    sales = star.sales.withColumn("quantity", F.col("quantity").cast("int"))
    feed = read_table(spark, root, "sales_feed")
    touched = {"sales": online_order_numbers(feed)}
    updates = {
        "customers": (star.customers, apply_customer_changes(star.customers, read_table(spark, root, "customer_updates"))),
        "products": (star.products, update_products(star.products, current_catalog(delivered_products(spark, root)))),
        "sales": (sales, load_online_orders(sales, feed)),
    }
    changes = []
    for name, (before, after) in updates.items():
        stored = replace_table(spark, after.select(*before.columns), table_name(f"nightly_{name}", root))
        changes.append(table_changes(before, stored, touched.get(name)).select(F.lit(name).alias("table_name"), "rows_before", "rows_removed", "rows_added", "rows_after"))
    return reduce(DataFrame.unionByName, changes)
