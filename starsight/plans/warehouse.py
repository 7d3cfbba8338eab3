"""Warehouse jobs: load the CSV extracts, refresh the tables, read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsight.operators import quality
from starsight.plans._paths import shared_folder
from starsight.plans._tables import replace_table, table_name
from starsight.sources import csv_extracts, product_files, tables, warehouse


def scan_customers(spark: SparkSession, root: str) -> DataFrame:
    return tables.scan_customers(tables.read_table(spark, root, "dim_customers"))


def scan_products(spark: SparkSession, root: str) -> DataFrame:
    return tables.scan_products(tables.read_table(spark, root, "dim_products"))


def scan_sales(spark: SparkSession, root: str) -> DataFrame:
    return tables.scan_sales(tables.read_table(spark, root, "fact_sales"))


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, "csv_lines")


def _load(spark: SparkSession, root: str, extract: str) -> DataFrame:
    """Rows of the good files; the bad lines of the others are kept in a table of their own."""
    loaded = csv_extracts.load_extract(_lines(spark, root), extract, parse_once=True)
    replace_table(spark, loaded.rejects, table_name(f"{extract}_csv_rejects", root))
    return loaded.rows


def load_customers_csv(spark: SparkSession, root: str) -> DataFrame:
    """Typed customers; rejected lines go to table ``customers_csv_rejects_<digest of root>``."""
    return _load(spark, root, "customers")


def load_products_csv(spark: SparkSession, root: str) -> DataFrame:
    """Typed products; rejected lines go to table ``products_csv_rejects_<digest of root>``."""
    return _load(spark, root, "products")


def load_sales_csv(spark: SparkSession, root: str) -> DataFrame:
    """Typed order lines; rejected lines go to table ``sales_csv_rejects_<digest of root>``."""
    return _load(spark, root, "sales")


def delivered_products(spark: SparkSession, root: str) -> DataFrame:
    """Products of the good delivered files; the bad records of the others are kept in a table of their own."""
    loaded = product_files.load_deliveries(tables.read_table(spark, root, "catalog_files"))
    replace_table(spark, loaded.rejects, table_name("catalog_rejects", root))
    return loaded.products


def load_catalog_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Store and return the current catalogue; bad records go to table ``catalog_rejects_<digest of root>``."""
    return replace_table(spark, product_files.current_catalog(delivered_products(spark, root)), table_name("catalog", root))


def product_dim_history(spark: SparkSession, root: str) -> DataFrame:
    """Store and return all versions of the catalogue's products; bad records are kept likewise."""
    return replace_table(spark, product_files.catalog_history(delivered_products(spark, root)), table_name("catalog_history", root))


def csv_load_rejects(spark: SparkSession, root: str) -> DataFrame:
    return csv_extracts.csv_load_rejects(_lines(spark, root))


def clean_sales_fact(spark: SparkSession, root: str) -> DataFrame:
    """Store sound and defective order lines as two tables and return the sound ones.

    All lines are checked and written in one pass, the sound ones apart from the others. Table
    ``sales_quarantine_<digest of root>`` has each defective line with all its defects.
    """
    star = tables.Star.load(spark, root)
    checked = quality.checked_order_lines(star.sales, star.customers, star.products)
    path = f"{shared_folder(spark, 'tables')}/checked_sales/v={warehouse.new_version_id()}"
    checked.withColumn("sound", F.size("defects") == 0).write.partitionBy("sound").parquet(path)
    for kind, sound, schema in (("sales_clean", "true", star.sales.schema), ("sales_quarantine", "false", checked.schema)):
        warehouse.publish_version(spark, table_name(kind, root), f"{path}/sound={sound}", schema=schema)
    return spark.table(table_name("sales_clean", root))


def refresh_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the warehouse tables under the shared folder from the extracts under ``root``."""
    return warehouse.refresh_warehouse(spark, _lines(spark, root), shared_folder(spark, "warehouse"))
