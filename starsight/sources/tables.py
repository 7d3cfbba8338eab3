"""Readers for the warehouse tables stored as Parquet under one root folder.

A root holds ``<name>.parquet`` for each table of :data:`schemas.TABLES`.
Reading with the declared schema keeps types fixed and lets Catalyst push
filters and column pruning into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starsight.sources import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table under ``root`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def conform(df: DataFrame, schema) -> DataFrame:
    """Select the schema's columns in order, cast to the declared types."""
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class Star:
    """The star schema: two dimensions and the order-line fact."""

    customers: DataFrame
    products: DataFrame
    sales: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> Star:
        return cls(
            customers=read_table(spark, root, "dim_customers"),
            products=read_table(spark, root, "dim_products"),
            sales=read_table(spark, root, "fact_sales"),
        )


def scan_customers(customers: DataFrame) -> DataFrame:
    """Every customer row and column, in declared order and types."""
    return conform(customers, schemas.CUSTOMERS)


def scan_products(products: DataFrame) -> DataFrame:
    """Every product row and column, in declared order and types."""
    return conform(products, schemas.PRODUCTS)


def scan_sales(sales: DataFrame) -> DataFrame:
    """Every order line and column, in declared order and types."""
    return conform(sales, schemas.SALES)


SCAN_CUSTOMERS_SQL = "SELECT * FROM dim_customers"
SCAN_PRODUCTS_SQL = "SELECT * FROM dim_products"
SCAN_SALES_SQL = "SELECT * FROM fact_sales"
