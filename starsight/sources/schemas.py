"""Declared schemas of the warehouse tables and the raw inputs.

Every table is read and written with these fixed schemas; nothing is
inferred. Column order is also the CSV field order of the extracts.
"""

from pyspark.sql.types import (
    ByteType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CUSTOMERS = _schema(
    ("customer_key", LongType()),
    ("customer_id", LongType()),
    ("customer_number", StringType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("country", StringType()),
    ("marital_status", StringType()),
    ("gender", StringType()),
    ("birthdate", DateType()),
    ("create_date", DateType()),
)

PRODUCTS = _schema(
    ("product_key", LongType()),
    ("product_id", LongType()),
    ("product_number", StringType()),
    ("product_name", StringType()),
    ("category_id", StringType()),
    ("category", StringType()),
    ("subcategory", StringType()),
    ("maintenance", StringType()),
    ("cost", IntegerType()),
    ("product_line", StringType()),
    ("start_date", DateType()),
)

SALES = _schema(
    ("order_number", StringType()),
    ("product_key", LongType()),
    ("customer_key", LongType()),
    ("order_date", DateType()),
    ("shipping_date", DateType()),
    ("due_date", DateType()),
    ("sales_amount", IntegerType()),
    ("quantity", ByteType()),
    ("price", IntegerType()),
)

CSV_LINES = _schema(
    ("extract", StringType()),
    ("file_name", StringType()),
    ("line_no", IntegerType()),
    ("line", StringType()),
)

SALES_FEED = _schema(
    ("event_id", LongType()),
    ("event_time", TimestampNTZType()),
    ("ingest_time", TimestampNTZType()),
    ("op", StringType()),
    ("order_number", StringType()),
    ("line_number", IntegerType()),
    ("product_key", LongType()),
    ("customer_key", LongType()),
    ("quantity", IntegerType()),
    ("price", IntegerType()),
    ("sales_amount", IntegerType()),
    ("channel", StringType()),
)

CUSTOMER_UPDATES = _schema(
    ("change_id", LongType()),
    ("customer_key", LongType()),
    ("op", StringType()),
    ("changed_at", TimestampNTZType()),
    ("customer_number", StringType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("country", StringType()),
    ("marital_status", StringType()),
    ("gender", StringType()),
    ("birthdate", DateType()),
)

CATALOG_FILES = _schema(
    ("delivery_id", LongType()),
    ("file_path", StringType()),
    ("delivered_at", TimestampNTZType()),
    ("content", StringType()),
)

TABLES = {
    "dim_customers": CUSTOMERS,
    "dim_products": PRODUCTS,
    "fact_sales": SALES,
    "csv_lines": CSV_LINES,
    "sales_feed": SALES_FEED,
    "customer_updates": CUSTOMER_UPDATES,
    "catalog_files": CATALOG_FILES,
}
