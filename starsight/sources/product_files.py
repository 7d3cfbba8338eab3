"""The product catalogue from whole delivered CSV files.

Each delivery is one file: its text, path and time of arrival. Text in quotes can hold
line breaks, commas and escaped quotes, so the unit is the record, not the line: a record ends at a
line break outside quotes. Inside a field ``\\"`` is a quote, ``\\\\`` a backslash, ``\\n`` a line feed, and in
quotes ``""`` is a quote too; a field of only ``\\N`` is NULL. Records are found and checked by
Column expressions, with the rules of the product extract (``csv_extracts``). One bad record rejects its file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsight.operators._checkpoint import materialize
from starsight.sources import schemas
from starsight.sources.csv_extracts import RULES, typed_fields

# Nothing is ever matched again (++ and *+), so very long texts need no deep stack.
QUOTED = r'"[^"\\]*+(?:(?:\\[\s\S]|"")[^"\\]*+)*+(?:"|\z)'
RECORD = rf'(?!\z)((?:[^"\\\r\n]++|\\[^\r\n]|\\|\r(?!\n)|{QUOTED})*+)(?:\r?\n|\z)'
FIELD = rf',((?:[^",\\]++|\\[\s\S]|\\|{QUOTED})*+)'
PRODUCT = schemas.PRODUCTS.fieldNames()
FILE = ["delivery_id", "file_path", "delivered_at"]


def read_product_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Product files as deliveries: numbered in order of their time of change, ties by path."""
    files = spark.read.text(paths, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("delivered_at"),
        F.col("value").alias("content"),
    )
    order = Window.orderBy("delivered_at", "file_path")  # of a listing: one short row for each file
    numbers = files.select("delivered_at", "file_path").withColumn("delivery_id", F.row_number().over(order).cast("long"))
    return files.join(numbers, ["delivered_at", "file_path"]).select(*FILE, "content")


def _unescaped(field: Column) -> Column:
    """The value of a field as written: without its quotes, escapes resolved, ``\\N`` as NULL."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
    body = F.when(quoted, field.substr(F.lit(2), F.length(field) - 2)).otherwise(field)
    # Escaped backslashes are set aside first, as what follows one is not escaped by it.
    parts = F.split(body, r"\\\\", -1)
    plain = F.transform(parts, lambda part: F.replace(F.regexp_replace(part, r'\\"', '"'), F.lit("\\n"), F.lit("\n")))
    in_quotes = F.transform(parts, lambda part: F.replace(F.regexp_replace(part, r'[\\"](")', "$1"), F.lit("\\n"), F.lit("\n")))
    return F.when(body != "\\N", F.array_join(F.when(quoted, in_quotes).otherwise(plain), "\\"))


def product_records(files: DataFrame) -> DataFrame:
    """Every record after the header of ``files`` (delivery_id, file_path, delivered_at, content).

    Has the file's columns, record_no (the header is 1), record (as written), the typed
    product columns, and reason: the first rule that the record breaks, or NULL.
    """
    records = files.select(*FILE, F.posexplode(F.regexp_extract_all("content", F.lit(RECORD), F.lit(1))).alias("at", "record"))
    records = records.where("at > 0").select(*FILE, (F.col("at") + 1).alias("record_no"), "record")
    fields = F.regexp_extract_all(F.concat(F.lit(","), "record"), F.lit(FIELD), F.lit(1))
    split = records.withColumn("_f", F.transform(fields, _unescaped))
    named = [(F.trim(value) if rule.trim else value).alias(f"_s_{name}")
             for n, (name, rule) in enumerate(RULES["products"].items())
             for value in [F.try_element_at("_f", F.lit(n + 1))]]
    return typed_fields("products", split.select(*FILE, "record_no", "record", F.size("_f").alias("_n"), *named), [*FILE, "record_no", "record"])


@dataclass(frozen=True)
class Deliveries:
    """The records of good files, each product's last one in a file, and the bad records of the others."""

    products: DataFrame  # the file's columns and the product's
    rejects: DataFrame  # file_path, delivery_id, record_no, reason, record


def load_deliveries(files: DataFrame) -> Deliveries:
    """Parse all ``files`` once; a file with a bad record gives no products."""
    records = materialize(product_records(files))
    rejects = records.where("reason is not null").select("file_path", "delivery_id", "record_no", "reason", "record")
    good = records.join(rejects.select("delivery_id").distinct(), "delivery_id", "left_anti")
    last = good.groupBy("delivery_id", "product_key").agg(F.max_by(F.struct(*FILE[1:], *PRODUCT[1:]), "record_no").alias("p"))
    return Deliveries(last.select("delivery_id", "product_key", "p.*"), rejects)


def current_catalog(products: DataFrame) -> DataFrame:
    """Each product as the latest good file that holds it has it; products that later files leave out stay."""
    latest = products.groupBy("product_key").agg(F.max_by(F.struct(*PRODUCT[1:]), F.struct("delivered_at", "delivery_id")).alias("p"))
    return latest.select("product_key", "p.*")


def catalog_history(products: DataFrame) -> DataFrame:
    """The versions of each product, with the time from which and until which each was valid.

    A file opens a version only if it changes the product. A product that later files leave out keeps its
    version open.
    """
    order = Window.partitionBy("product_key").orderBy("delivered_at", "delivery_id")
    state = F.struct(*PRODUCT[1:])
    before = F.lag(state).over(order)
    opened = products.withColumn("_same", before.isNotNull() & state.eqNullSafe(before)).where("not _same")
    until = F.lead("delivered_at").over(order)
    return opened.select(
        *PRODUCT, "delivery_id", F.col("delivered_at").alias("valid_from"), until.alias("valid_to"),
        F.lead("delivery_id").over(order).isNull().alias("is_current"),
    )
