"""Full, idempotent refresh of the warehouse tables from the CSV extracts.

Each refresh writes every table into a fresh version folder
(``<root>/<table>/v=<run id>``) and only then points the catalog table at
it (``ALTER TABLE ... SET LOCATION``). Readers that resolve the table by
name see either the previous version or the complete new one, never a
half-written folder, and rerunning on the same input produces identical
tables. Earlier version folders are left in place for readers still using
them; removing them is a retention decision for the operator.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsight.sources.csv_extracts import load_extract, read_csv_files

WAREHOUSE_TABLES = {
    # extract name -> published table name
    "customers": "gold_dim_customers",
    "products": "gold_dim_products",
    "sales": "gold_fact_sales",
}
REJECTS_TABLE = "gold_load_rejects"


def new_version_id() -> str:
    return dt.datetime.now(dt.UTC).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:12]


def _qualified(database: str | None, table: str) -> str:
    return f"`{database}`.`{table}`" if database else f"`{table}`"


def publish_version(
    spark: SparkSession, table: str, path: str, database: str | None = None, schema: StructType | None = None
) -> None:
    """Point catalog table ``table`` at the folder ``path`` (creating the table if needed).

    A new table has the columns of ``schema``, or all that its files have.
    """
    name = _qualified(database, table)
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    exists = spark.catalog.tableExists(f"{database}.{table}" if database else table)
    if exists:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {name}")
    else:
        columns = f"({', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in schema)}) " if schema else ""
        spark.sql(f"CREATE TABLE {name} {columns}USING parquet LOCATION '{path}'")


def write_version(df: DataFrame, root: str, table: str, version: str) -> str:
    """Write ``df`` as a new version folder of ``table`` and return its path."""
    path = f"{root.rstrip('/')}/{table}/v={version}"
    df.write.mode("errorifexists").parquet(path)
    return path


def refresh_warehouse(
    spark: SparkSession, lines: DataFrame, root: str, database: str | None = None
) -> DataFrame:
    """Load the three extracts and replace the three warehouse tables.

    Returns one row per table: rows written, files loaded and rejected by the
    all-or-nothing rule, and rejected lines. Every rejected line is kept with its
    reason in table ``gold_load_rejects``.
    """
    version = new_version_id()
    reports, rejects = [], []
    for extract, table in WAREHOUSE_TABLES.items():
        result = load_extract(lines, extract, parse_once=True)
        path = write_version(result.rows, root, table, version)
        publish_version(spark, table, path, database)
        written = spark.read.parquet(path).count()
        files = result.files.agg(
            F.count_if(~F.col("rejected")).alias("files_loaded"), F.count_if(F.col("rejected")).alias("files_rejected")
        )
        rejected = result.rejects.agg(F.count(F.lit(1)).alias("lines_rejected"))
        rejects.append(result.rejects)
        reports.append(
            files.unionByName(rejected, allowMissingColumns=True)
            .agg(
                F.max("files_loaded").alias("files_loaded"),
                F.max("files_rejected").alias("files_rejected"),
                F.max("lines_rejected").alias("lines_rejected"),
            )
            .select(
                F.lit(extract).alias("table_name"),
                F.lit(written).cast("bigint").alias("rows_loaded"),
                F.coalesce("files_loaded", F.lit(0)).cast("bigint").alias("files_loaded"),
                F.coalesce("files_rejected", F.lit(0)).cast("bigint").alias("files_rejected"),
                F.coalesce("lines_rejected", F.lit(0)).cast("bigint").alias("lines_rejected"),
            )
        )
    publish_version(spark, REJECTS_TABLE, write_version(reduce(DataFrame.unionByName, rejects), root, REJECTS_TABLE, version), database)
    return reduce(DataFrame.unionByName, reports)


def refresh_warehouse_from_files(
    spark: SparkSession, extracts: dict[str, str | list[str]], root: str, database: str | None = None
) -> DataFrame:
    """Refresh the warehouse straight from CSV files.

    ``extracts`` maps 'customers', 'products' and 'sales' to file paths or
    globs; the files are read into one lines table (see
    ``csv_extracts.read_csv_files``) and loaded as in :func:`refresh_warehouse`.
    """
    tables = [read_csv_files(spark, paths, extract) for extract, paths in extracts.items()]
    return refresh_warehouse(spark, reduce(DataFrame.unionByName, tables), root, database)
