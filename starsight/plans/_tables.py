"""Catalog tables that jobs keep, replaced as a whole by each run.

A run writes a new version under the shared folder and then points the catalog
table at it (see ``sources.warehouse``), so reruns are idempotent and readers never see a
partial table. Names carry a digest of the input root, so different inputs never share a table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from starsight.plans._paths import shared_folder
from starsight.sources.warehouse import new_version_id, publish_version, write_version


def table_name(kind: str, root: str) -> str:
    return f"{kind}_{hashlib.sha1(root.encode()).hexdigest()[:10]}"


def replace_table(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """Store ``df`` as the new content of ``table``; the returned DataFrame reads it back."""
    path = write_version(df, shared_folder(spark, "tables"), table, new_version_id())
    publish_version(spark, table, path)
    return spark.table(table)
