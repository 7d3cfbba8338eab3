"""Intermediate tables in the folder that the whole cluster shares.

A written table cuts lineage and survives lost executors: a later stage reads
files, never another executor's memory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starsight.plans._paths import shared_folder

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """One run's tables, under a new folder of the shared folder.

    With ``delete_shuffles`` Spark deletes the shuffle files behind a table as soon as it is written, not when
    the driver next collects garbage.
    """

    def __init__(self, spark: SparkSession, delete_shuffles: bool = False):
        self.spark = spark
        self.delete_shuffles = delete_shuffles
        self.root = shared_folder(spark, "work", uuid.uuid4().hex)
        self._made: set[str] = set()

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written as table ``name``; the returned DataFrame reads it back."""
        path = f"{self.root}/{name}"
        before = self.spark.conf.get(SHUFFLE_CLEANUP)
        self.spark.conf.set(SHUFFLE_CLEANUP, str(self.delete_shuffles or before == "true").lower())
        try:
            df.write.option("compression", "zstd").parquet(path)
        finally:
            self.spark.conf.set(SHUFFLE_CLEANUP, before)
        self._made.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables that this run wrote and no longer reads."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for name in self._made.intersection(names):
            path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(conf).delete(path, True)
            self._made.discard(name)
