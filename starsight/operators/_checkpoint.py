"""Cutting lineage with a reliable checkpoint, computing the input only once.

A reliable checkpoint writes the data to the shared checkpoint folder, so a
lost executor never forces earlier stages to be recomputed and iterative
jobs keep short plans. Checkpointing an uncached DataFrame computes it
twice (once for the action, once to write it); persisting it for the
duration of the write avoids that.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def ensure_checkpoint_dir(df: DataFrame) -> None:
    """Point the context's checkpoint folder at the configured shared folder if unset."""
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is not None:
        return
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("starsight.shared.dir", None)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(base.rstrip("/") + "/rdd")


def materialize(df: DataFrame) -> DataFrame:
    """``df`` written to the checkpoint folder; the returned DataFrame reads it back."""
    ensure_checkpoint_dir(df)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
