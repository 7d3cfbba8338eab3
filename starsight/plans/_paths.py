"""Where jobs keep the tables they write.

Jobs that write (warehouse refreshes, merged dimensions, stream outputs and
checkpoints) keep their tables under a folder shared by the whole cluster:
the session setting ``starsight.shared.dir`` when set, otherwise the folder
the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SHARED_DIR_SETTING = "starsight.shared.dir"
# Version of the folder layout of written tables and stream checkpoints. A
# change to what a job writes bumps it, so a job never resumes from state
# written in another layout.
LAYOUT_VERSION = "layout-5"


def shared_folder(spark: SparkSession, *parts: str) -> str:
    base = spark.conf.get(SHARED_DIR_SETTING, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(f"set {SHARED_DIR_SETTING} or spark.checkpoint.dir to a folder shared by the cluster")
    return "/".join([base.rstrip("/"), "starsight", LAYOUT_VERSION, *parts])
