"""Shared storage for intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadroi.sources.storage import stored, work_dir

__all__ = ["checkpointed", "shared_folder", "stored"]


def shared_folder(spark: SparkSession) -> str:
    """The folder that spark.checkpoint.dir names; every executor has to see it."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(work_dir(spark))
    return work_dir(spark)


def checkpointed(df: DataFrame) -> DataFrame:
    """The same rows, stored in the shared folder and read from there.

    Values that depend on how rows were dealt out stay the same when a task runs again.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint()
