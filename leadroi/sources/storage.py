"""Tables that hold intermediate results, in the folder that the cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``)."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return folder.rstrip("/")


def stored(df: DataFrame) -> DataFrame:
    """The same rows, written to the shared folder as a compressed table and read from there.

    This ends the lineage, so a lost executor costs a task and not the steps before.  The table takes a
    fraction of a checkpoint's space, and Spark knows its size when it plans joins.
    """
    path = f"{work_dir(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def subfolders(spark: SparkSession, path: str, finished: bool = False) -> list[str]:
    """Names of the folders right below a path, in order; with `finished`, only those that a write has completed."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not store.exists(folder):
        return []
    found = [x.getPath() for x in store.listStatus(folder) if x.isDirectory()]
    done = lambda x: store.exists(x.suffix("/_SUCCESS"))
    return sorted(x.getName() for x in found if not finished or done(x))


def next_folder(spark: SparkSession, path: str, name: str) -> str:
    """The name of the next numbered folder (``name=00000001`` and so on) below a path."""
    numbers = [int(x.split("=")[1]) for x in subfolders(spark, path) if x.startswith(f"{name}=")]
    return f"{name}={max(numbers, default=0) + 1:08d}"
