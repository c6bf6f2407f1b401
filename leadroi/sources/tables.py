"""Reading the raw tables from a folder of Parquet files, in batch or as streams."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from leadroi.sources.schemas import MORE_SCHEMAS, SCHEMAS


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read ``<folder>/<name>.<fmt>`` with its declared schema.

    Parquet is the default. ``csv`` (header row) suits uploaded sales sheets.
    """
    reader = spark.read.schema((SCHEMAS | MORE_SCHEMAS)[name])
    path = f"{folder.rstrip('/')}/{name}.{fmt}"
    if fmt == "csv":
        return reader.option("header", "true").csv(path)
    return reader.format(fmt).load(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read one table as a file stream.

    When the table is a folder (``<folder>/<name>`` or ``<folder>/<name>.parquet``),
    every Parquet file in it is a batch of rows.  Otherwise every Parquet file directly
    in ``folder`` named after the table is, with or without a part after a hyphen or dot.  Files added later are
    picked up by the running query.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    base = folder.rstrip("/")
    for candidate in (f"{base}/{name}", f"{base}/{name}.parquet"):
        if _is_dir(spark, candidate):
            return reader.option("pathGlobFilter", "*.parquet").parquet(candidate)
    return reader.option("pathGlobFilter", f"{name}{{,[-.]*}}.parquet").parquet(base)


@dataclass
class Tables:
    """The twelve raw inputs of the report."""

    tenants: DataFrame
    acc_contacts: DataFrame
    acc_invoices: DataFrame
    sheet_sales: DataFrame
    web_forms: DataFrame
    tracked_calls: DataFrame
    web_sessions: DataFrame
    ga_traffic: DataFrame
    gads_daily: DataFrame
    fb_daily: DataFrame
    li_daily: DataFrame
    li_campaigns: DataFrame

    def replace(self, **frames: DataFrame) -> "Tables":
        values = {f.name: getattr(self, f.name) for f in fields(self)}
        values.update(frames)
        return Tables(**values)


def read_tables(spark: SparkSession, folder: str) -> Tables:
    """Read all twelve tables of one folder with declared schemas."""
    return Tables(**{name: read_table(spark, folder, name) for name in SCHEMAS})
