"""Small hand-made inputs for tests: named tables from rows, empty when not given."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from leadroi.sources.schemas import MORE_SCHEMAS, SCHEMAS
from leadroi.sources.tables import Tables


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def table(spark: SparkSession, name: str, rows: list[dict]):
    schema = (SCHEMAS | MORE_SCHEMAS)[name]
    tuples = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(tuples, schema)


def tables(spark: SparkSession, **rows: list[dict]) -> Tables:
    return Tables(**{name: table(spark, name, rows.get(name, [])) for name in SCHEMAS})


def write_tables(spark: SparkSession, folder: str, t: Tables) -> None:
    for name in SCHEMAS:
        getattr(t, name).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
