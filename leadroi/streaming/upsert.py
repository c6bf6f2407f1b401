"""Keyed upsert tables fed by streaming aggregations.

A streaming aggregation keeps one state row per key in Spark's checkpointed state
store and, in ``update`` mode, emits only the keys a micro-batch changed, each with
its new value.  The sink writes those rows as one folder for each batch; a replayed batch
(after a failure) overwrites its own folder, so the table is exactly-once.  The current value
of a key is its row from the highest batch.  No watermark is set: a row that arrives weeks
late still updates its key.

Batches are grouped into epochs.  The first batch of an epoch begins by merging the ones before
it into a base: of an upsert table, a new base with the current row of every key; of landed rows,
one more base with those of the last epoch.  So readers open few files, however long the stream has
run.  They go by complete bases only: a merge that is under way or failed changes nothing for them.
Batches of merged epochs aren't read any more and may be removed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadroi.sources.storage import subfolders

#: Batches to an epoch.
EPOCH = 50


def _latest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of each key from its highest batch."""
    values = [c for c in rows.columns if c not in (*keys, "batch_id")]
    best = rows.groupBy(*keys).agg(F.max(F.struct("batch_id", *values)).alias("_v"))
    return best.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values], F.col("_v.batch_id").alias("batch_id"))


def _rows(spark: SparkSession, table: str, schema: str, bases: Sequence[str], epochs: Sequence[str]) -> DataFrame:
    read = spark.read.schema(f"{schema}, batch_id bigint")
    out = spark.createDataFrame([], f"{schema}, batch_id bigint")
    if bases:
        out = out.unionByName(read.parquet(*[f"{table}/bases/{x}" for x in bases]))
    for x in epochs:
        out = out.unionByName(read.option("basePath", f"{table}/batches/{x}").parquet(f"{table}/batches/{x}"))
    return out


def _parts(spark: SparkSession, table: str) -> tuple[list[str], list[str]]:
    """The complete bases, and the epochs that none of them holds."""
    bases = subfolders(spark, f"{table}/bases", finished=True)
    return bases, [x for x in subfolders(spark, f"{table}/batches") if not bases or x >= bases[-1]]


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


def _write(table: str, keys: Sequence[str] | None, batch: DataFrame, batch_id: int) -> None:
    """Write a batch, after the merge that begins its epoch; without keys, rows are landed."""
    spark, name = batch.sparkSession, f"epoch={batch_id // EPOCH:08d}"
    bases, epochs = _parts(spark, table)
    if batch_id and batch_id % EPOCH == 0 and name not in bases:
        # The epoch's own folder holds what a failed attempt at this batch has left.
        rows = _rows(spark, table, _ddl(batch), bases[-1:] if keys else [], [x for x in epochs if x < name])
        (_latest(rows, keys) if keys else rows).write.mode("overwrite").parquet(f"{table}/bases/{name}")
    batch.write.mode("overwrite").parquet(f"{table}/batches/{name}/batch_id={batch_id}")


def _run(rows: DataFrame, mode: str, write: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool, query_name: str | None = None):
    writer = rows.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def run_upsert(agg: DataFrame, table: str, checkpoint: str, keys: Sequence[str], available_now: bool = True,
               query_name: str | None = None):
    """Start the streaming aggregation ``agg``, with one row per ``keys``, into ``table``.

    With ``available_now`` the query processes everything present and stops (the
    call blocks until then); otherwise it keeps running and the query is returned.
    Restarting with the same ``checkpoint`` resumes from the saved progress.
    """
    return _run(agg, "update", partial(_write, table, keys), checkpoint, available_now, query_name)


def run_append(rows: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Land a stream's rows unchanged into ``table``, exactly once per batch."""
    return _run(rows, "append", partial(_write, table, None), checkpoint, available_now)


def read_current(spark: SparkSession, table: str, keys: Sequence[str], like: DataFrame) -> DataFrame:
    """The current row of every key; ``like`` has the table's columns."""
    bases, epochs = _parts(spark, table)
    return _latest(_rows(spark, table, _ddl(like), bases[-1:], epochs), keys).drop("batch_id")


def read_landed(spark: SparkSession, table: str, like: DataFrame) -> DataFrame:
    """All rows landed by ``run_append``."""
    return _rows(spark, table, _ddl(like), *_parts(spark, table)).drop("batch_id")
