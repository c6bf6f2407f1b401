"""The table of uploaded sales, kept current while tenants send their sheets again.

Every row carries the upload and line that it comes from, so uploads may arrive late, twice or in
any order: a sale keeps the latest line that lists it.  The table is cut into parts by sale.  A
merge writes the parts that its uploads touch under a new version, and then a snapshot that names
the version of each part.  Readers follow the newest snapshot, so they see all of a merge or
nothing of it, and a merge that failed halfway leaves no trace in what they read.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadroi.functions.timeutil import month_start, to_local
from leadroi.settings import Settings
from leadroi.sources.schemas import MORE_SCHEMAS

KEY = ["er_id", "uid"]
#: What orders the lines of a sale; the greatest one counts.
ORDER = ["uploaded_at", "upload_id", "line_no"]
CELLS = [f.name for f in MORE_SCHEMAS["sheet_uploads"].fields if f.name not in (*KEY, *ORDER)]
#: Parts of a new table.  A table keeps the number that it was begun with.
PARTS = 64


def _newest(rows: DataFrame) -> DataFrame:
    """One row for each sale from rows with the upload ids that list it (uploads)."""
    line = F.struct(*ORDER, *CELLS)
    merged = rows.groupBy(*KEY).agg(F.max(line).alias("line"), F.collect_set("upload").alias("uploads"))
    return merged.select(*KEY, "line.*", F.array_sort("uploads").alias("uploads"))


def _snapshot(spark: SparkSession, path: str) -> DataFrame | None:
    """(part, version) of the newest snapshot, with the table's number of parts; None before the first merge."""
    try:
        snapshots = spark.read.schema("part int, version string, parts int, merge long").parquet(f"{path}/snapshots")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    newest = snapshots.agg(F.max("merge")).first()[0]
    return snapshots.filter(F.col("merge") == newest) if newest is not None else None


def _rows(spark: SparkSession, path: str, snapshot: DataFrame) -> DataFrame:
    """The rows of a snapshot's parts; each part is read in its own version only."""
    cells = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in MORE_SCHEMAS["sheet_uploads"].fields)
    stored = spark.read.schema(f"{cells}, uploads array<bigint>, version string, part int").parquet(f"{path}/rows")
    return stored.join(F.broadcast(snapshot.select("part", "version")), ["part", "version"])


def merge_uploads(lines: DataFrame, path: str) -> None:
    """Merge lines of uploaded sheets into the table at `path`, which one merge at a time may change.

    Loading an upload again changes nothing.  An older line never replaces a newer one, and the
    cells of a sale always come from one line.
    """
    spark = lines.sparkSession
    snapshot = _snapshot(spark, path)
    held = [] if snapshot is None else snapshot.collect()
    parts = held[0]["parts"] if held else PARTS
    version, merge = uuid.uuid4().hex, 1 + max((r["merge"] for r in held), default=0)
    part = F.pmod(F.xxhash64(*KEY), F.lit(parts)).cast("int").alias("part")
    # Lines that are the newest of their sale within this load, and the ids of all uploads in it.
    fresh = lines.select(*KEY, *ORDER, *CELLS, F.col("upload_id").alias("upload"))
    touched = sorted(r["part"] for r in lines.select(part).distinct().collect())
    if not touched:
        return
    if held:
        old = _rows(spark, path, snapshot.filter(F.col("part").isin(touched)))
        fresh = fresh.unionByName(old.select(*KEY, *ORDER, *CELLS, F.explode("uploads").alias("upload")))
    _newest(fresh).withColumn("part", part).write.partitionBy("part").parquet(f"{path}/rows/version={version}")
    versions = {r["part"]: r["version"] for r in held} | dict.fromkeys(touched, version)
    named = spark.createDataFrame([(p, v, parts) for p, v in versions.items()], "part int, version string, parts int")
    # A single file appears at once, and with it the merge.
    named.coalesce(1).write.mode("append").parquet(f"{path}/snapshots/merge={merge}")


def current_sales(spark: SparkSession, path: str) -> DataFrame:
    """Every uploaded sale as its latest line has it, with the time and the number of its uploads."""
    snapshot = _snapshot(spark, path)
    columns = [*KEY, *CELLS, "uploaded_at"]
    if snapshot is None:
        return spark.createDataFrame([], MORE_SCHEMAS["sheet_uploads"]).select(*columns, F.lit(0).cast("long").alias("n_uploads"))
    return _rows(spark, path, snapshot).select(*columns, F.size("uploads").cast("long").alias("n_uploads"))


def restatements(lines: DataFrame, settings: Settings) -> DataFrame:
    """How the revenue of each tenant and sale month changed, by the local month of the uploads that changed it.

    A sale's first line adds its revenue.  A later one counts if its revenue or sale month differs from
    the line before: the old amount leaves the old month, and the new one enters its own.  revenue_known
    is what was known of the sale month by the end of the upload month.
    """
    versions = Window.partitionBy(*KEY).orderBy(*ORDER, *CELLS)
    now = F.struct(month_start(F.col("sale_date")).alias("sale_month"), "revenue")
    seen = lines.withColumn("now", now).withColumn("before", F.lag("now").over(versions))
    first, amount = F.col("before").isNull(), lambda version: F.coalesce(version["revenue"], F.lit(0)).cast("decimal(18,2)")
    changed = seen.filter(first | ~F.col("now").eqNullSafe(F.col("before"))).select(
        "er_id", month_start(to_local(F.col("uploaded_at"), settings.time_zone)).alias("upload_month"), first.alias("first"), "now", "before"
    )

    def entry(month, change):
        return F.struct(month.alias("sale_month"), change.cast("decimal(20,2)").alias("change"))

    now, before = F.col("now"), F.col("before")
    moved = F.array(entry(now["sale_month"], amount(now)), entry(before["sale_month"], -amount(before)))
    stayed = F.array(entry(now["sale_month"], amount(now) - F.when(F.col("first"), 0).otherwise(amount(before))))
    same = F.col("first") | now["sale_month"].eqNullSafe(before["sale_month"])
    entries = changed.select("er_id", "upload_month", "first", F.explode(F.when(same, stayed).otherwise(moved)).alias("e"))
    monthly = entries.groupBy("er_id", F.col("e.sale_month").alias("sale_month"), "upload_month").agg(
        F.count_if("first").alias("n_new"), F.count_if(~F.col("first")).alias("n_changed"), F.sum("e.change").cast("decimal(38,2)").alias("revenue_change")
    )
    so_far = Window.partitionBy("er_id", "sale_month").orderBy("upload_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("revenue_known", F.sum("revenue_change").over(so_far).cast("decimal(38,2)"))
