"""Data that leaves the warehouse: each tenant's own raw rows, and conversions for the ad platforms.

Both write numbered folders and never change a finished one.  A write that failed halfway has no
summary or success mark, so nobody reads it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadroi.operators import identity
from leadroi.settings import Settings
from leadroi.sources.schemas import MORE_SCHEMAS, SCHEMAS
from leadroi.sources.storage import next_folder, subfolders
from leadroi.sources.tables import read_table


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


# ------------------------------------------------------------------ each tenant's own rows

def owners(spark: SparkSession, folder: str, settings: Settings) -> dict[str, tuple[Column, DataFrame]]:
    """For each table that belongs to tenants: the id that its rows carry, and (tenant, id) of the tenants that have it."""
    tenants = read_table(spark, folder, "tenants").filter("er_id <> ''")

    def entries(kind: str) -> DataFrame:
        return identity.list_entries(identity.tenant_lists(tenants, kind), settings.list_delimiter).toDF("tenant", "id")

    def of(column: str) -> DataFrame:
        return tenants.select(F.col("er_id").alias("tenant"), F.col(column).alias("id")).filter("id <> ''").distinct()

    campaigns = read_table(spark, folder, "li_campaigns").select(_digits(F.col("account")).alias("id"), F.col("id").cast("string").alias("campaign"))
    campaigns = campaigns.join(of("li_id"), "id").select("tenant", F.col("campaign").alias("id")).distinct()
    named, site, organisation = of("er_id"), of("ga_id"), entries(identity.ORGANISATION)
    number = _digits(F.col("pivotValue")).try_cast("decimal(38,0)").cast("string")
    return {
        "sheet_sales": (F.col("er_id"), named),
        "sheet_uploads": (F.col("er_id"), named),
        "web_forms": (F.col("er_id"), named),
        "acc_contacts": (F.col("uid"), organisation),
        "acc_invoices": (F.col("uid"), organisation),
        "tracked_calls": (F.col("account"), entries(identity.CALL_ACCOUNT)),
        "ga_traffic": (F.col("idProfile"), site),
        "ad_clicks": (F.col("idProfile"), site),
        "gads_daily": (F.col("customerId"), of("aw_id")),
        "fb_daily": (F.replace(F.col("ex_account_id"), F.lit("act_"), F.lit("")), of("fa_ppc_id")),
        "li_campaigns": (_digits(F.col("account")), of("li_id")),
        "li_daily": (number, campaigns),
    }


def export_tenants(spark: SparkSession, folder: str, path: str, settings: Settings | None = None) -> DataFrame:
    """Write every tenant's rows of all tables to a folder of its own, and return their numbers (er_id, table_name, n_rows).

    Rows keep all their columns.  Those whose id several tenants share go to each of them, and those of no
    tenant to the folder that Spark names for NULL; they count under er_id NULL.  A new export takes the
    place of the one before once it is complete.
    """
    export = next_folder(spark, f"{path}/rows", "export")
    for name, (key, owned) in owners(spark, folder, settings or Settings()).items():
        rows = read_table(spark, folder, name)
        columns = [F.col(f"row.{c}").alias(c) for c in rows.columns]
        rows = rows.select(key.alias("id"), F.struct("*").alias("row")).join(owned, "id", "left")
        # Few files for each tenant; a tenant with very many rows is split among tasks.
        rows = rows.select(*columns, "tenant", F.lit(name).alias("table_name")).hint("rebalance", "tenant")
        rows.write.partitionBy("tenant", "table_name").mode("append").parquet(f"{path}/rows/{export}")
    written = spark.read.schema("tenant string, table_name string").parquet(f"{path}/rows/{export}")
    counts = written.groupBy(F.col("tenant").alias("er_id"), "table_name").agg(F.count("*").alias("n_rows"))
    counts.write.parquet(f"{path}/summaries/{export}")
    return spark.read.schema("er_id string, table_name string, n_rows bigint").parquet(f"{path}/summaries/{export}")


def tenant_rows(spark: SparkSession, path: str, er_id: str | None, name: str) -> DataFrame:
    """A tenant's rows of a table in the newest complete export; with er_id None, the rows of no tenant."""
    schema = (SCHEMAS | MORE_SCHEMAS)[name]
    complete = subfolders(spark, f"{path}/summaries", finished=True)
    if not complete:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema.toDDL()}, tenant string, table_name string").parquet(f"{path}/rows/{complete[-1]}")
    return rows.filter(F.col("tenant").eqNullSafe(F.lit(er_id)) & (F.col("table_name") == name)).select(*schema.names)


# ------------------------------------------------------------------ conversions for ad platforms

SENT = "er_id string, source string, conversion_id string, click_id bigint, lead_ts timestamp_ntz, revenue decimal(38,2)"
CONVERSION_KEY = ["er_id", "source", "conversion_id"]


def send_conversions(conversions: DataFrame, path: str) -> DataFrame:
    """Write the conversions that the ad platforms don't know yet, one table for each platform, and return them.

    These are new ones and those whose revenue has changed since an earlier run.  Conversions of an unknown
    platform are set aside in the folder that Spark names for NULL, until their platform is known.
    """
    spark = conversions.sparkSession
    runs = [f"{path}/{x}" for x in subfolders(spark, path, finished=True)]
    read: Callable[..., DataFrame] = spark.read.schema(f"{SENT}, run string, platform string").option("basePath", path).parquet
    fresh = conversions
    if runs:
        # What the latest run with a conversion says of it.
        known = read(*runs).groupBy(*CONVERSION_KEY).agg(F.max_by(F.struct("revenue", "platform"), "run").alias("known"))
        same = F.col("known.revenue").eqNullSafe(F.col("revenue")) & (F.col("known.platform").isNotNull() | F.col("platform").isNull())
        fresh = conversions.join(known, CONVERSION_KEY, "left").filter(F.col("known").isNull() | ~same).select(*conversions.columns)
    run = next_folder(spark, path, "run")
    fresh.hint("rebalance", "platform").write.partitionBy("platform").parquet(f"{path}/{run}")
    return read(f"{path}/{run}").select(*conversions.columns)
