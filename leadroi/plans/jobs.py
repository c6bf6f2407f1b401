"""Jobs that build and store the report's tables.

Each job reads the raw tables with declared schemas, writes its tables as Parquet
under ``out_dir`` and returns what it wrote, read back from storage.  Intermediate
tables are written, not cached: the write cuts the lineage, and a lost executor costs
a task retry, not a recomputation from the raw inputs.  The monthly report has a folder
for each month, which a rerun replaces, also when the month has no rows any more.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadroi.operators import attribution, audits, report, scoring, spend
from leadroi.plans.pipeline import Pipeline
from leadroi.settings import Settings
from leadroi.sources.storage import next_folder, subfolders
from leadroi.sources.tables import read_tables


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` by ``df`` and read it back, with the same columns if it is empty too."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by or ()).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ledger_conversions_job(spark: SparkSession, folder: str, out_dir: str,
                           settings: Settings | None = None) -> DataFrame:
    """Earliest lead per accounting customer with lifetime revenue, stored as one table."""
    p = Pipeline(read_tables(spark, folder), settings or Settings())
    return write_table(p.contact_revenue, f"{out_dir}/ledger_conversions")


def upload_conversions_job(spark: SparkSession, folder: str, out_dir: str,
                           settings: Settings | None = None) -> DataFrame:
    """Earliest lead per uploaded sale, stored as one table."""
    p = Pipeline(read_tables(spark, folder), settings or Settings())
    return write_table(p.first_lead_per_sale, f"{out_dir}/upload_conversions")


def channel_cost_job(spark: SparkSession, folder: str, out_dir: str,
                     settings: Settings | None = None) -> tuple[DataFrame, DataFrame]:
    """Daily cost ledger and monthly channel cost, both stored; returns (ledger, monthly)."""
    p = Pipeline(read_tables(spark, folder), settings or Settings())
    ledger = write_table(p.daily_cost_ledger, f"{out_dir}/daily_cost_ledger")
    monthly = write_table(spend.monthly_channel_cost(ledger), f"{out_dir}/monthly_channel_cost")
    return ledger, monthly


def _stored_inputs(spark: SparkSession, folder: str, out_dir: str, settings: Settings,
                   month: dt.date | None = None) -> tuple[DataFrame, DataFrame]:
    """Attributed conversions and monthly cost, each written once and read back.

    With ``month`` the cost ledger is built from that month's cost inputs only.
    """
    p = Pipeline(read_tables(spark, folder), settings)
    cost_side = Pipeline(p.cost_inputs_for_month(month), settings) if month else p
    ledger_conv = write_table(p.contact_revenue, f"{out_dir}/ledger_conversions")
    upload_conv = write_table(p.first_lead_per_sale, f"{out_dir}/upload_conversions")
    conv = attribution.conversions(ledger_conv, upload_conv)
    if settings.corrected:
        attributed = attribution.attributed_conversions_asof(conv, p.session_channels, settings)
    else:
        attributed = attribution.attributed_conversions(conv, p.last_touch)
    attributed = write_table(attributed, f"{out_dir}/attributed_conversions")
    ledger = write_table(cost_side.daily_cost_ledger, f"{out_dir}/daily_cost_ledger")
    monthly = write_table(spend.monthly_channel_cost(ledger), f"{out_dir}/monthly_channel_cost")
    return attributed, monthly


def channel_roi_report_job(spark: SparkSession, folder: str, out_dir: str,
                           settings: Settings | None = None, month: dt.date | None = None) -> DataFrame:
    """The whole report for one lead month, from raw tables to the stored report.

    The report table is partitioned by month; a rerun for a month replaces it.
    """
    settings = settings or Settings()
    month = (month or settings.month).replace(day=1)
    attributed, monthly = _stored_inputs(spark, folder, out_dir, settings, month)
    rows = report.channel_roi_report(attributed, monthly, month)
    return write_table(rows, f"{out_dir}/channel_roi_report/month={month}").select(*report.REPORT)


def roi_report_all_months_job(spark: SparkSession, folder: str, out_dir: str,
                              settings: Settings | None = None) -> DataFrame:
    """Backfill the report for every lead month; the whole table is replaced."""
    attributed, monthly = _stored_inputs(spark, folder, out_dir, settings or Settings())
    path = f"{out_dir}/roi_report_all_months"
    return write_table(report.roi_report_all_months(attributed, monthly), path, ["month"]).select("month", *report.REPORT)


def settle_feed_job(spark: SparkSession, new: DataFrame, keys: list[str], path: str, load: str,
                    restates: bool = True) -> DataFrame:
    """Add a load of feed rows to the table at ``path`` and return the settled rows of all loads.

    Each load is stored under its own name; running it again replaces it, so a rerun changes
    nothing.  Names sort in the order of the loads.  Settled rows of a key win over recent ones.
    With ``restates`` the latest load of a key holds all its rows and replaces earlier ones;
    without it, rows of one key may be spread over loads and all are kept.
    """
    write_table(new, f"{path}/load={load}")
    loads = spark.read.schema(f"{_ddl(new)}, load string").parquet(path)
    ranked = loads.withColumn("_p", F.when(F.col("feed") == "final", 1).otherwise(0))
    rank = F.struct("_p", "load") if restates else F.struct("_p")
    best = ranked.groupBy(*keys).agg(F.max(rank).alias("_best")).select(*keys, "_best.*")
    return ranked.join(best, [*keys, *(["_p", "load"] if restates else ["_p"])]).select(*new.columns)


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


def quarantine_job(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write rejected raw rows with their reason, and the accepted rows of each table; return the counts."""
    tables = read_tables(spark, folder)
    parts = list(audits.quarantine(tables).values())
    rejected = parts[0]
    for p in parts[1:]:
        rejected = rejected.unionByName(p)
    write_table(rejected, f"{out_dir}/quarantine", ["table_name"])
    for name in audits.rejection_reasons(tables):
        write_table(audits.accepted(tables, name), f"{out_dir}/accepted/{name}.parquet")
    return audits.raw_input_validation(tables)


def score_leads_job(leads: DataFrame, path: str) -> DataFrame:
    """Store a model of the old leads, and return the scores that it gives the recent ones.

    leads are stored rows of scoring.lead_inputs; old are those whose time to convert is over.  Each run
    adds a numbered model below path, which can score later leads too (newest_lead_model, scoring.scored).
    Without old leads there is none, and scores are NULL.
    """
    latest = leads.agg(F.max("day")).first()[0]
    old = F.col("day") <= F.date_sub(F.lit(latest).cast("date"), scoring.DAYS_TO_CONVERT)
    recent, spark = leads.filter(~old), leads.sparkSession
    if leads.filter(old).isEmpty():
        return recent.select(*scoring.LEAD, F.lit(None).cast("double").alias("score"))
    scoring.fit(leads.filter(old)).save(f"{path}/{next_folder(spark, path, 'model')}")
    return scoring.scored(newest_lead_model(spark, path), recent)


def newest_lead_model(spark: SparkSession, path: str) -> PipelineModel:
    """The model that the latest run of score_leads_job has stored."""
    return PipelineModel.load(f"{path}/{subfolders(spark, path)[-1]}")
