"""Streaming jobs: the lead, last-touch and cost tables kept current as rows arrive.

Each job reads its fact tables as file streams from a folder (new Parquet files are
new rows), keeps one upsert table per result, and returns the table's current rows.
Results equal the batch operators over all rows received so far, whatever the
arrival order; duplicates do not change them and late rows still count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadroi.functions.timeutil import to_local
from leadroi.operators import attribution, identity, report, spend
from leadroi.plans.pipeline import Pipeline
from leadroi.settings import Settings
from leadroi.sources.schemas import SCHEMAS
from leadroi.sources.storage import next_folder, subfolders
from leadroi.sources.tables import Tables, read_table, stream_table
from leadroi.streaming.upsert import read_current, read_landed, run_append, run_upsert


@dataclass(frozen=True)
class StreamPaths:
    """Where one streaming job keeps its table and its saved progress."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


def _empty(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])


def _call_bridge_for_stream(tenants: DataFrame) -> DataFrame:
    return identity.all_substrings(identity.tenant_lists(tenants, identity.CALL_ACCOUNT))


def call_leads_stream(spark: SparkSession, source: str, tenants_folder: str, paths: StreamPaths,
                      settings: Settings | None = None, collapsed: bool = True) -> DataFrame:
    """Earliest call per (tenant, [call id], caller, client id), maintained from a stream."""
    settings = settings or Settings()
    tenants = read_table(spark, tenants_folder, "tenants")
    rows = identity.call_rows(stream_table(spark, source, "tracked_calls"), _call_bridge_for_stream(tenants), settings)
    keys = [k for k in identity.CALL_KEYS if not (collapsed and k == "lead_id")]
    name = "call_leads_collapsed" if collapsed else "call_leads"
    run_upsert(rows.groupBy(*keys).agg(F.min("lead_utc").alias("lead_utc")), paths.table(name), paths.checkpoint(name), keys)
    like = identity.call_leads(_empty(spark, "tracked_calls"), _call_bridge_for_stream(tenants), settings, collapsed)
    current = read_current(spark, paths.table(name), keys, like.select(*keys, "lead_utc"))
    return current.select(*keys, to_local(F.col("lead_utc"), settings.time_zone).alias("lead_ts"), "lead_utc")


def form_leads_stream(spark: SparkSession, source: str, paths: StreamPaths,
                      settings: Settings | None = None, collapsed: bool = True) -> DataFrame:
    """Earliest form per (tenant, [submission], phone, email, method, client id), from a stream."""
    settings = settings or Settings()
    rows = identity.form_rows(stream_table(spark, source, "web_forms"), settings)
    keys = [k for k in identity.FORM_KEYS if not (collapsed and k == "lead_id")]
    name = "form_leads_collapsed" if collapsed else "form_leads"
    run_upsert(rows.groupBy(*keys).agg(F.min("lead_utc").alias("lead_utc")), paths.table(name), paths.checkpoint(name), keys)
    like = identity.form_rows(_empty(spark, "web_forms"), settings).select(*keys, "lead_utc")
    current = read_current(spark, paths.table(name), keys, like)
    return current.select(*keys, to_local(F.col("lead_utc"), settings.time_zone).alias("lead_ts"), "lead_utc")


def last_touch_stream(spark: SparkSession, source: str, paths: StreamPaths) -> DataFrame:
    """Each visitor's latest session and last-touch label, from a stream of sessions."""
    sessions = attribution.session_channels(stream_table(spark, source, "web_sessions"))
    run_upsert(attribution.last_touch(sessions), paths.table("last_touch"), paths.checkpoint("last_touch"), ["client_id"])
    like = attribution.last_touch(attribution.session_channels(_empty(spark, "web_sessions")))
    return read_current(spark, paths.table("last_touch"), ["client_id"], like)


def google_daily_cost_stream(spark: SparkSession, source: str, tenants_folder: str, paths: StreamPaths,
                             settings: Settings | None = None) -> DataFrame:
    """Search-ads daily clicks and cost per tenant and campaign, from a stream of feed rows."""
    settings = settings or Settings()
    tenants = read_table(spark, tenants_folder, "tenants")
    keys = ["er_id", "date", "internal_channel", "campaign", "campaign_id"]
    daily = spend.google_daily_cost(stream_table(spark, source, "gads_daily"), tenants, settings)
    run_upsert(daily, paths.table("google_daily_cost"), paths.checkpoint("google_daily_cost"), keys)
    like = spend.google_daily_cost(_empty(spark, "gads_daily"), tenants, settings)
    return read_current(spark, paths.table("google_daily_cost"), keys, like).select(*spend.DAILY_COST)


LANDED = ("acc_contacts", "acc_invoices", "sheet_sales")


def conversions_stream(spark: SparkSession, source: str, tenants_folder: str, paths: StreamPaths,
                       settings: Settings | None = None) -> DataFrame:
    """Attributed conversions kept current while every fact table arrives as a stream.

    Calls, forms and sessions are reduced as they arrive to their upsert tables
    (earliest lead per key, latest session per visitor); customers, invoices and
    sales are landed exactly once.  A refresh then recomputes the conversions from
    those tables with the batch operators and writes a new version of the result, so
    a changed winner, revenue or channel replaces the earlier rows.
    """
    settings = settings or Settings()
    tenants = read_table(spark, tenants_folder, "tenants")
    call_leads = call_leads_stream(spark, source, tenants_folder, paths, settings, collapsed=False)
    form_leads = form_leads_stream(spark, source, paths, settings, collapsed=False)
    touch = last_touch_stream(spark, source, paths)
    landed = {}
    for name in LANDED:
        run_append(stream_table(spark, source, name), paths.table(name), paths.checkpoint(name))
        landed[name] = read_landed(spark, paths.table(name), _empty(spark, name))
    tables = Tables(
        tenants=tenants, acc_contacts=landed["acc_contacts"], acc_invoices=landed["acc_invoices"],
        sheet_sales=landed["sheet_sales"], web_forms=_empty(spark, "web_forms"),
        tracked_calls=_empty(spark, "tracked_calls"),
        web_sessions=_empty(spark, "web_sessions"), ga_traffic=_empty(spark, "ga_traffic"),
        gads_daily=_empty(spark, "gads_daily"), fb_daily=_empty(spark, "fb_daily"),
        li_daily=_empty(spark, "li_daily"), li_campaigns=_empty(spark, "li_campaigns"),
    )
    # The organisation bridge is rebuilt from the customers landed so far.
    p = Pipeline(tables, settings, overrides={
        "call_leads": call_leads,
        "call_leads_collapsed": identity.collapse(call_leads, settings),
        "form_leads": form_leads,
        "form_leads_collapsed": identity.collapse(form_leads, settings),
        "last_touch": touch,
    })
    target = paths.table("attributed_conversions")
    version = (_latest_version(spark, target) or 0) + 1
    p.attributed_conversions.write.mode("overwrite").parquet(f"{target}/version={version}")
    return spark.read.parquet(target).filter(F.col("version") == version).drop("version")


def _latest_version(spark: SparkSession, path: str) -> int | None:
    try:
        return spark.read.parquet(path).agg(F.max("version")).first()[0]
    except AnalysisException:
        return None


def _landed(spark: SparkSession, rows: DataFrame, name: str, paths: StreamPaths) -> DataFrame:
    """All rows of a raw table's stream that have arrived so far."""
    run_append(rows, paths.table(name), paths.checkpoint(name))
    return read_landed(spark, paths.table(name), _empty(spark, name))


def daily_traffic_stream(spark: SparkSession, source: str, paths: StreamPaths) -> DataFrame:
    """Analytics traffic summed to days as it arrives, with the columns of the raw table.

    Costs depend on the day only, so they can be worked out from these far fewer rows.
    """
    keys = ["idProfile", "dateHourMinute", "source", "medium", "adDistributionNetwork"]
    rows = stream_table(spark, source, "ga_traffic").withColumn("dateHourMinute", F.substring("dateHourMinute", 1, 8))
    run_upsert(rows.groupBy(*keys).agg(F.sum("sessions").alias("sessions")), paths.table("daily_traffic"), paths.checkpoint("daily_traffic"), keys)
    return read_current(spark, paths.table("daily_traffic"), keys, _empty(spark, "ga_traffic"))


def cost_per_lead_stream(spark: SparkSession, source: str, dimensions: str, paths: StreamPaths, settings: Settings | None = None) -> DataFrame:
    """Leads, cost and cost per lead by tenant, month and channel, kept current while all facts arrive as streams.

    Leads, last touches, search cost and traffic are reduced as they arrive.  Of the invoices only the
    agency's own are kept, and of the other ad feeds all rows, since a late one can change which value of
    a day is the most frequent.  Each refresh stores the report as a new version; readers of
    current_cost_per_lead see the one before until it is complete.  Tenants and campaigns come from `dimensions`.
    """
    settings = settings or Settings()
    calls = call_leads_stream(spark, source, dimensions, paths, settings, collapsed=False)
    forms = form_leads_stream(spark, source, paths, settings, collapsed=False)
    touch = last_touch_stream(spark, source, paths)
    search = google_daily_cost_stream(spark, source, dimensions, paths, settings)
    agency = stream_table(spark, source, "acc_invoices").filter(F.col("uid") == settings.agency_uid)
    facts = {
        "ga_traffic": daily_traffic_stream(spark, source, paths),
        "acc_invoices": _landed(spark, agency, "acc_invoices", paths),
        "fb_daily": _landed(spark, stream_table(spark, source, "fb_daily"), "fb_daily", paths),
        "li_daily": _landed(spark, stream_table(spark, source, "li_daily"), "li_daily", paths),
    } | {name: read_table(spark, dimensions, name) for name in ("tenants", "li_campaigns")}
    tables = Tables(**{name: facts[name] if name in facts else _empty(spark, name) for name in SCHEMAS})
    p = Pipeline(tables, settings, overrides={"google_daily_cost": search})
    target = paths.table("cost_per_lead")
    report.cost_per_lead(calls, forms, touch, p.monthly_channel_cost).write.parquet(f"{target}/{next_folder(spark, target, 'version')}")
    return current_cost_per_lead(spark, paths)


COST_PER_LEAD = "er_id string, month date, channel string, n_leads bigint, cost double, cost_per_lead double"


def current_cost_per_lead(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The newest complete report of cost_per_lead_stream; empty before the first."""
    target = paths.table("cost_per_lead")
    complete = subfolders(spark, target, finished=True)
    return spark.read.schema(COST_PER_LEAD).parquet(f"{target}/{complete[-1]}") if complete else spark.createDataFrame([], COST_PER_LEAD)
