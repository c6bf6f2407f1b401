"""Named queries over a folder of raw tables.

Each function takes a SparkSession and the folder holding the twelve Parquet tables,
and returns a DataFrame with the columns documented in the README.  Original-mode
queries reproduce the original report's rules; ``*_corrected`` ones apply the fixes.
"""

from __future__ import annotations

import uuid
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadroi.operators import audits, graph, identity, matching, outcomes, paths, report, scoring, touches
from leadroi.plans import exports, jobs, uploads
from leadroi.streaming import jobs as stream_jobs
from leadroi.streaming.jobs import StreamPaths
from leadroi.operators.attribution import CONVERSION
from leadroi.plans.pipeline import Pipeline
from leadroi.settings import CORRECTED, Settings
from leadroi.sources.storage import stored, work_dir
from leadroi.sources.tables import read_table, read_tables

CONTACT_MATCH = matching.CONTACT_MATCH
SALE_MATCH = matching.SALE_MATCH
FIRST_CONTACT = ["er_id", "contact_id", "lead_id", "lead_ts", "client_id", "days_lead_to_sale", "attribution_method"]
FIRST_SALE = ["er_id", "sale_id", "client_name", "sale_date", "revenue", "lead_ts", "client_id",
              "days_lead_to_sale", "attribution_method"]


def pipeline(spark: SparkSession, folder: str, settings: Settings | None = None) -> Pipeline:
    """The report graph over the tables of ``folder`` (original rules unless told otherwise)."""
    return Pipeline(read_tables(spark, folder), settings or Settings())


def corrected(spark: SparkSession, folder: str) -> Pipeline:
    """The report graph with every corrected rule."""
    return pipeline(spark, folder, Settings(mode=CORRECTED))


# ------------------------------------------------------------------ identity

def tenant_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """(er_id, id_kind, external_id): tenants whose id list text contains each seen external id."""
    return pipeline(spark, folder).tenant_bridge


def tenant_bridge_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Tenant lookup by exact membership in the comma-separated id lists."""
    return corrected(spark, folder).tenant_bridge


def contact_phone_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (uid, contact_id, phone) keys of accounting customers, phone rule A."""
    return pipeline(spark, folder).contact_phone_keys


def contact_phone_keys_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customer phone keys by the digit-extracting rule C."""
    return corrected(spark, folder).contact_phone_keys


def sale_phone_keys(spark: SparkSession, folder: str) -> DataFrame:
    """One row per uploaded sale row and phone column, keyed by rule B."""
    return pipeline(spark, folder).sale_phone_keys


def sale_phone_keys_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Sale phone keys where the 61 prefix needs a nine-digit national number."""
    return corrected(spark, folder).sale_phone_keys


def sale_email_keys(spark: SparkSession, folder: str) -> DataFrame:
    """One row per uploaded sale row and non-blank email column, email as typed."""
    return pipeline(spark, folder).sale_email_keys


def first_invoice(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest qualifying invoice date per accounting customer."""
    return pipeline(spark, folder).first_invoice


FORM_LEAD = ["er_id", "lead_id", "phone", "email", "attribution_method", "client_id", "lead_ts"]
CALL_LEAD = ["er_id", "lead_id", "caller", "client_id", "lead_ts"]


def form_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Form submissions as leads at their earliest local time."""
    return pipeline(spark, folder).form_leads.select(*FORM_LEAD)


def form_leads_collapsed(spark: SparkSession, folder: str) -> DataFrame:
    """Form leads without the submission id; repeats collapse to the earliest."""
    return pipeline(spark, folder).form_leads_collapsed.select(*[c for c in FORM_LEAD if c != "lead_id"])


def form_leads_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Form leads keeping email-only submissions, emails normalised."""
    return corrected(spark, folder).form_leads.select(*FORM_LEAD)


def call_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Tracked calls of known tenants as leads at their earliest local time."""
    return pipeline(spark, folder).call_leads.select(*CALL_LEAD)


def call_leads_collapsed(spark: SparkSession, folder: str) -> DataFrame:
    """Call leads without the call id; repeat calls collapse to the earliest."""
    return pipeline(spark, folder).call_leads_collapsed.select(*[c for c in CALL_LEAD if c != "lead_id"])


def call_leads_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Call leads by exact account membership, callers keyed by rule C."""
    return corrected(spark, folder).call_leads.select(*CALL_LEAD)


# ------------------------------------------------------------------ matching

def match_calls_to_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Call-customer pairs on phone key, lead day on or before the first invoice."""
    return pipeline(spark, folder).match_calls_to_contacts.select(*CONTACT_MATCH)


def match_form_emails_to_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Form-customer pairs on email, lead day on or before the first invoice."""
    return pipeline(spark, folder).match_form_emails_to_contacts.select(*CONTACT_MATCH)


def match_form_emails_to_contacts_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Original customers and membership, with corrected form leads and normalised emails on both sides."""
    ref = pipeline(spark, folder)
    fixed = Settings(mode=CORRECTED)
    forms = identity.form_leads(ref.t.web_forms, fixed)
    emails = matching.customer_emails(ref.customers, fixed)
    return matching.match_form_emails_to_contacts(emails, forms).select(*CONTACT_MATCH)


def match_form_phones_to_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Form-customer pairs on phone key, lead day on or before the first invoice."""
    return pipeline(spark, folder).match_form_phones_to_contacts.select(*CONTACT_MATCH)


def match_calls_to_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Collapsed call-sale pairs on phone key, lead day on or before the sale."""
    return pipeline(spark, folder).match_calls_to_sales.select(*SALE_MATCH)


def match_form_emails_to_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Collapsed form-sale pairs on email, lead day on or before the sale."""
    return pipeline(spark, folder).match_form_emails_to_sales.select(*SALE_MATCH)


def match_form_phones_to_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Collapsed form-sale pairs on phone key, lead day on or before the sale."""
    return pipeline(spark, folder).match_form_phones_to_sales.select(*SALE_MATCH)


def contact_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """All ledger-path lead-customer pairs, stacked."""
    return pipeline(spark, folder).contact_candidates.select(*CONTACT_MATCH)


def sale_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """All upload-path lead-sale pairs, stacked."""
    return pipeline(spark, folder).sale_candidates.select(*SALE_MATCH)


def first_lead_per_contact(spark: SparkSession, folder: str) -> DataFrame:
    """The earliest lead of each tenant's accounting customer."""
    return pipeline(spark, folder).first_lead_per_contact.select(*FIRST_CONTACT)


def first_lead_per_sale(spark: SparkSession, folder: str) -> DataFrame:
    """The earliest lead of each tenant's uploaded sale, with the sale's revenue."""
    return pipeline(spark, folder).first_lead_per_sale.select(*FIRST_SALE)


def contact_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Each first lead with its customer's lifetime revenue, original counting rules."""
    return pipeline(spark, folder).contact_revenue.select(*FIRST_CONTACT, "revenue")


def contact_revenue_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """The first leads of the original rules, with revenue counted the corrected way."""
    ref = pipeline(spark, folder)
    t = ref.t
    revenue = matching.contact_revenue(ref.first_lead_per_contact, t.tenants, t.acc_contacts, ref.org_bridge,
                                       t.acc_invoices, Settings(mode=CORRECTED))
    return revenue.select(*FIRST_CONTACT, "revenue")


# ------------------------------------------------------------------ spend

def google_daily_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Search-ads clicks and marked-up cost per tenant, day, channel and campaign."""
    return pipeline(spark, folder).google_daily_cost


def google_daily_cost_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Search-ads daily cost with settled rows replacing recent ones."""
    return corrected(spark, folder).google_daily_cost


def facebook_daily_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Social-ads daily clicks and cost from the most frequent values per campaign-day."""
    return pipeline(spark, folder).facebook_daily_cost


def linkedin_daily_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Professional-network daily clicks and cost, cost from the settled feed."""
    return pipeline(spark, folder).linkedin_daily_cost


def linkedin_daily_cost_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Professional-network daily cost with each campaign-day counted once."""
    return corrected(spark, folder).linkedin_daily_cost


def daily_channel_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Analytics sessions per tenant, day and internal channel (rule set T)."""
    return pipeline(spark, folder).daily_channel_sessions


def daily_channel_sessions_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Daily channel sessions where a missing ad network does not block Google Ads."""
    return corrected(spark, folder).daily_channel_sessions


def monthly_retainer(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly SEO retainer each tenant paid the agency."""
    return pipeline(spark, folder).monthly_retainer


def organic_active_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days per tenant and month with organic traffic."""
    return pipeline(spark, folder).organic_active_days


def retainer_daily_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Daily channel sessions with the month's retainer spread over organic days."""
    return pipeline(spark, folder).retainer_daily_allocation


def analytics_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Analytics channel rows for channels the tenant has no ad feed for."""
    return pipeline(spark, folder).analytics_fallback


def daily_cost_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Search, social, professional-network and analytics cost rows, stacked."""
    return pipeline(spark, folder).daily_cost_ledger


def monthly_channel_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Cost per tenant, internal channel and month."""
    return pipeline(spark, folder).monthly_channel_cost


def channel_cost_per_click(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly clicks, cost and cost per click per tenant and channel."""
    return report.channel_cost_per_click(pipeline(spark, folder).daily_cost_ledger)


# ------------------------------------------------------------------ attribution and report

def session_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Every visitor session with its session channel and last-touch label."""
    return pipeline(spark, folder).session_channels


def last_touch(spark: SparkSession, folder: str) -> DataFrame:
    """Each visitor's latest session ever and its last-touch label."""
    return pipeline(spark, folder).last_touch


def conversions(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger and upload conversions with revenue, booked to the lead's local month."""
    return pipeline(spark, folder).conversions.select(*CONVERSION)


def attributed_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """Conversions with the last-touch label of the visitor's latest session."""
    return pipeline(spark, folder).attributed_conversions


def attributed_conversions_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Conversions with the channel of the visitor's latest session at or before the lead."""
    return pipeline(spark, folder).attributed_conversions_asof


def channel_roi_report(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, conversions, cost and return per tenant, channel and method for June 2022."""
    return pipeline(spark, folder).channel_roi_report()


def channel_roi_report_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """The return report with every corrected rule applied."""
    return corrected(spark, folder).channel_roi_report()


def channel_spend_vs_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """Cost, conversions and revenue per tenant, channel and month, spend-only channels included."""
    p = pipeline(spark, folder)
    return report.channel_spend_vs_conversions(p.attributed_conversions, p.monthly_channel_cost)


def unattributed_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """Conversions and revenue per tenant and month with no known visitor channel."""
    return report.unattributed_conversions(pipeline(spark, folder).attributed_conversions)


def lead_lag_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count of conversions per tenant, method and days from lead to conversion."""
    return report.lead_lag_distribution(pipeline(spark, folder).lead_lag_population)


def lead_lag_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of days from lead to conversion."""
    return report.lead_lag_quantiles_approx(pipeline(spark, folder).lead_lag_population)


# ------------------------------------------------------------------ corrected parts, audits and analyses

def facebook_anomaly_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Social-ads rows whose clicks or spend differ from their campaign-day's mode."""
    return audits.facebook_anomaly_rows(read_tables(spark, folder).fb_daily)


def shared_phone_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Phone keys held by two or more customers of one organisation."""
    return audits.shared_phone_keys(pipeline(spark, folder).contact_phone_keys)


def feed_overlap_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per platform and day, keys in both feeds and how many were restated."""
    t = read_tables(spark, folder)
    return audits.feed_overlap_audit(t.gads_daily, t.li_daily)


def _settled(spark: SparkSession, folder: str, name: str, keys: list[str]) -> DataFrame:
    """Merge a folder's feed table, as one load, into its settled table and return the settled rows."""
    path = f"{_out(spark, folder, 'settled')}/{name}"
    feed = getattr(read_tables(spark, folder), name)
    return jobs.settle_feed_job(spark, feed, keys, path, load="0", restates=name != "fb_daily")


def gads_feed_settle(spark: SparkSession, folder: str) -> DataFrame:
    """Search-ads feed merged into a settled table: one row per campaign-day, settled first."""
    return _settled(spark, folder, "gads_daily", audits.GADS_KEY)


def fb_feed_settle(spark: SparkSession, folder: str) -> DataFrame:
    """Social-ads feed merged into a settled table: settled rows of a campaign-day win."""
    return _settled(spark, folder, "fb_daily", audits.FB_KEY)


def li_feed_settle(spark: SparkSession, folder: str) -> DataFrame:
    """Professional-network feed merged into a settled table: one row per campaign-day."""
    return _settled(spark, folder, "li_daily", audits.LI_KEY)


def retainer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Each retainer month: organic days, allocated SEO cost, and whether it was lost."""
    p = pipeline(spark, folder)
    return audits.retainer_reconciliation(p.monthly_retainer, p.organic_active_days, p.retainer_daily_allocation)


def raw_input_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and rejected rows per checked table; rejected rows are written to a quarantine table."""
    return jobs.quarantine_job(spark, folder, _out(spark, folder, f"validation-{uuid.uuid4().hex}"))


def _lead_outcomes(p: Pipeline) -> DataFrame:
    return audits.lead_outcomes(p.call_leads, p.form_leads, p.customer_phones, p.customer_emails,
                                p.sale_phone_keys, p.sale_email_keys)


def lead_match_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Leads per tenant, month and method, with how many convert or came too late."""
    return audits.lead_match_rate(_lead_outcomes(pipeline(spark, folder)))


def lead_funnel_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Leads and converting leads per tenant, month, last-touch channel and method."""
    p = pipeline(spark, folder)
    return audits.lead_funnel_by_channel(_lead_outcomes(p), p.last_touch)


def distinct_visitors_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct visitors and exact sessions per month and session channel."""
    return audits.distinct_visitors_approx(pipeline(spark, folder).session_channels)


def identity_components(spark: SparkSession, folder: str) -> DataFrame:
    """People per tenant: customers, sales, calls and forms linked by shared keys."""
    t = read_tables(spark, folder)
    p = Pipeline(t, Settings(mode=CORRECTED))
    rows = graph.identity_rows(t.acc_contacts, p.org_bridge, t.sheet_sales, t.tracked_calls, p.call_bridge, t.web_forms)
    return graph.connected_components(rows)


# ------------------------------------------------------------------ jobs writing tables

def _out(spark: SparkSession, folder: str, job: str) -> str:
    tag = quote(folder.rstrip("/"), safe="").replace("%", "_")
    return f"{work_dir(spark)}/leadroi-tables/{tag}/{job}"


def channel_roi_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole report job for June 2022, stored and read back."""
    return jobs.channel_roi_report_job(spark, folder, _out(spark, folder, "report"))


def channel_roi_report_corrected_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole corrected report job for June 2022, stored and read back."""
    return jobs.channel_roi_report_job(spark, folder, _out(spark, folder, "report_corrected"),
                                       Settings(mode=CORRECTED))


def ledger_conversions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger-path conversions, stored and read back."""
    return jobs.ledger_conversions_job(spark, folder, _out(spark, folder, "ledger")).select(*FIRST_CONTACT, "revenue")


def upload_conversions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Upload-path conversions, stored and read back."""
    return jobs.upload_conversions_job(spark, folder, _out(spark, folder, "upload")).select(*FIRST_SALE)


def channel_cost_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily cost ledger and monthly channel cost stored; returns the monthly cost."""
    return jobs.channel_cost_job(spark, folder, _out(spark, folder, "cost"))[1]


def roi_report_all_months(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill of the report for every lead month, written partitioned by month."""
    return jobs.roi_report_all_months_job(spark, folder, _out(spark, folder, "backfill"))


# ------------------------------------------------------------------ streams

def _stream_paths(spark: SparkSession, folder: str, name: str) -> StreamPaths:
    return StreamPaths(f"{_out(spark, folder, 'streams')}/{name}-{uuid.uuid4().hex}")


def stream_call_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest call per tenant, caller and client id, kept by a streaming upsert."""
    df = stream_jobs.call_leads_stream(spark, folder, folder, _stream_paths(spark, folder, "call_leads"))
    return df.select("er_id", "caller", "client_id", "lead_ts")


def stream_form_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest form per tenant, phone, email, method and client id, kept by a streaming upsert."""
    df = stream_jobs.form_leads_stream(spark, folder, _stream_paths(spark, folder, "form_leads"))
    return df.select("er_id", "phone", "email", "attribution_method", "client_id", "lead_ts")


def stream_last_touch(spark: SparkSession, folder: str) -> DataFrame:
    """Each visitor's latest session, kept by a streaming upsert."""
    return stream_jobs.last_touch_stream(spark, folder, _stream_paths(spark, folder, "last_touch"))


def stream_google_daily_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Search-ads daily cost, kept by a streaming upsert."""
    return stream_jobs.google_daily_cost_stream(spark, folder, folder, _stream_paths(spark, folder, "google"))


def stream_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """Attributed conversions kept current while all facts arrive as streams."""
    return stream_jobs.conversions_stream(spark, folder, folder, _stream_paths(spark, folder, "conversions"))


def stream_cost_per_lead(spark: SparkSession, folder: str) -> DataFrame:
    """Leads, cost and cost per lead per tenant, month and channel, kept current while all facts arrive as streams."""
    return stream_jobs.cost_per_lead_stream(spark, folder, folder, _stream_paths(spark, folder, "cost_per_lead"))


def campaign_monthly_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly clicks, cost and cost per click per tenant, channel and campaign."""
    return report.campaign_monthly_cost(pipeline(spark, folder).daily_cost_ledger)


# ------------------------------------------------------------------ what leads, channels and campaigns bring in

def sales_upload_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Every uploaded sale as its latest sheet has it, from a stored table that the uploads are merged into."""
    path = _out(spark, folder, f"sales-{uuid.uuid4().hex}")
    uploads.merge_uploads(read_table(spark, folder, "sheet_uploads"), path)
    return uploads.current_sales(spark, path)


def multi_touch_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of each conversion shared among all channels that its visitor came through before the lead, beside channel cost."""
    p = pipeline(spark, folder)
    return touches.multi_touch_revenue(stored(p.conversions), p.t.web_sessions, p.monthly_channel_cost, p.s)


def campaign_roi_report(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, conversions, cost and return per tenant, month and the campaign of the visitor's last paid click."""
    p = pipeline(spark, folder)
    ads = p.google_daily_cost.unionByName(p.facebook_daily_cost).unionByName(p.linkedin_daily_cost)
    return touches.campaign_roi_report(stored(p.conversions), p.t.tenants, read_table(spark, folder, "ad_clicks"), ads)


def lead_response_time(spark: SparkSession, folder: str) -> DataFrame:
    """Leads per tenant, last-touch channel and number of days until a matching customer's first invoice."""
    p = pipeline(spark, folder)
    return outcomes.lead_response_time(p.customer_keys, p.call_leads, p.form_leads, p.last_touch)


def lead_cohort_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue that each month's leads bring in, by months since the lead and in total so far."""
    p = pipeline(spark, folder)
    own = matching.own_invoices(p.t.tenants, p.t.acc_invoices, Settings(mode=CORRECTED))
    return outcomes.lead_cohort_revenue(stored(p.first_lead_per_contact), own, stored(p.first_lead_per_sale))


def double_counted_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Uploaded sales whose buyer is an invoiced customer of the same tenant too, so the report counts them twice."""
    p = pipeline(spark, folder)
    return outcomes.double_counted_sales(
        stored(p.first_lead_per_sale), p.first_lead_per_contact, p.t.sheet_sales, p.t.acc_contacts, p.org_bridge, Settings(mode=CORRECTED)
    )


def sales_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """How uploads changed the revenue of each tenant's past sale months, so that a moved figure can be explained."""
    return uploads.restatements(read_table(spark, folder, "sheet_uploads"), Settings())


def channel_removal_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue that each tenant would lose without a channel, from the paths of buyers and of leads who never bought."""
    p = pipeline(spark, folder)
    return paths.channel_removal_effect(p.call_leads, p.form_leads, stored(p.conversions), p.t.web_sessions, p.s)


def tenant_data_export(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per tenant and table, after each tenant's own raw rows were written to a folder of its own."""
    return exports.export_tenants(spark, folder, _out(spark, folder, "tenant_data"))


def ad_conversion_export(spark: SparkSession, folder: str) -> DataFrame:
    """Conversions with the ad click that brought them, written for upload to each ad platform in a first run."""
    p = pipeline(spark, folder)
    sales, t = stored(p.first_lead_per_sale), p.t
    twice = outcomes.double_counted_sales(sales, p.first_lead_per_contact, t.sheet_sales, t.acc_contacts, p.org_bridge, Settings(mode=CORRECTED))
    campaigns = [(t.gads_daily, "campaignId", "Google Ads"), (t.fb_daily, "campaign_id", "Facebook Ads"), (t.li_campaigns, "id", "LinkedIn")]
    known = matching.stack(*[
        df.select(F.col(name).cast("string").alias("campaign_id"), F.lit(platform).alias("platform"), F.lit(rank).alias("rank")).distinct()
        for rank, (df, name, platform) in enumerate(campaigns)
    ])
    once = sales.join(twice, ["er_id", "sale_id"], "left_anti")
    found = touches.clicked_conversions(contact_revenue_corrected(spark, folder), once, t.tenants, read_table(spark, folder, "ad_clicks"), known, p.s)
    return exports.send_conversions(found, _out(spark, folder, f"ad_conversions-{uuid.uuid4().hex}"))


def lead_conversion_score(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each lead of the last 90 days is to become a customer, so that tenants call the most promising first."""
    p = corrected(spark, folder)
    leads = scoring.lead_inputs(p.call_leads, p.form_leads, p.customer_keys, p.t.web_sessions, p.s)
    return jobs.score_leads_job(stored(leads), _out(spark, folder, f"lead_scores-{uuid.uuid4().hex}"))
