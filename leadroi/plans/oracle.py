"""Independent DuckDB statements of what the queries return, used as tests.

Each intermediate result is one SQL file in ``sql/``, named for what it computes.
A query's statement chains the files as common table expressions over the raw
tables, registered as views under their own names, and selects the query's columns.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

# Dependency order of the SQL files.
BLOCKS = [
    "org_ids", "call_ids", "agency_ids", "tenant_bridge", "tenant_entries", "tenant_bridge_corrected",
    "contact_phone_values", "contact_phone_keys", "contact_phone_keys_corrected",
    "sale_phone_values", "sale_phone_keys", "sale_phone_keys_corrected", "sale_email_keys",
    "first_invoice", "form_rows", "form_leads", "form_leads_collapsed", "form_leads_corrected",
    "call_leads", "call_leads_collapsed", "call_leads_corrected", "customers",
    "match_calls_to_contacts", "match_form_emails_to_contacts", "match_form_phones_to_contacts",
    "match_calls_to_sales", "match_form_emails_to_sales", "match_form_phones_to_sales",
    "contact_candidates", "sale_candidates", "first_lead_per_contact", "first_lead_per_sale",
    "contact_revenue", "contact_revenue_corrected", "match_form_emails_to_contacts_corrected",
    "google_daily_cost", "google_daily_cost_corrected", "linkedin_daily_cost_corrected",
    "facebook_rows", "facebook_daily_cost", "linkedin_daily_cost",
    "monthly_retainer",
   
    "conversions",
   
    "lead_lag_distribution", "facebook_anomaly_rows",
    "shared_phone_keys", "feed_overlap_audit", "gads_feed_settle", "fb_feed_settle", "li_feed_settle",
    "raw_input_validation", "lead_match_rate",
    "customers_corrected", "call_leads_corrected_collapsed", "form_leads_corrected_collapsed",
    "sale_email_keys_corrected", "contact_candidates_corrected", "sale_candidates_corrected",
    "first_lead_per_contact_corrected", "first_lead_per_sale_corrected", "conversions_corrected",
   
   
]

CONTACT_MATCH = "er_id, lead_id, contact_id, lead_ts, client_id, days_lead_to_sale, attribution_method"
SALE_MATCH = ("sale_id, er_id, client_name, sale_date, revenue, lead_ts, client_id, days_lead_to_sale, "
              "attribution_method")
FORM_LEAD = "er_id, lead_id, phone, email, attribution_method, client_id, lead_ts"
CALL_LEAD = "er_id, lead_id, caller, client_id, lead_ts"
FIRST_CONTACT = "er_id, contact_id, lead_id, lead_ts, client_id, days_lead_to_sale, attribution_method"

# Query name -> (block, selected columns).
QUERIES: dict[str, tuple[str, str]] = {
    "tenant_bridge": ("tenant_bridge", "*"),
    "tenant_bridge_corrected": ("tenant_bridge_corrected", "*"),
    "contact_phone_keys": ("contact_phone_keys", "*"),
    "contact_phone_keys_corrected": ("contact_phone_keys_corrected", "*"),
    "sale_phone_keys": ("sale_phone_keys", "*"),
    "sale_phone_keys_corrected": ("sale_phone_keys_corrected", "*"),
    "sale_email_keys": ("sale_email_keys", "*"),
    "first_invoice": ("first_invoice", "*"),
    "form_leads": ("form_leads", FORM_LEAD),
    "form_leads_collapsed": ("form_leads_collapsed", "er_id, phone, email, attribution_method, client_id, lead_ts"),
    "form_leads_corrected": ("form_leads_corrected", FORM_LEAD),
    "call_leads": ("call_leads", CALL_LEAD),
    "call_leads_collapsed": ("call_leads_collapsed", "er_id, caller, client_id, lead_ts"),
    "call_leads_corrected": ("call_leads_corrected", CALL_LEAD),
    "match_calls_to_contacts": ("match_calls_to_contacts", CONTACT_MATCH),
    "match_form_emails_to_contacts": ("match_form_emails_to_contacts", CONTACT_MATCH),
    "match_form_phones_to_contacts": ("match_form_phones_to_contacts", CONTACT_MATCH),
    "match_calls_to_sales": ("match_calls_to_sales", SALE_MATCH),
    "match_form_emails_to_sales": ("match_form_emails_to_sales", SALE_MATCH),
    "match_form_phones_to_sales": ("match_form_phones_to_sales", SALE_MATCH),
    "contact_candidates": ("contact_candidates", CONTACT_MATCH),
    "sale_candidates": ("sale_candidates", SALE_MATCH),
    "first_lead_per_contact": ("first_lead_per_contact", FIRST_CONTACT),
    "first_lead_per_sale": ("first_lead_per_sale", "*"),
    "contact_revenue": ("contact_revenue", "*"),
    "google_daily_cost": ("google_daily_cost", "*"),
    "facebook_daily_cost": ("facebook_daily_cost", "*"),
    "linkedin_daily_cost": ("linkedin_daily_cost", "*"),
    "monthly_retainer": ("monthly_retainer", "*"),
    "conversions": ("conversions", "*"),
    "contact_revenue_corrected": ("contact_revenue_corrected", "*"),
    "match_form_emails_to_contacts_corrected": ("match_form_emails_to_contacts_corrected", CONTACT_MATCH),
    "google_daily_cost_corrected": ("google_daily_cost_corrected", "*"),
    "linkedin_daily_cost_corrected": ("linkedin_daily_cost_corrected", "*"),
    "lead_lag_distribution": ("lead_lag_distribution", "*"),
    "facebook_anomaly_rows": ("facebook_anomaly_rows", "*"),
    "shared_phone_keys": ("shared_phone_keys", "*"),
    "feed_overlap_audit": ("feed_overlap_audit", "*"),
    "gads_feed_settle": ("gads_feed_settle", "*"),
    "fb_feed_settle": ("fb_feed_settle", "*"),
    "li_feed_settle": ("li_feed_settle", "*"),
    "raw_input_validation": ("raw_input_validation", "*"),
    "lead_match_rate": ("lead_match_rate", "*"),
    # Jobs and streams return the same rows as the queries they store or maintain.
    "ledger_conversions_job": ("contact_revenue", "*"),
    "upload_conversions_job": ("first_lead_per_sale", "*"),
    "stream_call_leads": ("call_leads_collapsed", "er_id, caller, client_id, lead_ts"),
    "stream_form_leads": ("form_leads_collapsed", "er_id, phone, email, attribution_method, client_id, lead_ts"),
    "stream_google_daily_cost": ("google_daily_cost", "*"),
}


def block_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().strip()


def statement(query: str) -> str:
    """One DuckDB statement for a query, over views named after the raw tables."""
    target, columns = QUERIES[query]
    needed = BLOCKS[: BLOCKS.index(target) + 1]
    ctes = ",\n".join(f"{n} AS (\n{block_sql(n)}\n)" for n in needed)
    return f"WITH {ctes}\nSELECT {columns} FROM {target}"


def statements() -> dict[str, str]:
    return {q: statement(q) for q in QUERIES}
