"""The whole report as one lazily built graph of DataFrames.

``Pipeline(tables, settings)`` exposes every intermediate result as a property.  Each
property only extends the logical plan; nothing runs until an action, and Catalyst
reuses identical sub-plans (shared scans and exchanges) within one query.  Only the lists
of pairs (``match_*`` and ``*_candidates``) first store both sides and count their pairs.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadroi.operators import attribution, identity, matching, report, spend
from leadroi.settings import Settings
from leadroi.sources.tables import Tables


class Pipeline:
    def __init__(self, tables: Tables, settings: Settings | None = None,
                 overrides: dict[str, DataFrame] | None = None):
        """``overrides`` replaces named intermediate results, e.g. leads kept by a stream."""
        self.t = tables
        self.s = settings or Settings()
        self.__dict__.update(overrides or {})

    # ---------------------------------------------------------------- identity
    @cached_property
    def org_bridge(self) -> DataFrame:
        return identity.bridge(identity.organisation_ids(self.t.acc_contacts), self.t.tenants,
                               identity.ORGANISATION, self.s, seen_only=False)

    @cached_property
    def call_bridge(self) -> DataFrame:
        return identity.bridge(identity.call_account_ids(self.t.tracked_calls), self.t.tenants,
                               identity.CALL_ACCOUNT, self.s, seen_only=False)

    @cached_property
    def agency_bridge(self) -> DataFrame:
        return identity.bridge(identity.agency_contact_ids(self.t.acc_invoices, self.s), self.t.tenants,
                               identity.AGENCY_CONTACT, self.s, seen_only=False)

    @cached_property
    def tenant_bridge(self) -> DataFrame:
        return identity.tenant_bridge(self.t.tenants, self.t.acc_contacts, self.t.tracked_calls,
                                      self.t.acc_invoices, self.s)

    @cached_property
    def contact_phone_keys(self) -> DataFrame:
        return identity.contact_phone_keys(self.t.acc_contacts, self.s)

    @cached_property
    def sale_phone_keys(self) -> DataFrame:
        return identity.sale_phone_keys(self.t.sheet_sales, self.s)

    @cached_property
    def sale_email_keys(self) -> DataFrame:
        return identity.sale_email_keys(self.t.sheet_sales, self.s)

    @cached_property
    def form_leads(self) -> DataFrame:
        return identity.form_leads(self.t.web_forms, self.s)

    @cached_property
    def form_leads_collapsed(self) -> DataFrame:
        """Derived from form_leads, so both share one shuffle of the forms."""
        return identity.collapse(self.form_leads, self.s)

    @cached_property
    def call_leads(self) -> DataFrame:
        return identity.call_leads(self.t.tracked_calls, self.call_bridge, self.s)

    @cached_property
    def call_leads_collapsed(self) -> DataFrame:
        """Derived from call_leads, so both share one shuffle of the calls."""
        return identity.collapse(self.call_leads, self.s)

    @cached_property
    def first_invoice(self) -> DataFrame:
        return identity.first_invoice(self.t.acc_invoices)

    # ---------------------------------------------------------------- matching
    @cached_property
    def customers(self) -> DataFrame:
        return matching.ledger_customers(self.t.acc_contacts, self.org_bridge, self.first_invoice)

    @cached_property
    def customer_phones(self) -> DataFrame:
        return matching.customer_phones(self.customers, self.contact_phone_keys)

    @cached_property
    def customer_emails(self) -> DataFrame:
        return matching.customer_emails(self.customers, self.s)

    @cached_property
    def match_calls_to_contacts(self) -> DataFrame:
        return matching.match_calls_to_contacts(self.customer_phones, self.call_leads)

    @cached_property
    def match_form_emails_to_contacts(self) -> DataFrame:
        return matching.match_form_emails_to_contacts(self.customer_emails, self.form_leads)

    @cached_property
    def match_form_phones_to_contacts(self) -> DataFrame:
        return matching.match_form_phones_to_contacts(self.customer_phones, self.form_leads)

    @cached_property
    def match_calls_to_sales(self) -> DataFrame:
        return matching.match_calls_to_sales(self.sale_phone_keys, self.call_leads_collapsed)

    @cached_property
    def match_form_emails_to_sales(self) -> DataFrame:
        return matching.match_form_emails_to_sales(self.sale_email_keys, self.form_leads_collapsed)

    @cached_property
    def match_form_phones_to_sales(self) -> DataFrame:
        return matching.match_form_phones_to_sales(self.sale_phone_keys, self.form_leads_collapsed)

    @cached_property
    def contact_candidates(self) -> DataFrame:
        return matching.stack(self.match_calls_to_contacts, self.match_form_emails_to_contacts,
                              self.match_form_phones_to_contacts)

    @cached_property
    def sale_candidates(self) -> DataFrame:
        return matching.stack(self.match_calls_to_sales, self.match_form_emails_to_sales,
                              self.match_form_phones_to_sales)

    @cached_property
    def customer_keys(self) -> DataFrame:
        return matching.customer_keys(self.t.acc_contacts, self.org_bridge, self.first_invoice, self.s)

    @cached_property
    def sale_keys(self) -> DataFrame:
        return matching.sale_keys(self.sale_phone_keys, self.sale_email_keys)

    @cached_property
    def first_lead_per_contact(self) -> DataFrame:
        return matching.first_leads_for_contacts(self.customer_keys, self.call_leads, self.form_leads)

    @cached_property
    def first_lead_per_sale(self) -> DataFrame:
        return matching.first_leads_for_sales(self.sale_keys, self.call_leads_collapsed, self.form_leads_collapsed)

    @cached_property
    def contact_revenue(self) -> DataFrame:
        return matching.contact_revenue(self.first_lead_per_contact, self.t.tenants, self.t.acc_contacts,
                                        self.org_bridge, self.t.acc_invoices, self.s)

    # ---------------------------------------------------------------- spend
    @cached_property
    def google_daily_cost(self) -> DataFrame:
        return spend.google_daily_cost(self.t.gads_daily, self.t.tenants, self.s)

    @cached_property
    def facebook_daily_cost(self) -> DataFrame:
        return spend.facebook_daily_cost(self.t.fb_daily, self.t.tenants, self.s)

    @cached_property
    def linkedin_daily_cost(self) -> DataFrame:
        return spend.linkedin_daily_cost(self.t.li_daily, self.t.li_campaigns, self.t.tenants, self.s)

    @cached_property
    def daily_channel_sessions(self) -> DataFrame:
        return spend.daily_channel_sessions(self.t.ga_traffic, self.t.tenants, self.s)

    @cached_property
    def monthly_retainer(self) -> DataFrame:
        return spend.monthly_retainer(self.t.acc_invoices, self.agency_bridge, self.s)

    @cached_property
    def organic_active_days(self) -> DataFrame:
        return spend.organic_active_days(self.t.ga_traffic, self.t.tenants)

    @cached_property
    def retainer_daily_allocation(self) -> DataFrame:
        return spend.retainer_daily_allocation(self.daily_channel_sessions, self.monthly_retainer,
                                               self.organic_active_days, self.s)

    @cached_property
    def analytics_fallback(self) -> DataFrame:
        return spend.analytics_fallback(self.retainer_daily_allocation, self.t.tenants)

    @cached_property
    def daily_cost_ledger(self) -> DataFrame:
        return spend.daily_cost_ledger(self.google_daily_cost, self.facebook_daily_cost,
                                       self.linkedin_daily_cost, self.analytics_fallback)

    @cached_property
    def monthly_channel_cost(self) -> DataFrame:
        return spend.monthly_channel_cost(self.daily_cost_ledger)

    # ---------------------------------------------------------------- attribution
    @cached_property
    def session_channels(self) -> DataFrame:
        return attribution.session_channels(self.t.web_sessions)

    @cached_property
    def last_touch(self) -> DataFrame:
        return attribution.last_touch(self.session_channels)

    @cached_property
    def conversions(self) -> DataFrame:
        return attribution.conversions(self.contact_revenue, self.first_lead_per_sale)

    @cached_property
    def attributed_conversions(self) -> DataFrame:
        """Latest-ever session in original mode; as-of the lead in corrected mode."""
        if self.s.corrected:
            return self.attributed_conversions_asof
        return attribution.attributed_conversions(self.conversions, self.last_touch)

    @cached_property
    def attributed_conversions_asof(self) -> DataFrame:
        return attribution.attributed_conversions_asof(self.conversions, self.session_channels, self.s)

    # ---------------------------------------------------------------- report
    def cost_inputs_for_month(self, month: dt.date) -> Tables:
        """The raw tables with every cost input cut to one month.

        A month's channel cost depends only on that month's feed, traffic and retainer
        rows, so these range filters give the same monthly cost while letting the
        Parquet scans skip other months (the filters are on stored columns).
        """
        start = dt.date(month.year, month.month, 1)
        end = dt.date(start.year + start.month // 12, start.month % 12 + 1, 1)
        lo, hi = F.lit(start), F.lit(end)
        return self.t.replace(
            gads_daily=self.t.gads_daily.filter((F.col("segmentsDate") >= lo) & (F.col("segmentsDate") < hi)),
            fb_daily=self.t.fb_daily.filter((F.col("date_start") >= lo) & (F.col("date_start") < hi)),
            li_daily=self.t.li_daily.filter((F.col("start_year") == start.year)
                                            & (F.col("start_month") == start.month)),
            ga_traffic=self.t.ga_traffic.filter(
                (F.col("dateHourMinute") >= start.strftime("%Y%m")) & (F.col("dateHourMinute") < end.strftime("%Y%m"))
            ),
            acc_invoices=self.t.acc_invoices.filter((F.col("Date") >= lo) & (F.col("Date") < hi)),
        )

    def monthly_channel_cost_for(self, month: dt.date) -> DataFrame:
        """Monthly channel cost of one month, reading only that month's cost inputs."""
        return Pipeline(self.cost_inputs_for_month(month), self.s).monthly_channel_cost

    def channel_roi_report(self, month=None) -> DataFrame:
        month = month or self.s.month
        return report.channel_roi_report(self.attributed_conversions, self.monthly_channel_cost_for(month), month)

    @cached_property
    def roi_report_all_months(self) -> DataFrame:
        return report.roi_report_all_months(self.attributed_conversions, self.monthly_channel_cost)

    @cached_property
    def lead_lag_population(self) -> DataFrame:
        return report.lead_lag_population(self.contact_revenue, self.first_lead_per_sale)
