"""Declared schemas of the raw tables.

Text is string, money decimal(18,2), event times timestamp_ntz holding UTC wall time.
Declaring the schema keeps reads independent of file footers and of the session zone.
"""

from pyspark.sql import types as T

S = T.StringType()
MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


SCHEMAS: dict[str, T.StructType] = {
    "tenants": _schema(
        ("er_id", S), ("xe_id", S), ("my_id", S), ("wj_id", S), ("aw_id", S),
        ("fa_ppc_id", S), ("li_id", S), ("ga_id", S), ("xero_contact_id", S),
    ),
    "acc_contacts": _schema(
        ("uid", S), ("ContactID", S), ("EmailAddress", S), ("phone_number_default", S),
        ("phone_number_ddi", S), ("phone_number_mobile", S), ("phone_number_fax", S),
    ),
    "acc_invoices": _schema(
        ("InvoiceID", S), ("uid", S), ("ContactID", S), ("Date", T.DateType()), ("Source", S),
        ("Status", S), ("TotalAmount", MONEY), ("ProductCode", S),
    ),
    "sheet_sales": _schema(
        ("uid", S), ("er_id", S), ("client_name", S), ("sale_date", T.DateType()),
        ("revenue", MONEY), ("mobile_number", S), ("land_line", S),
        ("secondary_phone_number", S), ("email", S), ("secondary_email", S),
    ),
    "web_forms": _schema(
        ("er_id", S), ("submissionId", S), ("caller", S), ("email", S), ("formName", S),
        ("googleClientId", S), ("leadDate", TS),
    ),
    "tracked_calls": _schema(
        ("uid", S), ("account", S), ("caller", S), ("googleClientId", S), ("dateStartGMT", TS),
    ),
    "web_sessions": _schema(
        ("google_client_id", S), ("start_time", TS), ("source", S), ("medium", S), ("channel", S),
    ),
    "ga_traffic": _schema(
        ("idProfile", S), ("dateHourMinute", S), ("source", S), ("medium", S),
        ("adDistributionNetwork", S), ("sessions", T.LongType()),
    ),
    "gads_daily": _schema(
        ("customerId", S), ("segmentsDate", T.DateType()), ("campaignAdvertisingChannelType", S),
        ("campaignName", S), ("campaignId", T.LongType()), ("metricsClicks", T.LongType()),
        ("metricsCostMicros", T.LongType()), ("feed", S),
    ),
    "fb_daily": _schema(
        ("ex_account_id", S), ("date_start", T.DateType()), ("campaign_name", S),
        ("campaign_id", T.LongType()), ("clicks", T.LongType()), ("spend", MONEY), ("feed", S),
    ),
    "li_daily": _schema(
        ("pivotValue", S), ("start_year", T.IntegerType()), ("start_month", T.IntegerType()),
        ("start_day", T.IntegerType()), ("clicks", T.LongType()),
        ("costInLocalCurrency", MONEY), ("feed", S),
    ),
    "li_campaigns": _schema(("id", T.LongType()), ("name", S), ("account", S)),
}

#: Raw tables beside the twelve that the report itself reads.
MORE_SCHEMAS: dict[str, T.StructType] = {
    "ad_clicks": _schema(
        ("click_id", T.LongType()), ("idProfile", S), ("google_client_id", S), ("click_time", TS), ("campaign_id", S),
    ),
    "sheet_uploads": _schema(
        ("upload_id", T.LongType()), ("line_no", T.IntegerType()), ("uploaded_at", TS),
        *[(f.name, f.dataType) for f in SCHEMAS["sheet_sales"].fields],
    ),
}
