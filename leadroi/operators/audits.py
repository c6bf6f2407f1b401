"""Data-quality audits and feed settling around the report's inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadroi.functions.text import visitor_key
from leadroi.functions.timeutil import month_start
from leadroi.operators.spend import li_date, settle

GADS_KEY = ["customerId", "campaignId", "segmentsDate"]
FB_KEY = ["ex_account_id", "campaign_id", "date_start"]
LI_KEY = ["pivotValue", "start_year", "start_month", "start_day"]


def facebook_anomaly_rows(fb: DataFrame) -> DataFrame:
    """Social-ads rows whose clicks or spend differ from their campaign-day's mode."""
    modes = fb.groupBy(*FB_KEY).agg(
        F.mode("clicks", True).alias("clicks_mode"), F.mode("spend", True).alias("spend_mode")
    )
    rows = fb.join(modes, FB_KEY)
    odd = ~F.col("clicks").eqNullSafe(F.col("clicks_mode")) | ~F.col("spend").eqNullSafe(F.col("spend_mode"))
    return rows.filter(odd).select(
        "ex_account_id", "campaign_id", "date_start", "feed", "clicks", "spend", "clicks_mode", "spend_mode"
    )


def shared_phone_keys(phone_keys: DataFrame) -> DataFrame:
    """(uid, phone, n_contacts) for phone keys held by two or more customers of one organisation."""
    return (
        phone_keys.groupBy("uid", "phone")
        .agg(F.count_distinct("contact_id").alias("n_contacts"))
        .filter(F.col("n_contacts") >= 2)
    )


def _overlap(final: DataFrame, window: DataFrame, keys: list[str], platform: str, date) -> DataFrame:
    f = final.groupBy(*keys).agg(F.sum("clicks").alias("clicks_final"))
    w = window.groupBy(*keys).agg(F.sum("clicks").alias("clicks_window"))
    both = f.join(w, keys)
    return both.groupBy(F.lit(platform).alias("platform"), date.alias("date")).agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.sum("clicks_final").alias("clicks_final"),
        F.sum("clicks_window").alias("clicks_window"),
        F.count(F.when(~F.col("clicks_final").eqNullSafe(F.col("clicks_window")), 1)).alias("n_restated"),
    )


def feed_overlap_audit(gads: DataFrame, li: DataFrame) -> DataFrame:
    """Per platform and day: keys present in both feeds and how far their clicks disagree."""
    g = gads.withColumnRenamed("metricsClicks", "clicks")
    google = _overlap(g.filter(F.col("feed") == "final"), g.filter(F.col("feed") == "window"),
                      GADS_KEY, "google", F.col("segmentsDate"))
    linkedin = _overlap(li.filter(F.col("feed") == "final"), li.filter(F.col("feed") == "window"),
                        LI_KEY, "linkedin", li_date())
    return google.unionByName(linkedin)


def fb_feed_settle(fb: DataFrame) -> DataFrame:
    """Social-ads rows of the settled feed, recent rows only for days it lacks; idempotent."""
    return settle(fb, FB_KEY)


def retainer_reconciliation(retainer: DataFrame, days: DataFrame, allocation: DataFrame) -> DataFrame:
    """Each retainer month: organic days, allocated SEO cost, and whether it was lost."""
    alloc = (
        allocation.filter(F.col("internal_channel") == "SEO")
        .groupBy("er_id", F.trunc("date", "month").alias("month"))
        .agg(F.sum("cost").alias("allocated"))
    )
    out = retainer.join(days, ["er_id", "month"], "left").join(alloc, ["er_id", "month"], "left")
    organic = F.coalesce(F.col("days"), F.lit(0)).cast("bigint")
    return out.select(
        "er_id", "month", F.col("amount").alias("retainer"), organic.alias("organic_days"),
        "allocated", (organic == 0).alias("lost"),
    )


def rejection_reasons(tables) -> dict[str, tuple[DataFrame, object]]:
    """Per checked table: (rows, reason column); reason is NULL for accepted rows."""
    dhm = F.col("dateHourMinute")
    ga_ok = dhm.rlike("^[0-9]{12}$") & F.try_to_timestamp(dhm, F.lit("yyyyMMddHHmm")).isNotNull()
    st = F.col("start_time")
    return {
        "web_sessions": (tables.web_sessions, F.when(st.isNull(), "start_time missing")
                         .when(st < F.lit("2000-01-01 00:00:00").cast("timestamp_ntz"), "start_time before 2000")),
        "ga_traffic": (tables.ga_traffic, F.when(~ga_ok | dhm.isNull(), "dateHourMinute not a real minute")),
        "li_daily": (tables.li_daily, F.when(li_date().isNull(), "date parts not a real date")),
        "tracked_calls": (tables.tracked_calls, F.when(F.col("dateStartGMT").isNull(), "dateStartGMT missing")),
        "web_forms": (tables.web_forms, F.when(F.col("leadDate").isNull(), "leadDate missing")),
    }


def raw_input_validation(tables) -> DataFrame:
    """(table_name, n_rows, n_rejected) for the checked raw tables."""
    out = None
    for name, (df, reason) in rejection_reasons(tables).items():
        counts = df.select(reason.alias("reason")).agg(
            F.count(F.lit(1)).alias("n_rows"), F.count("reason").alias("n_rejected")
        ).select(F.lit(name).alias("table_name"), "n_rows", "n_rejected")
        out = counts if out is None else out.unionByName(counts)
    return out


def quarantine(tables) -> dict[str, DataFrame]:
    """Rejected rows of each checked table, as JSON text with their reason."""
    out = {}
    for name, (df, reason) in rejection_reasons(tables).items():
        out[name] = df.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
            F.lit(name).alias("table_name"), "reason", F.to_json(F.struct(*df.columns)).alias("row")
        )
    return out


def accepted(tables, name: str) -> DataFrame:
    df, reason = rejection_reasons(tables)[name]
    return df.filter(reason.isNull())


def lead_outcomes(
    call_leads: DataFrame,
    form_leads: DataFrame,
    customer_phones: DataFrame,
    customer_emails: DataFrame,
    sale_phones: DataFrame,
    sale_emails: DataFrame,
) -> DataFrame:
    """Every lead with whether it converts and whether it came too late.

    Columns: er_id, lead_id, attribution_method, lead_ts, client_id, matched (0/1),
    reached_before (0/1).  For every (tenant, key) the latest conversion day is
    computed once (an aggregate, so shared keys do not multiply rows).  A lead is
    matched when some key of it reaches a conversion on or after its day, and too late
    when its keys reach only earlier conversions.
    """
    def latest(df: DataFrame, kind: str, key: str, day: str) -> DataFrame:
        return df.select("er_id", F.lit(kind).alias("kind"), F.col(key).alias("key"), F.col(day).alias("day"))

    targets = (
        latest(customer_phones, "phone", "phone", "first_invoice_date")
        .unionByName(latest(customer_emails, "email", "email", "first_invoice_date"))
        .unionByName(latest(sale_phones, "phone", "phone", "sale_date"))
        .unionByName(latest(sale_emails, "email", "email", "sale_date"))
        .groupBy("er_id", "kind", "key").agg(F.max("day").alias("latest_day"))
    )
    calls = call_leads.select(
        "er_id", "lead_id", F.lit("Phone").alias("attribution_method"), "lead_ts", "client_id",
        F.lit("phone").alias("kind"), F.col("caller").alias("key"),
    )
    forms = form_leads.select(
        "er_id", "lead_id", "attribution_method", "lead_ts", "client_id",
        F.explode(F.array(
            F.struct(F.lit("phone").alias("kind"), F.col("phone").alias("key")),
            F.struct(F.lit("email").alias("kind"), F.col("email").alias("key")),
        )).alias("k"),
    ).select("er_id", "lead_id", "attribution_method", "lead_ts", "client_id", "k.kind", "k.key")
    reached = calls.unionByName(forms).join(targets, ["er_id", "kind", "key"], "left")
    day = F.to_date("lead_ts")
    return reached.groupBy("er_id", "lead_id", "attribution_method").agg(
        F.min("lead_ts").alias("lead_ts"),
        F.min("client_id").alias("client_id"),
        F.max(F.when(F.col("latest_day") >= day, 1).otherwise(0)).alias("matched"),
        F.max(F.when(F.col("latest_day") < day, 1).otherwise(0)).alias("reached_before"),
    )


def lead_match_rate(outcomes: DataFrame) -> DataFrame:
    """Leads per tenant, month and method; how many convert, and how many came too late."""
    return outcomes.groupBy("er_id", month_start(F.col("lead_ts")).alias("month"), "attribution_method").agg(
        F.count(F.lit(1)).alias("n_leads"),
        F.sum("matched").cast("bigint").alias("n_matched"),
        F.sum(F.when((F.col("matched") == 0) & (F.col("reached_before") == 1), 1).otherwise(0))
        .cast("bigint").alias("n_too_late"),
    )


def lead_funnel_by_channel(outcomes: DataFrame, touch: DataFrame) -> DataFrame:
    """Leads and converting leads per tenant, lead month, the visitor's last-touch
    channel (NULL when the visitor is unknown) and method, with the conversion rate.

    It shows which channels bring leads that convert, including leads that never do,
    which the return report cannot show because it starts from conversions.
    """
    labels = touch.select(F.col("client_id").alias("visitor"), "last_touch")
    labelled = outcomes.join(labels, visitor_key(F.col("client_id"), F.col("lead_ts")) == F.col("visitor"), "left")
    grouped = labelled.groupBy(
        "er_id", month_start(F.col("lead_ts")).alias("month"), "last_touch", "attribution_method"
    ).agg(F.count(F.lit(1)).alias("n_leads"), F.sum("matched").cast("bigint").alias("n_converted"))
    return grouped.withColumn("conversion_rate", F.col("n_converted") / F.col("n_leads"))


def distinct_visitors_approx(labelled: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct visitors and exact sessions per UTC month and session channel."""
    rows = labelled.filter(F.col("start_time").isNotNull())
    return rows.groupBy(F.trunc(F.to_date("start_time"), "month").alias("month"), "session_channel").agg(
        F.approx_count_distinct("client_id", rsd).alias("visitors"), F.count(F.lit(1)).alias("sessions")
    )
