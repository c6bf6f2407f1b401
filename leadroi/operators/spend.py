"""Spend: ad feeds, analytics traffic and retainers merged into one daily cost ledger.

Every cost is the platform amount divided by ``Settings.cost_divisor`` (0.75), the
mark-up the agency bills on media.  Tenant dimensions are joined on equality so that
Spark can broadcast them when small and shuffle otherwise (adaptive execution decides
on measured sizes).
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadroi.functions import channels
from leadroi.functions.timeutil import yyyymmdd
from leadroi.settings import Settings

DAILY_COST = ["er_id", "date", "internal_channel", "campaign", "campaign_id", "sessions_clicks", "cost"]


def money(amount, divisor: float, settings: Settings):
    """``amount / divisor`` as double."""
    return amount.cast("double") / F.lit(divisor)
FINAL = "final"
WINDOW = "window"
# Search-ads channel types kept, and their internal channel names.
GOOGLE_CHANNELS = {"SEARCH": "Google Ads", "DISPLAY": "Display", "SHOPPING": "Shopping"}


def feed_union(final: DataFrame, window: DataFrame) -> DataFrame:
    """Recent rows appended to settled rows, overlap kept."""
    return final.unionByName(window)


def settle(feed: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the 'final' rows of a key when there are any, else its 'window' rows.

    A left anti-join removes the recent rows whose key the settled feed already has,
    so every key counts from one feed only.  Applying it twice changes nothing.
    """
    final = feed.filter(F.col("feed") == FINAL)
    recent = feed.filter(F.col("feed") != FINAL)
    return final.unionByName(recent.join(final.select(*keys).distinct(), keys, "left_anti"))


def google_daily_cost(gads: DataFrame, tenants: DataFrame, settings: Settings) -> DataFrame:
    """Search-ads clicks and cost per tenant, day, channel and campaign."""
    feed = gads
    if settings.corrected:
        feed = settle(gads, ["customerId", "campaignId", "segmentsDate"])
    kind = F.col("campaignAdvertisingChannelType")
    label = None
    for raw, name in GOOGLE_CHANNELS.items():
        label = F.when(kind == raw, name) if label is None else label.when(kind == raw, name)
    rows = feed.filter(kind.isin(*GOOGLE_CHANNELS)).join(
        tenants.select("er_id", F.col("aw_id").alias("customerId")), "customerId"
    )
    grouped = rows.groupBy(
        "er_id",
        F.col("segmentsDate").alias("date"),
        label.alias("internal_channel"),
        F.col("campaignName").alias("campaign"),
        F.col("campaignId").cast("string").alias("campaign_id"),
    ).agg(F.sum("metricsClicks").alias("sessions_clicks"), F.sum("metricsCostMicros").alias("micros"))
    cost = money(F.col("micros"), 1_000_000 * settings.cost_divisor, settings)
    return grouped.select(*DAILY_COST[:-1], cost.alias("cost"))


def facebook_daily_cost(fb: DataFrame, tenants: DataFrame, settings: Settings) -> DataFrame:
    """Social-ads clicks and cost per tenant, day and campaign.

    Repeated campaign-day rows are common and some carry bad values, so clicks and
    spend each take the group's most frequent value (lowest on ties, NULLs ignored).
    """
    rows = fb.withColumn("fa_ppc_id", F.replace(F.col("ex_account_id"), F.lit("act_"), F.lit(""))).join(
        tenants.select("er_id", "fa_ppc_id"), "fa_ppc_id"
    )
    grouped = rows.groupBy(
        "er_id",
        F.col("date_start").alias("date"),
        F.lit("Facebook Ads").alias("internal_channel"),
        F.col("campaign_name").alias("campaign"),
        F.col("campaign_id").cast("string").alias("campaign_id"),
    ).agg(F.mode("clicks", True).alias("sessions_clicks"), F.mode("spend", True).alias("spend"))
    cost = money(F.col("spend"), settings.cost_divisor, settings)
    return grouped.select(*DAILY_COST[:-1], cost.alias("cost"))


def li_date():
    """Calendar date from the three date parts; NULL when they do not form a real date."""
    text = F.format_string("%04d-%02d-%02d", "start_year", "start_month", "start_day")
    return F.try_to_date(text, "yyyy-MM-dd")


def linkedin_daily_cost(li: DataFrame, campaigns: DataFrame, tenants: DataFrame, settings: Settings) -> DataFrame:
    """Professional-network clicks and cost per tenant, day and campaign.

    Original rules: every row of both feeds is a stats row, and its cost is looked up from
    the settled feed only, so overlap days count their settled cost twice.
    Corrected: each campaign-day counts once (settled first) with its own cost.
    """
    parts = ["pivotValue", "start_year", "start_month", "start_day"]
    if settings.corrected:
        stats = settle(li, parts).select(*parts, "clicks", F.col("costInLocalCurrency").alias("looked_up"))
    else:
        cost_rows = li.filter(F.col("feed") == FINAL).select(*parts, F.col("costInLocalCurrency").alias("looked_up"))
        stats = li.select(*parts, "clicks").join(cost_rows, parts, "left")
    camp = campaigns.select(
        F.col("id").alias("campaign_num"),
        F.col("name").alias("campaign"),
        F.regexp_replace("account", "[^0-9]", "").alias("li_id"),
    )
    digits = F.regexp_replace("pivotValue", "[^0-9]", "").try_cast("decimal(38,0)")
    rows = (
        stats.withColumn("campaign_num", digits)
        .join(camp.withColumn("campaign_num", F.col("campaign_num").cast("decimal(38,0)")), "campaign_num")
        .join(tenants.select("er_id", "li_id"), "li_id")
    )
    grouped = rows.groupBy(
        "er_id",
        li_date().alias("date"),
        F.lit("LinkedIn").alias("internal_channel"),
        "campaign",
        F.col("campaign_num").cast("bigint").cast("string").alias("campaign_id"),
    ).agg(F.sum("clicks").alias("sessions_clicks"), F.sum("looked_up").alias("spend"))
    cost = money(F.col("spend"), settings.cost_divisor, settings)
    return grouped.select(*DAILY_COST[:-1], cost.alias("cost"))


def classify_traffic(ga: DataFrame, settings: Settings) -> DataFrame:
    """Analytics rows with date and internal_channel (rule set T)."""
    rules = channels.TRAFFIC_CORRECTED if settings.corrected else channels.TRAFFIC
    f = channels.Fields(F.col("source"), F.col("medium"), network=F.col("adDistributionNetwork"))
    return ga.select(
        "idProfile",
        yyyymmdd(F.col("dateHourMinute")).alias("date"),
        channels.classify(rules, f).alias("internal_channel"),
        "sessions",
        "medium",
    )


def daily_channel_sessions(ga: DataFrame, tenants: DataFrame, settings: Settings) -> DataFrame:
    """(er_id, date, internal_channel, sessions_clicks): classified sessions per day."""
    rows = classify_traffic(ga, settings).join(tenants.select("er_id", F.col("ga_id").alias("idProfile")), "idProfile")
    return rows.groupBy("er_id", "date", "internal_channel").agg(F.sum("sessions").alias("sessions_clicks"))


def monthly_retainer(invoices: DataFrame, agency_bridge: DataFrame, settings: Settings) -> DataFrame:
    """(er_id, month, amount): SEO retainers each tenant paid the agency.

    ``agency_bridge`` maps the tenant's contact id in the agency's books to er_id.
    """
    rows = invoices.filter(
        (F.col("uid") == settings.agency_uid)
        & F.col("ProductCode").isin(*settings.retainer_product_codes)
        & F.col("Status").isin("PAID", "AUTHORISED")
    ).join(agency_bridge.withColumnRenamed("external_id", "ContactID"), "ContactID")
    return rows.groupBy("er_id", F.trunc("Date", "month").alias("month")).agg(
        F.sum("TotalAmount").cast("decimal(38,2)").alias("amount")
    )


def organic_active_days(ga: DataFrame, tenants: DataFrame) -> DataFrame:
    """(er_id, month, days): days of each month with organic traffic."""
    rows = ga.filter(F.col("medium") == "organic").join(
        tenants.select("er_id", F.col("ga_id").alias("idProfile")), "idProfile"
    )
    day = yyyymmdd(F.col("dateHourMinute"))
    return (
        rows.select("er_id", day.alias("date"))
        .groupBy("er_id", F.trunc("date", "month").alias("month"))
        .agg(F.count_distinct("date").alias("days"))
    )


def retainer_daily_allocation(sessions: DataFrame, retainer: DataFrame, days: DataFrame,
                              settings: Settings | None = None) -> DataFrame:
    """Spread each month's retainer evenly over its organic days, on SEO rows only.

    The channel test sits in the join condition, so non-SEO rows stay with NULL cost.
    """
    s = sessions.withColumn("month", F.trunc("date", "month"))
    seo = F.col("internal_channel") == "SEO"
    r = retainer.withColumnRenamed("er_id", "r_er").withColumnRenamed("month", "r_month")
    d = days.withColumnRenamed("er_id", "d_er").withColumnRenamed("month", "d_month")
    joined = (
        s.join(r, (s["er_id"] == r["r_er"]) & (s["month"] == r["r_month"]) & seo, "left")
        .join(d, (s["er_id"] == d["d_er"]) & (s["month"] == d["d_month"]) & seo, "left")
    )
    cost = F.try_divide(F.col("amount").cast("double"), F.col("days").cast("double"))
    return joined.select(
        "er_id", "date", "internal_channel",
        F.col("internal_channel").alias("campaign"),
        F.col("internal_channel").alias("campaign_id"),
        "sessions_clicks", cost.alias("cost"),
    )


def analytics_fallback(allocation: DataFrame, tenants: DataFrame) -> DataFrame:
    """Analytics channel rows kept only where the tenant has no direct ad feed for them."""
    t = tenants.select("er_id", "aw_id", "fa_ppc_id", "li_id")
    ch = F.col("internal_channel")
    covered = (
        (ch.isin("Google Ads", "Display") & F.col("aw_id").isNotNull())
        | ((ch == "Facebook Ads") & F.col("fa_ppc_id").isNotNull())
        | ((ch == "LinkedIn") & F.col("li_id").isNotNull())
    )
    return allocation.join(t, "er_id").filter(~covered).select(*DAILY_COST).distinct()


def daily_cost_ledger(*parts: DataFrame) -> DataFrame:
    out = parts[0].select(*DAILY_COST)
    for p in parts[1:]:
        out = out.unionByName(p.select(*DAILY_COST))
    return out


def monthly_channel_cost(ledger: DataFrame) -> DataFrame:
    """(er_id, internal_channel, month, cost); NULL when every cost of the group is NULL."""
    return ledger.groupBy("er_id", "internal_channel", F.trunc("date", "month").alias("month")).agg(
        F.sum("cost").alias("cost")
    )
