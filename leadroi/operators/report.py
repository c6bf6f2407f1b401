"""The channel return report and the analyses built on conversions and cost."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT = [
    "er_id", "last_touch", "attribution_method", "revenue", "n_rows", "cost", "roi",
    "distinct_businesses", "distinct_customers",
]


def _report(attributed: DataFrame, monthly_cost: DataFrame, by_month: bool) -> DataFrame:
    cost = monthly_cost.select(
        "er_id", "month", F.col("internal_channel").alias("last_touch"), F.col("cost")
    )
    joined = attributed.join(cost, ["er_id", "month", "last_touch"], "left")
    keys = (["month"] if by_month else []) + ["er_id", "last_touch", "attribution_method"]
    grouped = joined.groupBy(*keys).agg(
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.count(F.lit(1)).alias("n_rows"),
        F.first("cost").alias("cost"),
        F.lit(1).cast("long").alias("distinct_businesses"),  # er_id is a grouping key
        F.count_distinct("client_id").alias("distinct_customers"),
    )
    roi = F.when(F.col("cost") != 0, F.col("revenue").cast("double") / F.col("cost"))
    return grouped.select(*keys[:-3], *REPORT[:6], roi.alias("roi"), *REPORT[7:])


def channel_roi_report(attributed: DataFrame, monthly_cost: DataFrame, month: dt.date) -> DataFrame:
    """Revenue, conversions, channel cost and return per tenant, last touch and method.

    Only the report filters on the month: ranking and revenue used all history.  A
    channel's whole monthly cost is shown on each method row (not summed), and a zero
    or missing cost gives a NULL return.  The month filter is applied to both inputs
    before the join, so cost is read for one month only.
    """
    m = F.lit(month.replace(day=1)).cast("date")
    a = attributed.filter(F.col("month") == m)
    c = monthly_cost.filter(F.col("month") == m)
    return _report(a, c, by_month=False).orderBy("er_id")


def roi_report_all_months(attributed: DataFrame, monthly_cost: DataFrame) -> DataFrame:
    """The report for every lead month at once, month as the first key."""
    return _report(attributed, monthly_cost, by_month=True)


def channel_spend_vs_conversions(attributed: DataFrame, monthly_cost: DataFrame) -> DataFrame:
    """Cost, conversions and revenue per tenant, channel and month, spend-only channels included."""
    conv = (
        attributed.filter(F.col("last_touch").isNotNull())
        .groupBy("er_id", F.col("last_touch").alias("channel"), "month")
        .agg(F.count(F.lit(1)).alias("n_conversions"), F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
    )
    cost = monthly_cost.select("er_id", F.col("internal_channel").alias("channel"), "month", "cost")
    both = cost.join(conv, ["er_id", "channel", "month"], "full")
    n = F.coalesce(F.col("n_conversions"), F.lit(0))
    per = F.when(n > 0, F.col("cost") / n)
    return both.select(
        "er_id", "channel", "month", "cost", n.alias("n_conversions"), "revenue", per.alias("cost_per_conversion")
    )


def channel_cost_per_click(ledger: DataFrame) -> DataFrame:
    """Monthly clicks or sessions, cost and cost per click per tenant and channel."""
    g = ledger.groupBy("er_id", "internal_channel", F.trunc("date", "month").alias("month")).agg(
        F.sum("sessions_clicks").alias("clicks"), F.sum("cost").alias("cost")
    )
    cpc = F.when(F.col("clicks") != 0, F.col("cost") / F.col("clicks"))
    return g.select("er_id", "internal_channel", "month", "clicks", "cost", cpc.alias("cost_per_click"))


def unattributed_conversions(attributed: DataFrame) -> DataFrame:
    """Conversions and revenue per tenant and month that have no known visitor channel."""
    none = F.col("last_touch").isNull()
    return attributed.groupBy("er_id", "month").agg(
        F.count(F.lit(1)).alias("n_conversions"),
        F.count(F.when(none, 1)).alias("n_unattributed"),
        F.sum(F.when(none, F.col("revenue"))).cast("decimal(38,2)").alias("revenue_unattributed"),
    )


def lead_lag_population(contact_revenue: DataFrame, first_sales: DataFrame) -> DataFrame:
    cols = ["er_id", "attribution_method", "days_lead_to_sale"]
    return contact_revenue.select(*cols).unionByName(first_sales.select(*cols))


def lead_lag_distribution(population: DataFrame) -> DataFrame:
    """Exact count of conversions per tenant, method and days from lead to conversion."""
    return population.groupBy("er_id", "attribution_method", "days_lead_to_sale").agg(
        F.count(F.lit(1)).alias("n_conversions")
    )


def lead_lag_quantiles_approx(population: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of days to conversion per tenant and method.

    ``percentile_approx`` keeps a bounded summary per group (rank error about n /
    accuracy) and always returns an observed value.
    """
    q = F.percentile_approx("days_lead_to_sale", [0.5, 0.9], accuracy)
    return population.groupBy("er_id", "attribution_method").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "er_id", "attribution_method", "n",
        F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"),
    )


def campaign_monthly_cost(ledger: DataFrame) -> DataFrame:
    """Monthly clicks, cost and cost per click per tenant, channel and campaign.

    The campaign view of the ledger, for checking which campaigns carry a channel's
    cost; analytics rows name the channel as their campaign.
    """
    g = ledger.groupBy(
        "er_id", "internal_channel", "campaign", "campaign_id", F.trunc("date", "month").alias("month")
    ).agg(F.sum("sessions_clicks").alias("clicks"), F.sum("cost").alias("cost"))
    cpc = F.when(F.col("clicks") != 0, F.col("cost") / F.col("clicks"))
    return g.select("er_id", "internal_channel", "campaign", "campaign_id", "month", "clicks", "cost",
                    cpc.alias("cost_per_click"))


def cost_per_lead(calls: DataFrame, forms: DataFrame, touch: DataFrame, monthly_cost: DataFrame) -> DataFrame:
    """Leads, cost and cost per lead of each tenant, month and channel that has either.

    A lead counts once, whether or not it ever buys, under its visitor's last-touch channel; the leads
    of unknown visitors make up the NULL channel.
    """
    lead = ["er_id", "lead_id", "attribution_method"]
    rows = calls.select("er_id", "lead_id", F.lit("Phone").alias("attribution_method"), "lead_ts", "client_id").union(forms.select(*lead, "lead_ts", "client_id"))
    leads = rows.groupBy(*lead).agg(F.min(F.struct("lead_ts", "client_id")).alias("first")).select("er_id", "first.*")
    keys = ["er_id", F.trunc("lead_ts", "month").alias("month")]
    # Counted for each visitor before the look-up, which NULL visitors don't take part in.
    counted = leads.groupBy(*keys, "client_id").agg(F.count("*").alias("n"))
    known = counted.filter("client_id is not null").join(touch.select("client_id", F.col("last_touch").alias("channel")), "client_id", "left")
    none = F.lit(None)
    parts = [
        known.select("er_id", "month", "channel", "n", none.cast("double").alias("cost")),
        counted.filter("client_id is null").select("er_id", "month", none.cast("string"), "n", none.cast("double")),
        monthly_cost.select("er_id", "month", "internal_channel", F.lit(0).cast("long"), F.col("cost").cast("double")),
    ]
    both = parts[0].union(parts[1]).union(parts[2]).groupBy("er_id", "month", "channel").agg(F.sum("n").alias("n_leads"), F.sum("cost").alias("cost"))
    return both.withColumn("cost_per_lead", F.when(F.col("n_leads") > 0, F.col("cost") / F.col("n_leads")))
