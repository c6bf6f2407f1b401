"""Conversions credited to all channels of a visitor, or to the campaign of the last paid click."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadroi.functions import channels, text
from leadroi.functions.ranking import first_per_group, nulls_last
from leadroi.functions.timeutil import epoch_micros, to_local
from leadroi.operators.attribution import session_channels
from leadroi.settings import Settings


def sessions_before(leads: DataFrame, sessions: DataFrame, settings: Settings) -> DataFrame:
    """(client_id, lead_ts, counts): sessions of a visitor up to each lead time, as an array with one count for each channel.

    Running counts, in two levels, so that neither pairs of sessions and leads are listed nor a
    visitor's whole history is ordered in one task: within each hour, and over the hours before.  A
    visitor has as many hours as the data span, however many sessions there are.  Sessions that are equal in all
    columns count once, and those without a start time don't count.
    """
    names = channels.labels(channels.SESSION)
    points = leads.filter("client_id is not null").select("client_id", "lead_ts").distinct()
    visitors = points.select(F.col("client_id").alias("google_client_id")).distinct()
    seen = session_channels(sessions.filter("start_time is not null").join(visitors, "google_client_id", "left_semi").distinct())
    seen = seen.select("client_id", to_local(F.col("start_time"), settings.time_zone).alias("time"), "session_channel")
    counts = [F.count(F.when(F.col("session_channel") == name, 1)).alias(f"n{i}") for i, name in enumerate(names)]
    seen = seen.groupBy("client_id", "time").agg(*counts)
    none = [F.lit(0).cast("long").alias(f"n{i}") for i in range(len(names))]

    def running(rows: DataFrame, points: DataFrame, group: list[str], time: str, inclusive: bool) -> DataFrame:
        """The points, with the sums of all rows of their group up to or before their time."""
        both = rows.select(*group, time, F.lit(0 if inclusive else 1).alias("turn"), F.lit(False).alias("asks"), *[f"n{i}" for i in range(len(names))])
        both = both.union(points.select(*group, time, F.lit(1 if inclusive else 0), F.lit(True), *none))
        up_to = Window.partitionBy(*group).orderBy(time, "turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        sums = F.array(*[F.sum(f"n{i}").over(up_to) for i in range(len(names))])
        return both.withColumn("counts", sums).filter("asks").select(*group, time, "counts")

    hour = F.date_trunc("hour", "time").cast("timestamp_ntz").alias("hour")
    asked = points.select("client_id", F.col("lead_ts").alias("time")).select("*", hour)
    within = running(seen.select("*", hour), asked, ["client_id", "hour"], "time", inclusive=True)
    hourly = seen.groupBy("client_id", hour).agg(*[F.sum(f"n{i}").alias(f"n{i}") for i in range(len(names))])
    earlier = running(hourly, asked.select("client_id", "hour").distinct(), ["client_id"], "hour", inclusive=False)
    both = within.join(earlier.withColumnRenamed("counts", "earlier"), ["client_id", "hour"])
    return both.select("client_id", F.col("time").alias("lead_ts"), F.zip_with("counts", "earlier", lambda a, b: a + b).alias("counts"))


def multi_touch_revenue(conversions: DataFrame, sessions: DataFrame, monthly_cost: DataFrame, settings: Settings) -> DataFrame:
    """Conversions and revenue of each tenant, month and channel, shared equally among the visitor's sessions up to the lead.

    A conversion without such a session goes whole to the NULL channel.  Cost is the channel's of that month.
    """
    names = F.array(*[F.lit(name) for name in channels.labels(channels.SESSION)])
    keys = ["er_id", "month", "client_id", "lead_ts"]
    leads = conversions.groupBy(*keys).agg(F.count("*").alias("n"), F.sum("revenue").alias("revenue"))
    known = leads.filter("client_id is not null").join(sessions_before(leads, sessions, settings), ["client_id", "lead_ts"], "left")
    total = F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x)
    shares = F.transform("counts", lambda x, i: F.struct(F.get(names, i).alias("channel"), (x / total).alias("share")))
    whole = F.array(F.struct(F.lit(None).cast("string").alias("channel"), F.lit(1.0).alias("share")))
    split = F.when(total > 0, F.filter(shares, lambda s: s["share"] > 0)).otherwise(whole)
    columns = ["er_id", "month", "n", "revenue"]
    shared = known.select(*columns, F.explode(split).alias("s")).union(leads.filter("client_id is null").select(*columns, F.explode(whole)))
    shared = shared.groupBy("er_id", "month", F.col("s.channel").alias("channel")).agg(
        F.sum(F.col("n") * F.col("s.share")).alias("n_conversions"), F.sum(F.col("revenue").cast("double") * F.col("s.share")).alias("revenue")
    )
    cost = monthly_cost.select("er_id", "month", F.col("internal_channel").alias("channel"), F.col("cost").cast("double").alias("cost"))
    return shared.join(cost, ["er_id", "month", "channel"], "left").select(
        "er_id", "month", "channel", "n_conversions", "revenue", "cost", F.when(F.col("cost") != 0, F.col("revenue") / F.col("cost")).alias("roi")
    )


def last_paid_clicks(clicks: DataFrame) -> DataFrame:
    """(ga_id, client_id, campaign_id): the latest click of each visitor on each site; of equally late ones the smallest campaign."""
    known = clicks.filter("google_client_id is not null").select(F.col("idProfile").alias("ga_id"), F.col("google_client_id").alias("client_id"), "click_time", "campaign_id")
    order = [F.col("click_time").isNull(), -epoch_micros(F.col("click_time")), *nulls_last(F.col("campaign_id"))]
    return first_per_group(known, ["ga_id", "client_id"], order, ["campaign_id"])


def campaign_roi_report(conversions: DataFrame, tenants: DataFrame, clicks: DataFrame, ad_cost: DataFrame) -> DataFrame:
    """Revenue, conversions, cost and return of each tenant, month and campaign, by the visitor's last paid click on the tenant's site.

    ad_cost holds the daily cost rows of the ad platforms.  Conversions without a click make up the NULL campaign.
    """
    keys = ["er_id", "month", "client_id"]
    grouped = conversions.groupBy(*keys).agg(F.count("*").alias("n"), F.sum("revenue").alias("revenue"))
    sites = tenants.select("er_id", "ga_id")
    known = grouped.filter("client_id is not null").join(sites, "er_id", "left").join(last_paid_clicks(clicks), ["ga_id", "client_id"], "left")
    columns = ["er_id", "month", "n", "revenue"]
    credited = known.select(*columns, "campaign_id").union(grouped.filter("client_id is null").select(*columns, F.lit(None).cast("string")))
    credited = credited.groupBy("er_id", "month", "campaign_id").agg(
        F.sum("n").alias("n_conversions"), F.sum("revenue").cast("decimal(38,2)").alias("revenue")
    )
    spent = ad_cost.groupBy("er_id", F.trunc("date", "month").alias("month"), F.col("campaign_id").cast("string").alias("campaign_id")).agg(
        F.sum(F.col("cost").cast("double")).alias("cost"), F.min("campaign").alias("campaign")
    )
    return credited.join(spent, ["er_id", "month", "campaign_id"], "left").select(
        "er_id", "month", "campaign_id", "campaign", "n_conversions", "revenue", "cost",
        F.when(F.col("cost") != 0, F.col("revenue").cast("double") / F.col("cost")).alias("roi"),
    )


def last_clicks_before(leads: DataFrame, tenants: DataFrame, clicks: DataFrame, settings: Settings) -> DataFrame:
    """(er_id, visitor, lead_ts, click_id, campaign_id): the visitor's latest click on the tenant's site up to each lead time.

    leads has er_id, visitor and lead_ts.  Of equally late clicks the smallest click_id counts.  The running
    latest click is looked up within each hour, and over the hours before where that finds none.
    """
    points = leads.filter("visitor is not null").select("er_id", "visitor", F.col("lead_ts").alias("time")).distinct()
    sites = tenants.select("er_id", F.col("ga_id").alias("idProfile"))
    made = clicks.join(sites, "idProfile").withColumnRenamed("google_client_id", "visitor")
    made = made.join(points.select("er_id", "visitor").distinct(), ["er_id", "visitor"], "left_semi")
    made = made.select("er_id", "visitor", to_local(F.col("click_time"), settings.time_zone).alias("time"), "click_id", "campaign_id")
    # The greatest of these structs is the click that counts.
    click = F.struct("time", (-F.col("click_id")).alias("rank"), "campaign_id").alias("click")
    hour = F.date_trunc("hour", "time").cast("timestamp_ntz").alias("hour")
    made, asked = made.select("er_id", "visitor", "time", hour, click), points.select("*", hour)

    def latest(rows: DataFrame, points: DataFrame, group: list[str], time: str) -> DataFrame:
        """The points, with the greatest click of their group up to their time."""
        none = F.lit(None).cast(rows.schema["click"].dataType)
        both = rows.select(*group, time, "click", F.lit(False).alias("asks")).union(points.select(*group, time, none, F.lit(True)))
        up_to = Window.partitionBy(*group).orderBy(time).rangeBetween(Window.unboundedPreceding, Window.currentRow)
        return both.withColumn("click", F.max("click").over(up_to)).filter("asks").drop("asks")

    within = latest(made, asked, ["er_id", "visitor", "hour"], "time")
    hourly = made.groupBy("er_id", "visitor", (F.col("hour") + F.expr("interval 1 hour")).alias("hour")).agg(F.max("click").alias("click"))
    earlier = latest(hourly, asked.select("er_id", "visitor", "hour").distinct(), ["er_id", "visitor"], "hour").withColumnRenamed("click", "earlier")
    found = within.join(earlier, ["er_id", "visitor", "hour"]).withColumn("click", F.coalesce("click", "earlier")).filter("click is not null")
    return found.select("er_id", "visitor", F.col("time").alias("lead_ts"), (-F.col("click.rank")).alias("click_id"), "click.campaign_id")


def clicked_conversions(
    customers: DataFrame, sales: DataFrame, tenants: DataFrame, clicks: DataFrame, campaigns: DataFrame, settings: Settings
) -> DataFrame:
    """Conversions with the ad click that brought them and its platform; those without a click are left out.

    campaigns holds (campaign_id, platform, rank); of several platforms with the same campaign id the one
    with the lowest rank counts.
    """
    def shape(rows: DataFrame, source: str, name: str) -> DataFrame:
        visitor = text.strip_client_prefix(F.col("client_id")).alias("visitor")
        return rows.select("er_id", F.lit(source).alias("source"), F.col(name).alias("conversion_id"), visitor, "lead_ts", F.col("revenue").cast("decimal(38,2)").alias("revenue"))

    conversions = shape(customers, "customer", "contact_id").union(shape(sales, "sale", "sale_id"))
    clicked = conversions.join(last_clicks_before(conversions, tenants, clicks, settings), ["er_id", "visitor", "lead_ts"])
    platforms = campaigns.groupBy("campaign_id").agg(F.min_by("platform", "rank").alias("platform"))
    return clicked.join(platforms, "campaign_id", "left").select("er_id", "source", "conversion_id", "platform", "click_id", "lead_ts", "revenue")
