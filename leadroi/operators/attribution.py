"""Visitor channels, last touch, conversions and their attribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadroi.functions import channels
from leadroi.functions.text import visitor_key
from leadroi.functions.timeutil import epoch_micros, month_start, to_utc
from leadroi.settings import Settings

CONVERSION = ["er_id", "client_id", "attribution_method", "revenue", "lead_ts", "month"]


def session_channels(sessions: DataFrame) -> DataFrame:
    """Every session with its session channel (rule set S) and last-touch label (L)."""
    f = channels.Fields(F.col("source"), F.col("medium"), channel=F.col("channel"))
    return sessions.select(
        F.col("google_client_id").alias("client_id"),
        "start_time",
        channels.classify(channels.SESSION, f).alias("session_channel"),
        channels.classify(channels.LAST_TOUCH, f).alias("last_touch"),
    )


def _label_rank(label: Column, rules) -> Column:
    """Position of a label in sorted order, so 'smallest label' can be a number."""
    out = None
    for i, name in enumerate(channels.labels(rules)):
        out = F.when(label == name, F.lit(i)) if out is None else out.when(label == name, F.lit(i))
    return out.otherwise(F.lit(len(channels.labels(rules))))


# Low bits of a packed ordering key that hold the label's rank.
RANK_SLOTS = 16
OPEN_ENDED = 1 << 62


def _packed_latest(start: Column, label: Column, rules) -> Column:
    """One long ordering sessions by (NULL start first, latest start, smallest label).

    ``max`` of it picks a group's latest session as a fixed-width hash aggregate,
    instead of sorting structs.  Starts are microseconds since 1970, far below 2^58.
    """
    rank = _label_rank(label, rules)
    base = F.when(start.isNull(), F.lit(OPEN_ENDED)).otherwise(epoch_micros(start) * RANK_SLOTS)
    return base + (F.lit(RANK_SLOTS - 1) - rank)


def _label_of(packed: Column, rules) -> Column:
    rank = F.lit(RANK_SLOTS - 1) - F.pmod(packed, F.lit(RANK_SLOTS))
    names = channels.labels(rules)
    out = None
    for i, name in enumerate(names):
        out = F.when(rank == i, F.lit(name)) if out is None else out.when(rank == i, F.lit(name))
    return out


def last_touch(labelled: DataFrame) -> DataFrame:
    """(client_id, start_time, last_touch): each visitor's latest session ever.

    A NULL start time counts as the latest; ties go to the smallest label.  Computed
    with hash aggregates (a packed long key and max start time), so the crawler cookie
    holding a tenth of all sessions is reduced map-side rather than sorted in one task.
    """
    packed = _packed_latest(F.col("start_time"), F.col("last_touch"), channels.LAST_TOUCH)
    best = labelled.groupBy("client_id").agg(
        F.max(packed).alias("_k"),
        F.max("start_time").alias("_latest"),
        F.max(F.col("start_time").isNull()).alias("_open"),
    )
    return best.select(
        "client_id",
        F.when(~F.col("_open"), F.col("_latest")).alias("start_time"),
        _label_of(F.col("_k"), channels.LAST_TOUCH).alias("last_touch"),
    )


def conversions(contact_revenue: DataFrame, first_sales: DataFrame) -> DataFrame:
    """Ledger and upload conversions stacked, booked to the lead's local month."""
    def shape(df: DataFrame) -> DataFrame:
        return df.select(
            "er_id", "client_id", "attribution_method",
            F.col("revenue").cast("decimal(38,2)").alias("revenue"),
            "lead_ts", month_start(F.col("lead_ts")).alias("month"),
        )
    return shape(contact_revenue).unionByName(shape(first_sales))


def attributed_conversions(conv: DataFrame, touch: DataFrame) -> DataFrame:
    """Each conversion plus the last-touch label of its visitor (NULL if unknown)."""
    t = touch.select(F.col("client_id").alias("visitor"), "last_touch")
    return conv.join(t, visitor_key(F.col("client_id"), F.col("lead_ts")) == F.col("visitor"), "left").select(*CONVERSION, "last_touch")


def attributed_conversions_asof(
    conv: DataFrame, labelled: DataFrame, settings: Settings, bucket: str = "hour"
) -> DataFrame:
    """Each conversion plus the session channel of the visitor's latest session at or
    before the lead instant (ties: smallest label; NULL start times ignored).

    An as-of join in two levels, so no visitor's whole history is sorted in one task
    and no session-conversion pairs are listed:

    1. Sessions and conversions are interleaved per (visitor, time bucket) with a
       window; a conversion takes the last session label before it in its bucket.
    2. Conversions that found none look up the last session of the latest earlier
       bucket, from per-bucket summaries (one row per visitor and bucket, made by
       a partially aggregated max).  Needy conversions are first reduced to distinct
       (visitor, bucket), so this window holds at most two rows per bucket.

    Conversion rows travel through the first window inside one struct column, so the
    conversions are computed once; the second use of the window's input is a reused
    shuffle.
    """
    rules = channels.SESSION
    rank = _label_rank(F.col("session_channel"), rules)
    sessions = labelled.filter(F.col("start_time").isNotNull()).select(
        "client_id", F.col("start_time").alias("_t"), F.lit(0).alias("_kind"), (-rank).alias("_r"),
        F.col("session_channel").alias("_label"), F.lit(None).cast(_row_type(conv)).alias("_row"),
    )
    conversions = conv.select(
        "client_id", to_utc(F.col("lead_ts"), settings.time_zone).alias("_t"), F.lit(1).alias("_kind"),
        F.lit(0).alias("_r"), F.lit(None).cast("string").alias("_label"), F.struct(*conv.columns).alias("_row"),
    )
    # Few visitors convert; the windows only need their sessions.
    visitors = conv.select("client_id").filter(F.col("client_id").isNotNull()).distinct()
    sessions = sessions.join(visitors, "client_id", "left_semi")
    events = sessions.unionByName(conversions).withColumn("_b", F.date_trunc(bucket, "_t"))
    w1 = (
        Window.partitionBy("client_id", "_b")
        .orderBy("_t", "_kind", "_r")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    level1 = (
        events.withColumn("_found", F.last("_label", ignorenulls=True).over(w1))
        .filter(F.col("_kind") == 1)
        .select("client_id", "_b", "_found", "_row")
    )
    summary = (
        sessions.withColumn("_b", F.date_trunc(bucket, "_t"))
        .groupBy("client_id", "_b")
        .agg(F.max(_packed_latest(F.col("_t"), F.col("_label"), rules)).alias("_m"))
        .select("client_id", "_b", _label_of(F.col("_m"), rules).alias("_label"), F.lit(1).alias("_kind"))
    )
    needy = level1.filter(F.col("_found").isNull() & F.col("client_id").isNotNull()).select("client_id", "_b")
    w2 = (
        Window.partitionBy("client_id")
        .orderBy("_b", "_kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    level2 = (
        needy.distinct()
        .select("client_id", "_b", F.lit(None).cast("string").alias("_label"), F.lit(0).alias("_kind"))
        .unionByName(summary)
        .withColumn("_earlier", F.last("_label", ignorenulls=True).over(w2))
        .filter(F.col("_kind") == 0)
        .select("client_id", "_b", "_earlier")
    )
    found = level1.join(level2, ["client_id", "_b"], "left")
    return found.select(
        *[F.col(f"_row.{c}").alias(c) for c in CONVERSION], F.coalesce("_found", "_earlier").alias("last_touch")
    )


def _row_type(df: DataFrame) -> str:
    return "struct<" + ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in df.schema.fields) + ">"
