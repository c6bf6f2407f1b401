"""What each channel contributes to sales, judged from the order in which visitors came through the channels."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadroi.functions.timeutil import to_local
from leadroi.operators.attribution import session_channels
from leadroi.settings import Settings

START, BOUGHT, LOST = "start", "bought", "lost"
VISITOR = ["er_id", "client_id"]


def lead_visitors(calls: DataFrame, forms: DataFrame, conversions: DataFrame) -> DataFrame:
    """(er_id, client_id, until, bought, revenue): visitors who became leads, and the time up to which their sessions count.

    That is the earliest lead that brought a conversion, or else the latest lead.
    """
    none = F.lit(None)
    leads = [df.select(*VISITOR, F.col("lead_ts").alias("lead"), none.cast("timestamp_ntz").alias("won"), F.lit(0).alias("n"), none.cast("decimal(38,2)").alias("revenue")) for df in (calls, forms)]
    won = conversions.select(*VISITOR, none.cast("timestamp_ntz").alias("lead"), F.col("lead_ts").alias("won"), F.lit(1).alias("n"), "revenue")
    rows = leads[0].union(leads[1]).union(won).filter("client_id is not null")
    return rows.groupBy(*VISITOR).agg(
        F.coalesce(F.min("won"), F.max("lead")).alias("until"), (F.max("n") == 1).alias("bought"), F.sum("revenue").cast("double").alias("revenue")
    )


def channel_steps(visitors: DataFrame, sessions: DataFrame, settings: Settings) -> tuple[DataFrame, DataFrame]:
    """Steps (er_id, origin, target, n) between channels on the visitors' paths, and the revenue of those who have a path.

    A path runs from the start through the channels of the visitor's sessions to "bought" or "lost".
    Steps are counted within each hour and between hours, so no visitor's whole history is ordered in
    one task.  Sessions that are equal in all columns count once.
    """
    known = sessions.filter("start_time is not null").join(visitors.select(F.col("client_id").alias("google_client_id")).distinct(), "google_client_id", "left_semi")
    seen = session_channels(known.distinct()).select("client_id", to_local(F.col("start_time"), settings.time_zone).alias("time"), F.col("session_channel").alias("channel"))
    seen = seen.join(visitors, "client_id").filter(F.col("time") <= F.col("until")).withColumn("hour", F.date_trunc("hour", "time"))
    following = F.lead("channel").over(Window.partitionBy(*VISITOR, "hour").orderBy("time", "channel"))
    within = seen.select("er_id", F.col("channel").alias("origin"), following.alias("target")).filter("target is not null")
    session = F.struct("time", "channel")
    hours = seen.groupBy(*VISITOR, "hour", "bought", "revenue").agg(F.min(session)["channel"].alias("first"), F.max(session)["channel"].alias("last"))
    in_order = Window.partitionBy(*VISITOR).orderBy("hour")
    end = F.when(F.col("bought"), BOUGHT).otherwise(LOST)
    hours = hours.select("er_id", "revenue", "first", "last", F.coalesce(F.lead("first").over(in_order), end).alias("next"), (F.row_number().over(in_order) == 1).alias("opens"))
    between = hours.select("er_id", F.col("last").alias("origin"), F.col("next").alias("target"))
    opening = hours.filter("opens").select("er_id", F.lit(START).alias("origin"), F.col("first").alias("target"))
    steps = within.union(between).union(opening).groupBy("er_id", "origin", "target").agg(F.count("*").alias("n"))
    return steps, hours.filter("opens").groupBy("er_id").agg(F.sum("revenue").alias("total"))


def _removal_effects(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Removal effects of tenants, from one row for each with all its steps between channels."""
    for rows in parts:
        out = []
        for er_id, steps in zip(rows["er_id"], rows["steps"]):
            names = sorted({s["origin"] for s in steps} - {START})
            place = {name: i for i, name in enumerate([*names, START, BOUGHT, LOST])}
            share = np.zeros((len(place), len(place)))
            for s in steps:
                share[place[s["origin"]], place[s["target"]]] = s["n"]
            k = len(names)
            share = share[: k + 1] / share[: k + 1].sum(axis=1, keepdims=True)

            def chance(removed: int | None = None) -> float:
                """Chance to get from the start to "bought" if all steps into the removed channel are lost."""
                onward = share[:, :k].copy()
                if removed is not None:
                    onward[:, removed] = 0
                bought = np.linalg.solve(np.eye(k) - onward[:k], share[:k, place[BOUGHT]])
                return float(onward[k] @ bought)

            if (whole := chance()) > 0:
                effects = [1 - chance(i) / whole for i in range(k)]
                out += [(er_id, name, x if x >= 1e-9 else 0.0) for name, x in zip(names, effects)]
        yield pd.DataFrame(out, columns=["er_id", "channel", "removal_effect"])


def channel_removal_effect(calls: DataFrame, forms: DataFrame, conversions: DataFrame, sessions: DataFrame, settings: Settings) -> DataFrame:
    """Share of its sales that a tenant would lose without a channel, and the revenue that this share stands for.

    Steps between channels have the probabilities with which the tenant's visitors took them.  Tenants
    none of whose visitors bought have no rows.
    """
    steps, revenue = channel_steps(lead_visitors(calls, forms, conversions), sessions, settings)
    # A tenant has at most one step for each pair of channel labels, of which there are about ten.
    chains = steps.groupBy("er_id").agg(F.collect_list(F.struct("origin", "target", "n")).alias("steps"))
    effects = chains.mapInPandas(_removal_effects, "er_id string, channel string, removal_effect double")
    share = F.col("removal_effect") / F.sum("removal_effect").over(Window.partitionBy("er_id"))
    shared = effects.withColumn("share", share).join(revenue, "er_id", "left")
    return shared.select("er_id", "channel", "removal_effect", "share", (F.col("share") * F.col("total")).alias("revenue"))
