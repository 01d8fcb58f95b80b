"""Daily traffic, growth of the device base and cheap fleet-scale estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.columns import utc_day
from footfall.operators.profiles import usable


def daily_footfall(roster: DataFrame) -> DataFrame:
    """Roster rows and distinct devices per UTC day."""
    per_device = (
        roster.where(F.col("time").isNotNull())
        .groupBy(utc_day("time").alias("day"), "client")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return per_device.groupBy("day").agg(
        F.sum("_n").cast("long").alias("roster_rows"),
        F.count("client").alias("devices"),
    )


def first_seen_daily(history: DataFrame) -> DataFrame:
    """Devices heard for the first time per UTC day, and the running total."""
    firsts = usable(history).groupBy("client").agg(F.min("time").alias("_first"))
    per_day = firsts.groupBy(utc_day("_first").alias("day")).agg(F.count(F.lit(1)).alias("new_devices"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select("day", "new_devices", F.sum("new_devices").over(running).cast("long").alias("cumulative_devices"))


def approx_daily_devices(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct devices per UTC day estimated with HyperLogLog++ (relative error about ``rsd``)."""
    return (
        usable(history)
        .groupBy(utc_day("time").alias("day"))
        .agg(F.approx_count_distinct("client", rsd).cast("double").alias("devices"))
    )


def approx_power_quantiles(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per sniffer: sample count and approximate 10th, 50th and 90th percentile of signal strength."""
    q = F.percentile_approx("power", [0.1, 0.5, 0.9], accuracy)
    return (
        history.where(F.col("power").isNotNull())
        .groupBy("sniffer")
        .agg(F.count(F.lit(1)).alias("samples"), q.alias("_q"))
        .select("sniffer", "samples", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))
    )


def approx_heavy_devices(history: DataFrame, share: float = 0.01, counters: int = 10000) -> DataFrame:
    """Every device holding at least ``share`` of all rows, with counts too high by at most 5 rows in ``counters``.

    One scan builds a frequency sketch of bounded size per partition; only those
    are shuffled. Estimates are never below the true count, so no device is missed.
    """
    total = history.count()
    known = history.where(F.col("client").isNotNull())
    top = known.agg(F.expr(f"approx_top_k(client, {int(2 / share)}, {counters})").alias("top"))
    rows = top.select(F.inline("top")).toDF("client", "samples")
    return rows.where(F.col("samples") >= share * total)
