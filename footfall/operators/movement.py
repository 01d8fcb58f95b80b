"""Visits per gateway: how full a shop gets, and where its visitors go next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.config import DEFAULT_THRESHOLDS, SECONDS_PER_DAY, Thresholds
from footfall.operators.profiles import usable
from footfall.operators.site_days import local_day
from footfall.operators.sites import on_gateways, sniffer_map
from footfall.operators.visits import device_visits


def site_visits(history: DataFrame, gateways: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """(gateway_id, client, visit_start, visit_end) of every visit, split per gateway and device."""
    rows = usable(history).select("sniffer", "client", "time", "power")
    at_site = on_gateways(rows, sniffer_map(gateways).drop("tenant"))
    visits = device_visits(at_site.withColumn("client", F.struct("gateway_id", "client")), th)
    return visits.select("client.gateway_id", "client.client", "visit_start", "visit_end")


def _midnight(day: Column) -> Column:
    """First Unix second of a local date in the row's time zone."""
    as_utc = F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY)
    return F.unix_seconds(F.to_utc_timestamp(as_utc, F.coalesce("time_zone", F.lit("UTC"))))


def site_peak_occupancy(
    history: DataFrame, gateways: DataFrame, zones: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """The most devices inside at once per gateway and local day, the first second of it, and for how many seconds.

    A device is inside from the first to the last second of its visit. Arrivals
    and departures are summed per second before they are put in order, so a
    task holds at most one row per second of a day.
    """
    days = F.sequence(local_day("visit_start", "time_zone"), local_day("visit_end", "time_zone"))
    inside = (
        site_visits(history, gateways, th)
        .join(zones.select("gateway_id", "time_zone"), "gateway_id", "left")
        .withColumn("day", F.explode(days))
        .select(
            "gateway_id",
            "day",
            F.greatest("visit_start", _midnight(F.col("day"))).alias("_from"),
            F.least(F.col("visit_end") + 1, _midnight(F.date_add("day", 1))).alias("_to"),
        )
    )
    steps = F.create_map("_from", F.lit(1), "_to", F.lit(-1))
    per_second = inside.select("gateway_id", "day", F.explode(steps).alias("second", "_step")).groupBy("gateway_id", "day", "second")
    in_order = Window.partitionBy("gateway_id", "day").orderBy("second")
    levels = per_second.agg(F.sum("_step").alias("_step")).select(
        "gateway_id",
        "day",
        "second",
        F.sum("_step").over(in_order).alias("devices"),
        (F.lead("second").over(in_order) - F.col("second")).alias("_lasts"),
    )
    per_level = levels.groupBy("gateway_id", "day", "devices").agg(F.min("second").alias("_start"), F.sum("_lasts").alias("_seconds"))
    top = F.max(F.struct("devices", "_start", "_seconds")).alias("_top")
    return per_level.groupBy("gateway_id", "day").agg(top).select(
        "gateway_id",
        "day",
        F.col("_top.devices").alias("peak_devices"),
        F.col("_top._start").alias("peak_start"),
        F.col("_top._seconds").alias("peak_seconds"),
    )


def _next_starts(visits: DataFrame) -> DataFrame:
    """(client, visit_end, next_start) for each end of a visit that another visit of the device follows.

    Days are put in order one by one and then joined by the first start of the
    next day that has any, so no task orders all visits of a busy device.
    """
    day = F.floor(F.col("time") / SECONDS_PER_DAY)
    ends = visits.select("client", F.col("visit_end").alias("time"), F.lit(None).cast("long").alias("_start"))
    starts = visits.select("client", F.col("visit_start").alias("time"), F.col("visit_start").alias("_start"))
    moments = ends.union(starts).groupBy("client", day.alias("_day"), "time").agg(F.max("_start").alias("_start"))
    # Latest first, so that the frame of later moments only ever grows.
    later = Window.partitionBy("client", "_day").orderBy(F.desc("time")).rowsBetween(Window.unboundedPreceding, -1)
    later_days = Window.partitionBy("client").orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    first = moments.groupBy("client", "_day").agg(F.min("_start").alias("_first")).select(
        "client", "_day", F.min("_first").over(later_days).alias("_later")
    )
    same_day = moments.select("client", "_day", F.col("time").alias("visit_end"), F.min("_start").over(later).alias("_same"))
    return same_day.join(first, ["client", "_day"]).select(
        "client", "visit_end", F.coalesce("_same", "_later").alias("next_start")
    ).where("next_start IS NOT NULL")


def visitor_flows(history: DataFrame, gateways: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Moves from each gateway to the gateway of the device's next visit, returns to the same one included.

    The next visit is the first to start after the end of a visit; if several start in that second, each counts.
    """
    visits = site_visits(history, gateways, th)
    left = visits.join(_next_starts(visits), ["client", "visit_end"]).select(
        "client", F.col("gateway_id").alias("from_gateway_id"), "next_start", (F.col("next_start") - F.col("visit_end")).alias("_gap")
    )
    entered = visits.select("client", F.col("visit_start").alias("next_start"), F.col("gateway_id").alias("to_gateway_id"))
    per_device = left.join(entered, ["client", "next_start"]).groupBy("from_gateway_id", "to_gateway_id", "client").agg(
        F.count(F.lit(1)).alias("_moves"), F.count_if(F.col("_gap") <= SECONDS_PER_DAY).alias("_soon"), F.sum("_gap").alias("_gap")
    )
    moves = F.sum("_moves")
    return per_device.groupBy("from_gateway_id", "to_gateway_id").agg(
        moves.alias("moves"),
        F.count(F.lit(1)).alias("devices"),
        F.sum("_soon").alias("moves_24h"),
        (F.sum("_gap") / moves).alias("avg_gap"),
    )
