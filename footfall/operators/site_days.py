"""Reports per gateway and local day, and how loyal each tenant's devices are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.config import DEFAULT_THRESHOLDS, SECONDS_PER_DAY, Thresholds
from footfall.functions.columns import utc_day
from footfall.operators.profiles import usable
from footfall.operators.sites import on_gateways, sniffer_map, tenant_sniffer_map
from footfall.operators.visits import device_visits


def local_day(seconds: str, zone: str) -> Column:
    """Calendar date of a Unix-seconds column in a time zone; UTC where the zone is NULL."""
    local = F.from_utc_timestamp(F.timestamp_seconds(seconds), F.coalesce(F.col(zone), F.lit("UTC")))
    return utc_day(F.unix_seconds(local))


def _heard_at(history: DataFrame, gateways: DataFrame) -> DataFrame:
    """(gateway_id, client, time, power) of every usable sample at every gateway that lists its sniffer."""
    rows = usable(history).select("sniffer", "client", "time", "power")
    return on_gateways(rows, sniffer_map(gateways).drop("tenant"))


def site_daily_report(
    history: DataFrame,
    gateways: DataFrame,
    zones: DataFrame,
    th: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Visitors, new visitors, visits, stay, bounces and deep visits per gateway and local day.

    Visits are split per gateway and device, and count on the local day on which they start.
    """
    at_site = _heard_at(history, gateways).withColumn("client", F.struct("gateway_id", "client"))
    visits = device_visits(at_site, th).select("client.*", "visit_no", "visit_start", "dwell")
    per_device = (
        visits.join(zones.select("gateway_id", "time_zone"), "gateway_id", "left")
        .groupBy("gateway_id", local_day("visit_start", "time_zone").alias("day"), "client")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum("dwell").alias("_dwell"),
            F.count_if(F.col("dwell") <= th.bounce_dwell).alias("_bounced"),
            F.count_if(F.col("dwell") >= th.deep_dwell).alias("_deep"),
            F.min("visit_no").alias("_first"),
        )
    )
    n = F.sum("_n")
    return per_device.groupBy("gateway_id", "day").agg(
        F.count(F.lit(1)).alias("visitors"),
        F.count_if(F.col("_first") == 1).alias("new_visitors"),
        n.alias("visits"),
        (F.sum("_dwell") / n).alias("avg_dwell"),
        (F.sum("_bounced") / n).alias("bounce_rate"),
        (F.sum("_deep") / n).alias("deep_visit_rate"),
    )


def site_wifi_uptake(
    history: DataFrame,
    gateways: DataFrame,
    zones: DataFrame,
    connections: DataFrame,
    access_points: DataFrame,
) -> DataFrame:
    """Visitors per gateway and local day, and how many of them joined the Wi-Fi there that day."""
    zone = zones.select("gateway_id", "time_zone")

    def daily(rows: DataFrame) -> DataFrame:
        day = local_day("time", "time_zone").alias("day")
        return rows.join(zone, "gateway_id", "left").select("gateway_id", day, "client").distinct()

    registered = access_points.select(F.lower("access_point").alias("access_point"), "gateway_id").distinct()
    joined = connections.select(F.lower("access_point").alias("access_point"), "client", "time").join(registered, "access_point")
    both = daily(_heard_at(history, gateways)).join(
        daily(joined).withColumn("_joined", F.lit(True)), ["gateway_id", "day", "client"], "left"
    )
    return both.groupBy("gateway_id", "day").agg(
        F.count(F.lit(1)).alias("visitors"),
        F.count("_joined").alias("joined"),
        (F.count("_joined") / F.count(F.lit(1))).alias("uptake"),
    )


def traffic_rollup(history: DataFrame, gateways: DataFrame, zones: DataFrame) -> DataFrame:
    """Distinct visitors per local day, week and month for each gateway, each tenant and the whole fleet.

    Weeks start on Monday. Visitors who return, or visit several gateways of one unit, count once;
    ``visitor_days`` counts each of their days.
    """
    owner = gateways.select("gateway_id", F.lower(F.regexp_replace("tenant", r"^\s+|\s+$", "")).alias("tenant"))
    daily = (
        _heard_at(history, gateways)
        .join(zones.select("gateway_id", "time_zone"), "gateway_id", "left")
        .select("gateway_id", local_day("time", "time_zone").alias("day"), "client")
        .distinct()
        .join(owner, "gateway_id")
    )
    units = F.create_map(
        F.lit("gateway"), F.col("gateway_id").cast("string"), F.lit("tenant"), F.col("tenant"), F.lit("all"), F.lit("all")
    )
    periods = F.create_map(
        F.lit("day"), F.col("day"), F.lit("week"), F.trunc("day", "week"), F.lit("month"), F.trunc("day", "month")
    )
    days = daily.select(F.explode(units).alias("level", "unit"), "day", "client").distinct()
    period = ["level", "unit", "period", "period_start"]
    per_device = (
        days.select("level", "unit", "client", F.explode(periods).alias("period", "period_start"))
        .groupBy(*period, "client")
        .agg(F.count(F.lit(1)).alias("_days"))
    )
    return per_device.groupBy(*period).agg(F.count(F.lit(1)).alias("visitors"), F.sum("_days").alias("visitor_days"))


def weekly_retention(history: DataFrame, gateways: DataFrame) -> DataFrame:
    """Of the devices a tenant first heard in a week, how many it heard again in each later week.

    Weeks start on Monday, UTC. One row per tenant, first week and later week with such devices.
    """
    week = F.floor((F.floor(F.col("time") / SECONDS_PER_DAY) + 3) / 7)
    heard = on_gateways(usable(history).select("sniffer", "client", week.alias("_week")).distinct(), tenant_sniffer_map(gateways))
    weeks = heard.groupBy("tenant", "client").agg(F.collect_set("_week").alias("_weeks"), F.min("_week").alias("_first"))
    later = weeks.select("tenant", "_first", F.explode("_weeks").alias("_week"))
    devices = later.groupBy("tenant", "_first", "_week").agg(F.count(F.lit(1)).alias("devices"))
    cohorts = devices.where(F.col("_week") == F.col("_first")).select("tenant", "_first", F.col("devices").alias("cohort_devices"))
    return devices.join(cohorts, ["tenant", "_first"]).select(
        "tenant",
        utc_day((F.col("_first") * 7 - 3) * SECONDS_PER_DAY).alias("cohort_week"),
        (F.col("_week") - F.col("_first")).cast("int").alias("weeks_later"),
        "devices",
        "cohort_devices",
        (F.col("devices") / F.col("cohort_devices")).alias("retention"),
    )
