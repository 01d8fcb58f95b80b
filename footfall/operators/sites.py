"""Multi-site reports: sightings mapped to the gateways whose sniffers heard them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.config import DEFAULT_SLICE_SECONDS, DEFAULT_THRESHOLDS, Thresholds
from footfall.functions.columns import utc_hour
from footfall.operators.kpis import batch_profiles, kpi_rows, roster_counts, snapshot_profiles
from footfall.operators.profiles import usable


def sniffer_map(gateways: DataFrame) -> DataFrame:
    """(gateway_id, tenant, sniffer): one row per gateway and each distinct sniffer it lists."""
    return gateways.select(
        "gateway_id", "tenant", F.explode(F.array_distinct("sniffers")).alias("sniffer")
    )


def tenant_sniffer_map(gateways: DataFrame) -> DataFrame:
    """(tenant, sniffer) with tenant trimmed and lower-cased, so spelling variants merge."""
    return (
        gateways.select(F.lower(F.regexp_replace("tenant", r"^\s+|\s+$", "")).alias("tenant"), F.explode("sniffers").alias("sniffer"))
        .distinct()
    )


def on_gateways(rows: DataFrame, mapping: DataFrame) -> DataFrame:
    """Rows repeated once per gateway (or tenant) whose sniffers include theirs; unmapped rows drop."""
    return rows.join(mapping, "sniffer")


def site_kpi_snapshot(
    roster: DataFrame,
    history: DataFrame,
    gateways: DataFrame,
    batch_id: int,
    th: Thresholds = DEFAULT_THRESHOLDS,
    report_time: Column | int | None = None,
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
) -> DataFrame:
    """The KPI row of one roster batch per gateway; devices are profiled over all stored history."""
    roster_batch = on_gateways(roster.where(F.col("batch_id") == F.lit(batch_id)), sniffer_map(gateways))
    history_upto = history.where(F.col("batch_id") <= F.lit(batch_id))
    profiles = snapshot_profiles(roster_batch, history_upto, "consecutive", slice_seconds)
    listed = roster_counts(roster_batch, ["gateway_id", "tenant"])
    return kpi_rows(listed, profiles, ["gateway_id", "tenant"], ["client"], th, None, report_time)


def site_kpi_series(
    roster: DataFrame,
    history: DataFrame,
    gateways: DataFrame,
    th: Thresholds = DEFAULT_THRESHOLDS,
    report_time: Column | int | None = None,
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
) -> DataFrame:
    """One KPI row per gateway and roster batch; profiles are shared by all gateways."""
    listed = roster_counts(on_gateways(roster, sniffer_map(gateways)), ["gateway_id", "tenant", "batch_id"])
    # A device listed at many sites is asked for once per batch.
    asked = listed.where(F.col("client").isNotNull()).select("client", "batch_id").distinct()
    profiles = batch_profiles(history, asked, slice_seconds)
    return kpi_rows(listed, profiles, ["gateway_id", "batch_id", "tenant"], ["client", "batch_id"], th, None, report_time)


def tenant_kpi_series(
    roster: DataFrame,
    history: DataFrame,
    gateways: DataFrame,
    th: Thresholds = DEFAULT_THRESHOLDS,
    report_time: Column | int | None = None,
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
) -> DataFrame:
    """One KPI row per customer and roster batch; a roster row counts once per tenant."""
    listed = roster_counts(on_gateways(roster, tenant_sniffer_map(gateways)), ["tenant", "batch_id"])
    # A device listed at many sites is asked for once per batch.
    asked = listed.where(F.col("client").isNotNull()).select("client", "batch_id").distinct()
    profiles = batch_profiles(history, asked, slice_seconds)
    return kpi_rows(listed, profiles, ["batch_id", "tenant"], ["client", "batch_id"], th, None, report_time)


def hourly_occupancy(history: DataFrame, gateways: DataFrame) -> DataFrame:
    """Samples and distinct devices per gateway and UTC hour."""
    mapped = on_gateways(history.where(F.col("time").isNotNull()), sniffer_map(gateways).drop("tenant"))
    per_device = mapped.groupBy("gateway_id", utc_hour("time").alias("hour"), "client").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per_device.groupBy("gateway_id", "hour").agg(
        F.sum("_n").cast("long").alias("samples"), F.count("client").alias("devices")
    )


def approx_dwell_quantiles(history: DataFrame, gateways: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per gateway: devices heard and approximate median and 90th percentile of their dwell there."""
    mapped = on_gateways(usable(history), sniffer_map(gateways).drop("tenant"))
    dwell = mapped.groupBy("gateway_id", "client").agg((F.max("time") - F.min("time")).alias("dwell"))
    q = F.percentile_approx("dwell", [0.5, 0.9], accuracy)
    return dwell.groupBy("gateway_id").agg(F.count(F.lit(1)).alias("devices"), q.alias("_q")).select(
        "gateway_id", "devices", F.col("_q")[0].alias("p50_dwell"), F.col("_q")[1].alias("p90_dwell")
    )


def sniffer_coverage(history: DataFrame, gateways: DataFrame) -> DataFrame:
    """Operational check per sniffer: volume, devices, unreadable signal values and active range."""
    owner = sniffer_map(gateways).groupBy("sniffer").agg(F.min("gateway_id").alias("gateway_id"))
    per_device = history.groupBy("sniffer", "client").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("power").isNull()).alias("_null_power"),
        F.count_if(F.col("power") == -127).alias("_sentinel"),
        F.min("time").alias("_first"),
        F.max("time").alias("_last"),
    )
    stats = per_device.groupBy("sniffer").agg(
        F.sum("_n").cast("long").alias("samples"),
        F.count("client").alias("devices"),
        F.sum("_null_power").cast("long").alias("null_power"),
        F.sum("_sentinel").cast("long").alias("sentinel_power"),
        F.min("_first").alias("first_time"),
        F.max("_last").alias("last_time"),
        F.sum(F.when(F.col("client").rlike("[a-f]"), F.col("_n")).otherwise(0)).cast("long").alias("lower_case_rows"),
    )
    return stats.join(owner, "sniffer", "left").select(
        "sniffer",
        "gateway_id",
        "samples",
        "devices",
        "null_power",
        "sentinel_power",
        "first_time",
        "last_time",
        "lower_case_rows",
    )
