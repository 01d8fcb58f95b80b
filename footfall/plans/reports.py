"""Report jobs over the stored tables: each takes (spark, folder) and returns a DataFrame.

``folder`` holds the tables as ``<name>.parquet``. Single-batch reports take
an optional roster batch id and default to the latest one.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.config import DEFAULT_THRESHOLDS, Thresholds
from footfall.operators import associations, audits, kpis, movement, profiles, pseudonyms, segments, site_days, sites, traffic, vendors, visits
from footfall.sources.tables import (
    ACCESS_POINTS,
    CONNECTIONS,
    GATEWAYS,
    HISTORY,
    OUI,
    PROBES,
    ROSTER,
    SNIFFER_PROBES,
    ZONES,
    latest_batch,
    read_table,
)


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, HISTORY)


def _roster(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ROSTER)


def _batch(roster: DataFrame, batch_id: int | None) -> int:
    return latest_batch(roster) if batch_id is None else batch_id


# Flagship report and its replay.


def kpi_snapshot(
    spark: SparkSession,
    folder: str,
    batch_id: int | None = None,
    gap_mode: str = "consecutive",
    th: Thresholds = DEFAULT_THRESHOLDS,
    report_time: Column | int | None = None,
) -> DataFrame:
    """One KPI row for one roster batch (default: the latest) against history stored up to it."""
    roster = _roster(spark, folder)
    b = _batch(roster, batch_id)
    return kpis.kpi_snapshot(roster, _history(spark, folder), b, th, gap_mode, report_time=report_time)


def kpi_snapshot_pair_count(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    """The flagship row with the legacy as-written revisit gap."""
    return kpi_snapshot(spark, folder, batch_id, gap_mode="pair_count")


def kpi_series(
    spark: SparkSession,
    folder: str,
    gap_mode: str = "consecutive",
    th: Thresholds = DEFAULT_THRESHOLDS,
    report_time: Column | int | None = None,
) -> DataFrame:
    """One KPI row per roster batch, each against history stored up to that batch."""
    return kpis.kpi_series(_roster(spark, folder), _history(spark, folder), th, gap_mode, report_time=report_time)


def kpi_series_pair_count(spark: SparkSession, folder: str) -> DataFrame:
    """The KPI series with the legacy as-written revisit gap."""
    return kpi_series(spark, folder, gap_mode="pair_count")


def site_kpi_snapshot(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    """The KPI row per gateway for one roster batch."""
    roster = _roster(spark, folder)
    b = _batch(roster, batch_id)
    return sites.site_kpi_snapshot(roster, _history(spark, folder), read_table(spark, folder, GATEWAYS), b)


def site_kpi_series(spark: SparkSession, folder: str) -> DataFrame:
    """The KPI series per gateway."""
    return sites.site_kpi_series(_roster(spark, folder), _history(spark, folder), read_table(spark, folder, GATEWAYS))


def tenant_kpi_series(spark: SparkSession, folder: str) -> DataFrame:
    """The KPI series per customer."""
    return sites.tenant_kpi_series(_roster(spark, folder), _history(spark, folder), read_table(spark, folder, GATEWAYS))


# Per-device building blocks.


def device_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.device_profiles(_history(spark, folder))


def device_dwell(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.device_dwell(_history(spark, folder))


def device_avg_power(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.device_avg_power(_history(spark, folder))


def device_max_gap(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.device_max_gap(_history(spark, folder))


def sighting_rank(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.sighting_rank(_history(spark, folder))


def sighting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.sighting_gaps(_history(spark, folder))


def sighting_rank_pair_count(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    """Legacy ranks of one roster batch's devices over history stored up to that batch."""
    roster = _roster(spark, folder)
    b = _batch(roster, batch_id)
    listed = (
        roster.where((F.col("batch_id") == b) & F.col("client").isNotNull())
        .groupBy("client")
        .agg(F.count(F.lit(1)).alias("m"))
    )
    seen = _history(spark, folder).where(F.col("batch_id") <= b)
    return profiles.legacy_ranks(seen, listed)


def roster_history_join(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    roster = _roster(spark, folder)
    b = _batch(roster, batch_id)
    return profiles.roster_history_join(
        roster.where(F.col("batch_id") == b), _history(spark, folder).where(F.col("batch_id") <= b)
    )


# Segments of one roster batch.


def _segment_profiles(spark: SparkSession, folder: str, batch_id: int | None) -> DataFrame:
    roster = _roster(spark, folder)
    return segments.batch_device_profiles(roster, _history(spark, folder), _batch(roster, batch_id))


def entered_devices(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    return segments.entered_devices(_segment_profiles(spark, folder, batch_id))


def returning_devices(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    return segments.returning_devices(_segment_profiles(spark, folder, batch_id))


def bounced_devices(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    return segments.bounced_devices(_segment_profiles(spark, folder, batch_id))


def deep_visit_devices(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    return segments.deep_visit_devices(_segment_profiles(spark, folder, batch_id))


def activity_tiers(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    return segments.activity_tiers(_segment_profiles(spark, folder, batch_id))


def device_segments(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    return segments.device_segments(_segment_profiles(spark, folder, batch_id))


def activity_tier_census(spark: SparkSession, folder: str) -> DataFrame:
    return segments.activity_tier_census(spark, _history(spark, folder))


def roster_without_history(spark: SparkSession, folder: str) -> DataFrame:
    return segments.roster_without_history(_roster(spark, folder), _history(spark, folder))


def roster_repeats(spark: SparkSession, folder: str) -> DataFrame:
    return segments.roster_repeats(_roster(spark, folder))


def same_second_ties(spark: SparkSession, folder: str) -> DataFrame:
    return segments.same_second_ties(_history(spark, folder))


# Audits.


def late_samples(spark: SparkSession, folder: str) -> DataFrame:
    return audits.late_samples(_history(spark, folder))


def repeated_samples(spark: SparkSession, folder: str) -> DataFrame:
    return audits.repeated_samples(_history(spark, folder))


def mac_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    return audits.mac_case_variants(_history(spark, folder), _roster(spark, folder))


def oui_prefix_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return audits.oui_prefix_conflicts(read_table(spark, folder, OUI))


def top_devices_by_samples(spark: SparkSession, folder: str) -> DataFrame:
    return audits.top_devices_by_samples(_history(spark, folder))


# Traffic and estimates.


def daily_footfall(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.daily_footfall(_roster(spark, folder))


def first_seen_daily(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.first_seen_daily(_history(spark, folder))


def approx_daily_devices(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.approx_daily_devices(_history(spark, folder))


def approx_power_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.approx_power_quantiles(_history(spark, folder))


def approx_heavy_devices(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.approx_heavy_devices(_history(spark, folder))


def hourly_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    return sites.hourly_occupancy(_history(spark, folder), read_table(spark, folder, GATEWAYS))


def approx_dwell_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sites.approx_dwell_quantiles(_history(spark, folder), read_table(spark, folder, GATEWAYS))


def sniffer_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return sites.sniffer_coverage(_history(spark, folder), read_table(spark, folder, GATEWAYS))


# Visits and vendors.


def device_visits(spark: SparkSession, folder: str) -> DataFrame:
    return visits.device_visits(_history(spark, folder))


def visit_dwell_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return visits.visit_dwell_histogram(spark, visits.device_visits(_history(spark, folder)))


def vendor_device_mix(spark: SparkSession, folder: str) -> DataFrame:
    return vendors.vendor_device_mix(_history(spark, folder), read_table(spark, folder, OUI))


# Daily site reports, loyalty, Wi-Fi use, and variants of the KPI series.


def site_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """What a shop reads each morning: one row per gateway and local day with visits."""
    return site_days.site_daily_report(
        _history(spark, folder), read_table(spark, folder, GATEWAYS), read_table(spark, folder, ZONES)
    )


def site_wifi_uptake(spark: SparkSession, folder: str) -> DataFrame:
    """The share of a shop's daily visitors that join its Wi-Fi."""
    tables = [read_table(spark, folder, name) for name in (HISTORY, GATEWAYS, ZONES, CONNECTIONS, ACCESS_POINTS)]
    return site_days.site_wifi_uptake(*tables)


def weekly_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many devices come back to a tenant in the weeks after their first one."""
    return site_days.weekly_retention(_history(spark, folder), read_table(spark, folder, GATEWAYS))


def device_probe_networks(spark: SparkSession, folder: str) -> DataFrame:
    """The named networks of every device, from both probe tables."""
    return associations.device_probe_networks(read_table(spark, folder, PROBES), read_table(spark, folder, SNIFFER_PROBES))


def access_point_dwell(spark: SparkSession, folder: str) -> DataFrame:
    """Visits and seconds per device and access point."""
    return associations.access_point_dwell(read_table(spark, folder, CONNECTIONS), _history(spark, folder))


def visit_kpi_series(spark: SparkSession, folder: str) -> DataFrame:
    """The KPI series with the dwell of each device's latest visit."""
    return kpis.visit_kpi_series(_roster(spark, folder), _history(spark, folder))


def per_sniffer_kpi_series(spark: SparkSession, folder: str) -> DataFrame:
    """The KPI series of every sniffer by its own samples, to find badly placed ones."""
    return kpis.per_sniffer_kpi_series(_roster(spark, folder), _history(spark, folder))


def traffic_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct visitors per day, week and month for each gateway, each tenant and the whole fleet."""
    return site_days.traffic_rollup(_history(spark, folder), read_table(spark, folder, GATEWAYS), read_table(spark, folder, ZONES))


def site_peak_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """The fullest moment of every gateway's local days."""
    return movement.site_peak_occupancy(_history(spark, folder), read_table(spark, folder, GATEWAYS), read_table(spark, folder, ZONES))


def visitor_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Moves between gateways, from each visit to the device's next one."""
    return movement.visitor_flows(_history(spark, folder), read_table(spark, folder, GATEWAYS))


def pseudonymous_history(spark: SparkSession, folder: str, secret: bytes | None = None) -> DataFrame:
    """Signal history with daily pseudonyms in place of MACs; without a ``secret``, each run draws its own."""
    return pseudonyms.pseudonymous_history(_history(spark, folder), secret or secrets.token_bytes(32))


# Single metrics of the KPI series: each is one aggregate of the report, per roster batch.


def _metric(spark: SparkSession, folder: str, metric: str) -> DataFrame:
    return kpi_series(spark, folder).select("batch_id", metric)


def kpi_footfall(spark: SparkSession, folder: str) -> DataFrame:
    """Roster rows per batch, repeats and unknown devices included."""
    return _roster(spark, folder).groupBy("batch_id").agg(F.count(F.lit(1)).alias("footfall"))


def kpi_entered(spark: SparkSession, folder: str) -> DataFrame:
    """Profiled roster devices per batch whose mean signal is above the entry threshold."""
    return _metric(spark, folder, "entered")


def kpi_avg_revisit_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Mean longest absence of returning devices per batch; -1.0 when none returned."""
    return _metric(spark, folder, "avg_revisit_gap")


def kpi_returning(spark: SparkSession, folder: str) -> DataFrame:
    """Returning visitors per batch."""
    return _metric(spark, folder, "returning_visitors")


def kpi_new(spark: SparkSession, folder: str) -> DataFrame:
    """Entered minus returning per batch; may be negative."""
    return _metric(spark, folder, "new_visitors")


def kpi_avg_dwell(spark: SparkSession, folder: str) -> DataFrame:
    """Mean dwell of profiled roster devices per batch; 0.0 when none."""
    return _metric(spark, folder, "avg_dwell")


def kpi_bounced(spark: SparkSession, folder: str) -> DataFrame:
    """Bounces per batch."""
    return _metric(spark, folder, "bounced")


def kpi_deep_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Deep visits per batch."""
    return _metric(spark, folder, "deep_visits")


def kpi_high_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Returning devices per batch whose longest absence is at most 36 hours."""
    return _metric(spark, folder, "high_activity")


def kpi_mid_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Returning devices per batch away longest for over 36 hours, up to 8 days."""
    return _metric(spark, folder, "mid_activity")


def kpi_low_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Returning devices per batch away longest for over 8 days, up to 31 days."""
    return _metric(spark, folder, "low_activity")


def kpi_dormant(spark: SparkSession, folder: str) -> DataFrame:
    """Returning devices per batch once away for more than 31 days."""
    return _metric(spark, folder, "dormant")
