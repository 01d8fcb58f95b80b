"""Roster segments of one batch: who entered, returned, bounced, stayed long, and in which tier.

All lists are over P, the distinct roster devices of batch b that stored
history (batch_id <= b, known time) knows, profiled over all of that history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.config import DEFAULT_SLICE_SECONDS, DEFAULT_THRESHOLDS, Thresholds
from footfall.functions.columns import null_safe_true, tier
from footfall.operators.kpis import roster_counts, snapshot_profiles
from footfall.operators.profiles import device_max_gap, usable

TIER_LABELS = ["none", "high", "mid", "low", "dormant"]


def batch_device_profiles(
    roster: DataFrame,
    history: DataFrame,
    batch_id: int,
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
) -> DataFrame:
    """Profiles of P for roster batch ``batch_id``, with ``roster_rows`` per device."""
    roster_batch = roster.where(F.col("batch_id") == F.lit(batch_id))
    history_upto = history.where(F.col("batch_id") <= F.lit(batch_id))
    profiles = snapshot_profiles(roster_batch, history_upto, "consecutive", slice_seconds)
    rows = roster_counts(roster_batch, []).where(F.col("client").isNotNull())
    return profiles.join(rows.withColumnRenamed("_rows", "roster_rows"), "client")


def entered_devices(profiles: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Devices whose mean signal is strictly above the entry threshold."""
    return profiles.where(F.col("avg_power") > th.entered_power).select("client", "avg_power")


def returning_devices(profiles: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Devices once away for longer than the returning threshold."""
    return profiles.where(F.col("max_gap") > th.returning_gap).select("client", "max_gap")


def bounced_devices(profiles: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Devices whose whole stay spans at most the bounce threshold, single sightings included."""
    return profiles.where(F.col("dwell") <= th.bounce_dwell).select("client", "dwell")


def deep_visit_devices(profiles: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Devices whose stay spans at least the deep-visit threshold."""
    return profiles.where(F.col("dwell") >= th.deep_dwell).select("client", "dwell")


def activity_tiers(profiles: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Returning devices with their activity tier; upper bounds are inclusive."""
    return returning_devices(profiles, th).withColumn("tier", tier("max_gap", th))


def device_segments(profiles: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Each profiled roster device with every flag the KPI row counts; flags are never NULL."""
    return profiles.select(
        "client",
        F.col("roster_rows").cast("long").alias("roster_rows"),
        "dwell",
        "avg_power",
        "max_gap",
        null_safe_true(F.col("avg_power") > th.entered_power).alias("entered"),
        null_safe_true(F.col("max_gap") > th.returning_gap).alias("returning"),
        null_safe_true(F.col("dwell") <= th.bounce_dwell).alias("bounced"),
        null_safe_true(F.col("dwell") >= th.deep_dwell).alias("deep"),
        tier("max_gap", th).alias("tier"),
    )


def activity_tier_census(
    spark: SparkSession,
    history: DataFrame,
    th: Thresholds = DEFAULT_THRESHOLDS,
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
) -> DataFrame:
    """Devices ever heard per activity tier of their longest absence; all five tiers listed."""
    devices = usable(history).select("client").distinct()
    gaps = device_max_gap(history, slice_seconds)
    counted = (
        devices.join(gaps, "client", "left")
        .select(tier("max_gap", th, below="none").alias("tier"))
        .groupBy("tier")
        .agg(F.count(F.lit(1)).alias("devices"))
    )
    labels = spark.createDataFrame([(t,) for t in TIER_LABELS], "tier string")
    return labels.join(F.broadcast(counted), "tier", "left").select(
        "tier", F.coalesce("devices", F.lit(0)).cast("long").alias("devices")
    )


def roster_without_history(roster: DataFrame, history: DataFrame) -> DataFrame:
    """Roster devices of each batch that no history stored up to that batch knows.

    A device is known from the first batch that stored one of its samples, so
    one small per-device table answers every batch.
    """
    first_stored = usable(history).groupBy("client").agg(F.min("batch_id").alias("_first"))
    listed = roster_counts(roster.where(F.col("client").isNotNull()), ["batch_id"])
    return (
        listed.join(first_stored, "client", "left")
        .where(F.col("_first").isNull() | (F.col("_first") > F.col("batch_id")))
        .select("batch_id", "client", F.col("_rows").alias("roster_rows"))
    )


def roster_repeats(roster: DataFrame) -> DataFrame:
    """Devices listed more than once in one roster batch, with how many rows are exact copies."""
    variants = (
        roster.where(F.col("client").isNotNull())
        .groupBy("batch_id", "client", "sniffer", "power", "time")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        variants.groupBy("batch_id", "client")
        .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("_distinct"))
        .where(F.col("rows") >= 2)
        .select("batch_id", "client", "rows", (F.col("rows") - F.col("_distinct")).alias("exact_copies"))
    )


def same_second_ties(history: DataFrame) -> DataFrame:
    """Device seconds with more than one stored sample."""
    return (
        usable(history)
        .groupBy("client", "time")
        .agg(
            F.count(F.lit(1)).alias("samples"),
            F.count_distinct("sniffer").alias("sniffers"),
            F.min("power").alias("min_power"),
            F.max("power").alias("max_power"),
        )
        .where(F.col("samples") >= 2)
    )
