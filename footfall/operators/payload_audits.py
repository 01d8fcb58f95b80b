"""Audits of landed payloads: element typing, repeated bodies, gateway health and late landings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.ordering import longest_gap
from footfall.sources.envelopes import FEEDS, all_elements, parse_envelopes

# Landing sequence numbers are grouped into ranges of this many ids when
# computing running maxima in landing order, so no task sees all payloads.
ID_RANGE = 1 << 20


def sighting_project(spark: SparkSession, payloads: DataFrame) -> DataFrame:
    """Per feed: object elements read and how many fields came out NULL after conversion."""
    counted = (
        all_elements(parse_envelopes(payloads), keep=[])
        .groupBy("feed")
        .agg(
            F.count(F.lit(1)).alias("elements"),
            F.count_if(F.col("sniffer").isNull()).alias("null_sniffer"),
            F.count_if(F.col("client").isNull()).alias("null_client"),
            F.count_if(F.col("power").isNull()).alias("null_power"),
            F.count_if(F.col("time").isNull()).alias("null_time"),
        )
    )
    feeds = spark.createDataFrame([(f,) for f in FEEDS], "feed string")
    cols = ["elements", "null_sniffer", "null_client", "null_power", "null_time"]
    return feeds.join(F.broadcast(counted), "feed", "left").select(
        "feed", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in cols]
    )


def repeated_payloads(payloads: DataFrame) -> DataFrame:
    """Bodies (compared byte for byte) held by at least two distinct payload ids.

    Hashes find the candidates, so that only their bodies are grouped.
    """
    hashed = payloads.where(F.col("body").isNotNull() & (F.col("body").rlike(r"\S"))).withColumn("_hash", F.xxhash64("body"))
    ids = hashed.groupBy("_hash").agg(F.min("payload_id").alias("_lo"), F.max("payload_id").alias("_hi"))
    return (
        hashed.join(ids.where(F.col("_lo") < F.col("_hi")), "_hash", "left_semi")
        .groupBy("body")
        .agg(
            F.count_distinct("payload_id").alias("copies"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("gateway_id").alias("gateways"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
        .where(F.col("copies") >= 2)
    )


def gateway_poll_health(gateways: DataFrame, payloads: DataFrame) -> DataFrame:
    """Per gateway: bodies landed, usable and set aside, fetch range and longest silence."""
    parsed = parse_envelopes(payloads).select("gateway_id", "fetched_at", F.col("reason").isNull().alias("_ok"))
    counts = parsed.groupBy("gateway_id").agg(
        F.count(F.lit(1)).alias("payload_rows"),
        F.count_if("_ok").alias("valid_rows"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    fetches = payloads.select("gateway_id", F.unix_micros("fetched_at").alias("time")).distinct()
    silence = longest_gap(fetches, ["gateway_id"], slice_seconds=86400 * 1_000_000).select(
        "gateway_id", (F.col("max_gap") / F.lit(1_000_000.0)).alias("max_silence_seconds")
    )
    return (
        gateways.select("gateway_id", "poll_seconds")
        .join(counts, "gateway_id", "left")
        .join(silence, "gateway_id", "left")
        .select(
            "gateway_id",
            "poll_seconds",
            F.coalesce("payload_rows", F.lit(0)).cast("long").alias("payload_rows"),
            F.coalesce("valid_rows", F.lit(0)).cast("long").alias("valid_rows"),
            (F.coalesce("payload_rows", F.lit(0)) - F.coalesce("valid_rows", F.lit(0))).cast("long").alias("set_aside"),
            "first_fetched_at",
            "last_fetched_at",
            "max_silence_seconds",
        )
    )


def late_payloads(payloads: DataFrame, tolerance_seconds: int = 3600, id_range: int = ID_RANGE) -> DataFrame:
    """Payloads that landed after a fetch more than ``tolerance_seconds`` later had already landed.

    The running maximum of fetched_at in landing order is computed per range
    of payload ids, then offset by the maxima of all earlier ranges (one row
    per range), so the order never has to sit in one task.
    """
    ids = payloads.groupBy("payload_id").agg(
        F.first("gateway_id").alias("gateway_id"), F.first("fetched_at").alias("fetched_at")
    ).withColumn("_range", F.floor(F.col("payload_id") / id_range).cast("long"))
    micros = F.unix_micros("fetched_at")
    in_range = Window.partitionBy("_range").orderBy("payload_id").rowsBetween(Window.unboundedPreceding, -1)
    rows = ids.withColumn("_before_in", F.max(micros).over(in_range))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        ids.groupBy("_range")
        .agg(F.max(micros).alias("_hi"))
        .select("_range", F.max("_hi").over(earlier).alias("_before_ranges"))
    )
    seen = rows.join(ranges, "_range").withColumn(
        "_before", F.greatest("_before_in", "_before_ranges")
    )
    lag = (F.col("_before") - micros) / F.lit(1_000_000.0)
    return seen.where(lag > tolerance_seconds).select("payload_id", "gateway_id", "fetched_at", lag.alias("lag_seconds"))
