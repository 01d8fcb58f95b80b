"""Batch jobs over landed payloads: validation, flattening, audits and the ingest into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.columns import storage_day
from footfall.operators import payload_audits
from footfall.plans.tables import merge_partitions, overwrite_partitions
from footfall.session import scratch_path
from footfall.sources import envelopes
from footfall.sources.tables import GATEWAYS, PAYLOADS, read_table


def _payloads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PAYLOADS)


def envelope_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Per payload row: whether its body is a usable envelope and the lengths of both arrays."""
    return envelopes.envelope_summary(_payloads(spark, folder))


def roster_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Typed roster sightings from the client array of every usable body."""
    return envelopes.extract_feed(_payloads(spark, folder), "client")


def signal_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Typed signal samples from the power array of every usable body."""
    return envelopes.extract_feed(_payloads(spark, folder), "power")


def sighting_project(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed: elements read and fields that came out NULL after conversion."""
    return payload_audits.sighting_project(spark, _payloads(spark, folder))


def repeated_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return payload_audits.repeated_payloads(_payloads(spark, folder))


def gateway_poll_health(spark: SparkSession, folder: str) -> DataFrame:
    return payload_audits.gateway_poll_health(read_table(spark, folder, GATEWAYS), _payloads(spark, folder))


def late_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return payload_audits.late_payloads(_payloads(spark, folder))


def ingest_batch_number(fetched_at: str = "fetched_at"):
    """Daily ingest batch of a payload: whole days since 2026-03-01 UTC of its fetch time."""
    return storage_day(F.unix_seconds(F.col(fetched_at)))


def ingest_payloads(payloads: DataFrame, history: str, roster: str, quarantine: str) -> None:
    """Validate and flatten landed bodies and write the three tables, each partitioned by ingest batch.

    power elements go to ``history``, client elements to ``roster`` (the
    staging table), unusable bodies with their reason and raw body to
    ``quarantine``. Payloads that were ingested before are replaced, so re-running
    an input doesn't double it, and other payloads of the same days stay. Bodies are parsed once.
    """
    parsed = envelopes.parse_envelopes(payloads.withColumn("batch_id", ingest_batch_number())).persist()
    try:
        keep = ["payload_id", "fetched_at", "batch_id"]
        cols = [*keep[:2], "element_no", "sniffer", "client", "power", "time", "batch_id"]
        merge_partitions(envelopes.flatten_feed(parsed, "power", keep).select(*cols), history, "batch_id", "payload_id", parsed)
        merge_partitions(envelopes.flatten_feed(parsed, "client", keep).select(*cols), roster, "batch_id", "payload_id", parsed)
        bad = parsed.where(F.col("reason").isNotNull()).select(
            "payload_id", "gateway_id", "fetched_at", "reason", "body", "batch_id"
        )
        merge_partitions(bad, quarantine, "batch_id", "payload_id", parsed)
    finally:
        parsed.unpersist()


def payload_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Run the batch ingest into fresh tables and return the stored elements of both feeds."""
    root = scratch_path(spark, "payload_ingest")
    history, roster, quarantine = f"{root}/history", f"{root}/roster", f"{root}/quarantine"
    ingest_payloads(_payloads(spark, folder), history, roster, quarantine)
    cols = ["payload_id", "fetched_at", "feed", "element_no", "sniffer", "client", "power", "time"]
    h = spark.read.parquet(history).withColumn("feed", F.lit("power")).select(*cols)
    r = spark.read.parquet(roster).withColumn("feed", F.lit("client")).select(*cols)
    return h.unionByName(r)


def payload_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write unusable payload rows (with raw body and reason) to a quarantine table and list them."""
    path = scratch_path(spark, "payload_quarantine")
    bad = envelopes.quarantined(_payloads(spark, folder).withColumn("batch_id", ingest_batch_number()))
    overwrite_partitions(
        bad.select("payload_id", "gateway_id", "fetched_at", "reason", "body", "batch_id"), path, ["batch_id"]
    )
    return spark.read.parquet(path).select("payload_id", "gateway_id", "fetched_at", "reason")


def history_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the signal samples of every usable landed body to a history table partitioned by ingest batch.

    Written twice, as a retried batch would be; partitions are replaced, so the
    table read back holds each sample once.
    """
    path = scratch_path(spark, "history_append")
    keep = ["payload_id", "fetched_at", "batch_id"]
    for _ in range(2):
        parsed = envelopes.parse_envelopes(_payloads(spark, folder).withColumn("batch_id", ingest_batch_number()))
        samples = envelopes.flatten_feed(parsed, "power", keep)
        overwrite_partitions(
            samples.select("sniffer", "client", "power", "time", "payload_id", "element_no", "batch_id"), path, ["batch_id"]
        )
    return spark.read.parquet(path).select("sniffer", "client", "power", "time", "batch_id")
