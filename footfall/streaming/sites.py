"""A live report per gateway and UTC day of the fetch, kept current while polled bodies stream in.

Each micro-batch leaves one row per gateway, day and device with what its bodies
say about that device. The rows of the days that a micro-batch touches are then
summed over all micro-batches, so a late body revises its own day and no other,
and no body is read twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.config import DEFAULT_THRESHOLDS, Thresholds
from footfall.plans.tables import overwrite_partitions
from footfall.sources.envelopes import PAYLOAD_SCHEMA, all_elements, parse_envelopes
from footfall.streaming.ingest import batch_day
from footfall.streaming.landing import refuse_foreign_table

PIECES_SCHEMA = (
    "gateway_id BIGINT, client STRING, bodies BIGINT, last_fetched_at TIMESTAMP, listed BOOLEAN, samples BIGINT, "
    "power_sum BIGINT, power_count BIGINT, day DATE, epoch BIGINT"
)
REPORT_SCHEMA = (
    "gateway_id BIGINT, day DATE, bodies BIGINT, devices BIGINT, samples BIGINT, entered BIGINT, last_fetched_at TIMESTAMP"
)


@dataclass(frozen=True)
class SiteTables:
    """Where the live report keeps its tables; all on shared storage."""

    pieces: str
    quarantine: str
    report: str


def _summed(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.sum("bodies").alias("bodies"),
        F.max("last_fetched_at").alias("last_fetched_at"),
        F.bool_or("listed").alias("listed"),
        F.sum("samples").alias("samples"),
        F.sum("power_sum").alias("power_sum"),
        F.sum("power_count").alias("power_count"),
    )


def device_pieces(parsed: DataFrame) -> DataFrame:
    """What parsed bodies say per gateway, day and device; rows without a device carry the bodies themselves."""
    keys = ["gateway_id", "day"]
    power, none = F.col("feed") == "power", F.lit(0).cast("long")
    elements = all_elements(parsed, keys).select(
        *keys,
        "client",
        none.alias("bodies"),
        F.lit(None).cast("timestamp").alias("last_fetched_at"),
        (~power).alias("listed"),
        power.cast("long").alias("samples"),
        F.when(power, F.col("power").cast("long")).alias("power_sum"),
        (power & F.col("power").isNotNull()).cast("long").alias("power_count"),
    )
    bodies = parsed.where("reason IS NULL").select(
        *keys,
        F.lit(None).cast("string").alias("client"),
        F.lit(1).cast("long").alias("bodies"),
        F.col("fetched_at").alias("last_fetched_at"),
        F.lit(False).alias("listed"),
        none.alias("samples"),
        none.alias("power_sum"),
        none.alias("power_count"),
    )
    return _summed(elements.unionByName(bodies), [*keys, "client"])


def site_rows(pieces: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """The report over all pieces of its days."""
    device = F.col("listed") & F.col("client").isNotNull()
    entered = device & (F.try_divide("power_sum", "power_count") > th.entered_power)
    return _summed(pieces, ["gateway_id", "day", "client"]).groupBy("gateway_id", "day").agg(
        F.sum("bodies").alias("bodies"),
        F.count_if(device).alias("devices"),
        F.sum("samples").alias("samples"),
        F.count_if(entered).alias("entered"),
        F.max("last_fetched_at").alias("last_fetched_at"),
    )


def update_sites(batch: DataFrame, epoch_id: int, tables: SiteTables, th: Thresholds = DEFAULT_THRESHOLDS) -> None:
    """Take in one micro-batch of payload rows; a retried one replaces what it wrote before."""
    spark, epoch = batch.sparkSession, F.lit(epoch_id).cast("long").alias("epoch")
    parsed = parse_envelopes(batch.withColumn("day", batch_day())).persist()
    try:
        bad = parsed.where("reason IS NOT NULL").select("payload_id", "gateway_id", "fetched_at", "reason", "body", "day", epoch)
        overwrite_partitions(bad, tables.quarantine, ["day", "epoch"])
        overwrite_partitions(device_pieces(parsed).select("*", epoch), tables.pieces, ["day", "epoch"])
        days = [r[0] for r in parsed.where("day IS NOT NULL").select("day").distinct().collect()]
    finally:
        parsed.unpersist()
    pieces = spark.read.schema(PIECES_SCHEMA).parquet(tables.pieces).where(F.col("day").isin(days))
    overwrite_partitions(site_rows(pieces, th), tables.report, ["day"])


def start_site_stream(
    spark: SparkSession,
    landing: str,
    tables: SiteTables,
    checkpoint: str,
    files_per_trigger: int = 8,
    available_now: bool = True,
    processing_time: str = "10 seconds",
) -> StreamingQuery:
    """Keep the report current from Parquet payload files landed under ``landing``."""
    refuse_foreign_table(spark, checkpoint, tables.pieces)
    source = spark.readStream.schema(PAYLOAD_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(landing)
    writer = source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, epoch: update_sites(df, epoch, tables)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
