"""The streaming application: landed bodies in, signal history and one KPI row per batch out.

Each micro-batch is handled in one ``foreachBatch`` call, in this order:

1. parse the bodies once (declared schema, no inference) and keep them for
   the steps below;
2. set invalid bodies aside in the quarantine table with their reason;
3. store the power elements in the history table, partitioned by batch day and
   micro-batch, replacing only those partitions (a retried micro-batch
   replaces its own rows);
4. stage the client elements (the roster);
5. report their batch day from the device state, which holds what is known of
   each device per slice of time, and into which all samples are merged that were
   stored since it was last needed. Only where bodies are late, or several days
   arrive at once, are their days and all later ones reported from the history of
   days up to each, which leaves the device state for later;
6. replace the report rows of those days (a retry writes nothing twice; a
   failed write fails the micro-batch), and add the days that a relational
   report table doesn't hold yet;
7. empty the staging table.

A day without roster elements stores its samples but writes no KPI row.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.config import DEFAULT_SLICE_SECONDS, DEFAULT_THRESHOLDS, Thresholds
from footfall.functions.columns import utc_day
from footfall.operators.kpis import KPI_METRICS, batch_profiles, kpi_report, kpi_rows, roster_counts
from footfall.plans.tables import empty_table, overwrite_partitions, read_or_empty, streamed_table
from footfall.sources.relational import RelationalStore, append_by_position
from footfall.sources.envelopes import PAYLOAD_SCHEMA, flatten_feed, parse_envelopes
from footfall.streaming.landing import refuse_foreign_table
from footfall.streaming.reports import SLICES_SCHEMA, profiles_from_slices, update_device_state

HISTORY_SCHEMA = (
    "payload_id BIGINT, element_no INT, sniffer INT, client STRING, power INT, time BIGINT, "
    "batch_day DATE, epoch BIGINT"
)
ROSTER_SCHEMA = "payload_id BIGINT, element_no INT, sniffer INT, client STRING, power INT, time BIGINT, batch_day DATE"
QUARANTINE_SCHEMA = (
    "payload_id BIGINT, gateway_id BIGINT, fetched_at TIMESTAMP, reason STRING, body STRING, "
    "batch_day DATE, epoch BIGINT"
)
KPI_SINK_SCHEMA = (
    "batch_day DATE, report_time BIGINT, tenant STRING, footfall BIGINT, entered BIGINT, "
    "avg_revisit_gap DOUBLE, returning_visitors BIGINT, new_visitors BIGINT, avg_dwell DOUBLE, "
    "bounced BIGINT, deep_visits BIGINT, high_activity BIGINT, mid_activity BIGINT, "
    "low_activity BIGINT, dormant BIGINT"
)
_MERGES_SCHEMA = "through BIGINT"


@dataclass(frozen=True)
class IngestTables:
    """Where the application keeps its tables; all on shared storage."""

    history: str
    roster_stage: str
    quarantine: str
    kpi_sink: str | None = None
    # A relational table with the columns of KPI_SINK_SCHEMA that gets one row per reported day, and its store.
    published: str | None = None
    store: RelationalStore = RelationalStore.catalog()

    @property
    def device_seconds(self) -> str:
        return f"{self.history}-devices/seconds"

    @property
    def device_slices(self) -> str:
        return f"{self.history}-devices/slices"

    @property
    def device_merges(self) -> str:
        return f"{self.history}-devices/merges"


def batch_day(fetched_at: str = "fetched_at"):
    """UTC calendar day of a fetch time, independent of the session time zone."""
    return utc_day(F.unix_seconds(F.col(fetched_at)))


def _day_number(day: str = "batch_day"):
    return F.datediff(F.col(day), F.lit("1970-01-01").cast("date")).cast("long")


def report_days(
    roster: DataFrame,
    history: DataFrame,
    th: Thresholds = DEFAULT_THRESHOLDS,
    tenant: str = "test",
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
    first_day: datetime.date | None = None,
) -> DataFrame:
    """KPI rows per batch day of ``roster`` against ``history`` rows of days up to it.

    ``first_day``: no roster day is earlier. Then all history up to it counts as
    stored on that day, so devices aren't summarised for days that nobody asks for.
    """
    r = roster.withColumn("batch_id", _day_number())
    if first_day:
        older = F.col("batch_day") < F.lit(first_day)
        history = history.withColumn("batch_day", F.when(older, F.lit(first_day)).otherwise(F.col("batch_day")))
    h = history.withColumn("batch_id", _day_number())
    profiled = batch_profiles(h, roster_counts(r, ["batch_id"]), slice_seconds, only_requested=True)
    rows = kpi_report(profiled, ["batch_id"], th, tenant)
    return rows.select(
        F.date_add(F.lit("1970-01-01").cast("date"), F.col("batch_id").cast("int")).alias("batch_day"),
        "report_time",
        "tenant",
        *KPI_METRICS,
    )


def report_newest_day(
    roster: DataFrame, profiles: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS, tenant: str = "test"
) -> DataFrame:
    """The KPI row of the one batch day of ``roster``, from device profiles over all history up to it."""
    rows = kpi_rows(roster_counts(roster, ["batch_day"]), profiles, ["batch_day"], ["client"], th, tenant)
    return rows.select("batch_day", "report_time", "tenant", *KPI_METRICS)


def merge_stored_samples(spark: SparkSession, tables: IngestTables) -> None:
    """Merge the samples of all micro-batches stored since the last merge into the device state, in one go.

    A merge counts once its line is written, which happens last. Until then, the
    next attempt covers at least the same micro-batches under the same number, so
    it replaces all that a failed one left.
    """
    merged = read_or_empty(spark, tables.device_merges, _MERGES_SCHEMA).agg(F.max("through")).first()[0]
    first = 0 if merged is None else merged + 1
    # Reading back what was stored is cheaper than converting the elements of all bodies again.
    pending = streamed_table(spark, tables.history, HISTORY_SCHEMA).where(F.col("epoch") >= first)
    last = pending.agg(F.max("epoch")).first()[0]
    if last is None:
        return
    samples = pending.select("client", "time", "power")
    update_device_state(samples, tables.device_seconds, tables.device_slices, epoch_id=first)
    line = spark.createDataFrame([(last,)], _MERGES_SCHEMA)
    line.coalesce(1).write.mode("append").parquet(tables.device_merges)


def ingest_batch(
    batch: DataFrame,
    epoch_id: int,
    tables: IngestTables,
    th: Thresholds = DEFAULT_THRESHOLDS,
    tenant: str = "test",
) -> None:
    """Handle one micro-batch of payload rows (see the module docstring for the steps)."""
    spark = batch.sparkSession
    parsed = parse_envelopes(batch.withColumn("batch_day", batch_day()).withColumn("epoch", F.lit(epoch_id).cast("long")))
    parsed = parsed.persist()
    try:
        bad = parsed.where(F.col("reason").isNotNull()).select(
            "payload_id", "gateway_id", "fetched_at", "reason", "body", "batch_day", "epoch"
        )
        overwrite_partitions(bad, tables.quarantine, ["batch_day", "epoch"])

        keep = ["payload_id", "batch_day", "epoch"]
        power = flatten_feed(parsed, "power", keep)
        overwrite_partitions(
            power.select("payload_id", "element_no", "sniffer", "client", "power", "time", "batch_day", "epoch"),
            tables.history,
            ["batch_day", "epoch"],
        )
        if tables.kpi_sink is None:
            return
        roster = flatten_feed(parsed, "client", keep).select(
            "payload_id", "element_no", "sniffer", "client", "power", "time", "batch_day"
        )
        roster.write.mode("overwrite").parquet(tables.roster_stage)
        staged = spark.read.schema(ROSTER_SCHEMA).parquet(tables.roster_stage)
        rosters = f"{tables.roster_stage}-days"
        overwrite_partitions(staged.withColumn("epoch", F.lit(epoch_id).cast("long")), rosters, ["batch_day", "epoch"])
        first_day, last_day = parsed.agg(F.min("batch_day"), F.max("batch_day")).first()
        if first_day is not None:
            whole = read_or_empty(spark, rosters, ROSTER_SCHEMA).where(F.col("batch_day") >= F.lit(first_day))
            history = streamed_table(spark, tables.history, HISTORY_SCHEMA)
            # Days are folder names, so this opens no column of the history.
            later = history.where((F.col("batch_day") > F.lit(first_day)) & (F.col("epoch") < epoch_id))
            if first_day == last_day and later.isEmpty():
                merge_stored_samples(spark, tables)
                listed = whole.select("client").distinct()
                slices = read_or_empty(spark, tables.device_slices, SLICES_SCHEMA).join(listed, "client", "left_semi")
                rows = report_newest_day(whole, profiles_from_slices(slices), th, tenant)
            else:
                # What arrives late changes the rows of its day and of all later ones.
                rows = report_days(whole, history, th, tenant, first_day=first_day)
            overwrite_partitions(rows, tables.kpi_sink, ["batch_day"])
            if tables.published:
                reported = spark.read.schema(KPI_SINK_SCHEMA).parquet(tables.kpi_sink)
                append_by_position(tables.store, reported.where(F.col("batch_day") >= F.lit(first_day)), tables.published, ["batch_day"])
        empty_table(spark, tables.roster_stage, ROSTER_SCHEMA)
    finally:
        parsed.unpersist()


def start_ingest_stream(
    spark: SparkSession,
    landing: str,
    tables: IngestTables,
    checkpoint: str,
    files_per_trigger: int = 8,
    available_now: bool = True,
    processing_time: str = "10 seconds",
    th: Thresholds = DEFAULT_THRESHOLDS,
    tenant: str = "test",
) -> StreamingQuery:
    """Start the application over Parquet payload files landed under ``landing``.

    A new checkpoint reads all files again, so it needs new tables.
    """
    refuse_foreign_table(spark, checkpoint, tables.history)
    source = (
        spark.readStream.schema(PAYLOAD_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )
    writer = source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, epoch: ingest_batch(df, epoch, tables, th, tenant)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
