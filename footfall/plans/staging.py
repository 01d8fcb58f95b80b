"""The relational flow: draining staging tables and publishing KPI rows to a report table."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.kpis import kpi_series
from footfall.plans.tables import read_or_empty
from footfall.session import scratch_path
from footfall.sources.tables import HISTORY, ROSTER, read_table
from footfall.sources.relational import ARRIVAL, RelationalStore, append_by_position, read_in_ranges

# Staged tables and the numeric column used to split their reads; the vendor
# lookup is never drained.
STAGED_TABLES = {
    "roster_sightings": "time",
    "signal_history": "time",
    "ap_connections": "time",
    "probe_networks": "time",
}

REPORT_COLUMNS = (
    "batch_id BIGINT, report_time BIGINT, tenant STRING, footfall BIGINT, entered BIGINT, "
    "avg_revisit_gap DOUBLE, returning_visitors BIGINT, new_visitors BIGINT, avg_dwell DOUBLE, "
    "bounced BIGINT, deep_visits BIGINT, high_activity BIGINT, mid_activity BIGINT, "
    "low_activity BIGINT, dormant BIGINT"
)


def drain_staging(
    spark: SparkSession,
    store: RelationalStore,
    durable_root: str,
    tables: dict[str, str | None] | None = None,
    parts: int = 8,
) -> DataFrame:
    """Copy each staged table to a new folder ``durable_root/<table>/drain=<id>`` and then empty it.

    From a table partitioned by arrival, only the arrivals that were there when
    the drain began are copied and removed, so its writers may go on. Writers of
    other tables must be paused. Each table is read in parallel by
    key ranges and written as Parquet; it is emptied only after its copy has
    been written and holds as many rows. Earlier drains stay, and an empty table
    adds nothing to them. A table that fails keeps its rows and doesn't stop the
    others; an error that names it follows when they are done. Returns one row
    per table: table_name, rows_copied, rows_left.
    """
    tables = dict(STAGED_TABLES if tables is None else tables)

    def drain(name: str) -> tuple[str, int, int]:
        arrivals = store.arrivals(spark, name)
        staged = read_in_ranges(spark, store, name, tables[name], parts)
        if arrivals is not None:
            staged = staged.where(F.col(ARRIVAL).isin(arrivals)).drop(ARRIVAL)
        expected = staged.count() if arrivals is not None else store.read(spark, name).count()
        if expected == 0:
            return name, 0, 0
        target = f"{durable_root}/{name}/drain={uuid.uuid4().hex[:12]}"
        staged.write.parquet(target)
        copied = spark.read.parquet(target).count()
        if copied != expected:
            raise RuntimeError(f"{target} holds {copied} of {expected} rows")
        if arrivals is None:
            store.truncate(spark, name)
        else:
            store.drop_arrivals(spark, name, arrivals)
        return name, copied, store.read(spark, name).count()

    report, failed = [], []
    with ThreadPoolExecutor(max(1, len(tables))) as pool:
        drains = {name: pool.submit(drain, name) for name in tables}
    for name, done in drains.items():
        if done.exception() is None:
            report.append(done.result())
        else:
            logging.getLogger(__name__).error("draining %s failed; its rows stay staged", name, exc_info=done.exception())
            failed.append(name)
    if failed:
        raise RuntimeError(f"not drained: {', '.join(failed)}")
    return spark.createDataFrame(report, "table_name STRING, rows_copied BIGINT, rows_left BIGINT")


def durable_copy(spark: SparkSession, store: RelationalStore, durable_root: str, name: str) -> DataFrame:
    """Everything that drains have copied from one staged table so far."""
    return read_or_empty(spark, f"{durable_root}/{name}", store.read(spark, name).drop(ARRIVAL).schema)


def create_report_table(spark: SparkSession, name: str, location: str) -> None:
    """A catalog report table in the target column order, if it does not exist yet."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({REPORT_COLUMNS}) USING parquet LOCATION '{location}'")


def publish_kpi_series(
    store: RelationalStore,
    table: str,
    roster: DataFrame,
    history: DataFrame,
    retries: Sequence[int] = (0, 1),
) -> DataFrame:
    """Write the KPI series to the report table, again as a retry would, and read the table back.

    Batches already present are skipped each time, so the table ends with one
    row per roster batch.
    """
    spark = roster.sparkSession
    rows = kpi_series(roster, history).persist()
    try:
        for _ in retries:
            append_by_position(store, rows, table, ["batch_id"])
    finally:
        rows.unpersist()
    return store.read(spark, table)


def kpi_sink_append(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the KPI series of the stored tables to a fresh catalog report table, twice, and read it back."""
    table = f"kpi_report_{uuid.uuid4().hex[:12]}"
    create_report_table(spark, table, scratch_path(spark, table))
    return publish_kpi_series(
        RelationalStore.catalog(), table, read_table(spark, folder, ROSTER), read_table(spark, folder, HISTORY)
    )
