"""Reading the stored tables by name from a folder of Parquet files or a catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HISTORY = "signal_history"
ROSTER = "roster_sightings"
PAYLOADS = "payloads"
GATEWAYS = "gateways"
OUI = "oui_vendors"
CONNECTIONS = "ap_connections"
PROBES = "probe_networks"
SNIFFER_PROBES = "sniffer_probes"
ACCESS_POINTS = "access_points"
ZONES = "gateway_zones"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table: ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def catalog_table(spark: SparkSession, database: str | None, name: str) -> DataFrame:
    """A table registered in the session catalog, optionally in a named database."""
    return spark.table(f"{database}.{name}" if database else name)


def latest_batch(roster: DataFrame) -> int | None:
    """Largest roster batch id; the default batch of single-batch reports."""
    return roster.agg(F.max("batch_id")).first()[0]
