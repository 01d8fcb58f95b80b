"""Audits of stored sightings and the vendor lookup: late, repeated and mis-spelt rows."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.columns import hex_digits_upper, storage_day


def late_samples(history: DataFrame) -> DataFrame:
    """Per ingest batch: rows, rows heard on an earlier day than the batch, and the largest lateness in days."""
    lateness = F.col("batch_id") - storage_day("time")
    return history.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lateness >= 1).alias("late_rows"),
        F.max(lateness).alias("max_lateness"),
    )


def repeated_samples(history: DataFrame) -> DataFrame:
    """Samples stored more than once (NULLs equal), with the batches that stored them."""
    return (
        history.groupBy("sniffer", "client", "power", "time")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("batch_id").alias("batches"),
            F.min("batch_id").alias("first_batch_id"),
            F.max("batch_id").alias("last_batch_id"),
        )
        .where(F.col("copies") >= 2)
    )


def mac_case_variants(history: DataFrame, roster: DataFrame) -> DataFrame:
    """MACs stored under more than one letter case, with the rows each table holds for them."""
    spellings = (
        history.where(F.col("client").isNotNull())
        .groupBy("client")
        .agg(F.count(F.lit(1)).alias("_h"))
        .join(
            roster.where(F.col("client").isNotNull()).groupBy("client").agg(F.count(F.lit(1)).alias("_r")),
            "client",
            "full",
        )
    )
    return (
        spellings.groupBy(F.translate("client", ascii_lowercase, ascii_uppercase).alias("mac"))
        .agg(
            F.count(F.lit(1)).alias("spellings"),
            F.coalesce(F.sum("_h"), F.lit(0)).cast("long").alias("history_rows"),
            F.coalesce(F.sum("_r"), F.lit(0)).cast("long").alias("roster_rows"),
        )
        .where(F.col("spellings") >= 2)
    )


def oui_prefix_conflicts(oui: DataFrame) -> DataFrame:
    """Vendor-lookup prefixes written several ways or mapped to several vendor spellings."""
    return (
        oui.groupBy(hex_digits_upper("prefix").alias("prefix_norm"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("prefix").alias("spellings"),
            F.count_distinct("vendor").alias("vendors"),
            F.count_if(F.col("vendor").isNull()).alias("null_vendors"),
        )
        .where(F.col("rows") > 1)
        .select(F.col("prefix_norm").alias("prefix"), "rows", "spellings", "vendors", "null_vendors")
    )


def top_devices_by_samples(history: DataFrame, k: int = 20) -> DataFrame:
    """The k most heard devices with their share of all stored rows.

    The top-k is taken per partition and merged (Spark's TakeOrderedAndProject);
    only k rows reach the final ranking.
    """
    total = history.count()
    top = (
        history.where(F.col("client").isNotNull())
        .groupBy("client")
        .agg(F.count(F.lit(1)).alias("samples"))
        .orderBy(F.col("samples").desc(), F.col("client").asc())
        .limit(k)
    )
    order = Window.orderBy(F.col("samples").desc(), F.col("client").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "client",
        "samples",
        (F.col("samples") / F.lit(float(total) if total else None)).alias("share"),
    )
