"""Visits: a device's history split wherever it went unheard for more than an hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.config import DEFAULT_SLICE_SECONDS, DEFAULT_THRESHOLDS, Thresholds
from footfall.functions.ordering import time_slice
from footfall.operators.profiles import usable

VISIT_BUCKETS = ["bounce", "short", "deep"]


def device_visits(
    history: DataFrame,
    th: Thresholds = DEFAULT_THRESHOLDS,
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
) -> DataFrame:
    """One row per device and visit: visit_no, start, end, dwell, samples and mean signal.

    A visit starts at a device's first distinct time and at every time more
    than ``th.returning_gap`` seconds after the previous one. Visit numbers
    are running counts of starts; as in the ordering helpers, they are
    computed per (device, time slice) and offset by the starts of earlier
    slices, so no task holds a whole busy device.
    """
    gap = th.returning_gap
    seconds = (
        usable(history)
        .select("client", "time", "power")
        .withColumn("_slice", time_slice("time", slice_seconds))
        .repartition("client", "_slice")
        .groupBy("client", "_slice", "time")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("power").alias("_sp"), F.count("power").alias("_cp"))
    )
    in_slice = Window.partitionBy("client", "_slice").orderBy("time")
    upto = in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_in = F.lag("time").over(in_slice)
    rows = seconds.withColumn("_prev_in", prev_in).withColumn(
        "_inner_starts", F.sum(F.when(F.col("time") - F.col("_prev_in") > gap, 1).otherwise(0)).over(upto)
    )
    across = Window.partitionBy("client").orderBy("_slice")
    slices = (
        rows.groupBy("client", "_slice")
        .agg(F.min("time").alias("_lo"), F.max("time").alias("_hi"), F.max("_inner_starts").alias("_inner"))
        .withColumn("_prev_hi", F.lag("_hi").over(across))
        .withColumn(
            "_head", F.when(F.col("_prev_hi").isNull() | (F.col("_lo") - F.col("_prev_hi") > gap), 1).otherwise(0)
        )
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum(F.col("_head") + F.col("_inner")).over(across.rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select("client", "_slice", "_head", "_offset")
    )
    numbered = rows.join(slices, ["client", "_slice"]).withColumn(
        "visit_no", (F.col("_offset") + F.col("_head") + F.col("_inner_starts")).cast("int")
    )
    return (
        numbered.groupBy("client", "visit_no")
        .agg(
            F.min("time").alias("visit_start"),
            F.max("time").alias("visit_end"),
            F.sum("_n").cast("long").alias("samples"),
            F.try_divide(F.sum("_sp").cast("double"), F.sum("_cp")).alias("avg_power"),
        )
        .select(
            "client",
            "visit_no",
            "visit_start",
            "visit_end",
            (F.col("visit_end") - F.col("visit_start")).alias("dwell"),
            "samples",
            "avg_power",
        )
    )


def visit_dwell_histogram(
    spark: SparkSession,
    visits: DataFrame,
    th: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Visits and distinct devices per dwell bucket: bounce, short stay, deep visit; all three listed."""
    bucket = (
        F.when(F.col("dwell") <= th.bounce_dwell, F.lit("bounce"))
        .when(F.col("dwell") < th.deep_dwell, F.lit("short"))
        .otherwise(F.lit("deep"))
    )
    per_device = visits.groupBy(bucket.alias("bucket"), "client").agg(F.count(F.lit(1)).alias("_n"))
    counted = per_device.groupBy("bucket").agg(
        F.sum("_n").cast("long").alias("visits"), F.count(F.lit(1)).alias("devices")
    )
    labels = spark.createDataFrame([(b,) for b in VISIT_BUCKETS], "bucket string")
    return labels.join(F.broadcast(counted), "bucket", "left").select(
        "bucket",
        F.coalesce("visits", F.lit(0)).cast("long").alias("visits"),
        F.coalesce("devices", F.lit(0)).cast("long").alias("devices"),
    )
