"""Ordering a device's sightings in time without sending one device to one task.

Windows partitioned by device alone put every sighting of a device into one
task; a MAC shared by many devices (a firmware default heard everywhere) can
hold a large share of all rows. Here the time axis is cut into fixed slices.
The window runs per (device, slice), so a busy device spreads over as many
tasks as it has slices, and a second, tiny window over one summary row per
slice carries the previous slice's last time and running totals across the
cut. Both steps are exact.

Spark sizes tasks by compressed bytes. Sightings compress so well that such a
task would hold many millions of them, and ordering takes memory per row. So
callers deal the rows over a number of tasks that rises with the table
(``ordering_tasks``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.config import DEFAULT_SLICE_SECONDS


#: Rows of a stored table for each task that orders them.
ROWS_PER_TASK = 500_000
#: Listed devices that every task may hold a copy of.
FEW_DEVICES = 100_000


def time_slice(time: str, slice_seconds: int) -> Column:
    return F.floor(F.col(time) / F.lit(slice_seconds)).cast("long")


def ordering_tasks(stored: DataFrame) -> int:
    """Tasks over which to deal the rows of ``stored``, so that the memory of one doesn't grow with the table."""
    return max(stored.sparkSession.sparkContext.defaultParallelism, -(-stored.count() // ROWS_PER_TASK))


def deal(df: DataFrame, tasks: int | None, keys: Sequence[str]) -> DataFrame:
    """Rows with equal keys in one of ``tasks`` tasks; None leaves the number to Spark."""
    return df.repartition(tasks, *keys) if tasks else df


def look_up(samples: DataFrame, listed: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join samples to a list of devices while only the list is held in memory.

    Spark would sort both sides of a join with a longer list, which takes memory
    for every sample of a task. A short list is copied to all tasks, so the
    samples stay where they are; a longer one is dealt by its keys.
    """
    few = listed.limit(FEW_DEVICES + 1).count() <= FEW_DEVICES
    return samples.join(listed.hint("broadcast" if few else "shuffle_hash"), list(keys), how)


def _sliced(df: DataFrame, time: str, slice_seconds: int) -> DataFrame:
    return df if "_slice" in df.columns else df.withColumn("_slice", time_slice(time, slice_seconds))


def order_in_time(
    df: DataFrame,
    keys: Sequence[str],
    time: str = "time",
    weight: str | None = None,
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
    tasks: int | None = None,
) -> DataFrame:
    """Add ``prev_time`` and ``position`` to rows that are distinct in (keys, time).

    Rows that were dealt by (keys, ``_slice``) keep that column, so they stay where they are.

    prev_time: the largest smaller time of the same key, NULL for the first.
    position: running total of ``weight`` (1 per row if None) over all rows of
        the key up to and including this one, in time order.
    """
    keys = list(keys)
    w_col = F.col(weight) if weight else F.lit(1)
    sliced = _sliced(df, time, slice_seconds).withColumn("_w", w_col.cast("long"))

    in_slice = Window.partitionBy(*keys, "_slice").orderBy(time)
    rows = sliced.withColumn("_prev_in", F.lag(time).over(in_slice)).withColumn(
        "_pos_in", F.sum("_w").over(in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )

    across = Window.partitionBy(*keys).orderBy("_slice")
    ends = sliced.groupBy(*keys, "_slice").agg(F.max(time).alias("_hi"), F.sum("_w").alias("_n"))
    slices = (
        deal(ends, tasks, keys)
        .withColumn("_prev_hi", F.lag("_hi").over(across))
        .withColumn(
            "_offset",
            F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        )
        .select(*keys, "_slice", "_prev_hi", "_offset")
    )
    return (
        rows.join(slices, [*keys, "_slice"])
        .withColumn("prev_time", F.coalesce("_prev_in", "_prev_hi"))
        .withColumn("position", (F.col("_offset") + F.col("_pos_in")).cast("long"))
        .drop("_slice", "_w", "_prev_in", "_pos_in", "_prev_hi", "_offset")
    )


def longest_gap(
    times: DataFrame,
    keys: Sequence[str],
    time: str = "time",
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
    tasks: int | None = None,
) -> DataFrame:
    """Largest step between consecutive distinct times per key; keys with one time are absent.

    ``times`` must be distinct in (keys, time). Only per-slice summaries
    (first, last, largest inner step) cross the slice boundary.
    """
    keys = list(keys)
    sliced = _sliced(times, time, slice_seconds)
    in_slice = Window.partitionBy(*keys, "_slice").orderBy(time)
    slices = (
        sliced.withColumn("_step", F.col(time) - F.lag(time).over(in_slice))
        .groupBy(*keys, "_slice")
        .agg(F.min(time).alias("_lo"), F.max(time).alias("_hi"), F.max("_step").alias("_inner"))
    )
    return merge_slices(deal(slices, tasks, keys), keys)


def merge_slices(slices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Combine per-slice (_slice, _lo, _hi, _inner) summaries into ``max_gap`` per key."""
    keys = list(keys)
    across = Window.partitionBy(*keys).orderBy("_slice")
    return (
        slices.withColumn("_cross", F.col("_lo") - F.lag("_hi").over(across))
        .groupBy(*keys)
        .agg(F.max(F.greatest("_inner", "_cross")).alias("max_gap"))
        .where(F.col("max_gap").isNotNull())
    )


#: The summary of a stretch of a device's time, see ``merge_stretches``.
STRETCH_COLUMNS = ["_lo", "_hi", "_inner", "_tail", "_n", "_sp", "_cp"]


def merge_stretches(parts: DataFrame, keys: Sequence[str], order: str, visit_gap: int) -> DataFrame:
    """Merge summaries of consecutive stretches of time into one per key.

    A summary holds the first and last time (_lo, _hi), the largest step between
    neighbouring times (_inner, NULL for a single time), the start of the last
    visit (_tail), visits being more than ``visit_gap`` seconds apart, and the
    number of samples, the sum of their powers and the number of powers (_n, _sp,
    _cp). Merged summaries can be merged again. Summaries of one and the same
    second may repeat.
    """
    keys = list(keys)
    step = F.col("_lo") - F.lag("_hi").over(Window.partitionBy(*keys).orderBy(order))
    starts = F.when(F.col("_tail") > F.col("_lo"), F.col("_tail")).when(
        F.col("_step").isNull() | (F.col("_step") > visit_gap), F.col("_lo")
    )
    return parts.withColumn("_step", step).groupBy(*keys).agg(
        F.min("_lo").alias("_lo"),
        F.max("_hi").alias("_hi"),
        F.max(F.greatest("_inner", F.nullif("_step", F.lit(0)))).alias("_inner"),
        F.max(starts).alias("_tail"),
        *[F.sum(c).alias(c) for c in ("_n", "_sp", "_cp")],
    )
