"""Per-device profiles over stored signal history.

A device is one MAC spelling, compared exactly (``aa:..`` and ``AA:..`` are two
devices). Its profile covers every stored sample: dwell is last minus first
sighting, the mean signal counts repeated samples, and the longest gap is the
largest step between consecutive distinct sighting times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.config import DEFAULT_SLICE_SECONDS
from footfall.functions.ordering import deal, longest_gap, look_up, order_in_time, ordering_tasks, time_slice

PROFILE_COLUMNS = ["client", "samples", "first_time", "last_time", "dwell", "avg_power", "max_gap"]
#: Copies of one row that a task makes in one go.
COPIES_AT_ONCE = 1000


def usable(history: DataFrame) -> DataFrame:
    """Samples that can be placed: known device and known time."""
    return history.where(F.col("client").isNotNull() & F.col("time").isNotNull())


def device_profiles(
    history: DataFrame, slice_seconds: int = DEFAULT_SLICE_SECONDS, tasks: int | None = None
) -> DataFrame:
    """One row per device: samples, first_time, last_time, dwell, avg_power, max_gap.

    One shuffle on (device, time slice) carries all raw rows; everything after
    it works on one summary row per slice.
    """
    tasks = tasks or ordering_tasks(history)
    rows = usable(history).select("client", "time", "power").withColumn("_slice", time_slice("time", slice_seconds))
    per_second = (
        deal(rows, tasks, ["client", "_slice"])
        .groupBy("client", "_slice", "time")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum("power").alias("_sp"),
            F.count("power").alias("_cp"),
        )
    )
    in_slice = Window.partitionBy("client", "_slice").orderBy("time")
    slices = (
        per_second.withColumn("_step", F.col("time") - F.lag("time").over(in_slice))
        .groupBy("client", "_slice")
        .agg(
            F.min("time").alias("_lo"),
            F.max("time").alias("_hi"),
            F.max("_step").alias("_inner"),
            F.sum("_n").alias("_n"),
            F.sum("_sp").alias("_sp"),
            F.sum("_cp").alias("_cp"),
        )
    )
    across = Window.partitionBy("client").orderBy("_slice")
    return (
        deal(slices, tasks, ["client"])
        .withColumn("_cross", F.col("_lo") - F.lag("_hi").over(across))
        .groupBy("client")
        .agg(
            F.sum("_n").alias("samples"),
            F.min("_lo").alias("first_time"),
            F.max("_hi").alias("last_time"),
            F.try_divide(F.sum("_sp").cast("double"), F.sum("_cp")).alias("avg_power"),
            F.max(F.greatest("_inner", "_cross")).alias("max_gap"),
        )
        .withColumn("dwell", F.col("last_time") - F.col("first_time"))
        .select(*PROFILE_COLUMNS)
    )


def device_dwell(history: DataFrame) -> DataFrame:
    """Seconds from first to last sighting per device; 0 when heard in one second only."""
    return (
        usable(history)
        .groupBy("client")
        .agg((F.max("time") - F.min("time")).alias("dwell"))
    )


def device_avg_power(history: DataFrame) -> DataFrame:
    """Plain mean signal per device over every stored sample, whatever its time.

    Repeated samples and sentinel values count; NULL when no sample has a power.
    """
    return history.where(F.col("client").isNotNull()).groupBy("client").agg(F.avg("power").alias("avg_power"))


def distinct_seconds(history: DataFrame, slice_seconds: int, tasks: int) -> DataFrame:
    """(client, time) pairs heard at least once, dealt by device and time slice (``_slice``)."""
    times = usable(history).select("client", "time", time_slice("time", slice_seconds).alias("_slice"))
    return deal(times, tasks, ["client", "_slice"]).distinct()


def _in_order(history: DataFrame, slice_seconds: int) -> DataFrame:
    tasks = ordering_tasks(history)
    return order_in_time(distinct_seconds(history, slice_seconds, tasks), ["client"], tasks=tasks)


def device_max_gap(history: DataFrame, slice_seconds: int = DEFAULT_SLICE_SECONDS) -> DataFrame:
    """Longest absence per device; devices heard in one distinct second are absent."""
    tasks = ordering_tasks(history)
    return longest_gap(distinct_seconds(history, slice_seconds, tasks), ["client"], tasks=tasks)


def sighting_rank(history: DataFrame, slice_seconds: int = DEFAULT_SLICE_SECONDS) -> DataFrame:
    """Numbers each device's distinct sighting times 1, 2, 3... in time order."""
    return _in_order(history, slice_seconds).select("client", "time", F.col("position").alias("row_num"))


def sighting_gaps(history: DataFrame, slice_seconds: int = DEFAULT_SLICE_SECONDS) -> DataFrame:
    """Seconds since the previous distinct sighting time, for every time that has one."""
    return _in_order(history, slice_seconds).where(F.col("prev_time").isNotNull()).select(
        "client", "time", (F.col("time") - F.col("prev_time")).alias("gap")
    )


def legacy_ranks(
    history: DataFrame,
    listed: DataFrame,
    keys: list[str] | None = None,
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
    tasks: int | None = None,
) -> DataFrame:
    """The as-written legacy rank of each distinct sighting time.

    The legacy report joined the roster to history and then counted, for every
    joined row, the joined rows of the same device at or before its time. For a
    device listed m times with d(t) samples at time t and C(t) samples at or
    before t, that count is m * m * d(t) * C(t).

    ``listed`` holds (keys..., client, m); ``history`` holds the samples each
    key may see, with the same key columns. Returns keys, client, time, row_num.
    """
    keys = list(keys or [])
    tasks = tasks or ordering_tasks(history)
    sliced = usable(history).select(*keys, "client", "time", time_slice("time", slice_seconds).alias("_slice"))
    seen = look_up(sliced, listed.select(*keys, "client", "m"), [*keys, "client"])
    per_second = (
        deal(seen, tasks, [*keys, "client", "_slice"])
        .groupBy(*keys, "client", "_slice", "time")
        .agg(F.count(F.lit(1)).alias("_d"), F.max("m").alias("m"))
    )
    ordered = order_in_time(per_second, [*keys, "client"], weight="_d", tasks=tasks)
    return ordered.select(
        *keys,
        "client",
        "time",
        (F.col("m") * F.col("m") * F.col("_d") * F.col("position")).cast("long").alias("row_num"),
    )


def legacy_max_gap(ranks: DataFrame, keys: list[str] | None = None, tasks: int | None = None) -> DataFrame:
    """As-written longest gap: largest t2 - t1 over time pairs whose ranks differ by exactly one.

    Each time meets its partners at its own rank and at the next one, where
    only the latest t2 and the earliest t1 count; the gap may be negative when
    ties make a later rank belong to an earlier time.
    """
    keys = list(keys or [])
    none = F.lit(None).cast("long")
    ends = F.array(
        F.struct((F.col("row_num") + 1).alias("rank"), F.col("time").alias("t1"), none.alias("t2")),
        F.struct(F.col("row_num").alias("rank"), none.alias("t1"), F.col("time").alias("t2")),
    )
    met = ranks.select(*keys, "client", F.explode(ends).alias("_end")).select(*keys, "client", "_end.*")
    return (
        deal(met, tasks, [*keys, "client", "rank"])
        .groupBy(*keys, "client", "rank")
        .agg((F.max("t2") - F.min("t1")).alias("_gap"))
        .where(F.col("_gap").isNotNull())
        .groupBy(*keys, "client")
        .agg(F.max("_gap").alias("max_gap"))
    )


def _repeated(rows: DataFrame, times: str, tasks: int) -> DataFrame:
    """Each row as often as its column ``times`` says, without that column.

    Rows are dealt evenly before they are repeated, a row with many copies in
    stretches of ``COPIES_AT_ONCE``: no task gets all copies of one device.
    """
    starts = F.sequence(F.lit(0).cast("long"), F.col(times) - 1, F.lit(COPIES_AT_ONCE).cast("long"))
    copies = F.least(F.col(times) - F.col("_start"), F.lit(COPIES_AT_ONCE)).cast("int")
    return (
        rows.withColumn("_start", F.explode(starts))
        .repartition(tasks)
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), copies)))
        .drop(times, "_start", "_copy")
    )


def roster_history_join(roster_batch: DataFrame, history: DataFrame) -> DataFrame:
    """Every stored history row of each roster row's device, history columns only.

    A device listed m times returns each history row m times; a roster row whose
    device has no history (or has a NULL client) returns one row of NULLs.
    The roster is first reduced to one row per device with its count. History
    rows are repeated only after they were dealt evenly over the tasks, so a
    device that is both listed and heard often doesn't end up in one of them.
    """
    cols = history.columns
    listed = roster_batch.groupBy("client").agg(F.count(F.lit(1)).alias("_m"))
    known = history.where(F.col("client").isNotNull())
    matched = look_up(known, listed.where(F.col("client").isNotNull()), ["client"]).select(*cols, "_m")
    unmatched = listed.join(known.select("client").distinct(), "client", "left_anti").select(
        *[F.lit(None).cast(history.schema[c].dataType).alias(c) for c in cols], "_m"
    )
    return _repeated(matched.unionByName(unmatched), "_m", ordering_tasks(history))
