"""The footfall KPI report: one row per roster batch (and optionally per site or tenant).

For a roster batch b, R is its roster rows and H the signal samples stored in
batches up to b. Each distinct roster device that H knows gets a profile over
all of its H rows; the row then counts footfall (roster rows, repeats and
unknown devices included), entries, bounces, deep visits, returning and new
visitors and the activity tiers of returning visitors.

Two ways to measure a device's longest absence are offered:

* ``"consecutive"`` (default): the largest step between consecutive distinct
  sighting times.
* ``"pair_count"``: the legacy report's as-written value, where repeated roster
  rows and tied seconds distort the ranking; kept for parity with reports that
  were already published.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.config import DEFAULT_SLICE_SECONDS, DEFAULT_THRESHOLDS, SECONDS_PER_DAY, Thresholds
from footfall.functions.ordering import STRETCH_COLUMNS, deal, look_up, merge_stretches, ordering_tasks, time_slice
from footfall.operators.profiles import device_profiles, legacy_max_gap, legacy_ranks, usable

KPI_METRICS = [
    "footfall",
    "entered",
    "avg_revisit_gap",
    "returning_visitors",
    "new_visitors",
    "avg_dwell",
    "bounced",
    "deep_visits",
    "high_activity",
    "mid_activity",
    "low_activity",
    "dormant",
]
KPI_COLUMNS = ["report_time", "tenant", *KPI_METRICS]

GAP_MODES = ("consecutive", "pair_count")

# Days whose summaries are merged before those of a device's whole history are.
SPAN_DAYS = 32


def processing_time() -> Column:
    """Wall-clock report stamp in whole Unix seconds."""
    return F.unix_seconds(F.current_timestamp())


def _stamp(report_time: Column | int | None) -> Column:
    if report_time is None:
        return processing_time()
    if isinstance(report_time, Column):
        return report_time.cast("long")
    return F.lit(int(report_time)).cast("long")


def kpi_aggregates(th: Thresholds = DEFAULT_THRESHOLDS) -> list[Column]:
    """The metrics as aggregate Columns over (roster device, row count, profile) rows.

    Input rows carry ``_rows`` (roster rows of the device, NULL devices
    included) and the profile columns ``dwell``, ``avg_power``, ``max_gap``,
    NULL for devices without history. Evaluated in one aggregation.
    """
    gap, dwell, power = F.col("max_gap"), F.col("dwell"), F.col("avg_power")
    returning = gap > th.returning_gap
    return [
        F.sum("_rows").cast("long").alias("footfall"),
        F.count_if(dwell.isNotNull() & (power > th.entered_power)).alias("entered"),
        F.coalesce(F.avg(F.when(returning, gap)), F.lit(-1.0)).alias("avg_revisit_gap"),
        F.count_if(returning).alias("returning_visitors"),
        F.coalesce(F.avg(dwell), F.lit(0.0)).alias("avg_dwell"),
        F.count_if(dwell <= th.bounce_dwell).alias("bounced"),
        F.count_if(dwell >= th.deep_dwell).alias("deep_visits"),
        F.count_if(returning & (gap <= th.high_gap)).alias("high_activity"),
        F.count_if((gap > th.high_gap) & (gap <= th.mid_gap)).alias("mid_activity"),
        F.count_if((gap > th.mid_gap) & (gap <= th.low_gap)).alias("low_activity"),
        F.count_if(gap > th.low_gap).alias("dormant"),
    ]


def kpi_rows(
    listed: DataFrame,
    profiles: DataFrame,
    group_keys: Sequence[str],
    join_keys: Sequence[str],
    th: Thresholds = DEFAULT_THRESHOLDS,
    tenant: Column | str | None = "test",
    report_time: Column | int | None = None,
) -> DataFrame:
    """Join roster devices to their profiles and aggregate one KPI row per group.

    listed: group keys, ``client`` and ``_rows`` (roster rows), one row per
        device and group; NULL clients form their own row and only add to
        footfall.
    profiles: join keys plus ``dwell``, ``avg_power`` and ``max_gap``.
    tenant: a constant label, or None when ``tenant`` is one of the group keys.
    """
    joined = listed.join(profiles.select(*join_keys, "dwell", "avg_power", "max_gap"), list(join_keys), "left")
    return kpi_report(joined, group_keys, th, tenant, report_time)


def kpi_report(
    profiled: DataFrame,
    group_keys: Sequence[str],
    th: Thresholds = DEFAULT_THRESHOLDS,
    tenant: Column | str | None = "test",
    report_time: Column | int | None = None,
) -> DataFrame:
    """One KPI row per group of roster devices (``_rows``) that carry their profile, NULL without history."""
    agg = profiled.groupBy(*group_keys).agg(*kpi_aggregates(th))
    tenant_col = F.col("tenant") if tenant is None else F.lit(tenant) if isinstance(tenant, str) else tenant
    return agg.select(
        *[k for k in group_keys if k != "tenant"],
        _stamp(report_time).alias("report_time"),
        tenant_col.cast("string").alias("tenant"),
        "footfall",
        "entered",
        "avg_revisit_gap",
        "returning_visitors",
        (F.col("entered") - F.col("returning_visitors")).alias("new_visitors"),
        "avg_dwell",
        "bounced",
        "deep_visits",
        "high_activity",
        "mid_activity",
        "low_activity",
        "dormant",
    )


def batch_profiles(
    history: DataFrame,
    requests: DataFrame,
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
    only_requested: bool = False,
) -> DataFrame:
    """Each request with its device's profile over the samples stored in batches up to its own.

    ``requests`` has one row per (client, batch_id), other columns are kept. Adds
    samples, first_time, last_time, dwell, avg_power, max_gap and
    last_visit_dwell, all NULL where the device has no such samples.

    A request takes the version of its device (``device_versions``) that stands
    before it in batch order, so nothing is joined and a device is left with one
    row per batch that stored samples of it and one per request.

    ``only_requested`` first keeps the history of requested devices only,
    which pays off when few devices are asked for (one streaming micro-batch).
    """
    tasks = ordering_tasks(history)
    h = usable(history).select("client", "time", "power", "batch_id")
    if only_requested:
        h = look_up(h, requests.select("client").distinct(), ["client"], "left_semi")
    return profiles_at(device_versions(h, slice_seconds, tasks), requests, tasks)


def profiles_at(versions: DataFrame, requests: DataFrame, tasks: int | None = None) -> DataFrame:
    """Requests answered from the versions of each device (see ``batch_profiles``)."""
    state = F.struct(*STRETCH_COLUMNS).alias("_state")
    stages = versions.select("client", F.col("_from").alias("batch_id"), state, F.lit(0).alias("_req"))
    upto = Window.partitionBy("client").orderBy("batch_id", "_req").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = stages.unionByName(requests.withColumn("_req", F.lit(1)), allowMissingColumns=True)
    answered = (
        deal(both, tasks, ["client"])
        .withColumn("_state", F.last("_state", ignorenulls=True).over(upto))
        .where(F.col("_req") == 1)
    )
    return answered.select(
        *requests.columns,
        F.col("_state._n").alias("samples"),
        F.col("_state._lo").alias("first_time"),
        F.col("_state._hi").alias("last_time"),
        (F.col("_state._hi") - F.col("_state._lo")).alias("dwell"),
        F.try_divide(F.col("_state._sp").cast("double"), F.col("_state._cp")).alias("avg_power"),
        F.col("_state._inner").alias("max_gap"),
        (F.col("_state._hi") - F.col("_state._tail")).alias("last_visit_dwell"),
    )


def _merged(parts: DataFrame, keys: Sequence[str], *further: Column) -> DataFrame:
    """The versions of each key group, merged from those of its parts, with ``further`` columns.

    Rows carry the batch that brought them (_from) and, if a later version
    replaces them, the batch that did (_until). Each row of ``parts`` counts in
    every version of its group in which it is valid.
    """
    all_ = F.array_sort(F.collect_set("_from").over(Window.partitionBy(*keys)))
    spans = F.transform("_all", lambda v, i: F.struct(v.alias("v"), F.get("_all", i + 1).alias("next")))
    valid = F.filter(spans, lambda s: (s["v"] >= F.col("_from")) & (F.col("_until").isNull() | (s["v"] < F.col("_until"))))
    rows = parts.withColumn("_all", all_).select(*keys, *STRETCH_COLUMNS, F.explode(valid).alias("_v"))
    merged = merge_stretches(rows, [*keys, "_v"], "_lo", DEFAULT_THRESHOLDS.returning_gap)
    return merged.select("client", F.col("_v.v").alias("_from"), F.col("_v.next").alias("_until"), *STRETCH_COLUMNS, *further)


def device_versions(history: DataFrame, slice_seconds: int = DEFAULT_SLICE_SECONDS, tasks: int | None = None) -> DataFrame:
    """What is known of each device after every storage batch that added samples of it.

    Returns client, _from (the batch), _until (the next such batch) and the
    summary that ``merge_stretches`` describes.

    A late sample can split an old gap, so the longest gap can't be carried from
    batch to batch. Instead, the time axis is a tree: slices, days, spans of days,
    everything. Each node is summarised once per batch that changed it, from the
    versions of its parts. So the samples of a busy device spread over many tasks,
    and what is left to merge for a whole device is a few spans per batch.
    """
    tasks = tasks or ordering_tasks(history)
    none = F.lit(None).cast("long")
    parts = (
        deal(history.withColumn("_unit", time_slice("time", slice_seconds)), tasks, ["client", "_unit"])
        .groupBy("client", "_unit", F.col("batch_id").alias("_from"), none.alias("_until"), F.col("time").alias("_lo"))
        .agg(
            F.max("time").alias("_hi"),
            F.max(none).alias("_inner"),
            F.max("time").alias("_tail"),
            F.count(F.lit(1)).alias("_n"),
            F.sum("power").alias("_sp"),
            F.count("power").alias("_cp"),
        )
    )
    widths = [slice_seconds, SECONDS_PER_DAY, SPAN_DAYS * SECONDS_PER_DAY]
    for width, wider in zip(widths, widths[1:]):
        wider_unit = F.floor(F.col("_unit") * width / wider).alias("_unit")
        parts = deal(_merged(parts, ["client", "_unit"], wider_unit), tasks, ["client", "_unit"])
    return _merged(deal(_merged(parts, ["client", "_unit"]), tasks, ["client"]), ["client"])


def legacy_batch_gaps(history: DataFrame, listed: DataFrame, slice_seconds: int = DEFAULT_SLICE_SECONDS) -> DataFrame:
    """As-written longest gap per (client, batch_id) request, m = its roster rows.

    Ranks are m * m * d(t) * C(t), so two ranks of one device differ by a
    multiple of m * m; for m >= 2 no two differ by exactly one and the gap is
    NULL. Only devices listed once in their batch are ranked, each over the
    samples stored up to that batch.
    """
    once = listed.where(F.col("client").isNotNull() & (F.col("_rows") == 1)).select("client", "batch_id")
    stored = usable(history).select("client", "time", F.col("batch_id").alias("_stored"))
    seen = look_up(stored, once, ["client"]).where(F.col("_stored") <= F.col("batch_id")).drop("_stored")
    tasks = ordering_tasks(seen)
    ranks = legacy_ranks(seen, once.withColumn("m", F.lit(1)), ["batch_id"], slice_seconds, tasks)
    return legacy_max_gap(ranks, ["batch_id"], tasks)


def roster_counts(roster: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roster rows per (keys, client); NULL clients form their own group."""
    return roster.groupBy(*keys, "client").agg(F.count(F.lit(1)).alias("_rows"))


def kpi_series(
    roster: DataFrame,
    history: DataFrame,
    th: Thresholds = DEFAULT_THRESHOLDS,
    gap_mode: str = "consecutive",
    tenant: str = "test",
    report_time: Column | int | None = None,
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
    only_requested: bool = False,
) -> DataFrame:
    """One KPI row per roster batch_id, each judged against history stored up to that batch."""
    profiled = series_profiles(roster_counts(roster, ["batch_id"]), history, gap_mode, slice_seconds, only_requested)
    return kpi_report(profiled, ["batch_id"], th, tenant, report_time)


def visit_kpi_series(
    roster: DataFrame,
    history: DataFrame,
    th: Thresholds = DEFAULT_THRESHOLDS,
    tenant: str = "test",
    report_time: Column | int | None = None,
) -> DataFrame:
    """The KPI series with the dwell of each device's latest visit instead of its whole history."""
    profiled = batch_profiles(history, roster_counts(roster, ["batch_id"]))
    return kpi_report(profiled.withColumn("dwell", F.col("last_visit_dwell")), ["batch_id"], th, tenant, report_time)


def per_sniffer_kpi_series(
    roster: DataFrame,
    history: DataFrame,
    th: Thresholds = DEFAULT_THRESHOLDS,
    tenant: str = "test",
    report_time: Column | int | None = None,
) -> DataFrame:
    """One KPI row per sniffer and roster batch, as if that sniffer were the only one.

    A device counts as another device at every sniffer that hears it.
    """
    own = F.when(F.col("client").isNotNull(), F.struct("sniffer", "client"))
    listed = roster_counts(roster.withColumn("client", own), ["sniffer", "batch_id"])
    return kpi_report(batch_profiles(history.withColumn("client", own), listed), ["sniffer", "batch_id"], th, tenant, report_time)


def series_profiles(
    listed: DataFrame,
    history: DataFrame,
    gap_mode: str,
    slice_seconds: int,
    only_requested: bool = False,
) -> DataFrame:
    """Every listed (client, batch_id) with its profile under the chosen gap mode."""
    if gap_mode not in GAP_MODES:
        raise ValueError(f"gap_mode must be one of {GAP_MODES}")
    profiled = batch_profiles(history, listed, slice_seconds, only_requested)
    if gap_mode == "pair_count":
        legacy = legacy_batch_gaps(history, listed, slice_seconds)
        profiled = profiled.drop("max_gap").join(legacy, ["client", "batch_id"], "left")
    return profiled


def snapshot_profiles(
    roster_batch: DataFrame,
    history_upto: DataFrame,
    gap_mode: str = "consecutive",
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
) -> DataFrame:
    """Profiles of one roster batch's devices over the given history (already cut at the batch)."""
    if gap_mode not in GAP_MODES:
        raise ValueError(f"gap_mode must be one of {GAP_MODES}")
    listed = roster_counts(roster_batch, []).where(F.col("client").isNotNull())
    tasks = ordering_tasks(history_upto)
    seen = look_up(history_upto, listed.select("client"), ["client"], "left_semi")
    profiles = device_profiles(seen, slice_seconds, tasks)
    if gap_mode == "pair_count":
        ranks = legacy_ranks(history_upto, listed.withColumnRenamed("_rows", "m"), None, slice_seconds, tasks)
        profiles = profiles.drop("max_gap").join(legacy_max_gap(ranks, None, tasks), "client", "left")
    return profiles


def kpi_snapshot(
    roster: DataFrame,
    history: DataFrame,
    batch_id: int,
    th: Thresholds = DEFAULT_THRESHOLDS,
    gap_mode: str = "consecutive",
    tenant: str = "test",
    report_time: Column | int | None = None,
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
) -> DataFrame:
    """The KPI row of one roster batch; no row when that batch has no roster rows."""
    roster_batch = roster.where(F.col("batch_id") == F.lit(batch_id))
    history_upto = history.where(F.col("batch_id") <= F.lit(batch_id))
    profiles = snapshot_profiles(roster_batch, history_upto, gap_mode, slice_seconds)
    listed = roster_counts(roster_batch, ["batch_id"])
    return kpi_rows(listed, profiles, ["batch_id"], ["client"], th, tenant, report_time).drop("batch_id")
