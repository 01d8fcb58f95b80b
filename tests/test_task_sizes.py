"""Work is dealt over tasks and files by the size of the stored table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from footfall.functions import ordering
from footfall.operators import kpis, profiles

SIGHTINGS = "sniffer INT, client STRING, power INT, time BIGINT, batch_id BIGINT"


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def history(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 4)
    return spark.createDataFrame([(1, f"D{i % 5}", -60, 700 * i, 1 + i % 3) for i in range(148)], SIGHTINGS)


def test_sightings_are_ordered_by_more_tasks_in_larger_tables(spark, history):
    listed = spark.createDataFrame([("D1", 2)], "client STRING, m BIGINT")
    for ordered in (profiles.legacy_ranks(history, listed), profiles.device_profiles(history), profiles.sighting_gaps(history)):
        assert ", 37), REPARTITION_BY_NUM" in plan_of(ordered)


def test_kpi_series_uses_more_tasks_for_larger_tables(spark, history):
    plan = plan_of(kpis.kpi_series(history, history))
    # Slices, days, spans of days, whole devices, and the roster.
    assert plan.count(", 37), REPARTITION_BY_NUM") == 5


def test_samples_are_not_sorted_to_find_listed_devices(spark, history, monkeypatch):
    roster = history.where("client <> 'D3'")
    plans = {}
    for few in (100, 1):
        monkeypatch.setattr(ordering, "FEW_DEVICES", few)
        report = kpis.kpi_snapshot(roster, history, 3, gap_mode="pair_count", report_time=0)
        series = kpis.kpi_series(roster, history, only_requested=True, report_time=0)
        plans[few] = ordering.look_up(history, roster.select("client").distinct(), ["client"], "left_semi")
        assert plans[few].count() == history.where("client <> 'D3'").count()
        plans[few, "rows"] = [*report.collect(), *series.orderBy("batch_id").collect()]
    assert "BroadcastHashJoin" in plan_of(plans[100]) and "ShuffledHashJoin" in plan_of(plans[1])
    assert plans[100, "rows"] == plans[1, "rows"]


def test_profiles_of_many_requested_devices_sort_no_samples_to_find_them(spark, history, monkeypatch):
    monkeypatch.setattr(ordering, "FEW_DEVICES", 1)
    requests = history.select("client", "batch_id").where("client <> 'D3'").distinct()
    found = kpis.batch_profiles(history, requests, only_requested=True)
    assert "ShuffledHashJoin" in plan_of(found)
    assert found.where("samples > 0").count() == requests.count()


def test_copies_of_a_device_that_is_listed_often_are_spread_over_tasks(spark, history):
    listed = [(1, client, -60, 0, 3) for client, times in (("D1", 2500), ("unheard", 2), (None, 3)) for _ in range(times)]
    joined = profiles.roster_history_join(spark.createDataFrame(listed, SIGHTINGS), history.coalesce(1))
    tasks = joined.groupBy("client", F.spark_partition_id().alias("task")).count().collect()
    copies = [r["count"] for r in tasks if r["client"] == "D1"]
    assert sum(copies) == 30 * 2500 and max(copies) <= 3 * profiles.COPIES_AT_ONCE
    assert sum(r["count"] for r in tasks if r["client"] is None) == 5
