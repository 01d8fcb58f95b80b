"""Invariants of the KPI rows and profiles on the stored tables, and independence from input partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from footfall.operators import kpis, profiles
from footfall.sources.tables import read_table
from tests.conftest import sf_dir


def _tables(spark, name="sf0.01"):
    folder = sf_dir(name)
    return read_table(spark, folder, "roster_sightings"), read_table(spark, folder, "signal_history")


def test_kpi_invariants(spark):
    roster, history = _tables(spark)
    for mode in kpis.GAP_MODES:
        for r in kpis.kpi_series(roster, history, gap_mode=mode).collect():
            assert r["high_activity"] + r["mid_activity"] + r["low_activity"] + r["dormant"] == r["returning_visitors"]
            assert r["new_visitors"] + r["returning_visitors"] == r["entered"]
            assert r["returning_visitors"] <= r["deep_visits"]
            # Bounces and deep visits are disjoint sets of distinct devices, and footfall counts roster rows.
            assert r["bounced"] + r["deep_visits"] <= r["footfall"]
            assert (r["avg_revisit_gap"] == -1.0) == (r["returning_visitors"] == 0)


def test_gap_never_exceeds_dwell(spark):
    _, history = _tables(spark)
    bad = profiles.device_profiles(history).where(F.col("max_gap") > F.col("dwell")).count()
    assert bad == 0


def test_results_do_not_depend_on_partitioning(spark):
    roster, history = _tables(spark, "odd")
    cols = [c for c in kpis.kpi_series(roster, history).columns if c != "report_time"]
    base = sorted(kpis.kpi_series(roster, history).select(*cols).collect())
    for n in (1, 3, 17):
        shuffled = kpis.kpi_series(roster.repartition(n), history.repartition(n).orderBy(F.rand(7))).select(*cols)
        assert sorted(shuffled.collect()) == base
