"""Single metrics, odd times, letter case and interrupted writes, on the test tables or small ones built here."""

from __future__ import annotations

import datetime
from footfall.plans import reports
from tests.conftest import sf_dir
METRICS = {
    "entered": reports.kpi_entered,
    "footfall": reports.kpi_footfall,
    "avg_revisit_gap": reports.kpi_avg_revisit_gap,
    "returning_visitors": reports.kpi_returning,
    "new_visitors": reports.kpi_new,
    "avg_dwell": reports.kpi_avg_dwell,
    "bounced": reports.kpi_bounced,
    "deep_visits": reports.kpi_deep_visits,
    "high_activity": reports.kpi_high_activity,
    "mid_activity": reports.kpi_mid_activity,
    "low_activity": reports.kpi_low_activity,
    "dormant": reports.kpi_dormant,
}


def test_single_metrics_equal_the_kpi_series(spark):
    folder = sf_dir("sf0.001")
    series = reports.kpi_series(spark, folder).collect()
    for name, job in METRICS.items():
        got = {r["batch_id"]: r[name] for r in job(spark, folder).collect()}
        assert got == {r["batch_id"]: r[name] for r in series}, name
