"""Approximate queries stay inside their stated error bounds against exact answers."""

from __future__ import annotations

import math

from footfall.plans import reports
from tests.conftest import duck_for, sf_dir


def test_daily_devices_within_five_percent(spark):
    folder = sf_dir("sf0.01")
    got = {r["day"]: r["devices"] for r in reports.approx_daily_devices(spark, folder).collect()}
    exact = dict(
        duck_for(folder)
        .execute(
            "SELECT CAST(to_timestamp(time) AS DATE), count(DISTINCT client) FROM signal_history "
            "WHERE client IS NOT NULL AND time IS NOT NULL GROUP BY 1"
        )
        .fetchall()
    )
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def _quantile_bounds(values, q, eps=0.01):
    """Exact quantiles at q - eps and q + eps (nearest rank)."""
    values = sorted(values)
    n = len(values)
    lo = values[min(n - 1, max(0, math.ceil((q - eps) * n) - 1))]
    hi = values[min(n - 1, max(0, math.ceil((q + eps) * n) - 1))]
    return lo, hi


def test_power_quantiles_rank_error(spark):
    folder = sf_dir("sf0.01")
    rows = {r["sniffer"]: r for r in reports.approx_power_quantiles(spark, folder).collect()}
    con = duck_for(folder)
    for sniffer, samples, values in con.execute(
        "SELECT sniffer, count(*), list(power) FROM signal_history WHERE power IS NOT NULL GROUP BY sniffer"
    ).fetchall():
        assert rows[sniffer]["samples"] == samples
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            lo, hi = _quantile_bounds(values, q)
            assert lo <= rows[sniffer][col] <= hi


def test_dwell_quantiles_rank_error(spark):
    folder = sf_dir("sf0.01")
    rows = {r["gateway_id"]: r for r in reports.approx_dwell_quantiles(spark, folder).collect()}
    con = duck_for(folder)
    exact = con.execute(
        """WITH m AS (SELECT DISTINCT gateway_id, unnest(sniffers) AS sniffer FROM gateways),
           d AS (SELECT m.gateway_id, h.client, max(h.time) - min(h.time) AS dwell
                 FROM signal_history h JOIN m USING (sniffer)
                 WHERE h.client IS NOT NULL AND h.time IS NOT NULL GROUP BY 1, 2)
           SELECT gateway_id, count(*), list(dwell) FROM d GROUP BY 1"""
    ).fetchall()
    assert set(rows) == {g for g, _, _ in exact}
    for gateway, devices, values in exact:
        assert rows[gateway]["devices"] == devices
        for q, col in ((0.5, "p50_dwell"), (0.9, "p90_dwell")):
            lo, hi = _quantile_bounds(values, q)
            assert lo <= rows[gateway][col] <= hi


def test_heavy_devices_bounds(spark):
    folder = sf_dir("sf0.01")
    got = {r["client"]: r["samples"] for r in reports.approx_heavy_devices(spark, folder).collect()}
    con = duck_for(folder)
    total = con.execute("SELECT count(*) FROM signal_history").fetchall()[0][0]
    exact = dict(con.execute("SELECT client, count(*) FROM signal_history WHERE client IS NOT NULL GROUP BY 1").fetchall())
    for client, n in exact.items():
        if n >= 0.01 * total:
            assert client in got
    for client, est in got.items():
        assert exact[client] >= 0.009 * total
        assert abs(est - exact[client]) <= 0.001 * total
