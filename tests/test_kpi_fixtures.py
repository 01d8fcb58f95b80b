"""Hand-checked KPI fixtures: the golden sample, every threshold edge, legacy ranking oddities."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from footfall.operators import kpis, profiles

SIGHTING = "sniffer INT, client STRING, power INT, time BIGINT, batch_id BIGINT"
METRICS = kpis.KPI_METRICS


def frame(spark, rows):
    return spark.createDataFrame(rows, SIGHTING)


def history_of(spec):
    """spec: {device: [(time, power), ...]} -> sighting rows in batch 0."""
    return [(1, dev, p, t, 0) for dev, samples in spec.items() for t, p in samples]


def snapshot_tuple(spark, roster_rows, history_rows, gap_mode="consecutive"):
    roster = frame(spark, roster_rows)
    history = frame(spark, history_rows)
    row = kpis.kpi_snapshot(roster, history, 0, gap_mode=gap_mode, report_time=0).first()
    return tuple(row[m] for m in METRICS)


def series_tuple(spark, roster_rows, history_rows, gap_mode="consecutive"):
    roster = frame(spark, roster_rows)
    history = frame(spark, history_rows)
    row = kpis.kpi_series(roster, history, gap_mode=gap_mode, report_time=0).where("batch_id = 0").first()
    return tuple(row[m] for m in METRICS)


# Made-up devices; names stand for MAC addresses.
GOLDEN = {
    "A": [(0, -88), (349, -89), (769, -62)],
    "B": [(0, -59), (24, -59), (42, -59)] + [(42 + 19 * i, -59 if i < 11 else -58) for i in range(1, 22)],
}


@pytest.mark.parametrize("gap_mode", ["consecutive", "pair_count"])
def test_golden_sample(spark, gap_mode):
    roster = [(1, "A", -80, 0, 0), (1, "B", -80, 0, 0)]
    hist = history_of(GOLDEN)
    prof = {r["client"]: r for r in profiles.device_profiles(frame(spark, hist)).collect()}
    assert prof["A"]["dwell"] == 769 and prof["A"]["max_gap"] == 420
    assert prof["A"]["avg_power"] == pytest.approx(-79.66666666666667)
    assert prof["B"]["dwell"] == 441 and prof["B"]["max_gap"] == 24
    assert prof["B"]["avg_power"] == pytest.approx(-58.541666666666664)
    want = (2, 1, -1.0, 0, 1, 605.0, 0, 0, 0, 0, 0, 0)
    assert snapshot_tuple(spark, roster, hist, gap_mode) == want
    assert series_tuple(spark, roster, hist, gap_mode) == want


BOUNDARIES = {
    "single": [(0, -50)],
    "rssi_edge": [(0, -64), (120, -66)],
    "rssi_in": [(0, -64), (121, -65)],
    "deep_below": [(0, -80), (1799, -80)],
    "deep_edge": [(0, -80), (1800, -80)],
    "ret_edge": [(0, -80), (3600, -80)],
    "high_lo": [(0, -80), (3601, -80)],
    "high_hi": [(0, -80), (129600, -80)],
    "mid_lo": [(0, -80), (129601, -80)],
    "mid_hi": [(0, -80), (691200, -80)],
    "low_lo": [(0, -80), (691201, -80)],
    "low_hi": [(0, -80), (2678400, -80)],
    "dormant": [(0, -80), (2678401, -80)],
}


@pytest.mark.parametrize("gap_mode", ["consecutive", "pair_count"])
def test_threshold_boundaries(spark, gap_mode):
    roster = [(1, d, -80, 0, 0) for d in BOUNDARIES]
    want = (13, 2, 1000286.2857142857, 7, -5, 539188.0, 2, 9, 2, 2, 2, 1)
    got = snapshot_tuple(spark, roster, history_of(BOUNDARIES), gap_mode)
    assert got[:2] == want[:2] and got[3:] == want[3:]
    assert got[2] == pytest.approx(want[2])
    assert series_tuple(spark, roster, history_of(BOUNDARIES), gap_mode) == got


TIES = {
    "twice": [(0, -80), (5000, -80)],
    "tie_lost": [(0, -80), (0, -80), (5000, -80)],
    "tie_fake": [(0, -80), (1000, -80), (1000, -80), (2000, -80), (3000, -80), (4000, -80), (5000, -80)],
    "tie_only": [(0, -80), (0, -80)],
    "off_roster": [(0, -80), (9000, -80)],
}
TIE_ROSTER = [(1, "twice", -80, 0, 0), (1, "twice", -80, 0, 0), (1, "tie_lost", -80, 0, 0),
              (1, "tie_fake", -80, 0, 0), (1, "tie_only", -80, 0, 0)]


def test_repeated_roster_rows_and_ties(spark):
    hist = history_of(TIES)
    assert snapshot_tuple(spark, TIE_ROSTER, hist) == (5, 0, 5000.0, 2, -2, 3750.0, 1, 3, 2, 0, 0, 0)
    assert snapshot_tuple(spark, TIE_ROSTER, hist, "pair_count") == (5, 0, 4000.0, 1, -1, 3750.0, 1, 3, 1, 0, 0, 0)
    assert series_tuple(spark, TIE_ROSTER, hist, "pair_count") == (5, 0, 4000.0, 1, -1, 3750.0, 1, 3, 1, 0, 0, 0)


def test_legacy_ranks_match_brute_force_pair_count(spark):
    hist = frame(spark, history_of(TIES))
    listed = frame(spark, TIE_ROSTER).groupBy("client").agg(F.count(F.lit(1)).alias("m"))
    got = {(r["client"], r["time"]): r["row_num"] for r in profiles.legacy_ranks(hist, listed).collect()}
    # Brute force: the legacy report joined m copies of every history row and counted pairs (a, b)
    # of joined rows of one device with b.time <= a.time, grouped by a.time.
    m = {"twice": 2, "tie_lost": 1, "tie_fake": 1, "tie_only": 1}
    for dev, mult in m.items():
        joined = [t for t, _ in TIES[dev] for _ in range(mult)]
        for t in set(joined):
            count = sum(1 for a in joined if a == t for b in joined if b <= a)
            assert got[(dev, t)] == count


def test_roster_device_without_history(spark):
    roster = [(1, "ghost", -80, 0, 0), (1, "single", -80, 0, 0)]
    hist = [(1, "single", -50, 0, 0)]
    assert snapshot_tuple(spark, roster, hist) == (2, 1, -1.0, 0, 1, 0.0, 1, 0, 0, 0, 0, 0)
    joined = profiles.roster_history_join(frame(spark, roster), frame(spark, hist)).collect()
    assert sorted(joined, key=lambda r: r["client"] is None) == [(1, "single", -50, 0, 0), (None, None, None, None, None)]


def test_late_sample_splits_the_longest_gap(spark):
    """Batch 2 sees gap 5000; a sample stored in batch 3 at time 2500 splits it."""
    hist = [(1, "d", -60, 0, 0), (1, "d", -60, 5000, 1), (1, "d", -60, 5100, 2), (1, "d", -90, 2500, 3)]
    roster = [(1, "d", -60, 0, 0), (1, "d", -60, 5100, 2), (1, "d", -60, 2500, 3)]
    rows = {r["batch_id"]: tuple(r[m] for m in METRICS) for r in kpis.kpi_series(frame(spark, roster), frame(spark, hist)).collect()}
    assert rows[0] == (1, 1, -1.0, 0, 1, 0.0, 1, 0, 0, 0, 0, 0)
    assert 1 not in rows
    assert rows[2] == (1, 1, 5000.0, 1, 0, 5100.0, 0, 1, 1, 0, 0, 0)
    assert rows[3] == (1, 0, -1.0, 0, 0, 5100.0, 0, 1, 0, 0, 0, 0)


def test_slicing_does_not_change_results(spark):
    hist = frame(spark, history_of(TIES) + history_of(GOLDEN) + history_of(BOUNDARIES))
    base = sorted(profiles.device_profiles(hist, slice_seconds=10**9).collect())
    for width in (1, 60, 900):
        assert sorted(profiles.device_profiles(hist, slice_seconds=width).collect()) == base
    ranks = sorted(profiles.sighting_rank(hist, slice_seconds=10**9).collect())
    assert sorted(profiles.sighting_rank(hist, slice_seconds=7).collect()) == ranks
