"""Thresholds and tuning knobs shared by all jobs."""

from __future__ import annotations

from dataclasses import dataclass

# Whole days since 2026-03-01 00:00 UTC number the daily ingest batches.
BATCH_EPOCH_SECONDS = 1772323200
SECONDS_PER_DAY = 86400

# Signal value some sniffers report when they could not read the strength.
SENTINEL_POWER = -127


@dataclass(frozen=True)
class Thresholds:
    """Segment thresholds of the KPI report.

    entered_power: a device entered the shop if its mean signal (dBm) is
        strictly above this value.
    returning_gap: a device is a returning visitor if its longest absence
        between two sightings is strictly longer than this many seconds.
    bounce_dwell: a stay of at most this many seconds is a bounce.
    deep_dwell: a stay of at least this many seconds is a deep visit.
    high_gap, mid_gap, low_gap: inclusive upper bounds (seconds) of the high,
        mid and low activity tiers of returning visitors; longer absences are
        dormant.
    """

    entered_power: float = -65.0
    returning_gap: int = 3600
    bounce_dwell: int = 120
    deep_dwell: int = 1800
    high_gap: int = 129600
    mid_gap: int = 691200
    low_gap: int = 2678400


DEFAULT_THRESHOLDS = Thresholds()

# Width of the time slices used to split one device's sightings across tasks
# when ordering them. A device heard all day at every site then spreads over
# many tasks instead of one; the per-device merge touches one row per slice.
DEFAULT_SLICE_SECONDS = 900
