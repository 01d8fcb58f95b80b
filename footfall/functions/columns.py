"""Column expressions used across jobs; all stay inside Spark's generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.config import BATCH_EPOCH_SECONDS, SECONDS_PER_DAY, Thresholds


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(seconds: str | Column) -> Column:
    """UTC calendar date of a Unix-seconds column, independent of the session time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(col(seconds) / SECONDS_PER_DAY).cast("int"))


def utc_hour(seconds: str | Column) -> Column:
    """Start of the UTC hour of a Unix-seconds column as a TIMESTAMP."""
    return F.timestamp_seconds(F.floor(col(seconds) / 3600) * 3600)


def storage_day(seconds: str | Column) -> Column:
    """Daily ingest batch number (whole days since 2026-03-01 UTC) a time falls in."""
    return F.floor((col(seconds) - F.lit(BATCH_EPOCH_SECONDS)) / SECONDS_PER_DAY).cast("long")


def hex_digits_upper(mac: str | Column) -> Column:
    """A MAC or OUI prefix reduced to its upper-case hex digits (separators and spaces dropped)."""
    return F.upper(F.regexp_replace(col(mac), r"[:\-\s.]", ""))


def tier(max_gap: str | Column, th: Thresholds, below: str | None = None) -> Column:
    """Activity tier of a returning device by its longest absence.

    Devices whose gap is NULL or not above the returning threshold get ``below``
    (NULL by default).
    """
    g = col(max_gap)
    label = (
        F.when(g <= th.high_gap, F.lit("high"))
        .when(g <= th.mid_gap, F.lit("mid"))
        .when(g <= th.low_gap, F.lit("low"))
        .otherwise(F.lit("dormant"))
    )
    return F.when(g.isNotNull() & (g > th.returning_gap), label).otherwise(F.lit(below))


def null_safe_true(c: Column) -> Column:
    """A predicate that is false, never NULL, when its input is NULL."""
    return F.coalesce(c, F.lit(False))
