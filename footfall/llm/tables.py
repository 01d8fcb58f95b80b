"""Intermediate tables of the corpus operators, kept in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table once and read it back, so that later steps and retried tasks see the same rows."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
