"""The streaming application over landed payload files: reports per day, late samples, restart, replay."""

from __future__ import annotations

import datetime
import json

import pytest
from pyspark.sql import functions as F

from footfall.operators.kpis import KPI_METRICS
from footfall.streaming import ingest


def _body(roster, sample):
    # Made-up device and sniffer.
    el = {"sniffer": 1, "client": "02:00:00:00:00:01", "power": sample[1], "time": sample[0]}
    return json.dumps({"client": [el] if roster else [], "power": [el]})


FOUR_DAYS = [(True, (0, -60)), (False, (5000, -60)), (True, (5100, -60)), (True, (2500, -90))]
EXPECTED = {
    0: (1, 1, -1.0, 0, 1, 0.0, 1, 0, 0, 0, 0, 0),
    2: (1, 1, 5000.0, 1, 0, 5100.0, 0, 1, 1, 0, 0, 0),
    3: (1, 0, -1.0, 0, 0, 5100.0, 0, 1, 0, 0, 0, 0),
}


def _payloads(spark):
    base = datetime.datetime(2026, 3, 1, 8, 0, 0)
    rows = [(i + 1, 7, base + datetime.timedelta(days=i), _body(*d)) for i, d in enumerate(FOUR_DAYS)]
    rows.append((99, 7, base, "{oops"))
    return spark.createDataFrame(rows, "payload_id BIGINT, gateway_id BIGINT, fetched_at TIMESTAMP, body STRING").withColumn(
        "day", ingest.batch_day()
    )


def _tuples(spark, root):
    rows = spark.read.schema(ingest.KPI_SINK_SCHEMA).parquet(f"{root}/kpi").collect()
    first = datetime.date(2026, 3, 1)
    return {(r["batch_day"] - first).days: tuple(r[m] for m in KPI_METRICS) for r in rows}


def test_days_in_order_are_reported_from_device_state_and_published_once(spark, tmp_path, monkeypatch):
    root, table = str(tmp_path), "live_kpi_report"
    spark.sql(f"CREATE TABLE {table} ({ingest.KPI_SINK_SCHEMA}) USING parquet LOCATION '{root}/published'")
    tables = ingest.IngestTables(f"{root}/history", f"{root}/roster", f"{root}/quarantine", f"{root}/kpi", published=table)
    payloads = _payloads(spark).drop("day")

    def refused(*_):
        raise AssertionError("read the history")

    try:
        with monkeypatch.context() as patch:
            patch.setattr(ingest, "report_days", refused)
            for epoch in (0, 1, 2, 3, 3):  # The last micro-batch is retried.
                ingest.ingest_batch(payloads.where(F.col("payload_id") == epoch + 1), epoch, tables)
        assert _tuples(spark, root) == EXPECTED
        assert sorted(r["batch_day"].day for r in spark.table(table).collect()) == [1, 3, 4]
        # A body that is late for the second day changes the third and fourth: the gap of 5,000 s is split.
        late = payloads.where("payload_id = 2").withColumn("payload_id", F.lit(5).cast("long"))
        late = late.withColumn("body", F.lit(_body(False, (2600, -60))))
        ingest.ingest_batch(late, 4, tables)
        assert [_tuples(spark, root)[day][3] for day in (0, 2, 3)] == [0, 0, 0]
        assert spark.table(table).count() == 3
    finally:
        spark.sql(f"DROP TABLE {table}")
