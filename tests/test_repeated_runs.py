"""Batches that arrive in pieces and inputs that are ingested again."""

from __future__ import annotations

import json
from datetime import datetime

from footfall.plans.ingest import ingest_payloads
from footfall.streaming import ingest

DAY = 1772323200


def _payload(spark, payload_id: int, devices: list[str]):
    """A made-up body that reports each device as present and heard."""
    seen = [{"sniffer": 1, "client": d, "power": -50, "time": DAY + payload_id} for d in devices]
    row = (payload_id, 1, datetime(2026, 3, 1, 10), json.dumps({"client": seen, "power": seen}))
    return spark.createDataFrame([row], ingest.PAYLOAD_SCHEMA)


def test_a_late_body_joins_its_day_and_a_repeated_one_replaces_itself(spark, tmp_path):
    paths = [f"{tmp_path}/{t}" for t in ("history", "roster", "quarantine")]
    for payload_id, devices in ((1, ["a", "b"]), (2, ["c"]), (2, ["c"])):
        ingest_payloads(_payload(spark, payload_id, devices), *paths)
    assert sorted(r["client"] for r in spark.read.parquet(paths[0]).collect()) == ["a", "b", "c"]


def test_the_report_of_a_day_covers_all_its_micro_batches(spark, tmp_path):
    tables = ingest.IngestTables(
        history=f"{tmp_path}/h", roster_stage=f"{tmp_path}/r", quarantine=f"{tmp_path}/q", kpi_sink=f"{tmp_path}/k"
    )
    for epoch, devices in enumerate((["a"], ["b", "c"], ["d"])):
        ingest.ingest_batch(_payload(spark, epoch, devices), epoch, tables)
    assert [r["footfall"] for r in spark.read.parquet(f"{tmp_path}/k").collect()] == [4]
