"""Relational staging and report tables on the session catalog."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from footfall.plans.staging import create_report_table, drain_staging, durable_copy, publish_kpi_series
from footfall.sources.relational import ARRIVAL, RelationalStore, key_ranges, range_starts_sql, read_in_ranges
from tests.conftest import sf_dir
from footfall.sources.tables import read_table


def _stage(spark, tmp_path, frames):
    db = f"t_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tmp_path}/{db}'")
    for name, df in frames.items():
        df.write.format("parquet").saveAsTable(f"{db}.{name}")
    return RelationalStore.catalog(db)


@pytest.mark.parametrize("parts", [1, 3, 4, 50, 200])
def test_each_row_lies_in_one_key_range(spark, parts):
    # Two far-off times, a repeated one and missing ones.
    keys = [None, None, -(10**15), 10**15, *range(10, 96), *[50] * 10]
    rows = spark.createDataFrame([(k,) for k in keys], "k BIGINT")
    rows.createOrReplaceTempView("keyed_rows")
    starts = [r[0] for r in spark.sql(range_starts_sql("keyed_rows", "k", parts)).collect()]
    ranges = key_ranges(starts, "k")
    hits = [F.coalesce(F.expr(p), F.lit(False)).cast("int") for p in ranges]
    assert [r[0] for r in rows.select(sum(hits)).distinct().collect()] == [1]
    largest = max(rows.agg(*[F.sum(h).alias(f"h{i}") for i, h in enumerate(hits)]).first())
    assert largest <= len(keys) / parts + 11


def test_an_empty_table_has_one_range_and_its_missing_keys():
    assert key_ranges([], "k") == ["k IS NOT NULL", "k IS NULL"]


def test_rows_that_arrive_during_a_drain_stay(spark, tmp_path, monkeypatch):
    name = f"staged_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE TABLE {name} (k BIGINT, {ARRIVAL} STRING) USING parquet PARTITIONED BY ({ARRIVAL}) LOCATION '{tmp_path}/{name}'")
    store, durable = RelationalStore.catalog(), f"{tmp_path}/durable"
    row = lambda k: spark.createDataFrame([(k,)], "k BIGINT")
    store.append_arrival(row(1), name)
    store.append_arrival(row(None), name)
    drop = RelationalStore.drop_arrivals

    def late(self, session, table, arrivals):
        # A writer adds a row after the copy has been made, before the table is emptied.
        self.append_arrival(row(2), table)
        drop(self, session, table, arrivals)

    monkeypatch.setattr(RelationalStore, "drop_arrivals", late)
    assert drain_staging(spark, store, durable, {name: "k"}).collect() == [(name, 2, 1)]
    monkeypatch.setattr(RelationalStore, "drop_arrivals", drop)
    assert drain_staging(spark, store, durable, {name: "k"}).collect() == [(name, 1, 0)]
    assert drain_staging(spark, store, durable, {name: "k"}).collect() == [(name, 0, 0)]
    assert {r["k"] for r in durable_copy(spark, store, durable, name).collect()} == {None, 1, 2}


def test_ranged_read_keeps_every_row(spark, tmp_path):
    rows = [(i % 7 if i % 5 else None, f"r{i % 3}") for i in range(200)] + [(1, "r1")] * 3
    df = spark.createDataFrame(rows, "k BIGINT, v STRING")
    store = _stage(spark, tmp_path, {"staged": df})
    for parts in (1, 3, 8, 50):
        got = sorted(read_in_ranges(spark, store, "staged", "k", parts).collect(), key=lambda r: (r[0] is None, r[0] or 0, r[1]))
        want = sorted(df.collect(), key=lambda r: (r[0] is None, r[0] or 0, r[1]))
        assert got == want


def test_drain_copies_then_empties(spark, tmp_path):
    folder = sf_dir("sf0.001")
    names = ["roster_sightings", "signal_history", "ap_connections", "probe_networks", "oui_vendors"]
    frames = {n: read_table(spark, folder, n) for n in names}
    store = _stage(spark, tmp_path, frames)
    report = {r["table_name"]: r for r in drain_staging(spark, store, f"{tmp_path}/durable").collect()}
    assert set(report) == set(names[:4])
    for n in names[:4]:
        assert report[n]["rows_copied"] == frames[n].count() and report[n]["rows_left"] == 0
        copy = spark.read.parquet(f"{tmp_path}/durable/{n}").drop("drain")
        assert copy.exceptAll(frames[n]).count() == 0 and frames[n].exceptAll(copy).count() == 0
    assert store.read(spark, "oui_vendors").count() == frames["oui_vendors"].count()
    drain_staging(spark, store, f"{tmp_path}/durable")
    assert spark.read.parquet(f"{tmp_path}/durable/signal_history").count() == frames["signal_history"].count()


def test_a_failing_table_keeps_its_rows_and_is_named(spark, tmp_path):
    store = _stage(spark, tmp_path, {"staged": spark.createDataFrame([(1,), (None,)], "k BIGINT")})
    with pytest.raises(RuntimeError, match="not drained: absent$"):
        drain_staging(spark, store, f"{tmp_path}/durable", {"absent": "k", "staged": "k"})
    assert durable_copy(spark, store, f"{tmp_path}/durable", "staged").count() == 2
    assert store.read(spark, "staged").count() == 0


def test_report_table_gets_one_row_per_batch(spark, tmp_path):
    folder = sf_dir("sf0.001")
    table = f"kpi_{uuid.uuid4().hex[:8]}"
    create_report_table(spark, table, f"{tmp_path}/{table}")
    roster, history = read_table(spark, folder, "roster_sightings"), read_table(spark, folder, "signal_history")
    out = publish_kpi_series(RelationalStore.catalog(), table, roster, history, retries=(0, 1, 2))
    assert out.count() == roster.select("batch_id").distinct().count()
    assert out.select("batch_id").distinct().count() == out.count()
