"""Polling a fleet of endpoints: bodies fetched in parallel, failures retried and reported per gateway."""

from __future__ import annotations

import datetime

from footfall.sources.polling import fetch, poll_endpoints, poll_rounds
from footfall.streaming.polling import landed_polls, poll_due, start_polling

FILES = ("file://",)


def test_file_endpoints(spark, tmp_path):
    # Made-up gateway answers; the MAC is invented.
    body = '{"client":[],"power":[{"sniffer":1,"client":"02:00:00:00:00:09","power":-61,"time":1}]}'
    (tmp_path / "gw1.json").write_text(body)
    (tmp_path / "gw2.json").write_text('{"client":[],"power":[]}')
    added = datetime.datetime(2026, 1, 1)
    gateways = spark.createDataFrame(
        [
            (1, f"file://{tmp_path}/gw1.json ", "t", "s", [1], 60, added),
            (2, f"file://{tmp_path}/gw2.json", "t", "s", [2], 60, added),
            (3, f"file://{tmp_path}/missing.json", "t", "s", [3], 60, added),
            (4, "ftp://example.invalid/x", "t", "s", [4], 60, added),
        ],
        "gateway_id BIGINT, url STRING, tenant STRING, site STRING, sniffers ARRAY<INT>, poll_seconds INT, added_at TIMESTAMP",
    )
    rows = {r["gateway_id"]: r for r in poll_endpoints(gateways, retries=1, tasks=3, schemes=FILES).collect()}
    assert set(rows) == {1, 2, 3, 4}
    assert rows[1]["ok"] and rows[1]["body"] == body and rows[1]["attempts"] == 1
    assert rows[2]["ok"] and rows[2]["body"] == '{"client":[],"power":[]}'
    assert not rows[3]["ok"] and rows[3]["attempts"] == 2 and rows[3]["error"]
    assert not rows[4]["ok"] and rows[4]["attempts"] == 0


def test_local_files_are_polled_only_on_request(tmp_path):
    (tmp_path / "secret").write_text("made up")
    assert fetch(f"file://{tmp_path}/secret")["body"] is None
    assert fetch(f"file://{tmp_path}/secret", schemes=FILES)["body"] == "made up"


def test_a_gateway_registered_between_rounds_joins_the_next(spark, tmp_path):
    (tmp_path / "gw").write_text(" ")

    def fleet(n):
        rows = [(i, f"file://{tmp_path}/gw") for i in range(n)] + [(9, "http://bad host/")]
        return spark.createDataFrame(rows, "gateway_id BIGINT, url STRING")

    landed = poll_rounds(spark, fleet, [1, 2], f"{tmp_path}/landing", retries=0, schemes=FILES + ("http://",))
    got = sorted((r["round"], r["gateway_id"], r["body"]) for r in landed.where("ok").collect())
    assert got == [(1, 0, " "), (2, 0, " "), (2, 1, " ")]
    assert landed.where("NOT ok AND gateway_id = 9").count() == 2


def _run_until(query, done, seconds=90):
    try:
        for _ in range(seconds):
            if done() or not query.isActive:
                break
            query.awaitTermination(1)
    finally:
        query.stop()
    assert query.exception() is None and done()


def test_a_gateway_added_while_the_stream_runs_is_polled(spark, tmp_path):
    (tmp_path / "gw").write_text("{}")
    landing, registry = f"{tmp_path}/landing", f"{tmp_path}/gateways"

    def register(i):
        row = [(i, f"file://{tmp_path}/gw", 1)]
        spark.createDataFrame(row, "gateway_id BIGINT, url STRING, poll_seconds INT").write.mode("append").parquet(registry)

    def polls(i):
        return {r["round"] for r in landed_polls(spark, landing).where(f"ok AND gateway_id = {i}").collect()}

    def start():
        return start_polling(spark, lambda _: spark.read.parquet(registry), landing, f"{tmp_path}/cp", 1, schemes=FILES)

    register(1)
    query = start()

    def second_joins():
        if polls(1) and not polls(2) and spark.read.parquet(registry).count() == 1:
            register(2)
        return bool(polls(2))

    _run_until(query, second_joins)
    before = max(polls(1))
    # Restarted, the stream goes on with later rounds and polls none again.
    _run_until(start(), lambda: max(polls(1)) > before)
    assert landed_polls(spark, landing).groupBy("gateway_id", "round").count().where("count > 1").count() == 0
    assert polls(1) == set(range(max(polls(1)) + 1))


def test_failing_gateways_are_polled_less_and_less(spark, tmp_path):
    (tmp_path / "gw").write_text("{}")
    rows = [(1, f"file://{tmp_path}/gw", 60), (2, f"file://{tmp_path}/absent", None), (3, f"file://{tmp_path}/gw", 180)]
    fleet = spark.createDataFrame(rows, "gateway_id BIGINT, url STRING, poll_seconds INT")
    for number in [0, 1, 2, 2, *range(3, 12)]:
        poll_due(fleet, f"{tmp_path}/landing", number, tick_seconds=60, max_missed=3, retries=0, schemes=FILES)
    rounds = {i: [] for i in (1, 2, 3)}
    for r in landed_polls(spark, f"{tmp_path}/landing").orderBy("round").collect():
        rounds[r["gateway_id"]].append(r["round"])
    assert rounds == {1: list(range(12)), 2: [0, 2, 6, 10], 3: [0, 3, 6, 9]}


def test_a_gateway_with_waiting_bodies_is_polled_for_each_in_one_round(spark, tmp_path):
    # Made-up answers; the second gateway fails once and answers once, the third fails twice.
    rows = [(1, "data:,a"), (1, "data:,b"), (2, "data:"), (2, "data:,c"), (3, "data:"), (3, "data:")]
    fleet = spark.createDataFrame([(*r, 1) for r in rows], "gateway_id BIGINT, url STRING, poll_seconds INT")
    for number in (0, 1):
        poll_due(fleet, f"{tmp_path}/landing", number, tick_seconds=1, retries=0, schemes=("data:",))
    polls = landed_polls(spark, f"{tmp_path}/landing")
    answered = sorted((r["round"], r["gateway_id"], r["body"]) for r in polls.where("ok").collect())
    assert answered == [(n, i, body) for n in (0, 1) for i, body in ((1, "a"), (1, "b"), (2, "c"))]
    assert [r["round"] for r in polls.where("gateway_id = 3").collect()] == [0, 0]
    assert spark.read.parquet(f"{tmp_path}/landing-failing/turn=1").count() == 1
