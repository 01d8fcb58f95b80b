"""Payload bodies: validation reasons, element typing, and agreement with DuckDB's JSON reading."""

from __future__ import annotations

import datetime

import pytest

from footfall.operators import payload_audits
from footfall.plans import ingest
from footfall.sources import envelopes
from tests.conftest import duck_for, sf_dir

# Made-up bodies; the MACs are invented.
GOOD = """{
  "client": [{"sniffer": 1, "client": "02:00:00:00:00:01", "power": -60, "time": 1704067200}],
  "power":  [{"sniffer": 1, "client": "02:00:00:00:00:01", "power": -60, "time": 1704067200},
             {"sniffer": "2", "client": "02:00:00:00:00:02", "power": "-7", "time": "1704067201", "ssid": "x"}]
}"""
BODIES = [
    (1, GOOD, None),
    (2, '{"client":[],"power":[]}', None),
    (3, '{"client":[]}', "missing_array"),
    (4, '{"client":3,"power":[]}', "not_array"),
    (5, "{oops", "malformed"),
    (6, "", "empty"),
    (7, None, "empty"),
    (8, "   ", "empty"),
    (9, "null", "not_object"),
    (10, "[]", "not_object"),
    (11, '{"client":[5, {"power":"bad","client":7,"time":3.5}],"power":[]}', None),
    (12, '{"client":null,"power":[]}', "not_array"),
]


@pytest.fixture()
def payloads(spark):
    ts = datetime.datetime(2026, 3, 1, 12, 0, 0)
    return spark.createDataFrame(
        [(pid, 7, ts, body) for pid, body, _ in BODIES], "payload_id BIGINT, gateway_id BIGINT, fetched_at TIMESTAMP, body STRING"
    )


def test_reasons(payloads):
    got = {r["payload_id"]: r["reason"] for r in envelopes.parse_envelopes(payloads).collect()}
    assert got == {pid: reason for pid, _, reason in BODIES}


def test_summary_counts(payloads):
    got = {r["payload_id"]: (r["valid"], r["n_client"], r["n_power"]) for r in envelopes.envelope_summary(payloads).collect()}
    assert got[1] == (True, 1, 2)
    assert got[2] == (True, 0, 0)
    assert got[11] == (True, 2, 0)
    assert got[3] == (False, None, None)


def test_element_typing(payloads):
    power = sorted(envelopes.extract_feed(payloads, "power").collect())
    assert [tuple(r) for r in power] == [
        (1, 0, 1, "02:00:00:00:00:01", -60, 1704067200),
        (1, 1, 2, "02:00:00:00:00:02", -7, 1704067201),
    ]
    client = sorted(tuple(r) for r in envelopes.extract_feed(payloads, "client").collect())
    # Element 0 of payload 11 is not an object and is skipped; its position still counts.
    assert client == [(1, 0, 1, "02:00:00:00:00:01", -60, 1704067200), (11, 1, None, None, None, None)]


def test_reasons_match_duckdb_on_landed_payloads(spark):
    folder = sf_dir("sf0.01")
    got = {r["payload_id"]: r["reason"] for r in envelopes.parse_envelopes(ingest._payloads(spark, folder)).select("payload_id", "reason").collect()}
    con = duck_for(folder)
    want = dict(
        con.execute(
            """SELECT payload_id, CASE WHEN body IS NULL OR NOT regexp_matches(body, '\\S') THEN 'empty'
                 WHEN NOT json_valid(body) THEN 'malformed' WHEN json_type(body) <> 'OBJECT' THEN 'not_object'
                 WHEN json_extract(body, '$.client') IS NULL OR json_extract(body, '$.power') IS NULL THEN 'missing_array'
                 WHEN json_type(body, '$.client') <> 'ARRAY' OR json_type(body, '$.power') <> 'ARRAY' THEN 'not_array' END
               FROM payloads"""
        ).fetchall()
    )
    assert got == want


def test_sighting_project_lists_both_feeds(spark, payloads):
    rows = {r["feed"]: r for r in payload_audits.sighting_project(spark, payloads.where("payload_id = 1")).collect()}
    assert rows["client"]["elements"] == 1 and rows["power"]["elements"] == 2
    none = {r["feed"]: r["elements"] for r in payload_audits.sighting_project(spark, payloads.where("payload_id = 3")).collect()}
    assert none == {"client": 0, "power": 0}


def test_ingest_rerun_replaces_rows(spark, payloads, tmp_path):
    paths = [str(tmp_path / n) for n in ("history", "roster", "quarantine")]
    ingest.ingest_payloads(payloads, *paths)
    ingest.ingest_payloads(payloads, *paths)
    assert spark.read.parquet(paths[0]).count() == 2
    assert spark.read.parquet(paths[1]).count() == 2
    q = spark.read.parquet(paths[2])
    assert q.count() == 9 and q.where("body IS NOT NULL").count() == 8


def test_bodies_with_text_after_the_document_or_only_white_space(spark):
    # Made up for the test.
    good = '{"client":[],"power":[]}'
    bodies = [good + " xyz", good + '{"client":[]}', " \n\t", good + "\n", "null", "[]"]
    # Arrays without their first bracket.
    bodies += [f"{good},{good}]", f"{good},0]", f"{good}]", f"{good},{good}"]
    rows = spark.createDataFrame(list(enumerate(bodies)), "payload_id BIGINT, body STRING")
    reasons = {r["payload_id"]: r["reason"] for r in envelopes.parse_envelopes(rows).collect()}
    assert reasons == {0: "malformed", 1: "malformed", 2: "empty", 3: None, 4: "not_object", 5: "not_object", **dict.fromkeys(range(6, 10), "malformed")}


def test_a_corrected_body_replaces_its_samples_and_its_quarantine_row(spark, payloads, tmp_path):
    paths = [str(tmp_path / n) for n in ("history", "roster", "quarantine")]

    def ingest_one(body, payload_id=1):
        day = datetime.datetime(2026, 3, 1, 12, 0, 0)
        ingest.ingest_payloads(spark.createDataFrame([(payload_id, 7, day, body)], payloads.schema), *paths)
        return [spark.read.schema("payload_id BIGINT").parquet(p).count() for p in paths]

    assert ingest_one(GOOD, 2) == [2, 1, 0]
    assert ingest_one(GOOD) == [4, 2, 0]
    assert ingest_one("{oops") == [2, 1, 1]
    assert ingest_one('{"client":[],"power":[]}') == [2, 1, 0]
    # The last samples of a day can go as well.
    assert ingest_one("{oops", 2) == [0, 0, 1]
    assert ingest_one(GOOD, 2) == [2, 1, 0]
