"""Daily pseudonyms: the same within a day, new on the next, and worthless without the secret."""

from __future__ import annotations

from footfall.operators.pseudonyms import pseudonymous_history

DAY = 86400


def test_pseudonyms_hold_for_one_device_and_day(spark):
    # Invented MACs and secrets.
    a, b = "02:00:00:00:00:0A", "02:00:00:00:00:0a"
    rows = [(1, a, -60, 5), (2, a, None, DAY - 1), (1, a, -60, DAY), (1, b, -60, 5), (1, a, -60, None), (3, a, -61, None), (1, None, -60, 5), (1, a, -60, 5)]
    history = spark.createDataFrame(rows, "sniffer INT, client STRING, power INT, time BIGINT").coalesce(1)
    named = pseudonymous_history(history, b"made up")
    got = named.collect()
    assert [(r["sniffer"], r["power"], r["time"]) for r in got] == [(s, p, t) for s, _, p, t in rows]
    p = [r["pseudonym"] for r in got]
    assert p[0] == p[1] == p[7] and p[4] == p[5] and p[6] is None
    assert len({p[0], p[2], p[3], p[4]}) == 4 and all(len(x) == 32 for x in p if x)
    assert named.collect() == got
    assert not set(p[:6]) & {r["pseudonym"] for r in pseudonymous_history(history, b"another").collect()}
    assert "made up" not in named._jdf.queryExecution().toString()
    assert pseudonymous_history(history.where("false"), b"made up").count() == 0
