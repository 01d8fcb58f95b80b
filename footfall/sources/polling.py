"""Polling the gateway fleet over HTTP.

Each gateway is polled with a GET (2 s connect and read timeout); the whole
body is one payload row. Failures are retried a few times with a short pause
and reported with their error instead of stopping the other endpoints.

* ``poll_endpoints``: one polling round as a batch job. The gateway table is
  split across tasks, so endpoints are fetched in parallel on executors.
* ``poll_rounds``: several rounds, each over the fleet as it is registered by then.

``footfall.streaming.polling`` polls round after round as a stream.
"""

from __future__ import annotations

import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.plans.tables import overwrite_partitions, read_or_empty

POLL_SCHEMA = (
    "gateway_id BIGINT, url STRING, fetched_at TIMESTAMP, ok BOOLEAN, status INT, error STRING, "
    "attempts INT, body STRING"
)
TIMEOUT_SECONDS = 2.0
#: Other schemes let a row of the gateway table make executors read local files; callers opt in.
HTTP_SCHEMES = ("http://", "https://")
#: Endpoints that one task polls at a time; most of a poll is waiting.
THREADS_PER_TASK = 16
_CHUNK = 256


def clean_url(url: str | None) -> str | None:
    """Endpoint as stored, minus surrounding white space; None when empty."""
    if url is None:
        return None
    url = url.strip()
    return url or None


def fetch(
    url: str | None,
    retries: int = 2,
    pause: float = 0.5,
    timeout: float = TIMEOUT_SECONDS,
    schemes: Sequence[str] = HTTP_SCHEMES,
) -> dict:
    """GET one endpoint, retrying failures; returns the fields of one poll row (without gateway_id)."""
    url = clean_url(url)
    now = datetime.now(timezone.utc)
    if url is None or not url.lower().startswith(tuple(schemes)):
        return {"url": url, "fetched_at": now, "ok": False, "status": None,
                "error": "unsupported or missing URL", "attempts": 0, "body": None}
    error, status = None, None
    for attempt in range(1, retries + 2):
        now = datetime.now(timezone.utc)
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                body = resp.read().decode("utf-8", errors="replace")
                status = getattr(resp, "status", None)
            return {"url": url, "fetched_at": now, "ok": True, "status": status,
                    "error": None, "attempts": attempt, "body": body}
        except urllib.error.HTTPError as exc:
            error, status = f"HTTP {exc.code}", exc.code
        except (urllib.error.URLError, http.client.HTTPException, OSError, ValueError) as exc:
            error = f"{type(exc).__name__}: {exc}"
        if attempt <= retries:
            time.sleep(pause)
    return {"url": url, "fetched_at": now, "ok": False, "status": status,
            "error": error, "attempts": retries + 1, "body": None}


def _poll_partition(retries: int, schemes: Sequence[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(THREADS_PER_TASK) as pool:
            for pdf in batches:
                for i in range(0, len(pdf), _CHUNK):
                    part = pdf.iloc[i : i + _CHUNK]
                    out = pd.DataFrame(list(pool.map(lambda url: fetch(url, retries, schemes=schemes), part["url"])))
                    out["gateway_id"] = part["gateway_id"].to_numpy()
                    yield out.astype({"status": "Int32", "attempts": "Int32"})

    return run


def poll_endpoints(
    gateways: DataFrame, retries: int = 2, tasks: int | None = None, schemes: Sequence[str] = HTTP_SCHEMES
) -> DataFrame:
    """One polling round over every gateway; the fleet is spread over ``tasks`` tasks."""
    spark = gateways.sparkSession
    n = tasks or spark.sparkContext.defaultParallelism
    fleet = gateways.select("gateway_id", "url").repartition(n, "gateway_id")
    return fleet.mapInPandas(_poll_partition(retries, schemes), POLL_SCHEMA)


def poll_rounds(
    spark: SparkSession, fleet: Callable[[int], DataFrame], rounds: Sequence[int], landing: str, **options
) -> DataFrame:
    """Poll in rounds and land every answer under ``landing`` before anything parses it.

    ``fleet`` reads the gateways anew for each round, so gateways registered
    meanwhile join the next one. A round that is polled again replaces itself.
    Returns the landed rows with their ``round``.
    """
    for n in rounds:
        overwrite_partitions(poll_endpoints(fleet(n), **options).withColumn("round", F.lit(n)), landing, ["round"])
    return read_or_empty(spark, landing, f"{POLL_SCHEMA}, round INT").where(F.col("round").isin(list(rounds)))
