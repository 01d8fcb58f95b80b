"""Polling the gateway fleet round after round, as a stream that lands every answer before anything parses it.

Spark's rate source is the clock: each micro-batch is one round. The gateways
are read anew for every round, so those registered meanwhile join the next one.

A gateway that fails is left alone for longer after each further failure. Its
failures are kept beside the landed rounds, as one row per failing gateway, so
they outlive a restart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.plans.tables import path_exists, read_or_empty
from footfall.sources.polling import POLL_SCHEMA, poll_endpoints
from footfall.streaming.landing import refuse_foreign_table

FAILING_SCHEMA = "gateway_id BIGINT, failures INT, due_round BIGINT"
#: Polls that a gateway may miss after failures, however many there were.
MAX_MISSED = 31


def _interval(tick_seconds: int):
    """A gateway's poll interval in rounds; every round if it states none."""
    return F.greatest(F.lit(1), F.floor(F.coalesce("poll_seconds", F.lit(0)) / max(1, tick_seconds)))


def poll_due(
    fleet: DataFrame, landing: str, number: int, tick_seconds: int = 60, max_missed: int = MAX_MISSED, **options
) -> None:
    """Poll the gateways that are due in round ``number`` and land their answers in ``<landing>/round=<number>``.

    ``fleet`` holds (gateway_id, url, poll_seconds). A gateway with several rows,
    as one where bodies wait to be fetched, is polled once for each. After its n-th
    failure in a row, a gateway misses 2^n - 1 polls, ``max_missed`` at most; a round
    in which any of its polls was answered is no failure. A round that has
    landed whole is not polled again; ``options`` go to ``poll_endpoints``.
    """
    spark = fleet.sparkSession
    target, failing = f"{landing}/round={number}", f"{landing.rstrip('/')}-failing"
    # Two folders take turns, so a repeated round finds the failures that it started from.
    before = read_or_empty(spark, f"{failing}/turn={(number - 1) % 2}", FAILING_SCHEMA)
    every = fleet.groupBy("gateway_id").agg(F.min(_interval(tick_seconds)).alias("_every"))
    if not path_exists(spark, f"{target}/_SUCCESS"):
        due = fleet.where(F.lit(number) % _interval(tick_seconds) == 0)
        if max_missed > 0:
            due = due.join(before.where(F.col("due_round") > number), "gateway_id", "left_anti")
        poll_endpoints(due, **options).write.mode("overwrite").parquet(target)
    if max_missed < 1:
        return
    answers = spark.read.schema(POLL_SCHEMA).parquet(target).groupBy("gateway_id").agg(F.bool_or("ok").alias("ok"))
    failures = F.coalesce("failures", F.lit(0)) + 1
    missed = F.least(F.lit(max_missed), F.pow(F.lit(2), F.least(failures, F.lit(30))) - 1)
    failed = (
        answers.where(~F.col("ok"))
        .join(before, "gateway_id", "left")
        .join(every, "gateway_id")
        .select("gateway_id", failures.alias("failures"), (number + (missed + 1) * F.col("_every")).cast("long").alias("due_round"))
    )
    others = before.join(answers, "gateway_id", "left_anti")
    failed.unionByName(others).coalesce(1).write.mode("overwrite").parquet(f"{failing}/turn={number % 2}")


def start_polling(
    spark: SparkSession,
    fleet: Callable[[int], DataFrame],
    landing: str,
    checkpoint: str,
    tick_seconds: int = 60,
    **options,
) -> StreamingQuery:
    """Poll the fleet once per ``tick_seconds`` until the query is stopped; ``fleet`` reads the gateways for a round.

    After a restart from its checkpoint the stream goes on with the next round.
    A round that was cut off before it had landed whole is polled again: HTTP
    answers can't be replayed. Read the result with ``landed_polls``.
    """
    refuse_foreign_table(spark, checkpoint, landing)
    clock = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()

    def poll(_: DataFrame, number: int) -> None:
        poll_due(fleet(number), landing, number, tick_seconds, **options)

    writer = clock.writeStream.foreachBatch(poll).option("checkpointLocation", checkpoint)
    return writer.trigger(processingTime=f"{tick_seconds} seconds").start()


def landed_polls(spark: SparkSession, landing: str) -> DataFrame:
    """Every answer that has landed, failed polls included, with its ``round``."""
    return read_or_empty(spark, landing, f"{POLL_SCHEMA}, round BIGINT")
