"""Networks that devices probed for, and how long they stayed at access points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.config import SECONDS_PER_DAY
from footfall.functions.ordering import order_in_time
from footfall.operators.visits import device_visits


def device_probe_networks(*probes: DataFrame) -> DataFrame:
    """Each device's named networks with probe counts and times, and how many networks it named.

    Many networks under one MAC suggest a default address shared by many phones.
    Wildcard probes (an empty name) are left out.
    """
    columns = ["client", "network", "time"]
    rows = probes[0].select(*columns)
    for more in probes[1:]:
        rows = rows.unionByName(more.select(*columns))
    named = rows.where(F.col("client").isNotNull() & (F.col("network") != "")).groupBy("client", "network").agg(
        F.count(F.lit(1)).alias("probes"), F.min("time").alias("first_time"), F.max("time").alias("last_time")
    )
    return named.join(named.groupBy("client").agg(F.count(F.lit(1)).alias("device_networks")), "client")


def access_point_dwell(connections: DataFrame, history: DataFrame) -> DataFrame:
    """Visits and seconds that each device spent at each access point.

    An association holds until the device's next later one in the same visit, or
    until the visit ends; those outside any visit are dropped. Visits and
    associations meet by device and day, so that a device heard everywhere is
    spread over tasks.
    """
    day = F.floor(F.col("time") / SECONDS_PER_DAY)
    joined = connections.where(F.col("access_point").isNotNull() & F.col("client").isNotNull() & F.col("time").isNotNull())
    joined = joined.select("client", "time", F.lower("access_point").alias("access_point"), day.alias("_day")).distinct()
    days = F.sequence(F.floor(F.col("visit_start") / SECONDS_PER_DAY), F.floor(F.col("visit_end") / SECONDS_PER_DAY))
    visits = device_visits(history).select("client", "visit_no", "visit_start", "visit_end", F.explode(days).alias("_day"))
    within = joined.join(visits, ["client", "_day"]).where(F.col("time").between(F.col("visit_start"), F.col("visit_end")))

    # Time runs backwards here: the previous row is the next later association.
    backwards = within.select("client", "visit_no", (-F.col("time")).alias("_back")).distinct()
    following = order_in_time(backwards, ["client", "visit_no"], "_back").select(
        "client", "visit_no", (-F.col("_back")).alias("time"), (-F.col("prev_time")).alias("_next")
    )
    held = within.join(following, ["client", "visit_no", "time"]).groupBy("client", "access_point", "visit_no").agg(
        F.sum(F.coalesce("_next", "visit_end") - F.col("time")).alias("_held")
    )
    return held.groupBy("client", "access_point").agg(F.count(F.lit(1)).alias("visits"), F.sum("_held").alias("dwell"))
