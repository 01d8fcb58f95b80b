"""Device makers via the MAC prefix lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import hex_digits_upper


def vendor_lookup(oui: DataFrame) -> DataFrame:
    """(prefix, vendor): normalised six-digit prefix to one label, the smallest when spellings differ."""
    return (
        oui.where(F.col("vendor").isNotNull())
        .select(hex_digits_upper("prefix").alias("prefix"), F.upper(F.trim("vendor")).alias("vendor"))
        .groupBy("prefix")
        .agg(F.min("vendor").alias("vendor"))
    )


def vendor_device_mix(history: DataFrame, oui: DataFrame) -> DataFrame:
    """Devices and samples per vendor label; devices matching no prefix fall under a NULL vendor.

    Case and separators of MACs and prefixes do not matter: both are reduced
    to upper-case hex digits before the lookup.
    """
    devices = (
        history.where(F.col("client").isNotNull())
        .groupBy(hex_digits_upper("client").alias("device"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("prefix", F.substring("device", 1, 6))
    )
    return (
        devices.join(vendor_lookup(oui), "prefix", "left")
        .groupBy("vendor")
        .agg(F.count(F.lit(1)).alias("devices"), F.sum("_n").cast("long").alias("samples"))
    )
