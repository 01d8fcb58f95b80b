"""Shards of near equal size through a fixed set of virtual slots.

Records are hashed into thousands of slots, whose number never changes. A small,
versioned map says which shard holds each slot. Rebalancing edits that map: a
shard over the mean gives up slots and the emptiest shards take them, so only
the records of moved slots change place. All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 8192


def slot_of(*cols: Column | str, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(*cols), F.lit(slots)).cast("int")


def first_map(spark: SparkSession, shards: int, slots: int = SLOTS) -> DataFrame:
    """Version 1 of a map: slots dealt to the shards in turn."""
    return spark.range(slots).select(
        F.lit(1).alias("version"), F.col("id").cast("int").alias("vslot"), (F.col("id") % shards).cast("int").alias("shard")
    )


def rebalanced(current: DataFrame, weights: DataFrame, shards: int) -> DataFrame:
    """The next version of a slot map, for ``shards`` shards.

    ``weights`` holds (vslot, bytes). Each shard keeps its largest slots while
    their sum stays within the mean; the others move, largest first, to the
    shard with the least. Shards numbered ``shards`` or higher are emptied, and
    new ones start empty. The work is one fold over the slots, whose number is fixed.
    """
    sized = current.join(weights, "vslot", "left").select("version", "vslot", "shard", F.coalesce("bytes", F.lit(0)).alias("bytes"))
    filled = F.sum("bytes").over(Window.partitionBy("shard").orderBy(F.desc("bytes"), "vslot").rowsBetween(Window.unboundedPreceding, 0))
    mean = sized.agg((F.sum("bytes") / shards).alias("mean"))
    judged = sized.withColumn("filled", filled).join(F.broadcast(mean), F.lit(True)).withColumn("stays", (F.col("filled") <= F.col("mean")) & (F.col("shard") < shards))
    loads = F.array(*[F.coalesce(F.sum(F.when(F.col("stays") & (F.col("shard") == s), F.col("bytes"))), F.lit(0)).cast("long") for s in range(shards)])
    moving = F.sort_array(F.collect_list(F.when(~F.col("stays"), F.struct("bytes", "vslot"))), asc=False)
    plan = judged.agg(loads.alias("loads"), moving.alias("moving"), F.max("version").alias("version"))

    def place(state: Column, slot: Column) -> Column:
        shard = (F.array_position(state["loads"], F.array_min(state["loads"])) - 1).cast("int")
        return F.struct(
            F.transform(state["loads"], lambda load, i: F.when(i == shard, load + slot["bytes"]).otherwise(load)).alias("loads"),
            F.concat(state["placed"], F.array(F.struct(slot["vslot"].alias("vslot"), shard.alias("new_shard")))).alias("placed"),
        )

    nothing = F.array().cast("array<struct<vslot:int,new_shard:int>>")
    placed = F.aggregate("moving", F.struct("loads", nothing.alias("placed")), place, lambda s: s["placed"])
    moved = plan.select(F.inline(placed))
    return sized.join(moved, "vslot", "left").select(
        (F.col("version") + 1).alias("version"), "vslot", F.coalesce("new_shard", "shard").alias("shard")
    )


def shard_by_bytes(
    docs: DataFrame, map_path: str, shards: int = 40, slots: int = SLOTS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Put every document into one of ``shards`` shards of near equal bytes.

    Writes versions 1 and 2 of the slot map under ``map_path``. Returns per
    document: its id, ``size`` (UTF-8 bytes of the text plus 16; null text:
    none), ``text_crc32``, ``law`` ('bytes'), ``shard``, ``slot`` (its place in
    the shard, gapless from 0), ``grown_shard`` (null, as sizes decide here) and
    ``vslot`` (its virtual slot). Repeated rows are separate records; a null id
    is a value like any other.
    """
    spark = docs.sparkSession
    body = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    records = docs.select(F.col(id_col).alias("id"), (F.octet_length(body) + F.lit(16)).cast("long").alias("size"), F.crc32(body).alias("text_crc32"))
    records = records.withColumn("vslot", slot_of("id", "size", "text_crc32", slots=slots))
    first_map(spark, shards, slots).coalesce(1).write.parquet(f"{map_path}/version=1")
    first = spark.read.parquet(f"{map_path}/version=1").withColumn("version", F.lit(1))
    weights = records.groupBy("vslot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    second = rebalanced(first, weights, shards).join(weights, "vslot", "left")
    second.coalesce(1).write.parquet(f"{map_path}/version=2")
    current = spark.read.parquet(f"{map_path}/version=2")
    before = F.sum(F.coalesce("rows", F.lit(0))).over(Window.partitionBy("shard").orderBy("vslot")) - F.coalesce("rows", F.lit(0))
    # One row per slot: its size is bounded by the fixed number of slots.
    places = F.broadcast(current.select("vslot", "shard", before.alias("before")))
    rank = F.row_number().over(Window.partitionBy("vslot").orderBy("id", "text_crc32", "size"))
    return records.withColumn("rank", rank).join(places, "vslot").select(
        F.col("id").alias(id_col),
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("before") + F.col("rank") - 1).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "vslot",
    )
