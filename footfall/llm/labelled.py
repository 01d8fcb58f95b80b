"""Bounded, reproducible samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """The fold that an id belongs to, from 0 on."""
    return (F.crc32(F.col(id_col).cast("string").cast("binary")) % folds).cast("int")


def sampled_texts(docs: DataFrame, limit: int, id_col: str = "doc_id") -> DataFrame:
    """At most ``limit`` of the rows of (id, text), chosen by a hash of both; repeated rows count once.

    Only hashes are sorted; texts stay where they are until the rows are chosen.
    """
    hashed = docs.withColumn("_hash", F.xxhash64(id_col, "text"))
    last = hashed.select("_hash").distinct().orderBy("_hash").limit(limit).agg(F.max("_hash")).first()[0]
    return hashed.where(F.col("_hash") <= F.lit(last)).dropDuplicates(["_hash"]).drop("_hash")
