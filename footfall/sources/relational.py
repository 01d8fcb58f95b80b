"""Relational staging tables and report sinks: JDBC databases or the Spark catalog.

The same calls work on a JDBC database (``RelationalStore.jdbc``) and on
tables of the session catalog (``RelationalStore.catalog``):

* ``read_in_ranges``: reads a database table in parallel, one task per range of
  a numeric key plus one for NULL keys, so no row is lost or read twice however
  the ranges fall; the schema comes from the source. The database cuts the
  ranges to hold equally many rows. A catalog table is read by its files.
* ``append_by_position``: appends rows in the target table's column order,
  skipping batch keys the target already holds.
* ``truncate``: empties a table and keeps its definition.
* ``arrivals`` and ``drop_arrivals``: a catalog table partitioned by ``ARRIVAL``
  can be emptied of some arrivals while others come in.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Partition column of staging tables whose writers go on during a drain; each append is an arrival of its own.
ARRIVAL = "arrival"


@dataclass(frozen=True)
class RelationalStore:
    """Connection settings; credentials are supplied by the caller, never stored in code."""

    url: str | None = None
    properties: dict = field(default_factory=dict)
    database: str | None = None

    @classmethod
    def jdbc(cls, url: str, **properties: str) -> "RelationalStore":
        return cls(url=url, properties=dict(properties))

    @classmethod
    def catalog(cls, database: str | None = None) -> "RelationalStore":
        return cls(database=database)

    @property
    def is_jdbc(self) -> bool:
        return self.url is not None

    def name(self, table: str) -> str:
        return f"{self.database}.{table}" if self.database and not self.is_jdbc else table

    def read(self, spark: SparkSession, table: str, predicates: Sequence[str] | None = None) -> DataFrame:
        if self.is_jdbc:
            if predicates:
                return spark.read.jdbc(self.url, table, predicates=list(predicates), properties=self.properties)
            return spark.read.jdbc(self.url, table, properties=self.properties)
        df = spark.table(self.name(table))
        return df.where(" OR ".join(f"({p})" for p in predicates)) if predicates else df

    def range_starts(self, spark: SparkSession, table: str, key: str, parts: int) -> list[int]:
        """Least ``key`` of each of ``parts`` equally large parts of a database table, worked out by the database."""
        query = f"({range_starts_sql(table, key, parts)}) b"
        return [int(r[0]) for r in spark.read.jdbc(self.url, query, properties=self.properties).collect()]

    def columns(self, spark: SparkSession, table: str) -> list[str]:
        if self.is_jdbc:
            return spark.read.jdbc(self.url, f"(SELECT * FROM {table} WHERE 1 = 0) t", properties=self.properties).columns
        return spark.table(self.name(table)).columns

    def truncate(self, spark: SparkSession, table: str) -> None:
        if self.is_jdbc:
            empty = spark.read.jdbc(self.url, table, properties=self.properties).limit(0)
            empty.write.mode("overwrite").option("truncate", "true").jdbc(self.url, table, properties=self.properties)
        else:
            spark.sql(f"TRUNCATE TABLE {self.name(table)}")

    def arrivals(self, spark: SparkSession, table: str) -> list[str] | None:
        """The arrivals that a catalog table holds now; None for tables that aren't partitioned by arrival."""
        if self.is_jdbc or ARRIVAL not in self.columns(spark, table):
            return None
        # Partition values alone answer this; no row is read.
        return [r[0].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect()]

    def drop_arrivals(self, spark: SparkSession, table: str, arrivals: Sequence[str]) -> None:
        """Remove these arrivals with their rows; all others stay."""
        if arrivals:
            parts = ", ".join(f"PARTITION ({ARRIVAL} = '{a}')" for a in arrivals)
            spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS {parts}")

    def append_arrival(self, df: DataFrame, table: str) -> str:
        """Append rows to a table partitioned by arrival, as a new arrival; returns its name."""
        arrival = uuid.uuid4().hex
        self.append(df.withColumn(ARRIVAL, F.lit(arrival)).select(*self.columns(df.sparkSession, table)), table)
        return arrival

    def append(self, df: DataFrame, table: str) -> None:
        if self.is_jdbc:
            df.write.mode("append").jdbc(self.url, table, properties=self.properties)
        else:
            df.write.insertInto(self.name(table))


def range_starts_sql(table: str, key: str, parts: int) -> str:
    """SQL for the least ``key`` of each of ``parts`` parts that hold equally many rows; far-off keys don't matter."""
    placed = f"SELECT {key} AS k, NTILE({max(1, parts)}) OVER (ORDER BY {key}) AS part FROM {table} WHERE {key} IS NOT NULL"
    return f"SELECT MIN(k) AS k FROM ({placed}) placed GROUP BY part"


def key_ranges(starts: Sequence[int], key: str) -> list[str]:
    """Predicates for contiguous ranges that begin at ``starts``, the ends open, plus NULL keys."""
    # The first range is open below, so its start sets no bound.
    bounds = sorted(set(starts))[1:]
    above = ["", *(f"{key} >= {b}" for b in bounds)]
    below = [*(f"{key} < {b}" for b in bounds), ""]
    ranges = [" AND ".join(filter(None, pair)) or f"{key} IS NOT NULL" for pair in zip(above, below)]
    return [*ranges, f"{key} IS NULL"]


def read_in_ranges(
    spark: SparkSession,
    store: RelationalStore,
    table: str,
    key: str | None,
    parts: int = 8,
) -> DataFrame:
    """Read a table in parallel: a database by ranges of a numeric ``key``, a catalog table by its files."""
    if key is None or not store.is_jdbc:
        return store.read(spark, table)
    return store.read(spark, table, key_ranges(store.range_starts(spark, table, key, parts), key))


def append_by_position(
    store: RelationalStore,
    rows: DataFrame,
    table: str,
    batch_keys: Sequence[str],
) -> int:
    """Append ``rows`` to ``table`` in its column order, skipping batch keys already present.

    A failed write raises, so the calling batch fails and is retried instead of
    losing its rows. Returns the number of rows appended.
    """
    spark = rows.sparkSession
    target_cols = store.columns(spark, table)
    existing = store.read(spark, table).select(*batch_keys).distinct()
    fresh = rows.join(existing, list(batch_keys), "left_anti").select(*target_cols).persist()
    try:
        n = fresh.count()
        if n:
            store.append(fresh, table)
        return n
    finally:
        fresh.unpersist()
