"""Tables kept up to date by upserts that take effect whole or not at all.

A stored table has a folder of data for each upsert, in partitions by day, and a
list of which folder holds each day now. An upsert writes the days that it
changes to a new folder and then adds one small file to the list, which is what
makes it count. Whatever happens before that, readers and later upserts see the
table as it was, so a run that failed only has to be run again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vintage.schemas import DAY_MS

DAY = "event_day"
_LIST = "commit bigint, day bigint, data string"


class StoredTable:
    """A table of ``schema`` in ``folder``, in days of its epoch-millisecond column ``time``.

    Only one writer may change a table at a time. Data that upserts have
    replaced stays in its folder until someone clears it.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType, time: str = "timestamp"):
        self.spark, self.folder, self.schema, self.time = spark, folder, schema, time

    def days(self) -> dict[int, str]:
        """The folder that holds each day; rows without a time are in day -1."""
        try:
            commits = self.spark.read.schema(_LIST).parquet(f"{self.folder}/commits")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        return {r["day"]: r["data"] for r in commits.groupBy("day").agg(F.max_by("data", "commit").alias("data")).collect()}

    def read(self, days: Iterable[int] | None = None) -> DataFrame:
        """The table, or only the given days; no other day's files are opened."""
        held = self.days()
        wanted = held if days is None else set(days) & set(held)
        if not wanted:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(f"{self.folder}/{held[d]}/{DAY}={d}" for d in sorted(wanted)))

    def upsert(self, rows: DataFrame, keys: Sequence[str], order: Sequence[str], add: Sequence[str] = ()) -> bool:
        """Insert ``rows``, or replace those with equal ``keys`` and smaller ``order`` columns.

        A row's time must follow from its keys, and no two rows may share their
        keys. Columns in ``add`` are added to the replaced row's. Rows that are
        not newer than the stored ones change nothing; returns whether any were.
        """
        day = F.coalesce(F.floor(F.col(self.time) / DAY_MS), F.lit(-1)).cast("long")
        rows = rows.select(*self.schema.names, day.alias(DAY)).checkpoint()
        stored = self.read(_days(rows)).select(*keys, F.struct(*order).alias("had"), *(F.col(c).alias(f"had_{c}") for c in add))
        newer = rows.join(stored, list(keys), "left").where(F.col("had").isNull() | (F.struct(*order) > F.col("had")))
        for c in add:
            newer = newer.withColumn(c, F.col(c) + F.coalesce(F.col(f"had_{c}"), F.lit(0)))
        newer = newer.select(*self.schema.names, DAY).checkpoint()
        changed = _days(newer)
        if changed:
            kept = self.read(changed).join(newer.select(*keys), list(keys), "left_anti").withColumn(DAY, day)
            self.commit(self.write(kept.select(newer.columns).union(newer)), changed)
        return bool(changed)

    def write(self, rows: DataFrame) -> str:
        """Write whole days to a folder that does not count yet."""
        data = f"data/{uuid.uuid4().hex}"
        # Few files for a quiet day, and several tasks for a busy one.
        rows.hint("rebalance", F.col(DAY)).write.partitionBy(DAY).parquet(f"{self.folder}/{data}")
        return data

    def commit(self, data: str, days: Iterable[int]) -> None:
        """Make ``data`` what holds ``days``. One file is added, so it happens at once."""
        last = 0
        if self.days():
            last = self.spark.read.schema(_LIST).parquet(f"{self.folder}/commits").agg(F.max("commit")).first()[0]
        added = self.spark.createDataFrame([(last + 1, d, data) for d in days], _LIST)
        added.coalesce(1).write.mode("append").parquet(f"{self.folder}/commits")


def _days(rows: DataFrame) -> list[int]:
    return sorted(r[0] for r in rows.select(DAY).distinct().collect())
