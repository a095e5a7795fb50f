"""Idempotent merges of rate versions into a stored table, by rounds or micro-batches.

The stored table holds one row per ``(currency, timestamp)``, the latest arrival
(greater arrival, then greater offset) as a whole row.  A round (an arrival day,
or a micro-batch) reads and replaces only the days that its rows change.  The
order of rounds does not matter, repeating one writes nothing, and one that
fails leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vintage import schemas
from vintage.operators.versions import upsert_versions
from vintage.schemas import DAY_MS, RATE_WATERMARK_DELAY_MS
from vintage.session import fresh_dir
from vintage.sources import tables
from vintage.sources.arrivals import ArrivalFeed, Log
from vintage.sources.stored import StoredTable
from vintage.streaming.jobs import run_on_new_files


def rate_table(spark: SparkSession, folder: str) -> StoredTable:
    return StoredTable(spark, folder, schemas.RATES)


def merge_round(rows: DataFrame, table: StoredTable) -> bool:
    """Merge one round of rate rows into ``table``; returns whether it changed anything."""
    return table.upsert(upsert_versions(rows.select(*table.schema.names)), ["id", "timestamp"], ["arrival", "seq"])


def rate_versions_merge(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Merge each UTC day of rate arrivals into the stored versions table, in day order."""
    table = rate_table(spark, folder or fresh_dir(spark, "rate-versions"))
    rates = tables.rates(spark, data_dir)
    days = sorted(r[0] for r in rates.selectExpr(f"arrival div {DAY_MS}").distinct().collect())
    for d in days:
        # A range on the raw column reaches the Parquet scan; logs written in
        # arrival order then skip every row group outside the day.
        merge_round(rates.where(rates["arrival"].between(d * DAY_MS, (d + 1) * DAY_MS - 1)), table)
    return table.read()


def rate_versions_stream_merge(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Merge every micro-batch of the arriving rates into the stored versions table.

    The sink is ``foreachBatch``; a batch that comes again after a failure
    merges the same rows and changes nothing.
    """
    work = work or fresh_dir(spark, "rate-versions-stream")
    table = rate_table(spark, f"{work}/versions")
    log = Log(tables.rates(spark, data_dir), f"{work}/arrived", RATE_WATERMARK_DELAY_MS)
    feed = ArrivalFeed(log)
    for start, end in feed.periods():
        feed.add(start, end)
        run_on_new_files(spark, log.stream(), f"{work}/checkpoint", each=lambda batch, _: merge_round(batch, table))
    return table.read()
