"""Ingest and data-quality jobs over the two delivery logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintage.operators.disorder import arrival_watermarks
from vintage.plans.rates import feed_name
from vintage.schemas import (HOUR_MS, RATE_WATERMARK_DELAY_MS,
                             TRANSACTION_WATERMARK_DELAY_MS)
from vintage.session import fresh_dir
from vintage.sources import tables


def first_null(columns: list[str]):
    """Name of the first of ``columns`` that is null, or null when none is."""
    expr = F.lit(None).cast("string")
    for c in reversed(columns):
        expr = F.when(F.col(c).isNull(), F.lit(c)).otherwise(expr)
    return expr


def split_valid(df: DataFrame, required: list[str], reason_order: list[str],
                output: str) -> DataFrame:
    """Write valid rows to ``output/clean`` and the rest to ``output/quarantine``.

    A row is valid when every ``required`` column is set.  Quarantined rows
    keep all their columns plus ``reason``, the first null column of
    ``reason_order``.  Returns the clean table as read back.
    """
    valid = F.lit(True)
    for c in required:
        valid = valid & F.col(c).isNotNull()
    df.where(valid).write.mode("errorifexists").parquet(f"{output}/clean")
    (df.where(~valid).withColumn("reason", first_null(reason_order))
     .write.mode("errorifexists").parquet(f"{output}/quarantine"))
    return df.sparkSession.read.parquet(f"{output}/clean")


def rate_ingest(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Keep rate rows with id, timestamp and rate; set the others aside with a reason."""
    output = output or fresh_dir(spark, "rate-ingest")
    cols = ["id", "timestamp", "rate"]
    return split_valid(tables.rates(spark, data_dir), cols, cols, output)


def transaction_ingest(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Keep transaction rows with id, timestamp, currency and amount; set the others aside."""
    output = output or fresh_dir(spark, "transaction-ingest")
    return split_valid(tables.transactions(spark, data_dir),
                       ["id", "timestamp", "currency", "amount"],
                       ["timestamp", "currency", "amount"], output)


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery log: rows, distinct rows, extra copies and rows delivered more than once."""
    def summary(name: str) -> DataFrame:
        df = tables.read_table(spark, data_dir, name)
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        return groups.agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
                          F.count(F.when(F.col("n") > 1, 1)).alias("repeated_rows")) \
            .select(F.lit(name).alias("table_name"),
                    F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                    "distinct_rows", (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows"))
                    .cast("long").alias("extra_copies"), "repeated_rows")
    return summary("fx_transactions").unionByName(summary("fx_rates"))


def unknown_currency_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions in currencies missing from the currency list, per unknown id."""
    tx = tables.transactions(spark, data_dir).where(F.col("currency").isNotNull())
    listed = tables.currencies(spark, data_dir).select("currency")
    return (tx.join(listed, "currency", "left_anti").groupBy("currency")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.count_distinct("id").alias("distinct_ids"),
                 F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
                 F.sum("amount").alias("amount_sum")))


def distinct_accounts_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct accounts per currency and event day (HyperLogLog++)."""
    tx = tables.transactions(spark, data_dir).where(
        F.col("currency").isNotNull() & F.col("timestamp").isNotNull()
        & F.col("account_id").isNotNull())
    return (tx.groupBy("currency", F.to_date(F.timestamp_millis("timestamp")).alias("day"))
            .agg(F.approx_count_distinct("account_id", rsd).alias("accounts")))


def late_transactions_report(spark: SparkSession, data_dir: str,
                             delay: int = TRANSACTION_WATERMARK_DELAY_MS,
                             scan_bucket_ms: int = 60_000) -> DataFrame:
    """Per arrival hour: rows, rows behind a three-second watermark and the worst lateness."""
    tx = tables.transactions(spark, data_dir).select("timestamp", "arrival", "seq")
    w = arrival_watermarks(tx, time="timestamp", order=["arrival", "seq"], delay=delay,
                           bucket_width=scan_bucket_ms)
    hour = F.col("arrival") - F.pmod("arrival", F.lit(HOUR_MS))
    return (w.groupBy(hour.alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count("lateness").alias("late_rows"),
                 F.max("lateness").alias("max_lateness_ms")))


def rate_disorder_report(spark: SparkSession, data_dir: str,
                         delay: int = RATE_WATERMARK_DELAY_MS,
                         scan_bucket_ms: int = 60_000) -> DataFrame:
    """Per rate feed: rows, rows behind a one-second watermark and the worst lateness."""
    rt = tables.rates(spark, data_dir).select("timestamp", "arrival", "seq", "source")
    w = arrival_watermarks(rt, time="timestamp", order=["arrival", "seq"], delay=delay,
                           bucket_width=scan_bucket_ms)
    return (w.groupBy(feed_name().alias("feed"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count("lateness").alias("late_rows"),
                 F.max("lateness").alias("max_lateness_ms")))


def rate_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rate feed: how long rates take to arrive after the time they hold from.

    Over rows with a timestamp: rows, the least, mean and greatest delay
    (arrival - timestamp, ms), and how many arrived within 2 s and within
    one hour.  Slow feeds are what make conversions on arrival differ from
    the final ones.
    """
    rt = tables.rates(spark, data_dir).where(F.col("timestamp").isNotNull())
    delay = F.col("arrival") - F.col("timestamp")
    return (rt.groupBy(feed_name().alias("feed"))
            .agg(F.count(F.lit(1)).alias("rows"), F.min(delay).alias("min_delay_ms"),
                 F.avg(delay).alias("avg_delay_ms"), F.max(delay).alias("max_delay_ms"),
                 F.count(F.when(delay <= 2000, 1)).alias("within_2s"),
                 F.count(F.when(delay <= HOUR_MS, 1)).alias("within_1h")))
