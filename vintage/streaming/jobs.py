"""Streaming conversion jobs over delivery logs that arrive as files.

The conversion runs as the eager stateful as-of join with 1 s (rates) and 3 s
(transactions) watermark delays and a seven-day rate lifetime, writing to an
append-only Parquet sink whose checkpoint holds the join state and the source
positions.  Each run handles the files added since the last one and stops, so
the same job serves a daily schedule and a catch-up on history.

Here the stored logs are handed over in the order of arrival, at most a week or
ten million rows at a time (see :mod:`vintage.sources.arrivals`).  Each hour of arrival still behaves as one
micro-batch: its watermark is the lower of (greatest rate time of earlier hours
- 1 s) and (greatest transaction time of earlier hours - 3 s), with 0 for an
input that has no earlier rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintage.functions.conversion import converted_amount
from vintage.operators.versions import upsert_versions
from vintage.plans.conversion import convert
from vintage.schemas import (DAY_MS, HOUR_MS, RATE_WATERMARK_DELAY_MS, RATES, SEVEN_DAYS_MS,
                             TRANSACTION_WATERMARK_DELAY_MS)
from vintage.session import fresh_dir, session_setting, stream_start_settings
from vintage.sources import tables
from vintage.sources.arrivals import HOUR_COLUMN, WATERMARK_COLUMN, ArrivalFeed, Log
from vintage.streaming.asof_stream import stream_asof_join, versions_in_state

# State groups per currency; fixed for the life of a checkpoint.  A currency
# with a third of all transactions then has a twelfth in each group.
DEFAULT_SALTS = 4
# Rate versions are kept in state buckets of this many ms of rate time: one
# state read and write per bucket touched per batch, and a bucket is loaded
# whole, so it should hold at most a few hundred thousand versions.
STATE_BUCKET_MS = DAY_MS


def arriving_logs(rates: DataFrame, transactions: DataFrame, folder: str) -> ArrivalFeed:
    """A feed of both delivery logs to folders below ``folder``: rates first, then transactions."""
    return ArrivalFeed(Log(rates, f"{folder}/rates", RATE_WATERMARK_DELAY_MS),
                       Log(transactions, f"{folder}/transactions", TRANSACTION_WATERMARK_DELAY_MS))


def conversion_matches(rates: DataFrame, transactions: DataFrame, salts: int = DEFAULT_SALTS,
                       stored_rates: DataFrame | None = None) -> DataFrame:
    """The eager stream join of transactions to the stored rates, with the match exposed.

    ``salts`` spreads each currency's transactions over that many state
    groups (each with a copy of the currency's rates), so the busiest
    currency is answered by several tasks.  ``stored_rates``, one row per
    currency and time, are known from the start.
    """
    return stream_asof_join(
        transactions, rates, probe_key="currency", version_key="id",
        probe_time="timestamp", version_time="timestamp", tiebreak=["arrival", "seq"],
        version_columns=["timestamp", "rate", "seq"],
        probe_columns=["id", "timestamp", "currency", "amount", HOUR_COLUMN],
        ttl_ms=SEVEN_DAYS_MS, probe_delay_ms=TRANSACTION_WATERMARK_DELAY_MS,
        version_delay_ms=RATE_WATERMARK_DELAY_MS, slice_col=HOUR_COLUMN,
        slice_watermark_col=WATERMARK_COLUMN, salts=salts, bucket_ms=STATE_BUCKET_MS, stored=stored_rates)


def run_on_new_files(spark: SparkSession, stream: DataFrame, checkpoint: str, output: str | None = None,
                     each: Callable[[DataFrame, int], None] | None = None, mode: str = "append") -> None:
    """Run a stream over the files added since its last run with this checkpoint, then stop it.

    Results go to Parquet files in ``output``, or batch by batch to ``each``.
    """
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    writer = writer.format("parquet").option("path", output) if output else writer.foreachBatch(each)
    # A batch without rows would only move the watermark on past the last hour.
    with session_setting(spark, "spark.sql.streaming.noDataMicroBatches.enabled", "false"), stream_start_settings(spark):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@dataclass
class StreamRun:
    """Folders of one run of the conversion stream over a whole history."""
    matches: str
    checkpoint: str


def run_conversion_stream(spark: SparkSession, data_dir: str, work: str | None = None, stop_after: int | None = None,
                          after_each: Callable[[StreamRun], None] | None = None, **limits: int) -> StreamRun:
    """Run the conversion stream over both stored logs, one span of arrival after another.

    ``limits`` are those of :func:`~vintage.sources.arrivals.arrival_spans`.
    The query stops after every span and starts again from its checkpoint,
    which restores the stored rates, the watermark and the source positions.
    ``stop_after`` is the start of an hour after which it stops too;
    ``after_each`` is called after every span.
    """
    work = work or fresh_dir(spark, "conversion-stream")
    feed = arriving_logs(tables.rates(spark, data_dir), tables.transactions(spark, data_dir), f"{work}/arrived")
    run = StreamRun(f"{work}/matches", f"{work}/checkpoint")
    for start, end in feed.periods(cuts=() if stop_after is None else (stop_after + HOUR_MS,), **limits):
        if feed.add(start, end):
            rates, transactions = (log.stream() for log in feed.logs)
            run_on_new_files(spark, conversion_matches(rates, transactions), run.checkpoint, run.matches)
            if after_each:
                after_each(run)
    return run


def read_matches(spark: SparkSession, run: StreamRun) -> DataFrame:
    return spark.read.parquet(run.matches)


def stream_asof_join_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction with the rate it was matched to by the eager stream join."""
    m = read_matches(spark, run_conversion_stream(spark, data_dir))
    return m.select("id", "timestamp", F.col(HOUR_COLUMN).alias("batch_hour"),
                    F.col("match.timestamp").alias("rate_timestamp"),
                    F.col("match.seq").alias("rate_seq"), F.col("match.rate").alias("rate"))


def _converted(m: DataFrame) -> DataFrame:
    return m.select("id", "timestamp", converted_amount(F.col("amount"), F.col("match")).alias("amount"))


def currency_conversion_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions converted on arrival at the rate stored so far."""
    return _converted(read_matches(spark, run_conversion_stream(spark, data_dir)))


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions behind their hour's watermark, and the answer they still got."""
    m = read_matches(spark, run_conversion_stream(spark, data_dir))
    return (m.where(F.col("timestamp").isNotNull() & (F.col("timestamp") < F.col("watermark_ms")))
            .select("id", "timestamp", "watermark_ms",
                    converted_amount(F.col("amount"), F.col("match")).alias("amount")))


# 2025-03-11T00:00Z: the hour of arrival after which the restart check stops the stream.
RESTART_AFTER = 1_741_651_200_000


def currency_conversion_restart(spark: SparkSession, data_dir: str, stop_after: int = RESTART_AFTER) -> DataFrame:
    """The conversion stream stopped after one arrival hour and resumed from its checkpoint.

    The output of all runs together must equal an uninterrupted run: no
    transaction lost or emitted twice and no stored rate forgotten.
    """
    return _converted(read_matches(spark, run_conversion_stream(spark, data_dir, stop_after=stop_after)))


def stored_versions(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The rate versions held in the join state of a checkpoint."""
    columns = [RATES[c] for c in ("timestamp", "rate", "seq")]
    return (versions_in_state(spark, checkpoint, RATES["id"], columns)
            .dropDuplicates(["id", "timestamp"]))      # each state group of a currency has a copy


def stream_ttl_eviction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate versions that event-time timers have left in the state of the stream join after the whole history."""
    return stored_versions(spark, run_conversion_stream(spark, data_dir).checkpoint)


def hourly_totals(matches: DataFrame) -> DataFrame:
    """Per currency and hour of event time: transactions, how many found a rate, and their total."""
    matched = F.col("match").isNotNull()
    base = converted_amount(F.col("amount"), F.col("match"))
    return (matches.where(F.col("currency").isNotNull() & F.col("timestamp").isNotNull())
            .groupBy("currency", (F.col("timestamp") - F.pmod("timestamp", F.lit(HOUR_MS)))
                     .alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.count(F.when(matched, 1)).alias("converted"),
                 F.sum(F.when(matched, base)).alias("amount_sum")))


def streaming_hourly_converted_totals(spark: SparkSession, data_dir: str,
                                      work: str | None = None) -> DataFrame:
    """Hourly totals per currency of the stream's conversions, up to date after every batch.

    A second streaming query reads what each batch of the conversion stream
    wrote, keeps the totals in checkpointed aggregation state, and publishes
    the complete, small result table under the number of its batch.
    """
    work = work or fresh_dir(spark, "hourly-totals")
    published: list[str] = []

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{work}/totals/{batch_id}")
        published.append(f"{work}/totals/{batch_id}")

    def update(run: StreamRun) -> None:
        matches = spark.readStream.schema(read_matches(spark, run).schema).parquet(run.matches)
        run_on_new_files(spark, hourly_totals(matches), f"{work}/totals-checkpoint", each=publish, mode="complete")

    run_conversion_stream(spark, data_dir, work, after_each=update)
    return spark.read.parquet(published[-1])


# 2025-03-15T00:00Z: arrivals from then on are converted by the stream.
GO_LIVE = 1_741_996_800_000


def conversion_go_live(spark: SparkSession, data_dir: str, go_live: int = GO_LIVE, table: str | None = None) -> DataFrame:
    """Convert the backlog in one batch run, then go on with the stream, into one table.

    Transactions that arrived before ``go_live`` are converted with the rates
    that had arrived by then.  The stream starts with those rates in its state
    and reads only later arrivals.  Each batch of the stream has a folder of its
    own in the table, so one that is run again replaces its rows, and every
    transaction is converted exactly once.
    """
    table = table or fresh_dir(spark, "converted-live")
    past, later = F.col("arrival") < go_live, F.col("arrival") >= go_live
    rates, transactions = tables.rates(spark, data_dir), tables.transactions(spark, data_dir)
    convert(transactions.where(past), rates.where(past)).write.parquet(f"{table}/phase=history/batch=0")

    def append(batch: DataFrame, batch_id: int) -> None:
        _converted(batch).write.mode("overwrite").parquet(f"{table}/phase=live/batch={batch_id}")

    feed = arriving_logs(rates.where(later), transactions.where(later), f"{table}-arrived")
    for log, whole in zip(feed.logs, (rates, transactions)):
        log.latest = whole.where(past).agg(F.max("timestamp")).first()[0]
    known = upsert_versions(rates.where(past))
    for start, end in feed.periods():
        if feed.add(start, end):
            live = conversion_matches(*(log.stream() for log in feed.logs), stored_rates=known)
            run_on_new_files(spark, live, f"{table}-checkpoint", each=append)
    return spark.read.parquet(table).select("id", "timestamp", "phase", "amount")


def stream_batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose streamed conversion differs from the batch conversion.

    Copies of a transaction are identical rows and get identical answers on
    each side, so both sides are reduced to one row per transaction id with
    its multiplicity before the comparison, and the differences are expanded
    back to one row per copy.
    """
    m = read_matches(spark, run_conversion_stream(spark, data_dir))
    streamed = (m.select("id", "timestamp", "currency",
                         converted_amount(F.col("amount"), F.col("match")).alias("stream_amount"))
                .groupBy("id").agg(F.first("timestamp").alias("timestamp"),
                                   F.first("currency").alias("currency"),
                                   F.first("stream_amount").alias("stream_amount"),
                                   F.count(F.lit(1)).alias("copies")))
    batch = (convert(tables.transactions(spark, data_dir), tables.rates(spark, data_dir))
             .groupBy("id").agg(F.first("amount").alias("batch_amount")))
    differ = streamed.join(batch, "id", "full") \
        .where(~F.col("stream_amount").eqNullSafe(F.col("batch_amount")))
    return differ.select("id", "timestamp", "currency", "stream_amount", "batch_amount",
                         F.explode(F.sequence(F.lit(1), F.coalesce("copies", F.lit(1)))).alias("copy")) \
        .drop("copy")
