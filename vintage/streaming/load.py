"""Load tests: the stream conversion fed by generated rate and transaction streams.

Rates come at ``rate_pace`` rows/s (currencies 1, 2, 3 in turn, or one
currency for the hot-key test) and transactions at ``transaction_pace``
rows/s, all on currency 1.  Event time is the generation time.  The stream
join runs with 1 s / 3 s watermark delays and a seven-day rate lifetime; the
single busy currency is spread over ``salts`` state groups.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vintage.functions.conversion import converted_amount
from vintage.schemas import RATE_WATERMARK_DELAY_MS, SEVEN_DAYS_MS, TRANSACTION_WATERMARK_DELAY_MS
from vintage.session import fresh_dir, stream_start_settings
from vintage.sources import generators, tables
from vintage.streaming.asof_stream import stream_asof_join


@dataclass
class LoadResult:
    output: str
    transactions: int
    seconds: float
    steady_rows_per_second: float


def _typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def run_load(spark: SparkSession, rate_schema: T.StructType, transaction_schema: T.StructType,
             transactions: int, rate_pace: int = 100, transaction_pace: int = 10_000,
             rate_currencies: int = 3, salts: int = 8, keep_rows: bool = True,
             work: str | None = None) -> LoadResult:
    """Run the generated load until ``transactions`` transactions are converted.

    Converted rows are counted in the sink; with ``keep_rows`` they are also
    written out so they can be checked, otherwise they are discarded.
    """
    work = work or fresh_dir(spark, "generated-load")
    rate_ids = generators.paced_ids(spark, rate_pace)
    tx_ids = generators.paced_ids(spark, transaction_pace).where(F.col("id") < transactions)
    # The generated id ("seq") orders rates of equal time: a later id is a later delivery.
    rates = generators.rate_rows(rate_ids, "id", F.col("emitted_ms"), rate_currencies)
    rates = rates.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in rate_schema.fields],
                         "seq")
    txs = _typed(generators.transaction_rows(tx_ids, "id", F.col("emitted_ms")), transaction_schema)
    joined = stream_asof_join(txs, rates, probe_key="currency", version_key="id",
                              probe_time="timestamp", version_time="timestamp", tiebreak=["seq"],
                              version_columns=["timestamp", "rate"],
                              ttl_ms=SEVEN_DAYS_MS, probe_delay_ms=TRANSACTION_WATERMARK_DELAY_MS,
                              version_delay_ms=RATE_WATERMARK_DELAY_MS, salts=salts)
    out = joined.select("id", "timestamp",
                        converted_amount(F.col("amount"), F.col("match")).alias("amount"))
    seen = {"rows": 0, "first_rows": 0, "first_at": None}

    def sink(batch: DataFrame, batch_id: int) -> None:
        before = seen["rows"]
        _count(batch, batch_id)
        if seen["first_at"] is None and seen["rows"] > before:
            seen["first_at"], seen["first_rows"] = time.time(), seen["rows"]

    def _count(batch: DataFrame, batch_id: int) -> None:
        if keep_rows:
            batch.write.mode("overwrite").parquet(f"{work}/rows/batch={batch_id}")
            seen["rows"] += spark.read.parquet(f"{work}/rows/batch={batch_id}").count()
        else:
            # One action per batch: the rows reach the discarding sink and are
            # counted on the way.
            counter = Observation("sink")
            batch.observe(counter, F.count(F.lit(1)).alias("n")).write.format("noop") \
                .mode("overwrite").save()
            seen["rows"] += int(counter.get["n"])

    start = time.time()
    with stream_start_settings(spark):
        q = (out.writeStream.foreachBatch(sink).option("checkpointLocation", f"{work}/checkpoint")
             .trigger(processingTime="1 second").start())
    try:
        while seen["rows"] < transactions:
            time.sleep(1.0)
            if q.exception() is not None:
                raise q.exception()
    finally:
        q.stop()
    end = time.time()
    steady = 0.0
    if seen["first_at"] is not None and end > seen["first_at"]:
        steady = (seen["rows"] - seen["first_rows"]) / (end - seen["first_at"])
    return LoadResult(f"{work}/rows", seen["rows"], end - start, steady)


def generated_load_job(spark: SparkSession, data_dir: str, transactions: int = 1_000_000) -> DataFrame:
    """The stream conversion on generated streams (100 rates/s, 10,000 transactions/s).

    Only the column types of the stored tables are used.  Returns the
    converted rows, one per generated transaction.
    """
    rate_schema = T.StructType([tables.rates(spark, data_dir).schema[c]
                                for c in ("id", "timestamp", "rate")])
    tx_schema = T.StructType([tables.transactions(spark, data_dir).schema[c]
                              for c in ("id", "timestamp", "currency", "amount")])
    result = run_load(spark, rate_schema, tx_schema, transactions)
    return spark.read.parquet(result.output).select("id", "timestamp", "amount")


def hot_key_stream_load(spark: SparkSession, data_dir: str, seconds: int = 60) -> DataFrame:
    """Offered load of 10,000 transactions and 100 rates per second on one currency.

    Runs ``seconds`` worth of transactions through the salted stream join,
    discarding the converted rows after counting them, and reports whether
    the load was sustained.
    """
    rate_schema = T.StructType([tables.rates(spark, data_dir).schema[c]
                                for c in ("id", "timestamp", "rate")])
    tx_schema = T.StructType([tables.transactions(spark, data_dir).schema[c]
                              for c in ("id", "timestamp", "currency", "amount")])
    pace = 10_000
    result = run_load(spark, rate_schema, tx_schema, pace * seconds, rate_currencies=1,
                      keep_rows=False, transaction_pace=pace)
    # Sustained: once running, the join keeps up with the offered pace.
    return spark.createDataFrame(
        [(result.transactions, float(result.seconds), float(result.steady_rows_per_second),
          result.steady_rows_per_second >= 0.95 * pace)],
        "transactions bigint, seconds double, rows_per_second double, sustained boolean")
