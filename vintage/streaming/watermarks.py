"""Event-time watermarks of the two input streams, and keyed row counts of the pair."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintage import schemas
from vintage.schemas import RATE_WATERMARK_DELAY_MS, TRANSACTION_WATERMARK_DELAY_MS
from vintage.session import fresh_dir, session_setting, stream_start_settings
from vintage.streaming.pairing import keyed_pair, rows_per_key


def table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table, one file or a folder of part files, as a file stream with its fixed schema.

    A stream's path must be a folder or a pattern; braces make a pattern of a plain name.
    """
    return spark.readStream.schema(schemas.BY_NAME[name]).parquet(f"{data_dir.rstrip('/')}/{{{name}.parquet}}")


def _epoch_ms(iso: str) -> int:
    return int(datetime.fromisoformat(iso.replace("Z", "+00:00")).timestamp() * 1000)


def stream_watermark(spark: SparkSession, data_dir: str, name: str, delay_ms: int) -> DataFrame:
    """Read a table as a stream with a bounded-disorder watermark; report where it ends.

    Event time is the BIGINT ``timestamp`` (epoch ms); rows without it are
    ignored by the watermark and never dropped.  A stateful step keeps the
    watermark tracked, and Spark's progress reports give the watermark
    after the last batch and the number of rows read.
    """
    work = fresh_dir(spark, f"{name}-watermark")
    stream = table_stream(spark, data_dir, name) \
        .withColumn("event_time", F.timestamp_millis("timestamp")) \
        .withWatermark("event_time", f"{int(delay_ms)} milliseconds")
    counted = stream.groupBy(F.window("event_time", "1 day")).count()
    # The batch after the data moves the watermark; it must be allowed to run.
    with session_setting(spark, "spark.sql.streaming.noDataMicroBatches.enabled", "true"), \
            stream_start_settings(spark):
        q = (counted.writeStream.outputMode("append").format("noop")
             .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    try:
        q.awaitTermination()
    finally:
        q.stop()
    progress = q.recentProgress
    rows = sum(int(p["numInputRows"]) for p in progress)
    marks = [_epoch_ms(p["eventTime"]["watermark"]) for p in progress
             if p.get("eventTime", {}).get("watermark")]
    watermark = max(marks) if marks else None
    return spark.createDataFrame([(watermark, rows)], "watermark_ms bigint, rows_read bigint")


def rate_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watermark of the rate stream (one second of tolerated disorder)."""
    return stream_watermark(spark, data_dir, "fx_rates", RATE_WATERMARK_DELAY_MS)


def transaction_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watermark of the transaction stream (three seconds of tolerated disorder)."""
    return stream_watermark(spark, data_dir, "fx_transactions", TRANSACTION_WATERMARK_DELAY_MS)


def keyed_stream_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each currency key received from the rate and the transaction streams."""
    work = fresh_dir(spark, "keyed-pair")
    paired = keyed_pair(table_stream(spark, data_dir, "fx_transactions"),
                        table_stream(spark, data_dir, "fx_rates"), "currency", "id",
                        key="currency")
    counts = rows_per_key(paired, "currency").select(
        "currency", F.col("right_rows").alias("rate_rows"), F.col("left_rows").alias("transaction_rows"))
    output = f"{work}/counts"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    with stream_start_settings(spark):
        q = (counts.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    try:
        q.awaitTermination()
    finally:
        q.stop()
    return spark.read.parquet(output)
