"""Generation jobs: rate and transaction data at any scale, and a paced id stream."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from vintage.session import fresh_dir
from vintage.sources import generators, tables


def _shape(df: DataFrame, columns: list[str]):
    from pyspark.sql import types as T
    return T.StructType([df.schema[c] for c in columns])


def generate_rates(spark: SparkSession, data_dir: str, n: int = 3_000_000) -> DataFrame:
    """``n`` rates in the shape of the stored rate table (its rows are not read)."""
    schema = _shape(tables.rates(spark, data_dir), ["id", "timestamp", "rate"])
    return generators.generate_rates(spark, n, schema)


def generate_transactions(spark: SparkSession, data_dir: str, n: int = 10_000_000) -> DataFrame:
    """``n`` transactions in the shape of the stored transaction table (rows not read)."""
    schema = _shape(tables.transactions(spark, data_dir), ["id", "timestamp", "currency", "amount"])
    return generators.generate_transactions(spark, n, schema)


def paced_id_stream(spark: SparkSession, data_dir: str, rows_per_second: int = 10_000,
                    run_seconds: float = 60.0, output: str | None = None) -> DataFrame:
    """Run a paced id stream, stop it, restart it from its checkpoint and run again.

    Returns every emitted id of both runs; the ids never repeat across the
    restart.  The id type is taken from the stored transaction table.
    """
    id_type = tables.transactions(spark, data_dir).schema["id"].dataType
    work = output or fresh_dir(spark, "paced-ids")
    for _ in range(2):
        ids = generators.paced_ids(spark, rows_per_second)
        ids = ids.select(ids["id"].cast(id_type).alias("id"), "emitted_ms")
        q = (ids.writeStream.format("parquet").option("path", f"{work}/ids")
             .option("checkpointLocation", f"{work}/checkpoint")
             .trigger(processingTime="1 second").start())
        try:
            time.sleep(run_seconds)
        finally:
            q.stop()
    return spark.read.parquet(f"{work}/ids")
