"""Generated rate and transaction data, in batch and as paced streams.

Values are derived from the row id with an integer hash, so a rerun or a
retried task produces the same rows regardless of partitioning.  Event
time is the generation time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A repeatable uniform draw in [0, 1) from a row id: a multiplicative hash
# modulo a prime.
_PRIME = 1_000_003
_MULTIPLIER = 2_654_435_761


def uniform(id_col: Column) -> Column:
    """Value in [0, 1) derived from an integer id."""
    return (F.pmod(id_col, F.lit(_PRIME)) * F.lit(_MULTIPLIER) % F.lit(_PRIME)).cast("double") \
        / F.lit(float(_PRIME))


def _typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def rate_rows(ids: DataFrame, id_col: str, time: Column, currencies: int = 3) -> DataFrame:
    """Rates for currencies ``1..currencies`` in turn, rate uniform in [0.1, 1.0).

    ``seq`` keeps the generated id, which orders rates of equal time.
    """
    i = F.col(id_col)
    return ids.select((F.pmod(i, F.lit(currencies)) + 1).alias("id"), time.alias("timestamp"),
                      (F.lit(0.1) + F.lit(0.9) * uniform(i)).alias("rate"), i.alias("seq"))


def transaction_rows(ids: DataFrame, id_col: str, time: Column, currency: int = 1) -> DataFrame:
    """Transactions with a unique id, one currency and an amount uniform in [0.1, 100.0)."""
    i = F.col(id_col)
    return ids.select(i.alias("id"), time.alias("timestamp"), F.lit(currency).alias("currency"),
                      (F.lit(0.1) + F.lit(99.9) * uniform(i)).alias("amount"))


def generate_rates(spark: SparkSession, n: int, schema: T.StructType, partitions: int | None = None,
                   currencies: int = 3) -> DataFrame:
    """``n`` generated rates shaped like ``schema`` (``id``, ``timestamp``, ``rate``)."""
    ids = spark.range(0, n, numPartitions=partitions)
    now = F.unix_millis(F.current_timestamp())
    return _typed(rate_rows(ids, "id", now, currencies), schema)


def generate_transactions(spark: SparkSession, n: int, schema: T.StructType,
                          partitions: int | None = None, currency: int = 1) -> DataFrame:
    """``n`` generated transactions shaped like ``schema`` (``id``, ``timestamp``, ``currency``, ``amount``)."""
    ids = spark.range(0, n, numPartitions=partitions)
    now = F.unix_millis(F.current_timestamp())
    return _typed(transaction_rows(ids, "id", now, currency), schema)


def paced_ids(spark: SparkSession, rows_per_second: int, partitions: int | None = None,
              rows_per_batch: int = 100_000) -> DataFrame:
    """A stream of unique ids at a total pace, ``-1`` meaning as fast as possible.

    Ids come from Spark's rate sources, whose offsets live in the query
    checkpoint, so ids stay unique across a stop and restart.  Columns:
    ``id`` and ``emitted_ms`` (emission time, epoch ms).
    """
    if rows_per_second == -1:
        reader = (spark.readStream.format("rate-micro-batch")
                  .option("rowsPerBatch", str(rows_per_batch)))
    elif rows_per_second > 0:
        reader = spark.readStream.format("rate").option("rowsPerSecond", str(rows_per_second))
    else:
        raise ValueError("the pace must be positive, or -1 for unlimited")
    if partitions:
        reader = reader.option("numPartitions", str(partitions))
    return reader.load().select(F.col("value").alias("id"),
                                F.unix_millis("timestamp").alias("emitted_ms"))
