"""Generated data and paced streams: exact counts, ranges, flat spread, unique ids."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from vintage.sources.generators import generate_rates, generate_transactions, paced_ids
from vintage.streaming.load import run_load

RATE = T.StructType([T.StructField("id", T.LongType()), T.StructField("timestamp", T.LongType()),
                     T.StructField("rate", T.DoubleType())])
TX = T.StructType([T.StructField("id", T.LongType()), T.StructField("timestamp", T.LongType()),
                   T.StructField("currency", T.LongType()), T.StructField("amount", T.DoubleType())])


def test_rates_are_flat_and_take_turns(spark):
    df = generate_rates(spark, 200_000, RATE, partitions=7)
    s = df.agg(F.count(F.lit(1)).alias("n"), F.min("rate").alias("lo"), F.max("rate").alias("hi"),
               F.min("timestamp").alias("t0")).first()
    assert s["n"] == 200_000 and s["lo"] >= 0.1 and s["hi"] < 1.0 and s["t0"] > 0
    tenths = df.groupBy(F.floor((F.col("rate") - 0.1) / 0.09)).count().collect()
    assert len(tenths) == 10 and all(abs(r["count"] / 200_000 - 0.1) <= 0.005 for r in tenths)
    per = [r["count"] for r in df.groupBy("id").count().collect()]
    assert len(per) == 3 and max(per) - min(per) <= 7


def test_same_rows_whatever_the_partitioning(spark):
    a = generate_transactions(spark, 10_000, TX, partitions=3).drop("timestamp")
    b = generate_transactions(spark, 10_000, TX, partitions=11).drop("timestamp")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_transactions_unique_and_in_range(spark):
    df = generate_transactions(spark, 100_000, TX)
    s = df.agg(F.count_distinct("id").alias("ids"), F.min("amount").alias("lo"),
               F.max("amount").alias("hi"), F.max("currency").alias("c")).first()
    assert s["ids"] == 100_000 and s["lo"] >= 0.1 and s["hi"] < 100.0 and s["c"] == 1


def test_paced_ids_unique_across_restart(spark, tmp_path):
    import time

    for _ in range(2):
        q = (paced_ids(spark, 1000).writeStream.format("parquet").option("path", str(tmp_path / "o"))
             .option("checkpointLocation", str(tmp_path / "c")).start())
        time.sleep(4)
        q.stop()
    df = spark.read.parquet(str(tmp_path / "o"))
    n, ids = df.count(), df.select("id").distinct().count()
    assert n == ids and n > 2000
    per_second = df.groupBy(F.floor(F.col("emitted_ms") / 1000)).count().agg(F.max("count")).first()[0]
    assert per_second <= 1010


def test_invalid_pace_is_rejected(spark):
    import pytest

    with pytest.raises(ValueError):
        paced_ids(spark, 0)


def test_generated_load_converts_every_transaction(spark, tmp_path):
    result = run_load(spark, RATE, TX, 30_000, work=str(tmp_path / "load"), salts=4)
    df = spark.read.parquet(result.output)
    assert result.transactions == 30_000
    s = df.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("id").alias("ids"),
               F.min("amount").alias("lo"), F.max("amount").alias("hi")).first()
    assert s["n"] == s["ids"] == 30_000 and s["lo"] >= 0.01 and s["hi"] < 100.0
