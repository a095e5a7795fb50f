"""Rows packed into blocks by key come back whole, and a key has few blocks."""

from pyspark.sql import functions as F

from vintage.streaming.blocks import from_block, pack, unpack


def test_rows_travel_in_few_blocks_and_come_back(spark):
    rows = spark.range(0, 10_000, numPartitions=2).select(
        (F.col("id") % 3).alias("k"), F.concat(F.lit("key"), F.col("id") % 2).alias("part"),
        F.when(F.col("id") % 5 > 0, F.col("id") + 2 ** 53).alias("x"), F.array("id").alias("list"))
    blocks = pack(rows, ["k", "part"], "block")
    found = blocks.collect()
    assert len(found) == 2 * 6                      # one per key and task
    assert sum(len(from_block(r.block)) for r in found) == 10_000
    back = unpack(blocks, "block", rows.schema)
    assert back.exceptAll(rows).count() == 0 and back.count() == 10_000


def test_no_rows_make_no_blocks(spark):
    empty = spark.range(0).select("id", F.lit(1).alias("x"))
    assert pack(empty, ["id"], "block").count() == 0
    one = pack(spark.range(1).select("id", F.lit(1).alias("x")), ["id"], "block").first()
    assert from_block(one.block).to_pydict() == {"x": [1]}
