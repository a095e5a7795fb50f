"""A new stateful stream gets the number of state partitions asked for, whatever the cluster's size."""

import pytest

from vintage.session import stream_start_settings


@pytest.mark.parametrize("partitions", [3, 5])
def test_checkpoint_holds_the_given_number_of_state_partitions(spark, tmp_path, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.range(20).write.parquet(str(tmp_path / "in"))
    counts = spark.readStream.schema("id long").parquet(str(tmp_path / "in")).groupBy("id").count()
    with stream_start_settings(spark, partitions):
        query = (counts.writeStream.format("noop").outputMode("update").trigger(availableNow=True)
                 .option("checkpointLocation", str(tmp_path / "ck")).start())
    query.awaitTermination(60)
    query.stop()
    state = spark.read.format("state-metadata").load(str(tmp_path / "ck"))
    assert [r.numPartitions for r in state.select("numPartitions").distinct().collect()] == [partitions]
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
