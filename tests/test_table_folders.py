"""Streams over a table stored as one file and as a folder of part files."""

import pytest

from vintage.streaming import watermarks


@pytest.fixture(scope="module")
def parts(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("parts"))
    for name in ("fx_rates", "fx_transactions"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("query", [watermarks.rate_watermark, watermarks.transaction_watermark, watermarks.keyed_stream_pair])
def test_same_rows_from_one_file_and_from_three(spark, sf0001, parts, query):
    one, three = (sorted(map(tuple, query(spark, d).collect()), key=str) for d in (sf0001, parts))
    assert one == three and len(one) > 0
