"""Sliding totals against a plain version, with a hot key and many equal times."""

import random

import pytest

from tests.conftest import write_tables
from vintage.operators.sliding import sliding_totals
from vintage.plans.conversion import account_velocity_24h
from vintage.schemas import DAY_MS


@pytest.mark.parametrize("buckets", [1, 4])
def test_sliding_totals_equal_a_plain_version(spark, buckets):
    rng = random.Random(buckets)
    rows = [(i, rng.choice([1, 1, 1, 2, 3]), rng.randrange(-60, 400), rng.choice([None, 0.25, 1e15, -3.0])) for i in range(400)]
    rows += [(900, 7, 0, None), (901, 7, 40, 2.0), (902, 7, 79, None), (903, 7, 80, None)]
    df = spark.createDataFrame(rows, "id long, k long, t long, v double").repartition(5)
    got = {r["id"]: (r["rows"], r["total"]) for r in sliding_totals(df, "k", "t", "v", 40, buckets).collect()}
    assert len(got) == len(rows)
    for i, k, t, _ in rows:
        near = [r[3] for r in rows if r[1] == k and t - 40 < r[2] <= t]
        values = [v for v in near if v is not None]
        assert got[i][0] == len(near)
        assert got[i][1] == (pytest.approx(sum(values)) if values else None)
    assert [got[i] for i in (900, 901, 902, 903)] == [(1, None), (1, 2.0), (2, 2.0), (2, None)]


def test_rows_are_shuffled_once_alone_and_once_with_the_bucket_before(spark):
    df = spark.createDataFrame([(1, 1, 5, 1.0)], "id long, k long, t long, v double")
    plan = sliding_totals(df, "k", "t", "v", 40)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2 and "Join" not in plan


def test_velocity_of_copies_nulls_and_unknown_currencies(spark, tmp_path):
    day = 20_000 * DAY_MS
    moves = [dict(id=i, account_id=a, currency=c, timestamp=t, amount=x) for i, a, c, t, x in [
        (1, 7, 1, day - 5, 10.0), (1, 7, 1, day - 5, 10.0), (2, 7, None, day, 10.0), (3, 7, 1, day + DAY_MS - 6, None),
        (4, 7, 1, day + DAY_MS - 5, 3.0), (5, None, 1, day, 1.0), (6, 7, 1, None, 1.0), (7, 8, 9, day, 1.0)]]
    quotes = [dict(id=1, timestamp=day - 9, rate=2.0, arrival=1, seq=1), dict(id=None, timestamp=day, rate=5.0, arrival=2, seq=2)]
    folder = write_tables(spark, tmp_path, fx_transactions=moves, fx_rates=quotes)
    got = {r["id"]: (r["transactions_24h"], r["volume_24h"]) for r in account_velocity_24h(spark, folder).collect()}
    assert got == {1: (1, 20.0), 2: (2, 20.0), 3: (3, 20.0), 4: (3, 6.0), 7: (1, None)}
