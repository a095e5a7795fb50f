"""Small hand-built scenarios for the as-of join on tables.

Rates are ``R(currency, timestamp, rate)`` and transactions
``T(id, timestamp, currency, amount)``, listed in delivery order; every
amount is 2, so an output of 2.0 means "no rate found".
"""

import pytest

from vintage.functions.conversion import apply_join_function, currency_conversion
from vintage.operators.asof import asof_join

RATES = "id bigint, timestamp bigint, rate double, seq bigint"
TXS = "id bigint, timestamp bigint, currency bigint, amount double, seq bigint"


def _convert(spark, rates, txs, max_age=None, plan="bucketed", bucket_width=7):
    r = spark.createDataFrame([(c, t, x, i) for i, (c, t, x) in enumerate(rates)], RATES)
    p = spark.createDataFrame([(*row, i) for i, row in enumerate(txs)], TXS)
    j = asof_join(p, r, probe_key="currency", version_key="id", probe_time="timestamp",
                  version_time="timestamp", tiebreak=["seq"], max_age=max_age, plan=plan,
                  bucket_width=bucket_width)
    out = apply_join_function(j, currency_conversion, drop_nulls=False)
    return [row.amount for row in out.join(p.select("id", "seq"), "id").orderBy("seq").collect()]


CASES = [
    # (rates, transactions, expected without a lifetime, expected with a 100 ms lifetime)
    ([(1, 0, 0.5)], [(10, 10, 1, 2.0)], [1.0], [1.0]),
    ([(1, 0, 0.5), (1, 9, 2.0)], [(10, 10, 1, 2.0)], [4.0], [4.0]),
    ([], [(1, 10, 1, 2.0)], [2.0], [2.0]),
    ([(1, 10, 0.5)], [(1, 10, 1, 2.0)], [1.0], [1.0]),
    ([(1, 11, 0.5)], [(1, 10, 1, 2.0)], [2.0], [2.0]),
    ([(1, 0, 0.5), (2, 5, 3.0)], [(1, 10, 1, 2.0), (2, 10, 2, 2.0), (3, 10, 3, 2.0)],
     [1.0, 6.0, 2.0], [1.0, 6.0, 2.0]),
    ([(1, 9, 2.0), (1, 0, 0.5)], [(1, 10, 1, 2.0), (2, 5, 1, 2.0)], [4.0, 1.0], [4.0, 1.0]),
    ([(1, 5, 3.0), (1, 5, 0.5)], [(1, 10, 1, 2.0)], [1.0], [1.0]),
    ([(1, 0, 0.5)], [(1, 99, 1, 2.0), (2, 100, 1, 2.0)], [1.0, 1.0], [1.0, 2.0]),
    ([(1, 0, 0.5)], [(1, 500, 1, 2.0)], [1.0], [2.0]),
]


@pytest.mark.parametrize("plan", ["bucketed", "window"])
@pytest.mark.parametrize("case", range(len(CASES)))
def test_scenarios(spark, plan, case):
    rates, txs, plain, aged = CASES[case]
    assert _convert(spark, rates, txs, plan=plan) == plain
    assert _convert(spark, rates, txs, max_age=100, plan=plan) == aged


def test_duplicate_probes_are_kept(spark):
    r = spark.createDataFrame([(1, 0, 0.5, 0)], RATES)
    p = spark.createDataFrame([(1, 10, 1, 2.0, 0), (1, 10, 1, 2.0, 0)], TXS)
    j = asof_join(p, r, probe_key="currency", version_key="id", probe_time="timestamp",
                  version_time="timestamp", tiebreak=["seq"])
    out = apply_join_function(j, currency_conversion, drop_nulls=False)
    assert [row.amount for row in out.collect()] == [1.0, 1.0]


def test_matched_null_field_is_not_inherited(spark):
    r = spark.createDataFrame([(1, 0, 0.5, 0), (1, 5, None, 1)], RATES)
    p = spark.createDataFrame([(7, 10, 1, 2.0, 0)], TXS)
    j = asof_join(p, r, probe_key="currency", version_key="id", probe_time="timestamp",
                  version_time="timestamp", tiebreak=["seq"]).collect()
    assert j[0].match.timestamp == 5 and j[0].match.rate is None


def test_null_keys_and_times_never_match(spark):
    r = spark.createDataFrame([(1, 0, 0.5, 0), (None, 0, 9.0, 1), (1, None, 9.0, 2)], RATES)
    p = spark.createDataFrame([(1, 10, 1, 2.0, 0), (2, None, 1, 2.0, 1), (3, 10, None, 2.0, 2)], TXS)
    j = asof_join(p, r, probe_key="currency", version_key="id", probe_time="timestamp",
                  version_time="timestamp", tiebreak=["seq"])
    got = {row.id: (row.match.rate if row.match else None) for row in j.collect()}
    assert got == {1: 0.5, 2: None, 3: None}


def test_large_ids_survive(spark):
    big = 2 ** 53 + 1
    r = spark.createDataFrame([(big, 0, 0.5, big)], RATES)
    p = spark.createDataFrame([(big, 10, big, 2.0, big)], TXS)
    row = asof_join(p, r, probe_key="currency", version_key="id", probe_time="timestamp",
                    version_time="timestamp", tiebreak=["seq"]).collect()[0]
    assert row.id == big and row.match.seq == big


def test_composite_string_keys(spark):
    v = spark.createDataFrame([("a", 1, 0, 1.0), ("a", 2, 0, 2.0), ("b", 1, 5, 3.0)],
                              "k1 string, k2 int, t bigint, x double")
    p = spark.createDataFrame([("a", 2, 3), ("b", 1, 3), ("b", 1, 6)], "k1 string, k2 int, t bigint")
    j = asof_join(p, v, probe_key=["k1", "k2"], version_key=["k1", "k2"], probe_time="t",
                  version_time="t", bucket_width=2)
    got = sorted((r.k1, r.k2, r.t, r.match.x if r.match else None) for r in j.collect())
    assert got == [("a", 2, 3, 2.0), ("b", 1, 3, None), ("b", 1, 6, 3.0)]


def test_empty_inputs(spark):
    r = spark.createDataFrame([], RATES)
    p = spark.createDataFrame([], TXS)
    assert asof_join(p, r, probe_key="currency", version_key="id", probe_time="timestamp",
                     version_time="timestamp").count() == 0


def test_inner_keeps_only_matched(spark):
    r = spark.createDataFrame([(1, 5, 0.5, 0)], RATES)
    p = spark.createDataFrame([(1, 4, 1, 2.0, 0), (2, 6, 1, 2.0, 1)], TXS)
    j = asof_join(p, r, probe_key="currency", version_key="id", probe_time="timestamp",
                  version_time="timestamp", how="inner")
    assert [row.id for row in j.collect()] == [2]


def test_carry_in_crosses_empty_buckets(spark):
    # One rate, then probes many buckets later: the carry-in must reach them.
    got = _convert(spark, [(1, 0, 0.5)], [(1, 1000, 1, 2.0), (2, 7 * 50 + 3, 1, 2.0)],
                   bucket_width=7)
    assert got == [1.0, 1.0]


def test_negative_times_bucket_correctly(spark):
    got = _convert(spark, [(1, -20, 0.5), (1, -3, 3.0)], [(1, -4, 1, 2.0), (2, -3, 1, 2.0)],
                   bucket_width=7)
    assert got == [1.0, 6.0]


def test_plan_shape(spark, sf0001):
    """No Python step; the probe rows cross one shuffle, the rest are small aggregates."""
    from vintage.plans import conversion
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = conversion.asof_join_left(spark, sf0001)
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "Python" not in plan and "ArrowEval" not in plan
    # Versions per bucket, probe buckets, the carry-in window, the main window.
    assert plan.count("Exchange hashpartitioning") == 4
    # Two windows: the carry-in over each key's buckets and the running match per bucket.
    assert plan.count("Window [") == 2
