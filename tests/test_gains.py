"""Receipts used up first in, first out, against a plain queue."""

import random
from collections import defaultdict, deque

import pytest

from tests.conftest import duck, write_tables
from vintage.operators.fifo import fifo_matches
from vintage.plans.accounting import realised_currency_gains
from vintage.schemas import DAY_MS
from vintage.session import session_setting


def queue_matches(moves):
    """``{(payment, receipt): used}`` of rows ``(id, key, time, amount)``."""
    waiting, used = defaultdict(deque), {}
    for i, k, _, x in sorted(moves, key=lambda r: (r[2], r[0])):
        if x > 0:
            waiting[k].append([i, x])
        need = -x
        while need > 0 and waiting[k]:
            part = min(need, waiting[k][0][1])
            used[i, waiting[k][0][0]] = part
            need -= part
            waiting[k][0][1] -= part
            if not waiting[k][0][1]:
                waiting[k].popleft()
    return used


@pytest.mark.parametrize("seed,width", [(1, 7), (2, 50), (3, 10_000)])
def test_matches_equal_a_queue(spark, seed, width):
    rng = random.Random(seed)
    moves = [(i, rng.choice([1, 1, 1, 2]), rng.randrange(300), rng.choice([0, 1, 2, 5, 40, -1, -3, -5, -30 * seed])) for i in range(500)]
    df = spark.createDataFrame(moves, "id long, k long, t long, x long").repartition(3)
    got = {(r["payment"], r["receipt"]): r["used"] for r in fifo_matches(df, ["k"], "t", "id", "x", width).collect()}
    assert got == queue_matches(moves)


def test_gains_equal_a_queue(spark, sf0001):
    tx = duck("""
        WITH v AS (SELECT * FROM fx_rates WHERE id IS NOT NULL AND "timestamp" IS NOT NULL
                   QUALIFY row_number() OVER (PARTITION BY id, "timestamp" ORDER BY arrival DESC, seq DESC) = 1),
        t AS (SELECT DISTINCT id, account_id, currency, "timestamp", amount FROM fx_transactions
              WHERE account_id + currency + "timestamp" + amount IS NOT NULL)
        SELECT t.*, CASE WHEN t."timestamp" - v."timestamp" < 604800000 THEN rate END AS rate
        FROM t ASOF LEFT JOIN v ON v.id = currency AND t."timestamp" >= v."timestamp" """, sf0001)
    rate = {r.id: None if r.rate != r.rate else r.rate for r in tx.itertuples()}
    parts = defaultdict(list)
    for (payment, receipt), used in queue_matches(
            [(r.id, (r.account_id, r.currency), r.timestamp, round(r.amount * 100)) for r in tx.itertuples()]).items():
        parts[payment].append((used / 100, rate[receipt]))
    got = {r["id"]: r for r in realised_currency_gains(spark, sf0001).collect()}
    assert set(got) == {r.id for r in tx.itertuples() if round(r.amount * 100) < 0}
    for i, row in got.items():
        covered = sum(u for u, _ in parts[i])
        cost = None if any(r is None for _, r in parts[i]) else sum(u * r for u, r in parts[i])
        proceeds = 0 if not covered else None if rate[i] is None else covered * rate[i]
        for value, want in ((row["covered"], covered), (row["cost"], cost), (row["proceeds"], proceeds)):
            assert value == (None if want is None else pytest.approx(want))


def test_matches_name_the_time_of_the_receipt_and_shuffle_the_moves_once(spark):
    df = spark.createDataFrame([(1, 1, 5, 10), (2, 1, 90, -4), (3, 1, 95, 7)], "id long, k long, t long, x long").repartition(2)
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):     # else the plan shows no reuse before it runs
        found = fifo_matches(df, ["k"], "t", "id", "x", 10)
        plan = found._jdf.queryExecution().executedPlan().toString()
    assert [r.asDict() for r in found.collect()] == [{"k": 1, "payment": 2, "receipt": 1, "received": 5, "used": 4}]
    assert plan.count("RoundRobinPartitioning") == 1


def test_gains_of_copies_nulls_and_uncovered_payments(spark, tmp_path):
    day = 20_000 * DAY_MS
    moves = [dict(id=i, account_id=7, currency=c, timestamp=t, amount=x) for i, c, t, x in [
        (1, 1, day, 10.0), (1, 1, day, 10.0), (2, 1, day + 5, None), (3, None, day + 5, 9.0), (4, 1, day + 2 * DAY_MS, -4.0),
        (5, 1, day + 2 * DAY_MS, -8.0), (5, 1, day + 2 * DAY_MS, -8.0), (6, 1, day + 3 * DAY_MS, 50.0), (7, 2, day, -1.0)]]
    quotes = [dict(id=1, timestamp=day - 9, rate=2.0, arrival=1, seq=1), dict(id=1, timestamp=day + DAY_MS, rate=3.0, arrival=2, seq=2)]
    folder = write_tables(spark, tmp_path, fx_transactions=moves, fx_rates=quotes)
    got = {r["id"]: (r["covered"], r["cost"], r["proceeds"]) for r in realised_currency_gains(spark, folder).collect()}
    assert got == {4: (4.0, 8.0, 12.0), 5: (6.0, 12.0, 18.0), 7: (0.0, 0.0, 0.0)}
