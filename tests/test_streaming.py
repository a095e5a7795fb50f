"""The stream join on small hand-built logs handed over by arrival hour.

Rates are ``(currency, timestamp, rate, arrival_hour)`` and transactions
``(id, timestamp, currency, amount, arrival_hour)``; a 100 ms lifetime and
zero watermark delays make each hour's watermark the lower of the greatest
rate and transaction times of earlier hours.  Currency 9 only moves time.
"""

import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck
from vintage import schemas
from vintage.sources.arrivals import HOUR_COLUMN, WATERMARK_COLUMN, ArrivalFeed, Log
from vintage.streaming import jobs, jobs_sql
from vintage.streaming.asof_stream import stream_asof_join
from vintage.streaming.jobs import run_on_new_files, stored_versions

HOUR = 3_600_000


def logs(spark, folder, rates, txs):
    r = spark.createDataFrame(
        [(c, t, x, i, h * HOUR + i, None) for i, (c, t, x, h) in enumerate(rates)], schemas.RATES)
    t = spark.createDataFrame(
        [(i, ts, c, a, None, n, h * HOUR + n, None) for n, (i, ts, c, a, h) in enumerate(txs)],
        schemas.TRANSACTIONS)
    return ArrivalFeed(Log(r, f"{folder}/rates", 0), Log(t, f"{folder}/transactions", 0))


def run_stream(spark, tmp_path, rates, txs, ttl=100, stored=None, salts=2, **spans):
    """Answers by transaction; ``file:`` paths, as a cluster would name them."""
    folder = f"file:{tmp_path}"
    feed = logs(spark, folder, rates, txs)
    runs = 0
    for start, end in feed.periods(**spans):
        assert feed.add(start, end)
        r, t = (log.stream() for log in feed.logs)
        joined = stream_asof_join(t, r, probe_key="currency", version_key="id",
                                  probe_time="timestamp", version_time="timestamp",
                                  tiebreak=["arrival", "seq"], version_columns=["timestamp", "rate", "seq"],
                                  probe_columns=["id", "amount"], ttl_ms=ttl, salts=salts,
                                  slice_col=HOUR_COLUMN, slice_watermark_col=WATERMARK_COLUMN, stored=stored)
        out = joined.select("id", F.when(F.col("match").isNotNull(), F.col("match.rate") * F.col("amount"))
                            .otherwise(F.col("amount")).alias("amount"))
        run_on_new_files(spark, out, f"{folder}/ck", f"{folder}/out")
        runs += 1
    rows = spark.read.parquet(f"{folder}/out").collect()
    assert len(rows) == len(txs)
    return {r.id: r.amount for r in rows}, runs


def test_eager_answers_are_never_corrected(spark, tmp_path):
    got, _ = run_stream(spark, tmp_path, rates=[(1, 5, 0.5, 1)],
                     txs=[(1, 10, 1, 2.0, 0), (2, 10, 1, 2.0, 1)])
    assert got == {1: 2.0, 2: 1.0}


def test_late_probes_after_partial_eviction(spark, tmp_path):
    got, _ = run_stream(spark, tmp_path,
                     rates=[(1, 0, 0.5, 0), (1, 10, 0.5, 0), (9, 109, 1.0, 0)],
                     txs=[(100, 109, 9, 1.0, 0), (1, 5, 1, 2.0, 1), (2, 15, 1, 2.0, 1)])
    assert got[1] == 2.0 and got[2] == 1.0


def test_latest_version_expires_too(spark, tmp_path):
    got, _ = run_stream(spark, tmp_path,
                     rates=[(1, 0, 0.5, 0), (9, 100, 1.0, 0)],
                     txs=[(100, 100, 9, 1.0, 0), (1, 99, 1, 2.0, 0), (2, 500, 1, 2.0, 1)])
    assert got[1] == 1.0 and got[2] == 2.0


RATES = [(1, 0, 0.5, 0), (1, 10, 0.5, 0), (9, 109, 1.0, 0), (1, 300, 3.0, 2), (9, 320, 1.0, 3)]
TRANSACTIONS = [(100, 109, 9, 1.0, 0), (1, 5, 1, 2.0, 1), (2, 15, 1, 2.0, 1), (3, 310, 1, 2.0, 2),
                (4, 305, 1, 2.0, 1), (5, None, 1, 2.0, 2), (6, 320, None, 2.0, 2), (7, 330, 1, 2.0, 3)]


def test_hours_in_one_batch_or_in_runs_of_their_own_give_the_same_answers(spark, tmp_path):
    """Runs of their own restart from the checkpoint each time: no answer is lost or repeated, no rate forgotten."""
    one, runs = run_stream(spark, tmp_path / "a", RATES, TRANSACTIONS, max_ms=HOUR)
    packed, packed_runs = run_stream(spark, tmp_path / "b", RATES, TRANSACTIONS)
    assert one == packed and (runs, packed_runs) == (4, 2)      # the last hour always runs by itself
    assert one[3] == 6.0 and one[4] == 1.0 and one[5] == 2.0 and one[6] == 2.0 and one[7] == 6.0


def test_state_holds_no_expired_rates(spark, tmp_path):
    """In the last hour the watermark is at 310, so what is not younger than 210 has gone, also for quiet keys."""
    rates = [*RATES, (7, 200, 1.0, 0), (7, 215, 1.0, 0), (8, 210, 1.0, 1)]
    run_stream(spark, tmp_path, rates + [(9, 310, 1.0, 2)], TRANSACTIONS)
    left = stored_versions(spark, f"file:{tmp_path}/ck").collect()
    assert sorted((r.id, r.timestamp) for r in left) == [(1, 300), (7, 215), (9, 310), (9, 320)]


def test_a_stream_starts_with_stored_versions(spark, tmp_path):
    stored = spark.createDataFrame([(1, 1, 4.0, 0, 0, None), (1, 8, 5.0, 1, 0, None), (2, 3, 6.0, 2, 0, None)], schemas.RATES)
    got, _ = run_stream(spark, tmp_path, stored=stored, rates=[(1, 8, 7.0, 1), (3, 1, 1.0, 0)],
                        txs=[(1, 5, 1, 2.0, 0), (2, 9, 1, 2.0, 0), (3, 9, 1, 2.0, 1), (4, 9, 2, 2.0, 2), (5, 2, 2, 2.0, 2)])
    assert got == {1: 8.0, 2: 10.0, 3: 14.0, 4: 12.0, 5: 2.0}


def hour_by_hour(rates, txs, ttl):
    """The same answers from plain Python: each hour evicts, stores its rates, then answers."""
    stored, out, tops = {}, {}, [0, 0]
    for hour in range(1 + max(r[-1] for r in rates + txs)):
        expired = min(tops) - ttl
        stored = {k: v for k, v in stored.items() if k[1] > expired}
        new = [r for r in rates if r[3] == hour]
        stored |= {(c, t): x for c, t, x, _ in new}
        now = [t for t in txs if t[4] == hour]
        for i, t, c, amount, _ in now:
            known = [k for k in stored if k[0] == c and k[1] <= t]
            out[i] = amount * stored[max(known)] if known else amount
        tops = [max([top, *(r[1] for r in side)]) for top, side in zip(tops, (new, now))]
    return out


def test_many_late_rows_match_an_hour_by_hour_simulation(spark, tmp_path):
    """Made-up rows, many of them far behind the watermark, with corrected rates and rates that come expired."""
    rnd = random.Random(5)
    late = [0, 1, 20, 90, 150, 300]
    rates = [(rnd.randint(1, 3), max(0, 40 * h + rnd.randint(0, 40) - rnd.choice(late)), float(rnd.randint(2, 99)), h)
             for h in range(12) for _ in range(15)]
    txs = [(n, max(0, 40 * (n // 60) + rnd.randint(0, 40) - rnd.choice(late)), rnd.randint(1, 4), 1.0, n // 60) for n in range(720)]
    got, runs = run_stream(spark, tmp_path, rates, txs, cuts=(5 * HOUR,))
    assert runs == 3 and got == hour_by_hour(rates, txs, 100)


def test_busy_hours_get_short_spans(spark, tmp_path):
    feed = logs(spark, tmp_path, [(1, 0, 1.0, h) for h in (0, 1, 1, 1, 2, 30)], [(1, 0, 1, 1.0, h) for h in (1, 3, 31)])
    assert feed.periods() == [(0, 31 * HOUR), (31 * HOUR, 32 * HOUR)]
    spans = [(0, 1), (1, 2), (2, 4), (30, 31), (31, 32)]
    assert feed.periods(max_rows=2, max_ms=24 * HOUR) == [(a * HOUR, b * HOUR) for a, b in spans]
    assert feed.periods(cuts=(2 * HOUR,))[0] == (0, 2 * HOUR)
    assert logs(spark, tmp_path, [], []).periods() == []


def test_large_ids_survive_the_stream(spark, tmp_path):
    big = 2 ** 53 + 1
    got, _ = run_stream(spark, tmp_path, rates=[(1, 0, 0.5, 0)], txs=[(big, 10, 1, 2.0, 0)])
    assert got == {big: 1.0}


@pytest.mark.parametrize("query,sql", [
    (jobs.conversion_go_live, jobs_sql.CONVERTED_BEFORE_AND_AFTER_GO_LIVE),
    (jobs.streaming_hourly_converted_totals, jobs_sql.STREAM_HOURLY_TOTALS),
])
def test_stream_job_matches_sql(spark, sf0001, query, sql):
    want = duck(sql, sf0001)
    assert_same_rows(query(spark, sf0001).toPandas()[list(want.columns)], want)
