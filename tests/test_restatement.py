"""Revisions of the hourly-refreshed conversion against a run-by-run simulation."""

import random

import pytest

from vintage import schemas
from vintage.plans.restatement import CONVERTED, conversion_revisions, refresh_conversions
from vintage.sources.stored import StoredTable

HOUR = 3_600_000
WEEK = 7 * 24 * HOUR


def simulate(rates, txs):
    """Refresh the converted table hour by hour, exactly as described, and count writes."""
    keyed = [r for r in rates if r[0] is not None and r[1] is not None]
    hours = sorted({r[4] // HOUR for r in rates} | {t[6] // HOUR for t in txs})
    table, revisions = {}, {}
    for h in range(hours[0], hours[-1] + 1):
        arrived_rates = [r for r in keyed if r[4] // HOUR <= h]
        for t in txs:
            if t[6] // HOUR > h:
                continue
            tid, ts, cur, amount = t[0], t[1], t[2], t[3]
            best = None
            if cur is not None and ts is not None:
                cands = [r for r in arrived_rates if r[0] == cur and r[1] <= ts]
                if cands:
                    best = max(cands, key=lambda r: (r[1], r[4], r[3]))
            if best is not None and ts - best[1] < WEEK:
                value = None if best[2] is None or amount is None else best[2] * amount
            else:
                value = amount
            if tid not in table or table[tid] != value:
                table[tid] = value
                revisions[tid] = revisions.get(tid, 0) + 1
    return table, revisions


@pytest.mark.parametrize("seed,versions", [(11, 150), (5, 40)])
def test_matches_hourly_simulation(spark, tmp_path, seed, versions):
    rnd = random.Random(seed)
    rates, txs = [], []
    for i in range(versions):
        ts = rnd.randint(0, 30 * HOUR)
        late = rnd.choice([0, 0, 0, 1000, 2 * HOUR, 9 * HOUR])
        rates.append((rnd.randint(1, 3), ts, rnd.choice([0.5, 1.5, 2.0, None, 0.0]), i, ts + late, "f"))
    rates.append((2, rates[3][1], 3.0, 900, rates[3][4] + 5 * HOUR, "f"))  # a late correction
    rates.append((1, 8 * 24 * HOUR, 1.0, 901, 8 * 24 * HOUR, "f"))       # ages out older ones
    for i in range(250):
        ts = rnd.randint(0, 32 * HOUR)
        txs.append((10_000 + i, ts, rnd.randint(1, 4), float(rnd.randint(1, 9)), None, i,
                    ts + rnd.choice([0, 5, 3 * HOUR]), None))
    txs.append((20_000, None, 1, 2.0, None, 900, 4 * HOUR, None))
    txs.append((20_001, 8 * 24 * HOUR + 10, 1, None, None, 901, 8 * 24 * HOUR + 10, None))
    txs.append(txs[0])  # an exact redelivery
    r = spark.createDataFrame(rates, schemas.RATES)
    t = spark.createDataFrame(txs, schemas.TRANSACTIONS)
    table, revisions = simulate(rates, txs)

    def check(rows):
        got = {row.id: (row.amount, row.revisions) for row in rows}
        assert len(got) == len(rows) and set(got) == set(table)
        for k in table:
            amount, revs = got[k]
            assert revs == revisions[k], k
            assert (amount is None and table[k] is None) or abs(amount - table[k]) < 1e-9, k

    check(conversion_revisions(t, r).collect())
    if seed == 5:       # the same from a stored table that runs of several hours keep up to date
        stored = StoredTable(spark, str(tmp_path / "converted"), CONVERTED)
        spans = [(0, 3 * HOUR), (3 * HOUR, 11 * HOUR), (11 * HOUR, 10 * 24 * HOUR)]
        for start, end in spans:
            assert refresh_conversions(stored, t, r, start, end)
        check(stored.read().collect())
        before = stored.days()
        assert not refresh_conversions(stored, t, r, *spans[1]) and stored.days() == before
