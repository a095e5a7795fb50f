"""Record-by-record conversion against a direct simulation of the records in arrival order."""

import random

from vintage import schemas
from vintage.plans.conversion import convert_on_record_arrival


def simulate(rates, txs, rate_delay, tx_delay, ttl):
    records = [(r[4], 0, r[3], "r", r) for r in rates] + [(t[6], 1, t[5], "t", t) for t in txs]
    records.sort(key=lambda x: (x[0], x[1], x[2]))
    store, out = {}, {}
    max_r = max_t = None
    pos = 0
    while pos < len(records):
        # Records at one position (same arrival, side and offset) see the same past.
        end = pos
        while end < len(records) and records[end][:3] == records[pos][:3]:
            end += 1
        group = records[pos:end]
        wm = min(0 if max_r is None else max_r - rate_delay, 0 if max_t is None else max_t - tx_delay)
        for _, _, _, kind, row in group:
            if kind == "r" and row[0] is not None and row[1] is not None:
                cur = store.setdefault(row[0], {}).get(row[1])
                if cur is None or (row[4], row[3]) >= (cur[4], cur[3]):
                    store[row[0]][row[1]] = row
        for _, _, _, kind, row in group:
            if kind == "t":
                tid, ts, cur, amount = row[0], row[1], row[2], row[3]
                best = None
                if cur is not None and ts is not None:
                    cands = [v for v in store.get(cur, {}).values() if v[1] <= ts]
                    if cands:
                        best = max(cands, key=lambda v: (v[1], v[4], v[3]))
                if best is not None and best[1] + ttl <= wm:
                    best = None
                out[tid] = amount if best is None else (None if best[2] is None or amount is None
                                                        else best[2] * amount)
        for _, _, _, kind, row in group:
            if row[1] is not None:
                if kind == "r":
                    max_r = row[1] if max_r is None else max(max_r, row[1])
                else:
                    max_t = row[1] if max_t is None else max(max_t, row[1])
        pos = end
    return out


def test_matches_simulation(spark):
    rnd = random.Random(3)
    rates = []
    for i in range(120):
        ts = rnd.randint(0, 2000)
        rates.append((rnd.randint(1, 3), ts, round(rnd.uniform(0.1, 2), 3), i,
                      ts + rnd.choice([0, 1, 5, 300]), None))
    rates.append((None, 50, 9.0, 500, 60, None))
    rates.append((1, None, 9.0, 501, 60, None))
    rates.append((2, 700, None, 502, 700, None))
    txs = []
    for i in range(300):
        ts = rnd.randint(0, 2200)
        txs.append((i, ts, rnd.randint(1, 4), float(rnd.randint(1, 50)), None, 1000 + i,
                    ts + rnd.choice([-3, 0, 2, 50, 400]), None))
    txs.append((900, None, 1, 3.0, None, 2000, 100, None))
    r = spark.createDataFrame(rates, schemas.RATES)
    t = spark.createDataFrame(txs, schemas.TRANSACTIONS)
    got = {row.id: row.amount for row in
           convert_on_record_arrival(r, t, 1, 3, 250).collect()}
    want = simulate(rates, txs, 1, 3, 250)
    assert set(got) == set(want)
    for k in want:
        assert (got[k] is None and want[k] is None) or abs(got[k] - want[k]) < 1e-9, k
