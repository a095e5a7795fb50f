"""Bitemporal history against a plain version, with deliveries in any order and hardly any."""

import random

import pytest

from vintage.operators.beliefs import belief_history


def plain_history(log):
    found = []
    for k in {r[0] for r in log}:
        mine = [r for r in log if r[0] == k]
        last = {}
        for at in sorted({r[2] for r in mine}):
            known = {}
            for r in sorted((r for r in mine if r[2] <= at), key=lambda r: (r[2], r[3])):
                known[r[1]] = r[3]
            times = sorted(known)
            for t, end in zip(times, [*times[1:], None]):
                if t not in last or last[t][1:3] != [end, known[t]]:
                    if t in last:
                        last[t][4] = at
                    last[t] = [t, end, known[t], at, None]
                    found.append((k, last[t]))
    return [(k, t, end, since, until, seq) for k, (t, end, seq, since, until) in found]


@pytest.mark.parametrize("seed,lateness,width", [(1, 5, 10), (2, 300, 10), (3, 300, 100), (4, -250, 25), (5, 0, 1000)])
def test_history_equals_a_plain_version(spark, seed, lateness, width):
    rng = random.Random(seed)
    log = []
    for seq in range(150):
        t = rng.randrange(200)
        log.append((rng.choice([1, 1, 1, 2]), t, t + rng.randint(min(0, lateness), max(0, lateness)), seq))
    log += log[:10]
    df = spark.createDataFrame(log + [(None, 1, 1, 900), (1, None, 1, 901)], "id long, timestamp long, arrival long, seq long")
    got = belief_history(df.repartition(3), ["seq"], bucket_width=width).collect()
    key = lambda r: tuple(-10**9 if x is None else x for x in r)
    assert sorted(map(tuple, got), key=key) == sorted(plain_history(log), key=key)


def test_no_deliveries_no_history(spark):
    assert belief_history(spark.createDataFrame([], "id long, timestamp long, arrival long, seq long"), ["seq"]).isEmpty()
