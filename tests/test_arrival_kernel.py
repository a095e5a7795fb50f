"""The arrival-aware as-of join against a brute-force answer on random rows."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.accumulators import AccumulatorParam

from vintage.operators import asof_arrival
from vintage.operators.asof_arrival import (asof_join_arrival, dominance_match, plan_calls,
                                            versions_by_chunk)


class Largest(AccumulatorParam):
    def zero(self, value):
        return 0

    def addInPlace(self, a, b):
        return max(a, b)


def brute(vt, va, pt, pa):
    out = []
    for t, a in zip(pt, pa):
        best = -1
        for j in range(len(vt)):
            if vt[j] <= t and va[j] <= a:
                best = j
        out.append(best)
    return np.array(out)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(-10, 40)), max_size=40),
       st.lists(st.tuples(st.integers(0, 30), st.integers(-10, 40)), max_size=40))
def test_dominance_matches_brute_force(versions, probes):
    versions = sorted(versions)
    vt = np.array([v[0] for v in versions], dtype=np.int64)
    va = np.array([v[1] for v in versions], dtype=np.int64)
    pt = np.array([p[0] for p in probes], dtype=np.int64)
    pa = np.array([p[1] for p in probes], dtype=np.int64)
    assert (dominance_match(vt, va, pt, pa) == brute(vt, va, pt, pa)).all()


def test_distributed_join_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    versions = [(int(k), int(t), int(t + abs(rng.normal(0, 30))), float(i), i)
                for i, (k, t) in enumerate(zip(rng.integers(0, 3, 300), rng.integers(0, 1000, 300)))]
    # A few versions that arrive before their own time, as clock skew does.
    versions += [(1, 500, 480, 99.0, 1000), (2, 10, 5, 98.0, 1001)]
    probes = [(i, int(k), int(t), int(t + rng.integers(-20, 200)))
              for i, (k, t) in enumerate(zip(rng.integers(0, 4, 400), rng.integers(0, 1100, 400)))]
    probes += [(1000, 1, None, 5), (1001, None, 5, 5)]
    v = spark.createDataFrame(versions, "k bigint, t bigint, a bigint, x double, seq bigint")
    p = spark.createDataFrame(probes, "id bigint, k bigint, t bigint, a bigint")
    got = asof_join_arrival(p, v, probe_key="k", version_key="k", probe_time="t", version_time="t",
                            probe_arrival="a", version_arrival="a", tiebreak=["seq"],
                            version_columns=["x"], bucket_width=37, group_target=50)
    got = {r.id: (r.match.x if r.match else None) for r in got.collect()}
    for pid, k, t, a in probes:
        cands = [(vt, va, seq, x) for vk, vt, va, x, seq in versions
                 if k is not None and t is not None and vk == k and vt <= t and va <= a]
        want = max(cands)[3] if cands else None
        assert got[pid] == want, (pid, k, t, a)


def test_calls_stay_near_their_target(spark):
    # One key with most probes, one bucket of it far above the target, and many quiet keys.
    hot = [(0, b, 100) for b in range(80)] + [(0, 80, 9_000)]
    quiet = [(k, 0, 5) for k in range(1, 2_001)]
    sizes = spark.createDataFrame(hot + quiet, "__k bigint, __b bigint, __n bigint")
    calls = plan_calls(sizes, 2_000)
    rows = calls.selectExpr("__call", "__n / __parts as n").groupBy("__call").sum("n").collect()
    assert max(r[1] for r in rows) <= 4_000
    assert len(rows) < 40


def test_version_known_a_year_late_is_copied_once_per_chunk(spark):
    year = 365 * 24
    sizes = spark.createDataFrame([(1, b, 1) for b in range(year)], "__k bigint, __b bigint, __n bigint")
    calls = plan_calls(sizes, 4_000)
    chunks = calls.where("__b = __start").drop("__b")
    late = spark.createDataFrame([(1, 0, year), (1, -9, -5), (2, 0, 5)], "__k bigint, __lo bigint, __hi bigint")
    got = {(r["__k"], r["__lo"], r["__hi"]) for r in versions_by_chunk(late, chunks).collect()}
    assert got == {(1, 0, 2), (1, -1, -1), (2, -1, -1)}


def test_arrivals_beyond_double_precision_are_told_apart():
    big = 1 << 60
    assert dominance_match(np.array([1, 2]), np.array([big, big + 1]), np.array([5]), np.array([big])).tolist() == [0]


def test_many_quiet_keys_share_calls(spark):
    v = spark.range(6_000).selectExpr("id as k", "1L as t", "2L as a", "id as x")
    p = spark.range(12_000).selectExpr("id", "id div 2 as k", "5L as t", "1L + id % 2 as a")
    got = asof_join_arrival(p, v, probe_key="k", version_key="k", probe_time="t", version_time="t",
                            probe_arrival="a", version_arrival="a", version_columns=["x"])
    assert got.where("match.x = k").count() == 6_000
    assert got.where("match is null and id % 2 = 0").count() == 6_000


def test_calls_count_versions_and_rows_without_a_key(spark, monkeypatch):
    """Many versions with few probes are cut into several calls; probes without a key share a few."""
    calls = spark.sparkContext.accumulator(0)
    largest = spark.sparkContext.accumulator(0, Largest())
    make = asof_arrival._kernel_factory

    def counting(*args):
        kernel = make(*args)

        def run(probes, versions):
            calls.add(1)
            largest.add(len(versions))
            return kernel(probes, versions)
        return run

    monkeypatch.setattr(asof_arrival, "_kernel_factory", counting)
    v = spark.range(8_000).selectExpr("1L as k", "id as t", "id as a", "id as x")
    p = (spark.range(40).selectExpr("id", "1L as k", "id * 200 as t", "9000L as a")
         .union(spark.range(40, 2_040).selectExpr("id", "null", "id", "id")))
    got = asof_join_arrival(p, v, probe_key="k", version_key="k", probe_time="t", version_time="t",
                            probe_arrival="a", version_arrival="a", version_columns=["x"], bucket_width=100, group_target=1_000)
    assert got.where("match.x = t").count() == 40 and got.where("match is null").count() == 2_000
    calls.value, largest.value = 0, 0
    assert len(got.collect()) == 2_040
    assert largest.value <= 1_200 and calls.value <= 20
