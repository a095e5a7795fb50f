"""Properties of the as-of join on random inputs: plans agree, partitioning is irrelevant."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vintage.operators.asof import asof_join

VERSIONS = "k bigint, t bigint, x double, seq bigint"
PROBES = "id bigint, k bigint, t bigint"

keys = st.one_of(st.none(), st.integers(0, 3))
times = st.one_of(st.none(), st.integers(-50, 200))
version_rows = st.lists(st.tuples(keys, times, st.one_of(st.none(), st.floats(0, 5))), max_size=30)
probe_rows = st.lists(st.tuples(keys, times), max_size=30)


def _answers(df):
    return sorted((r.id, None if r.match is None else (r.match.t, r.match.seq)) for r in df.collect())


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(version_rows, probe_rows, st.sampled_from([1, 7, 64, 1000]))
def test_plans_agree_and_keep_every_probe(spark, versions, probes, width):
    v = spark.createDataFrame([(k, t, x, i) for i, (k, t, x) in enumerate(versions)], VERSIONS)
    p = spark.createDataFrame([(i, k, t) for i, (k, t) in enumerate(probes)], PROBES)
    args = dict(probe_key="k", version_key="k", probe_time="t", version_time="t",
                tiebreak=["seq"], version_columns=["t", "x", "seq"])
    bucketed = asof_join(p, v, plan="bucketed", bucket_width=width, **args)
    window = asof_join(p, v, plan="window", **args)
    a = _answers(bucketed)
    assert a == _answers(window)
    assert len(a) == len(probes)
    # Brute force: greatest time <= probe time, then greatest seq.
    for pid, (k, t) in enumerate(probes):
        cands = [(vt, i) for i, (vk, vt, _) in enumerate(versions)
                 if k is not None and t is not None and vk == k and vt is not None and vt <= t]
        want = max(cands) if cands else None
        assert dict(a)[pid] == want


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(version_rows, probe_rows)
def test_repartitioning_changes_nothing(spark, versions, probes):
    v = spark.createDataFrame([(k, t, x, i) for i, (k, t, x) in enumerate(versions)], VERSIONS)
    p = spark.createDataFrame([(i, k, t) for i, (k, t) in enumerate(probes)], PROBES)
    args = dict(probe_key="k", version_key="k", probe_time="t", version_time="t", tiebreak=["seq"])
    one = asof_join(p.coalesce(1), v.coalesce(1), **args)
    many = asof_join(p.repartition(7), v.repartition(5), **args)
    assert _answers(one) == _answers(many)
