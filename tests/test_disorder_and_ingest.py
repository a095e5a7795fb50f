"""Arrival-order watermarks against a direct scan, and ingest quarantine reasons."""

import random

from vintage.operators.disorder import arrival_watermarks
from vintage.plans.quality import split_valid

LOG = "timestamp bigint, arrival bigint, seq bigint"


def scan(rows, delay):
    order = sorted(set((a, s) for _, a, s in rows))
    out = {}
    for pos in order:
        earlier = [t for t, a, s in rows if (a, s) < pos and t is not None]
        out[pos] = max(earlier) - delay if earlier else None
    return out


def test_watermarks_match_a_scan(spark):
    rnd = random.Random(2)
    rows = []
    for i in range(300):
        a = rnd.randint(0, 5000)
        rows.append((rnd.choice([None, a - rnd.randint(-50, 900)]), a, i))
    rows += [rows[5], rows[5], rows[17]]  # copies share their original's position
    df = spark.createDataFrame(rows, LOG)
    got = arrival_watermarks(df, time="timestamp", order=["arrival", "seq"], delay=30,
                             bucket_width=97).collect()
    want = scan(rows, 30)
    assert len(got) == len(rows)
    for r in got:
        wm = want[(r.arrival, r.seq)]
        assert r.watermark == wm
        late = r.timestamp is not None and wm is not None and r.timestamp < wm
        assert r.lateness == (wm - r.timestamp if late else None)


def test_quarantine_reasons(spark, tmp_path):
    rows = [(1, 10, 1.0), (None, 10, 1.0), (1, None, None), (1, 10, None)]
    df = spark.createDataFrame(rows, "id bigint, timestamp bigint, rate double")
    clean = split_valid(df, ["id", "timestamp", "rate"], ["id", "timestamp", "rate"],
                        str(tmp_path / "out"))
    assert clean.count() == 1
    reasons = sorted(r.reason for r in spark.read.parquet(str(tmp_path / "out/quarantine")).collect())
    assert reasons == ["id", "rate", "timestamp"]
