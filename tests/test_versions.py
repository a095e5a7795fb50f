"""Version-table operators on small built logs, including gaps across many buckets."""

from vintage.operators.versions import upsert_versions, versions_as_of, with_neighbours

LOG = "id bigint, timestamp bigint, rate double, seq bigint, arrival bigint, source string"


def test_neighbours_cross_empty_buckets(spark):
    rows = [(1, t, float(t), i, t, None) for i, t in enumerate([0, 3, 50, 51, 400])]
    rows += [(2, 7, 1.0, 10, 7, None)]
    v = spark.createDataFrame(rows, LOG).select("id", "timestamp", "rate")
    got = {(r.id, r.timestamp): (r.prev.timestamp if r.prev else None,
                                 r.next.timestamp if r.next else None)
           for r in with_neighbours(v, fields=["rate"], bucket_width=10).collect()}
    assert got == {(1, 0): (None, 3), (1, 3): (0, 50), (1, 50): (3, 51), (1, 51): (50, 400),
                   (1, 400): (51, None), (2, 7): (None, None)}


def test_upsert_keeps_the_whole_latest_row(spark):
    rows = [(1, 5, 2.0, 1, 10, "a"), (1, 5, None, 2, 20, None), (1, 5, 3.0, 0, 5, "b"),
            (None, 5, 9.0, 3, 1, "x"), (1, None, 9.0, 4, 1, "y")]
    got = upsert_versions(spark.createDataFrame(rows, LOG)).collect()
    assert [(r.id, r.timestamp, r.rate, r.seq, r.source) for r in got] == [(1, 5, None, 2, None)]


def test_as_of_and_as_known_at(spark):
    rows = [(1, 10, 1.0, 1, 11, None), (1, 20, 2.0, 2, 200, None), (1, 20, 3.0, 3, 300, None),
            (2, 30, 4.0, 4, 31, None)]
    log = spark.createDataFrame(rows, LOG)
    final = {r.id: r.seq for r in versions_as_of(log, 25).collect()}
    known = {r.id: r.seq for r in versions_as_of(log, 25, known_at=250).collect()}
    assert final == {1: 3} and known == {1: 2}
