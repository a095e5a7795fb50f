"""Stored tables that upserts keep up to date, and the rate versions merged into one."""

import pytest

from tests.conftest import assert_same_rows, duck
from vintage import schemas
from vintage.plans import rates_sql
from vintage.schemas import DAY_MS
from vintage.sources.stored import StoredTable
from vintage.streaming.merge import merge_round, rate_table, rate_versions_merge, rate_versions_stream_merge

FIRST = [(1, 5, 1.0, 1, 10, "a"), (1, DAY_MS + 5, 2.0, 2, 11, "a"), (None, 5, 9.0, 3, 12, "a")]
SECOND = [(1, 5, None, 4, 20, "b"), (2, 5, 4.0, 5, 21, None), (2, 5, 4.0, 5, 21, None)]
MERGED = [(1, 5, None, 4), (1, DAY_MS + 5, 2.0, 2), (2, 5, 4.0, 5)]


def _stored(table):
    return sorted((r.id, r.timestamp, r.rate, r.seq) for r in table.read().collect())


def test_one_row_per_version_and_rounds_repeat_harmlessly(spark, tmp_path):
    table = rate_table(spark, str(tmp_path / "versions"))
    rounds = [spark.createDataFrame(rows, schemas.RATES) for rows in (FIRST, SECOND, [])]
    assert table.read().count() == 0
    assert merge_round(rounds[0], table) and merge_round(rounds[1], table)
    assert _stored(table) == MERGED
    before = table.days()
    for r in (rounds[1], rounds[0], rounds[2]):
        assert not merge_round(r, table)
        assert _stored(table) == MERGED
    assert table.days() == before


def test_a_round_that_fails_before_its_commit_loses_nothing(spark, tmp_path, monkeypatch):
    table = rate_table(spark, str(tmp_path / "versions"))
    first, second = (spark.createDataFrame(rows, schemas.RATES) for rows in (FIRST, SECOND))
    merge_round(first, table)
    before = _stored(table)
    with monkeypatch.context() as m:
        m.setattr(StoredTable, "commit", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            merge_round(second, table)
    assert _stored(table) == before
    assert merge_round(second, rate_table(spark, str(tmp_path / "versions")))
    assert _stored(table) == MERGED


def test_a_round_reads_only_the_days_it_touches(spark, tmp_path):
    table = rate_table(spark, str(tmp_path / "versions"))
    merge_round(spark.createDataFrame([(1, d * DAY_MS, 1.0, d, d, "a") for d in range(5)], schemas.RATES), table)
    files = table.read([3, 77]).inputFiles()
    assert files and all("event_day=3" in f for f in files)
    untouched = table.days()
    merge_round(spark.createDataFrame([(1, 3 * DAY_MS, 2.0, 9, 9, "a")], schemas.RATES), table)
    assert {d for d, folder in table.days().items() if folder != untouched[d]} == {3}


def test_merges_by_day_and_by_batch_match_sql(spark, sf0001):
    want = duck(rates_sql.LATEST_RATE_VERSIONS, sf0001)
    assert_same_rows(rate_versions_merge(spark, sf0001).toPandas()[list(want.columns)], want)
    assert_same_rows(rate_versions_stream_merge(spark, sf0001).toPandas()[list(want.columns)], want)
