"""Each batch query against an independent DuckDB statement over the same tables."""

import pytest

from vintage.plans import accounting, accounting_sql, conversion, conversion_sql, quality, quality_sql, rates, rates_sql
from vintage.streaming import watermarks
from tests.conftest import assert_same_rows, duck

PAIRS = [
    (conversion.asof_join_left, conversion_sql.TRANSACTIONS_WITH_RATE_IN_FORCE),
    (conversion.asof_join_inner, conversion_sql.MATCHED_TRANSACTIONS_WITH_RATE),
    (conversion.asof_join_max_age, conversion_sql.TRANSACTIONS_WITH_FRESH_RATE),
    (conversion.currency_conversion_job, conversion_sql.CONVERTED_TRANSACTIONS),
    (conversion.hot_currency_conversion, conversion_sql.CONVERTED_CURRENCY_ONE),
    (conversion.drop_null_results, conversion_sql.CONVERTED_USABLE_PAIRS),
    (conversion.custom_join_function, conversion_sql.ENRICHED_TRANSACTIONS),
    (conversion.account_home_currency_conversion, conversion_sql.AMOUNTS_IN_HOME_CURRENCY),
    (conversion.account_daily_totals, conversion_sql.ACCOUNT_DAILY_TOTALS),
    (conversion.top_accounts_by_volume, conversion_sql.TOP_ACCOUNTS_BY_VOLUME),
    (conversion.daily_converted_totals, conversion_sql.DAILY_CONVERTED_TOTALS),
    (conversion.rolling_7d_converted_volume, conversion_sql.ROLLING_SEVEN_DAY_VOLUME),
    (conversion.rate_age_distribution, conversion_sql.RATE_AGE_BUCKETS),
    (conversion.unmatched_transactions, conversion_sql.UNMATCHED_WITH_REASON),
    (conversion.stale_rate_transactions, conversion_sql.STALE_RATE_TRANSACTIONS),
    (conversion.currency_coverage, conversion_sql.CURRENCY_COVERAGE),
    (conversion.discard_sink, conversion_sql.ROWS_THROUGH_DISCARDING_SINK),
    (conversion.asof_join_arrival, conversion_sql.CONVERTED_AS_KNOWN_ON_ARRIVAL),
    (conversion.conversion_restatements, conversion_sql.RESTATED_CONVERSIONS),
    (rates.version_upsert, rates_sql.LATEST_RATE_VERSIONS),
    (rates.versions_as_of_query, rates_sql.RATES_IN_FORCE_AT_INSTANT),
    (rates.versions_as_of_known_at, rates_sql.RATES_IN_FORCE_AS_KNOWN_AN_HOUR_LATER),
    (rates.closing_rates_daily, rates_sql.CLOSING_RATES_BY_DAY),
    (rates.rate_validity_intervals, rates_sql.RATE_VALIDITY_INTERVALS),
    (rates.rate_changes, rates_sql.RATE_STEPS),
    (rates.rate_gap_report, rates_sql.RATE_GAPS_PER_CURRENCY),
    (rates.rate_outages, rates_sql.RATE_OUTAGES),
    (rates.retained_versions_daily, rates_sql.LIVE_VERSIONS_AT_DAY_END),
    (rates.rate_source_quality, rates_sql.RATE_FEED_QUALITY),
    (rates.rate_corrections, rates_sql.CORRECTED_RATE_VERSIONS),
    (rates.rate_candles_hourly, rates_sql.HOURLY_RATE_CANDLES),
    (rates.time_weighted_average_rate, rates_sql.TIME_WEIGHTED_AVERAGE_RATE),
    (rates.cross_rates_as_of, rates_sql.CROSS_RATES_AT_INSTANT),
    (quality.rate_ingest, quality_sql.VALID_RATE_ROWS),
    (quality.transaction_ingest, quality_sql.VALID_TRANSACTION_ROWS),
    (quality.duplicate_deliveries, quality_sql.DELIVERY_COPIES),
    (quality.unknown_currency_transactions, quality_sql.UNKNOWN_CURRENCY_SUMMARY),
    (quality.late_transactions_report, quality_sql.LATE_TRANSACTIONS_BY_ARRIVAL_HOUR),
    (quality.rate_disorder_report, quality_sql.LATE_RATES_BY_FEED),
    (watermarks.keyed_stream_pair, quality_sql.ROWS_PER_KEY_AND_SIDE),
    (quality.rate_delivery_delay, quality_sql.RATE_DELIVERY_DELAY_BY_FEED),
    (conversion.account_currency_revaluation, conversion_sql.POSITIONS_AT_CLOSING_RATE),
    (conversion.account_velocity_24h, conversion_sql.ACCOUNT_VOLUME_OF_LAST_DAY),
    (rates.rate_feed_deviation, rates_sql.FEED_DEVIATION_FROM_PEERS),
]
# These also run on odd rows.
REPORTS = [
    (rates.rate_bitemporal_history, accounting_sql.RATE_HISTORY_AS_BELIEVED),
    (accounting.rate_feed_outage_impact, accounting_sql.CONVERSIONS_PER_FEED_AND_BACKUP),
    (accounting.converted_totals_as_reported, accounting_sql.TOTALS_OF_EVERY_DAY_END_REPORT),
]


@pytest.mark.parametrize("query,sql", PAIRS, ids=[q.__name__ for q, _ in PAIRS])
def test_query_matches_sql(spark, sf0001, query, sql):
    assert_same_rows(query(spark, sf0001).toPandas(), duck(sql, sf0001))


@pytest.mark.parametrize("query,sql", PAIRS[:4] + PAIRS[17:19],
                         ids=[q.__name__ for q, _ in PAIRS[:4] + PAIRS[17:19]])
def test_query_matches_sql_on_odd_rows(spark, data_root, query, sql):
    odd = f"{data_root}/odd"
    assert_same_rows(query(spark, odd).toPandas(), duck(sql, odd))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", REPORTS, ids=[q.__name__ for q, _ in REPORTS])
def test_report_matches_sql(spark, data_root, query, sql, folder):
    path = f"{data_root}/{folder}"
    assert_same_rows(query(spark, path).toPandas(), duck(sql, path))


def test_daily_incremental_rerun_replaces_one_day(spark, sf0001, tmp_path):
    out = str(tmp_path / "by-day")
    got = conversion.daily_incremental_conversion(spark, sf0001, output=out).toPandas()
    assert_same_rows(got, duck(conversion_sql.CONVERTED_BY_EVENT_DAY, sf0001))
    conversion.convert_day(spark, sf0001, "2025-03-10", out)
    again = spark.read.parquet(out).select("day", "id", "timestamp", "amount").toPandas()
    assert_same_rows(again, got)
