"""DuckDB statements that state what the ingest and data-quality jobs return."""

VALID_RATE_ROWS = """
SELECT * FROM fx_rates WHERE id IS NOT NULL AND "timestamp" IS NOT NULL AND rate IS NOT NULL
"""

VALID_TRANSACTION_ROWS = """
SELECT * FROM fx_transactions
WHERE id IS NOT NULL AND "timestamp" IS NOT NULL AND currency IS NOT NULL AND amount IS NOT NULL
"""

DELIVERY_COPIES = """
WITH t AS (SELECT count(*) AS n FROM fx_transactions GROUP BY ALL_COLUMNS_T),
     r AS (SELECT count(*) AS n FROM fx_rates GROUP BY ALL_COLUMNS_R)
SELECT 'fx_transactions' AS table_name, sum(n) AS rows, count(*) AS distinct_rows,
       sum(n) - count(*) AS extra_copies, count(*) FILTER (WHERE n > 1) AS repeated_rows FROM t
UNION ALL
SELECT 'fx_rates', sum(n), count(*), sum(n) - count(*), count(*) FILTER (WHERE n > 1) FROM r
""".replace("ALL_COLUMNS_T", 'id, "timestamp", currency, amount, account_id, seq, arrival, memo') \
   .replace("ALL_COLUMNS_R", 'id, "timestamp", rate, seq, arrival, source')

UNKNOWN_CURRENCY_SUMMARY = """
SELECT currency, count(*) AS transactions, count(DISTINCT id) AS distinct_ids,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts, sum(amount) AS amount_sum
FROM fx_transactions
WHERE currency IS NOT NULL AND currency NOT IN (SELECT currency FROM currencies)
GROUP BY currency
"""

_ARRIVAL_WATERMARKS = """
WITH pos AS (SELECT arrival, seq, max("timestamp") AS pm FROM {table} GROUP BY 1, 2),
wm AS (
  SELECT arrival, seq,
         max(pm) OVER (ORDER BY arrival, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - {delay} AS wm
  FROM pos
),
r AS (
  SELECT t.*, wm.wm, CASE WHEN t."timestamp" < wm.wm THEN wm.wm - t."timestamp" END AS lateness
  FROM {table} t JOIN wm ON t.arrival = wm.arrival AND t.seq = wm.seq
)
"""

LATE_TRANSACTIONS_BY_ARRIVAL_HOUR = _ARRIVAL_WATERMARKS.format(
    table="fx_transactions", delay=3000) + """
SELECT arrival - (arrival % 3600000) AS hour_start, count(*) AS rows,
       count(lateness) AS late_rows, max(lateness) AS max_lateness_ms
FROM r GROUP BY 1
"""

LATE_RATES_BY_FEED = _ARRIVAL_WATERMARKS.format(table="fx_rates", delay=1000) + """
SELECT lower(trim(source)) AS feed, count(*) AS rows, count(lateness) AS late_rows,
       max(lateness) AS max_lateness_ms
FROM r GROUP BY 1
"""

ROWS_PER_KEY_AND_SIDE = """
SELECT currency, sum(r) AS rate_rows, sum(t) AS transaction_rows FROM (
  SELECT id AS currency, 1 AS r, 0 AS t FROM fx_rates
  UNION ALL
  SELECT currency, 0, 1 FROM fx_transactions
) GROUP BY currency
"""

RATE_DELIVERY_DELAY_BY_FEED = """
SELECT lower(trim(source)) AS feed, count(*) AS rows,
       min(arrival - "timestamp") AS min_delay_ms, avg(arrival - "timestamp") AS avg_delay_ms,
       max(arrival - "timestamp") AS max_delay_ms,
       count(*) FILTER (WHERE arrival - "timestamp" <= 2000) AS within_2s,
       count(*) FILTER (WHERE arrival - "timestamp" <= 3600000) AS within_1h
FROM fx_rates WHERE "timestamp" IS NOT NULL GROUP BY 1
"""
