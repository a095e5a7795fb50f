"""DuckDB statements that state what the conversion jobs return.

Each constant is a complete query over views named like the input tables
(``fx_transactions``, ``fx_rates``, ``accounts``, ``currencies``).  They
serve as independent oracles in tests: an exact ``ASOF JOIN`` engine run
over the same rows.  Times are epoch milliseconds; ``epoch_ms(bigint)``
turns them into UTC timestamps without rounding.
"""

# One row per (currency, timestamp): the latest delivery of each rate version.
_LATEST_RATE_VERSIONS = """
v AS (
  SELECT id, "timestamp", rate, seq FROM fx_rates
  WHERE id IS NOT NULL AND "timestamp" IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, "timestamp" ORDER BY arrival DESC, seq DESC) = 1
)"""

# Every transaction with the rate version in force at its time (or nulls),
# and whether that version is younger than seven days.
_MATCHED = "WITH " + _LATEST_RATE_VERSIONS + """,
m AS (
  SELECT t.*, v."timestamp" AS rate_timestamp, v.rate, v.seq AS rate_seq,
         coalesce(t."timestamp" - v."timestamp" < 604800000, false) AS fresh
  FROM fx_transactions t
  ASOF LEFT JOIN v ON t.currency = v.id AND t."timestamp" >= v."timestamp"
)
"""

TRANSACTIONS_WITH_RATE_IN_FORCE = _MATCHED + """
SELECT id, "timestamp", currency, amount, account_id, seq, rate_timestamp, rate, rate_seq FROM m
"""

MATCHED_TRANSACTIONS_WITH_RATE = _MATCHED + """
SELECT id, "timestamp", currency, amount, account_id, seq, rate_timestamp, rate, rate_seq FROM m
WHERE rate_timestamp IS NOT NULL
"""

TRANSACTIONS_WITH_FRESH_RATE = _MATCHED + """
SELECT id, "timestamp", currency, amount, account_id, seq,
       CASE WHEN fresh THEN rate_timestamp END AS rate_timestamp,
       CASE WHEN fresh THEN rate END AS rate,
       CASE WHEN fresh THEN rate_seq END AS rate_seq
FROM m
"""

CONVERTED_TRANSACTIONS = _MATCHED + """
SELECT id, "timestamp", CASE WHEN fresh THEN rate * amount ELSE amount END AS amount FROM m
"""

CONVERTED_CURRENCY_ONE = _MATCHED + """
SELECT id, "timestamp", CASE WHEN fresh THEN rate * amount ELSE amount END AS amount FROM m
WHERE currency = 1
"""

CONVERTED_USABLE_PAIRS = _MATCHED + """
SELECT id, "timestamp", rate * amount AS amount FROM m
WHERE rate_timestamp IS NOT NULL AND rate > 0 AND amount IS NOT NULL
"""

ENRICHED_TRANSACTIONS = _MATCHED + """
SELECT id, currency, rate_timestamp IS NOT NULL AS matched,
       CASE WHEN rate_timestamp IS NOT NULL THEN rate * amount END AS amount_base,
       CASE WHEN rate_timestamp IS NOT NULL THEN "timestamp" - rate_timestamp END AS rate_age_ms
FROM m
"""

AMOUNTS_IN_HOME_CURRENCY = "WITH " + _LATEST_RATE_VERSIONS + """,
p AS (
  SELECT t.id, t."timestamp", t.currency, t.amount, t.account_id, a.home_currency
  FROM fx_transactions t JOIN accounts a ON t.account_id = a.account_id
),
c AS (
  SELECT p.*, CASE WHEN p."timestamp" - v."timestamp" < 604800000 THEN v.rate END AS rc
  FROM p ASOF LEFT JOIN v ON p.currency = v.id AND p."timestamp" >= v."timestamp"
),
h AS (
  SELECT c.*, CASE WHEN c."timestamp" - v."timestamp" < 604800000 THEN v.rate END AS rh
  FROM c ASOF LEFT JOIN v ON c.home_currency = v.id AND c."timestamp" >= v."timestamp"
)
SELECT id, account_id, currency, home_currency, amount,
       CASE WHEN currency = home_currency THEN amount
            WHEN home_currency IS NULL THEN NULL
            ELSE amount * rc / nullif(rh, 0) END AS amount_home
FROM h
"""

ACCOUNT_DAILY_TOTALS = _MATCHED + """
SELECT account_id, CAST(epoch_ms("timestamp") AS DATE) AS day, count(*) AS transactions,
       count(*) FILTER (WHERE NOT fresh) AS unconverted,
       sum(CASE WHEN fresh THEN rate * amount END) AS base_sum
FROM m WHERE account_id IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY 1, 2
"""

TOP_ACCOUNTS_BY_VOLUME = _MATCHED + """
SELECT CAST(row_number() OVER (ORDER BY volume DESC, account_id) AS INTEGER) AS rank,
       account_id, volume, transactions
FROM (
  SELECT account_id, sum(CASE WHEN fresh THEN rate * amount END) AS volume,
         count(*) AS transactions
  FROM m WHERE account_id IS NOT NULL GROUP BY account_id
) WHERE volume IS NOT NULL
ORDER BY rank LIMIT 100
"""

DAILY_CONVERTED_TOTALS = _MATCHED + """
SELECT currency, CAST(epoch_ms("timestamp") AS DATE) AS day, count(*) AS transactions,
       count(*) FILTER (WHERE fresh) AS converted,
       sum(CASE WHEN fresh THEN rate * amount END) AS base_sum
FROM m WHERE currency IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY 1, 2
"""

ROLLING_SEVEN_DAY_VOLUME = _MATCHED + """,
d AS (
  SELECT currency, CAST(epoch_ms("timestamp") AS DATE) AS day, count(*) AS n,
         sum(rate * amount) AS s
  FROM m WHERE fresh AND rate * amount IS NOT NULL GROUP BY 1, 2
),
days AS (
  SELECT CAST(x AS DATE) AS day
  FROM range(TIMESTAMP '2025-03-01', TIMESTAMP '2025-03-29', INTERVAL 1 DAY) t(x)
)
SELECT d.currency, days.day, sum(d.n) AS transactions_7d, sum(d.s) AS base_sum_7d
FROM days JOIN d ON d.day BETWEEN days.day - 6 AND days.day
GROUP BY 1, 2
"""

RATE_AGE_BUCKETS = _MATCHED + """
SELECT currency,
       CASE WHEN rate_timestamp IS NULL THEN 'none'
            WHEN "timestamp" - rate_timestamp < 60000 THEN 'under_1m'
            WHEN "timestamp" - rate_timestamp < 3600000 THEN 'under_1h'
            WHEN "timestamp" - rate_timestamp < 86400000 THEN 'under_1d'
            WHEN "timestamp" - rate_timestamp < 604800000 THEN 'under_7d'
            ELSE 'over_7d' END AS bucket,
       count(*) AS transactions
FROM m WHERE currency IS NOT NULL GROUP BY 1, 2
"""

UNMATCHED_WITH_REASON = _MATCHED + """
SELECT id, "timestamp", currency, amount,
       CASE WHEN currency IS NULL OR "timestamp" IS NULL THEN 'missing_key'
            WHEN currency NOT IN (SELECT id FROM v) THEN 'no_rates'
            ELSE 'before_first_rate' END AS reason
FROM m WHERE rate_timestamp IS NULL
"""

STALE_RATE_TRANSACTIONS = _MATCHED + """
SELECT id, "timestamp", currency, rate_timestamp, "timestamp" - rate_timestamp AS age_ms
FROM m WHERE rate_timestamp IS NOT NULL AND "timestamp" - rate_timestamp >= 604800000
"""

CURRENCY_COVERAGE = _MATCHED + """
SELECT c.currency, c.code, coalesce(h.rate_versions, 0) AS rate_versions,
       h.first_rate_ts, h.last_rate_ts,
       coalesce(u.transactions, 0) AS transactions, coalesce(u.matched, 0) AS matched
FROM currencies c
LEFT JOIN (SELECT id, count(DISTINCT "timestamp") AS rate_versions,
                  min("timestamp") AS first_rate_ts, max("timestamp") AS last_rate_ts
           FROM fx_rates WHERE id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY id) h
  ON h.id = c.currency
LEFT JOIN (SELECT currency, count(*) AS transactions, count(rate_timestamp) AS matched
           FROM m GROUP BY currency) u
  ON u.currency = c.currency
"""

ROWS_THROUGH_DISCARDING_SINK = """
SELECT count(*) AS rows_read, count(*) AS rows_discarded FROM fx_transactions
"""

CONVERTED_BY_EVENT_DAY = _MATCHED + """
SELECT CAST(epoch_ms("timestamp") AS DATE) AS day, id, "timestamp",
       CASE WHEN fresh THEN rate * amount ELSE amount END AS amount
FROM m
"""

_KNOWN_ON_ARRIVAL = """
WITH k AS (
  SELECT t.*, (
      SELECT struct_pack(ts := r."timestamp", seq := r.seq, rate := r.rate) FROM fx_rates r
      WHERE r.id = t.currency AND r."timestamp" <= t."timestamp" AND r.arrival <= t.arrival
      ORDER BY r."timestamp" DESC, r.arrival DESC, r.seq DESC LIMIT 1) AS known
  FROM fx_transactions t
)
"""

CONVERTED_AS_KNOWN_ON_ARRIVAL = _KNOWN_ON_ARRIVAL + """
SELECT id, "timestamp", arrival, known.ts AS rate_timestamp, known.seq AS rate_seq,
       CASE WHEN known IS NOT NULL THEN known.rate * amount ELSE amount END AS amount
FROM k
"""

RESTATED_CONVERSIONS = _KNOWN_ON_ARRIVAL.replace("FROM fx_transactions t", """FROM (
    SELECT t.*, f.seq AS final_rate_seq, f.rate AS final_rate, f.id AS final_id
    FROM fx_transactions t
    ASOF LEFT JOIN (SELECT * FROM fx_rates WHERE id IS NOT NULL AND "timestamp" IS NOT NULL
                    QUALIFY row_number() OVER (PARTITION BY id, "timestamp"
                                               ORDER BY arrival DESC, seq DESC) = 1) f
      ON t.currency = f.id AND t."timestamp" >= f."timestamp") t""") + """
SELECT id, "timestamp", currency, known.seq AS arrival_rate_seq, final_rate_seq,
       CASE WHEN known IS NOT NULL THEN known.rate * amount ELSE amount END AS arrival_amount,
       CASE WHEN final_id IS NOT NULL THEN final_rate * amount ELSE amount END AS final_amount
FROM k WHERE known.seq IS DISTINCT FROM final_rate_seq
"""

# Positions at the last millisecond of 2025-03-28, a week being 604,800,000 ms.
POSITIONS_AT_CLOSING_RATE = "WITH " + _LATEST_RATE_VERSIONS + """,
t AS (
  SELECT DISTINCT id, "timestamp", currency, amount, account_id FROM fx_transactions
  WHERE account_id IS NOT NULL AND currency IS NOT NULL AND amount IS NOT NULL
    AND "timestamp" <= 1743206399999
),
b AS (
  SELECT t.*, CASE WHEN t."timestamp" - v."timestamp" < 604800000 THEN v.rate END * amount AS booked
  FROM t ASOF LEFT JOIN v ON t.currency = v.id AND t."timestamp" >= v."timestamp"
),
p AS (
  SELECT account_id, currency, sum(amount) AS position,
         CASE WHEN count(booked) = count(*) THEN sum(booked) END AS booked_value
  FROM b GROUP BY ALL
),
c AS (
  SELECT id, rate FROM v WHERE "timestamp" <= 1743206399999
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC) = 1
      AND 1743206399999 - "timestamp" < 604800000
)
SELECT account_id, currency, position, booked_value, position * rate AS closing_value,
       position * rate - booked_value AS gain
FROM p LEFT JOIN c ON c.id = p.currency
"""

ACCOUNT_VOLUME_OF_LAST_DAY = """
WITH v AS (
  SELECT id, "timestamp", rate FROM fx_rates WHERE id IS NOT NULL AND "timestamp" IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, "timestamp" ORDER BY arrival DESC, seq DESC) = 1
),
t AS (
  SELECT DISTINCT ON (id) id, account_id, "timestamp", currency, amount FROM fx_transactions
  WHERE account_id IS NOT NULL AND "timestamp" IS NOT NULL
),
p AS (
  SELECT t.id, t.account_id, t."timestamp",
         CASE WHEN t."timestamp" - v."timestamp" < 604800000 THEN v.rate * t.amount END AS base
  FROM t ASOF LEFT JOIN v ON t.currency = v.id AND t."timestamp" >= v."timestamp"
)
SELECT id, account_id, "timestamp", count(*) OVER last_day AS transactions_24h, sum(base) OVER last_day AS volume_24h
FROM p
WINDOW last_day AS (PARTITION BY account_id ORDER BY "timestamp" RANGE BETWEEN 86399999 PRECEDING AND CURRENT ROW)
"""
