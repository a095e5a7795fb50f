"""DuckDB statements that state what the accounting reports return.

Each is a complete query over views named like the input tables. They compare
rows with rows and are meant for small tables. A week has 604,800,000 ms and a
day 86,400,000.
"""

# What each delivery changed, looked at once per instant at which a currency's history grew.
RATE_HISTORY_AS_BELIEVED = """
WITH d AS (SELECT DISTINCT id, "timestamp" AS ts, rate, seq, arrival FROM fx_rates WHERE id IS NOT NULL AND "timestamp" IS NOT NULL),
k AS (SELECT DISTINCT id, arrival AS instant FROM d),
s AS (
  SELECT d.id, d.ts, k.instant, arg_max({'seq': d.seq, 'rate': d.rate}, {'a': d.arrival, 's': d.seq}) AS last
  FROM d JOIN k ON k.id = d.id AND d.arrival <= k.instant GROUP BY ALL
),
e AS (SELECT *, lead(ts) OVER (PARTITION BY id, instant ORDER BY ts) AS upto FROM s),
c AS (
  SELECT *, lag(instant) OVER w IS NULL OR lag(last.seq) OVER w <> last.seq OR lag(upto) OVER w IS DISTINCT FROM upto AS changed
  FROM e WINDOW w AS (PARTITION BY id, ts ORDER BY instant)
)
SELECT id, ts AS valid_from, upto AS valid_to, instant AS known_from,
       lead(instant) OVER (PARTITION BY id, ts ORDER BY instant) AS known_to, last.rate AS rate, last.seq AS seq
FROM c WHERE changed
"""

# Each transaction beside the rate in force and the one in force without that rate's feed.
CONVERSIONS_PER_FEED_AND_BACKUP = r"""
WITH r AS (
  SELECT lower(regexp_replace(source, '^\s+|\s+$', '', 'g')) AS feed, id, "timestamp" AS ts, arrival, seq, rate
  FROM fx_rates WHERE id IS NOT NULL AND "timestamp" IS NOT NULL
),
t AS (SELECT DISTINCT id, "timestamp" AS ts, currency, amount FROM fx_transactions
      WHERE currency IS NOT NULL AND "timestamp" IS NOT NULL),
m AS (
  SELECT t.*, max({'ts': r.ts, 'arrival': r.arrival, 'seq': r.seq, 'rate': r.rate, 'feed': r.feed}) AS hit
  FROM t JOIN r ON r.id = t.currency AND r.ts <= t.ts GROUP BY ALL
),
b AS (
  SELECT m.id, m.ts, m.amount, m.hit, max({'ts': r.ts, 'arrival': r.arrival, 'seq': r.seq, 'rate': r.rate}) AS other
  FROM m LEFT JOIN r ON r.id = m.currency AND r.ts <= m.ts AND r.feed IS DISTINCT FROM m.hit.feed
  WHERE m.ts - m.hit.ts < 604800000 GROUP BY ALL
),
v AS (
  SELECT hit.feed AS feed, coalesce(ts - other.ts < 604800000, false) AS fresh, hit.rate * amount AS base,
         CASE WHEN ts - other.ts < 604800000 THEN other.rate * amount END AS backup
  FROM b
),
f AS (SELECT DISTINCT feed, 1 AS one FROM r)
SELECT f.feed, count(v.fresh) AS transactions, count(*) FILTER (WHERE NOT v.fresh) AS unconverted,
       sum(base) FILTER (WHERE backup IS NOT NULL) AS base_sum, sum(backup) FILTER (WHERE base IS NOT NULL) AS backup_sum
FROM f LEFT JOIN v ON f.feed IS NOT DISTINCT FROM v.feed GROUP BY f.feed
"""

# Both tables as known at the end of each report's day, joined anew for every report.
TOTALS_OF_EVERY_DAY_END_REPORT = """
WITH r AS (SELECT *, arrival // 86400000 AS d FROM fx_rates WHERE id IS NOT NULL AND "timestamp" IS NOT NULL),
t AS (
  SELECT id, "timestamp" AS ts, currency, amount, min(arrival // 86400000) AS d FROM fx_transactions
  WHERE currency IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL
),
k AS (SELECT d AS k FROM r UNION SELECT arrival // 86400000 FROM fx_transactions WHERE currency IS NOT NULL AND "timestamp" IS NOT NULL),
rk AS (
  SELECT k, r.id, r."timestamp" AS ts, r.rate, r.seq FROM k JOIN r ON r.d <= k
  QUALIFY row_number() OVER (PARTITION BY k, r.id, r."timestamp" ORDER BY r.arrival DESC, r.seq DESC) = 1
),
tk AS (SELECT k, t.* FROM k JOIN t ON t.d <= k),
m AS (
  SELECT tk.*, CASE WHEN tk.ts - rk.ts < 604800000 THEN rk.seq END AS seq, CASE WHEN tk.ts - rk.ts < 604800000 THEN rk.rate END AS rate
  FROM tk ASOF LEFT JOIN rk ON tk.k = rk.k AND tk.currency = rk.id AND tk.ts >= rk.ts
),
c AS (SELECT *, lag(k) OVER w IS NULL AS is_new, lag(seq) OVER w AS old FROM m WINDOW w AS (PARTITION BY id ORDER BY k))
SELECT CAST(epoch_ms(k * 86400000) AS DATE) AS report_day, currency, CAST(epoch_ms(ts) AS DATE) AS day, count(*) AS transactions,
       count(*) FILTER (WHERE is_new) AS added, count(*) FILTER (WHERE NOT is_new AND seq IS DISTINCT FROM old) AS revised,
       sum(rate * amount) AS base_sum
FROM c GROUP BY ALL
"""
