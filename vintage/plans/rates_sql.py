"""DuckDB statements that state what the rate-history jobs return.

Views are named like the input tables.  Report days are 2025-03-01 to
2025-03-28 (UTC); the report instant is 2025-03-15T00:00Z.
"""

_KEYED = """keyed AS (SELECT * FROM fx_rates WHERE id IS NOT NULL AND "timestamp" IS NOT NULL)"""

_LATEST = "WITH " + _KEYED + """,
latest AS (
  SELECT * FROM keyed
  QUALIFY row_number() OVER (PARTITION BY id, "timestamp" ORDER BY arrival DESC, seq DESC) = 1
)
"""

_DAYS = """days AS (
  SELECT CAST(x AS DATE) AS day,
         (date_diff('day', DATE '1970-01-01', CAST(x AS DATE)) + 1) * 86400000 AS next_midnight
  FROM range(TIMESTAMP '2025-03-01', TIMESTAMP '2025-03-29', INTERVAL 1 DAY) t(x)
)"""

LATEST_RATE_VERSIONS = _LATEST + """
SELECT id, "timestamp", rate, seq, arrival, source FROM latest
"""

RATES_IN_FORCE_AT_INSTANT = "WITH " + _KEYED + """
SELECT id, "timestamp", rate, seq FROM keyed WHERE "timestamp" <= 1741996800000
QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, arrival DESC, seq DESC) = 1
"""

RATES_IN_FORCE_AS_KNOWN_AN_HOUR_LATER = "WITH " + _KEYED + """,
known AS (
  SELECT id, "timestamp", rate, seq FROM keyed
  WHERE "timestamp" <= 1741996800000 AND arrival <= 1741996800000 + 3600000
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, arrival DESC, seq DESC) = 1
),
final AS (
  SELECT id, seq FROM keyed WHERE "timestamp" <= 1741996800000
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, arrival DESC, seq DESC) = 1
)
SELECT k.id, k."timestamp", k.rate, k.seq, f.seq IS DISTINCT FROM k.seq AS revised
FROM known k LEFT JOIN final f ON f.id = k.id
"""

CLOSING_RATES_BY_DAY = _LATEST + "," + _DAYS + """,
probes AS (SELECT ids.id, days.day, days.next_midnight - 1 AS at
           FROM (SELECT DISTINCT id FROM keyed) ids, days)
SELECT p.id, p.day, l."timestamp" AS rate_timestamp, l.rate
FROM probes p ASOF JOIN latest l ON p.id = l.id AND p.at >= l."timestamp"
"""

RATE_VALIDITY_INTERVALS = _LATEST + """
SELECT id, "timestamp" AS valid_from,
       lead("timestamp") OVER (PARTITION BY id ORDER BY "timestamp") AS valid_to,
       "timestamp" + 604800000 AS expires, rate, seq
FROM latest
"""

RATE_STEPS = _LATEST + """
SELECT id, "timestamp", rate, prev_timestamp, prev_rate,
       CASE WHEN prev_rate <> 0 THEN rate / prev_rate - 1 END AS rel_change
FROM (SELECT id, "timestamp", rate,
             lag("timestamp") OVER w AS prev_timestamp, lag(rate) OVER w AS prev_rate
      FROM latest WINDOW w AS (PARTITION BY id ORDER BY "timestamp"))
"""

RATE_GAPS_PER_CURRENCY = "WITH " + _KEYED + """,
t AS (SELECT DISTINCT id, "timestamp" FROM keyed),
g AS (SELECT id, "timestamp",
             lead("timestamp") OVER (PARTITION BY id ORDER BY "timestamp") - "timestamp" AS gap
      FROM t)
SELECT id, count(*) AS versions, min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       max(gap) AS max_gap_ms, count(*) FILTER (WHERE gap >= 604800000) AS long_gaps
FROM g GROUP BY id
"""

RATE_OUTAGES = "WITH " + _KEYED + """,
t AS (SELECT DISTINCT id, "timestamp" FROM keyed),
g AS (SELECT id, "timestamp" AS a,
             lead("timestamp") OVER (PARTITION BY id ORDER BY "timestamp") AS b FROM t)
SELECT id, a + 604800000 AS outage_start, b AS outage_end, b - (a + 604800000) AS duration_ms
FROM g
WHERE (b IS NOT NULL AND b - a > 604800000)
   OR (b IS NULL AND a + 604800000 < 1743206400000)
"""

LIVE_VERSIONS_AT_DAY_END = "WITH " + _KEYED + "," + _DAYS + """,
t AS (SELECT DISTINCT id, "timestamp" FROM keyed)
SELECT t.id, days.day, count(*) AS live
FROM t JOIN days ON days.next_midnight - 604800000 < t."timestamp"
               AND t."timestamp" <= days.next_midnight
GROUP BY 1, 2
"""

RATE_FEED_QUALITY = """
SELECT lower(trim(source)) AS feed, count(*) AS rows,
       count(*) FILTER (WHERE id IS NULL OR "timestamp" IS NULL) AS null_keys,
       count(*) FILTER (WHERE rate IS NULL) AS null_rates,
       count(*) FILTER (WHERE rate <= 0) AS nonpositive_rates,
       count(DISTINCT CASE WHEN id IS NOT NULL AND "timestamp" IS NOT NULL
                           THEN (id, "timestamp") END) AS versions
FROM fx_rates GROUP BY 1
"""

CORRECTED_RATE_VERSIONS = "WITH " + _KEYED + """,
d AS (SELECT DISTINCT id, "timestamp", seq, arrival, rate FROM keyed),
g AS (
  SELECT id, "timestamp", count(*) AS deliveries,
         arg_min(struct_pack(seq := seq, rate := rate), (arrival, seq)) AS f,
         arg_max(struct_pack(seq := seq, rate := rate), (arrival, seq)) AS l,
         max(arrival) - min(arrival) AS delay_ms
  FROM d GROUP BY id, "timestamp" HAVING count(*) >= 2
)
SELECT id, "timestamp", deliveries, f.seq AS first_seq, f.rate AS first_rate,
       l.seq AS last_seq, l.rate AS last_rate, delay_ms,
       f.rate IS DISTINCT FROM l.rate AS changed
FROM g
"""

_RATED_LATEST = """WITH rated AS (
  SELECT id, "timestamp", rate FROM fx_rates
  WHERE id IS NOT NULL AND "timestamp" IS NOT NULL AND rate IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, "timestamp" ORDER BY arrival DESC, seq DESC) = 1
)
"""

HOURLY_RATE_CANDLES = _RATED_LATEST + """
SELECT id, "timestamp" - ("timestamp" % 3600000) AS hour_start,
       arg_min(rate, "timestamp") AS open, max(rate) AS high, min(rate) AS low,
       arg_max(rate, "timestamp") AS close, count(*) AS versions
FROM rated GROUP BY 1, 2
"""

TIME_WEIGHTED_AVERAGE_RATE = _RATED_LATEST + "," + _DAYS + """,
iv AS (
  SELECT id, rate, greatest("timestamp", 1740787200000) AS lo,
         least(coalesce(lead("timestamp") OVER (PARTITION BY id ORDER BY "timestamp"),
                        1743206400000), 1743206400000) AS hi
  FROM rated
),
parts AS (
  SELECT iv.id, days.day, iv.rate,
         least(iv.hi, days.next_midnight) - greatest(iv.lo, days.next_midnight - 86400000) AS ms
  FROM iv JOIN days ON iv.lo < days.next_midnight AND iv.hi > days.next_midnight - 86400000
  WHERE iv.lo < iv.hi
)
SELECT id, day, sum(ms) AS covered_ms, sum(ms * rate) / sum(ms) AS twar FROM parts GROUP BY 1, 2
"""

CROSS_RATES_AT_INSTANT = "WITH " + _KEYED + """,
r AS (
  SELECT id, rate FROM keyed WHERE "timestamp" <= 1741996800000
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, arrival DESC, seq DESC) = 1
),
u AS (SELECT c.currency, r.rate FROM currencies c JOIN r ON r.id = c.currency
      WHERE r.rate IS NOT NULL AND r.rate <> 0)
SELECT a.currency AS from_currency, b.currency AS to_currency, a.rate / b.rate AS cross_rate
FROM u a JOIN u b ON a.currency <> b.currency
"""

# Each quote beside the latest one of any other feed, at most a week older.
FEED_DEVIATION_FROM_PEERS = r"""
WITH q AS (
  SELECT lower(regexp_replace(source, '^\s+|\s+$', '', 'g')) AS feed, id, "timestamp" AS ts, rate, arrival, seq
  FROM fx_rates
  WHERE source IS NOT NULL AND id IS NOT NULL AND "timestamp" IS NOT NULL AND rate > 0
  QUALIFY row_number() OVER (PARTITION BY feed, id, ts ORDER BY arrival DESC, seq DESC) = 1
),
d AS (
  SELECT q.feed, q.id, q.ts, any_value(q.rate) AS rate,
         max({'ts': p.ts, 'arrival': p.arrival, 'seq': p.seq, 'rate': p.rate}) AS peer
  FROM q LEFT JOIN q p ON p.id = q.id AND p.feed <> q.feed AND p.ts <= q.ts
  GROUP BY ALL
),
e AS (SELECT feed, id, CASE WHEN ts - peer.ts < 604800000 THEN abs(rate / peer.rate - 1) END AS deviation FROM d)
SELECT feed, id, count(*) AS quotes, count(deviation) AS compared, avg(deviation) AS mean_deviation,
       max(deviation) AS max_deviation
FROM e GROUP BY ALL
"""
