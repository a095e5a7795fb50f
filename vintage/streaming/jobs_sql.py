"""DuckDB statements that state what the conversion stream returns.

A transaction arriving in hour ``h`` sees the rate versions of its currency
that arrived in hours up to ``h`` and were not evicted before ``h``: a
version from an earlier hour survives while ``time + 7 days`` is above the
watermark of hour ``h``.  The best one has the greatest time ``<=`` the
transaction's time, then the latest arrival.
"""

_HOURLY_MATCH = """
WITH r AS (
  SELECT *, arrival // 3600000 AS h FROM fx_rates WHERE id IS NOT NULL AND "timestamp" IS NOT NULL
),
t AS (SELECT *, arrival // 3600000 AS h FROM fx_transactions),
hours AS (SELECT DISTINCT h FROM (SELECT arrival // 3600000 AS h FROM fx_rates
                                  UNION SELECT arrival // 3600000 FROM fx_transactions)),
rm AS (SELECT arrival // 3600000 AS h, max("timestamp") AS m FROM fx_rates GROUP BY 1),
tm AS (SELECT arrival // 3600000 AS h, max("timestamp") AS m FROM fx_transactions GROUP BY 1),
w AS (
  SELECT hours.h,
         least(coalesce((SELECT max(m) FROM rm WHERE rm.h < hours.h) - 1000, 0),
               coalesce((SELECT max(m) FROM tm WHERE tm.h < hours.h) - 3000, 0)) AS wm
  FROM hours
),
tw AS (SELECT t.*, w.wm FROM t JOIN w USING (h)),
m AS (
  SELECT tw.*, (
      SELECT struct_pack(ts := r."timestamp", rate := r.rate, seq := r.seq) FROM r
      WHERE r.id = tw.currency AND r."timestamp" <= tw."timestamp" AND r.h <= tw.h
        AND (r.h = tw.h OR r."timestamp" + 604800000 > tw.wm)
      ORDER BY r."timestamp" DESC, r.arrival DESC, r.seq DESC LIMIT 1) AS mt
  FROM tw
)
"""

STREAM_CONVERTED_ON_ARRIVAL = _HOURLY_MATCH + """
SELECT id, "timestamp", CASE WHEN mt IS NOT NULL THEN mt.rate * amount ELSE amount END AS amount
FROM m
"""

# History (arrivals before 2025-03-15T00:00Z) at the rates known by then, the rest as the stream converts it.
CONVERTED_BEFORE_AND_AFTER_GO_LIVE = _HOURLY_MATCH + """,
past AS (
  SELECT t.*, (SELECT struct_pack(ts := r."timestamp", rate := r.rate) FROM r
               WHERE r.id = t.currency AND r."timestamp" <= t."timestamp" AND r.arrival < 1741996800000
               ORDER BY r."timestamp" DESC, r.arrival DESC, r.seq DESC LIMIT 1) AS mt
  FROM t WHERE arrival < 1741996800000
)
SELECT id, "timestamp", 'history' AS phase,
       CASE WHEN "timestamp" - mt.ts < 604800000 THEN mt.rate * amount ELSE amount END AS amount FROM past
UNION ALL
SELECT id, "timestamp", 'live', CASE WHEN mt IS NOT NULL THEN mt.rate * amount ELSE amount END
FROM m WHERE arrival >= 1741996800000
"""

STREAM_MATCHES = _HOURLY_MATCH + """
SELECT id, "timestamp", h * 3600000 AS batch_hour, mt.ts AS rate_timestamp, mt.seq AS rate_seq,
       mt.rate AS rate
FROM m
"""

STREAM_LATE_TRANSACTIONS = _HOURLY_MATCH + """
SELECT id, "timestamp", wm AS watermark_ms,
       CASE WHEN mt IS NOT NULL THEN mt.rate * amount ELSE amount END AS amount
FROM m WHERE "timestamp" < wm
"""

STREAM_HOURLY_TOTALS = _HOURLY_MATCH + """
SELECT currency, "timestamp" - ("timestamp" % 3600000) AS hour_start, count(*) AS transactions,
       count(mt) AS converted, sum(CASE WHEN mt IS NOT NULL THEN mt.rate * amount END) AS amount_sum
FROM m WHERE currency IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY 1, 2
"""

STREAM_VERSUS_BATCH = _HOURLY_MATCH.replace("WITH r AS", "WITH v AS (" + """
  SELECT id, "timestamp", rate FROM fx_rates WHERE id IS NOT NULL AND "timestamp" IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, "timestamp" ORDER BY arrival DESC, seq DESC) = 1
),
r AS""", 1) + """,
b AS (
  SELECT t.seq AS tseq, row_number() OVER (PARTITION BY t.seq) AS rn,
         CASE WHEN t."timestamp" - v."timestamp" < 604800000
              THEN v.rate * t.amount ELSE t.amount END AS batch_amount
  FROM fx_transactions t ASOF LEFT JOIN v ON t.currency = v.id AND t."timestamp" >= v."timestamp"
),
mn AS (SELECT *, row_number() OVER (PARTITION BY seq) AS rn FROM m)
SELECT m.id, m."timestamp", m.currency,
       CASE WHEN mt IS NOT NULL THEN mt.rate * m.amount ELSE m.amount END AS stream_amount,
       b.batch_amount
FROM mn m JOIN b ON b.tseq = m.seq AND b.rn = m.rn
WHERE (CASE WHEN mt IS NOT NULL THEN mt.rate * m.amount ELSE m.amount END)
      IS DISTINCT FROM b.batch_amount
"""

VERSIONS_LEFT_IN_STATE = _HOURLY_MATCH + """,
latest AS (
  SELECT * FROM r
  QUALIFY row_number() OVER (PARTITION BY id, "timestamp" ORDER BY arrival DESC, seq DESC) = 1
),
last_hour AS (SELECT max(h) AS l FROM hours)
SELECT id, "timestamp", rate, seq FROM latest, last_hour
WHERE h = l OR "timestamp" + 604800000 > (SELECT wm FROM w WHERE w.h = l)
"""

RATE_STREAM_WATERMARK = """
SELECT max("timestamp") - 1000 AS watermark_ms, count(*) AS rows_read FROM fx_rates
"""

TRANSACTION_STREAM_WATERMARK = """
SELECT max("timestamp") - 3000 AS watermark_ms, count(*) AS rows_read FROM fx_transactions
"""
