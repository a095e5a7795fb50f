"""Fixed schemas of the currency-conversion tables.

Inputs are always read with these schemas rather than inferred ones, so a
feed that drifts fails loudly instead of silently changing types.
Event times are epoch milliseconds (UTC) held in BIGINT columns.
"""

from pyspark.sql import types as T

# Base-currency value of one unit of a currency, from `timestamp` on.
RATES = T.StructType([
    T.StructField("id", T.LongType()),          # currency id, not a row id
    T.StructField("timestamp", T.LongType()),   # valid from, epoch ms
    T.StructField("rate", T.DoubleType()),
    T.StructField("seq", T.LongType()),         # delivery-log offset
    T.StructField("arrival", T.LongType()),     # ingest time, epoch ms
    T.StructField("source", T.StringType()),    # feed name
])

# One transaction to convert, as delivered by an at-least-once feed.
TRANSACTIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("currency", T.LongType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("arrival", T.LongType()),
    T.StructField("memo", T.StringType()),
])

ACCOUNTS = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("home_currency", T.LongType()),
    T.StructField("opened_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("handle", T.StringType()),
])

CURRENCIES = T.StructType([
    T.StructField("currency", T.LongType()),
    T.StructField("code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("minor_units", T.IntegerType()),
])

# Shared event log that small end-to-end examples derive both inputs from.
EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

BY_NAME = {
    "fx_rates": RATES,
    "fx_transactions": TRANSACTIONS,
    "accounts": ACCOUNTS,
    "currencies": CURRENCIES,
    "events": EVENTS,
}

# Lifetimes and watermark delays of the conversion workload, in ms.
SEVEN_DAYS_MS = 7 * 24 * 3600 * 1000
RATE_WATERMARK_DELAY_MS = 1000
TRANSACTION_WATERMARK_DELAY_MS = 3000
HOUR_MS = 3600 * 1000
DAY_MS = 24 * HOUR_MS
