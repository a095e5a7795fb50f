"""Keep converted transactions current as late rates arrive: revisions per transaction.

The converted table is refreshed once per hour of arrival.  At the end of
hour ``h`` a transaction's rate in force is the best rate version (greatest
timestamp ``<=`` its time, then latest arrival) among the versions that have
arrived by then; its amount is ``rate * amount`` while that version is
younger than seven days, else the amount unchanged.  A run rewrites the
rows whose amount changed, so a transaction's revision count is one (its
first conversion, in its own arrival hour) plus the number of later hours
in which its amount changed.

Instead of re-running every hour, the changes are derived directly and
exactly, in work proportional to the changes:

* a version ``v`` arriving in hour ``h_v`` is the best one at the end of
  ``h_v`` exactly for transaction times in ``[v.time, until_v)``, where
  ``until_v`` is the time of the next version already arrived by then (and
  only if no equal-time version arrived later by that hour);
* for those transactions the best one just before ``h_v`` is the same for
  all of them: the best version arrived by ``h_v - 1`` at ``v.time``;
* so each such ``(transaction, v)`` pair with the transaction arrived before
  ``h_v`` is one change of best, found with an interval join bucketed by
  minute, and it counts when the amount actually differs.

The table is stored by event day.  A run covers one or more hours, finds the
transactions that they add or change, and upserts those alone; running it again
writes nothing.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vintage.functions.conversion import apply_join_function, currency_conversion
from vintage.operators.asof_arrival import _walk_back, asof_join_arrival
from vintage.plans.conversion import match_rates
from vintage.schemas import HOUR_MS, SEVEN_DAYS_MS
from vintage.session import fresh_dir
from vintage.sources import tables
from vintage.sources.arrivals import arrival_spans
from vintage.sources.stored import StoredTable

# Width of the time buckets of the interval join: a bucket meets about one
# interval per arrival hour, so few candidate pairs are discarded.
INTERVAL_BUCKET_MS = 60_000

_SUCCESSOR_SCHEMA = T.StructType([T.StructField(c, T.LongType())
                                  for c in ("cur", "vb", "ts", "arrival", "seq", "h", "until_in")]
                                 + [T.StructField("stair", T.BooleanType())])


def _successors_in_bucket(pdf: pd.DataFrame) -> pd.DataFrame:
    """Successors within each currency and hour of rate time (``vb``).

    For each version: the time of the first later-timed version of the same
    bucket that arrived in the same hour or before (``until_in``, or null).
    ``stair`` marks the bucket's record lows of arrival hour in time order:
    the first version of a bucket arrived by any hour is always one of them.
    One call holds the buckets of one currency and week and solves them
    together with one sort and one vectorised walk.
    """
    pdf = pdf.sort_values(["vb", "ts"], kind="stable").reset_index(drop=True)
    vb = pdf["vb"].to_numpy(dtype=np.int64)
    ts = pdf["ts"].to_numpy(dtype=np.int64)
    h = pdf["h"].to_numpy(dtype=np.int64)
    n = len(ts)
    # First index after every row of equal (bucket, time).
    new_run = np.r_[True, (vb[1:] != vb[:-1]) | (ts[1:] != ts[:-1])] if n else np.zeros(0, bool)
    run = np.cumsum(new_run) - 1
    next_run_start = np.r_[np.flatnonzero(new_run)[1:], n]
    start = next_run_start[run].astype(np.int64)
    # First j >= start with h[j] <= h_v, searched backwards on the reversed arrays.
    rev = _walk_back(h[::-1].copy(), (n - 1 - start).astype(np.int64), h)
    j = np.where(rev >= 0, n - 1 - rev, 0)
    found = (start < n) & (rev >= 0) & (vb[j] == vb)
    prior_low = pdf.groupby("vb")["h"].transform(
        lambda x: x.cummin().shift(1, fill_value=np.iinfo(np.int64).max)).to_numpy()
    out = pdf[["cur", "vb", "ts", "arrival", "seq", "h"]].copy()
    out["until_in"] = pd.array(np.where(found, ts[j], 0), dtype="Int64")
    out.loc[~found, "until_in"] = pd.NA
    out["stair"] = h < prior_low
    return out


def _successor_times(v: DataFrame, cap: DataFrame) -> DataFrame:
    """Per version: the time of the next version already arrived by its own hour.

    Searched first inside the version's hour of rate time (pandas calls of
    one currency and week each); versions without one there look through the
    record lows of the following hours, up to the latest transaction time that
    can still be re-converted.  No call holds more than a week of one
    currency's rates, and the cross-hour step joins only record lows.
    """
    vb = v.withColumn("vb", F.floor(F.col("ts") / F.lit(HOUR_MS)).cast("long"))
    week = F.floor(F.col("vb") / F.lit(24 * 7)).cast("long")
    inner = vb.select("cur", "vb", "ts", "arrival", "seq", "h") \
        .groupBy("cur", week.alias("week")).applyInPandas(_successors_in_bucket, _SUCCESSOR_SCHEMA)
    stairs = inner.where("stair").select("cur", F.col("vb").alias("sb"), F.col("ts").alias("s_ts"),
                                         F.col("h").alias("s_h"))
    open_ = inner.where(F.col("until_in").isNull()).join(cap, ["cur", "h"])
    reach = F.floor(F.least("cap", F.col("ts") + SEVEN_DAYS_MS) / F.lit(HOUR_MS)).cast("long")
    later = open_.where(reach > F.col("vb")) \
        .select("cur", "ts", "arrival", "seq", "h",
                F.explode(F.sequence(F.col("vb") + 1, reach)).alias("sb"))
    cross = later.join(stairs, ["cur", "sb"]).where(F.col("s_h") <= F.col("h")) \
        .groupBy("cur", "ts", "arrival", "seq").agg(F.min("s_ts").alias("until_cross"))
    return inner.join(cross, ["cur", "ts", "arrival", "seq"], "left") \
        .select("cur", "ts", "arrival", "seq",
                F.coalesce("until_in", "until_cross", F.lit(np.iinfo(np.int64).max)).alias("until"))


def _conv(amount, rate, rate_ts, t):
    fresh = rate_ts.isNotNull() & (t - rate_ts < F.lit(SEVEN_DAYS_MS))
    return F.when(fresh, rate * amount).otherwise(amount)


def _hour(c: str):
    return F.floor(F.col(c) / F.lit(HOUR_MS)).cast("long")


def _minute(c: str):
    return F.floor(F.col(c) / F.lit(INTERVAL_BUCKET_MS)).cast("long")


def conversion_revisions(transactions: DataFrame, rates: DataFrame, since: int | None = None) -> DataFrame:
    """``id, timestamp, amount, revisions`` after the last hourly refresh.

    With ``since``, the start of an hour, only transactions that refreshes from
    that hour on have written, and only the revisions made by those.
    """
    since = -1 if since is None else since // HOUR_MS
    tx = (transactions.select("id", "timestamp", "currency", "amount", "arrival")
          .dropDuplicates(["id"]).withColumn("h0", _hour("arrival")))
    v = (rates.where(F.col("id").isNotNull() & F.col("timestamp").isNotNull())
         .select(F.col("id").alias("cur"), F.col("timestamp").alias("ts"), "rate", "arrival", "seq")
         .dropDuplicates(["seq"]).withColumn("h", _hour("arrival")))

    # A version is in force at the end of its hour only if no equal-time
    # version of a later delivery arrived in that same hour.
    same_time = Window.partitionBy("cur", "ts").orderBy("arrival", "seq")
    top = v.withColumn("next_h", F.lead("h").over(same_time)) \
        .where((F.col("h") >= since) & (F.col("next_h").isNull() | (F.col("next_h") > F.col("h")))).drop("next_h")

    # Transactions that can still change: the latest time among those that
    # arrived before each hour bounds the intervals that matter.
    arrived = tx.where(F.col("currency").isNotNull() & F.col("timestamp").isNotNull()) \
        .groupBy(F.col("currency").alias("cur"), F.col("h0").alias("h")) \
        .agg(F.max("timestamp").alias("tmax"))
    before = Window.partitionBy("cur").orderBy("h").rowsBetween(Window.unboundedPreceding, -1)
    hours = v.select("cur", "h").distinct().unionByName(arrived.select("cur", "h")).distinct()
    cap = hours.join(arrived, ["cur", "h"], "left") \
        .select("cur", "h", F.max("tmax").over(before).alias("cap")) \
        .where(F.col("cap").isNotNull())
    top = top.join(_successor_times(v, cap), ["cur", "ts", "arrival", "seq"]) \
        .join(cap, ["cur", "h"])
    # Seven days after its time neither the version nor the one before it counts.
    top = top.withColumn("last_t", F.least(F.col("until") - 1, F.col("cap"), F.col("ts") + (SEVEN_DAYS_MS - 1))) \
        .where(F.col("last_t") >= F.col("ts"))

    # Best version just before each event hour, at the version's own time.
    # Arrivals are compared as hour starts in ms, the unit of the times.
    probes = top.select("cur", "ts", "arrival", "seq",
                        ((F.col("h") - 1) * F.lit(HOUR_MS)).alias("before"))
    vh = v.select("cur", "ts", (F.col("h") * F.lit(HOUR_MS)).alias("hour_start"), "rate",
                  "arrival", "seq")
    prev = asof_join_arrival(probes, vh, probe_key="cur", version_key="cur", probe_time="ts",
                             version_time="ts", probe_arrival="before",
                             version_arrival="hour_start",
                             tiebreak=["arrival", "seq"], version_columns=["rate"],
                             probe_columns=["cur", "ts", "arrival", "seq"], match="prev")
    events = top.join(prev, ["cur", "ts", "arrival", "seq"]) \
        .select("cur", "ts", "rate", "h", "last_t", F.col("prev.ts").alias("prev_ts"),
                F.col("prev.rate").alias("prev_rate"))

    # Interval join by minute buckets: each transaction meets the intervals
    # that contain its time, from hours after its own arrival.
    spans = events.withColumn("bucket", F.explode(F.sequence(_minute("ts"), _minute("last_t"))))
    pts = tx.where(F.col("currency").isNotNull() & F.col("timestamp").isNotNull()) \
        .select("id", "timestamp", "amount", "h0", F.col("currency").alias("cur"),
                _minute("timestamp").alias("bucket"))
    pairs = pts.join(spans, ["cur", "bucket"]) \
        .where((F.col("ts") <= F.col("timestamp")) & (F.col("timestamp") <= F.col("last_t"))
               & (F.col("h0") < F.col("h")))
    old = _conv(F.col("amount"), F.col("prev_rate"), F.col("prev_ts"), F.col("timestamp"))
    new = _conv(F.col("amount"), F.col("rate"), F.col("ts"), F.col("timestamp"))
    changes = pairs.where(~old.eqNullSafe(new)).groupBy("id").agg(F.count(F.lit(1)).alias("changes"))

    written = (tx.join(changes, "id", "left").where((F.col("h0") >= since) | F.col("changes").isNotNull())
               .withColumn("revisions", (F.coalesce("changes", F.lit(0)) + F.when(F.col("h0") >= since, 1).otherwise(0)).cast("int")))
    return apply_join_function(
        match_rates(written, rates, max_age=SEVEN_DAYS_MS),
        lambda probe, match: currency_conversion(probe, match).withField("revisions", probe("revisions")), drop_nulls=False)


CONVERTED = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("timestamp", T.LongType()), T.StructField("amount", T.DoubleType()),
    T.StructField("revisions", T.IntegerType()),
    T.StructField("through", T.LongType()),     # end of the arrivals that the last run to write the row had seen
])


def refresh_conversions(table: StoredTable, transactions: DataFrame, rates: DataFrame, start: int, end: int) -> bool:
    """Bring the stored conversions up to date with what arrived from ``start`` until before ``end``.

    Both are whole hours, and the table must hold what arrived before ``start``.
    Returns whether anything was written.
    """
    arrived = F.col("arrival") < end
    rows = conversion_revisions(transactions.where(arrived), rates.where(arrived), since=start)
    return table.upsert(rows.withColumn("through", F.lit(end).cast("long")), ["id"], ["through"], add=["revisions"])


def conversion_merge_on_late_rates(spark: SparkSession, data_dir: str, folder: str | None = None,
                                   hours_per_run: int = 14 * 24) -> DataFrame:
    """The stored table of hourly refreshed conversions: final amounts and how often each was rewritten.

    History is caught up on in runs of many hours; a schedule would call
    :func:`refresh_conversions` every hour.
    """
    table = StoredTable(spark, folder or fresh_dir(spark, "current-conversions"), CONVERTED)
    transactions, rates = tables.transactions(spark, data_dir), tables.rates(spark, data_dir)
    spans = arrival_spans([transactions, rates], max_rows=100_000_000, max_ms=hours_per_run * HOUR_MS, last_alone=False)
    for start, end in spans:
        refresh_conversions(table, transactions, rates, start, end)
    return table.read().drop("through")
