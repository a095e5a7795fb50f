"""Bitemporal history: what was believed to hold when, and from when until when it was believed.

A version holds from its own time to the next version's. Both its value and
that end can change as deliveries arrive: a correction replaces the value, and
a late version cuts the one before it short.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_MS = 24 * 3600 * 1000
CALL_ROWS = 50_000      # versions that one call of the kernel is meant to hold


def _ends(rows: pd.DataFrame) -> pd.DataFrame:
    """Every end that the versions of some keys and buckets ever had, and since when.

    Walks back in time with a stack of the later versions that can still be an
    end: those known before all versions nearer than them. A version meets the
    ones that it hides, once each, and one more, so the work is linear.
    """
    out, stack, group = [], [], None
    rows = rows.sort_values(["__k", "__b", "__t"], ascending=[True, True, False])
    for k, b, t, known, own in zip(*(rows[c].tolist() for c in ("__k", "__b", "__t", "__known", "__own"))):
        if (k, b) != group:
            group, stack = (k, b), []
        while stack and stack[-1][1] > known:
            end, since = stack.pop()
            if own:
                out.append((k, t, since, end))
        if own:
            out.append((k, t, known, stack[-1][0] if stack else None))
        if stack and stack[-1][1] == known:
            stack.pop()
        stack.append((t, known))
    keys, times, since, ends = zip(*out)
    return pd.DataFrame({"__k": keys, "__t": times, "__at": since, "__end": pd.array(ends, dtype="Int64")})


def _ends_over_time(firsts: DataFrame, bucket_width: int) -> DataFrame:
    """``__k``, ``__t``, ``__at``, ``__end``: from ``__at`` on, the version at ``__t`` was known to end at ``__end``.

    ``firsts`` has one row per version with the time ``__known`` of its first
    delivery. Each key is cut into buckets of time. A bucket also gets the later
    versions that can end one of its own: those known before everything between.
    With deliveries in order these are one or two rows. Small buckets share calls.
    """
    rows = firsts.withColumn("__b", F.floor(F.col("__t") / bucket_width))
    nearer = Window.partitionBy("__k", "__b").orderBy("__t").rowsBetween(Window.unboundedPreceding, -1)
    leading = rows.withColumn("__least", F.min("__known").over(nearer)).where("__least is null or __known < __least")
    # One entry per bucket that holds versions.
    buckets = (rows.groupBy("__k", "__b").agg(F.min("__known").alias("known")).groupBy("__k")
               .agg(F.collect_list(F.struct(F.col("__b").alias("b"), "known")).alias("__all")))
    before = F.filter("__all", lambda x: x["b"] < F.col("__b"))
    hides = F.array_max(F.transform(F.filter("__before", lambda x: x["known"] <= F.col("__known")), lambda x: x["b"]))
    seen_from = F.filter("__before", lambda x: F.col("__hides").isNull() | (x["b"] >= F.col("__hides")))
    later = (leading.join(buckets, "__k").withColumn("__before", before).withColumn("__hides", hides)
             .select("__k", "__t", "__known", F.explode(F.transform(seen_from, lambda x: x["b"])).alias("__b"), F.lit(False).alias("__own")))
    own = rows.select("__k", "__t", "__known", "__b", F.lit(True).alias("__own"))
    key = firsts.schema["__k"].dataType.simpleString()
    calls = rows.agg(F.greatest(F.lit(1), F.ceil(2 * F.count(F.lit(1)) / CALL_ROWS))).scalar()
    return (own.unionByName(later).groupBy(F.pmod(F.xxhash64("__k", "__b"), calls).alias("__call"))
            .applyInPandas(_ends, f"__k {key}, __t long, __at long, __end long"))


def belief_history(log: DataFrame, values: Sequence[str], key: str = "id", time: str = "timestamp",
                   arrival: str = "arrival", order: str = "seq", bucket_width: int = DAY_MS) -> DataFrame:
    """One row per version and longest period in which neither its delivery nor its end changed.

    Returns ``key``, ``valid_from``, ``valid_to`` (null: open), ``known_from``,
    ``known_to`` (null: until now) and ``values`` of the delivery that counted,
    the latest by ``arrival`` and ``order``. Ends are exclusive. Rows with a
    null key, time or arrival are left out. For any key, time and instant of
    knowledge at most one row covers both.
    """
    deliveries = (log.where(F.col(key).isNotNull() & F.col(time).isNotNull() & F.col(arrival).isNotNull())
                  .groupBy(F.col(key).alias("__k"), F.col(time).alias("__t"), F.col(arrival).alias("__at"))
                  .agg(F.max_by(F.struct(*values), F.col(order)).alias("__row")))
    firsts = deliveries.groupBy("__k", "__t").agg(F.min("__at").alias("__known"))
    ends = _ends_over_time(firsts, bucket_width).select("__k", "__t", "__at", F.struct("__end").alias("__until"))
    changes = (deliveries.unionByName(ends, allowMissingColumns=True).groupBy("__k", "__t", "__at")
               .agg(F.first("__row", ignorenulls=True).alias("__row"), F.first("__until", ignorenulls=True).alias("__until")))
    version = Window.partitionBy("__k", "__t").orderBy("__at")
    return (changes.select("__k", "__t", "__at", F.last("__row", ignorenulls=True).over(version).alias("__row"),
                           F.last("__until", ignorenulls=True).over(version).alias("__until"),
                           F.lead("__at").over(version).alias("__to"))
            .select(F.col("__k").alias(key), F.col("__t").alias("valid_from"), F.col("__until.__end").alias("valid_to"),
                    F.col("__at").alias("known_from"), F.col("__to").alias("known_to"),
                    *[F.col("__row")[c].alias(c) for c in values]))
