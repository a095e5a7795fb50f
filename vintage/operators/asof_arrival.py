"""As-of join as known on arrival (bitemporal as-of join).

For a probe with key ``k``, event time ``t`` and arrival ``a`` the match is
the version of ``k`` with ``time <= t`` and ``arrival <= a`` that is greatest
by ``(time, arrival, tiebreak...)``: the answer a live system would have
given when the probe arrived, had it kept every version.

This is a two-dimensional dominance query, which no single running window
can answer.  The plan:

1. Probes and versions are counted per key and time bucket (of ``min(t, a)``).
   Running sums cut each key's buckets into chunks of about ``group_target`` rows.
   A chunk with more probes, as one bucket can have, is split into parts by a hash.
2. A version is *settled* for all chunks after the one of ``max(time, arrival)``
   and is copied into the chunks from ``min(time, arrival)`` to there: usually
   one, and for a very late version as many as the key has chunks in between.
3. The best version settled before each chunk (the carry-in) comes from a table
   with one row per key and chunk. It is a valid candidate for all its probes.
4. A vectorised kernel answers one chunk per call, or the chunks of many quiet
   keys together: versions sorted by key and order, a merged sort with the
   probes on time, then a sparse table of arrival minima finds the last version
   that had arrived, in ``O(log n)`` steps per probe.  No probe/version pairs
   are formed.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vintage.operators.asof import bucket_of

# Probes are counted, and a key's history is cut, at multiples of this width.
DEFAULT_BUCKET_MS = 3_600_000

# Rows, probes and versions together, that one call of the kernel is meant to hold.
DEFAULT_GROUP_TARGET = 200_000


def _walk_back(va: np.ndarray, cur: np.ndarray, pa: np.ndarray) -> np.ndarray:
    """For each probe, the last index ``j <= cur`` with ``va[j] <= pa``, or -1.

    A sparse table of arrival minima over blocks of 2**k versions lets every
    probe skip runs of not-yet-arrived versions in ``O(log n)`` vector steps.
    """
    n = len(va)
    cur = cur.astype(np.int64).copy()
    if n == 0 or len(cur) == 0:
        return np.full(len(cur), -1, dtype=np.int64)
    levels = [va.astype(np.int64)]
    span = 1
    while span * 2 <= n:
        prev = levels[-1]
        nxt = np.full(n, np.iinfo(np.int64).max)
        nxt[2 * span - 1:] = np.minimum(prev[2 * span - 1:], prev[span - 1:n - span])
        levels.append(nxt)
        span *= 2
    for k in range(len(levels) - 1, -1, -1):
        size = 1 << k
        ok = cur >= size - 1
        idx = np.where(ok, cur, 0)
        cur = np.where(ok & (levels[k][idx] > pa), cur - size, cur)
    ok = cur >= 0
    keep = np.zeros(len(cur), dtype=bool)
    keep[ok] = va[cur[ok]] <= pa[ok]
    return np.where(keep, cur, -1)


def dominance_match(vt: np.ndarray, va: np.ndarray, pt: np.ndarray, pa: np.ndarray) -> np.ndarray:
    """Index of the last version with ``vt <= pt`` and ``va <= pa``, or -1.

    ``vt``/``va`` are version times and arrivals sorted by the version order
    (time first); ``pt``/``pa`` the probes' times and arrivals.
    """
    if len(vt) == 0:
        return np.full(len(pt), -1, dtype=np.int64)
    return _walk_back(va, np.searchsorted(vt, pt, side="right").astype(np.int64) - 1, pa)


_INTEGRAL = (T.LongType, T.IntegerType, T.ShortType, T.ByteType)


def _encode(df: DataFrame, cols: list[str], prefix: str) -> list:
    """Columns for the pandas step; integral columns travel as value plus null flag.

    Pandas turns an integer column with nulls into floats, which would corrupt
    ids above 2**53, so nulls are sent as a separate boolean column.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for c in cols:
        if isinstance(types[c], _INTEGRAL):
            out.append(F.coalesce(F.col(c), F.lit(0).cast(types[c])).alias(f"{prefix}{c}"))
            out.append(F.col(c).isNull().alias(f"{prefix}null_{c}"))
        else:
            out.append(F.col(c).alias(f"{prefix}{c}"))
    return out


def _decode(types: dict, cols: list[str], prefix: str) -> list:
    out = []
    for c in cols:
        if isinstance(types[c], _INTEGRAL):
            out.append(F.when(~F.col(f"{prefix}null_{c}"), F.col(f"{prefix}{c}")).alias(c))
        else:
            out.append(F.col(f"{prefix}{c}").alias(c))
    return out


def _default(dtype):
    if isinstance(dtype, _INTEGRAL):
        return 0
    if isinstance(dtype, T.BooleanType):
        return False
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return np.nan
    return None


def _kernel_factory(probe_fields: list[T.StructField], version_fields: list[T.StructField],
                    n_order: int):
    """Answer every probe of one call, which may hold many keys.

    Versions are sorted by ``(key, time, arrival, tiebreak)``, a merged sort
    with the probes gives each probe its last version with ``(key, time) <=
    (its key, its time)``, and :func:`_walk_back` goes back to the last one
    that had arrived.  A hit of another key counts as none.
    """
    pnames = [f.name for f in probe_fields]

    def kernel(probes: pd.DataFrame, vers: pd.DataFrame) -> pd.DataFrame:
        out = probes[pnames].reset_index(drop=True)
        hit = np.full(len(probes), -1, dtype=np.int64)
        if len(vers) and len(probes):
            codes, _ = pd.factorize(pd.concat([vers["__k"], probes["__k"]], ignore_index=True))
            order = np.lexsort([vers[f"__o{i}"].to_numpy() for i in range(n_order)][::-1]
                               + [vers["__a"].to_numpy(), vers["__t"].to_numpy(), codes[:len(vers)]])
            vk, pk = codes[:len(vers)][order], codes[len(vers):]
            vers = vers.iloc[order].reset_index(drop=True)
            vt = vers["__t"].to_numpy(dtype=np.int64)
            va = vers["__a"].to_numpy(dtype=np.int64)
            usable = probes["__usable"].to_numpy(dtype=bool)
            pk = pk[usable]
            pt = probes["__t"].to_numpy(dtype=np.int64)[usable]
            pa = probes["__a"].to_numpy(dtype=np.int64)[usable]
            # Versions sort before probes of equal (key, time): the match is inclusive.
            side = np.concatenate([np.zeros(len(vk), dtype=np.int8), np.ones(len(pk), dtype=np.int8)])
            merged = np.lexsort([side, np.concatenate([vt, pt]), np.concatenate([vk, pk])])
            is_version = side[merged] == 0
            seen = np.cumsum(is_version) - 1
            last = np.empty(len(pk), dtype=np.int64)
            last[merged[~is_version] - len(vk)] = seen[~is_version]
            found = _walk_back(va, last, pa)
            found = np.where(found >= np.searchsorted(vk, pk, side="left"), found, -1)
            hit[usable] = found
        matched = hit >= 0
        out["__matched"] = matched
        take = np.where(matched, hit, 0)
        for f in version_fields:
            if len(vers):
                out[f.name] = vers[f.name].to_numpy()[take]
            else:
                out[f.name] = [_default(f.dataType)] * len(out)
        return out

    return kernel


def plan_calls(sizes: DataFrame, target: int, probes: str = "__n") -> DataFrame:
    """Deal probes and versions out to calls of about ``target`` rows.

    ``sizes`` has one row per key ``__k`` and bucket ``__b`` with its number of
    rows ``__n`` and, in the column named by ``probes``, how many of them are probes. Adds ``__c`` (the
    key's chunk, ascending with time), ``__start`` (the chunk's first bucket),
    ``__parts`` (into how many parts its probes are split, 0 without any) and
    ``__call`` (the call of its first part). Keys with few rows share calls.
    """
    key = Window.partitionBy("__k")
    before = F.coalesce(F.sum("__n").over(key.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    chunk = Window.partitionBy("__k", "__c")
    shared = sizes.agg(F.greatest(F.lit(1), F.ceil(2 * F.coalesce(F.sum("__n"), F.lit(0)) / target))).scalar()
    return (sizes.withColumn("__c", F.floor(before / target).cast("long"))
            .withColumn("__start", F.min("__b").over(chunk))
            .withColumn("__parts", F.ceil(F.sum(probes).over(chunk) / target).cast("int"))
            .withColumn("__call", F.when(8 * F.sum("__n").over(key) <= target, F.pmod(F.xxhash64("__k"), shared))
                        .otherwise(F.xxhash64("__k", "__c"))))


def versions_by_chunk(v: DataFrame, chunks: DataFrame) -> DataFrame:
    """Add to versions the chunks of ``min`` and ``max`` of time and arrival, -1 before the first chunk.

    ``v`` has ``__k`` and the buckets ``__lo`` and ``__hi``, which are replaced
    by chunks; ``chunks`` has ``__k``, ``__start`` and ``__c``.
    """
    asked = v.select("__k", F.explode(F.array("__lo", "__hi")).alias("__b")).distinct()
    upto = Window.partitionBy("__k").orderBy("__b").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = (asked.withColumn("__c", F.lit(None).cast("long")).withColumn("__asked", F.lit(True))
             .unionByName(chunks.select("__k", F.col("__start").alias("__b"), "__c", F.lit(False).alias("__asked")))
             .withColumn("__at", F.coalesce(F.max("__c").over(upto), F.lit(-1).cast("long"))).where("__asked"))
    for c in ("__lo", "__hi"):
        v = v.join(found.select("__k", F.col("__b").alias(c), F.col("__at").alias(f"{c}_at")), ["__k", c]).drop(c)
    return v.withColumnsRenamed({"__lo_at": "__lo", "__hi_at": "__hi"})


def asof_join_arrival(probes: DataFrame, versions: DataFrame, *, probe_key: str, version_key: str,
                      probe_time: str, version_time: str, probe_arrival: str,
                      version_arrival: str, tiebreak: Sequence[str] = (),
                      version_columns: Sequence[str] | None = None,
                      probe_columns: Sequence[str] | None = None, match: str = "match",
                      bucket_width: int = DEFAULT_BUCKET_MS,
                      group_target: int = DEFAULT_GROUP_TARGET, counted: DataFrame | None = None) -> DataFrame:
    """Attach to each probe the version in force at its time as known on its arrival.

    Returns ``probe_columns`` plus a nullable struct ``match`` holding the
    version's time, arrival and ``version_columns``.  Every probe row is
    kept exactly once.  Versions or probes with a null key, time or arrival
    never match.

    Probes are counted before they are matched. If they are the result of a
    large job, ``counted`` can name a table with the same keys, times and
    arrivals that is cheaper to read, so that the job runs once.
    """
    tiebreak = list(tiebreak)
    probe_cols = list(probe_columns) if probe_columns is not None else list(probes.columns)
    vcols = [version_time, version_arrival] + [c for c in (version_columns or versions.columns)
                                               if c not in (version_time, version_arrival)]
    w = int(bucket_width)

    vt, va = F.col(version_time), F.col(version_arrival)
    v = (versions.where(F.col(version_key).isNotNull() & vt.isNotNull() & va.isNotNull())
         .select(F.col(version_key).alias("__k"), vt.alias("__t"), va.alias("__a"),
                 *[F.col(c).alias(f"__o{i}") for i, c in enumerate(tiebreak)],
                 *[F.col(c).alias(f"__v_{c}") for c in vcols]))
    lo = bucket_of(F.least("__t", "__a"), w)
    hi = bucket_of(F.greatest("__t", "__a"), w)
    v = v.withColumn("__lo", lo).withColumn("__hi", hi)

    pt, pa = F.col(probe_time), F.col(probe_arrival)
    usable = F.col(probe_key).isNotNull() & pt.isNotNull() & pa.isNotNull()
    p = probes.select(F.when(usable, F.col(probe_key)).alias("__k"),
                      F.when(usable, bucket_of(F.least(pt, pa), w)).alias("__b"),
                      pt.alias("__t"), pa.alias("__a"), usable.alias("__usable"),
                      *[F.col(c).alias(f"__p_{c}") for c in probe_cols])

    places = (probes if counted is None else counted).select(
        F.when(usable, F.col(probe_key)).alias("__k"), F.when(usable, bucket_of(F.least(pt, pa), w)).alias("__b"), F.lit(1).alias("__probe"))
    asked = places.where("__k is not null").select("__k").distinct()
    known = v.join(asked, "__k", "left_semi").select("__k", F.col("__lo").alias("__b"), F.lit(0).alias("__probe"))
    sizes = (places.unionByName(known).groupBy("__k", "__b")
             .agg(F.count(F.lit(1)).alias("__n"), F.sum("__probe").alias("__probes")))
    calls = plan_calls(sizes.where("__k is not null"), group_target, "__probes").drop("__n", "__probes")
    # Probes that match nothing pass through in calls of the same size.
    idle = sizes.where("__k is null").agg(F.ceil(F.coalesce(F.sum("__n"), F.lit(1)) / group_target)).scalar()
    chunks = calls.where(F.col("__b") == F.col("__start")).drop("__b")
    v = versions_by_chunk(v, chunks)

    # Carry-in: best version settled before each chunk.
    vrow = F.struct(*[F.col(f"__v_{c}") for c in vcols], *[F.col(f"__o{i}") for i in range(len(tiebreak))])
    vorder = F.struct("__t", "__a", *[F.col(f"__o{i}") for i in range(len(tiebreak))])
    settled = (v.groupBy("__k", F.col("__hi").alias("__c"))
               .agg(F.max_by(F.struct(vrow.alias("row"), vorder.alias("ord")), vorder).alias("__best"))
               .withColumn("__tag", F.lit(1)))
    vtype = settled.schema["__best"].dataType
    wanted = chunks.select("__k", "__c", F.lit(None).cast(vtype).alias("__best"), F.lit(0).alias("__tag"))
    cw = Window.partitionBy("__k").orderBy("__c", "__tag").rowsBetween(Window.unboundedPreceding, -1)
    carried = (settled.unionByName(wanted)
               .withColumn("__carry", F.max_by("__best", "__best.ord").over(cw))
               .where((F.col("__tag") == 0) & F.col("__carry").isNotNull()))
    carry_rows = carried.select("__k", "__c", F.col("__carry.ord.__t").alias("__t"),
                                F.col("__carry.ord.__a").alias("__a"),
                                *[F.col(f"__carry.row.__o{i}").alias(f"__o{i}") for i in range(len(tiebreak))],
                                *[F.col(f"__carry.row.__v_{c}").alias(f"__v_{c}") for c in vcols])

    explicit = (v.where("__hi >= 0")
                .withColumn("__c", F.explode(F.sequence(F.greatest("__lo", F.lit(0)), "__hi"))).drop("__lo", "__hi"))
    version_rows = (explicit.unionByName(carry_rows).join(chunks.where("__parts > 0"), ["__k", "__c"])
                    .withColumn("__part", F.explode(F.sequence(F.lit(0), F.col("__parts") - 1))))
    part = F.pmod(F.xxhash64(*[F.col(f"__p_{c}") for c in probe_cols]), F.coalesce("__parts", idle)).cast("int")
    p = (p.join(calls, ["__k", "__b"], "left")
         .withColumn("__part", part).withColumn("__call", F.coalesce("__call", F.lit(-1).cast("long"))))

    ptypes = {f.name: f.dataType for f in probes.schema.fields}
    vtypes = {f.name: f.dataType for f in versions.schema.fields}
    order_cols = [f"__o{i}" for i in range(len(tiebreak))]
    common = ["__k", "__call", "__part"]
    p_in = p.select(*common, F.coalesce("__t", F.lit(0)).alias("__t"),
                    F.coalesce("__a", F.lit(0)).alias("__a"), "__usable",
                    *[F.col(f"__p_{c}").alias(c) for c in probe_cols])
    p_in = p_in.select(*common, "__t", "__a", "__usable", *_encode(p_in, probe_cols, "__p_"))
    v_in = version_rows.select(*common, "__t", "__a", *order_cols,
                               *[F.col(f"__v_{c}").alias(c) for c in vcols])
    v_in = v_in.select(*common, "__t", "__a", *order_cols, *_encode(v_in, vcols, "__v_"))
    p_fields = [f for f in p_in.schema.fields if f.name.startswith("__p_")]
    v_fields = [f for f in v_in.schema.fields if f.name.startswith("__v_")]
    out_schema = T.StructType(p_fields + [T.StructField("__matched", T.BooleanType())] + v_fields)
    group = ["__call", "__part"]
    answered = (p_in.groupBy(*group).cogroup(v_in.groupBy(*group))
                .applyInPandas(_kernel_factory(p_fields, v_fields, len(tiebreak)), out_schema))
    m = F.when(F.col("__matched"), F.struct(*_decode(vtypes, vcols, "__v_")))
    return answered.select(*_decode(ptypes, probe_cols, "__p_"), m.alias(match))
