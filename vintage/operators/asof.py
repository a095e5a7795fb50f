"""Backward as-of join of probes against a version history.

For a probe with key ``k`` and time ``t`` the match is the version of ``k``
with the greatest time ``<= t``; among versions with that time the greatest
tiebreak (for example arrival, then delivery offset) wins, as a whole row.
The result keeps every probe row exactly once (left) or only the matched
ones (inner) and adds one nullable struct column holding the match, so
column names of the two sides never collide and a matched version whose
fields are null never borrows values from an older version.

Two physical plans are offered, both built from DataFrame operations only:

``bucketed`` (default)
    Rows are shuffled once on ``(key, time bucket)``.  Inside each bucket a
    running ``last(version)`` window over time order answers the probes.  The
    version in force when a bucket starts (the "carry-in") comes from a
    table with one row per key and bucket, so a hot key is spread over as
    many tasks as it has buckets instead of landing in one task.

``window``
    One running window partitioned by key only.  Simple, but a key's whole
    history is sorted in one task; kept as a cross-check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# One minute: a key's window groups stay small even when one key holds a
# third of a very large table, while the carry-in table (one row per key and
# minute that holds probes) stays bounded by the time span, not the volume.
DEFAULT_BUCKET_MS = 60_000

# Probes that cannot match (null key or time) are spread over this many
# groups so that a flood of such rows does not end up in a single task.
_UNMATCHABLE_SPREAD = 4096


def _as_list(value: str | Sequence[str]) -> list[str]:
    return [value] if isinstance(value, str) else list(value)


def bucket_of(time_col: Column, width: int) -> Column:
    """Exact bucket index ``floor(time / width)`` of a BIGINT time, for any sign."""
    w = F.lit(int(width)).cast("long")
    return F.floor((time_col - F.pmod(time_col, w)) / w).cast("long")


def _version_frame(versions: DataFrame, keys: list[str], vkeys: list[str], time: str,
                   tiebreak: list[str], columns: list[str]) -> DataFrame:
    valid = F.lit(True)
    for c in vkeys + [time]:
        valid = valid & F.col(c).isNotNull()
    return versions.where(valid).select(
        *[F.col(vk).alias(k) for vk, k in zip(vkeys, keys)],
        F.col(time).alias("__asof_t"),
        *[F.col(c).alias(f"__asof_o{i}") for i, c in enumerate(tiebreak)],
        F.struct(*[F.col(c) for c in columns]).alias("__asof_v"),
    )


def asof_join(probes: DataFrame, versions: DataFrame, *,
              probe_key: str | Sequence[str], version_key: str | Sequence[str],
              probe_time: str, version_time: str,
              tiebreak: Sequence[str] = (),
              version_columns: Sequence[str] | None = None,
              how: str = "left", max_age: int | None = None,
              match: str = "match", plan: str = "bucketed",
              bucket_width: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Attach to each probe the version in force at its time.

    ``tiebreak`` names version columns that order versions of equal time
    (greater wins).  ``max_age`` keeps a match only while
    ``probe_time - version_time < max_age``; an older match counts as none,
    without falling back to any other version.  ``version_columns`` selects
    the fields of the match struct (the version time is always included).

    Every probe column is carried through the shuffle, so select the probe
    columns you need first; Parquet then reads only those.
    """
    if how not in ("left", "inner"):
        raise ValueError("how must be 'left' or 'inner'")
    if max_age is not None and max_age < 0:
        raise ValueError("max_age must be non-negative")
    pkeys, vkeys = _as_list(probe_key), _as_list(version_key)
    if len(pkeys) != len(vkeys):
        raise ValueError("probe_key and version_key must have the same length")
    tiebreak = list(tiebreak)
    columns = list(version_columns) if version_columns is not None else list(versions.columns)
    if version_time not in columns:
        columns = [version_time] + columns
    keys = [f"__asof_k{i}" for i in range(len(pkeys))]

    vf = _version_frame(versions, keys, vkeys, version_time, tiebreak, columns)
    if plan == "bucketed":
        joined = _bucketed(probes, vf, keys, pkeys, probe_time, tiebreak, bucket_width)
    elif plan == "window":
        joined = _single_window(probes, vf, keys, pkeys, probe_time, tiebreak)
    else:
        raise ValueError(f"unknown plan {plan!r}")

    m = F.col("__asof_m")
    if max_age is not None:
        m = F.when(F.col(probe_time) - m[version_time] < F.lit(int(max_age)), m)
    out = joined.select(*[F.col(f"`{c}`") for c in probes.columns], m.alias(match))
    if how == "inner":
        out = out.where(F.col(match).isNotNull())
    return out


def _probe_frame(probes: DataFrame, keys: list[str], pkeys: list[str], probe_time: str,
                 bucket_width: int | None) -> DataFrame:
    usable = F.lit(True)
    for c in pkeys + [probe_time]:
        usable = usable & F.col(f"`{c}`").isNotNull()
    cols = [F.when(usable, F.col(f"`{pk}`")).alias(k) for pk, k in zip(pkeys, keys)]
    cols.append(F.col(f"`{probe_time}`").alias("__asof_t"))
    if bucket_width is not None:
        spread = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in probes.columns]),
                        F.lit(_UNMATCHABLE_SPREAD)) - F.lit(_UNMATCHABLE_SPREAD)
        cols.append(F.when(usable, bucket_of(F.col(f"`{probe_time}`"), bucket_width))
                    .otherwise(spread).alias("__asof_b"))
    cols.append(usable.alias("__asof_usable"))
    return probes.select(*cols, *[F.col(f"`{c}`") for c in probes.columns])


def _union_rows(probe_rows: DataFrame, version_rows: DataFrame, carry_rows: DataFrame | None,
                probes: DataFrame, keys: list[str], tiebreak: list[str], vtype,
                with_bucket: bool) -> DataFrame:
    """Stack carry-in, version and probe rows in one frame, sides tagged 0, 1, 2."""
    part = keys + (["__asof_b"] if with_bucket else [])
    order_cols = [f"__asof_o{i}" for i in range(len(tiebreak))]
    ptypes = {f.name: f.dataType for f in probes.schema.fields}
    otypes = {f"__asof_o{i}": version_rows.schema[f"__asof_o{i}"].dataType
              for i in range(len(tiebreak))}

    def shape(df: DataFrame, side: int, has_probe: bool, has_order: bool, has_v: bool) -> DataFrame:
        sel = [F.col(c) for c in part]
        sel.append(F.col("__asof_t") if side != 0 else F.lit(None).cast("long").alias("__asof_t"))
        sel.append(F.lit(side).alias("__asof_side"))
        for c in order_cols:
            sel.append(F.col(c) if has_order else F.lit(None).cast(otypes[c]).alias(c))
        sel.append(F.col("__asof_v") if has_v else F.lit(None).cast(vtype).alias("__asof_v"))
        for c in probes.columns:
            sel.append(F.col(f"`{c}`") if has_probe else F.lit(None).cast(ptypes[c]).alias(c))
        return df.select(*sel)

    frames = []
    if carry_rows is not None:
        frames.append(shape(carry_rows, 0, False, False, True))
    frames.append(shape(version_rows, 1, False, True, True))
    frames.append(shape(probe_rows, 2, True, False, False))
    rows = frames[0]
    for f in frames[1:]:
        rows = rows.union(f)
    w = (Window.partitionBy(*part)
         .orderBy(F.col("__asof_t").asc_nulls_first(), "__asof_side", *order_cols)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.withColumn("__asof_m", F.last("__asof_v", ignorenulls=True).over(w))
            .where(F.col("__asof_side") == 2))


def _single_window(probes: DataFrame, vf: DataFrame, keys: list[str], pkeys: list[str],
                   probe_time: str, tiebreak: list[str]) -> DataFrame:
    pf = _probe_frame(probes, keys, pkeys, probe_time, None)
    vtype = vf.schema["__asof_v"].dataType
    return _union_rows(pf, vf, None, probes, keys, tiebreak, vtype, with_bucket=False)


def carry_in(version_rows: DataFrame, probe_buckets: DataFrame, keys: list[str],
             order: list[str]) -> DataFrame:
    """Per key and probe bucket, the last version of all earlier buckets.

    ``version_rows`` holds keys, ``__asof_b``, ``__asof_t``, the order
    columns and ``__asof_v``; ``probe_buckets`` the distinct keys and buckets
    that hold probes.  Both have one row per key and bucket, so for a busy key the
    window sorts at most as many rows as the time span has buckets. With few
    rows per bucket they are about as large as the input.
    """
    vtype = version_rows.schema["__asof_v"].dataType
    last = (version_rows.groupBy(*keys, "__asof_b")
            .agg(F.max_by("__asof_v", F.struct("__asof_t", *order)).alias("__asof_last"))
            .withColumn("__asof_tag", F.lit(1)))
    wanted = (probe_buckets.withColumn("__asof_tag", F.lit(0))
              .withColumn("__asof_last", F.lit(None).cast(vtype)))
    both = last.unionByName(wanted)
    w = (Window.partitionBy(*keys).orderBy("__asof_b", "__asof_tag")
         .rowsBetween(Window.unboundedPreceding, -1))
    return (both.withColumn("__asof_v", F.last("__asof_last", ignorenulls=True).over(w))
            .where((F.col("__asof_tag") == 0) & F.col("__asof_v").isNotNull())
            .select(*keys, "__asof_b", "__asof_v"))


def _bucketed(probes: DataFrame, vf: DataFrame, keys: list[str], pkeys: list[str],
              probe_time: str, tiebreak: list[str], bucket_width: int) -> DataFrame:
    if bucket_width <= 0:
        raise ValueError("bucket_width must be positive")
    order = [f"__asof_o{i}" for i in range(len(tiebreak))]
    vb = vf.withColumn("__asof_b", bucket_of(F.col("__asof_t"), bucket_width))
    pf = _probe_frame(probes, keys, pkeys, probe_time, bucket_width)
    buckets = pf.where("__asof_usable").select(*keys, "__asof_b").distinct()
    carry = carry_in(vb, buckets, keys, order)
    vtype = vf.schema["__asof_v"].dataType
    return _union_rows(pf, vb, carry, probes, keys, tiebreak, vtype, with_bucket=True)
