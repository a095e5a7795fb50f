"""Reductions of a version log: one row per version, and versions as of an instant.

A version log holds, per key, rows that say "from this time on the value is
...".  The same ``(key, time)`` may be delivered several times (copies and
corrections); the last delivery wins as a whole row.  All reductions here
are aggregations with map-side partial results (``max_by``), so a hot key is
pre-aggregated in every task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _as_list(value: str | Sequence[str]) -> list[str]:
    return [value] if isinstance(value, str) else list(value)


def _not_null(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def upsert_versions(versions: DataFrame, key: str | Sequence[str] = "id",
                    time: str = "timestamp",
                    tiebreak: Sequence[str] = ("arrival", "seq")) -> DataFrame:
    """One row per ``(key, time)``: the whole row of the latest delivery.

    Rows with a null key or time are dropped.  A winning row keeps its own
    nulls; nothing is taken from older deliveries.
    """
    keys = _as_list(key)
    rest = [c for c in versions.columns if c not in keys + [time]]
    order = F.struct(*[F.col(c) for c in tiebreak])
    return (versions.where(_not_null(keys + [time]))
            .groupBy(*keys, time)
            .agg(F.max_by(F.struct(*[F.col(c) for c in rest]), order).alias("__row"))
            .select(*keys, time, *[F.col(f"__row.{c}").alias(c) for c in rest])
            .select(*versions.columns))


def versions_as_of(versions: DataFrame, at: int | Column, key: str | Sequence[str] = "id",
                   time: str = "timestamp", tiebreak: Sequence[str] = ("arrival", "seq"),
                   known_at: int | Column | None = None, arrival: str = "arrival") -> DataFrame:
    """Per key, the version in force at instant ``at``.

    With ``known_at`` only deliveries that arrived by then count, which gives
    the bitemporal answer "as known at".  Keys without a version at or before
    ``at`` are absent.
    """
    keys = _as_list(key)
    cond = _not_null(keys + [time]) & (F.col(time) <= at)
    if known_at is not None:
        cond = cond & (F.col(arrival) <= known_at)
    rest = [c for c in versions.columns if c not in keys]
    order = F.struct(F.col(time), *[F.col(c) for c in tiebreak])
    return (versions.where(cond).groupBy(*keys)
            .agg(F.max_by(F.struct(*[F.col(c) for c in rest]), order).alias("__row"))
            .select(*keys, *[F.col(f"__row.{c}").alias(c) for c in rest]))


def with_neighbours(versions: DataFrame, key: str = "id", time: str = "timestamp",
                    fields: Sequence[str] = (),
                    bucket_width: int = 24 * 3600 * 1000) -> DataFrame:
    """Add structs ``prev`` and ``next``: the neighbouring versions of the same key.

    Each struct holds the neighbour's ``time`` column and ``fields``; it is
    null at either end of the history.  ``versions`` must be unique on
    ``(key, time)``.  Instead of sorting a key's whole history in one task,
    versions are windowed per ``(key, time bucket)``; the neighbour across a
    bucket edge comes from a small table with each bucket's first and last
    version, so a hot key is split over its buckets.
    """
    w = int(bucket_width)
    b = F.floor((F.col(time) - F.pmod(F.col(time), F.lit(w))) / F.lit(w)).cast("long")
    row = F.struct(F.col(time), *[F.col(c) for c in fields])
    vb = versions.withColumn("__nb_b", b).withColumn("__nb_row", row)
    edges = vb.groupBy(key, "__nb_b").agg(F.min_by("__nb_row", time).alias("__first"),
                                          F.max_by("__nb_row", time).alias("__last"))
    ew = Window.partitionBy(key).orderBy("__nb_b")
    edges = edges.select(key, "__nb_b",
                         F.lag("__last").over(ew).alias("__before"),
                         F.lead("__first").over(ew).alias("__after"))
    iw = Window.partitionBy(key, "__nb_b").orderBy(time)
    inner = vb.select(*vb.columns,
                      F.lag("__nb_row").over(iw).alias("__prev"),
                      F.lead("__nb_row").over(iw).alias("__next"))
    out = inner.join(edges, [key, "__nb_b"], "left")
    return out.select(*versions.columns,
                      F.coalesce("__prev", "__before").alias("prev"),
                      F.coalesce("__next", "__after").alias("next"))
