"""Eager stateful as-of join of two streams with event-time expiry of versions.

Semantics, per key and micro-batch, in this order:

1. versions whose ``time + ttl <= watermark`` are gone, even a key's latest one
   (reads never extend a version's life);
2. the batch's versions are stored; for an equal time the later delivery
   (greater ``tiebreak``) replaces the stored one as a whole row;
3. each of the batch's probes is answered at once from what is stored: the
   version with the greatest time ``<= probe time``, or none.

Probes are never held back waiting for the watermark and answers are never
revised; late rows on either side are kept (the watermarked column is
dropped before the stateful step, so Spark does not filter them).  The
watermark is the lower of the two inputs' watermarks (Spark's default
policy for a union).  One event-time timer per key, at its earliest expiry,
evicts versions.

State layout: per key, versions are kept in a map from time bucket to a
block of versions sorted by time, plus a small index of the non-empty buckets,
so a batch only loads the buckets its probes need and a key may hold millions
of versions.  Rows reach the state packed into blocks too (see
:mod:`vintage.streaming.blocks`) and are matched column by column.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from vintage.operators.asof_arrival import dominance_match
from vintage.streaming.blocks import from_block, pack, to_block, unpack

DEFAULT_STATE_BUCKET_MS = 24 * 3_600_000

_STORED = np.iinfo(np.int64).min        # the slice of versions from earlier batches
_OUTPUT_ROWS = 100_000                  # rows of one block of answers


class AsOfJoinProcessor(StatefulProcessor):
    """Stateful processor behind :func:`stream_asof_join`.

    Blocks of versions have the columns ``ix_t`` (time), ``ix_o0``, ... (the
    tiebreak), ``ix_slice`` and ``ix_v_<name>``; stored ones have no slice.
    """

    def __init__(self, version_fields: pa.Schema, n_order: int, ttl_ms: int | None, bucket_ms: int):
        self.fields = version_fields
        self.order = [f"ix_o{i}" for i in range(n_order)]
        self.ttl = ttl_ms
        self.bucket_ms = bucket_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.buckets = handle.getMapState(
            "buckets", T.StructType([T.StructField("b", T.LongType())]),
            T.StructType([T.StructField("versions", T.BinaryType())]))
        self.index = handle.getValueState(
            "index", T.StructType([T.StructField("buckets", T.ArrayType(T.LongType()))]))
        self.timer = handle.getValueState("timer", T.StructType([T.StructField("at", T.LongType())]))

    # Buckets are read from the state store at most once per call and written
    # back once at its end.
    def _begin(self) -> None:
        self._cache: dict[int, pa.Table] = {}
        self._dirty: set[int] = set()

    def _get(self, b: int) -> pa.Table:
        if b not in self._cache:
            self._cache[b] = from_block(self.buckets.getValue((b,))[0])
        return self._cache[b]

    def _put(self, b: int, versions: pa.Table | None) -> None:
        self._cache[b] = versions
        self._dirty.add(b)

    def _flush(self) -> None:
        for b in self._dirty:
            if self._cache[b] is not None:
                self.buckets.updateValue((b,), (to_block(self._cache[b]),))
            else:
                self.buckets.removeKey((b,))
        self._dirty = set()

    def _load_index(self) -> list[int]:
        v = self.index.get() if self.index.exists() else None
        return list(v[0]) if v and v[0] is not None else []

    def _save_index(self, idx: list[int]) -> None:
        if idx:
            self.index.update((idx,))
        elif self.index.exists():
            self.index.clear()

    def _evict(self, idx: list[int], watermark: int) -> list[int]:
        """Remove what has expired; the buckets that still hold something."""
        if self.ttl is None:
            return idx
        cutoff = watermark - self.ttl  # versions with t <= cutoff expire
        keep = []
        for b in idx:
            if (b + 1) * self.bucket_ms - 1 <= cutoff:
                self._put(b, None)
                continue
            if b * self.bucket_ms <= cutoff:
                gone = int(np.searchsorted(_longs(self._get(b), "ix_t"), cutoff, side="right"))
                if gone:
                    left = self._get(b).slice(gone)
                    self._put(b, left if len(left) else None)
                    if not len(left):
                        continue
            keep.append(b)
        return keep

    def _sorted(self, versions: pa.Table) -> pa.Table:
        """By time, tiebreak and slice; for an equal time the last one counts."""
        columns = [_longs(versions, c) for c in ("ix_t", *self.order, "ix_slice")]
        return versions.take(pa.array(np.lexsort(columns[::-1])))

    def _with_stored(self, new: pa.Table | None, idx: list[int], times: np.ndarray) -> pa.Table | None:
        """New versions with the stored ones of their buckets and of those that may answer probes at ``times``."""
        needed: set[int] = set()
        for b in np.unique(times // self.bucket_ms).tolist():
            pos = bisect.bisect_right(idx, b)
            needed.update(idx[max(pos - 2, 0):pos])
        if new is not None:
            needed.update(set(np.unique(_longs(new, "ix_t") // self.bucket_ms).tolist()).intersection(idx))
        stored = [self._get(b) for b in sorted(needed)]
        parts = [t.append_column("ix_slice", pa.array(np.full(len(t), _STORED))) for t in stored]
        if new is not None:
            parts.append(new.select(parts[0].column_names if parts else new.column_names))
        return self._sorted(pa.concat_tables(parts, promote_options="default")) if parts else None

    def _store(self, idx: list[int], versions: pa.Table, touched: np.ndarray) -> None:
        """Write the buckets ``touched`` from sorted versions that hold all of theirs."""
        t = _longs(versions, "ix_t")
        last = np.r_[t[1:] != t[:-1], True]
        versions, t = versions.filter(pa.array(last)).drop_columns(["ix_slice"]), t[last]
        for b in touched.tolist():
            start, end = np.searchsorted(t, [b * self.bucket_ms, (b + 1) * self.bucket_ms])
            self._put(b, versions.slice(start, end - start))
            pos = bisect.bisect_left(idx, b)
            if pos == len(idx) or idx[pos] != b:
                idx.insert(pos, b)

    def _match(self, versions: pa.Table, probes: pa.Table, watermark: np.ndarray) -> np.ndarray:
        """For each probe, the position of the version that answers it, or -1."""
        vt, vs = _longs(versions, "ix_t"), _longs(versions, "ix_slice")
        pt, ps = _longs(probes, "ix_t"), _longs(probes, "ix_slice")
        hit = dominance_match(vt, vs, pt, ps)
        if self.ttl is None:
            return hit
        # Of versions that the watermark has passed, only those that came with the probe's own slice still count.
        gone = (hit >= 0) & (vt[hit] <= watermark - self.ttl)
        lost, hit = hit, np.where(gone, -1, hit)
        for s in np.intersect1d(ps[gone], vs).tolist():
            own, ask = np.flatnonzero(vs == s), np.flatnonzero(gone & (ps == s))
            at = np.searchsorted(own, lost[ask], side="right") - 1
            hit[ask] = np.where(at >= 0, own[at], -1)
        return hit

    def _answers(self, versions: pa.Table | None, probes: pa.Table, watermark: int) -> Iterator[Row]:
        marks = pc.fill_null(probes["ix_slice_wm"], watermark)
        hit = np.full(len(probes), -1) if versions is None else self._match(versions, probes, marks.to_numpy())
        out = probes.drop_columns(["ix_t", "ix_slice", "ix_slice_wm"])
        out = out.append_column("ix_watermark", marks).append_column("ix_matched", pa.array(hit >= 0))
        source = self.fields.empty_table() if versions is None else versions.select(self.fields.names)
        found = source.take(pa.array(hit, mask=hit < 0))
        for n in found.column_names:
            out = out.append_column(n, found[n])
        for start in range(0, len(out), _OUTPUT_ROWS):
            yield Row(ix_rows=to_block(out.slice(start, _OUTPUT_ROWS)))

    def _rearm(self, idx: list[int], watermark: int) -> None:
        """Set the key's timer to its earliest expiry, or to when the watermark next moves if that has passed."""
        if self.ttl is None:
            return
        at = None
        if idx:
            at = max(self._get(idx[0])["ix_t"][0].as_py() + self.ttl, watermark + 1)
        old = self.timer.get()[0] if self.timer.exists() else None
        if old == at:
            return
        if old is not None:
            self.handle.deleteTimer(old)
        if at is None:
            self.timer.clear()
        else:
            self.handle.registerTimer(at)
            self.timer.update((at,))

    def _finish(self, idx: list[int], watermark: int) -> None:
        self._flush()
        self._save_index(idx)
        self._rearm(idx, watermark)

    def handleInitialState(self, key, initialState: Row, timerValues) -> None:
        """Store a block of versions that were there before the stream."""
        self._begin()
        idx = self._load_index()
        new = from_block(initialState["ix_rows"])
        self._store(idx, self._with_stored(new, idx, np.zeros(0, np.int64)), self._touched(new))
        self._finish(idx, timerValues.getCurrentWatermarkInMs())

    def _touched(self, versions: pa.Table) -> np.ndarray:
        return np.unique(_longs(versions, "ix_t") // self.bucket_ms)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        watermark = timerValues.getCurrentWatermarkInMs()
        sides: tuple[list, list] = ([], [])
        for r in rows:
            sides[r["ix_side"]].append(from_block(r["ix_rows"]))
        new, probes = (pa.concat_tables(s) if s else None for s in sides)
        self._begin()
        # Spark fires timers after a batch's rows; what they are due to evict must go before new versions come.
        idx = self._evict(self._load_index(), watermark)
        versions = self._with_stored(new, idx, np.zeros(0, np.int64) if probes is None else _longs(probes, "ix_t"))
        if new is not None:
            self._store(idx, versions, self._touched(new))
        # All state work is done before returning: the state handle is bound
        # to the current key only while this call runs.
        self._finish(idx, watermark)
        return iter([]) if probes is None else self._answers(versions, probes, watermark)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        if self.timer.exists():
            self.timer.clear()
        watermark = timerValues.getCurrentWatermarkInMs()
        self._begin()
        self._finish(self._evict(self._load_index(), watermark), watermark)
        return iter([])

    def close(self) -> None:
        pass


def _longs(table: pa.Table, column: str) -> np.ndarray:
    return table[column].to_numpy()


def versions_in_state(spark: SparkSession, checkpoint: str, key: T.StructField, columns: Sequence[T.StructField]) -> DataFrame:
    """``key`` and version ``columns`` held in the join state, read from the checkpoint with Spark's state reader.

    Each state group of a key has a copy.
    """
    state = spark.read.format("statestore").option("path", checkpoint).option("stateVarName", "buckets").load()
    blocks = state.select(F.col("key.ix_key").alias(key.name), F.col("user_map_value.versions").alias("ix_rows"))
    fields = [T.StructField(f"ix_v_{f.name}", f.dataType) for f in columns]
    return unpack(blocks, "ix_rows", T.StructType([key, *fields])).select(
        key.name, *[F.col(f"ix_v_{f.name}").alias(f.name) for f in columns])


def stream_asof_join(probes: DataFrame, versions: DataFrame, *, probe_key: str, version_key: str,
                     probe_time: str, version_time: str, tiebreak: Sequence[str] = (),
                     version_columns: Sequence[str] | None = None,
                     probe_columns: Sequence[str] | None = None,
                     ttl_ms: int | None = None, probe_delay_ms: int = 0,
                     version_delay_ms: int = 0, salts: int = 1,
                     bucket_ms: int = DEFAULT_STATE_BUCKET_MS, match: str = "match",
                     slice_col: str | None = None, slice_watermark_col: str | None = None,
                     stored: DataFrame | None = None) -> DataFrame:
    """Eager as-of join of a probe stream against a version stream.

    Returns ``probe_columns`` plus ``watermark_ms`` (the watermark the
    probe's batch ran with) and a nullable struct ``match`` of
    ``version_columns``.  Event times are BIGINT epoch milliseconds; each
    input gets a bounded-disorder watermark of its own delay.  ``salts``
    splits each key's probes over that many state groups, each holding a
    copy of the key's versions, to spread a hot key; it must stay fixed for
    the life of a checkpoint.  ``tiebreak`` columns must be integral.

    Probes with a null key or time match nothing.  They bypass the state, so
    however many there are, no group has to hold them; their ``watermark_ms``
    is null unless ``slice_watermark_col`` gives it.

    A batch may hold several slices of history, for example hours of arrival:
    with ``slice_col`` (and ``slice_watermark_col``, the watermark each slice
    would have run with as a batch of its own) the slices are applied in
    order, each with its own watermark, so the answers equal those of one
    micro-batch per slice.  Without them each micro-batch is one slice and
    runs with Spark's watermark.

    ``stored`` is a table of versions, one per key and time, that are in the
    state before the first batch.  Spark reads it when a new checkpoint starts
    and never again.
    """
    if ttl_ms is not None and ttl_ms < 0:
        raise ValueError("ttl_ms must be non-negative")
    if salts < 1:
        raise ValueError("salts must be at least 1")
    vcols = list(version_columns) if version_columns is not None else list(versions.columns)
    if version_time not in vcols:
        vcols = [version_time] + vcols
    pcols = list(probe_columns) if probe_columns is not None else list(probes.columns)
    vtypes = {c: versions.schema[c].dataType for c in vcols}

    def watermarked(df: DataFrame, time: str, delay: int) -> DataFrame:
        if not df.isStreaming:
            return df
        et = F.timestamp_millis(F.col(time))
        return df.withColumn("ix_et", et).withWatermark("ix_et", f"{int(delay)} milliseconds") \
            .drop("ix_et")

    sl = (F.col(slice_col) if slice_col else F.lit(0)).cast("long").alias("ix_slice")
    sl_wm = F.col(slice_watermark_col) if slice_watermark_col else F.lit(None).cast("long")
    salt_v = F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("ix_salt")
    usable_version = F.col(version_key).isNotNull() & F.col(version_time).isNotNull()
    vfields = [T.StructField(f"ix_v_{c}", vtypes[c]) for c in vcols]
    processor = AsOfJoinProcessor(to_arrow_schema(T.StructType(vfields)), len(tiebreak), ttl_ms, bucket_ms)

    def version_blocks(df: DataFrame, slice_of: Column) -> DataFrame:
        rows = df.where(usable_version).select(
            F.col(version_key).alias("ix_key"), F.col(version_time).alias("ix_t"),
            *[F.col(c).cast("long").alias(f"ix_o{i}") for i, c in enumerate(tiebreak)], slice_of,
            *[F.col(c).alias(f"ix_v_{c}") for c in vcols])
        return pack(rows, ["ix_key"], "ix_rows").select("ix_key", salt_v, F.lit(0).alias("ix_side"), "ix_rows")

    p = watermarked(probes, probe_time, probe_delay_ms)
    v = watermarked(versions, version_time, version_delay_ms)
    usable = F.col(probe_key).isNotNull() & F.col(probe_time).isNotNull()
    pfields = [probes.schema[c] for c in pcols]
    salt_p = F.pmod(F.xxhash64(*[F.col(c) for c in pcols]), F.lit(salts)).cast("int")
    prow = p.where(usable).select(
        F.col(probe_key).alias("ix_key"), salt_p.alias("ix_salt"), F.col(probe_time).alias("ix_t"), sl,
        sl_wm.alias("ix_slice_wm"), *[F.col(f"`{c}`") for c in pcols])
    prow = pack(prow, ["ix_key", "ix_salt"], "ix_rows").select("ix_key", "ix_salt", F.lit(1).alias("ix_side"), "ix_rows")
    if stored is not None:
        stored = version_blocks(stored, F.lit(0).cast("long").alias("ix_slice")).groupBy("ix_key", "ix_salt")
    blocks = version_blocks(v, sl).unionByName(prow).groupBy("ix_key", "ix_salt").transformWithState(
        processor, T.StructType([T.StructField("ix_rows", T.BinaryType())]), "Append", "EventTime", initialState=stored)
    joined = unpack(blocks, "ix_rows", T.StructType(
        [*pfields, T.StructField("ix_watermark", T.LongType()), T.StructField("ix_matched", T.BooleanType()), *vfields]))
    match_type = T.StructType([versions.schema[c] for c in vcols])
    found = F.when(F.col("ix_matched"), F.struct(*[F.col(f"ix_v_{c}").alias(c) for c in vcols]))
    columns = [F.col(f"`{c}`") for c in pcols]
    joined = joined.select(*columns, "ix_watermark", found.alias("ix_match"))
    others = p.where(~usable).select(*columns, sl_wm.alias("ix_watermark"), F.lit(None).cast(match_type).alias("ix_match"))
    return joined.union(others).withColumnsRenamed({"ix_watermark": "watermark_ms", "ix_match": match})
