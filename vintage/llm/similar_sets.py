"""Exact Jaccard join of documents on word n-grams, with signature trees.

Documents with equal n-gram sets form one class, and only class
representatives are compared. Those that share a min-hash key are candidates,
and those candidates whose min-hashes agree often enough to be similar are
brought into one group, which is then joined by a signature tree.
A leaf of the tree holds some documents, every node the union of their token
bitmaps and the range of their set sizes. A traversal of pairs of nodes, from
the root down, drops a pair when even the largest possible overlap is too
small, or when all its documents are known to be connected. Overlaps of the
leaf pairs that remain are counted exactly.

A pair at the threshold shares no key with a probability of at most
``miss_rate`` (1e-12), and agrees too rarely with at most the same; for more
similar pairs both are far less. Documents that merely share some passages, such
as a site's furniture, often share a key but hardly ever agree enough, so they
don't end up in one group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintage.llm.components import connected_components
from vintage.llm.texts import coded, read_table, slices

KEY_ROWS = 3                # min-hashes in one key
CELL_SHINGLES = 4_000_000   # n-grams joined by one tree; larger groups are split into cells
BITMAP_WORDS = 64           # 64-bit words of a document's token bitmap
BUCKET_DOCS = 20_000        # documents with a common key that are compared in one task
LEAF = 8                    # documents in a leaf of the tree
FANOUT = 8
_U = np.uint64


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes so that every bit depends on all others."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word n-gram hashes of each text, ascending, in a row; and the end of each text.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A
    text of fewer than ``n`` words has its whole word sequence as one n-gram, a
    text without words none.
    """
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    offsets, codes, distinct = coded(words)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct.cast(pa.binary()).to_pylist()), _U, len(distinct))
    filled = pc.not_equal(distinct, "").to_numpy(zero_copy_only=False)[codes]
    ends = np.concatenate([[0], np.cumsum(filled)])[offsets]     # leading white space leaves an empty word
    words = hashes[codes[filled]]
    parts = []
    for a, b in zip(ends.tolist(), ends[1:].tolist()):
        own, size = words[a:b], min(n, b - a)
        grams = np.full(b - a - size + 1 if size else 0, size, _U)
        for i in range(size):
            grams = grams * _U(0x9E3779B97F4A7C15) + own[i:i + len(grams)]
        parts.append(np.unique(_mix(grams)))
    return (np.concatenate(parts) if parts else np.zeros(0, _U)), np.cumsum([len(p) for p in parts], dtype=np.int64)


def key_count(percent: int, miss_rate: float) -> int:
    """Keys needed for pairs at the threshold to share one, but for ``miss_rate`` of them."""
    return math.ceil(math.log(miss_rate) / math.log(1 - (percent / 100) ** KEY_ROWS))


def least_agreement(percent: int, miss_rate: float, hashes: int) -> int:
    """Of so many min-hashes, how many two sets at the threshold have in common at least, but for ``miss_rate`` of them."""
    p, below = percent / 100, 0.0
    for m in range(hashes + 1):
        below += math.comb(hashes, m) * p ** m * (1 - p) ** (hashes - m)
        if below > miss_rate:
            return m
    return hashes


def signatures(docs: DataFrame, n: int, keys: int) -> DataFrame:
    """Per row: ``id``, ``n_shingles``, ``digest`` (equal for equal sets), ``keys`` (none for empty sets), ``sketch``.

    The sketch has one byte of every min-hash.
    """
    factors = _mix(np.arange(1, keys * KEY_ROWS + 1, dtype=_U)) | _U(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=4 << 20):
            grams, ends = shingles(batch.column(1), n)
            starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
            full = np.flatnonzero(ends > starts)
            digest = np.zeros((len(ends), 2), _U)
            found = np.zeros((len(full), keys), _U)
            sketch = np.zeros((len(ends), len(factors)), np.uint8)
            if len(full):
                at = starts[full]
                digest[full, 0] = np.add.reduceat(grams, at)
                digest[full, 1] = np.add.reduceat(_mix(grams ^ _U(0x5851F42D4C957F2D)), at)
                for i, factor in enumerate(factors):
                    least = np.minimum.reduceat(grams * factor, at)
                    found[:, i // KEY_ROWS] = _mix(found[:, i // KEY_ROWS] + _U(i) + least)
                    sketch[full, i] = least & _U(255)
            lists = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(full, np.arange(len(ends) + 1)).astype(np.int32) * keys),
                pa.array(found.reshape(-1).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ends - starts), pa.array([d.tobytes() for d in digest], pa.binary()), lists,
                 pa.array([x.tobytes() for x in sketch], pa.binary())],
                ["id", "n_shingles", "digest", "keys", "sketch"])

    return docs.mapInArrow(run, "id long, n_shingles long, digest binary, keys array<long>, sketch binary")


def agreeing(sketches: np.ndarray, least: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect all rows which chains of rows with ``least`` equal bytes connect: one row and others.

    Rows already reached are not compared with each other, so many near copies take little more than one pass.
    """
    left, reached = np.arange(len(sketches)), []
    while len(left):
        if not reached:
            reached, left = [left[0]], left[1:]
        one = reached.pop()
        near = np.count_nonzero(sketches[left] == sketches[one], axis=1) >= least
        if near.any():
            yield one, left[near]
            reached += left[near].tolist()
            left = left[~near]


def _candidates(classes: DataFrame, least: int) -> DataFrame:
    """Links ``a``, ``b`` between documents that share a key and whose sketches agree, enough to connect all such."""
    keyed = classes.select("id", F.explode("keys").alias("k"))
    shared = keyed.groupBy("k").agg(F.ceil(F.count("id") / BUCKET_DOCS).cast("int").alias("parts"), F.count("id").alias("n"))
    rows = keyed.join(shared.where("n > 1"), "k").join(classes.select("id", "sketch"), "id")
    # The parts of a very common key meet in pairs.
    rows = rows.withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts"))).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    rows = rows.select(F.xxhash64("k", F.least("part", "with"), F.greatest("part", "with")).alias("cell"), "id", "sketch")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(ids: list[np.ndarray], sketches: list[bytes]) -> pa.RecordBatch:
            own = np.concatenate(ids)
            found = list(agreeing(np.frombuffer(b"".join(sketches), np.uint8).reshape(len(own), -1), least))
            a = np.repeat([own[i] for i, _ in found], [len(others) for _, others in found]).astype(np.int64)
            b = np.concatenate([own[others] for _, others in found]) if found else a
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        cell, ids, sketches = None, [], []
        for batch in batches:
            cells, own = (batch.column(i).to_numpy() for i in (0, 1))
            texts = batch.column(2).to_pylist()
            starts = [0, *(np.flatnonzero(np.diff(cells)) + 1).tolist(), len(cells)]
            for start, end in zip(starts, starts[1:]):
                if start == end:
                    continue
                if cells[start] != cell:
                    if ids:
                        yield links(ids, sketches)
                    cell, ids, sketches = cells[start], [], []
                ids.append(own[start:end])
                sketches += texts[start:end]
        if ids:
            yield links(ids, sketches)

    return rows.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "a long, b long").distinct()


class SignatureTree:
    """A tree over some documents, given as sorted arrays of n-gram hashes.

    Level 0 holds the leaves. ``labels`` gives documents known to be connected
    the same number.
    """

    def __init__(self, sets: list[np.ndarray], labels: np.ndarray, percent: int):
        order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
        self.order, self.percent = order, percent
        self.sets = [sets[i] for i in order]
        self.labels = labels[order].copy()
        sizes = np.array([len(s) for s in self.sets], np.int64)
        self.sizes = sizes
        bits = np.zeros((len(sets), BITMAP_WORDS * 64), bool)
        for row, s in zip(bits, self.sets):
            row[(s >> _U(20)) % _U(BITMAP_WORDS * 64)] = True
        maps = np.packbits(bits, axis=1).view(_U)
        spare = sizes - bits.sum(axis=1)            # n-grams that share their bit with another
        self.levels, width = [], LEAF
        while True:
            at = np.arange(0, len(maps), LEAF if not self.levels else FANOUT)
            maps, spare = np.bitwise_or.reduceat(maps, at, axis=0), np.maximum.reduceat(spare, at)
            low = np.arange(len(at)) * width
            high = np.minimum(low + width, len(sets))
            self.levels.append((maps, spare, low, high))
            if len(at) == 1:
                break
            width *= FANOUT

    def links(self) -> Iterator[tuple[int, int]]:
        """Pairs of similar documents that connect all documents which links connect."""
        top = len(self.levels) - 1
        todo = [(top, 0, 0)]
        while todo:
            level, x, y = todo.pop()
            maps, spare, low, high = self.levels[level]
            if not self._possible(maps, spare, low, high, x, y):
                continue
            if level == 0:
                yield from self._leaf_links(low[x], high[x], low[y], high[y])
                continue
            below = len(self.levels[level - 1][0])
            xs = range(x * FANOUT, min((x + 1) * FANOUT, below))
            ys = range(y * FANOUT, min((y + 1) * FANOUT, below))
            pairs = [(level - 1, i, j) for i in xs for j in ys if i <= j]
            if level == 1:
                kept = [p for p in pairs if self._possible(*self.levels[0], *p[1:])]
                if 2 * len(kept) > len(pairs):      # one larger count is faster than many small ones
                    yield from self._leaf_links(low[x], high[x], low[y], high[y])
                    continue
                pairs = kept
            todo += sorted(pairs, key=lambda p: p[1] - p[2])    # nodes with themselves and their neighbours first

    def _possible(self, maps, spare, low, high, x: int, y: int) -> bool:
        """Whether documents below two nodes can be similar and aren't known to be connected."""
        here, there = self.labels[low[x]:high[x]], self.labels[low[y]:high[y]]
        if (here == here[0]).all() and (there == here[0]).all():
            return False
        least, most = self.sizes[low[x]] + self.sizes[low[y]], self.sizes[high[x] - 1]   # sizes ascend
        if x != y and 100 * most < self.percent * self.sizes[low[y]]:
            return False
        overlap = min(int(np.bitwise_count(maps[x] & maps[y]).sum()) + int(spare[x]), int(most))
        return (100 + self.percent) * overlap >= self.percent * int(least)

    def _leaf_links(self, a: int, b: int, c: int, d: int) -> Iterator[tuple[int, int]]:
        shared = np.intersect1d(np.concatenate(self.sets[a:b]), np.concatenate(self.sets[c:d]))
        left, right = self._incidence(a, b, shared), self._incidence(c, d, shared)
        common = (left @ right.T).astype(np.int64)
        union = self.sizes[a:b, None] + self.sizes[None, c:d] - common
        i, j = np.nonzero(100 * common >= self.percent * union)
        i, j = i + a, j + c
        while True:
            new = self.labels[i] != self.labels[j]
            if not new.any():
                return
            i, j = i[new], j[new]
            self.labels[self.labels == self.labels[j[0]]] = self.labels[i[0]]
            yield self.order[i[0]], self.order[j[0]]

    def _incidence(self, a: int, b: int, shared: np.ndarray) -> np.ndarray:
        out = np.zeros((b - a, len(shared)), np.float32)
        if len(shared):
            for row, s in zip(out, self.sets[a:b]):
                at = np.minimum(np.searchsorted(shared, s), len(shared) - 1)
                row[at[shared[at] == s]] = 1
        return out


def _tree_links(rows: DataFrame, n: int, percent: int) -> DataFrame:
    """Links within each cell. ``rows``: ``cell``, ``id``, ``label``, ``text``; a cell fits one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, ids, labels, sets = None, [], [], []

        def close() -> pa.RecordBatch:
            found = []
            if len(ids) > 1:
                numbers = np.unique(np.array(labels), return_inverse=True)[1]
                found = [(ids[i], ids[j]) for i, j in SignatureTree(sets, numbers, percent).links()]
            return pa.RecordBatch.from_arrays(
                [pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], ["a", "b"])

        for batch in slices(batches, 3, 4 << 20):
            grams, ends = shingles(batch.column(3), n)
            keys, own_ids, own_labels = (batch.column(i).to_pylist() for i in range(3))
            for k, i, label, s in zip(keys, own_ids, own_labels, np.split(grams, ends[:-1])):
                if k != cell:
                    yield close()
                    cell, ids, labels, sets = k, [], [], []
                ids.append(i)
                labels.append(label)
                sets.append(s.copy())
        yield close()

    return (rows.select("cell", "id", "label", "text").repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(run, "a long, b long"))


def _cells(members: DataFrame) -> DataFrame:
    """Deal the members of each group into ``parts`` parts of bounded size, by hash."""
    total = members.groupBy("group").agg(F.ceil(F.sum("n_shingles") / CELL_SHINGLES).cast("int").alias("parts"))
    return members.join(total, "group").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))


def _link_groups(members: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Links that connect all similar documents of each group.

    A group that fits one tree is done in one pass. The parts of a larger one
    are joined on their own; then one document stands for each part's
    component, and only where that leaves a group in pieces does every part
    meet every other.
    """
    cell = F.xxhash64("group", "part", "other")

    def join(rows: DataFrame) -> DataFrame:
        return _tree_links(rows.withColumn("cell", cell).join(texts, "id"), n, percent)

    members = _cells(members).checkpoint()
    links = join(members.select("*", F.lit(0).alias("other"), F.col("id").alias("label"))).checkpoint()
    large = members.where("parts > 1").drop("parts", "part")
    for last in (False, True):
        if large.isEmpty():
            break
        now = connected_components(links).withColumnRenamed("component", "label")
        large = large.join(now, "id", "left").withColumn("label", F.coalesce("label", "id"))
        pieces = large.groupBy("group").agg(F.countDistinct("label").alias("n")).where("n > 1").select("group")
        large = large.join(pieces, "group").checkpoint()
        if last:
            dealt = _cells(large)
            other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
            rows = dealt.select("*", other.alias("with")).select(
                "group", "id", "label", F.least("part", "with").alias("part"), F.greatest("part", "with").alias("other"))
        else:
            rows = _cells(large.where("id = label")).withColumn("other", F.lit(-1))
        links = links.union(join(rows)).checkpoint()
        large = large.drop("label")
    return links


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text",
                      miss_rate: float = 1e-12) -> DataFrame:
    """Components of documents whose n-gram sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: ``key``, ``n_shingles`` (size of its set)
    and ``component_id`` (the smallest key that links reach, its own included).

    Null and empty texts have an empty set and link with nothing, not even with
    each other. Rows that repeat a text are one class and share a component.
    Other columns are ignored, whatever their names. A null key is never a
    component's smallest; alone in its class, such a row has no component.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    keys = key_count(percent, miss_rate)
    signed = signatures(rows, n, keys).checkpoint()
    classes = (signed.where("n_shingles > 0 and id is not null").groupBy("digest")
               .agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys"),
                    F.first("sketch").alias("sketch")))
    near = _candidates(classes, least_agreement(percent, miss_rate, keys * KEY_ROWS))
    groups = connected_components(near).withColumnRenamed("component", "group")
    members = classes.select("id", "n_shingles").join(groups, "id")
    linked = connected_components(_link_groups(members, rows, n, percent))
    labels = (classes.select("digest", "id").join(linked, "id", "left")
              .select("digest", F.coalesce("component", "id").alias("component_id")))
    full = signed.where("n_shingles > 0").join(labels, "digest", "left")
    return (full.select("id", "n_shingles", "component_id")
            .union(signed.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id")))
            .withColumnRenamed("id", key))


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of all documents that share 85 % or more of their four-word n-grams."""
    return similar_documents(read_table(spark, data_dir, "documents"), n=4, percent=85)
