"""Readers and small text helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or a folder of part files).

    Texts can be long, so this also has Spark pass fewer rows at a time to
    Python for the rest of the session.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def slices(batches: Iterator[pa.RecordBatch], column: int = 1,
           max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that a text column holds about ``max_bytes`` per slice.

    A single longer value still comes whole, in a slice of its own.
    """
    for batch in batches:
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
        start = held = 0
        for i, n in enumerate(lengths):
            if held and held + n > max_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += n
        yield batch.slice(start)


def coded(words: pa.ListArray) -> tuple[np.ndarray, np.ndarray, list]:
    """Offsets of each list, the words as codes, and the distinct words by code."""
    offsets = words.offsets.to_numpy().astype(np.int64)
    flat = words.flatten().dictionary_encode()
    return offsets - offsets[0], flat.indices.to_numpy(), flat.dictionary


def gathered(parts: list[bytes], codes: np.ndarray, dtype) -> tuple[np.ndarray, np.ndarray]:
    """Join ``parts[c]`` for every code ``c``; also the end of each in the result."""
    values = np.frombuffer(b"".join(parts), dtype)
    sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // np.dtype(dtype).itemsize
    starts = np.cumsum(sizes) - sizes
    each = sizes[codes]
    ends = np.cumsum(each)
    at = np.repeat(starts[codes] - (ends - each), each)
    at += np.arange(len(at))
    return values[at], ends


class WordMemo:
    """A bounded map from words to what ``compute`` makes of them.

    Words of natural text repeat, so each is worked out once and looked up
    afterwards. Two generations are kept: when the young one is full it
    becomes the old one, and words still in use move back when they are next
    asked for. A generation is full with ``capacity`` words or 16 times as many
    characters. Words of over ``longest`` characters, such as whole sentences
    of a script without spaces, hardly repeat and are not kept.
    """

    def __init__(self, compute, capacity: int = 200_000, longest: int = 64):
        self.compute, self.capacity, self.longest = compute, capacity, longest
        self.young: dict = {}
        self.old: dict = {}
        self.held = 0       # characters of the young generation

    def of(self, words: list) -> list:
        """What ``compute`` makes of each of the given distinct words."""
        if len(self.young) > self.capacity or self.held > 16 * self.capacity:
            self.old, self.young, self.held = self.young, {}, 0
        young, old = self.young, self.old
        found = list(map(young.get, words))
        missing = [i for i, x in enumerate(found) if x is None]
        if missing and old:
            for i in missing:
                if (x := old.get(words[i])) is not None:
                    found[i] = young[words[i]] = x
                    self.held += len(words[i])
            missing = [i for i in missing if found[i] is None]
        if missing:
            new = [words[i] for i in missing]
            for i, w, x in zip(missing, new, self.compute(new)):
                found[i] = x
                if len(w) <= self.longest:
                    young[w] = x
                    self.held += len(w)
        return found
