"""Rows packed by key into binary blocks.

A stateful Python operator gets its input row by row, at some 100 microseconds
each. Packed, it gets a few blocks per key and works on whole columns.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Rows that a task gathers before it packs them: enough for blocks of many rows, few enough for its memory.
GATHERED_ROWS = 500_000


def to_block(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write_table(rows)
    return sink.getvalue().to_pybytes()


def from_block(block: bytes) -> pa.Table:
    with pa.ipc.open_stream(pa.py_buffer(block)) as reader:
        return reader.read_all()


def pack(rows: DataFrame, keys: Sequence[str], block: str) -> DataFrame:
    """``keys`` and ``block``, which holds the other columns of many rows of one key; no key may be null."""
    keys = list(keys)
    schema = T.StructType([*(rows.schema[k] for k in keys), T.StructField(block, T.BinaryType())])

    def blocks(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        table = table.take(pc.sort_indices(table.select(keys), [(k, "ascending") for k in keys])).combine_chunks()
        changes = np.zeros(len(table) - 1, dtype=bool)
        for k in keys:
            changes |= pc.not_equal(table[k][1:], table[k][:-1]).to_numpy()
        starts = np.r_[0, np.flatnonzero(changes) + 1]
        content = table.drop_columns(keys)
        packed = [to_block(content.slice(a, b - a)) for a, b in zip(starts, np.r_[starts[1:], len(table)])]
        first = table.select(keys).take(pa.array(starts)).append_column(block, pa.array(packed, pa.binary()))
        return first.combine_chunks().to_batches()[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
            if sum(b.num_rows for b in held) >= GATHERED_ROWS:
                yield blocks(held)
                held = []
        if held:
            yield blocks(held)

    return rows.mapInArrow(run, schema)


def unpack(blocks: DataFrame, block: str, schema: T.StructType) -> DataFrame:
    """The rows inside the blocks, with the columns of ``schema``; those of ``blocks`` itself are repeated."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outer = [n for n in batch.schema.names if n != block]
            for i, b in enumerate(batch.column(block)):
                rows = from_block(b.as_buffer())
                for n in outer:
                    rows = rows.append_column(n, pa.repeat(batch.column(n)[i], len(rows)))
                yield from rows.select(schema.names).to_batches()

    return blocks.mapInArrow(run, schema)
