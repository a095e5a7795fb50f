"""Token ids of a corpus in packed binary segments.

Ids are stored in blocks of 128 by patched frame of reference: each block
keeps its minimum, packs the differences at the width that holds most of them,
and lists the few larger ones as exceptions with their places. A segment is
one self-contained binary value: a header, the number of ids of each of its
documents, the start of each block, and the blocks. Segments follow the
ascending order of the document key, and Spark writes them as rows of a
Parquet table, so that any store Spark can reach will do and a lost executor
only costs the segments it was writing.

Layout of a segment, little-endian:

    8 bytes   magic ``TOKPFOR1``
    3 x u32   documents, ids, blocks
    u32 each  ids per document
    u32 each  start of each block, in bytes after this list
    block     u32 minimum, u8 width, u8 exceptions, packed differences
              (width x 128 bits), exceptions: u8 place and u32 high bits each
"""

from __future__ import annotations

import os
import string
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vintage.llm.texts import WordMemo, coded, gathered, read_table, slices
from vintage.session import fresh_dir

MAGIC = b"TOKPFOR1"
BLOCK = 128
_HEAD = np.dtype([("base", "<u4"), ("width", "u1"), ("exceptions", "u1")])
_PATCH = np.dtype([("place", "u1"), ("high", "<u4")])
SEGMENT_IDS = 1 << 18   # ids after which a segment is closed at the next document


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Pack rows of 128 values below ``2**width`` into rows of ``2 * width`` 64-bit words."""
    columns = np.ascontiguousarray(values.T).astype(np.uint64)
    words = np.zeros((2 * width, len(values)), np.uint64)
    for i in range(BLOCK if width else 0):
        word, shift = divmod(i * width, 64)
        words[word] |= columns[i] << np.uint64(shift)
        if shift + width > 64:
            words[word + 1] |= columns[i] >> np.uint64(64 - shift)
    return np.ascontiguousarray(words.T)


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    """Undo :func:`_pack`."""
    words = np.ascontiguousarray(words.T)
    values = np.zeros((BLOCK, words.shape[1]), np.uint64)
    mask = np.uint64((1 << width) - 1)
    for i in range(BLOCK if width else 0):
        word, shift = divmod(i * width, 64)
        values[i] = words[word] >> np.uint64(shift)
        if shift + width > 64:
            values[i] |= words[word + 1] << np.uint64(64 - shift)
        values[i] &= mask
    return np.ascontiguousarray(values.T).astype(np.uint32)


def pack_segment(ids: np.ndarray, sizes: list[int], percentile: float = 0.9) -> bytes:
    """Pack the ids of some documents, ``sizes[i]`` of them for document i.

    ``percentile`` is the share of a block's differences that the packed width
    must hold; the rest become exceptions.
    """
    n_blocks = -(-len(ids) // BLOCK)
    rows = np.zeros((n_blocks, BLOCK), np.uint32)
    rows.reshape(-1)[:len(ids)] = ids
    if n_blocks:
        rows[-1, len(ids) - (n_blocks - 1) * BLOCK:] = rows[-1, 0]
    base = rows.min(axis=1) if n_blocks else np.zeros(0, np.uint32)
    rows -= base[:, None]
    at = min(BLOCK - 1, int(percentile * BLOCK))
    held = np.partition(rows, at, axis=1)[:, at] if n_blocks else base
    widths = np.ceil(np.log2(held.astype(np.float64) + 1)).astype(np.uint8)
    blocks: list[bytes] = [b""] * n_blocks
    for width in np.unique(widths).tolist():
        own = np.flatnonzero(widths == width)
        values = rows[own]
        packed = _pack(values & np.uint32((1 << width) - 1), width)
        high = values.astype(np.uint64) >> np.uint64(width)
        where, place = np.nonzero(high)
        patches = np.empty(len(where), _PATCH)
        patches["place"], patches["high"] = place, high[where, place]
        ends = np.searchsorted(where, np.arange(len(own) + 1))
        heads = np.empty(len(own), _HEAD)
        heads["base"], heads["width"], heads["exceptions"] = base[own], width, np.diff(ends)
        for k, i in enumerate(own.tolist()):
            blocks[i] = heads[k].tobytes() + packed[k].tobytes() + patches[ends[k]:ends[k + 1]].tobytes()
    starts = np.cumsum([0, *map(len, blocks)])[:-1].astype("<u4") if blocks else np.zeros(0, "<u4")
    counts = np.array([len(sizes), len(ids), n_blocks], "<u4")
    return b"".join([MAGIC, counts.tobytes(), np.array(sizes, "<u4").tobytes(), starts.tobytes(), *blocks])


def unpack_segment(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Ids and number of ids per document of a packed segment."""
    if data[:8] != MAGIC:
        raise ValueError("not a packed token segment")
    n_docs, n_ids, n_blocks = np.frombuffer(data, "<u4", 3, 8).tolist()
    sizes = np.frombuffer(data, "<u4", n_docs, 20)
    starts = np.frombuffer(data, "<u4", n_blocks, 20 + 4 * n_docs).astype(np.int64)
    body = np.frombuffer(data, np.uint8, -1, 20 + 4 * (n_docs + n_blocks))
    if not n_blocks:
        return np.zeros(0, np.uint32), sizes
    heads = body[starts[:, None] + np.arange(_HEAD.itemsize)].reshape(-1).view(_HEAD)
    rows = np.empty((n_blocks, BLOCK), np.uint32)
    for width in np.unique(heads["width"]).tolist():
        own = np.flatnonzero(heads["width"] == width)
        at = starts[own] + _HEAD.itemsize
        packed = body[at[:, None] + np.arange(16 * width)]
        values = _unpack(np.ascontiguousarray(packed).view("<u8").reshape(len(own), 2 * width), width)
        counts = heads["exceptions"][own].astype(np.int64)
        if counts.any():
            row = np.repeat(np.arange(len(own)), counts)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            patch_at = (at + 16 * width)[row] + _PATCH.itemsize * nth
            patches = body[patch_at[:, None] + np.arange(_PATCH.itemsize)].reshape(-1).view(_PATCH)
            values[row, patches["place"]] |= patches["high"] << np.uint32(width)
        rows[own] = values + heads["base"][own][:, None]
    return rows.reshape(-1)[:n_ids], sizes


class WordEncoder:
    """Ids of whole texts under a tokenizer that drops white space and never joins words."""

    _TAIL = "".join(c for c in string.punctuation if c != "'")

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.memo = WordMemo(self._encode)
        # The character that byte-level models write for each byte: printable bytes
        # of Latin-1 stand for themselves, the others for 256 and up in order.
        own = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = iter(range(256, 512))
        self.byte_names = [b if b in own else next(others) for b in range(256)]

    def _encode(self, words: list[str]) -> list[bytes]:
        """Lower-case Latin words go straight to the merges; anything else through the whole tokenizer."""
        names, merge, whole = self.byte_names, self.tokenizer.model.tokenize, self.tokenizer.encode
        out = []
        for w in words:
            if w.isalpha() and w.islower() and max(w) < "ɐ":
                ids = [t.id for t in merge(w if w.isascii() else w.encode().decode("latin-1").translate(names))]
            else:
                ids = whole(w, add_special_tokens=False).ids
            out.append(array("I", ids).tobytes())
        return out

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, ``end_id`` after each, and the end of each text.

        Latin words are encoded in lower case and apart from the punctuation
        that ends them, which makes fewer of them distinct.
        """
        lines = pc.replace_substring(texts.fill_null(""), "\n", " ")
        offsets, codes, words = coded(pc.split_pattern(lines, " "))
        cores = pc.utf8_rtrim(words, self._TAIL)
        plain = pc.match_substring_regex(cores, "^[A-Za-zÀ-ÖØ-öø-ÿ]+$")
        cores = pc.if_else(plain, pc.utf8_lower(cores), words)
        tails = pc.if_else(plain, pc.utf8_ltrim(words, string.ascii_letters + self._LATIN), "")
        cores, tails = cores.dictionary_encode(), tails.dictionary_encode()
        parts = self.memo.of(cores.dictionary.to_pylist())
        pairs = np.stack([cores.indices.to_numpy()[codes], tails.indices.to_numpy()[codes] + len(parts)], axis=1)
        parts = parts + self.memo.of(tails.dictionary.to_pylist())
        ids, ends = gathered(parts, pairs.reshape(-1), np.uint32)
        ends = ends[1::2]
        ends = np.concatenate([[0], ends])[offsets[1:]]
        return np.insert(ids, ends, end_id), ends + np.arange(1, len(ends) + 1)

    _LATIN = "".join(chr(c) for c in range(0xC0, 0x100) if c not in (0xD7, 0xF7))


@lru_cache(maxsize=2)
def _encoder(tokenizer_file: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"   # Spark runs one task per core already
    return WordEncoder(tokenizer_file)


def write_token_segments(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                         key: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text and write the packed segments to ``path``.

    Rows are dealt out by ranges of ``key``, so the order of shards, and of
    segments within a shard, is the ascending order of the key. A null text
    counts as empty and has the end id alone; null keys come first; rows that
    repeat a key are kept side by side. An empty table gives a readable table
    without segments.
    """
    keys = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        shard, number = TaskContext.get().partitionId(), 0
        docs_held: list = []
        held: list[np.ndarray] = []
        n = 0

        def close() -> pa.RecordBatch:
            data = pack_segment(np.concatenate(held), [len(h) for h in held])
            return pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int64()), pa.array([number], pa.int64()), pa.array([n], pa.int64()),
                 pa.array([docs_held], pa.list_(pa.int64())), pa.array([data], pa.binary())],
                ["shard", "segment", "n_ids", "keys", "data"])

        for batch in slices(batches):
            ids, ends = encoder.encode(batch.column(1), end_id)
            for k, own in zip(batch.column(0).to_pylist(), np.split(ids, ends[:-1])):
                docs_held.append(k)
                held.append(own)
                n += len(own)
                if n >= SEGMENT_IDS:
                    yield close()
                    docs_held, held, n, number = [], [], 0, number + 1
        if held:
            yield close()

    (keys.repartitionByRange("key").sortWithinPartitions("key")
     .mapInArrow(run, "shard long, segment long, n_ids long, keys array<long>, data binary")
     .write.option("compression", "none").parquet(path))


def read_token_segments(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the packed segments: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the ids of all documents before it. The offsets of shards
    come from a table with one row per shard.
    """
    table = spark.read.parquet(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, segment, keys, data in zip(*(batch.column(i) for i in range(4))):
                ids, sizes = unpack_segment(data.as_py())
                ends = np.cumsum(sizes, dtype=np.int64)
                starts = ends - sizes
                raw = memoryview(ids.astype("<u4").tobytes())
                crcs = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard.as_py()] * len(sizes), pa.int64()),
                     pa.array([segment.as_py()] * len(sizes), pa.int64()), keys.values,
                     pa.array(starts), pa.array(sizes.astype(np.int64)), pa.array(crcs, pa.int64())],
                    ["shard", "segment", "doc_id", "start", "n_tokens", "ids_crc32"])

    rows = table.select("shard", "segment", "keys", "data").mapInArrow(
        run, "shard long, segment long, doc_id long, start long, n_tokens long, ids_crc32 long")
    per_shard = table.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    shards = per_shard.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before_shard"))
    inside = Window.partitionBy("shard").orderBy("segment")
    offsets = (table.select("shard", "segment", (F.sum("n_ids").over(inside) - F.col("n_ids")).alias("before"))
               .join(shards, "shard")
               .select("shard", "segment", (F.col("before_shard") + F.col("before")).alias("before")))
    return (rows.join(offsets, ["shard", "segment"])
            .select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"))


def packed_token_ids(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents as packed token segments and read back each one's place, length and checksum.

    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable TOKENIZER_DIR names. Texts end with id 1.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = fresh_dir(spark, "token-segments")
    write_token_segments(read_table(spark, data_dir, "documents"), path, tokenizer_file, end_id=1)
    return read_token_segments(spark, path)
