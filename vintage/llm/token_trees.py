"""Token counts that follow edits without counting a whole text again.

A document keeps the lengths and token counts of its segments, a word with the
space before it or a run of white space. No token crosses a segment's border.
A segment tree sums both over groups of segments. An edit looks up where it
falls by the sums, encodes the touched segments anew, with as much before them
as can change their borders, up to the first border that stood there before,
and corrects the sums above.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintage.llm.texts import WordMemo, slices

# How byte-level vocabularies of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as the pattern above means it; Python's own class has four characters more.
_SPACE = "\t-\r \x85\xa0  -     　"
_SEGMENT = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
LEAF = 32       # segments in a leaf
CONTEXT = 2     # characters before an edit that a border may depend on


class SegmentCounter:
    """Token counts of segments under one vocabulary of ranks."""

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.memo = WordMemo(lambda words: [len(encoding.encode_ordinary(w)) for w in words])

    def counts(self, segments: list[str]) -> np.ndarray:
        coded = pa.array(segments, pa.string()).dictionary_encode()
        return np.array(self.memo.of(coded.dictionary.to_pylist()), np.int64)[coded.indices.to_numpy()]


@lru_cache(maxsize=2)
def _counter(ranks_file: str) -> SegmentCounter:
    return SegmentCounter(ranks_file)


class TokenTree:
    """Segment lengths and token counts of one text, two columns, under a tree of sums."""

    def __init__(self, segments: np.ndarray):
        self.leaves = np.split(segments, range(LEAF, len(segments), LEAF))
        self.first = 1 << max(0, len(self.leaves) - 1).bit_length()     # node i has children 2i and 2i + 1
        self.sums = np.zeros((2 * self.first, 2), np.int64)
        if len(segments):
            self.sums[self.first:self.first + len(self.leaves)] = np.add.reduceat(segments, range(0, len(segments), LEAF))
        level = self.first
        while level > 1:
            self.sums[level // 2:level] = self.sums[level:2 * level:2] + self.sums[level + 1:2 * level:2]
            level //= 2

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def find(self, place: int) -> tuple[int, int, int]:
        """The last border at or before ``place``: its leaf, segment in the leaf, and place."""
        node, start = 1, 0
        while node < self.first:
            node *= 2
            if start + self.sums[node, 0] <= place and self.sums[node + 1, 0]:
                start += int(self.sums[node, 0])
                node += 1
        leaf = node - self.first
        borders = start + np.concatenate([[0], np.cumsum(self.leaves[leaf][:, 0])])
        i = int(np.searchsorted(borders, place, "right")) - 1
        return leaf, i, int(borders[i])

    def replace(self, start: tuple[int, int, int], end: tuple[int, int, int], new: np.ndarray) -> None:
        """Put ``new`` segments in the place of those between two borders."""
        kept = self.leaves[end[0]][end[1]:]
        touched = range(start[0], end[0] + 1)
        self.leaves[start[0]] = np.concatenate([self.leaves[start[0]][:start[1]], new, kept])
        for leaf in touched[1:]:
            self.leaves[leaf] = kept[:0]
        nodes = {self.first + leaf for leaf in touched}
        for node in nodes:
            self.sums[node] = self.leaves[node - self.first].sum(axis=0)
        while nodes != {1}:
            nodes = {node // 2 for node in nodes if node > 1}
            for node in nodes:
                self.sums[node] = self.sums[2 * node] + self.sums[2 * node + 1]

    def edit(self, text: str, start: int, end: int, new: str, counter: SegmentCounter) -> tuple[str, int]:
        """Replace ``text[start:end]``; returns the new text and how many segments were encoded."""
        size = len(text)
        start, end = min(max(0, start), size), min(max(start, end, 0), size)
        text = text[:start] + new + text[end:]
        shift = len(text) - size
        at = self.find(max(0, start - CONTEXT))
        found, place, stop = [], at[2], None
        while stop is None:
            if place >= start + len(new):
                old = self.find(place - shift)
                if old[2] == place - shift:
                    stop = old
                    break
            if place == len(text):      # the old text's end is a border, met above unless the text was empty
                stop = self.find(size)
                break
            match = _SEGMENT.match(text, place)
            found.append(match[0])
            place = match.end()
        segments = np.stack([np.fromiter(map(len, found), np.int64, len(found)), counter.counts(found)], axis=1)
        self.replace(at, stop, segments)
        return text, len(found)


def count_tokens(docs: DataFrame, ranks_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token count of each whole text, with what later edits need.

    Returns one row per input row: ``key``, ``text``, ``n_tokens`` and
    ``segments``, the lengths and counts of its segments as pairs of
    little-endian 32-bit integers. A null text counts as empty and has 0
    tokens. Repeated rows each give their own row; other columns are ignored.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(ranks_file)
        for batch in slices(batches):
            found = [_SEGMENT.findall(t) for t in batch.column(1).to_pylist()]
            flat = [s for segments in found for s in segments]
            pairs = np.stack([np.fromiter(map(len, flat), np.int64, len(flat)), counter.counts(flat)], axis=1).astype("<i4")
            own = np.split(pairs, np.cumsum([len(f) for f in found])[:-1])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([int(p[:, 1].sum()) for p in own], pa.int64()),
                 pa.array([p.tobytes() for p in own], pa.binary())], ["key", "text", "n_tokens", "segments"])

    schema = rows.select("key", "text").schema.add("n_tokens", "long").add("segments", "binary")
    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)


def recount_tokens(edited: DataFrame, ranks_file: str, key: str = "doc_id") -> DataFrame:
    """Token counts after edits, from the segments that :func:`count_tokens` kept.

    ``edited`` has its columns and ``edits``, an array of ``start``, ``end``
    (code points, end exclusive) and ``text``, applied one after the other, each
    to the text that the one before left. Returns ``key``, ``text`` (the new
    one), ``n_tokens``, ``n_encoded`` (segments encoded anew) and ``segments``.

    Places beyond the text mean its end. Null edits change nothing; a null text
    in one deletes. Repeated rows each give their own row.
    """
    rows = edited.select(F.col(key).alias("key"), "text", "segments", "edits")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(ranks_file)
        for batch in slices(batches):
            out: list[list] = [[], [], [], []]
            for text, kept, edits in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
                tree = TokenTree(np.frombuffer(kept, "<i4").reshape(-1, 2).astype(np.int64))
                encoded = 0
                for e in edits or []:
                    text, n = tree.edit(text, e["start"], e["end"], e["text"] or "", counter)
                    encoded += n
                for column, value in zip(out, (text, tree.tokens, encoded, np.concatenate(tree.leaves).astype("<i4").tobytes())):
                    column.append(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(out, (pa.string(), pa.int64(), pa.int64(), pa.binary())))],
                ["key", "text", "n_tokens", "n_encoded", "segments"])

    schema = rows.select("key", "text").schema.add("n_tokens", "long").add("n_encoded", "long").add("segments", "binary")
    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)


def default_ranks_file() -> str:
    """``byte_bpe_50k.tiktoken`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
