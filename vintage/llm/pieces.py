"""SentencePiece encoding and decoding for vocabularies of the merge type.

A text is encoded by merging adjacent symbols in the order of an agenda: of
all neighbouring pairs whose union is a piece of the vocabulary, the one with
the best score merges first (the leftmost of equals), which puts new pairs on
the agenda, until no pair is left. No piece spans the start of a run of
spaces, so each run with the word after it is merged on its own, and words
seen before are looked up. New words are merged together, one array operation
per step of the agenda, and compared with the sentencepiece library.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vintage.llm.texts import WordMemo, coded, gathered, read_table, slices

SPACE = "▁"
_LONG = 48                  # characters from which a word gets an agenda of its own
_TOGETHER = 4096            # words merged side by side, few enough for a processor's cache
_NONE = np.int32(1 << 24)   # the rank of a pair that does not merge


class PairTable:
    """Hash table from pairs of symbols to merge ranks, looked up by array.

    Keys that collide in one level go to the next, so a lookup probes each
    level once.
    """

    def __init__(self, keys: np.ndarray, ranks: np.ndarray, bits: int = 19):
        self.levels = []
        self.shift = np.uint64(64 - bits)
        seed = 0x9E3779B97F4A7C15
        while keys.size:
            factor = np.uint64(seed)
            slot = (keys * factor) >> self.shift
            _, first = np.unique(slot, return_index=True)
            held = np.full(1 << bits, np.iinfo(np.uint64).max, np.uint64)
            rank = np.full(1 << bits, _NONE, np.int32)
            held[slot[first]], rank[slot[first]] = keys[first], ranks[first]
            self.levels.append((factor, held, rank))
            rest = np.ones(keys.size, bool)
            rest[first] = False
            keys, ranks = keys[rest], ranks[rest]
            seed = (seed * 0xD1342543DE82EF95 + 1) % (1 << 64) | 1

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)
        out = np.full(keys.shape, _NONE, np.int32)
        for factor, held, rank in self.levels:
            slot = (keys * factor) >> self.shift
            np.copyto(out, rank[slot], where=held[slot] == keys)
        return out


class PieceCodec:
    """Encoder for one merge-type model; ``corrected`` counts words that the library encodes otherwise."""

    def __init__(self, model_file: str, check: bool = True):
        self.library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        lib, n = self.library, self.library.get_piece_size()
        pieces = [lib.id_to_piece(i) for i in range(n)]
        ordinary = [i for i in range(n)
                    if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i))]
        symbols = {pieces[i]: i for i in ordinary}
        for i in ordinary:
            for c in pieces[i]:
                symbols.setdefault(c, n + len(symbols))
        self.size, self.end, self.check = n, lib.eos_id(), check
        self.spaces_lead = all(SPACE not in pieces[i].lstrip(SPACE) for i in ordinary)
        merges = sorted((-lib.get_score(i), i) for i in ordinary if len(pieces[i]) > 1)
        keys, ranks, self.merged = [], [], np.array([i for _, i in merges], np.int32)
        for rank, (_, i) in enumerate(merges):
            piece = pieces[i]
            for cut in range(1, len(piece)):
                left, right = symbols.get(piece[:cut]), symbols.get(piece[cut:])
                if left is not None and right is not None:
                    keys.append(left << 32 | right)
                    ranks.append(rank)
        self.pairs = PairTable(np.array(keys, np.uint64), np.array(ranks, np.int32))
        self.pair_ranks = dict(zip(keys, ranks))
        self.of_char = np.full(0x110000, -1, np.int32)
        for piece, i in symbols.items():
            if len(piece) == 1:
                self.of_char[ord(piece)] = i
        self.of_byte = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.byte_fallback = all(lib.is_byte(i) for i in self.of_byte)
        self.ascii_ids = np.array(self.of_byte[:128], np.int32)
        self.corrected = 0
        self.memo = WordMemo(self._encode_words)

    def marked(self, text: str) -> str:
        """The text with a single space before each separately merged part but the first.

        All other spaces are written as the model writes them, as part of a word.
        """
        if not self.spaces_lead:
            return text.replace(" ", SPACE)
        if text[:1] != " " and "  " not in text and SPACE not in text:
            return text
        text = re.sub(" ( +)", lambda m: " " + SPACE * len(m[1]), text.replace(SPACE, " "))
        return SPACE + text[1:] if text[:1] == " " else text

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, without control ids."""
        offsets, codes, words = coded(pc.split_pattern(pa.array(map(self.marked, texts), pa.string()), " "))
        ids, ends = gathered(self.memo.of(words.to_pylist()), codes, np.int32)
        ends = np.concatenate([[0], ends])[offsets]
        return [ids[a:b] if t else ids[:0] for t, a, b in zip(texts, ends.tolist(), ends[1:].tolist())]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        out: list[bytes] = [b""] * len(words)
        by_length: dict[int, list[int]] = {}
        for i, w in enumerate(words):
            by_length.setdefault(len(w) + 1, []).append(i)
        for length, at in by_length.items():
            for start in range(0, len(at), _TOGETHER):
                part = at[start:start + _TOGETHER]
                chars = [SPACE + words[i] for i in part]
                if length > _LONG:
                    found = [self._ids(self._agenda(c), c) for c in chars]
                else:
                    found = self._merge_together(chars, length)
                for i, ids in zip(part, found):
                    out[i] = ids
        if self.check:
            for i, ids in enumerate(self.library.encode(words, num_threads=1)):
                # Alone, an empty word is an empty text to the library, not a space.
                if words[i] and (ids := np.array(ids, np.int32).tobytes()) != out[i]:
                    self.corrected += 1
                    out[i] = ids
        return out

    def _merge_together(self, chars: list[str], length: int) -> list[bytes]:
        """Merge words of one length side by side: row i of the arrays holds every word's i-th symbol."""
        codes = np.frombuffer("".join(chars).encode("utf-32-le"), np.uint32)
        codes = np.ascontiguousarray(codes.reshape(-1, length).T)
        symbols = self.of_char[codes]
        # Symbols outside the vocabulary keep their character, as a negative number.
        symbols = np.where(symbols < 0, -1 - codes.astype(np.int32), symbols)
        ranks = np.full((length, len(chars)), _NONE, np.int32)
        if length > 1:
            ranks[:-1] = self.pairs.ranks(symbols[:-1], symbols[1:])
        places = np.arange(length, dtype=np.int32)[:, None]
        sizes = np.full(len(chars), length)
        live = np.arange(len(chars))
        done_symbols = symbols.copy()
        while live.size:
            best = (ranks * 64 + places).min(axis=0)
            go = best < _NONE * 64
            if not go.all():
                stop = ~go
                done_symbols[:, live[stop]] = symbols[:, stop]
                live, symbols, ranks, best = live[go], symbols[:, go], ranks[:, go], best[go]
                if not live.size:
                    break
            at, cols = best % 64, np.arange(live.size)
            after = places[:-1] > at
            symbols[:-1] = np.where(after, symbols[1:], symbols[:-1])
            ranks[:-1] = np.where(after, ranks[1:], ranks[:-1])
            ranks[-1] = _NONE
            symbols[at, cols] = self.merged[best // 64]
            sizes[live] -= 1
            n = sizes[live]
            for left in (at - 1, at):
                ok = (left >= 0) & (left + 1 < n)
                c, p = cols[ok], left[ok]
                ranks[p, c] = self.pairs.ranks(symbols[p, c], symbols[p + 1, c])
                ranks[left[~ok & (left >= 0)], cols[~ok & (left >= 0)]] = _NONE
        if self.byte_fallback:  # ASCII characters without a piece are one byte piece each
            ascii_only = (done_symbols < 0) & (done_symbols >= -128)
            done_symbols[ascii_only] = self.ascii_ids[-1 - done_symbols[ascii_only]]
        flat = np.ascontiguousarray(done_symbols.T)
        plain = ((flat >= 0) & (flat < self.size)) | (places.T >= sizes[:, None])
        rows, simple = flat.astype(np.int32), plain.all(axis=1)
        data, width = rows.tobytes(), 4 * length
        return [data[i * width:i * width + 4 * n] if ok else self._ids(flat[i, :n].tolist(), chars[i])
                for i, (n, ok) in enumerate(zip(sizes.tolist(), simple.tolist()))]

    def _agenda(self, chars: str) -> list[int]:
        """Merge one long word with a heap of candidate pairs."""
        symbols = [int(s) if s >= 0 else -1 - ord(c)
                   for c, s in zip(chars, self.of_char[[ord(c) for c in chars]])]
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda: list[tuple[int, int, int, int]] = []

        def propose(i: int, j: int) -> None:
            if 0 <= i and j < n and symbols[i] >= 0 and symbols[j] >= 0:
                rank = self.pair_ranks.get(symbols[i] << 32 | symbols[j])
                if rank is not None:
                    heapq.heappush(agenda, (rank, i, symbols[i], symbols[j]))

        for i in range(n - 1):
            propose(i, i + 1)
        gone = None
        while agenda:
            rank, i, left, right = heapq.heappop(agenda)
            j = after[i]
            if symbols[i] != left or j >= n or symbols[j] != right:
                continue
            symbols[i], symbols[j] = int(self.merged[rank]), gone
            after[i] = after[j]
            if after[j] < n:
                before[after[j]] = i
            propose(before[i], i)
            propose(i, after[i])
        return [s for s in symbols if s is not gone]

    def _ids(self, symbols: list[int], chars: str) -> bytes:
        """Ids of merged symbols; characters without a piece become byte pieces or the unknown id."""
        names = {int(self.of_char[ord(c)]): c for c in chars}
        ids: list[int] = []
        for s in symbols:
            if 0 <= s < self.size:
                ids.append(s)
            elif self.byte_fallback:
                ids += [self.of_byte[b] for b in (chr(-1 - s) if s < 0 else names[s]).encode()]
            else:
                ids.append(self.library.unk_id())
        return np.array(ids, np.int32).tobytes()


@lru_cache(maxsize=2)
def codec(model_file: str) -> PieceCodec:
    """The worker's codec for a model file, loaded once."""
    return PieceCodec(model_file)


def encode_texts(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode each whole text and decode it again.

    Returns one row per input row: ``key``, ``ids`` (an end id last),
    and ``decoded`` (the library's text for them). A word that the library would
    encode otherwise takes the library's ids; with merge-type models none does.

    A null text counts as empty and gives the end id alone. Repeated rows and
    null keys each give their own row, an empty table gives an empty one, and
    other columns are ignored, whatever their names.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model_file)
        for batch in slices(batches):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            ids = [np.append(i, np.int32(own.end)) for i in own.encode(texts)]
            starts = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            flat = np.concatenate(ids) if ids else np.zeros(0, np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(starts, flat),
                 pa.array([own.library.decode(i.tolist()) for i in ids], pa.string())],
                ["key", "ids", "decoded"])

    schema = rows.select("key").schema.add("ids", T.ArrayType(T.IntegerType())).add("decoded", T.StringType())
    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)


def token_id_digests(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text for every document.

    ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_texts(read_table(spark, data_dir, "documents"), model_file)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
