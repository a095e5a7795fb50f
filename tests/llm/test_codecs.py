"""Tokenizers and packed files against their libraries, and exact round trips."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vintage.llm import pieces, token_files, token_trees
from vintage.llm.texts import WordMemo

ALPHABET = "abc É é\n\t 12<>中😀▁_.,'st́İΣ#"


def _piece_file(tokenizer_dir):
    return os.path.join(tokenizer_dir, "piece_bpe_32k.model")


def test_pieces_equal_the_library(tokenizer_dir):
    rng = random.Random(3)
    texts = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 150))) for _ in range(1500)]
    own = pieces.PieceCodec(_piece_file(tokenizer_dir), check=False)
    assert [i.tolist() for i in own.encode(texts)] == own.library.encode(texts)


def test_pieces_of_odd_documents(spark, odd_docs, odd_texts, tokenizer_dir):
    library = sentencepiece.SentencePieceProcessor(model_file=_piece_file(tokenizer_dir))
    rows = pieces.encode_texts(odd_docs, _piece_file(tokenizer_dir)).collect()
    assert len(rows) == len(odd_texts) + 1
    for r in rows:
        want = [*library.encode(odd_texts[r["doc_id"]] or ""), library.eos_id()]
        assert (r["ids"], r["decoded"]) == (want, library.decode(want))
    assert pieces.encode_texts(odd_docs.limit(0), _piece_file(tokenizer_dir)).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), max_size=300), max_size=5))
def test_packed_segments_round_trip(docs):
    flat = np.array([i for d in docs for i in d], np.uint32)
    ids, sizes = token_files.unpack_segment(token_files.pack_segment(flat, [len(d) for d in docs]))
    assert ids.tolist() == flat.tolist() and sizes.tolist() == [len(d) for d in docs]


def test_token_files_of_odd_documents(spark, odd_docs, odd_texts, tokenizer_dir, tmp_path):
    file = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    token_files.write_token_segments(odd_docs, str(tmp_path / "t"), file, end_id=1)
    rows = token_files.read_token_segments(spark, str(tmp_path / "t")).orderBy("start").collect()
    library, start = Tokenizer.from_file(file), 0
    assert [r["doc_id"] for r in rows] == [*range(len(odd_texts)), len(odd_texts) - 1]
    for r in rows:
        ids = library.encode(odd_texts[r["doc_id"]] or "", add_special_tokens=False).ids + [1]
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    token_files.write_token_segments(odd_docs.limit(0), str(tmp_path / "none"), file, end_id=1)
    assert token_files.read_token_segments(spark, str(tmp_path / "none")).count() == 0


def test_word_encoder_equals_the_library(tokenizer_dir):
    rng = random.Random(4)
    own = token_files.WordEncoder(os.path.join(tokenizer_dir, "word_bpe_49k.json"))
    texts = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 150))) for _ in range(1500)]
    ids, ends = own.encode(pa.array(texts), 1)
    assert [i.tolist() for i in np.split(ids, ends[:-1])] == [
        own.tokenizer.encode(t, add_special_tokens=False).ids + [1] for t in texts]


def _plain_counter(ranks_file):
    import base64
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("plain", pat_str=token_trees.SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_edited_counts_equal_full_counts():
    file = token_trees.default_ranks_file()
    counter, plain, rng = token_trees.SegmentCounter(file), _plain_counter(file), random.Random(6)
    for _ in range(300):
        text = "".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 400)))
        found = token_trees._SEGMENT.findall(text)
        tree = token_trees.TokenTree(np.stack([np.array([len(s) for s in found], np.int64), counter.counts(found)], axis=1))
        assert tree.tokens == len(plain.encode_ordinary(text))
        for _ in range(4):
            a, b = sorted(rng.randint(0, len(text) + 3) for _ in range(2))
            new = "".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 9)))
            want = text[:a] + new + text[b:]
            text, _ = tree.edit(text, a, b, new, counter)
            assert text == want and tree.tokens == len(plain.encode_ordinary(text))


def test_counts_of_odd_documents(odd_docs, odd_texts):
    file = token_trees.default_ranks_file()
    plain = _plain_counter(file)
    edit = F.array(F.struct(F.lit(2).alias("start"), F.lit(4).alias("end"), F.lit(None).cast("string").alias("text")))
    edits = F.when(F.col("doc_id") % 2 == 0, edit)
    counted = token_trees.count_tokens(odd_docs, file)
    for r in token_trees.recount_tokens(counted.withColumn("edits", edits), file).collect():
        text = odd_texts[r["doc_id"]] or ""
        want = text[:2] + text[4:] if r["doc_id"] % 2 == 0 else text
        assert (r["text"], r["n_tokens"]) == (want, len(plain.encode_ordinary(want)))


def test_word_memo_is_bounded_by_characters():
    """Ten thousand different texts without spaces leave nothing behind, and long words little."""
    memo = WordMemo(lambda words: [w.encode() for w in words], capacity=100)
    for i in range(10_000):
        text = chr(0x4E00 + i) * 2000
        assert memo.of([text]) == [text.encode()]
    assert not memo.young and not memo.old
    for i in range(2000):
        memo.of([f"{i:060}", "often"])
        assert sum(map(len, memo.young)) == memo.held <= 1700 and sum(map(len, memo.old)) <= 1700
    assert memo.of(["often"]) == [b"often"]
