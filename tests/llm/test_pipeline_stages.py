"""Each stage of the corpus pipeline on small documents: what goes, what stays and how it looks afterwards."""

import os
import random
from collections import Counter

import pytest
import sentencepiece

import corpus_pipeline
from tests.llm.conftest import prose

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", f"s{(i or 0) % 3}", len(t or "")) for i, t in texts], COLUMNS)


def test_bad_documents_go(spark, tmp_path):
    rng = random.Random(1)
    texts = [(i, " ".join(w if i % 3 else w + "###" for w in prose(rng, rng.randint(20, 80)).split())) for i in range(600)]
    docs = documents(spark, [*texts, (None, "no id"), (900, None)])
    spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.keep_good_quality(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in kept.collect()}
    assert None in ids
    good = {i for i, _ in texts if i % 3}
    assert len(good & ids) > 0.97 * len(good) and len(ids - good - {None, 900}) < 0.05 * 200


def test_one_of_similar_documents_stays(spark):
    rng = random.Random(2)
    base = prose(rng, 200)
    rows = [(5, base), (9, base), (7, base + " end"), (20, prose(rng, 200)), (21, ""), (22, ""), (23, None), (20, "same id"), (None, base)]
    docs = documents(spark, rows)
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter([5, 20, 21, 22, 23, None])


def test_personal_data_goes_and_the_rest_stays(spark):
    # Made-up address.
    docs = documents(spark, [(1, "write to a.b@mail.example now"), (2, "nothing here"), (2, "nothing here"), (3, None), (None, "x@y.example")])
    clean = corpus_pipeline.remove_personal_data(spark, docs, "")
    assert clean.schema.simpleString() == docs.schema.simpleString()
    got = Counter((r["doc_id"], r["text"], r["source"], r["n_chars"]) for r in clean.collect())
    want = [(1, "write to [EMAIL] now"), (2, "nothing here"), (2, "nothing here"), (3, ""), (None, "[EMAIL]")]
    assert got == Counter((i, t, f"s{(i or 0) % 3}", len(t)) for i, t in want)


def test_sources_are_mixed_by_whole_documents(spark):
    rng = random.Random(4)
    docs = documents(spark, [(i, prose(rng, rng.randint(5, 40))) for i in range(600)])
    rows = docs.collect()
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    taken = Counter(mixed.collect())
    assert set(taken) <= set(rows) and max(taken.values()) == 2
    words = Counter()
    for row, n in taken.items():
        words[row["source"]] += n * len(row["text"].split())
    total = sum(len(r["text"].split()) for r in rows)
    # Weights of 3, 1 and 2: the first source stops at twice its size, the others share the rest.
    first = 2 * sum(len(r["text"].split()) for r in rows if r["source"] == "s0")
    want = {"s0": first, "s1": (1.5 * total - first) / 3, "s2": (1.5 * total - first) * 2 / 3}
    assert words == pytest.approx(want, rel=0.02)


def test_texts_are_encoded_like_the_library(spark, odd_docs, odd_texts, tokenizer_dir):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(tokenizer_dir, "piece_bpe_32k.model"))
    got = corpus_pipeline.encode_pieces(spark, odd_docs, "")
    assert got.count() == len(odd_texts) + 1
    ids = {r["doc_id"]: list(r["ids"]) for r in got.collect()}
    assert ids == {i: [*library.encode(t or ""), library.eos_id()] for i, t in enumerate(odd_texts)}


def test_no_documents_pass_through(spark, tmp_path):
    none = documents(spark, [(1, "x")]).limit(0)
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, str(tmp_path)).count() == 0
