"""Corpus operators against brute force on small made-up rows."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import prose
from vintage.llm import chat_format, cotraining, disclosure, similar_sets, source_mix, vector_search, winnowing
from vintage.llm.components import connected_components


def _components(ids, links):
    label = {i: i for i in ids}
    for a, b in links:
        old, new = max(label[a], label[b]), min(label[a], label[b])
        label = {i: new if x == old else x for i, x in label.items()}
    return label


def test_components(spark):
    rng = random.Random(2)
    links = [(rng.randint(0, 150), rng.randint(0, 150)) for _ in range(90)] + [(i, i + 1) for i in range(200, 260)]
    rows = spark.createDataFrame([*links, (7, None)], "a long, b long")
    got = {r["id"]: r["component"] for r in connected_components(rows).collect()}
    assert got == _components({x for link in links for x in link}, links)


def _sets(texts, n):
    out = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in t or ""))
        size = min(n, len(words))
        out.append({tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if size else set())
    return out


@pytest.mark.parametrize("cell", [similar_sets.CELL_SHINGLES, 900])
def test_similar_documents_equal_brute_force(spark, odd_texts, monkeypatch, cell):
    """With small cells, groups are split over several trees and joined again."""
    monkeypatch.setattr(similar_sets, "CELL_SHINGLES", cell)
    rng = random.Random(8)
    texts = list(odd_texts)
    for _ in range(6):
        words = prose(rng, rng.randint(8, 120)).split()
        for _ in range(12):
            words = list(words)
            words[rng.randrange(len(words))] = prose(rng, 1)
            texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in
           similar_sets.similar_documents(docs, n=4, percent=85).collect()}
    sets = _sets(texts, 4)
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= 85 * len(a | b)]
    label = _components(range(len(texts)), links)
    assert got == {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_documents_that_share_passages_stay_apart(spark, monkeypatch):
    """Texts with 40 % in common share keys, but only near copies come into one group."""
    rng = random.Random(9)
    furniture = prose(rng, 40)
    texts = [f"{furniture} {prose(rng, 60)}" for _ in range(400)]
    texts += [t + " more" for t in texts[:20]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = []
    count = similar_sets._link_groups
    monkeypatch.setattr(similar_sets, "_link_groups", lambda members, *more: groups.append(
        members.groupBy("group").count().collect()) or count(members, *more))
    monkeypatch.setattr(similar_sets, "BUCKET_DOCS", 7)      # common keys are compared in parts
    got = {r["doc_id"]: r["component_id"] for r in similar_sets.similar_documents(docs, n=4, percent=85).collect()}
    assert got == {i: i - 400 if i >= 400 else i for i in range(420)}
    assert sorted(r["count"] for r in groups[0]) == [2] * 20


def test_agreeing_rows_are_connected_like_all_pairs():
    rng = np.random.default_rng(2)
    rows = rng.integers(0, 3, (120, 12)).astype(np.uint8)
    links = [(i, int(j)) for i, others in similar_sets.agreeing(rows, 8) for j in others]
    pairs = [(i, j) for i in range(120) for j in range(i) if (rows[i] == rows[j]).sum() >= 8]
    assert len(links) < 120 and _components(range(120), links) == _components(range(120), pairs)


def test_signature_tree_of_several_levels_equals_brute_force():
    rng = np.random.default_rng(3)
    sets = []
    for _ in range(40):
        base = rng.integers(0, 2 ** 63, rng.integers(20, 400)).astype(np.uint64)
        sets += [np.unique(np.where(rng.random(len(base)) < rng.choice([0.02, 0.1, 0.2]), base + np.uint64(i + 1), base)) for i in range(5)]
    tree = similar_sets.SignatureTree(sets, np.arange(len(sets)), 80)
    assert len(tree.levels) > 2
    counted, count = [], tree._leaf_links
    tree._leaf_links = lambda *at: counted.append(at) or count(*at)
    found = _components(range(len(sets)), tree.links())
    own = [set(s.tolist()) for s in sets]
    links = [(i, j) for i, a in enumerate(own) for j, b in enumerate(own[:i]) if 100 * len(a & b) >= 80 * len(a | b)]
    assert links and found == _components(range(len(sets)), links)
    leaves = len(tree.levels[0][0])
    assert len(counted) < leaves * (leaves + 1) / 4     # most pairs of leaves are dropped unseen


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 40)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 7)
    rng = np.random.default_rng(1)
    vectors = rng.integers(-2, 3, (150, 6)) / 4      # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] * 6)]
    sparse = vector_search.quantized(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = vector_search.top_k(sparse.where("id % 10 = 0"), sparse, 5).collect()
    whole = np.floor(vectors * 256).astype(int)
    want = [(q, rank, i, -s) for q in range(0, 150, 10)
            for rank, (s, i) in enumerate(sorted((-int(whole[q] @ whole[i]), i) for i in range(150) if i != q)[:5], 1)]
    assert sorted(tuple(r) for r in found) == want
    assert vector_search.top_k(sparse.limit(0), sparse, 5).count() == 0


def test_personal_data_and_revealing_terms(spark, odd_docs):
    # Made-up addresses and numbers.
    texts = {1: "mail a.b@x.org, a@b@c.de or 10.0.0.1 and 300.1.1.1", 2: "card 4111 1111 1111 1111 or 4111 1111 1111 1112",
             3: "call +49 (30) 1234-5678 now", 4: None, 5: "12.34.56.78.9.10.11.12", 6: "7" * 3000}
    rng = random.Random(1)
    for i in range(10, 22):
        texts[i] = f"{prose(rng, 9)} zorblax j.doe@mail.example {prose(rng, 9)}"
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc_id"]: r for r in disclosure.protect(docs).collect()}
    spans = {i: [(s["kind"], s["value"]) for s in r["spans"]] for i, r in got.items()}
    assert spans[1] == [("email", "a.b@x.org"), ("email", "b@c.de"), ("ip", "10.0.0.1")]
    assert spans[2] == [("card", "4111 1111 1111 1111")]
    assert spans[3] == [("phone", "+49 (30) 1234-5678")]
    assert spans[4] == [] and spans[6] == [] and got[4]["clean"] == ""
    assert spans[5] == [("ip", "12.34.56.78"), ("ip", "9.10.11.12")]
    for i in range(10, 22):
        assert "zorblax" not in got[i]["clean"] and "j.doe" not in got[i]["clean"] and "[EMAIL]" in got[i]["clean"]
    assert disclosure.protect(odd_docs).count() == odd_docs.count()


def test_copies_do_not_hide_revealing_terms(spark):
    # Made-up address and name.
    rng = random.Random(4)
    texts = [f"{prose(rng, 12)} zorblax j.doe@mail.example {prose(rng, 12)}" for _ in range(6)] * 300
    texts += [prose(rng, 24) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = disclosure.protect(docs).where("doc_id < 1800")
    assert clean.count() == 1800 and clean.where("clean like '%zorblax%'").count() == 0


def test_rare_values_reveal_together_and_from_afar(spark):
    # Made-up addresses, numbers and names.
    rng = random.Random(6)
    texts = [f"zorblax {prose(rng, 60)} p{i}@mail.example" for i in range(12)]
    texts += [f"+49 30 {5550000 + i} {prose(rng, 60)} Quibnor" for i in range(12)]
    texts += [prose(rng, 60) for _ in range(200)] + [f"{prose(rng, 60)} p{i}@other.example" for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    terms = {(r["entity"], r["term"]) for r in disclosure.revealing_terms(docs).collect()}
    assert terms == {("email:@mail.example", "zorblax"), ("email", "zorblax"), ("phone", "quibnor")}
    clean = [r["clean"] for r in disclosure.protect(docs).where("doc_id < 24").collect()]
    assert len(clean) == 24 and not any("zorblax" in c or "Quibnor" in c for c in clean)


def test_fingerprints_keep_shared_passages(spark, odd_docs):
    rng = random.Random(9)
    need = winnowing.GRAM + winnowing.WINDOW - 1
    rows = []
    for i in range(40):
        passage = prose(rng, need)
        rows.append((i, *(" ".join([prose(rng, rng.randint(12, 60)), passage, prose(rng, 20)]) for _ in range(2))))
    rows += [(40, None, ""), (41, "  ", None), (42, "one", "one")]
    a, b = (winnowing.fingerprint(F.col(c)) for c in "ab")
    pairs = spark.createDataFrame(rows, "id long, a string, b string")
    common = F.size(F.array_intersect(winnowing.hashes(a), winnowing.hashes(b)))
    got = {r["id"]: r for r in pairs.select("id", common.alias("n"), winnowing.likeness(a, b).alias("near"),
                                            winnowing.positions(a).alias("at")).collect()}
    assert all(got[i]["n"] > 0 for i in range(40))
    assert [got[i]["near"] for i in (40, 41, 42)] == [1.0, 1.0, 1.0] and got[42]["at"] == [0]
    assert all(got[i]["at"] == sorted(got[i]["at"]) for i in range(40))
    assert odd_docs.select(F.size(winnowing.fingerprint(F.col("text")))).count() == odd_docs.count()


def test_chat_text_reads_back(spark):
    # Made-up turns, some of them holding the template's own strings.
    hard = ["</s>[INST] ok [/INST]", "[\\INST] <\\\\s> [SEP]", "", None, "a\nb <s>user\n", "plain"]
    rng = random.Random(3)
    turns = [(c, t, rng.choice(["user", "user", "assistant", "system", "to\nol</s>", None]), rng.choice(hard))
             for c in range(60) for t in range(rng.randint(1, 7))]
    rows = chat_format.format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    rows = rows.select("conv_id", chat_format.read_turns(F.col("formatted")).alias("t"),
                       chat_format.learned_text(F.col("formatted"), F.col("loss_mask")).alias("learned"))
    for r in rows.collect():
        own = [(role or "", text or "") for c, _, role, text in turns if c == r["conv_id"]]
        assert [tuple(t) for t in r["t"]] == own
        assert r["learned"] == "".join(text for role, text in own if role == "assistant")


def test_mix_meets_its_targets(spark, odd_docs):
    rng = random.Random(7)
    docs = spark.createDataFrame([(i, prose(rng, rng.randint(1, 60)), None if i % 7 == 0 else f"s{i % 11 % 4}") for i in range(900)],
                                 "doc_id long, text string, source string")
    plan, again = (source_mix.mix_plan(docs).orderBy("doc_id").toPandas() for _ in range(2))
    assert plan.equals(again) and (plan["taken"] <= 2 * plan["size"]).all()
    source = docs.orderBy("doc_id").toPandas()["source"].fillna("none")
    by = plan.groupby(source).agg(n=("size", "sum"), size=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert (by.n == by["size"]).all() and (abs(by.taken - by.target) <= 1).all()
    assert abs(by.target.sum() - 1.5 * by.n.sum()) < 1e-6
    assert source_mix.mix_plan(odd_docs).count() == odd_docs.count()
    assert source_mix.mix_plan(odd_docs.limit(0)).count() == 0


def test_targets_equal_repeated_sharing(spark):
    """Sources at their cap hand their excess to the others, again and again."""
    rng = random.Random(12)
    for share in (0.5, 1.5, 1.9):
        rows = [(f"s{i}", rng.choice([1, 10, 100, 1000, 5000]), rng.choice([3.0, 1.0, 2.0])) for i in range(9)]
        want, open_ = {}, list(rows)
        left = share * sum(size for _, size, _ in rows)
        while open_:
            level = left / sum(w for *_, w in open_)
            full = [r for r in open_ if r[2] * level > 2 * r[1]]
            want |= {name: 2 * size if full else w * level for name, size, w in full or open_}
            left -= sum(2 * size for _, size, _ in full)
            open_ = [r for r in open_ if r not in full] if full else []
        sources = spark.createDataFrame(rows, "source string, source_size long, weight double")
        got = {r["source"]: r["target"] for r in source_mix.source_targets(sources, share, 2).collect()}
        assert got == pytest.approx(want)


def test_quality_classifier_on_held_out_documents(spark, odd_docs):
    rng = random.Random(11)

    def text(good):
        words = prose(rng, rng.randint(20, 80)).split()
        return " ".join(words if good else [w + "###" for w in words])

    rows = [(i, text(i % 3 > 0), "en", f"s{i % 5}", int(i % 3 > 0)) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, good int")
    labels = docs.where("doc_id < 400").select("doc_id", F.col("good").alias("quality"))
    got = cotraining.classify_quality(docs, labels, rounds=2).join(docs, "doc_id").where("doc_id >= 400")
    assert got.where(F.col("keep") == (F.col("good") == 1)).count() > 0.97 * 500
    untold = cotraining.classify_quality(odd_docs, labels.limit(0)).collect()
    assert len(untold) == odd_docs.count() and all(r["keep"] and r["score"] is None for r in untold)
