"""Fingerprints and next rows against plain Python."""

import random

import pytest

from tests.llm.conftest import prose
from vintage.llm import neighbours, winnowing


@pytest.mark.parametrize("run", [4, neighbours.RUN])
def test_every_row_gets_the_next_one(spark, monkeypatch, run):
    """Ids over the whole 64-bit range, most close together and some far away."""
    monkeypatch.setattr(neighbours, "RUN", run)
    rng = random.Random(run)
    ids = [*range(50), 2 ** 60, -2 ** 63, 2 ** 63 - 1, *(rng.randrange(-2 ** 63, 2 ** 63) for _ in range(50)), *range(10 ** 9, 10 ** 9 + 50)]
    rng.shuffle(ids)
    rows = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string").repartition(3)
    got = {r["doc_id"]: r["next_text"] for r in neighbours.with_next(rows, ["text"]).collect()}
    ordered = sorted(ids)
    assert got == {i: f"t{j}" for i, j in zip(ordered, ordered[1:] + ordered[:1])}


def test_few_and_no_rows(spark):
    rows = spark.createDataFrame([(1, "a"), (2 ** 60, "b"), (2, "c")], "doc_id long, text string")
    got = {r["doc_id"]: r["next_text"] for r in neighbours.with_next(rows, ["text"]).collect()}
    assert got == {1: "c", 2: "b", 2 ** 60: "a"}
    assert [r["next_text"] for r in neighbours.with_next(rows.where("doc_id = 1"), ["text"]).collect()] == ["a"]
    assert neighbours.with_next(rows.limit(0), ["text"]).count() == 0


def test_fingerprints_keep_the_rightmost_least_hash_of_every_window(spark, odd_texts):
    """The hashes themselves come from fingerprints with windows of one, which keep every gram."""
    rng = random.Random(3)
    texts = [t for t in odd_texts if len(t or "") < 3000] + [" ".join(rng.choice("abc") for _ in range(n)) for n in (5, 40, 300)]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    every, kept = winnowing.fingerprint(df["text"], window=1), winnowing.fingerprint(df["text"])
    rows = df.select("id", every.alias("every"), kept.alias("kept"), winnowing.positions(kept).alias("at")).collect()
    for r in rows:
        hashes = [e >> 24 for e in r["every"]]
        want = []
        for end in range(1, len(hashes) + 1):
            start = max(0, end - winnowing.WINDOW)
            least = min(hashes[start:end])
            place = max(i for i in range(start, end) if hashes[i] == least)
            if place not in want:
                want.append(place)
        assert r["at"] == want and [e >> 24 for e in r["kept"]] == [hashes[i] for i in want]


def test_likeness(spark):
    rng = random.Random(5)
    text = prose(rng, 300)
    rows = spark.createDataFrame([(text, text), (text, f"{text} {prose(rng, 15)}"), (text, prose(rng, 300)), (None, ""), ("a", None)], "a string, b string")
    prints = [winnowing.fingerprint(rows[c]) for c in ("a", "b")]
    same, near, other, empty, one = (r[0] for r in rows.select(winnowing.likeness(*prints)).collect())
    assert (same, empty, one) == (1.0, 1.0, 0.0) and 0.8 < near < 1 and other < 0.1
