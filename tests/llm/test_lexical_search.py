"""Ranked lexical search against a plain version."""

import math
import random
import re
from collections import Counter

import pytest

from tests.llm.conftest import prose
from vintage.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def _plain(queries, docs, k):
    counts = [(i, Counter(_terms(t))) for i, t in docs if _terms(t)]
    n_docs, n_terms = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(w for _, c in counts for w in c)
    out = []
    for q, asked in queries.items():
        found = []
        for i, c in counts:
            m = 10 + 90 * sum(c.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10 ** 9 * c[w] // (1000 * c[w] + 8 * m))
                        for w in asked if w in c)
            if score > 0:
                found.append((-score, i))
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(found)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("small", [False, True])
def test_search_equals_a_plain_version(spark, odd_docs, odd_texts, monkeypatch, small):
    """With small tiles, queries, vocabularies and documents are each cut into several."""
    if small:
        for name, value in {"TILE_QUERIES": 2, "TILE_TERMS": 3, "TILE_DOCS": 4, "QUERY_CHARS": 700}.items():
            monkeypatch.setattr(lexical_search, name, value)
    rng = random.Random(3)
    docs = [(i, t) for i, t in enumerate(odd_texts)] + [(len(odd_texts) - 1, odd_texts[-1])]
    more = [(100 + i, prose(rng, rng.randint(1, 40))) for i in range(80)]
    more += [(300 + i, more[5][1]) for i in range(30)]       # equal scores
    texts = [prose(rng, rng.randint(1, 30)) for _ in range(9)] + [more[5][1], more[7][1].upper(), "", None, "?!", "the the 12 日本語のテキスト É"]
    rows = [(i, t, 1, 2.0) for i, t in enumerate(texts)] + [(0, more[9][1], 1, 2.0), (None, "the", 1, 2.0)]
    asked = spark.createDataFrame(rows, "id long, text string, rank int, score double")
    every = odd_docs.selectExpr("doc_id as id", "text").union(spark.createDataFrame(more, "id long, text string")).repartition(5)
    queries = {i: set(_terms(t)) for i, t in enumerate(texts)}
    queries[0] |= set(_terms(more[9][1]))
    got = sorted(tuple(r) for r in lexical_search.search(asked, every, 5).collect())
    assert got == _plain(queries, docs + more, 5)


def test_without_documents_or_queries(spark):
    rows = spark.createDataFrame([(1, "some words")], "id long, text string")
    assert lexical_search.search(rows, rows.limit(0)).count() == 0
    assert lexical_search.search(rows.limit(0), rows).count() == 0
    assert lexical_search.search(rows, rows.selectExpr("id", "cast(null as string) as text")).count() == 0
