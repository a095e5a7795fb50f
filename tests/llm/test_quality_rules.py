"""The cascade of quality rules against plain measures."""

import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa

from tests.llm.conftest import prose
from vintage.llm.quality_rules import (RULES, Rule, Texts, apply_rules, best_order, n_dup_lines, n_lines, n_marks, n_repeat_words,
                                       n_stutters, n_symbols, n_words, passed, word_chars)

MEASURES = [n_words, word_chars, n_symbols, n_marks, n_stutters, n_lines, n_dup_lines, n_repeat_words]

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _plain(text):
    text = text or ""
    words = WORD.findall(text)
    windows = list(zip(*(words[i:] for i in range(5))))
    counts = Counter(windows)
    inside = {i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_marks": len(re.findall(r"[!-@\[-`{-~]", text)), "n_stutters": sum(a == b for a, b in zip(words, words[1:])),
            "n_lines": len(lines), "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(inside)}


def _texts(odd_texts):
    rng = random.Random(4)
    parts = [prose(rng, 6) for _ in range(5)]
    joined = ["".join(rng.choice(parts) + rng.choice([" ", "\n", "\n\n", "\t"]) for _ in range(rng.randint(1, 9))) for _ in range(60)]
    return odd_texts + joined + ["a b c d e a b c d e", "a b c d", "a a a a a a a", "\n\nx\n \nx\n", "<a> & b | # 50 % $"]


def test_measures_and_verdicts(spark, odd_texts):
    texts = _texts(odd_texts)
    rows = [(i, t, False, 0) for i, t in enumerate(texts)] + [(None, texts[-1], False, 0), (3, texts[3], False, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept boolean, n_words int").repartition(3)
    found = apply_rules(docs, report=MEASURES).collect()
    assert len(found) == len(rows)
    for r in found:
        want = _plain(texts[-1 if r["doc_id"] is None else r["doc_id"]])
        assert {m: r[m] for m in want} == want
        assert r["kept"] == (not any(rule.rejects(*(np.array([want[m.__name__]]) for m in rule.measures))[0] for rule in RULES))
    assert apply_rules(docs.limit(0)).count() == 0


def test_a_rule_measures_only_what_earlier_rules_kept():
    seen = []

    def slow(texts):
        seen.extend(texts.to_pylist())
        return np.zeros(len(texts), int)

    rules = [Rule("short", (n_words,), lambda n: n < 2), Rule("slow", (slow,), lambda x: x > 0)]
    kept = passed(Texts(pa.array(["a", "b c", None, "d e f"])), rules)
    assert kept.tolist() == [False, True, False, True] and seen == ["b c", "d e f"]


def test_cheap_rules_that_reject_much_come_first(spark):
    def idle(texts):
        time.sleep(0.02)
        return np.zeros(len(texts), int)

    rules = [Rule("dear", (idle, n_words), lambda _, n: n < 3), Rule("never", (n_words,), lambda n: n < 0),
             Rule("cheap", (n_words,), lambda n: n < 3)]
    docs = spark.createDataFrame([("one two",), ("one two three four",)] * 50, "text string").coalesce(1)
    assert [r.name for r in best_order(docs, rules, share=0.99)] == ["cheap", "dear", "never"]
    assert best_order(docs.limit(0), rules) == rules
