"""Quality rules as a short-circuit cascade.

A rule looks at a few measures of a text and may reject it. Documents pass the
rules one after another, and each rule only measures those that all rules
before it kept. For independent rules the least work comes from the order of
rejections per cost, so both are first estimated on a sample of the documents.
The order changes the work, not which documents stay.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintage.llm.texts import coded, read_table, slices

Measure = Callable[[pa.Array], np.ndarray]      # a whole number for every text

WINDOW = 5      # words in a window that may repeat


class Texts:
    """A column of texts whose measures are worked out when asked for, and only for the rows asked for.

    Words are runs of anything but ASCII white space. Null texts are empty.
    """

    def __init__(self, texts: pa.Array):
        self.texts = texts.fill_null("")
        self.known: dict[Measure, tuple[np.ndarray, np.ndarray]] = {}

    def measure(self, measure: Measure, rows: np.ndarray) -> np.ndarray:
        values, done = self.known.setdefault(measure, (np.zeros(len(self.texts), np.int64), np.zeros(len(self.texts), bool)))
        new = rows[~done[rows]]
        if len(new):
            whole = len(new) == len(self.texts)
            values[new] = measure(self.texts if whole else self.texts.take(pa.array(new)))
            done[new] = True
        return values[rows]


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The text of each word, its code, and the distinct words by code."""
    offsets, codes, distinct = coded(pc.ascii_split_whitespace(texts))
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    filled = pc.not_equal(distinct, "").to_numpy(zero_copy_only=False)[codes]     # white space at the ends leaves empty words
    return owner[filled], codes[filled], distinct


def n_words(texts: pa.Array) -> np.ndarray:
    return np.bincount(_words(texts)[0], minlength=len(texts))


def word_chars(texts: pa.Array) -> np.ndarray:
    """Characters in words."""
    return pc.utf8_length(pc.replace_substring_regex(texts, r"[ \t-\r]+", "")).to_numpy()


def n_symbols(texts: pa.Array) -> np.ndarray:
    """Characters that prose rarely has: ``# * $ % & | < >``."""
    return pc.count_substring_regex(texts, r"[#*$%&|<>]").to_numpy()


def n_marks(texts: pa.Array) -> np.ndarray:
    """ASCII digits and punctuation."""
    return pc.count_substring_regex(texts, r"[!-@\[-`{-~]").to_numpy()


def n_stutters(texts: pa.Array) -> np.ndarray:
    """Words that equal the word before them."""
    owner, codes, _ = _words(texts)
    same = (owner[1:] == owner[:-1]) & (codes[1:] == codes[:-1])
    return np.bincount(owner[1:][same], minlength=len(texts))


def _lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The text of each line that has a word, and a number that equal lines share."""
    offsets, codes, distinct = coded(pc.split_pattern(texts, "\n"))
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    filled = pc.match_substring_regex(distinct, r"[^ \t-\r]").to_numpy(zero_copy_only=False)[codes]
    return owner[filled], codes[filled]


def n_lines(texts: pa.Array) -> np.ndarray:
    """Lines with a word."""
    return np.bincount(_lines(texts)[0], minlength=len(texts))


def n_dup_lines(texts: pa.Array) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    owner, codes = _lines(texts)
    first = np.unique(owner * (codes.max(initial=0) + 1) + codes, return_index=True)[1]
    return np.bincount(owner, minlength=len(texts)) - np.bincount(owner[first], minlength=len(texts))


def n_repeat_words(texts: pa.Array) -> np.ndarray:
    """Words inside windows of ``WINDOW`` words that a text has twice or more, the first included."""
    owner, codes, _ = _words(texts)
    size = int(codes.max(initial=0)) + 1
    n = max(0, len(codes) - WINDOW + 1)
    starts = np.flatnonzero(owner[:n] == owner[WINDOW - 1:])
    keys = owner[starts] * size + codes[starts]
    # Windows are told apart word by word; those that differ from all others drop out on the way.
    for i in range(1, WINDOW):
        keys, counts = np.unique(keys * size + codes[starts + i], return_inverse=True, return_counts=True)[1:]
        again = counts[keys] > 1
        starts, keys = starts[again], keys[again]
    inside = np.zeros(len(codes), bool)
    for i in range(WINDOW):
        inside[starts + i] = True
    return np.bincount(owner[inside], minlength=len(texts))


@dataclass(frozen=True)
class Rule:
    """``rejects`` gets the values of ``measures``, as arrays, and says which texts to drop."""

    name: str
    measures: tuple[Measure, ...]
    rejects: Callable[..., np.ndarray]


# The least a text must be to stay.
BASE_RULES = (
    Rule("few words", (n_words,), lambda words: words < 10),
    Rule("repeated passages", (n_repeat_words, n_words), lambda repeated, words: 100 * repeated > 20 * words),
)
RULES = BASE_RULES + (
    Rule("word length", (word_chars, n_words), lambda chars, words: (chars < 2 * words) | (chars > 20 * words)),
    Rule("symbols", (n_symbols, n_words), lambda symbols, words: 10 * symbols > words),
    Rule("few letters", (n_marks, word_chars), lambda marks, chars: 10 * marks > 6 * chars),
    Rule("stutter", (n_stutters, n_words), lambda stutters, words: 5 * stutters > words),
    Rule("repeated lines", (n_dup_lines, n_lines), lambda repeated, lines: 2 * repeated > lines),
)


def passed(texts: Texts, rules: Sequence[Rule]) -> np.ndarray:
    """Which texts all rules keep."""
    rows = np.arange(len(texts.texts))
    for rule in rules:
        if len(rows):
            rows = rows[~rule.rejects(*(texts.measure(m, rows) for m in rule.measures))]
    kept = np.zeros(len(texts.texts), bool)
    kept[rows] = True
    return kept


def best_order(docs: DataFrame, rules: Sequence[Rule], text: str = "text", share: float = 0.01) -> list[Rule]:
    """The rules by rejections per second, the greatest first, as found on a random ``share`` of the documents.

    A rule's cost is that of all its measures. Rules that reject nothing come
    last, the cheapest first; an empty sample leaves the given order.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((2, len(rules)))
        for batch in slices(batches, 0):
            for i, rule in enumerate(rules):
                texts, start = Texts(batch.column(0)), time.perf_counter()
                found[0, i] += batch.num_rows - passed(texts, [rule]).sum()
                found[1, i] += time.perf_counter() - start
        yield pa.RecordBatch.from_arrays([pa.array(range(len(rules))), *map(pa.array, found)], ["rule", "rejected", "seconds"])

    sample = docs.select(F.col(text).cast("string").alias("text")).sample(share, seed=1)
    found = sample.mapInArrow(run, "rule long, rejected double, seconds double").groupBy("rule").sum("rejected", "seconds").collect()
    gain = {r[0]: (-r[1] / max(r[2], 1e-9), r[2]) for r in found}
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: gain.get(i, (0.0, 0.0)))]


def apply_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, report: Sequence[Measure] = (), key: str = "doc_id",
                text: str = "text") -> DataFrame:
    """Which documents all rules keep: ``key``, ``kept``, and the measures in ``report``,
    each in a column of its name.

    One row per input row, repeated rows and null keys included. A null or
    empty text has no words. Other columns are ignored, whatever their names.
    Reported measures are worked out for every document, so they save nothing
    of the work that rejected documents would otherwise be spared.
    """
    ordered = best_order(docs, rules, text)
    names = [m.__name__ for m in report]
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, every = Texts(batch.column(1)), np.arange(batch.num_rows)
            kept = passed(texts, ordered)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept), *(pa.array(texts.measure(m, every)) for m in report)], [key, "kept", *names])

    return docs.select(key, F.col(text).cast("string").alias("text")).mapInArrow(
        run, ", ".join([f"`{key}` {kind}", "kept boolean", *(f"{n} long" for n in names)]))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document, and whether it passes the base rules and all rules."""
    report = [n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words]
    found = apply_rules(read_table(spark, data_dir, "documents"), report=report)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return found.select("doc_id", *(m.__name__ for m in report), failed.alias("base_failed"), "kept")
