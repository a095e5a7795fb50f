"""Quality classifier trained on two views of a document.

One classifier reads the content (which words, by ending and shape), the other
the page's metadata (source, language, length and layout). Over some rounds
each labels the documents it is sure of for the other one to learn from
(co-training; Blum and Mitchell, 1998). Held-out labels then calibrate and
combine the two, and every document gets a score.

All documents, labelled or not, are scored in every round. What the driver
fits on is bounded: about ``max_labelled`` labelled rows, drawn by a hash, and ``exchanged`` rows for
each view, class and round.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vintage.llm.texts import coded, read_table, slices

CONTENT = 256       # buckets of word endings and shapes
PAGE = 48           # layout figures, then buckets of language and source
_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))
_DIGIT = bytes(range(48, 58))
_SIGNS = bytes(c for c in range(33, 127) if not chr(c).isalnum())


def _word_bucket(word: str) -> int:
    shape = "A" if word.isupper() and len(word) > 1 else "a" if word.isalpha() else "#"
    return xxhash.xxh32_intdigest(shape + word[-2:].lower()) % CONTENT


def _page_figures(raw: bytes, n_words: int, n_distinct: int) -> list[float]:
    size = max(1, len(raw))
    lines = raw.split(b"\n")
    shares = [1 - len(raw.translate(None, chars)) / size for chars in (_UPPER, _LOWER, _DIGIT, _SIGNS)]
    return [np.log1p(size) / 10, np.log1p(len(lines)) / 5, np.log1p(size / len(lines)) / 10, len(set(lines)) / len(lines),
            n_distinct / max(1, n_words), n_distinct / max(1, n_words) ** 0.8, size / max(1, n_words) / 10, *shares]


def features(docs: DataFrame) -> DataFrame:
    """Both views of ``id``, ``text``, ``lang``, ``source``: ``id`` and ``view``, a row of 32-bit floats packed small."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column(1).fill_null("")
            offsets, codes, words = coded(pc.split_pattern(pc.replace_substring(texts, "\n", " "), " "))
            rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
            buckets = np.fromiter(map(_word_bucket, words.to_pylist()), np.int64, len(words))[codes]
            counts = np.bincount(rows * CONTENT + buckets, minlength=len(texts) * CONTENT).reshape(-1, CONTENT)
            shares = np.sqrt(counts / np.maximum(1, counts.sum(axis=1, keepdims=True)))
            distinct = np.bincount(np.unique(rows * len(words) + codes) // max(1, len(words)), minlength=len(texts))
            page = np.zeros((len(texts), PAGE))
            for row, raw, n, m, lang, source in zip(page, texts.cast(pa.binary()).to_pylist(), np.diff(offsets).tolist(),
                                                    distinct.tolist(), *(batch.column(i).to_pylist() for i in (2, 3))):
                figures = _page_figures(raw, n, m)
                row[:len(figures)] = figures
                row[16 + xxhash.xxh32_intdigest(lang or "") % 8] = row[24 + xxhash.xxh32_intdigest(source or "") % 24] = 0.3
            view = np.hstack([shares, page]).astype(np.float16)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([v.tobytes() for v in view], pa.binary())],
                                             ["id", "view"])

    rows = docs.select("id", *(F.col(c).cast("string").alias(c) for c in ("text", "lang", "source")))
    return rows.mapInArrow(run, rows.select("id").schema.add("view", "binary"))


def _matrix(views: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(views), np.float16).reshape(-1, CONTENT + PAGE).astype(np.float64)


def _fit(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, the intercept last, by Newton's method."""
    x = np.hstack([x, np.ones((len(x), 1))])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(penalty), x.T @ (p - y) + penalty * w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _logits(x: np.ndarray, content: np.ndarray, page: np.ndarray) -> np.ndarray:
    """Log-odds of a good document under either view, one column each."""
    return np.stack([x[:, :CONTENT] @ content[:-1] + content[-1], x[:, CONTENT:] @ page[:-1] + page[-1]], axis=1)


def _scored(rows: DataFrame, content: np.ndarray, page: np.ndarray) -> DataFrame:
    """Add the log-odds of both views to a table of views."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            z = _logits(_matrix(batch.column(1).to_pylist()), content, page)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(z[:, 0]), pa.array(z[:, 1])],
                                             ["id", "view", "content", "page"])

    return rows.mapInArrow(run, rows.select("*").schema.add("content", "double").add("page", "double"))


def _first_draws(told: DataFrame, wanted: int) -> Column:
    """Condition for about ``4 * wanted`` rows of each view and class of ``told``, or all if there are fewer.

    Draws are spread evenly over 64 bits, so a threshold finds the smallest
    without bringing the rows together.
    """
    drawn = F.lit(False)
    for r in told.groupBy("by", "good").agg(F.count("draw").alias("n")).collect():
        most = int(min(1.0, 4 * wanted / r["n"]) * (1 << 64)) - (1 << 63) - 1
        drawn |= (F.col("by") == r["by"]) & (F.col("good") == r["good"]) & (F.col("draw") <= most)
    return drawn


def classify_quality(docs: DataFrame, labels: DataFrame, rounds: int = 3, max_labelled: int = 8_000,
                     exchanged: int = 500, sure: float = 0.98, keep_good: float = 0.995, key: str = "doc_id") -> DataFrame:
    """Score every document of ``docs`` (``key``, ``text``, ``lang``, ``source``).

    ``labels`` has ``key`` and ``quality`` (1 good, 0 bad; null: no label).
    Returns one row per input row: ``key``, ``score`` (calibrated probability
    that it is good), ``content_score`` and ``page_score`` (log-odds of either
    view) and ``keep``. The cut is 0.5, or lower where more than
    ``1 - keep_good`` of the good held-out documents would fall below it.

    Null texts, languages and sources count as empty. Repeated rows each get
    the same score. With no labels, or with one class only, nothing can be
    learned: scores are null and every document is kept.
    """
    rows = features(docs.withColumn("id", F.col(key)).select("id", "text", "lang", "source")).checkpoint()
    known = labels.where(F.col("quality").isNotNull()).select(F.col(key).alias("id"), F.col("quality").cast("int").alias("good"))
    part = int(min(1.0, max_labelled / max(1, known.count())) * (1 << 30))
    drawn = known.dropDuplicates(["id"]).where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < part)
    sample = rows.join(F.broadcast(drawn), "id").groupBy("id", "good").agg(F.min("view").alias("view")).collect()
    good = np.array([r["good"] for r in sample], np.float64)
    held = np.array([zlib.crc32(r["view"]) % 4 == 0 for r in sample], bool)     # copies stay on one side
    if min((good[part] == c).sum() for part in (held, ~held) for c in (0, 1)) == 0:
        return rows.select(F.col("id").alias(key), *(F.lit(None).cast("double").alias(c) for c in (
            "score", "content_score", "page_score")), F.lit(True).alias("keep"))
    x = _matrix([r["view"] for r in sample])
    lessons = [(x[~held], good[~held]), (x[~held], good[~held])]    # what the content and the page view learn from
    limit = float(np.log(sure / (1 - sure)))

    def fit() -> tuple[np.ndarray, np.ndarray]:
        return _fit(lessons[0][0][:, :CONTENT], lessons[0][1]), _fit(lessons[1][0][:, CONTENT:], lessons[1][1])

    for turn in range(rounds):
        sure_of = F.explode(F.array(*(F.struct(F.lit(i).alias("by"), F.col(c).alias("z")) for i, c in enumerate(("content", "page")))))
        told = (_scored(rows, *fit()).select("id", "view", sure_of.alias("v"))
                .select("id", "view", "v.by", (F.col("v.z") > 0).alias("good"), F.xxhash64("id", F.lit(turn)).alias("draw"))
                .where(F.abs("v.z") >= limit))
        # Labelled documents are left out of the few drawn, so that the views of all others need not travel.
        first = _first_draws(told.join(known, "id", "left_anti"), exchanged)
        few = (told.where(first).groupBy("by", "good", "draw").agg(F.min("id").alias("id"), F.min("view").alias("view"))
               .join(known, "id", "left_anti"))
        order = Window.partitionBy("by", "good").orderBy("draw")
        picked = few.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= exchanged).collect()
        for by in (0, 1):
            own = [r for r in picked if r["by"] == by]
            if own:
                old_x, old_y = lessons[1 - by]
                lessons[1 - by] = (np.vstack([old_x, _matrix([r["view"] for r in own])]),
                                   np.concatenate([old_y, [float(r["good"]) for r in own]]))
    content, page = fit()
    z = _logits(x[held], content, page)
    combine = _fit(z, good[held], ridge=0.1)
    p = 1 / (1 + np.exp(-(z @ combine[:-1] + combine[-1])))
    cut = min(0.5, float(np.quantile(p[good[held] == 1], 1 - keep_good)))
    odds = F.col("content") * float(combine[0]) + F.col("page") * float(combine[1]) + float(combine[2])
    return (_scored(rows, content, page).withColumn("score", 1 / (1 + F.exp(-odds)))
            .select(F.col("id").alias(key), "score", F.col("content").alias("content_score"),
                    F.col("page").alias("page_score"), (F.col("score") >= cut).alias("keep")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return classify_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
