"""Ranked lexical search: many queries against all documents by blocked matrix products.

Documents are first reduced to their counts of the queries' terms. Queries are
then dealt into tiles, each with its own small vocabulary, and documents into
tiles of a few hundred. The impacts of a tile of documents on a vocabulary form
a dense matrix, as do the queries' term weights, and one BLAS product scores
every document of the tile for every query. All numbers are whole, and the
vocabulary is cut so that no sum in float64 reaches 2**53, so scores are exact.
A tile leaves the best documents of each query, ties included.

The score of a document for a query is the sum over their common terms of
weight * impact, a form of BM25 in integers:

    weight = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))
    impact = 10**9 * tf div (1000 * tf + 8 * m),   m = 10 + 90 * n * N div L

with N documents that have a term, L terms in all documents together, n terms in
this one, and df documents with the term.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vintage.llm.texts import read_table, slices

QUERY_CHARS = 4_000_000     # text of the queries that go through the documents together
TILE_QUERIES = 32           # queries with a common vocabulary
TILE_TERMS = 4_096          # terms of a vocabulary multiplied at once
TILE_DOCS = 512             # documents of one dense matrix
LARGEST_IMPACT = 1_000_000

# Terms are runs of digits, letters and anything beyond ASCII; only A-Z become lower case.
_TERM_BYTES = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(128)).lower() + bytes(range(128, 256))


def terms(text: bytes) -> list[bytes]:
    """The terms of a text in UTF-8, in order."""
    return text.translate(_TERM_BYTES).split()


def _counted(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document with a term: ``id``, ``n``, the ``terms`` of the vocabulary it holds and their counts ``tfs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, sizes, held, tfs, ends = [], [], [], [], [0]
            for i, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                words = terms(text or b"")
                if not words:
                    continue
                counts = Counter(words)
                common = [w for w in counts if w in vocabulary]
                ids.append(i)
                sizes.append(len(words))
                held += [vocabulary[w] for w in common]
                tfs += [counts[w] for w in common]
                ends.append(len(held))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (held, tfs)]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), *lists], ["id", "n", "terms", "tfs"])

    return docs.mapInArrow(run, "id long, n long, terms array<int>, tfs array<int>")


def _totals(counted: DataFrame, size: int) -> tuple[int, int, np.ndarray]:
    """Documents, their terms in all, and per term of the vocabulary the documents that hold it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size + 2, np.int64)
        for batch in batches:
            found[:size] += np.bincount(batch.column(2).flatten().to_numpy(), minlength=size)
            found[size:] += batch.num_rows, batch.column(1).to_numpy().sum()
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(found[some])], ["place", "total"])

    out = np.zeros(size + 2, np.int64)
    for r in counted.mapInArrow(run, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).collect():
        out[r["place"]] = r["total"]
    return int(out[size]), int(out[size + 1]), out[:size]


class QueryTile:
    """Some queries, the terms they use, and their best documents so far."""

    def __init__(self, numbers: list[int], queries: list[list[int]], weights: np.ndarray, k: int):
        self.numbers, self.k = np.array(numbers), k
        self.terms = np.unique(np.concatenate([queries[i] for i in numbers]).astype(np.int64))
        self.weights = np.zeros((len(self.terms), len(numbers)))
        for column, i in enumerate(numbers):
            at = np.searchsorted(self.terms, queries[i])
            self.weights[at, column] = weights[queries[i]]
        self.least = np.ones(len(numbers), np.int64)        # a document needs this score to be among the best
        self.best = np.zeros((3, 0), np.int64)              # column of the query, score, document

    def _scores(self, rows: np.ndarray, held: np.ndarray, impacts: np.ndarray, n_docs: int) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.terms, held), len(self.terms) - 1)
        mine = self.terms[at] == held
        rows, at, impacts = rows[mine], at[mine], impacts[mine]
        width = int(min(TILE_TERMS, 2 ** 53 // (LARGEST_IMPACT * max(1, self.weights.max(initial=0)))))
        scores = np.zeros((n_docs, self.weights.shape[1]), np.int64)
        for start in range(0, len(self.terms), width):      # each partial sum stays below 2**53
            part = self.weights[start:start + width]
            here = (at >= start) & (at < start + width)
            dense = np.zeros((n_docs, len(part)))
            dense[rows[here], at[here] - start] = impacts[here]
            scores += (dense @ part).astype(np.int64)
        return scores

    def add(self, ids: np.ndarray, rows: np.ndarray, held: np.ndarray, impacts: np.ndarray) -> None:
        """Score a tile of documents; ``rows``, ``held`` and ``impacts`` are its nonzero entries."""
        scores = self._scores(rows, held, impacts, len(ids))
        if len(ids) > self.k:
            self.least = np.maximum(self.least, np.partition(scores, len(ids) - self.k, axis=0)[len(ids) - self.k])
        doc, query = np.nonzero(scores >= self.least)       # equal scores stay until ids decide
        found = np.concatenate([self.best, np.stack([query, scores[doc, query], ids[doc]])], axis=1)
        found = found[:, np.lexsort((found[2], -found[1], found[0]))]
        starts = np.searchsorted(found[0], np.arange(len(self.numbers) + 1))
        place = np.arange(found.shape[1]) - starts[found[0]]
        self.best = found[:, place < self.k]
        last = self.best[:, np.flatnonzero(place[place < self.k] == self.k - 1)]
        self.least[last[0]] = last[1]


def _ranked(docs: DataFrame, queries: list[tuple[int | None, set[bytes]]], k: int) -> DataFrame:
    """The best documents for queries that fit one pass: ``query`` (its number), ``doc_id``, ``score``."""
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*(q[1] for q in queries))))}
    asked = [sorted(vocabulary[t] for t in q[1]) for q in queries]
    counted = _counted(docs, vocabulary).checkpoint()
    n_docs, n_terms, df = _totals(counted, len(vocabulary))
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for d in df.tolist()], np.int64)
    # Queries with common terms side by side give smaller vocabularies.
    order = sorted((i for i, q in enumerate(asked) if q), key=lambda i: asked[i])
    dealt = [order[i:i + TILE_QUERIES] for i in range(0, len(order), TILE_QUERIES)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = [QueryTile(numbers, asked, weights, k) for numbers in dealt]
        for batch in batches:
            for start in range(0, batch.num_rows, TILE_DOCS):
                part = batch.slice(start, TILE_DOCS)
                sizes = part.column(1).to_pylist()
                spans = np.diff(part.column(2).offsets.to_numpy())
                rows = np.repeat(np.arange(len(spans)), spans)
                held, tfs = (part.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
                m = np.array([10 + 90 * n * n_docs // n_terms for n in sizes], np.int64)
                impacts = 1_000_000_000 * tfs // (1000 * tfs + 8 * m[rows])
                for tile in tiles:
                    tile.add(part.column(0).to_numpy(), rows, held, impacts)
        for tile in tiles:
            query, score, doc = tile.best
            yield pa.RecordBatch.from_arrays([pa.array(tile.numbers[query]), pa.array(doc), pa.array(score)], ["query", "doc_id", "score"])

    return counted.mapInArrow(run, "query long, doc_id long, score long")


def search(queries: DataFrame, docs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for every query text.

    ``queries`` and ``docs`` have ``id`` (long) and ``text``. Returns
    ``query_id``, ``rank`` (from 1), ``doc_id``, ``score``: documents with a
    score above 0, the highest first, ties to the smaller id.

    A null or empty text has no terms: such a query finds nothing, and such a
    document is not found and does not count. Queries that repeat an id are one
    query with the terms of all of them. Rows of documents that repeat an id are
    documents of their own. Rows with a null id are left out on both sides.

    Queries pass through the documents in groups of about ``QUERY_CHARS`` of
    text, whose terms every task holds.
    """
    asked, docs = (df.select(F.col("id").cast("long").alias("id"), F.col("text").cast("string").alias("text")).where("id is not null")
                   for df in (queries, docs))
    groups = 1 + (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_CHARS
    found = None
    for group in range(groups):
        own: dict[int, set[bytes]] = {}
        for r in asked.where(F.pmod(F.xxhash64("id"), F.lit(groups)) == group).collect():
            own.setdefault(r["id"], set()).update(terms((r["text"] or "").encode()))
        ids = docs.sparkSession.createDataFrame(list(enumerate(own)), "query long, query_id long")
        part = _ranked(docs, list(own.items()), k).join(F.broadcast(ids), "query").drop("query")     # one row per query of the group
        found = part if found is None else found.union(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "doc_id", "score"))


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for the text of every benchmark item."""
    items = read_table(spark, data_dir, "benchmark").select(F.col("item_id").alias("id"), "text")
    docs = read_table(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    return search(items, docs).withColumnRenamed("query_id", "item_id")
