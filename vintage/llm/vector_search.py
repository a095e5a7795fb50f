"""Exact top-k search by inner product, term at a time.

Rows are sparse: a list of terms with integer weights. Candidates are dealt
into blocks, and each block is turned into postings, one list of (row, weight)
per term. A query walks its own terms and scatters each term's weighted
postings into a dense array of scores, one slot per row of the block; the best
k of the array are picked by partition selection. The picks of all blocks are
merged per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vintage.llm.texts import read_table

BLOCK_ROWS = 16_384     # candidates whose postings one task holds at a time
QUERY_ROWS = 32_768     # queries that meet a block of candidates together; each group reads all candidates


class Postings:
    """Postings of one block of candidate rows."""

    def __init__(self, ids: np.ndarray, terms: list[np.ndarray], weights: list[np.ndarray]):
        order = np.argsort(ids, kind="stable")
        self.ids = ids[order]
        sizes = np.array([len(terms[i]) for i in order], np.int64)
        rows = np.repeat(np.arange(len(order)), sizes)
        term = np.concatenate([terms[i] for i in order])
        by_term = np.argsort(term, kind="stable")
        self.terms, starts = np.unique(term[by_term], return_index=True)
        self.bounds = dict(zip(self.terms.tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(term)])))
        self.rows = rows[by_term]
        self.weights = np.concatenate([weights[i] for i in order])[by_term]

    def top(self, query_id: int, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best ``k`` candidates, ties to the smaller id; never the query itself."""
        scores = np.zeros(len(self.ids), np.int64)
        for term, weight in zip(terms.tolist(), weights.tolist()):
            if weight and (span := self.bounds.get(term)):
                rows = self.rows[span[0]:span[1]]
                if len(rows) == len(scores):     # a term of every row, once each: no scatter needed
                    scores += weight * self.weights[span[0]:span[1]]
                else:
                    scores[rows] += weight * self.weights[span[0]:span[1]]
        others = np.flatnonzero(self.ids != query_id)
        if len(others) > k:
            found = scores[others]
            kth = np.partition(found, len(found) - k)[len(found) - k]
            above, equal = others[found > kth], others[found == kth]
            others = np.concatenate([above, equal[:k - len(above)]])    # ids ascend within a block
        return self.ids[others], scores[others]


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` best candidates of every query.

    Both inputs have ``id`` (long), ``terms`` (array<int>, no term twice) and
    ``weights`` (array<long>). Returns ``query_id``, ``rank`` (from 1),
    ``id``, ``score``; ties go to the smaller id. A candidate with the query's
    own id takes no part, and a query gets fewer rows when there are fewer
    candidates, and none when there are none. Rows with a null id, terms or
    weights are left out. A repeated query row is one query; repeated
    candidate rows count once.

    Every block of queries meets every block of candidates, which is the work
    of an exhaustive search; a query leaves ``k`` rows per block behind.
    """
    rows = [df.select("id", "terms", "weights").dropna().dropDuplicates(["id"]) for df in (queries, candidates)]
    n_blocks = max(1, -(-rows[1].count() // BLOCK_ROWS))
    n_groups = max(1, -(-rows[0].count() // QUERY_ROWS))
    spread = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (n_blocks, n_groups)]
    asked = rows[0].select("*", F.pmod(F.xxhash64("id"), F.lit(n_groups)).cast("int").alias("group"),
                           spread[0].alias("block"))
    offered = rows[1].select("*", F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int").alias("block"),
                             spread[1].alias("group"))

    def search(asked: pd.DataFrame, offered: pd.DataFrame) -> pd.DataFrame:
        found = [np.empty((0, 3), np.int64)]
        if len(asked) and len(offered):
            postings = Postings(offered["id"].to_numpy(), list(offered["terms"]), list(offered["weights"]))
            for query_id, terms, weights in zip(asked["id"], asked["terms"], asked["weights"]):
                ids, scores = postings.top(query_id, terms, weights, k)
                found.append(np.column_stack([np.full(len(ids), query_id), ids, scores]))
        return pd.DataFrame(np.concatenate(found), columns=["query_id", "id", "score"])

    best = (asked.groupBy("block", "group").cogroup(offered.groupBy("block", "group"))
            .applyInPandas(search, "query_id long, id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def quantized(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", scale: int = 256) -> DataFrame:
    """Dense vectors as sparse rows of integers, ``floor(scale * x)`` per component.

    Vectors that are null or hold a null, NaN or infinite component are left out.
    """
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return (vectors.where(F.col(vector).isNotNull() & usable)
            .select(F.col(key).cast("long").alias("id"), whole.alias("weights"))
            .select("id", F.transform("weights", lambda _, i: i).alias("terms"), "weights"))


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = 5, query_step: int = 50) -> DataFrame:
    """The ``k`` nearest vectors of every ``query_step``-th embedding, against all embeddings."""
    rows = quantized(read_table(spark, data_dir, "embeddings"))
    found = top_k(rows.where(F.col("id") % query_step == 0), rows, k)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
