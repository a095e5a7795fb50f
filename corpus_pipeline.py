"""From raw documents to token ids: the stages of a training corpus.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that
the one before it kept. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintage.llm import cotraining, disclosure, pieces, similar_sets, source_mix
from vintage.llm.texts import read_table
from vintage.session import fresh_dir


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is not listed; those without an id stay."""
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    scored = cotraining.classify_quality(docs, read_table(spark, data_dir, "labels"))
    return _without(docs, scored.where(~F.col("keep")))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80 % of its five-word n-grams.

    Rows that repeat an id count as one document. Documents without an id stay.
    """
    groups = similar_sets.similar_documents(docs, n=5, percent=80)
    kept = _without(docs, groups.where("component_id <> doc_id"))
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).union(docs.where("doc_id is null"))


def remove_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data and revealing terms in every text, and count its characters again."""
    others = [c for c in docs.columns if c not in ("text", "n_chars")]
    clean = disclosure.protect(docs.select(F.struct(*others).alias("doc_id"), "text"))
    clean = clean.select("doc_id.*", F.col("clean").alias("text"), F.length("clean").alias("n_chars"))
    return clean.select(*(F.col(f.name).cast(f.dataType) for f in docs.schema))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take whole documents, some twice, so that each source comes near its share of the corpus.

    Rows that repeat an id are each taken as often as that document.
    """
    plan = (source_mix.mix_plan(docs).groupBy(F.col("doc_id").alias("planned"))
            .agg(F.max("copies").alias("copies")).where("copies > 0"))
    plan = plan.select("planned", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    return docs.join(plan, F.col("doc_id").eqNullSafe(F.col("planned"))).select(*(docs[c] for c in docs.columns))


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, an end id last, and the text that they decode to."""
    return pieces.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("personal data", remove_personal_data),
    ("source mix", mix_sources),
    ("SentencePiece codec", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``data_dir``; each stage's result is written before the next."""
    docs = read_table(spark, data_dir, "documents")
    folder = fresh_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{i}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
