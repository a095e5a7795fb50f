"""Mixing the sources of a corpus to target weights.

Every source gets a budget of words. Complete epochs, in which each document of
the source is taken once, come first; what is left of the budget is filled by a
weighted sample without replacement (Efraimidis and Spirakis, 2006): every
document draws an exponential key divided by its quality weight, and documents
are taken in the order of their keys until the budget is spent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vintage.llm.texts import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)   # of the sources in the order of their names, over and over


def word_count(text: str | Column) -> Column:
    """Words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def distinct_line_share(text: str | Column) -> Column:
    """Share of a text's lines that are distinct, as a quality weight in (0, 1]."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    return F.size(F.array_distinct(lines)) / F.size(lines)


def source_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to a table of ``source``, ``source_size`` and ``weight`` (above 0).

    The targets share ``share`` times the sum of all sizes by weight. None
    exceeds ``max_epochs`` times its source's size; the excess goes to the
    others by weight.
    """
    cap = F.col("source_size") * max_epochs
    # In the order of cap / weight, the sources that reach their cap come first. The level at
    # which the others share the rest is the largest of those that each beginning leaves.
    before = Window.orderBy(cap / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    levels = sources.select(
        "*", ((F.sum("source_size").over(everything) * share - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
              / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))).alias("level"))
    return (levels.select("*", F.max("level").over(everything).alias("highest"))
            .withColumn("target", F.least(cap, F.col("weight") * F.col("highest")).cast("double"))
            .drop("level", "highest"))


def mix_plan(docs: DataFrame, share: float = 1.5, max_epochs: int = 2, weights: tuple[float, ...] = WEIGHTS,
             quality: Column | None = None, seed: int = 17, key: str = "doc_id", text: str = "text",
             source: str = "source") -> DataFrame:
    """How much of each document the mix takes.

    Returns one row per input row: ``key``, ``size`` (words), ``source_size``,
    ``target`` (its source's budget), ``taken`` (words, repeats counted) and
    ``copies`` (whole documents nearest to that). The document at which a
    budget ends is taken in part, so each source meets its target.

    Null sources are one source, the last in order. Documents without words
    take part with size 0 and are copied in complete epochs only. ``quality``
    is a positive column of ``docs``; by default the share of distinct lines.
    Keys are drawn from a hash of ``key`` and ``seed``, so reruns agree; rows
    that repeat a key draw the same and are taken one after the other.
    """
    quality = distinct_line_share(F.col(text)) if quality is None else quality
    drawn = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 11) + 0.5) / float(1 << 53)
    rows = docs.select(F.col(key).alias("id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
                       (-F.log(drawn) / quality).alias("draw")).checkpoint()
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), nth % len(weights) + 1))
    targets = source_targets(weighed, share, max_epochs)

    # Prefix sums in the order of (source, draw): ranges of rows are summed apart, so that a
    # source of any size is spread over many tasks.
    ranged = (rows.repartitionByRange("source", "draw", "id")
              .withColumn("range", F.spark_partition_id()).checkpoint())
    inside = Window.partitionBy("source", "range").orderBy("draw", "id").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("source", "range").agg(F.sum("size").alias("n"))
               .select(F.col("source").alias("s"), F.col("range").alias("r"),
                       F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset")))
    offsets = offsets.join(targets.withColumnRenamed("source", "t"), F.col("s").eqNullSafe(F.col("t"))).drop("t")
    summed = ranged.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round(F.col("target") - F.col("epochs") * F.col("source_size"))
    extra = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("offset") - F.col("before"))).cast("long")
    return (summed.join(offsets, F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r")))
            .withColumn("epochs", epochs).withColumn("extra", extra)
            .select(F.col("id").alias(key), "size", "source_size", "target",
                    (F.col("epochs") * F.col("size") + F.col("extra")).alias("taken"),
                    (F.col("epochs") + F.when((F.col("size") > 0) & (2 * F.col("extra") >= F.col("size")), 1)
                     .otherwise(0)).cast("int").alias("copies")))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents: 150 % of their words, no source taken more than twice."""
    return mix_plan(read_table(spark, data_dir, "documents")).drop("copies")
