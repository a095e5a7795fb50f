"""Counts and sums over the time up to each row, per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sliding_totals(rows: DataFrame, key: str, time: str, value: str, width: int, buckets: int = 1,
                   count: str = "rows", total: str = "total") -> DataFrame:
    """Add, for each row, how many rows its key has in the ``width`` up to its time, and their ``value`` summed.

    The row itself counts, one exactly ``width`` earlier does not, and rows of
    equal key and time get equal answers. ``total`` is null without a non-null
    value. Keys and times must not be null; ``buckets`` must divide ``width``.

    Time is cut into buckets of ``width / buckets``, and no sort sees more than
    two buckets of a key, so a hot key is spread over its buckets. What a row
    needs is the start of its own bucket, the end of the bucket ``width`` ago,
    whose rows also go to this bucket, and the sums of the whole buckets between.
    Nothing is subtracted, so sums lose no precision.

    One bucket leaves none between. More of them spread a hot key further, but
    need a table with a row per key and bucket, about as large as ``rows`` where
    most keys have few rows.
    """
    if width % buckets:
        raise ValueError("buckets must divide width")
    names = rows.columns
    rows = rows.withColumn("__b", F.floor(F.col(time) / (width // buckets)))
    bucket = Window.partitionBy(key, "__b")
    # Both frames only grow. One up to the end of the bucket would be summed anew for each row.
    before = bucket.orderBy(time).rangeBetween(Window.unboundedPreceding, 0)
    after = bucket.orderBy(F.desc("__t")).rangeBetween(Window.unboundedPreceding, -1)

    first = rows.withColumns({"__n": F.count(F.lit(1)).over(before), "__first": F.sum(value).over(before)})
    old = F.col("__old")
    both = first.withColumn("__old", F.explode(F.array(F.lit(False), F.lit(True)))).select(
        key, "__old", (F.col("__b") + F.when(old, buckets).otherwise(0)).alias("__b"), (F.col(time) + F.when(old, width).otherwise(0)).alias("__t"),
        F.when(old, F.col(value)).alias("__v"), *(F.when(~old, F.col(c)).alias(c) for c in [*names, "__n", "__first"] if c != key))
    out = both.withColumns({"__n_last": F.count(F.when(old, 1)).over(after), "__last": F.sum("__v").over(after)}).where(~old)
    counts, sums = [F.col("__n"), F.col("__n_last")], [F.col("__first"), F.col("__last")]
    if buckets > 1:
        whole = rows.groupBy(key, "__b").agg(F.count(F.lit(1)).alias("__n_whole"), F.sum(value).alias("__whole"))
        between = Window.partitionBy(key).orderBy("__b").rangeBetween(1 - buckets, -1)      # one row per key and bucket
        whole = whole.select(key, "__b", *(F.sum(c).over(between).alias(c) for c in ("__n_whole", "__whole")))
        out = out.join(whole, [key, "__b"])
        counts, sums = [*counts, F.coalesce("__n_whole", F.lit(0))], [*sums, F.col("__whole")]
    added = sum((F.coalesce(s, F.lit(0.0)) for s in sums[1:]), F.coalesce(sums[0], F.lit(0.0)))
    return out.select(*names, sum(counts[1:], counts[0]).alias(count), F.when(F.coalesce(*sums).isNotNull(), added).alias(total))
