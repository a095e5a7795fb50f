"""Arrival-order watermarks over a stored log, to measure how late rows arrive.

A stream with a bounded-disorder watermark of ``delay`` holds, after each
row, the greatest event time seen so far minus ``delay``.  Replaying a
stored log in arrival order, a row is *late* when its event time is below
the watermark left by the rows strictly before it.

The running maximum is computed as a parallel prefix scan: rows are
windowed per arrival bucket, and the maximum of all earlier buckets comes
from a small table with one row per bucket.  No task ever holds the whole
log.  Copies of a row share its position (``order`` values), so a copy
never counts as having arrived before its twin.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def arrival_watermarks(log: DataFrame, *, time: str, order: Sequence[str], delay: int,
                       bucket_width: int, bucket_col: str = "arrival") -> DataFrame:
    """Add ``watermark`` (or null before the first timed row) and ``lateness``.

    ``order`` names the columns giving arrival order (for example arrival,
    then delivery offset); ``bucket_col`` must be the first of them, so that
    buckets follow arrival order.  ``lateness`` is ``watermark - time`` for
    late rows and null otherwise.
    """
    order = list(order)
    if order[0] != bucket_col:
        raise ValueError("the bucket column must lead the arrival order")
    w = int(bucket_width)
    b = F.floor((F.col(bucket_col) - F.pmod(bucket_col, F.lit(w))) / F.lit(w)).cast("long")
    # One shuffle on the bucket serves every window below: hash partitioning
    # on the bucket alone also clusters the finer (bucket, position) groups.
    rows = log.withColumn("__wm_b", b).repartition("__wm_b")

    # Only one row per position feeds the running maximum, and it sorts last
    # within its position, so no row sees a copy of itself as earlier.
    pos = Window.partitionBy("__wm_b", *order)
    first_in_pos = Window.partitionBy("__wm_b", *order).orderBy(F.col(time).desc_nulls_last())
    rows = (rows.withColumn("__wm_pos_max", F.max(time).over(pos))
            .withColumn("__wm_lead", F.row_number().over(first_in_pos) == 1))
    scan = (Window.partitionBy("__wm_b").orderBy(*order, "__wm_lead")
            .rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("__wm_prev",
                           F.max(F.when(F.col("__wm_lead"), F.col("__wm_pos_max"))).over(scan))

    per_bucket = rows.groupBy("__wm_b").agg(F.max(time).alias("__wm_bmax"))
    carry = per_bucket.select(
        "__wm_b",
        F.max("__wm_bmax").over(Window.orderBy("__wm_b")
                                .rowsBetween(Window.unboundedPreceding, -1)).alias("__wm_carry"))
    rows = rows.join(carry, "__wm_b", "left")
    wm = F.greatest("__wm_prev", "__wm_carry") - F.lit(int(delay))
    late = F.col(time).isNotNull() & (F.col(time) < wm)
    return rows.select(*log.columns, "__wm_b", wm.alias("watermark"),
                       F.when(late, wm - F.col(time)).alias("lateness"))
