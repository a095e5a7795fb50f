"""Each row beside the next one in the order of its id, without sorting a table in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RUN = 4_096             # rows in one run of successive ids, about
MOST_RUNS = 1 << 14


def _run_of(value: Column, borders: Column) -> Column:
    """How many of the ascending ``borders`` are at most ``value``, by halving steps."""
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(MOST_RUNS.bit_length()))))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(borders, at + step - 1) <= value, at + step).otherwise(at))


def with_next(rows: DataFrame, columns: list[str], key: str = "doc_id") -> DataFrame:
    """Add ``next_<column>`` of the row with the next larger ``key``, a long; after the last comes the first.

    Keys may lie anywhere, close together or far apart: they are cut into runs
    of about equal numbers of rows, at most ``MOST_RUNS``, by approximate
    quantiles. The first row of each run also goes to the run before it, so only
    the runs' heads are put in order as a whole. Rows of equal key follow each
    other in any order. Keys must not be null. A single row is its own next.
    """
    n = rows.count()
    shares = min(MOST_RUNS, -(-n // RUN))
    borders: list[int] = []
    if shares > 1:
        borders = sorted(set(rows.agg(F.percentile_approx(key, [i / shares for i in range(1, shares)], 10 * MOST_RUNS)).first()[0]))
    # As one string, so that the plan has one constant, not thousands.
    run = _run_of(F.col(key), F.from_json(F.lit(str(borders)), "array<bigint>"))
    heads = rows.groupBy(run.alias("run")).agg(F.min(key).alias(key))
    order = Window.orderBy("run")       # one row per run
    last = F.max("run").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    heads = heads.select(key, F.coalesce(F.lag("run").over(order), last).alias("run"), F.lag("run").over(order).isNull().alias("wraps"))
    own = rows.select("*", run.alias("run"), F.lit(False).alias("wraps"), F.lit(False).alias("extra"))
    extra = rows.join(F.broadcast(heads), key).withColumn("extra", F.lit(True)).dropDuplicates([key])     # at most one row per run
    inside = Window.partitionBy("run").orderBy("wraps", key, "extra")
    return (own.unionByName(extra).select("*", *(F.lead(c).over(inside).alias(f"next_{c}") for c in columns))
            .where(~F.col("extra")).drop("run", "wraps", "extra"))
