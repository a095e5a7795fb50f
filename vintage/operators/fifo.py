"""First in, first out: which earlier receipts each payment uses up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fifo_matches(moves: DataFrame, key: list[str], time: str, order: str, amount: str, bucket_width: int) -> DataFrame:
    """One row per payment and receipt that it draws on, with the amount ``used``.

    ``moves`` has whole amounts: receipts above zero, payments below. By
    ``time``, then ``order``, each payment uses up the oldest unused receipts
    before it, also in part; what they do not cover is never covered later. No
    column may be null, and ``order`` is unique. Returns ``key``, ``payment``
    and ``receipt`` (their ``order`` values), ``received`` (the receipt's
    ``time``) and ``used``. Payments without any cover are absent.

    Receipts of a key lie end to end on a line, and so do the covered parts of
    its payments, so matches are overlaps on that line. Running sums are
    taken per key and bucket of time and carried over from a table with one row
    per bucket; overlaps are found between buckets first, then within each pair
    of them. No task sorts the whole history of a key. What a key receives after
    the bucket of its last payment is left out as soon as that is known.
    """
    x = F.col(amount)
    rows = moves.where(x != 0).select(*key, F.col(time).alias("__t"), F.col(order).alias("__o"), x.alias("__x"),
                                      F.floor(F.col(time) / bucket_width).alias("__b"))
    for c in (*key, "__b"):     # as the joins below ask for, so that all uses of the rows share one shuffle
        rows = rows.where(F.col(c).isNotNull())
    inside = Window.partitionBy(*key, "__b").orderBy("__t", "__o")
    earlier = inside.rowsBetween(Window.unboundedPreceding, -1)
    rows = (rows.withColumn("__sum", F.sum("__x").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("__in", F.sum(F.greatest("__x", F.lit(0))).over(inside.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("__low", F.min("__sum").over(earlier)))
    buckets = rows.groupBy(*key, "__b").agg(F.sum("__x").alias("__s"), F.min("__sum").alias("__l"),
                                            F.sum(F.greatest("__x", F.lit(0))).alias("__r"))
    past = Window.partitionBy(*key).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (buckets.withColumn("__s0", F.coalesce(F.sum("__s").over(past), F.lit(0)))
               .withColumn("__r0", F.coalesce(F.sum("__r").over(past), F.lit(0)))
               .withColumn("__l0", F.least(F.lit(0), F.min(F.col("__s0") + F.col("__l")).over(past)))
               .withColumn("__last", F.max(F.when(F.col("__s") < F.col("__r"), F.col("__b"))).over(Window.partitionBy(*key)))
               .where("__b <= __last"))
    rows = rows.join(buckets.select(*key, "__b", "__s0", "__r0", "__l0"), [*key, "__b"])

    # The sum minus its lowest point so far is what is left of all receipts.
    received = F.col("__r0") + F.col("__in")
    left = F.col("__s0") + F.col("__sum") - F.col("__x") - F.least("__l0", F.col("__s0") + F.col("__low"))
    start = F.when(F.col("__x") > 0, received - F.col("__x")).otherwise(received - left)
    size = F.when(F.col("__x") > 0, F.col("__x")).otherwise(F.least(-F.col("__x"), left))
    spans = (rows.select(*key, "__b", F.struct("__o", "__t").alias("__move"), (F.col("__x") > 0).alias("__receipt"), start.alias("__lo"),
                         (start + size).alias("__hi")).where("__hi > __lo"))

    # Which buckets of payments draw on which buckets of receipts.
    whole = spans.groupBy(*key, "__b", "__receipt").agg(F.min("__lo").alias("__lo"), F.max("__hi").alias("__hi"))
    pairs = (_overlaps(whole, key, "__b").select(*key, F.col("payment").alias("__pb"), F.col("receipt").alias("__rb"),
                                                 F.col("lo").alias("__from"), F.col("hi").alias("__to")))
    meets = (F.col("__lo") < F.col("__to")) & (F.col("__hi") > F.col("__from"))
    sides = F.array(F.struct(F.lit(False).alias("__receipt"), F.col("__pb").alias("__b")),
                    F.struct(F.lit(True).alias("__receipt"), F.col("__rb").alias("__b")))
    cut = (spans.join(pairs.select("*", F.inline(sides)), [*key, "__b", "__receipt"]).where(meets)
           .withColumns({"__lo": F.greatest("__lo", "__from"), "__hi": F.least("__hi", "__to")}))
    return (_overlaps(cut, [*key, "__pb", "__rb"], "__move")
            .groupBy(*key, F.col("payment.__o").alias("payment"), F.col("receipt.__o").alias("receipt"), F.col("receipt.__t").alias("received"))
            .agg(F.sum(F.col("hi") - F.col("lo")).alias("used")))


def _overlaps(spans: DataFrame, group: list[str], name: str) -> DataFrame:
    """Overlaps of payments with receipts within each group; spans of one kind never overlap each other.

    Every start of a span begins a piece of the line that ends at the next
    start; a piece lies in the last receipt and the last payment begun by then.
    """
    line = Window.partitionBy(*group).orderBy("__lo")
    upto = line.rowsBetween(Window.unboundedPreceding, 0)
    span = F.struct(F.col(name).alias("name"), F.col("__hi").alias("hi"))
    pieces = spans.select(*group, "__lo", F.lead("__lo").over(line).alias("__next"),
                          F.last(F.when(~F.col("__receipt"), span), ignorenulls=True).over(upto).alias("__p"),
                          F.last(F.when(F.col("__receipt"), span), ignorenulls=True).over(upto).alias("__r"))
    # Of two spans that start together the first leaves an empty piece. ``least`` skips a null.
    return (pieces.where("__p is not null and __r is not null")
            .select(*group, F.col("__p.name").alias("payment"), F.col("__r.name").alias("receipt"),
                    F.col("__lo").alias("lo"), F.least("__p.hi", "__r.hi", "__next").alias("hi")).where("hi > lo"))
