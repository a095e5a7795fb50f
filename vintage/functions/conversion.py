"""Join functions: what to emit for a probe and its (nullable) matched version.

A join function maps ``(probe, match)`` to an output row.  It is called for
every probe, matched or not; a null result drops the probe.  Functions here
take and return Spark ``Column`` expressions, so they run inside generated
JVM code on tables and on streams alike.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JoinFunction = Callable[[Callable[[str], Column], Column], Column]


def converted_amount(amount: Column, match: Column, rate_field: str = "rate") -> Column:
    """Amount in the base currency: ``rate * amount`` with a match, else unchanged.

    With a match, a null rate or amount gives null; zero and negative rates
    are used as given.  Without a match the amount passes through untouched.
    """
    return F.when(match.isNotNull(), match[rate_field] * amount).otherwise(amount)


def apply_join_function(joined: DataFrame, fn: JoinFunction, match: str = "match",
                        drop_nulls: bool = True) -> DataFrame:
    """Apply ``fn(probe, match)`` to every row of an as-of join result.

    ``probe`` is a getter for the probe's columns and ``match`` the nullable
    matched-version struct.  ``fn`` returns a struct ``Column``; its fields
    become the output columns.  Rows whose result is null are dropped when
    ``drop_nulls`` is set, which lets a function act as a filter on the pair
    without ever falling back to an older version.
    """
    def probe(name: str) -> Column:
        return F.col(f"`{name}`")

    out = joined.select(fn(probe, F.col(match)).alias("__result"))
    if drop_nulls:
        out = out.where(F.col("__result").isNotNull())
    return out.select("__result.*")


def currency_conversion(probe: Callable[[str], Column], match: Column) -> Column:
    """Keep the transaction's id and time; express the amount in the base currency."""
    return F.struct(probe("id").alias("id"), probe("timestamp").alias("timestamp"),
                    converted_amount(probe("amount"), match).alias("amount"))


def positive_rate_conversion(probe: Callable[[str], Column], match: Column) -> Column:
    """Convert only usable pairs: a match with a rate above zero and an amount.

    Anything else yields no result, so the transaction is dropped.
    """
    usable = match.isNotNull() & (match["rate"] > 0) & probe("amount").isNotNull()
    return F.when(usable, F.struct(probe("id").alias("id"),
                                   probe("timestamp").alias("timestamp"),
                                   (match["rate"] * probe("amount")).alias("amount")))


def enriched_record(probe: Callable[[str], Column], match: Column) -> Column:
    """An enriched record: whether a rate matched, the base amount and the rate's age."""
    matched = match.isNotNull()
    return F.struct(
        probe("id").alias("id"),
        probe("currency").alias("currency"),
        matched.alias("matched"),
        F.when(matched, match["rate"] * probe("amount")).alias("amount_base"),
        F.when(matched, probe("timestamp") - match["timestamp"]).alias("rate_age_ms"),
    )
