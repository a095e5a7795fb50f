"""Bring two differently shaped inputs together by one key.

Each side keeps its own columns inside a nullable struct (``left`` or
``right``); the sides are stacked with a shared ``key`` column, so a single
``groupBy(key)`` or keyed stateful operator sees both.  Works unchanged on
batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def keyed_pair(left: DataFrame, right: DataFrame, left_key: Column | str,
               right_key: Column | str, key: str = "key") -> DataFrame:
    """Stack ``left`` and ``right`` as ``(key, left, right)`` with one side null per row."""
    lk = F.col(left_key) if isinstance(left_key, str) else left_key
    rk = F.col(right_key) if isinstance(right_key, str) else right_key
    ls = F.struct(*[F.col(f"`{c}`") for c in left.columns])
    rs = F.struct(*[F.col(f"`{c}`") for c in right.columns])
    ltype, rtype = T.StructType(left.schema.fields), T.StructType(right.schema.fields)
    a = left.select(lk.alias(key), ls.alias("left"), F.lit(None).cast(rtype).alias("right"))
    b = right.select(rk.alias(key), F.lit(None).cast(ltype).alias("left"), rs.alias("right"))
    return a.unionByName(b)


def rows_per_key(paired: DataFrame, key: str = "key") -> DataFrame:
    """Rows each side delivered per key (0 where a side has none); null keys form one group."""
    return paired.groupBy(key).agg(F.count("left").alias("left_rows"),
                                   F.count("right").alias("right_rows"))
