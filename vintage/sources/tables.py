"""Readers for the stored input tables, always with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vintage import schemas
from vintage.session import configure


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table of ``data_dir`` with its declared schema.

    Also applies the session settings the jobs depend on.
    """
    configure(spark)
    return spark.read.schema(schemas.BY_NAME[name]).parquet(table_path(data_dir, name))


def rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fx_rates")


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fx_transactions")


def accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accounts")


def currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "currencies")


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "events")
