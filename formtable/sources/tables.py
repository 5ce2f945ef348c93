"""Readers for the flat tables of a data folder.

Each table is one Parquet dataset ``<folder>/<name>.parquet``. Readers return
lazy DataFrames; callers select the columns they use so that the scan reads
only those (``ReadSchema`` in the plan) and filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Lazily read one table of a data folder."""
    return spark.read.parquet(table_path(base_dir, name))


def fixtures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered match versions, one row per delivered version of a match."""
    return read_table(spark, base_dir, "fixtures")


def feed_fetches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fetch attempts of competition feeds, with their raw response bodies."""
    return read_table(spark, base_dir, "feed_fetches")


def teams(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "teams")


def competitions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "competitions")


def areas(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "areas")
