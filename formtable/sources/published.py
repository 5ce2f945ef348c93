"""Tables that readers can use while a job replaces them.

Versions take turns in two folders. A new one is written to the folder that no reader
uses, and then noted as ready. A job that stops midway leaves the old version standing.
A DataFrame stays readable until the second publication after it was made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formtable.sources.latest_table import read_table


def _version(spark: SparkSession, path: str) -> int:
    """Number of the last version that is ready, or 0."""
    ready = read_table(spark, f"{path}/ready")
    return (ready.agg(F.max("version")).first()[0] or 0) if ready is not None else 0


def publish(rows: DataFrame, path: str) -> str:
    """Make ``rows`` the current version of the table at ``path``; returns the version's own folder."""
    spark = rows.sparkSession
    version = _version(spark, path) + 1
    folder = f"{path}/{version % 2}"
    rows.write.mode("overwrite").parquet(folder)
    spark.range(version, version + 1, 1, 1).withColumnRenamed("id", "version").write.mode("append").parquet(f"{path}/ready")
    return folder


def read_published(spark: SparkSession, path: str) -> DataFrame | None:
    """The current version, or None before the first one."""
    version = _version(spark, path)
    return spark.read.parquet(f"{path}/{version % 2}") if version else None
