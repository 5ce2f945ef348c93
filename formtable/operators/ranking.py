"""Top-k reports with a position column.

A global ``orderBy().limit(k)`` is planned as ``TakeOrderedAndProject``: each
task keeps its own best k and only those reach the final merge, so the full
table is never sorted. The position is numbered over the k rows kept. Per-group
top-k uses a row-number window cut, which Spark limits on the map side.
Ranking every row (not only the best k) avoids a global window, which would
put the whole table in one task; ``rank_descending`` uses a distributed
running sum instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formtable.session import checkpointed


def top_k(df: DataFrame, order: list, k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (a total order), numbered 1..k."""
    kept = df.orderBy(*order).limit(k)
    return kept.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, keys: list[str], order: list, k: int,
                    name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= F.lit(k))


def rank_descending(df: DataFrame, value_col: str, name: str = "rank") -> DataFrame:
    """Add ``name``: 1 + the number of rows whose ``value_col`` is strictly greater.

    The same numbers as ``rank()`` over ``value_col`` descending (ties share a
    rank, the next rank skips), computed without a global window. Rows are
    counted per distinct value with partial aggregation, so a value held by a
    large share of rows costs one partial row per task. The distinct values
    are sorted descending with range partitioning and checkpointed; a tiny
    table of per-partition totals gives the rows ahead of each partition, and a
    running sum inside each partition covers the rest. Rows join back by value,
    which adaptive execution splits when one value holds many rows. Rows with a
    null value get a null rank.
    """
    per_value = df.where(F.col(value_col).isNotNull()).groupBy(value_col).agg(
        F.count(F.lit(1)).alias("__n"))
    tagged = checkpointed(per_value.orderBy(F.col(value_col).desc())
                          .withColumn("__part", F.spark_partition_id()))
    part_total = tagged.groupBy("__part").agg(F.sum("__n").alias("__pn"))
    earlier = part_total.select("__part", F.coalesce(F.sum("__pn").over(
        Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("__before"))
    within = tagged.withColumn("__within", F.coalesce(F.sum("__n").over(
        Window.partitionBy("__part").orderBy(F.col(value_col).desc()).rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    ranks = within.join(earlier, "__part").select(
        value_col, (F.col("__before") + F.col("__within") + 1).cast("bigint").alias(name))
    return df.join(ranks, value_col, "left").select(*df.columns, name)
