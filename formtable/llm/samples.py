"""Samples of bounded size for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_per_group(rows: DataFrame, group: str, id_col: str, most: int) -> DataFrame:
    """At most ``most`` ``(id_col, group)`` of each group, the same ones on every run.

    They are those with the least hashes. The size of a group tells about where the
    last of them lies, so only some twice ``most`` rows of a group are compared.
    """
    known = rows.select(id_col, group).dropna()
    sizes = known.groupBy(group).agg(F.count(F.lit(1)).alias("_rows"))
    place = F.xxhash64(id_col) / F.lit(2.0**64) + 0.5  # from 0 to 1
    low = known.join(sizes, group).where(place * F.col("_rows") <= 2 * most)
    order = Window.partitionBy(group).orderBy(F.xxhash64(id_col), id_col)
    return low.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= most).select(id_col, group)
