"""Durable intermediate tables and gapless numbering that no single task has to hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formtable.session import new_work_dir


def stored(df: DataFrame, purpose: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    Later steps start from the files, so a lost executor costs a re-read and
    never a re-run of what led here. ``compression`` is Parquet's, by default the session's.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, group: list[str], order: list[Column | str], name: str,
             purpose: str) -> DataFrame:
    """Add ``name`` = 0, 1, ... within each group, in ``order``.

    Rows are range-partitioned and sorted, so that a group with a large share of
    all rows spans many tasks. A row's number is its place in its partition plus
    what earlier partitions hold of its group. Null group values form one group.
    Groups must be few enough for a table of them to reach every task.
    """
    placed = stored(df.repartitionByRange(*group, *order)
                    .sortWithinPartitions(*group, *order)
                    .withColumn("_part", F.spark_partition_id())
                    .withColumn("_at", F.monotonically_increasing_id()), purpose)
    held = placed.groupBy("_part", *group).agg(F.min("_at").alias("_first"),
                                               F.count(F.lit(1)).alias("_rows"))
    before = (Window.partitionBy(*group).orderBy("_part")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = held.select(
        F.col("_part").alias("_p"), *[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)],
        (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_offset"))
    same = [placed["_part"] == offsets["_p"]]
    same += [placed[g].eqNullSafe(offsets[f"_g{i}"]) for i, g in enumerate(group)]
    # Sorted ranges: the offsets have at most one row per partition and one per group boundary.
    return (placed.join(F.broadcast(offsets), same)
            .select(*df.columns, (F.col("_at") + F.col("_offset")).alias(name)))
