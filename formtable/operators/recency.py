"""Number a team's matches from the newest, and keep the latest N.

The cut ``row_number() <= N`` over a per-team window is planned by Spark as a
partial ``WindowGroupLimit`` before the shuffle and a final one after it, so a
team with a very large history sends at most N rows per map task across the
network. Keep N a literal small integer for that rewrite to apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formtable.session import checkpointed


def literal_order():
    """The legacy report's order: date text newest first, then match id.

    Two versions of one match can share their date text (a pre-match version and
    the final one); the newer version, by ``last_updated``, ranks first so the
    numbering is deterministic. Rows still tied are identical copies.
    """
    return [F.col("utc_date").desc_nulls_last(), F.col("match_id").desc(),
            F.col("last_updated").desc_nulls_last()]


def kickoff_order():
    """Parsed kick-off newest first, undated last, then the higher match id."""
    return [F.col("kickoff").desc_nulls_last(), F.col("match_id").desc()]


def number_recent(df: DataFrame, keys: list[str], order: list, name: str = "recency") -> DataFrame:
    """Add ``name`` = 1, 2, ... per key, newest first by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def latest_n(df: DataFrame, keys: list[str], order: list, n: int, name: str = "recency") -> DataFrame:
    """Rows ranked ``n`` or better per key (with their rank in ``name``)."""
    if n < 1:
        raise ValueError("n must be at least 1")
    return number_recent(df, keys, order, name).where(F.col(name) <= F.lit(n))


def number_recent_spread(df: DataFrame, keys: list[str], order: list,
                         name: str = "recency") -> DataFrame:
    """``number_recent`` without sending a whole group to one task.

    Rows are sorted globally by (keys, order) with range partitioning, so a
    group holding a large share of the rows is split over many tasks. Each row
    gets its partition id and a position that increases within the partition;
    a small table of (key, partition) counts gives each partition's offset
    within its group, and the number is offset plus the row's place in the
    partition. The tagged rows are checkpointed once (into the session's
    checkpoint folder) so both uses see the same partitions and positions.
    Null keys are grouped together, as in a window.
    """
    key_cols = [F.col(k).asc_nulls_first() for k in keys]
    tagged = checkpointed(df.orderBy(*key_cols, *order)
                          .withColumn("__part", F.spark_partition_id())
                          .withColumn("__pos", F.monotonically_increasing_id()))
    counts = tagged.groupBy(*keys, "__part").agg(
        F.count(F.lit(1)).alias("__n"), F.min("__pos").alias("__first"))
    before = Window.partitionBy(*keys).orderBy("__part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    o = offsets.select(*[F.col(k).alias(f"__k_{k}") for k in keys],
                       F.col("__part").alias("__k_part"), "__offset", "__first")
    cond = [tagged[k].eqNullSafe(o[f"__k_{k}"]) for k in keys] + \
        [tagged["__part"] == o["__k_part"]]
    joined = tagged.join(o, cond)
    number = (F.col("__offset") + F.col("__pos") - F.col("__first") + 1).cast("int")
    return joined.select(*df.columns, number.alias(name))
