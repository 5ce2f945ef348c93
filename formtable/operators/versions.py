"""Reduce delivered match versions to the current state of each match.

The provider may deliver a match several times (pre-match, in-play, final),
and transport may deliver one version twice. The current state is the version
with the greatest ``last_updated``; equal versions are identical, so repeats
collapse. Arrival time does not matter: an old version that lands late never
replaces a newer one.

Planned as a per-key top-1 window: Spark inserts a partial ``WindowGroupLimit``
before the shuffle, so each map task forwards one row per match it holds and
repeats never cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """Keep, per key, the first row by ``order`` (a list of sort columns)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("__pick", F.row_number().over(w))
            .where(F.col("__pick") == 1).drop("__pick"))


def current_versions(fixtures: DataFrame) -> DataFrame:
    """One row per ``match_id``: the version with the greatest ``last_updated``."""
    return latest_per_key(fixtures, ["match_id"], [F.col("last_updated").desc()])


def distinct_versions(fixtures: DataFrame) -> DataFrame:
    """One row per (match_id, last_updated): exact repeats collapsed.

    Rows equal on that pair are byte-for-byte copies, so any one of them is the
    row; picking by key avoids comparing the large columns.
    """
    return latest_per_key(fixtures, ["match_id", "last_updated"], [F.col("ingested_at").asc()])
