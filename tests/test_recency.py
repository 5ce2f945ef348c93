"""Numbering within groups: the spread version equals a window, also for a hot group."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from formtable.operators.recency import number_recent_spread


def test_spread_numbering_equals_window_on_hot_key(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    # Made-up rows: a null key holds most of them; the rest are spread thinly.
    rows = [(None if i % 4 else f"k{i % 7}", i % 13, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, d int, id int").repartition(9)
    order = [F.col("d").desc(), F.col("id").desc()]
    got = number_recent_spread(df, ["k"], order, "n")
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("k").orderBy(*order)))
    def rows(d):
        return sorted((r["id"], r["k"] or "", r["d"], r["n"]) for r in d.collect())

    assert rows(got) == rows(want)
    parts = got.where(F.col("k").isNull()).select(F.spark_partition_id()).distinct().count()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert parts > 1
