"""Raise an alert once a competition has gone too long without a usable fetch.

Fetches are read as a stream in the order in which they were requested. The latest request of
any competition is the clock, so a competition that falls silent gets its alert while others
are fetched. What is known of each competition is stored with every micro-batch, and the next
one starts from there; a micro-batch that is run again leaves the same alerts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formtable.plans.feeds import TTL_DAYS, usable_fetches
from formtable.session import new_work_dir
from formtable.sources.latest_table import read_table
from formtable.streaming.jobs import run_batches, stream_table, write_batch_part

KEY = "competition_id"
STATE = f"{KEY} long, last_ok_at timestamp, last_ok_fetch_id long, alerted boolean, clock timestamp"
ALERT_COLUMNS = [KEY, "stale_since", "last_ok_fetch_id"]


def follow_outages(known: DataFrame, fetches: DataFrame, days: int) -> tuple[DataFrame, DataFrame]:
    """New alerts, and what is known afterwards.

    ``known`` has a row per competition seen before (see ``STATE``): its last usable fetch, and
    whether the outage after it has raised its alert. ``fetches(competition_id, requested_at,
    fetch_id, usable)`` are later attempts.
    """
    clock = fetches.select(F.col("requested_at").alias("clock")).union(known.select("clock")).agg(F.max("clock")).first()[0]
    now, patience = F.lit(clock).cast("timestamp"), F.make_dt_interval(F.lit(days))
    # One row for each time of a usable fetch, and one, without a fetch, for a first attempt before any.
    usable = fetches.where("usable").groupBy(KEY, F.col("requested_at").alias("at")).agg(F.max("fetch_id").alias("fetch_id"))
    first = fetches.groupBy(KEY).agg(F.min("requested_at").alias("at")).join(known.select(KEY), KEY, "left_anti")
    first = first.join(usable.select(KEY, "at"), [KEY, "at"], "left_anti")
    times = (usable.unionByName(first, allowMissingColumns=True).withColumn("alerted", F.lit(False))
             .unionByName(known.select(KEY, F.col("last_ok_at").alias("at"), F.col("last_ok_fetch_id").alias("fetch_id"), "alerted")))
    # A competition without any usable fetch has been stale from its first attempt on.
    since = F.when(F.col("fetch_id").isNull(), F.col("at")).otherwise(F.col("at") + patience)
    order = Window.partitionBy(KEY).orderBy(F.col("at").asc_nulls_first(), "fetch_id")
    times = times.withColumns({"since": since, "next": F.lead("at").over(order)})
    stale = (F.col("since") <= now) & (F.col("next").isNull() | (F.col("since") < F.col("next")))
    alerts = times.where(stale & ~F.col("alerted")).select(KEY, F.col("since").alias("stale_since"), F.col("fetch_id").alias("last_ok_fetch_id"))
    after = times.where("next is null").select(
        KEY, F.when(F.col("fetch_id").isNotNull(), F.col("at")).alias("last_ok_at"), F.col("fetch_id").alias("last_ok_fetch_id"),
        (F.col("alerted") | stale).alias("alerted"), now.alias("clock"))
    return alerts, after


def run_staleness_alerts(stream: DataFrame, store: str, days: int = TTL_DAYS) -> str:
    """Follow a stream of fetch rows and store each alert as soon as it is due; returns where they are."""
    state, alerts = f"{store}/state", f"{store}/alerts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stored = read_table(spark, state)
        known = spark.createDataFrame([], STATE) if stored is None else stored.where(F.col("batch_id") == batch_id - 1).drop("batch_id")
        seen = usable_fetches(batch).select(KEY, "requested_at", "fetch_id", "usable")
        new, after = follow_outages(known, seen, days)
        write_batch_part(new, alerts, batch_id)
        write_batch_part(after, state, batch_id)

    run_batches(stream, handle, f"{store}/_checkpoint")
    return alerts


def stream_staleness_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All alerts raised while the fetch attempts are read."""
    store = new_work_dir(spark, "staleness-alerts")
    return spark.read.parquet(run_staleness_alerts(stream_table(spark, tables_dir, "feed_fetches"), store)).select(*ALERT_COLUMNS)
