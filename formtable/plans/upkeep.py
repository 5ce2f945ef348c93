"""Restartable upkeep of the stored current-matches table from landed rows.

Landed match versions are merged in batches of ``ingested_at`` into a table
holding the newest version of each match (``formtable.sources.latest_table``).
After each committed batch its start time is appended to a progress table; the
next run starts again from the last one recorded there, which the idempotent
merge makes safe.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formtable.functions.kickoff import kickoff_month, utc_literal
from formtable.operators.versions import latest_per_key
from formtable.session import new_work_dir
from formtable.sources import tables
from formtable.sources.latest_table import finish_merge, merge_latest, read_latest, read_table, with_parts

BATCH = "batch_number"
SEASON = "season_id"
INITIAL = dt.datetime(1, 1, 1)  # stands for the initial load among the recorded batches
UPSERT_COLUMNS = ["match_id", "last_updated", "status", "winner", "full_time_home",
                  "full_time_away", "ingested_at"]
STORED_COLUMNS = [*UPSERT_COLUMNS, SEASON, "utc_date"]


def newest_first() -> list:
    """Order of match versions, newest first."""
    return [F.col("last_updated").desc()]


def done_batches(spark: SparkSession, progress_path: str) -> list[dt.datetime]:
    """Start times of the batches already committed, in order (a bounded list of dates)."""
    stored = read_table(spark, progress_path)
    if stored is None:
        return []
    return sorted({r[0] for r in stored.select("batch_start").collect()})


def record_batch(spark: SparkSession, progress_path: str, start: dt.datetime) -> None:
    spark.createDataFrame([(start,)], "batch_start timestamp_ntz") \
        .write.mode("append").parquet(progress_path)


def run_upsert(spark: SparkSession, fixtures: DataFrame, store: str, initial_cut: dt.datetime,
               step: dt.timedelta) -> str:
    """Load rows landed before ``initial_cut``, then merge later rows batch by batch.

    Returns the path of the stored current-matches table, which is partitioned by month of
    kick-off: a week touches few months, however many competitions there are. Another run with the
    same ``store`` starts again from the last committed batch, because more rows
    of its period may have landed since, and takes all later ones.
    """
    table, progress = f"{store}/current", f"{store}/_progress"
    finish_merge(spark, table)
    start = max(done_batches(spark, progress), default=INITIAL)
    if start == INITIAL:
        merge_latest(spark, fixtures.where(F.col("ingested_at") < utc_literal(initial_cut)),
                     table, "match_id", newest_first(), kickoff_month("utc_date"))
        record_batch(spark, progress, INITIAL)
        start = initial_cut
    landed = f"{store}/_landed"
    land_in_batches(spark, fixtures, start, step, table, landed)
    later = read_table(spark, landed)
    if later is None or BATCH not in later.columns:
        return table
    for number in sorted(r[0] for r in later.select(BATCH).distinct().collect()):
        batch = later.where(F.col(BATCH) == F.lit(number)).drop(BATCH)
        merge_latest(spark, batch, table, "match_id", newest_first(), None)
        record_batch(spark, progress, start + step * number)
    return table


def land_in_batches(spark: SparkSession, fixtures: DataFrame, first: dt.datetime, step: dt.timedelta,
                    table: str, path: str) -> None:
    """Write the newest row of each match in each batch landed from ``first`` on, partitioned by batch number.

    One scan of ``fixtures`` replaces a filtered scan per batch: each merge
    then reads only its own partition. The rows know in which partitions of ``table`` they
    belong, so that each merge reads only those. A batch with many rows is split over
    several tasks and files.
    """
    step_us = int(step.total_seconds() * 1_000_000)
    origin = utc_literal(first)
    number = F.floor((F.unix_micros("ingested_at") - F.unix_micros(origin)) / F.lit(step_us))
    rows = fixtures.where(F.col("ingested_at") >= origin).withColumn(BATCH, number.cast("bigint"))
    newest = latest_per_key(rows, ["match_id", BATCH], newest_first())
    (with_parts(spark, newest, table, "match_id", kickoff_month("utc_date")).hint("rebalance", BATCH)
     .write.mode("overwrite").partitionBy(BATCH).parquet(path))


def fixtures_upsert(spark: SparkSession, tables_dir: str,
                    initial_cut: dt.datetime = dt.datetime(2025, 1, 1),
                    step: dt.timedelta = dt.timedelta(weeks=1)) -> DataFrame:
    """Stored current matches after the initial load and every weekly merge."""
    store = new_work_dir(spark, "fixtures-upsert")
    fixtures = tables.fixtures(spark, tables_dir).select(*STORED_COLUMNS)
    table = run_upsert(spark, fixtures, store, initial_cut, step)
    return read_latest(spark, table).select(*UPSERT_COLUMNS)
