"""Clean, deduplicate, decontaminate, mix and shard a corpus, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that it
keeps. Its result is written as Parquet, and the next stage starts from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formtable.llm.decontamination import find_leaks
from formtable.llm.mixing import mix_sources
from formtable.llm.near_duplicates import near_duplicate_groups, row_key
from formtable.llm.sharding import shard_by_bytes
from formtable.llm.storage import stored
from formtable.llm.toxicity import learn_toxicity, toxicity_score
from formtable.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score below one half for toxicity."""
    score = toxicity_score(learn_toxicity(docs, read_table(spark, tables_dir, "labels")))
    return docs.where(score("text") < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles.

    The document with the least id stays, and one of rows that repeat id and text.
    Documents without words belong to no group and stay.
    """
    groups = near_duplicate_groups(docs, width=5, percent=80)
    dropped = groups.where("not is_first").select("row").distinct()
    rows = docs.select(row_key("doc_id", "text").alias("row"), F.struct("*").alias("doc"))
    return rows.join(dropped, "row", "left_anti").dropDuplicates(["row"]).select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no passage of the benchmark."""
    return find_leaks(docs, read_table(spark, tables_dir, "benchmark")).where(F.size("leaks") == 0).select("doc.*")


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    _, mixed = mix_sources(docs.select("doc_id", "text", "source", F.struct("*").alias("doc")))
    return mixed.select("doc", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select("doc.*")


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their shard of eight and their place in it."""
    return shard_by_bytes(docs, 8)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
