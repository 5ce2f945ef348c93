"""Find and drop documents that contain passages of a benchmark, exact or slightly edited."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formtable.llm.passage_matching import PassageMatcher
from formtable.llm.storage import stored
from formtable.sources.tables import read_table

PIECE = 20  # characters for each edit that a passage may hold
BLOCK_CHARS = 5_000_000  # benchmark text that a task looks for at once

_LEAKS = "array<struct<item_id:bigint,edits:int>>"


def _leaks(items: list[tuple[int, str | None]], piece: int):
    @F.pandas_udf(_LEAKS)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = PassageMatcher(list(enumerate(text for _, text in items)), piece)
        for texts in batches:
            yield pd.Series([[{"item_id": items[i][0], "edits": edits} for i, edits in matcher.matches(t)]
                             for t in texts], dtype=object)
    return find.asNondeterministic()  # so that a filter on the result does not search again


def find_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
               item_text: str = "text", piece: int = PIECE) -> DataFrame:
    """``(doc, leaks)`` for each row of ``docs``: its columns, and the items of ``benchmark`` that its text contains.

    A leak is an item's id and the number of edits it has in the text. The benchmark is a set
    of queries, put to every text in blocks of about ``BLOCK_CHARS`` characters, one pass after
    the other, so that neither a task nor the driver holds more than a block. Items and texts
    may be null: they match nothing.
    """
    items = benchmark.select(F.col(item_col).cast("long").alias("id"), F.col(item_text).alias("text")).distinct()
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = max(1, math.ceil(chars / BLOCK_CHARS))
    rows = docs.select(F.struct("*").alias("doc"), F.col(text_col).alias("text"))

    def searched(block: int) -> Column:
        own = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).orderBy("id", "text")
        return _leaks([tuple(r) for r in own.collect()], piece)("text").alias("leaks")

    if blocks == 1:
        return rows.select("doc", searched(0))
    key = F.sha2(F.col("text").cast("binary"), 256).alias("key")  # equal texts have equal leaks
    found = [stored(rows.select(key, searched(block)).where(F.size("leaks") > 0).dropDuplicates(["key"]), "leaks")
             for block in range(blocks)]
    leaks = reduce(DataFrame.union, found).groupBy("key").agg(F.flatten(F.collect_list("leaks")).alias("leaks"))
    return rows.select("doc", key).join(leaks, "key", "left").select("doc", F.coalesce("leaks", F.array().cast(_LEAKS)).alias("leaks"))


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, item_id, edits)`` for each benchmark item in each document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return find_leaks(docs, read_table(spark, tables_dir, "benchmark")).select("doc.doc_id", F.inline("leaks"))
