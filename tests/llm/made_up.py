"""Documents made up for the tests, odd ones included."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, size long, shard string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """``rows`` of (id, text) or (id, text, lang, source), with two more columns that operators also use."""
    full = [(*row, None, None)[:4] for row in rows]
    return spark.createDataFrame([(*row, -7, "own") for row in full], SCHEMA)


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def prose(seed: int, n: int, vocabulary: int = 400) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(n))


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Nulls, blanks, rare white space, letters beyond the first plane, a long text and repeated rows."""
    rows = [(1, None), (2, ""), (3, " \t\n\x0b "), (4, "one"), (5, "\u00a0 \U0001f600 x"), (None, "no id here"),
            (None, None), (6, prose(6, 20_000)), (7, "same row twice"), (7, "same row twice"), (7, "same id, other text")]
    return rows
