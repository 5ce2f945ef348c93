"""Words of a text as a column: runs of characters other than the six ASCII white-space ones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"


def word_array(text: Column) -> Column:
    """All words in order; none for a null or blank text."""
    spaced = F.btrim(F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, " " * len(WHITE_SPACE)))
    return F.array_remove(F.split(spaced, " +"), "")
