"""Declared shape of a match feed document.

A feed document is one response of the provider's "matches of a competition"
endpoint: a ``filters`` map, a ``resultSet`` summary, the ``competition`` and
the ``matches`` array. The schema is declared rather than inferred so that a
scan never runs an inference job and so that every decoding of every body
yields the same columns. Every field is nullable.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, nullable=True) for name, dtype in fields])


def _competition(ids: DataType) -> StructType:
    return _struct(
        ("id", ids),
        ("name", StringType()),
        ("code", StringType()),
        ("type", StringType()),
        ("emblem", StringType()),
    )


def _team(ids: DataType) -> StructType:
    return _struct(
        ("id", ids),
        ("name", StringType()),
        ("shortName", StringType()),
        ("tla", StringType()),
        ("crest", StringType()),
    )


def _goals() -> StructType:
    return _struct(("home", IntegerType()), ("away", IntegerType()))


def match_schema(wide_ids: bool = False) -> StructType:
    """One element of a document's ``matches`` array.

    Ids are 32-bit as the provider declares them; ``wide_ids`` makes every id
    64-bit, for documents nested from match records whose ids need it.
    """
    ids = LongType() if wide_ids else IntegerType()
    return _struct(
        ("area", _struct(
            ("id", ids),
            ("name", StringType()),
            ("code", StringType()),
            ("flag", StringType()),
        )),
        ("competition", _competition(ids)),
        ("season", _struct(
            ("id", ids),
            ("startDate", StringType()),
            ("endDate", StringType()),
            ("currentMatchday", IntegerType()),
            ("winner", StringType()),
        )),
        ("id", ids),
        ("utcDate", StringType()),
        ("status", StringType()),
        ("matchday", IntegerType()),
        ("stage", StringType()),
        ("group", StringType()),
        ("lastUpdated", StringType()),
        ("homeTeam", _team(ids)),
        ("awayTeam", _team(ids)),
        ("score", _struct(
            ("winner", StringType()),
            ("duration", StringType()),
            ("fullTime", _goals()),
            ("halfTime", _goals()),
        )),
        ("odds", _struct(("msg", StringType()))),
        ("referees", ArrayType(_struct(
            ("id", ids),
            ("name", StringType()),
            ("type", StringType()),
            ("nationality", StringType()),
        ))),
    )


def feed_schema(wide_ids: bool = False) -> StructType:
    """The whole feed document (see ``match_schema`` for ``wide_ids``)."""
    return _struct(
        ("filters", MapType(StringType(), StringType())),
        ("resultSet", _struct(
            ("count", IntegerType()),
            ("first", StringType()),
            ("last", StringType()),
            ("played", IntegerType()),
        )),
        ("competition", _competition(LongType() if wide_ids else IntegerType())),
        ("matches", ArrayType(match_schema(wide_ids))),
    )


def leaf_count(dtype=None) -> int:
    """Number of leaf fields of a type (a map counts as one leaf)."""
    dtype = feed_schema() if dtype is None else dtype
    if isinstance(dtype, StructType):
        return sum(leaf_count(f.dataType) for f in dtype.fields)
    if isinstance(dtype, ArrayType):
        return leaf_count(dtype.elementType)
    return 1
