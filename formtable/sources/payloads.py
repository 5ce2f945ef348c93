"""Decode raw fetch bodies into feed documents, and encode documents back.

A body is decoded with the declared feed schema (``from_json``), tolerantly:

* a body spread over many lines decodes like one line;
* unknown fields are ignored;
* a value of the wrong type becomes null and its siblings survive (Spark keeps
  the partial record and flags it in the corrupt-record column);
* an empty, blank or truncated body gives no document.

``decoded`` separates the last case from the others: a body counts as decoded
only when it is one complete JSON object with nothing before or after it.
Everything runs in the JVM; no Python touches a body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from formtable.functions.results import trimmed
from formtable.sources.feed_schema import feed_schema, match_schema

CORRUPT = "_corrupt_record"
BLANK = r"^\s*$"


def _decoding_schema() -> StructType:
    return StructType(feed_schema().fields).add(CORRUPT, "string")


def is_blank(payload: Column) -> Column:
    """True when a body is null or only white space."""
    return payload.isNull() | payload.rlike(BLANK)


def is_one_object(payload: Column) -> Column:
    """True when a text is one JSON object: put in brackets, it must be a list of one."""
    body = trimmed(payload)
    return (body.startswith("{") & body.endswith("}")
            & F.coalesce(F.json_array_length(F.concat(F.lit("["), payload, F.lit("]"))) == 1,
                         F.lit(False)))


def decode_payloads(df: DataFrame, payload: str = "payload", out: str = "doc") -> DataFrame:
    """Add ``out`` (the feed document, null when none) and ``decoded`` columns."""
    raw = F.from_json(F.col(payload), _decoding_schema(),
                      {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})
    whole = ~is_blank(F.col(payload)) & is_one_object(F.col(payload))
    # Spark copies expressions into the filters below them, but never those of a generator: so each body is decoded once.
    read = df.select("*", F.inline(F.array(F.struct(raw.alias("__raw"), whole.alias("__whole")))))
    decoded = F.coalesce(F.col("__whole") & F.col("__raw").isNotNull(), F.lit(False))
    doc = F.when(F.col("decoded"), F.struct(*[F.col(f"__raw.{f.name}").alias(f.name)
                                              for f in feed_schema().fields]))
    return (read.withColumn("decoded", decoded)
            .withColumn(out, doc.cast(feed_schema()))
            .drop("__raw", "__whole"))


def body_problem(payload: str = "payload", doc: str = "doc") -> Column:
    """Why a body cannot serve as a feed document, or null when it can.

    ``empty``: null or blank; ``malformed``: not one complete JSON object;
    ``no_matches``: an object without a ``matches`` array. Expects the columns
    added by ``decode_payloads``.
    """
    return (F.when(is_blank(F.col(payload)), F.lit("empty"))
            .when(~F.col("decoded"), F.lit("malformed"))
            .when(F.col(f"{doc}.matches").isNull(), F.lit("no_matches")))


def encode_documents(doc: Column) -> Column:
    """A document as JSON text, with null fields written out."""
    return F.to_json(doc, {"ignoreNullFields": "false"})


def decode_documents(text: Column) -> Column:
    """JSON text back into a document with the declared schema."""
    return F.from_json(text, feed_schema())


def comparable(doc: Column) -> Column:
    """The document with its ``filters`` map as sorted entries, so it can be compared."""
    return F.struct(
        F.array_sort(F.map_entries(doc["filters"])).alias("filters"),
        doc["resultSet"].alias("resultSet"),
        doc["competition"].alias("competition"),
        doc["matches"].alias("matches"))


def _null_leaves(value: Column, dtype) -> Column:
    """Number of null leaf values under ``value`` (a null parent counts all its leaves)."""
    if isinstance(dtype, StructType):
        total = F.lit(0)
        for field in dtype.fields:
            total = total + _null_leaves(value[field.name], field.dataType)
        return total
    if isinstance(dtype, ArrayType):
        per_element = dtype.elementType
        return F.when(value.isNull(), F.lit(_leaves(per_element))).otherwise(
            F.aggregate(value, F.lit(0), lambda acc, x: acc + _null_leaves(x, per_element)))
    return F.when(value.isNull(), F.lit(1)).otherwise(F.lit(0))


def _leaves(dtype) -> int:
    if isinstance(dtype, StructType):
        return sum(_leaves(f.dataType) for f in dtype.fields)
    if isinstance(dtype, ArrayType):
        return _leaves(dtype.elementType)
    if isinstance(dtype, MapType):
        return 1
    return 1


def null_match_leaves(matches: Column) -> Column:
    """Null leaf values across a document's match elements."""
    return F.when(matches.isNull(), F.lit(0)).otherwise(
        F.aggregate(matches, F.lit(0), lambda acc, m: acc + _null_leaves(m, match_schema())))
