"""What fetched feeds lack: parts that a load drops, and dates that no fetch covers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, MapType, StructType

from formtable.plans.feeds import OK_STATUS, decoded_fetches
from formtable.sources import tables
from formtable.sources.feed_schema import feed_schema
from formtable.sources.payloads import is_one_object

UNKNOWN, WRONG_TYPE = "unknown", "type"
_PROBLEMS = "array<struct<path:string,problem:string>>"


# ------------------------------------------------------------------ drift from the schema

def _problem(path: Column, problem: str) -> Column:
    return F.struct(path.alias("path"), F.lit(problem).alias("problem"))


def _wrong_leaf(root: Column, at: str, declared: DataType) -> Column:
    """Whether the value at ``at`` is none that a number or text field can take; false for a missing one."""
    if not isinstance(declared, IntegerType):
        return F.try_variant_get(root, at, "struct<>").isNotNull() | F.try_variant_get(root, at, "array<struct<>>").isNotNull()
    kind = F.schema_of_variant(F.try_variant_get(root, at, "variant"))
    return F.when(kind == "BIGINT", F.try_variant_get(root, at, "int").isNull()).otherwise(kind != "VOID")


def departures(root: Column, declared: DataType, path: str = "", at: str = "$") -> Column:
    """Where the JSON value at ``at`` in a variant departs from a declared type, as ``(path, problem)``.

    The walk follows the declared type: ``unknown`` is a field that an object should not have,
    ``type`` a value of another kind. Nothing below either is looked at, and null always fits.

    A value is taken as the kind that it should be, which gives null for any other. This costs far
    less than naming its kind, for which Spark works out the schema of everything below it.
    """
    below = f"{path}." if path else ""
    none, wrong = F.array().cast(_PROBLEMS), F.array(_problem(F.lit(path), WRONG_TYPE))
    if isinstance(declared, StructType):
        inner = {f.name: f.dataType for f in declared.fields}
        names = F.map_keys(F.try_variant_get(root, at, "map<string,struct<>>"))  # leaves the values where they are
        more = F.filter(names, lambda name: ~name.isin(*inner))
        deep = {name: kind for name, kind in inner.items() if isinstance(kind, (StructType, ArrayType, MapType))}
        leaves = [F.when(_wrong_leaf(root, f"{at}.{name}", kind), _problem(F.lit(below + name), WRONG_TYPE))
                  for name, kind in inner.items() if name not in deep]
        inside = F.concat(F.transform(more, lambda name: _problem(F.concat(F.lit(below), name), UNKNOWN)),
                          F.array_compact(F.array(*leaves)).cast(_PROBLEMS),
                          *[departures(root, kind, below + name, f"{at}.{name}") for name, kind in deep.items()])
    elif isinstance(declared, ArrayType):
        inside = F.flatten(F.transform(F.try_variant_get(root, at, "array<variant>"),
                                       lambda item: departures(item, declared.elementType, f"{path}[]")))
    elif isinstance(declared, MapType):
        nested = F.filter(F.map_entries(F.try_variant_get(root, at, "map<string,variant>")),
                          lambda e: _wrong_leaf(e["value"], "$", declared.valueType))
        inside = F.transform(nested, lambda e: _problem(F.concat(F.lit(below), e["key"]), WRONG_TYPE))
    else:
        return F.when(_wrong_leaf(root, at, declared), wrong).otherwise(none)
    value = F.try_variant_get(root, at, "variant")
    return F.coalesce(inside, F.when(value.isNotNull() & ~F.is_variant_null(value), wrong), none)


def schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each path at which successful bodies depart from the declared feed schema, and how often.

    A load with that schema drops such values without a word. Bodies that are not one complete
    JSON object are left to the quarantine; so are those that name a field of one object twice.
    """
    body = F.when(is_one_object(F.col("payload")), F.try_parse_json("payload"))
    found = tables.feed_fetches(spark, tables_dir).where(F.col("http_status") == OK_STATUS).select(
        "fetch_id", "requested_at", body.alias("body")).select(
        "fetch_id", "requested_at", F.inline(departures(F.col("body"), feed_schema())))
    each = found.groupBy("path", "problem", "fetch_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("requested_at").alias("at"))
    return each.groupBy("path", "problem").agg(
        F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("fetches"), F.min("at").alias("first_seen_at"))


# ------------------------------------------------------------------ dates not covered

def uncovered(ranges: DataFrame, keys: DataFrame, key: str, first: dt.date, last: dt.date) -> DataFrame:
    """``(key, gap_from, gap_to)``: the longest runs of days from ``first`` to ``last`` in none of a key's ``ranges``.

    ``ranges(key, date_from, date_to)`` include both ends; reversed ones and those with a null
    cover nothing. Ranges that begin on the same day count as the longest of them, so a key has
    at most one row per day, however often it was covered.
    """
    before, after = F.lit(first - dt.timedelta(days=1)), F.lit(last + dt.timedelta(days=1))
    inside = ranges.where("date_from <= date_to").select(
        key, F.greatest("date_from", before).alias("start"), F.least("date_to", after).alias("end"))
    # The day before the first and the day after the last are covered for every key, so each gap lies between two ranges.
    edges = keys.select(key, F.explode(F.array(before, after)).alias("start")).withColumn(
        "end", F.col("start"))
    days = inside.where("start <= end").unionByName(edges).groupBy(key, "start").agg(F.max("end").alias("end"))
    reached = F.max("end").over(Window.partitionBy(key).orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    return days.withColumn("reached", reached).where(F.datediff("start", "reached") > 1).select(
        key, F.date_add("reached", 1).alias("gap_from"), F.date_sub("start", 1).alias("gap_to"))


def fetch_coverage_gaps(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2025, 6, 30),
                        days: int = 365) -> DataFrame:
    """Date ranges of the trailing ``days`` up to ``as_of`` to request again, per competition."""
    fetches = decoded_fetches(spark, tables_dir).select("competition_id", "date_from", "date_to", "usable")
    ranges = fetches.where("usable").select("competition_id", *[
        F.try_to_date(c, "yyyy-MM-dd").alias(c) for c in ("date_from", "date_to")])
    known = tables.feed_fetches(spark, tables_dir).select("competition_id").distinct()
    gaps = uncovered(ranges, known, "competition_id", as_of - dt.timedelta(days=days), as_of)
    return gaps.select("competition_id", F.date_format("gap_from", "yyyy-MM-dd").alias("gap_from"),
                       F.date_format("gap_to", "yyyy-MM-dd").alias("gap_to"),
                       (F.datediff("gap_to", "gap_from") + 1).alias("days"))
