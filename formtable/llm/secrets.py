"""Find credentials in texts with a trigram index and a set of patterns.

Each pattern yields a Boolean query over letter triples. An inverted index holds,
for every triple that some query asks for, the texts that contain it; putting a
text's postings together tells which patterns can match there at all. Only those
are run on it. A pattern without mandatory triples is run on every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formtable.llm.storage import stored
from formtable.llm.trigram_query import trigram_query
from formtable.sources.tables import read_table


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: a match counts if its ``group`` has ``least`` characters or more."""
    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    SecretRule("assign", r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
RULES = BASE_RULES + (
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    SecretRule("url_login", r"://[^\s:/@]+:[^\s:/@]+@"),
)

_SPANS = "array<struct<start:bigint,place:int,kind:string,end:bigint>>"


def _spans(text: Column, rule: SecretRule, place: int) -> Column:
    """Where ``rule`` matches, in code points: the texts between matches give the starts."""
    pattern = F.lit(rule.pattern)
    # A match has one more neighbour than there are matches; the last gap pairs with nothing.
    found = F.zip_with(
        F.split(text, rule.pattern, -1),
        F.arrays_zip(F.regexp_extract_all(text, pattern, F.lit(0)).alias("whole"),
                     F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value")),
        lambda gap, match: F.struct(F.length(gap).cast("long").alias("gap"),
                                    F.length(match["whole"]).cast("long").alias("chars"),
                                    F.length(match["value"]).alias("value")))

    def step(state: Column, match: Column) -> Column:
        start = state["at"] + match["gap"]
        end = start + F.coalesce(match["chars"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(place).alias("place"), F.lit(rule.kind).alias("kind"),
                        end.alias("end"))
        return F.struct(end.alias("at"), F.when(match["value"] >= rule.least, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(_SPANS).alias("spans"))
    return F.aggregate(found, start, step, lambda state: state["spans"])


def build_index(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings ``(trigram, row)`` of ``texts(row, text)`` for the given triples, as a stored table."""
    # A step of its own, so that each text is put in lower case once and not for every triple.
    lower = texts.select("row", F.lower("text").alias("lower"))
    held = F.array_compact(F.array(*[F.when(F.contains("lower", F.lit(t)), F.lit(t)) for t in trigrams]))
    # The outer form keeps Spark from searching every text a second time to skip the empty lists.
    postings = lower.select("row", held.alias("held")).select("row", F.explode_outer("held").alias("trigram"))
    return stored(postings.where("trigram is not null"), "trigram-index")


def candidates(index: DataFrame, queries: dict[str, list]) -> DataFrame:
    """``(row, kinds)``: the rules whose Boolean query the postings of a text satisfy."""
    held = index.groupBy("row").agg(F.collect_set("trigram").alias("held"))

    def allows(query) -> Column:
        clauses = [reduce(or_, [reduce(and_, [F.array_contains("held", t) for t in sorted(needs)])
                                for needs in sorted(clause, key=sorted)]) for clause in query]
        return reduce(and_, clauses)

    kinds = F.array_compact(F.array(*[F.when(allows(q), F.lit(kind)) for kind, q in queries.items()]))
    return held.select("row", kinds.alias("kinds")).where(F.size("kinds") > 0)


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(id, spans)`` for each row of ``docs``; spans are sorted by start, then by the order of ``rules``.

    Matches of one rule do not overlap; those of different rules may. Starts and
    ends count code points, ends excluded. A null text is empty. Repeated rows
    stay, each with its spans.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(id_col, text).alias("row"))
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    found = rows.withColumn("kinds", F.array().cast("array<string>"))
    if queries:
        trigrams = sorted({t for q in queries.values() for clause in q for needs in clause for t in needs})
        possible = stored(candidates(build_index(rows, trigrams), queries), "secret-candidates")
        found = rows.join(possible, "row", "left")
    none = F.array().cast(_SPANS)
    spans = [F.when(F.array_contains("kinds", r.kind) if r.kind in queries else F.col("text").rlike(r.pattern),
                    _spans(F.col("text"), r, place)).otherwise(none) for place, r in enumerate(rules)]
    return found.select(F.col("id").alias(id_col), F.sort_array(F.flatten(F.array(*spans))).alias("spans"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kind(kind: str) -> Column:
    return F.filter("spans", lambda s: s["kind"] == kind)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents: counts of the base kinds, their digest, and every span."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    count = [F.size(_of_kind(r.kind)).cast("long").alias(f"n_{r.kind}") for r in BASE_RULES]
    base = F.filter("spans", lambda s: s["place"] < len(BASE_RULES))
    return found.select("doc_id", *count, F.sha2(_joined(base).cast("binary"), 256).alias("base_sha256"),
                        _joined(F.col("spans")).alias("spans"))
