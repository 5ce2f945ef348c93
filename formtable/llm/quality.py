"""Judge documents by simple rules, and hosts by how often their documents fail.

A host with few documents can fail often by chance. Its failure rates are drawn
towards those of all hosts by a beta prior whose strength comes from how much
hosts differ. A host that still fails too often takes all its documents with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formtable.llm.storage import stored
from formtable.llm.words import WHITE_SPACE, word_array
from formtable.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
MOST_FAILURES = 0.75  # share of a host's documents that may fail one rule
MOST_PRIOR = 1e6  # documents that the prior counts for when hosts do not differ


def rules() -> dict[str, Column]:
    """A condition over the measures of a document for each rule, true if it fails."""
    n = F.col("n_words")
    return {
        "short": n < 50,
        "repetitive": 100 * F.col("n_repeat_words") > 50 * n,
        "odd_words": (F.col("word_chars") < 2 * n) | (F.col("word_chars") > 15 * n),
        "symbols": 5 * F.col("n_symbols") > n,
        "repeated_lines": F.col("n_dup_lines") > 10 + n / 20,
    }


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the measures of each text in place of the text; a null text has no words.

    ``n_repeat_words`` counts the words in any three-word run that the text holds
    twice or more. Runs are compared by a 64-bit hash.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    out = docs.withColumns({
        "word_chars": F.length(F.translate(text, WHITE_SPACE, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "_lines": lines, "_words": word_array(F.col(text_col))}).drop(text_col)
    words = F.col("_words")
    runs = F.when(F.size("_words") >= 3, F.transform(
        F.sequence(F.lit(0), F.size("_words") - 3), lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2])))
    out = out.withColumns({"n_words": F.size("_words").cast("long"),
                           "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                           "_runs": F.coalesce(runs, F.array().cast("array<bigint>"))})
    # Sorted with their places, equal runs stand side by side.
    placed = F.when(F.size("_runs") > F.size(F.array_distinct("_runs")), F.sort_array(
        F.transform("_runs", lambda run, i: F.struct(run.alias("run"), i.alias("at")))))
    out = out.withColumn("_placed", placed)
    at = F.col("_placed")
    again = F.filter(at, lambda x, i: (x["run"] == F.get(at, i - 1)["run"]) | (x["run"] == F.get(at, i + 1)["run"]))
    covered = F.array_distinct(F.flatten(F.transform(again, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2))))
    out = out.withColumn("n_repeat_words", F.coalesce(F.size(covered), F.lit(0)).cast("long"))
    return out.drop("_lines", "_words", "_runs", "_placed")


def host_verdicts(failures: DataFrame, names: list[str], most: float = MOST_FAILURES) -> DataFrame:
    """``(host, bad_host)`` from ``failures(host, <one boolean per rule>)``.

    The prior's mean is the rate over all documents, and its strength follows from
    the spread of the hosts' rates beyond chance.
    """
    hosts = stored(failures.where("host is not null").groupBy("host").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(F.col(r).cast("long")).alias(r) for r in names]), "host-failures")
    docs = F.sum("n")
    means = hosts.agg(*[F.sum(r) / docs for r in names]).first()
    spread = hosts.agg(docs, F.count(F.lit(1)), *[
        F.sum(F.col("n") * F.pow(F.col(r) / F.col("n") - F.lit(m or 0.0), 2)) / docs for r, m in zip(names, means)]).first()
    bad = F.lit(False)
    for rule, mean, variance in zip(names, means, spread[2:]):
        chance = (mean or 0.0) * (1 - (mean or 0.0))
        beyond = (variance or 0.0) - chance * spread[1] / spread[0] if chance else 0.0
        strength = min(MOST_PRIOR, max(1.0, chance / beyond - 1)) if beyond > 0 else MOST_PRIOR
        bad |= (F.col(rule) + (mean or 0.0) * strength) / (F.col("n") + strength) > most
    return hosts.select("host", bad.alias("bad_host"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdicts of all documents, by the base rules and by host.

    Documents without a host are judged by the base rules alone.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.col("source").alias("host"), "text")
    own = stored(measured(docs), "quality-measures")
    failed = rules()
    verdicts = host_verdicts(own.select("host", *[c.alias(r) for r, c in failed.items()]), list(failed))
    base = failed["short"] | failed["repetitive"]
    kept = ~base & ~F.coalesce("bad_host", F.lit(False))
    return own.join(verdicts, "host", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), kept.alias("kept"))
