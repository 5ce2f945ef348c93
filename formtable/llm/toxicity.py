"""Score texts for toxicity with a weighted lexicon learned from labelled documents.

Texts are folded first: lower case, look-alike letters and digits that stand in
for letters become the plain letter. Lexicon entries are word beginnings whose
documents are toxic far more often than chance allows; each weighs its
log-odds. An Aho-Corasick automaton finds all entries of a text in one pass.
Exception phrases cancel the entry they start with. The sum of weights, divided
by a slowly growing function of the text's length, becomes a probability by a
logistic curve fitted on the same labelled rows, each label counting for its
share of all labelled rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formtable.llm.samples import sample_per_group
from formtable.llm.storage import stored
from formtable.sources.tables import read_table

# Cyrillic and Greek letters that look like Latin ones, then digits and signs used for letters.
LOOKALIKES = "асеіјорѕухαεικνορτυ" + "013457@$"
PLAIN = "aceijopsyxaeiknoptu" + "oieastas"
# Harmless phrases that begin with a word that can also be an insult.
EXCEPTIONS = ("trash can", "trash bin", "trash collection", "clown fish", "loser bracket")

SAMPLE_PER_LABEL = 10_000  # labelled documents learned from, of each label
STEM_LENGTHS = range(4, 9)
CERTAINTY = 3.0  # how much an entry's evidence must exceed the log of the entries tried


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of word beginnings, phrases that cancel them, and the logistic curve."""
    weights: dict[str, float]
    exceptions: tuple[str, ...]
    slope: float
    base: float


def fold_column(text: Column) -> Column:
    """Lower-cased text with look-alikes and digit substitutions as plain letters."""
    return F.translate(F.lower(F.coalesce(text, F.lit(""))), LOOKALIKES, PLAIN)


_FOLD = str.maketrans(LOOKALIKES, PLAIN)


class Matcher:
    """Sums lexicon weights over texts; an automaton of entries and exceptions."""

    def __init__(self, weights: dict[str, float], exceptions: tuple[str, ...]):
        self.automaton = ahocorasick.Automaton()
        entries = weights | {phrase.lower().translate(_FOLD): 0.0 for phrase in exceptions}
        for entry, weight in entries.items():
            self.automaton.add_word(entry, (len(entry), weight))
        if entries:
            self.automaton.make_automaton()
        self.empty = not entries

    def strength(self, text: str | None) -> float:
        """Weight of the longest entry at each word's start, summed, by length of text."""
        if not text or self.empty:
            return 0.0
        folded = text.lower().translate(_FOLD)
        found: dict[int, tuple[int, float]] = {}
        for end, (length, weight) in self.automaton.iter(folded):
            start = end - length + 1
            if start == 0 or not folded[start - 1].isalpha():
                found[start] = max(found.get(start, (0, 0.0)), (length, weight))
        return sum(w for _, w in found.values()) / (1 + math.log10(1 + len(text) / 100))


def labelled_sample(labels: DataFrame, label_col: str, id_col: str = "doc_id",
                    per_label: int = SAMPLE_PER_LABEL) -> DataFrame:
    """At most ``per_label`` ids of each label, the same ones on every run."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    return sample_per_group(known, "label", "id", per_label)


def label_weights(labels: DataFrame, chosen: DataFrame, label_col: str, id_col: str = "doc_id") -> tuple[float, float]:
    """What a sampled row of label 0 and of label 1 counts for, so that both have their share of all ``labels``.

    Weights add up to the number of ``chosen`` rows; they are 1 if the sample has all rows.
    """
    def count(rows: DataFrame, label: str) -> dict[int, int]:
        return {int(r[0]): r[1] for r in rows.groupBy(label).agg(F.count(F.lit(1))).collect()}

    all_rows, sampled = count(labels.dropna(subset=[id_col, label_col]), label_col), count(chosen, "label")
    part = sum(sampled.values()) / max(1, sum(all_rows.values()))
    clean, toxic = (all_rows[k] / sampled[k] * part if k in sampled else 1.0 for k in (0, 1))
    return clean, toxic


def _entries(sample: DataFrame) -> tuple[dict[str, float], tuple[str, ...]]:
    """Word beginnings that mark toxic texts, and longer words under them that do not.

    An entry's odds are taken relative to those of the whole sample, so how many
    rows of each label the sample has cancels out.
    """
    words = F.array_distinct(F.split(fold_column(F.col("text")), r"[^\p{L}]+"))
    toxic = F.sum(F.col("label").cast("long"))
    counts = stored(sample.select("label", F.explode(words).alias("word")).where(F.length("word") >= STEM_LENGTHS[0])
                    .groupBy("word").agg(toxic.alias("t"), F.count(F.lit(1)).alias("n")), "word-counts")
    stems = F.array(*[F.when(F.length("word") >= k, F.substring("word", 1, k)) for k in STEM_LENGTHS])
    stems = counts.select(F.explode(F.array_compact(stems)).alias("stem"), "t", "n").groupBy("stem").agg(
        F.sum("t").alias("t"), F.sum("n").alias("n"))
    total = counts.agg(F.sum("t"), F.sum("n"), F.count(F.lit(1))).first()
    if not total[0] or total[0] == total[1]:
        return {}, ()
    share, tried = total[0] / total[1], total[2] * len(STEM_LENGTHS)
    t, c = F.col("t"), F.col("n") - F.col("t")
    evidence = (t * F.log(t / (F.col("n") * share))
                + F.when(c > 0, c * F.log(c / (F.col("n") * (1 - share)))).otherwise(0.0))
    marked = stems.where(t > F.col("n") * share).where(evidence > math.log(tried) + CERTAINTY)
    odds = F.log((t + 0.5) / (c + 0.5)) - math.log(share / (1 - share))
    weights = {r["stem"]: r["w"] for r in marked.select("stem", odds.alias("w")).collect()}
    if not weights:
        return {}, ()
    # A longer entry adds nothing when its own beginning is as sure a sign.
    kept = {s: w for s, w in weights.items()
            if not any(weights.get(s[:k], -math.inf) >= w - 1 for k in range(STEM_LENGTHS[0], len(s)))}
    begins = F.coalesce(*[F.when(F.substring("word", 1, k).isin([s for s in kept if len(s) == k]), True)
                          for k in STEM_LENGTHS if any(len(s) == k for s in kept)])
    harmless = counts.where(begins).where((c >= 5) & (t <= F.col("n") * share)).select("word")
    return kept, tuple(sorted(r["word"] for r in harmless.collect()))


def _curve(sample: DataFrame, matcher_args: tuple, label_weight: tuple[float, float]) -> tuple[float, float]:
    """Slope and base of the logistic curve from strength to probability; rows count by their label's weight."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = Matcher(*matcher_args)
        for batch in batches:
            yield pd.DataFrame({"x": [round(matcher.strength(t), 1) for t in batch["text"]], "label": batch["label"]})

    rows = (sample.select("text", F.col("label").cast("int").alias("label")).mapInPandas(run, "x double, label int")
            .groupBy("x").agg(F.sum("label").alias("t"), F.count(F.lit(1)).alias("n")).collect())
    x, t, n = (np.array([float(r[i]) for r in rows]) for i in range(3))
    if not len(rows):
        return 0.0, -3.0
    t, n = label_weight[1] * t, label_weight[1] * t + label_weight[0] * (n - t)
    features = np.stack([x, np.ones_like(x)], axis=1)
    weights, ridge = np.zeros(2), np.diag([0.5, 0.01])
    for _ in range(50):  # Newton's method on the penalised likelihood
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (t - n * p) - ridge @ weights
        step = np.linalg.solve((features * (n * p * (1 - p))[:, None]).T @ features + ridge, slope)
        weights = weights + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(weights[0]), float(weights[1])


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", exceptions: tuple[str, ...] = EXCEPTIONS,
                   per_label: int = SAMPLE_PER_LABEL) -> ToxicityModel:
    """Learn from at most ``per_label`` documents of each label (0 and 1).

    Without labelled toxic documents the lexicon is empty, and every text gets
    the same low score.
    """
    chosen = stored(labelled_sample(labels, label_col, per_label=per_label), "toxicity-labels")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # The sample has at most two labels' worth of ids, so sending it to every task is safe.
    sample = stored(texts.join(F.broadcast(chosen.dropDuplicates(["id"])), "id").select("text", "label"), "toxicity-sample")
    weights, harmless = _entries(sample)
    exceptions = tuple(exceptions) + harmless
    return ToxicityModel(weights, exceptions, *_curve(sample, (weights, exceptions), label_weights(labels, chosen, label_col)))


def toxicity_score(model: ToxicityModel):
    """A column function from text to a toxicity score between 0 and 1; null counts as empty."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = Matcher(model.weights, model.exceptions)
        for texts in batches:
            x = np.array([matcher.strength(t) for t in texts], float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(model.slope * x + model.base, -30, 30))))
    return score


def is_held_out(id_col: str, parts: int, part: int) -> Column:
    """Whether the id's checksum puts a row in the part kept from learning."""
    return F.crc32(F.col(id_col).cast("string")) % parts == part


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents, learning from labels outside the held-out fifth."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~is_held_out("doc_id", 5, 0))
    score = toxicity_score(learn_toxicity(docs, labels))
    return (docs.select("doc_id", is_held_out("doc_id", 5, 0).alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
