"""Toxicity: quality on rows kept from learning, disguised spellings, odd rows."""

import math
import random

from formtable.llm.toxicity import Matcher, document_toxicity, learn_toxicity, toxicity_score
from tests.llm.made_up import documents, odd_texts, prose

# Made-up insults, so that nothing but the labels can tell what is toxic.
INSULTS = ["zorkhead", "blarpface", "gruntling"]


def labelled(spark, n):
    rows, labels = [], []
    for i in range(n):
        toxic = i % 4 == 0
        text = prose(i, 40)
        if toxic:
            text += " you " + " ".join(random.Random(i).choices(INSULTS, k=3))
        rows.append((i, text))
        labels.append((i, int(toxic)))
    return documents(spark, rows), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_learns_insults_and_sees_through_disguise(spark):
    docs, labels = labelled(spark, 600)
    model = learn_toxicity(docs, labels)
    texts = {1: "you z0rkhead and bl@rpf@ce, gruntling", 2: "\u0430 calm day with w1 and w2", 3: None, 4: "",
             5: "YOU ZORKHEAD, BLARPFACE! GRUNTLING!", 6: "w3 " * 20_000}
    got = {r.doc_id: r.s for r in documents(spark, list(texts.items()))
           .select("doc_id", toxicity_score(model)("text").alias("s")).collect()}
    assert {i for i, s in got.items() if s >= 0.5} == {1, 5}
    assert all(0 <= s <= 1 for s in got.values())


def test_scores_keep_to_the_share_of_toxic_rows_when_the_sample_is_bounded(spark):
    # One row in nine is toxic, and two in five of those carry no insult, so the base of the curve matters.
    rows = [(i, prose(i, 20) + (" you zorkhead" if i % 9 == 0 and i % 5 < 3 else "")) for i in range(2700)]
    docs = documents(spark, rows)
    labels = spark.createDataFrame([(i, int(i % 9 == 0)) for i, _ in rows], "doc_id long, toxic int")
    for per_label in (300, 10_000):
        score = toxicity_score(learn_toxicity(docs, labels, per_label=per_label))
        mean = docs.select(score("text").alias("s")).selectExpr("avg(s)").first()[0]
        assert abs(mean - 1 / 9) < 0.02


def test_exception_phrases_cancel_an_entry():
    matcher = Matcher({"trash": 3.0}, ("trash can",))
    assert matcher.strength("such trash") > 0
    assert matcher.strength("a trash can") == 0
    assert matcher.strength("mistrash") == 0


def test_without_labels_every_text_scores_low(spark):
    docs = documents(spark, odd_texts())
    none = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    scores = docs.select(toxicity_score(learn_toxicity(docs, none))("text").alias("s")).collect()
    assert len(scores) == len(odd_texts()) and len({r.s for r in scores}) == 1 and scores[0].s < 0.5
    empty = documents(spark, [])
    assert empty.select(toxicity_score(learn_toxicity(empty, none))("text")).count() == 0


def test_held_out_quality(spark, mid_dir):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet").where("toxic is not null")
    row = document_toxicity(spark, mid_dir).where("held_out").join(labels, "doc_id").selectExpr(
        "avg(cast(predicted = toxic as int)) right", "sum(toxic) toxic",
        "sum(case when toxic = 1 then predicted end) found").first()
    assert row.right >= 0.95 and row.found >= 0.8 * row.toxic


def plain_strength(text, weights, exceptions):
    """At every word's start, the weight of the longest entry or exception that stands there."""
    entries = weights | dict.fromkeys(exceptions, 0.0)
    starts = [i for i in range(len(text)) if i == 0 or not text[i - 1].isalpha()]
    here = [max((e for e in entries if text.startswith(e, i)), key=len, default=None) for i in starts]
    return sum(entries[e] for e in here if e) / (1 + math.log10(1 + len(text) / 100))


def test_matcher_equals_a_plain_search():
    draw = random.Random(5)
    weights = {"".join(draw.choices("abc", k=draw.randrange(2, 6))): draw.uniform(0.5, 4) for _ in range(60)}
    exceptions = tuple("".join(draw.choices("abc ", k=7)).strip() + "c" for _ in range(20))
    matcher = Matcher(weights, exceptions)
    for _ in range(300):
        text = "".join(draw.choices("aabbcc -", k=draw.randrange(1, 200)))
        assert math.isclose(matcher.strength(text), plain_strength(text, weights, exceptions), abs_tol=1e-9)
