"""Languages of texts kept from learning, and odd rows."""

import random
import tracemalloc

import numpy as np

from formtable.llm import language_id
from formtable.llm.language_id import document_languages, language_of, learn_languages, text_vectors
from tests.llm.made_up import documents, odd_texts

SYLLABLES = {"aa": "ka lo mi ru te", "bb": "sch ung ein ter lich", "cc": "да не ли по ст"}


def text(lang, seed):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES[lang].split(), k=3)) for _ in range(12))


def test_made_up_languages(spark):
    rows = [(i, text(lang, i), lang, None) for i in range(90) for lang in SYLLABLES] + [(999, text("aa", 1), None, None)]
    predict = language_of(learn_languages(documents(spark, rows)))
    fresh = [(i, text(lang, 1000 + i), lang, None) for i in range(30) for lang in SYLLABLES]
    got = documents(spark, fresh).select("lang", predict("text").alias("p")).collect()
    assert all(r.p.lang_pred == r.lang and 0 < r.p.score <= 1 for r in got)
    odd = documents(spark, odd_texts() + [(50, "123 !?")]).select("text", predict("text").alias("p")).collect()
    assert all((r.p.lang_pred == "und") == (not any(c.isalpha() for c in r.text or "")) for r in odd)


def test_nothing_to_learn_from(spark):
    predict = language_of(learn_languages(documents(spark, odd_texts())))
    assert {r.p.lang_pred for r in documents(spark, odd_texts()).select(predict("text").alias("p")).collect()} == {"und"}
    assert documents(spark, []).select(predict("text")).count() == 0


def test_held_out_quality(spark, mid_dir):
    langs = spark.read.parquet(f"{mid_dir}/documents.parquet").where("lang is not null and text rlike '[a-z]'")
    got = document_languages(spark, mid_dir).where("held_out").join(langs.select("doc_id", "lang"), "doc_id")
    assert got.selectExpr("avg(cast(lang_pred = lang as int))").first()[0] >= 0.97


def plain_vector(text):
    """The sum of all triples' vectors, one triple after the other."""
    codes, counts = language_id.triples(text)
    total = sum((int(n) * language_id._signs(np.array([c]))[0].astype(np.float64) for c, n in zip(codes, counts)), np.zeros(1024))
    return total / max(np.linalg.norm(total), 1e-9)


def test_vectors_are_sums_of_triples(monkeypatch):
    texts = [text("aa", 1), text("cc", 2) * 9, "", None, "x", "Ünï cödé " * 40]
    for at_once in (language_id.TRIPLES_AT_ONCE, 5):
        monkeypatch.setattr(language_id, "TRIPLES_AT_ONCE", at_once)
        assert np.allclose(text_vectors(texts), [plain_vector(t) for t in texts], atol=1e-6)


def test_memory_for_a_long_text_of_many_letters():
    draw = np.random.default_rng(1)
    long = draw.integers(0x4E00, 0x9FA5, 1_000_000).astype(np.uint32).tobytes().decode("utf-32-le")
    text_vectors(["a"])
    tracemalloc.start()
    text_vectors([long])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 300e6
