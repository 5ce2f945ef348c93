"""Measures against plain Python, and hosts judged by their documents."""

from collections import Counter

from formtable.llm.quality import document_quality, host_verdicts, measured
from tests.llm.made_up import documents, odd_texts, prose, words


def by_hand(text):
    own, text = words(text), text or ""
    lines = [line for line in text.split("\n") if words(line)]
    runs = [tuple(own[i:i + 3]) for i in range(len(own) - 2)]
    seen = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if seen[run] > 1 for k in range(3)}
    return (len(own), sum(map(len, own)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_measures(spark):
    rows = odd_texts() + [(30, "a b c a b c\n\n \na b c\na b c"), (31, "x x x x"), (32, "# | <tag> \r\n \x0c\n \x0c"),
                          (33, prose(3, 500, 5)), (34, "\U0001f600\U0001f600 $5 100%")]
    got = measured(documents(spark, rows)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(repr((i, *by_hand(t))) for i, t in rows)
    assert measured(documents(spark, [])).count() == 0


def test_hosts_that_fail_often_enough(spark):
    rows = [("bad", i < 95) for i in range(100)] + [("good", i < 2) for i in range(400)] + [("tiny", True), (None, True)]
    got = host_verdicts(spark.createDataFrame(rows, "host string, rule boolean"), ["rule"]).collect()
    assert {r.host: r.bad_host for r in got} == {"bad": True, "good": False, "tiny": False}
    assert host_verdicts(spark.createDataFrame([], "host string, rule boolean"), ["rule"]).count() == 0


def test_report_keeps_no_document_that_fails_itself(spark, small_dir):
    got = document_quality(spark, small_dir)
    assert got.where("kept and base_failed").count() == 0 and got.where("kept").count() > 0
    assert got.count() == spark.read.parquet(f"{small_dir}/documents.parquet").count()


def test_report_rejects_good_documents_of_a_bad_host(spark, tmp_path):
    # Made-up hosts: nine in ten documents of one are full of symbols, which alone rejects no document.
    rows = [(i, prose(i, 80) + " #|#" * (40 if i % 10 and i < 200 else 0), None, "bad" if i < 200 else f"good{i % 3}")
            for i in range(800)] + [(900, prose(900, 80), None, None), (901, "short", None, "good1")]
    rows = [(i, " ".join(f"{w}{k}" for k, w in enumerate(words(t))) if t != "short" else t, lang, host) for i, t, lang, host in rows]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.base_failed, r.kept) for r in document_quality(spark, str(tmp_path)).collect()}
    assert got == {i: (t == "short", t != "short" and host != "bad") for i, t, _, host in rows}
