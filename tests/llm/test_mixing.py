"""Mixing: targets against the same rule in plain Python, and what is taken near them."""

from collections import defaultdict

from formtable.llm.mixing import mix_sources
from tests.llm.made_up import documents, odd_texts, prose, words


def targets(sizes: dict, weights=(1, 2, 3), most=3) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    held: set = set()
    while True:
        rest = sum(sizes.values()) - sum(most * sizes[s] for s in held)
        open_ = sum(weight[s] for s in names if s not in held)
        level = rest / open_ if open_ else 0
        over = {s for s in names if s not in held and level * weight[s] > most * sizes[s]}
        if not over:
            return {s: most * sizes[s] if s in held else level * weight[s] for s in names}
        held |= over


def test_taken_words_come_near_capped_targets(spark):
    share = {"a": 900, "b": 60, "c": 30, "d": 300, None: 200}
    rows = [(i * 10_000 + k, prose(k, 5 + k % 20), None, s)
            for i, (s, n) in enumerate(share.items()) for k in range(n)]
    docs = documents(spark, rows)
    sources, mixed = mix_sources(docs)
    sizes = defaultdict(int)
    for _, text, _, source in rows:
        sizes[source] += len(words(text))
    want = targets(sizes)
    assert {r.source: round(r.target, 3) for r in sources.collect()} == {s: round(t, 3) for s, t in want.items()}
    taken = defaultdict(int)
    got = mixed.select("doc_id", "source", "size", "copies").collect()
    for r in got:
        assert 0 <= r.copies <= 3
        taken[r.source] += r.size * r.copies
    assert all(abs(taken[s] - t) <= 30 for s, t in want.items())
    again = mix_sources(docs.repartition(5))[1].select("doc_id", "source", "size", "copies").collect()
    assert sorted(map(repr, got)) == sorted(map(repr, again))


def test_odd_rows_and_empty_table(spark):
    rows = [(i, t, None, None if i == 4 else "s") for i, t in odd_texts()]
    got = mix_sources(documents(spark, rows))[1].collect()
    assert sorted(repr((r.doc_id, r.size)) for r in got) == sorted(repr((i, len(words(t)))) for i, t, *_ in rows)
    assert mix_sources(documents(spark, []))[1].count() == 0
    blank = mix_sources(documents(spark, [(1, None, None, "s"), (2, " ", None, None)]))[1].collect()
    assert [r.copies for r in blank] == [0, 0]
