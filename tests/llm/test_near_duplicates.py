"""Near-duplicate groups against comparing every pair."""

import random

import pytest

from formtable.llm import near_duplicates
from formtable.llm.components import components
from formtable.llm.near_duplicates import near_duplicate_groups
from formtable.llm.rare_shingles import front_lengths
from tests.llm.made_up import documents, odd_texts, prose, words


def shingles(text, width):
    own = [w.lower() for w in words(text)]
    return frozenset([tuple(own)] if 0 < len(own) < width else
                     [tuple(own[i:i + width]) for i in range(len(own) - width + 1)])


def every_pair(rows, width, percent):
    """The least id that links reach from each row, found with all pairs."""
    sets = [shingles(t, width) for _, t in rows]
    group = list(range(len(rows)))
    for i, s in enumerate(sets):
        for j, t in enumerate(sets[:i]):
            if s and t and group[i] != group[j] and 100 * len(s & t) >= percent * len(s | t):
                old = group[i]
                group = [group[j] if g == old else g for g in group]
    named = {}
    for g, (i, _) in zip(group, rows):
        if i is not None:
            named[g] = min(named.get(g, i), i)
    return sorted(((i, len(s), named.get(g)) for (i, _), s, g in zip(rows, sets, group)), key=repr)


def edited(text, seed, edits):
    own, draw = text.split(), random.Random(seed)
    for _ in range(edits):
        own[draw.randrange(len(own))] = f"x{draw.randrange(10**6)}"
    return " ".join(own)


def corpus():
    rows = odd_texts() + [(10, "ONE"), (11, "Same  row\ntwice")]
    for i in range(12):
        base = prose(1000 + i, 60 + 20 * i)
        rows += [(100 * i + 50 + k, edited(base, k, k % 6)) for k in range(8)]
    hot = prose(5, 150)
    rows += [(5000 + k, edited(hot, k, k % 4)) for k in range(120)] + [(6000 + k, hot) for k in range(60)]
    return rows


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
@pytest.mark.parametrize("cell", [near_duplicates.CELL_SHINGLES, 12_000])
def test_same_groups_as_every_pair(spark, monkeypatch, width, percent, cell):
    monkeypatch.setattr(near_duplicates, "CELL_SHINGLES", cell)  # a small cell spreads the large group over several
    rows = corpus()
    got = near_duplicate_groups(documents(spark, rows), width, percent).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=repr) == every_pair(rows, width, percent)
    firsts = [r.doc_id for r in got if r.is_first]
    assert set(firsts) == {r.component_id for r in got}
    assert len([i for i in firsts if i and i >= 5000]) == len({r.component_id for r in got if (r.component_id or 0) >= 5000})


def test_work_grows_in_proportion_on_boilerplate(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CELL_SHINGLES", 24_000)
    placed, links = [], near_duplicates._links
    monkeypatch.setattr(near_duplicates, "_links",
                        lambda texts, cells, *rest: placed.append(cells.count()) or links(texts, cells, *rest))
    boilerplate, rows = prose(77, 80), {}
    for n in (500, 2000):
        placed.clear()
        texts = [(i, f"{boilerplate} {edited(prose(9000 + i, 80), i, 40)}") for i in range(n)]
        texts.append((n, edited(texts[n // 2][1], 1, 2)))  # one true near copy among them
        got = near_duplicate_groups(documents(spark, texts), 5, 80).collect()
        assert {r.doc_id: r.component_id for r in got} == {i: i for i in range(n)} | {n: n // 2}
        rows[n] = sum(placed)
    assert rows[2000] < 5 * rows[500]


def test_fronts_of_similar_sets_meet():
    draw = random.Random(3)
    for percent in (80, 90):
        for _ in range(3000):
            a = set(draw.sample(range(60), draw.randrange(1, 40)))
            b = {x for x in a if draw.random() > 0.1} | set(draw.sample(range(60), draw.randrange(3))) or {0}
            if 100 * len(a & b) >= percent * len(a | b):
                small, large = sorted((a, b), key=len)
                near, far = front_lengths(len(small), percent)[0], front_lengths(len(large), percent)[1]
                assert set(sorted(small)[:near]) & set(sorted(large)[:far])


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 200), (200, 100), (300, 300), (150, 200)]
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    want = {i: 0 for i in range(61)} | {100: 100, 150: 100, 200: 100}
    assert {r.node: r.component for r in got} == want
