"""Spelling variants against comparing every pair of words."""

import random
from collections import Counter

import pytest

from formtable.llm import spelling
from formtable.llm.spelling import letter_runs, spelling_forms
from tests.llm.made_up import documents

LETTERS = "abcdeéÿÀ"


def near(a, b):
    """One insertion, deletion or replacement apart, by trying every one."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def every_pair(words):
    n = {w: c for w, c in Counter(words).items() if w and len(w) >= 6 and c >= 5}
    all_near = {w: sorted((v for v in n if near(w, v)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: found[0] if found and n[found[0]] >= 5 * n[w] else None for w, found in all_near.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w], root(w), n[w], len(all_near[w]), n.get(form[w])) for w in n)


def made_up_words(seed):
    """Words with chains of misspellings; those of rarer ones occur less often."""
    draw, words = random.Random(seed), []
    for _ in range(60):
        word, n = "".join(draw.choices(LETTERS, k=draw.choice([6, 7, 8, 30]))), 700
        while n >= 4:
            words += [word] * n
            at = draw.randrange(len(word))
            word = word[:at] + draw.choice(["", draw.choice(LETTERS), word[at] + draw.choice(LETTERS)]) + word[at + 1:]
            n = n // draw.choice([2, 5, 6])
    return words + ["abcdef"] * 9 + ["abcdee"] * 9 + ["abcded"] * 45 + ["abcdec"] * 45 + [None, "", "x"] + ["long" * 700] * 5


@pytest.mark.parametrize("small", [False, True])
def test_same_as_every_pair(spark, monkeypatch, small):
    if small:  # more classes of letters, cells and products
        for name in ("CELL_WORDS", "BLOCK_WORDS", "TASK_WORDS", "PRODUCTS_AT_ONCE"):
            monkeypatch.setattr(spelling, name, {"CELL_WORDS": 4}.get(name, 2))
    words = made_up_words(int(small))
    got = spelling_forms(spark.createDataFrame([(w, 7) for w in words], "word string, n int")).collect()
    want = every_pair(words)
    assert sorted((tuple(r) for r in got), key=str) == sorted(want, key=str)
    assert any(r[1] and r[1] != r[2] for r in want)  # some forms have a form themselves


def test_runs_of_letters(spark):
    rows = documents(spark, [(1, "Él SAID: It's×ÀB 12x"), (2, None), (3, ""), (None, "Q")])
    got = sorted((tuple(r) for r in letter_runs(rows).collect()), key=str)
    assert got == sorted([(1, "Él"), (1, "said"), (1, "it"), (1, "s×Àb"), (1, "x"), (None, "q")], key=str)
    assert spelling_forms(letter_runs(rows)).count() == 0
