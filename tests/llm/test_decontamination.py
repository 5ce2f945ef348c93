"""Benchmark passages in texts: bit-parallel distance against a table, exact and edited passages."""

import random

import pytest
from pyspark.sql import functions as F

from formtable.llm import decontamination
from formtable.llm.decontamination import find_leaks
from formtable.llm.passage_matching import Passage, plain
from tests.llm.made_up import documents, odd_texts, prose


def least_distance(passage, window):
    """Edit distance of ``passage`` to its best place in ``window``, cell by cell."""
    row = [0] * (len(window) + 1)
    for i, letter in enumerate(passage, 1):
        last, row[0] = row[:], i
        for j, other in enumerate(window, 1):
            row[j] = min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (letter != other))
    return min(row)


def test_bit_parallel_distance():
    draw = random.Random(3)
    for _ in range(300):
        passage = "".join(draw.choices("ab c", k=draw.randint(1, 90)))
        window = "".join(draw.choices("ab c", k=draw.randint(0, 120)))
        assert Passage(passage).distance(window) == least_distance(passage, window)


def test_finds_exact_and_edited_passages(spark):
    items = [(1, prose(1, 30)), (2, prose(2, 30)), (3, None), (4, ""), (5, "Yes."), (1, prose(1, 30))]
    changed = items[1][1].replace("w", "v", 3)
    rows = odd_texts() + [(20, prose(9, 50) + "\n" + items[0][1].upper().replace(" ", ",  ") + "! " + prose(8, 50)),
                          (21, changed), (22, prose(7, 300)), (23, "yes"), (24, "yes and more")]
    assert leaks(spark, rows, items) == [(20, 1, 0), (21, 2, 3), (23, 5, 0)]
    assert leaks(spark, [], items) == [] and leaks(spark, rows, []) == []


def leaks(spark, rows, items):
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_leaks(documents(spark, rows), benchmark)
    assert found.count() == len(rows)
    return sorted(tuple(r) for r in found.select("doc.doc_id", F.inline("leaks")).collect())


def at_every_place(text, item, piece=20):
    """Fewest edits with which ``item`` occurs in ``text``, or None; by looking everywhere."""
    text, item = plain(text), plain(item)
    if len(item) < piece:
        whole = text.split() == item.split() if len(item.split()) < 3 else f" {item} " in f" {text} "
        return 0 if item and whole else None
    edits = least_distance(item, text)
    return edits if edits < len(item) // piece else None


@pytest.mark.parametrize("block", [decontamination.BLOCK_CHARS, 150])
def test_same_as_looking_everywhere(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block)  # a small one makes several passes
    draw = random.Random(4)
    items = [(i, prose(50 + i, draw.randint(6, 14))) for i in range(8)] + [(20, "What is 2+2?"), (21, "Yes."), (22, None)]
    rows = [(1, "Question: What is 2+2? Answer: 4"), (2, "what is 2 + 22"), (3, "Somewhat is 2+2"), (4, "yes"), (5, "yes, so"), (6, None)]
    for i in range(40):
        letters = list(items[i % 8][1])
        for _ in range(draw.randrange(5)):
            at = draw.randrange(len(letters))
            letters[at:at + draw.randrange(2)] = draw.choice(["", "q", letters[at] + "q"])
        rows.append((100 + i, f"{prose(i, 4)} {''.join(letters)} {prose(99 + i, 4)}"))
    rows += rows[:8]
    want = sorted((d, i, edits) for d, text in rows for i, item in items if (edits := at_every_place(text, item)) is not None)
    assert leaks(spark, rows, items) == want and any(edits for _, _, edits in want)
