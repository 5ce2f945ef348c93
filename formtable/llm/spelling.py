"""Group spelling variants: lead each word to the frequent word that it is one edit away from.

Words one edit apart have almost the same letters: as vectors of letter counts, their
squared distance is 1 where a letter was added or lost and 2 where one was replaced.
Products of whole blocks of such vectors (Gram matrices) give all distances at once, and
the few pairs close enough are verified letter by letter.

A block holds the words with equal counts in a few classes of letters. One edit changes
these counts by at most one each, so only adjacent blocks meet, which also are of
adjacent length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formtable.llm.shingles import mixed
from formtable.llm.storage import stored

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LETTERS = r"[A-Za-zÀ-ÿ]+"
CELL_WORDS = 20_000  # words whose neighbours a task looks for at once, roughly
BLOCK_WORDS = 250  # words in a Gram matrix, roughly
TASK_WORDS = 4_000
PRODUCTS_AT_ONCE = 4_000_000


def letter_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, word)`` for each run of letters in each text, with A-Z in lower case; none for a null text."""
    lower = F.translate(text_col, CAPITALS, CAPITALS.lower())
    return docs.select(id_col, F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))).alias("word"))


def class_count(words: int, within: int) -> int:
    """Classes of letters that bring the blocks of so many words down to about ``within``.

    A sixth or more of all words share the commonest length, and a further class
    divides blocks by about four.
    """
    return 1 + max(0, math.ceil(math.log(max(words, 1) / (6 * within), 4)))


class Blocks:
    """Numbers for blocks of words: the sum of a random number for each letter's class."""

    def __init__(self, classes: int):
        self.steps = mixed(np.arange(1, classes + 1, dtype=np.uint64))
        added = np.append(self.steps, np.uint64(0))
        #: What one edit, or none, can add to a block's number.
        self.edits = np.unique(added[:, None] - added[None, :])

    def of(self, words: pd.Series) -> np.ndarray:
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        ends = np.cumsum(words.str.len().to_numpy(np.int64))
        sums = np.cumsum(self.steps[points % len(self.steps)])[ends - 1]
        return np.diff(sums, prepend=np.uint64(0))


def _near_cells(classes: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        blocks = Blocks(classes)
        for words in batches:
            home = blocks.of(words["word"])
            for edit in blocks.edits:
                yield words.assign(cell=(home + edit).view(np.int64), at_home=bool(edit == 0))
    return run


def _points(words: np.ndarray) -> np.ndarray:
    """The code points of words of one length, a row each."""
    return words.astype(str).view(np.uint32).reshape(len(words), -1)


def one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Which rows of code points differ by one letter: replaced, or added to ``short``."""
    if short.shape == long.shape:
        return (short != long).sum(axis=1) == 1
    head = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(axis=1)
    tail = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return head + tail >= short.shape[1]


def near_pairs(words: np.ndarray, counts: np.ndarray, rows: np.ndarray, others: np.ndarray) -> Iterator[tuple]:
    """Pairs of ``rows`` and ``others``, each of one length, that are one edit apart; ``counts`` are of letters."""
    a, b = _points(words[rows]), _points(words[others])
    distance = 2 if a.shape[1] == b.shape[1] else 1
    square_a, square_b = ((counts[x] ** 2).sum(axis=1) for x in (rows, others))
    step = max(1, PRODUCTS_AT_ONCE // (len(others) * max(1, a.shape[1] // 16)))
    for at in range(0, len(rows), step):
        part = slice(at, at + step)
        gram = counts[rows[part]] @ counts[others].T
        i, j = np.nonzero(square_a[part, None] + square_b[None, :] - 2 * gram == distance)
        i += at
        near = one_edit(a[i], b[j]) if a.shape[1] <= b.shape[1] else one_edit(b[j], a[i])
        yield rows[i[near]], others[j[near]]


def _forms_in_cell(classes: int, ratio: int):
    def run(cell: pd.DataFrame) -> pd.DataFrame:
        # The words in the order in which they are preferred as a form: a word's best one comes first.
        cell = cell.drop_duplicates("word").sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
        words, n, home = cell["word"].to_numpy(), cell["n"].to_numpy(), cell["at_home"].to_numpy()
        size = cell["word"].str.len().to_numpy()
        points, letter = np.unique(np.frombuffer("".join(words).encode("utf-32-le"), np.uint32), return_inverse=True)
        counts = np.bincount(np.repeat(np.arange(len(words)), size) * len(points) + letter, minlength=len(words) * len(points))
        # A squared length must stay exact.
        counts = counts.reshape(len(words), -1).astype(np.float32 if size.max() < 2048 else np.float64)

        blocks = Blocks(classes)
        block = blocks.of(cell["word"])
        order = np.argsort(block, kind="stable")
        ids, starts = np.unique(block[order], return_index=True)
        members = dict(zip(ids.tolist(), np.split(order, starts[1:])))
        n_near, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
        for number, own in members.items():
            own = own[home[own]]
            if not len(own):
                continue
            met = [members[x] for x in (np.uint64(number) + blocks.edits).tolist() if x in members]
            met = np.concatenate(met)
            for length in np.unique(size[own]):
                rows = own[size[own] == length]
                for other in (length - 1, length, length + 1):
                    others = met[size[met] == other]
                    for i, j in near_pairs(words, counts, rows, others) if len(others) else ():
                        np.add.at(n_near, i, 1)
                        np.minimum.at(best, i, j)
        best_n = np.append(n, -1)[best]
        good = best_n >= ratio * n
        return pd.DataFrame({"word": words, "form": np.where(good, np.append(words, None)[best], None), "n": n,
                             "n_near": n_near, "form_n": pd.Series(best_n, dtype="Int64").where(good)})[home]
    return run


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where following ``forms(word, form)`` ends. Each pass doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if moved.where("moved").isEmpty():
            return roots
        roots = moved.drop("moved")


def spelling_forms(words: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for each distinct word of the column ``word``.

    Words with fewer than ``least_length`` code points or ``least_count`` occurrences are
    left out, as are nulls. Two words are near if one inserted, deleted or replaced code
    point tells them apart. ``form`` is the near word with the most occurrences, and of
    equal ones the least, provided that it has ``ratio`` times those of the word; it is
    null otherwise. ``root`` is where following the forms ends, the word itself if it has
    none. ``n``, ``n_near`` and ``form_n`` count occurrences, near words and the form's occurrences.
    """
    counted = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counted = stored(counted.where(F.col("n") >= least_count), "vocabulary")
    total = counted.count()
    near = _near_cells(class_count(total, CELL_WORDS))
    cells = counted.mapInPandas(near, "word string, n long, cell long, at_home boolean")
    found = stored(cells.repartition(math.ceil(total / TASK_WORDS) or 1, "cell").groupBy("cell").applyInPandas(
        _forms_in_cell(class_count(total, BLOCK_WORDS), ratio),
        "word string, form string, n long, n_near long, form_n long"), "forms")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
