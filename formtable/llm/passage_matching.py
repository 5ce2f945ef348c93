"""Find passages in texts despite a few edits.

A passage with an error budget of k is cut into k + 1 pieces. Wherever it occurs
with at most k edits, one piece is intact. An automaton finds all intact pieces
of all passages in one pass, and each hit is verified by edit distance, which
one machine word of bits per passage character computes a column at a time.
"""

from __future__ import annotations

import re

import ahocorasick

LEAST_WORDS = 3
_BETWEEN_WORDS = re.compile(r"[\W_]+")


def plain(text: str | None) -> str:
    """Lower-cased words with one blank between; punctuation and layout do not count."""
    return _BETWEEN_WORDS.sub(" ", (text or "").lower()).strip()


class Passage:
    """A plain text with the bit masks of its characters."""

    def __init__(self, text: str):
        self.text = text
        self.masks: dict[str, int] = {}
        for i, letter in enumerate(text):
            self.masks[letter] = self.masks.get(letter, 0) | 1 << i

    def distance(self, window: str) -> int:
        """Least edit distance between the passage and any part of ``window`` (Myers)."""
        size = len(self.text)
        every, last = (1 << size) - 1, 1 << size - 1
        up, down, score = every, 0, size
        best = score
        for letter in window:
            match = self.masks.get(letter, 0)
            across = (((match & up) + up) ^ up) | match | down
            rise, fall = down | ~(across | up) & every, up & across
            if rise & last:
                score += 1
            elif fall & last:
                score -= 1
            best = min(best, score)
            rise, fall = rise << 1 & every, fall << 1 & every
            match |= down
            up, down = fall | ~(match | rise) & every, rise & match
        return best


class PassageMatcher:
    """Looks for many passages at once.

    A passage may hold one edit for each ``piece`` characters, less one. A shorter
    one is found as whole words without edits; if it has fewer than ``LEAST_WORDS``, it
    stands in ordinary text by chance and only matches a text that says nothing
    else. A passage without words matches nothing.
    """

    def __init__(self, passages: list[tuple[int, str | None]], piece: int):
        self.passages: dict[int, tuple[Passage, int]] = {}
        self.short: dict[str, list[int]] = {}
        pieces: dict[str, list[tuple[int, int | None]]] = {}  # with their place in the passage; None is all of it
        for number, text in passages:
            text = plain(text)
            if len(text) < piece:
                if len(text.split()) >= LEAST_WORDS:
                    pieces.setdefault(f" {text} ", []).append((number, None))
                elif text:
                    self.short.setdefault(text, []).append(number)
                continue
            parts = len(text) // piece
            self.passages[number] = (Passage(text), parts - 1)
            for i in range(parts):
                start, end = len(text) * i // parts, len(text) * (i + 1) // parts
                pieces.setdefault(text[start:end], []).append((number, start))
        self.automaton = ahocorasick.Automaton()
        for text, places in pieces.items():
            self.automaton.add_word(text, (len(text), places))
        if pieces:
            self.automaton.make_automaton()
        self.empty = not pieces

    def matches(self, text: str | None) -> list[tuple[int, int]]:
        """``(passage, edits)`` for each passage in the text, with the fewest edits found."""
        text = plain(text)
        found = {number: 0 for number in self.short.get(text, ())}
        tried = set()
        for end, (length, places) in () if self.empty else self.automaton.iter(f" {text} "):
            for number, offset in places:
                if offset is None:
                    found[number] = 0
                    continue
                start = end - length - offset  # the blank in front does not count
                if found.get(number) == 0 or (number, start) in tried:
                    continue
                tried.add((number, start))
                passage, budget = self.passages[number]
                if start >= 0 and text.startswith(passage.text, start):
                    found[number] = 0
                    continue
                window = text[max(0, start - budget):start + len(passage.text) + budget]
                edits = passage.distance(window)
                if edits <= budget:
                    found[number] = min(found.get(number, budget), edits)
        return sorted(found.items())
