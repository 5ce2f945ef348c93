"""Conversation repair against trying every sequence of edits."""

import hashlib
import itertools
import random
import re

import pytest

from formtable.llm import conversation_repair
from formtable.llm.conversation_repair import MARKS, cheapest_edits, comes_first, joined, repair_conversations, repair_digests, text

GRAMMAR = re.compile(r"(s?(ua)+)?")


def every_edit(marks):
    """The cheapest edits for ``marks``, least audit first, by trying all with up to three insertions in a row."""
    ways = [(0, "", "")]
    for mark in [*marks, None]:
        ways = [(cost + 3 * n, audit + "I" * n, roles + "".join(new)) for cost, audit, roles in ways
                for n in range(4) for new in itertools.product("ua", repeat=n)]
        ways = [w for w in ways if GRAMMAR.fullmatch(w[2]) or GRAMMAR.fullmatch(w[2] + "a") or w[2] in ("s", "")]
        if mark is None:
            break
        more = [(cost + 4, audit + "D", roles) for cost, audit, roles in ways]
        if mark not in "xy":
            cut = 3 * mark.isupper()
            more += [(cost + cut, audit + "K", roles + mark.lower()) for cost, audit, roles in ways]
            more += [(cost + cut + 3, audit + "R", roles + new) for cost, audit, roles in ways for new in "ua"]
        best = {}
        for cost, audit, roles in more:  # what follows depends on the last role only
            best.setdefault(roles[-1:], set()).add((cost, audit, roles))
        ways = [w for found in best.values() for w in sorted(found)[:60]]
    return min(w[:2] for w in ways if GRAMMAR.fullmatch(w[2]))


def test_short_conversations_get_the_cheapest_edits():
    draw = random.Random(1)
    conversations = ["", *MARKS] + ["".join(draw.choices(MARKS, k=draw.randint(2, 5))) for _ in range(150)]
    assert cheapest_edits(conversations) == [every_edit(c) for c in conversations]


@pytest.mark.parametrize("short", [2, 64])
def test_long_ones_are_the_same_with_and_without_shared_symbols(monkeypatch, short):
    monkeypatch.setattr(conversation_repair, "SHORT", short)
    draw = random.Random(2)
    conversations = ["suaua" * 300, "o" * 999, "".join(draw.choices(MARKS, k=3000)), "u" * 64]
    shared = cheapest_edits(conversations)
    monkeypatch.setattr(conversation_repair, "LEAST_SHARE", 1e-9)
    assert cheapest_edits(conversations) == shared
    assert shared[2][1].translate({ord("I"): None}).__len__() == 3000


def test_order_of_audits():
    draw = random.Random(3)
    for _ in range(300):
        ropes = []
        for _ in range(2):
            rope = ""
            for _ in range(draw.randint(1, 9)):
                rope = (joined if draw.random() < 0.5 else lambda a, b: joined(b, a))(rope, "".join(draw.choices("DK", k=40)))
            ropes.append(rope)
        assert comes_first(*ropes) == (text(ropes[0]) < text(ropes[1]))


# Made-up chat turns, broken on purpose.
ROWS = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "user", "Hi!"), (1, 4, "assistant", "I was cut"),
        (2, 0, "user", " \n"), (2, None, None, "Who?"), (2, 7, "assistant", "Yes. \t"), (2, 7, "assistant", None),
        (4, 3, "assistant", "x" * 100_000 + "."), (None, 1, "user", "No id?")]


def test_repaired_turns(spark):
    messages = spark.createDataFrame([(*r, -1, "own") for r in ROWS],
                                     "conv_id long, turn long, role string, text string, cost int, audit string")
    ids = spark.createDataFrame([(1,), (2,), (3,), (3,), (4,)], "conv_id long")
    made = repair_conversations(messages, ids)
    got = {r.conv_id: (tuple(r)[1:-1], [tuple(t) for t in r.turns]) for r in made.collect()}
    assert got == {
        1: ((1, 0, 1, 1, 1, 7, "KKDK"), [("system", "Be brief."), ("user", "Hi!"), ("assistant", "I was cut")]),
        2: ((6, 2, 0, 0, 2, 11, "RDDK"), [("user", "Who?"), ("assistant", "Yes. \t")]),
        3: ((0, 0, 0, 0, 0, 0, ""), []),
        4: ((0, 0, 0, 0, 0, 3, "IK"), [("user", ""), ("assistant", "x" * 100_000 + ".")]),
        None: ((0, 0, 0, 0, 0, 3, "KI"), [("user", "No id?"), ("assistant", "")])}
    digests = {r.conv_id: r.repaired_sha256 for r in repair_digests(made).collect()}
    assert digests[3] == hashlib.sha256(b"").hexdigest()
    assert digests[2] == hashlib.sha256("user:Who?\nassistant:Yes. \t".encode()).hexdigest()
    assert repair_conversations(messages.limit(0)).count() == 0
