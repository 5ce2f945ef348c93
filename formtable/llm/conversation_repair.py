"""Repair conversations whose turns were lost, repeated, cut off or given to the wrong speaker.

A repaired conversation may open with a system turn; then user and assistant alternate, the
assistant last. The cheapest edits come from a dynamic program over a few states: what one
row can do is a matrix of the cheapest way from each state to each other, with its cost and
its audit, and the matrices of a conversation's rows are multiplied.

Most conversations look alike, so the products are shared. Rows become symbols (role and
fault), the commonest pair of neighbouring symbols becomes a symbol of its own, and so on
(Re-Pair). Each new symbol's matrix is worked out once, from those of its two parts, for all
conversations at hand.

Audits of equal cost are compared by their letters. None of two is the start of the other:
both deal with the same rows, so the longer one would have further insertions and cost more.
What follows therefore never changes which one comes first, and each entry needs one audit only.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formtable.llm.words import WHITE_SPACE

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
# States: nothing yet, after a system, a user and an assistant turn. The next user or assistant turn leads to:
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
BLANK, REPEATED = "x", "y"  # rows that must go; others are their role's letter, in upper case if truncated
MARKS = "suaoSUAO" + BLANK + REPEATED
SHORT = 64  # audits up to this length are plain text
LEAST_SHARE = 256  # a pair becomes a symbol if it is this part of all, at least

Rope = str | tuple  # text, or (length, left, right)
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def size(rope: Rope) -> int:
    return rope[0] if isinstance(rope, tuple) else len(rope)


def joined(left: Rope, right: Rope) -> Rope:
    length = size(left) + size(right)
    return left + right if length <= SHORT else (length, left, right)


def text(rope: Rope) -> str:
    parts, waiting = [], [rope]
    while waiting:
        part = waiting.pop()
        if isinstance(part, tuple):
            waiting += part[2], part[1]
        else:
            parts.append(part)
    return "".join(parts)


def comes_first(a: Rope, b: Rope) -> bool:
    """Whether ``a`` is less than ``b`` by its letters. What both share is not read."""
    left, right = [a], [b]
    while left and right:
        x, y = left.pop(), right.pop()
        if x is y:
            continue
        if isinstance(x, tuple) and size(x) >= size(y):
            left += x[2], x[1]
            right.append(y)
        elif isinstance(y, tuple):
            left.append(x)
            right += y[2], y[1]
        else:
            both = min(len(x), len(y))
            if x[:both] != y[:both]:
                return x < y
            left += [x[both:]] if len(x) > both else []
            right += [y[both:]] if len(y) > both else []
    return bool(right)


def product(first: Matrix, second: Matrix) -> Matrix:
    """The cheapest way through both, for each start and end."""
    out: Matrix = {}
    for (i, k), (cost, audit) in first.items():
        for j in range(4):
            if (k, j) in second:
                more, rest = second[k, j]
                best = out.get((i, j))
                if best is None or cost + more <= best[0]:
                    whole = joined(audit, rest)
                    if best is None or cost + more < best[0] or comes_first(whole, best[1]):
                        out[i, j] = cost + more, whole
    return out


def _insertions() -> Matrix:
    """No turn, one or two; more only go round in circles."""
    out: Matrix = {(i, i): (0, "") for i in range(4)}
    for i in range(4):
        out[i, NEXT[i]] = INSERT, "I"
        out.setdefault((i, NEXT[NEXT[i]]), (2 * INSERT, "II"))
    return out


def row_matrix(mark: str) -> Matrix:
    """What can become of one row, after any insertions."""
    edits: Matrix = {(i, i): (DELETE, "D") for i in range(4)}
    if mark not in (BLANK, REPEATED):
        more = TRUNCATED * mark.isupper()
        edits |= {(i, NEXT[i]): (REROLE + more, "R") for i in range(4)}
        edits |= {step: (more, "K") for step in KEPT.get(mark.lower(), {}).items()}
    return product(_insertions(), edits)


def replaced(symbols: np.ndarray, pair: tuple[int, int], by: int) -> np.ndarray:
    """``symbols`` with each occurrence of ``pair`` replaced, from the left."""
    at = np.flatnonzero((symbols[:-1] == pair[0]) & (symbols[1:] == pair[1]))
    if pair[0] == pair[1]:  # in a run of equal ones, every second place starts a pair
        new_run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        run = np.repeat(new_run, np.diff(new_run, append=len(at)))
        at = at[(np.arange(len(at)) - run) % 2 == 0]
    symbols = symbols.copy()
    symbols[at] = by
    return np.delete(symbols, at + 1)


def grammar(symbols: np.ndarray, first_new: int) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """``symbols`` in short, and the pair behind each new symbol; negative ones stay apart."""
    rules: list[tuple[int, int]] = []
    while len(symbols) > 1:
        width = first_new + len(rules)
        inside = (symbols[:-1] >= 0) & (symbols[1:] >= 0)
        pairs, counts = np.unique(symbols[:-1][inside] * width + symbols[1:][inside], return_counts=True)
        if not len(pairs) or counts.max() < max(2, len(symbols) / LEAST_SHARE):
            break
        rules.append(divmod(int(pairs[counts.argmax()]), width))
        symbols = replaced(symbols, rules[-1], width)
    return symbols, rules


def cheapest_edits(conversations: list[str]) -> list[tuple[int, str]]:
    """Cost and audit for each string of marks: K kept, R other role, D deleted, I inserted.

    Of equally cheap edits, those whose audit is least.
    """
    matrices = [row_matrix(mark) for mark in MARKS]
    number = np.full(128, -1)
    number[[ord(m) for m in MARKS]] = np.arange(len(MARKS))
    symbols, rules = grammar(number[np.frombuffer("".join(c + "|" for c in conversations).encode(), np.uint8)], len(MARKS))
    for left, right in rules:
        matrices.append(product(matrices[left], matrices[right]))
    out, end = [], _insertions()
    for part in np.split(symbols, np.flatnonzero(symbols < 0) + 1)[:-1]:
        steps = [matrices[s] for s in part[:-1]] + [end]
        while len(steps) > 1:
            pairs = [product(*steps[i:i + 2]) for i in range(0, len(steps) - 1, 2)]
            steps = pairs + steps[2 * len(pairs):]
        ways = [steps[0][START, last] for last in (START, ASSISTANT) if (START, last) in steps[0]]
        cost = min(c for c, _ in ways)
        out.append((cost, min(text(audit) for c, audit in ways if c == cost)))
    return out


def _turns(marks: str, audit: str) -> tuple[list[int | None], list[str | None]]:
    """For each turn that ``audit`` leaves: the row it comes from and its new role, if any."""
    rows, roles, row, state = [], [], 0, START
    for edit in audit:
        if edit != "D":
            kept = edit == "K"
            state = KEPT[marks[row].lower()][state] if kept else NEXT[state]
            rows.append(None if edit == "I" else row)
            roles.append(None if kept else "user" if state == USER else "assistant")
        row += edit != "I"
    return rows, roles


def _with_repeated(marks: str, keys: list[str]) -> str:
    """The marks, with those of rows whose key came before set to ``REPEATED``; blank ones stay."""
    seen, out = set(), []
    for mark, key in zip(marks, keys):
        out.append(REPEATED if key in seen and mark != BLANK else mark)
        seen.add(key)
    return "".join(out)


_REPAIR = "blank long, duplicate long, truncated long, cost long, audit string, row array<int>, role array<string>"


def _repair(marks: pd.Series, keys: pd.Series) -> pd.DataFrame:
    marks = [_with_repeated(m, k) for m, k in zip(marks, keys)]
    distinct = list(dict.fromkeys(marks))
    edits = {m: (cost, audit, *_turns(m, audit)) for m, (cost, audit) in zip(distinct, cheapest_edits(distinct))}
    return pd.DataFrame([(m.count(BLANK), m.count(REPEATED), sum(map(m.count, "SUAO")), *edits[m]) for m in marks],
                        columns=["blank", "duplicate", "truncated", "cost", "audit", "row", "role"])


def _mark(role: Column, words: Column) -> Column:
    said = F.rtrim(words, F.lit(WHITE_SPACE))
    initial = F.left(role, F.lit(1))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    ended = F.right(said, F.lit(1)).isin(".", "!", "?")
    return F.when(said == "", BLANK).when(ended, known).otherwise(F.upper(known))


def repair_conversations(messages: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation, with its faults and its repaired ``turns(role, text)``.

    Rows follow ``turn_col``, those without a number first; rows that share a number follow
    role and text. A null role or text is empty. ``blank``, ``duplicate`` and ``truncated`` count
    rows by their first fault: no text, role and text of an earlier row, or an end without
    ``.``, ``!`` or ``?``. ``gaps`` counts turn numbers missing between the first and the last,
    ``illegal`` neighbours that may not follow each other.

    ``cost`` and ``audit`` tell the cheapest edits: K keeps a row, R gives it to the user or the
    assistant (3), D deletes it (4), as blank and repeated rows need, and I inserts an empty turn
    (3); a truncated row that stays costs 3 more. Conversations that only ``conversations`` names
    have lost all their rows and are empty. Messages without a conversation form one of their own.
    """
    role, words = (F.coalesce(c, F.lit("")) for c in (role_col, text_col))
    row = F.struct(F.col(turn_col).alias("turn"), role.alias("role"), words.alias("text"), _mark(role, words).alias("mark"))
    rows = messages.select(F.col(conv_col).alias("conv"), row.alias("row"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(conv_col).alias("conv")).distinct(), allowMissingColumns=True)
    rows = rows.groupBy("conv").agg(F.sort_array(F.collect_list("row")).alias("rows"))

    keys = F.transform("rows", lambda r: F.sha2(F.concat_ws("\n", r["role"], r["text"]).cast("binary"), 256))
    numbers = F.array_compact("rows.turn")
    gaps = F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers))
    initials = F.transform("rows", lambda r: F.left(r["role"], F.lit(1)))
    pairs = F.zip_with(initials, F.slice(initials, 2, F.greatest(F.size("rows"), F.lit(1))), lambda a, b: F.concat(a, b))
    found = rows.withColumns({
        "repair": F.pandas_udf(_repair, _REPAIR)(F.array_join("rows.mark", ""), keys),
        "gaps": F.coalesce(gaps, F.lit(0)).cast("long"),
        "illegal": F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au"))).cast("long")})
    turns = F.zip_with("repair.row", "repair.role", lambda at, new: F.struct(
        F.coalesce(new, F.get("rows.role", at)).alias("role"), F.coalesce(F.get("rows.text", at), F.lit("")).alias("text")))
    return found.select(F.col("conv").alias(conv_col), "gaps", "repair.blank", "repair.duplicate", "repair.truncated",
                        "illegal", "repair.cost", "repair.audit", turns.alias("turns"))


def repair_digests(repaired: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Repaired conversations with a checksum in place of their turns."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    return repaired.select(conv_col, "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
                           F.sha2(said.cast("binary"), 256).alias("repaired_sha256"))
