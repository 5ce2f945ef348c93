"""Similar sets found by walking two trees of bitmaps side by side.

A leaf is one set: a bitmap of its members' hashes and its size. A node above
holds the OR of its children's bitmaps and the range of their sizes. Two nodes
can only hold a similar pair if the bits that they share leave room for the
overlap that their least sizes ask for; otherwise the whole pair of nodes is
skipped.
"""

from __future__ import annotations

import numpy as np

BITS = 4096
FAN_OUT = 8
PAIRS_AT_ONCE = 16384


class SignatureTree:
    """Levels of nodes over ``sets``, which stand in the given order as leaves.

    Neighbouring sets share a node, so order similar sets next to each other.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        bits = np.zeros((len(sets), BITS), bool)
        for row, members in zip(bits, sets):
            row[(members % np.uint64(BITS)).astype(np.int64)] = True
        bits = np.packbits(bits, axis=1).view(np.uint64)
        size = np.array([len(s) for s in sets], np.int64)
        # Members that share a bit with another one: the bitmap undercounts by so many.
        hidden = size - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        self.levels = [(bits, size, size, hidden)]
        while len(self.levels[-1][0]) > 1:
            bits, low, high, hidden = self.levels[-1]
            at = np.arange(0, len(bits), FAN_OUT)
            self.levels.append((np.bitwise_or.reduceat(bits, at), np.minimum.reduceat(low, at),
                                np.maximum.reduceat(high, at), np.maximum.reduceat(hidden, at)))

    def level(self, k: int):
        return self.levels[min(k, len(self.levels) - 1)]


def _possible(left, right, i, j, percent):
    """Which node pairs may hold sets that are ``percent`` % alike."""
    (bits_a, low_a, high_a, hidden_a), (bits_b, low_b, high_b, hidden_b) = left, right
    low = low_a[i] + low_b[j]
    fits = (100 * high_a[i] >= percent * low_b[j]) & (100 * high_b[j] >= percent * low_a[i])
    shared = np.bitwise_count(bits_a[i] & bits_b[j]).sum(axis=1, dtype=np.int64)
    most = np.minimum(shared + np.minimum(hidden_a[i], hidden_b[j]),
                      np.minimum(high_a[i], high_b[j]))
    return fits & ((100 + percent) * most >= percent * low)


def similar_pairs(a: SignatureTree, b: SignatureTree, percent: int, settled=None):
    """Batches ``(i, j)`` of leaves of ``a`` and ``b`` that the bounds cannot rule out.

    With ``a is b``, each pair comes once, with ``i < j``. ``settled(k, i, j)`` tells
    which pairs of nodes on level ``k`` need no look.
    """
    top = max(len(a.levels), len(b.levels)) - 1
    waiting = [(top, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while waiting:
        k, i, j = waiting.pop()
        if settled:
            needed = ~settled(k, i, j)
            i, j = i[needed], j[needed]
        keep = _possible(a.level(k), b.level(k), i, j, percent)
        i, j = i[keep], j[keep]
        if k == 0:
            if a is b:
                i, j = i[i < j], j[i < j]
            if len(i):
                yield i, j
            continue
        below_a, below_b = len(a.level(k - 1)[0]), len(b.level(k - 1)[0])
        fan_a = FAN_OUT if k < len(a.levels) else 1
        fan_b = FAN_OUT if k < len(b.levels) else 1
        step = np.arange(FAN_OUT)
        i = (i[:, None] * fan_a + step[None, :fan_a])[:, :, None]
        j = (j[:, None] * fan_b + step[None, :fan_b])[:, None, :]
        i, j = (x.ravel() for x in np.broadcast_arrays(i, j))
        real = (i < below_a) & (j < below_b)
        if a is b:
            real &= i <= j
        i, j = i[real], j[real]
        for at in range(0, len(i), PAIRS_AT_ONCE):
            waiting.append((k - 1, i[at:at + PAIRS_AT_ONCE], j[at:at + PAIRS_AT_ONCE]))


def _node_groups(group: np.ndarray) -> list[np.ndarray]:
    """For each level, the group that all leaves of a node belong to, or -1."""
    levels = [group]
    while len(levels[-1]) > 1:
        at = np.arange(0, len(levels[-1]), FAN_OUT)
        low, high = np.minimum.reduceat(levels[-1], at), np.maximum.reduceat(levels[-1], at)
        levels.append(np.where(low == high, low, -1))
    return levels


def linked(a: SignatureTree, b: SignatureTree, percent: int, known: np.ndarray) -> list[tuple[int, int]]:
    """Links between similar sets that join the groups of ``known`` as far as all links would.

    ``b``'s leaves count on from ``a``'s; ``known`` has a group number for each leaf.
    Sets of one group are not compared, nor nodes that hold only one group, so a
    large group of copies costs about as much as its number of sets.
    """
    shift = 0 if a is b else len(a.sets)
    group, links, levels = known.copy(), [], [-1]

    def settled(k: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        if levels[0] != len(links):
            levels[:] = [len(links), _node_groups(group[:len(a.sets)]), _node_groups(group[shift:])]
        left, right = (own[min(k, len(own) - 1)] for own in levels[1:])
        return (left[i] == right[j]) & (left[i] >= 0)

    for i, j in similar_pairs(a, b, percent, settled):
        for at in range(0, len(i), PAIRS_AT_ONCE // 16):
            x, y = i[at:at + PAIRS_AT_ONCE // 16], j[at:at + PAIRS_AT_ONCE // 16] + shift
            apart = group[x] != group[y]
            for x, y in zip(x[apart].tolist(), y[apart].tolist()):
                if group[x] == group[y]:
                    continue
                s, t = a.sets[x], b.sets[y - shift]
                both = len(np.intersect1d(s, t, assume_unique=True))
                if 100 * both >= percent * (len(s) + len(t) - both):
                    group[group == group[y]] = group[x]
                    links.append((x, y))
    return links
