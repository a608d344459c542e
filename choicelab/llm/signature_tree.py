"""Joins sets by Jaccard similarity with signature trees.

A node of the tree covers some sets: the range of their sizes, a bitmap of the tokens
that any of them has and one of the tokens that all of them have. Two nodes are
compared by the largest overlap that any pair below them could have; if that is too
small for the similarity, all those pairs are skipped at once. What is left is
compared exactly. Sets known to be connected are not compared again.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BITS = 2048
FANOUT = 8
#: Sets link when 100 * |intersection| >= PERCENT * |union|.
PERCENT = 80


@dataclass
class Node:
    """Sets ``items`` with sizes from ``low`` to ``high``; ``any`` and ``every`` are bitmaps of their tokens."""

    items: list[int]
    low: int
    high: int
    any: int
    every: int
    kids: list[Node]


class Groups:
    """Disjoint groups of numbers that can be joined."""

    def __init__(self, start: list[int]) -> None:
        self.parent = start

    def find(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def join(self, x: int, y: int) -> None:
        x, y = sorted((self.find(x), self.find(y)))
        self.parent[y] = x


def bitmap(tokens: np.ndarray) -> int:
    bits = np.zeros(BITS, dtype=bool)
    bits[tokens % np.uint64(BITS)] = True
    return int.from_bytes(np.packbits(bits).tobytes(), "big")


def build_tree(sets: list[np.ndarray], items: list[int]) -> Node:
    """A tree over the given non-empty sets; sets with the same smallest token are neighbours."""
    level = []
    for i in sorted(items, key=lambda i: (int(sets[i][0]), len(sets[i]))):
        marks = bitmap(sets[i])
        level.append(Node([i], len(sets[i]), len(sets[i]), marks, marks, []))
    while len(level) > 1:
        above = []
        for at in range(0, len(level), FANOUT):
            kids = level[at : at + FANOUT]
            node = Node([i for k in kids for i in k.items], min(k.low for k in kids), max(k.high for k in kids), 0, -1, kids)
            for k in kids:
                node.any |= k.any
                node.every &= k.every
            above.append(node)
        level = above
    return level[0]


def can_link(p: Node, q: Node) -> bool:
    """Whether any set below ``p`` may be similar enough to one below ``q``.

    Each bit that all sets of one side have and none of the other has is at least one
    token outside the overlap.
    """
    most = min(p.high - (p.every & ~q.any).bit_count(), q.high - (q.every & ~p.any).bit_count())
    return 100 * most >= PERCENT * max(p.low, q.low) and (100 + PERCENT) * most >= PERCENT * (p.low + q.low)


def is_linked(a: np.ndarray, b: np.ndarray) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= PERCENT * (len(a) + len(b) - shared)


def join_trees(p: Node, q: Node, sets: list[np.ndarray], groups: Groups) -> None:
    """Joins the groups of all linked pairs with one set below ``p`` and one below ``q``."""
    pairs = [(p, q)]
    while pairs:
        p, q = pairs.pop()
        if not can_link(p, q):
            continue
        root = groups.find(p.items[0])
        if all(groups.find(i) == root for i in p.items) and all(groups.find(i) == root for i in q.items):
            continue
        if p is q:
            pairs += [(a, b) for i, a in enumerate(p.kids) for b in p.kids[i:]]
        elif not p.kids and not q.kids:
            if is_linked(sets[p.items[0]], sets[q.items[0]]):
                groups.join(p.items[0], q.items[0])
        elif p.kids and (not q.kids or len(p.items) >= len(q.items)):
            pairs += [(a, q) for a in p.kids]
        else:
            pairs += [(p, b) for b in q.kids]
