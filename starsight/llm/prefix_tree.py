"""A prefix tree of ordered n-gram sets, and the search for sets that overlap enough.

Sets that begin alike share a path, so their overlap with a searched set is
counted once. A subtree is left as soon as the overlap so far and the lengths that
remain cannot reach the similarity for any set in it.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np


class Groups:
    """Disjoint groups of numbers, each led by its smallest member."""

    def __init__(self, size: int):
        self.leader = list(range(size))

    def of(self, x: int) -> int:
        while self.leader[x] != x:
            self.leader[x] = self.leader[self.leader[x]]
            x = self.leader[x]
        return x

    def join(self, x: int, y: int) -> None:
        x, y = self.of(x), self.of(y)
        self.leader[max(x, y)] = min(x, y)


class _Node:
    __slots__ = ("tokens", "last", "depth", "shortest", "longest", "rows", "ends", "children")


class PrefixTree:
    """Sets (ascending arrays) stored by their tokens from the largest down; ``rows`` numbers them."""

    def __init__(self, sets: list[np.ndarray], rows: list[int]):
        self.sets = sets
        order = sorted(((sets[r][::-1].astype(">u8").tobytes(), r) for r in rows))
        self.paths = [np.frombuffer(path, dtype=">u8") for path, _ in order]
        self.rows = [r for _, r in order]
        self.top = self._branches(0, len(order), 0) if order else []

    def _branches(self, low: int, high: int, depth: int) -> list[_Node]:
        """Nodes for the paths low..high, which agree on their first ``depth`` tokens."""
        nodes = []
        while low < high:
            first = self.paths[low][depth]
            end = low + 1
            while end < high and self.paths[end][depth] == first:
                end += 1
            nodes.append(self._node(low, end, depth))
            low = end
        return nodes

    def _node(self, low: int, high: int, depth: int) -> _Node:
        a, b = self.paths[low], self.paths[high - 1]
        size = min(len(a), len(b))
        differ = np.flatnonzero(a[:size] != b[:size])
        to = int(differ[0]) if len(differ) else size
        node = _Node()
        node.tokens, node.last, node.depth = frozenset(a[depth:to].tolist()), int(a[to - 1]), to
        node.rows = self.rows[low:high]
        lengths = [len(p) for p in self.paths[low:high]]
        node.shortest, node.longest = min(lengths), max(lengths)
        ends = low
        while ends < high and len(self.paths[ends]) == to:
            ends += 1
        node.ends = self.rows[low:ends]
        node.children = self._branches(ends, high, to)
        return node

    def link(self, row: int, least: int, groups: Groups) -> None:
        """Join ``row`` with every stored set whose similarity to it is ``least`` percent or more.

        Rows already in one group are not compared again, as a further link would not change the groups.
        """
        tokens = self.sets[row].tolist()
        held, size = set(tokens), len(tokens)
        waiting = [(node, 0) for node in self.top]
        while waiting:
            node, overlap = waiting.pop()
            group = groups.of(row)
            if len(node.rows) <= 4 and all(groups.of(r) == group for r in node.rows):
                continue
            # similarity >= least / 100  <=>  (100 + least) * overlap >= least * (size + other size)
            start = node.depth - len(node.tokens)
            if not self._reachable(node, overlap, start, size, size, least):
                continue
            overlap += len(node.tokens & held)
            for other in node.ends:
                if (100 + least) * overlap >= least * (size + node.depth):
                    groups.join(row, other)
            if node.children and self._reachable(node, overlap, node.depth, bisect_left(tokens, node.last), size, least):
                waiting.extend((child, overlap) for child in node.children)

    @staticmethod
    def _reachable(node: _Node, overlap: int, depth: int, rest: int, size: int, least: int) -> bool:
        """Whether a set below ``node`` can be similar: at best all that remains of the shorter side overlaps."""
        other = min(max(depth + rest, node.shortest), node.longest)
        return (100 + least) * (overlap + min(other - depth, rest)) >= least * (size + other)
