"""Suffix trees of integer sequences, and common extensions of their suffixes in constant time."""

from __future__ import annotations

import numpy as np


class SuffixTree:
    """Ukkonen's suffix tree of a sequence of integers above 0. An end mark of 0 is added, so every suffix has a leaf."""

    def __init__(self, symbols: np.ndarray):
        text = [*symbols.tolist(), 0]
        self.size, self.width = len(text), int(symbols.max(initial=0)) + 1
        self.edges: dict[int, int] = {}
        self.starts, self.ends, self.leaves = [0], [0], []
        self._grow(text)

    def _node(self, start: int, end: int) -> int:
        self.starts.append(start)
        self.ends.append(end)
        return len(self.starts) - 1

    def _grow(self, text: list[int]) -> None:
        """Add one symbol after another. Suffixes that end inside the tree wait until a symbol sets them apart."""
        edges, starts, ends, width, size = self.edges, self.starts, self.ends, self.width, self.size
        links: dict[int, int] = {}
        node = edge = along = waiting = 0
        for at, symbol in enumerate(text):
            waiting += 1
            unlinked = 0
            while waiting:
                if not along:
                    edge = at
                key = node * width + text[edge]
                child = edges.get(key)
                if child is None:
                    edges[key] = self._node(at, size)
                    self.leaves.append(edges[key])
                    linked = node
                else:
                    start = starts[child]
                    length = min(ends[child], at + 1) - start
                    if along >= length:
                        node, edge, along = child, edge + length, along - length
                        continue
                    if text[start + along] == symbol:
                        if unlinked:
                            links[unlinked] = node
                        along += 1
                        break
                    linked = edges[key] = self._node(start, start + along)
                    starts[child] = start + along
                    edges[linked * width + text[start + along]] = child
                    leaf = edges[linked * width + symbol] = self._node(at, size)
                    self.leaves.append(leaf)
                if unlinked:
                    links[unlinked] = linked
                unlinked = linked
                waiting -= 1
                if node:
                    node = links.get(node, 0)
                elif along:
                    along -= 1
                    edge = at - waiting + 1

    def tour(self, descending: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes in order, and what each shares with the one before: the depth of their lowest common ancestor.

        It is an Euler tour that keeps only the shallowest node between two leaves. The end mark comes first either way.
        """
        keys = np.fromiter(self.edges, np.int64, len(self.edges))
        children = np.fromiter(self.edges.values(), np.int64, len(self.edges))
        parents, symbols = np.divmod(keys, self.width)
        # The stack takes the last child first.
        rank = np.where(symbols == 0, self.width, symbols if descending else self.width - symbols)
        order = np.lexsort((rank, parents))
        children = children[order].tolist()
        bounds = np.searchsorted(parents[order], np.arange(len(self.starts) + 1)).tolist()
        suffix = dict(zip(self.leaves, range(self.size)))
        starts, ends = self.starts, self.ends
        found, shared, stack = [], [], [(0, 0, 0)]
        while stack:
            node, above, before = stack.pop()
            own = children[bounds[node] : bounds[node + 1]]
            if own:
                depth = above + ends[node] - starts[node]
                stack += [(child, depth, depth) for child in own[:-1]]
                stack.append((own[-1], depth, before))
            else:
                found.append(suffix[node])
                shared.append(before)
        return np.array(found), np.array(shared)


class Extensions:
    """How far two suffixes agree, from a table of minima over the tour."""

    def __init__(self, order: np.ndarray, shared: np.ndarray):
        self.ranks = np.empty(len(order), np.int64)
        self.ranks[order] = np.arange(len(order))
        self.minima = [shared.astype(np.int32)]
        while len(self.minima[-1]) > 1 << (len(self.minima) - 1):
            last, step = self.minima[-1], 1 << (len(self.minima) - 1)
            self.minima.append(np.minimum(last[:-step], last[step:]))

    def common(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The lengths that the suffixes at first and at second, which differ, have in common."""
        a, b = self.ranks[first], self.ranks[second]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        levels = np.frexp(high - low)[1] - 1
        result = np.empty(len(low), np.int64)
        for level in np.unique(levels):
            some, row = levels == level, self.minima[level]
            result[some] = np.minimum(row[low[some]], row[high[some] - (1 << level)])
        return result
