"""Suffix trees of number sequences, for common prefixes of suffixes in constant time."""

from __future__ import annotations

import numpy as np


class SuffixTree:
    """Ukkonen's suffix tree of ``sequence``, whose numbers lie from 0 below ``symbols``.

    A tour around the tree notes how many symbols lead to each node it passes.  The
    shallowest node between two leaves is where their suffixes part; minima over all
    power-of-two stretches of the tour find it in constant time.  ``rank`` is the place
    of each suffix in sorted order.
    """

    def __init__(self, sequence: np.ndarray, symbols: int):
        self.length = len(sequence)
        # The closing symbol 0 occurs once, so that every suffix ends in a leaf.
        text = [*(sequence + 1).tolist(), 0]
        self.width = symbols + 1
        children, starts, stops = self._grown(text)
        self._tour(children, starts, stops)

    def _grown(self, text: list[int]) -> tuple[dict[int, int], list[int], list[int]]:
        """Edges by node and first symbol, and which part of ``text`` each node's edge spells."""
        width, size = self.width, len(text)
        children: dict[int, int] = {}
        starts, stops, links, suffixes = [0], [0], [0], [-1]
        node = edge = depth = waiting = added = 0
        for now, symbol in enumerate(text):
            waiting += 1
            unlinked = 0
            while waiting:
                if not depth:
                    edge = now
                key = node * width + text[edge]
                below = children.get(key)
                if below is not None:
                    span = stops[below] - starts[below]
                    if depth >= span:
                        node, edge, depth = below, edge + span, depth - span
                        continue
                    if text[starts[below] + depth] == symbol:
                        depth += 1
                        if unlinked:
                            links[unlinked] = node
                        break
                    # The suffix leaves in the middle of an edge, which gets a node there.
                    fork = len(starts)
                    starts.append(starts[below])
                    stops.append(starts[below] + depth)
                    links.append(0)
                    suffixes.append(-1)
                    children[key] = fork
                    starts[below] += depth
                    children[fork * width + text[starts[below]]] = below
                    parent = fork
                else:
                    parent = node
                children[parent * width + symbol] = len(starts)
                starts.append(now)
                stops.append(size)
                links.append(0)
                suffixes.append(added)
                added += 1
                if unlinked:
                    links[unlinked] = parent
                unlinked = parent if parent != node else 0
                waiting -= 1
                if node:
                    node = links[node]
                elif depth:
                    depth -= 1
                    edge = now - waiting + 1
        self.suffixes = suffixes
        return children, starts, stops

    def _tour(self, children: dict[int, int], starts: list[int], stops: list[int]) -> None:
        keys = np.fromiter(children.keys(), np.int64, len(children))
        order = np.argsort(keys)
        below = np.fromiter(children.values(), np.int64, len(children))[order].tolist()
        edges = np.searchsorted(keys[order] // self.width, np.arange(len(starts) + 1))
        following, last = edges[:-1].tolist(), edges[1:].tolist()
        suffixes, depths, tour, path = self.suffixes, [0] * len(starts), [], [0]
        first, sorted_suffixes = [0] * (self.length + 1), []
        while path:
            node = path[-1]
            if suffixes[node] >= 0:
                first[suffixes[node]] = len(tour)
                sorted_suffixes.append(suffixes[node])
            tour.append(depths[node])
            if following[node] < last[node]:
                child = below[following[node]]
                following[node] += 1
                depths[child] = depths[node] + stops[child] - starts[child]
                path.append(child)
            else:
                path.pop()
        self.first = np.array(first)
        self.rank = np.empty(self.length + 1, np.int64)
        self.rank[sorted_suffixes] = np.arange(self.length + 1)
        self.minima = [np.array(tour, np.int32)]
        while 2 ** len(self.minima) <= len(tour):
            lower, half = self.minima[-1], 2 ** (len(self.minima) - 1)
            self.minima.append(np.minimum(lower[:-half], lower[half:]))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes from ``a`` and from ``b`` have in common; a and b differ."""
        low, high = np.minimum(self.first[a], self.first[b]), np.maximum(self.first[a], self.first[b])
        level = np.frexp((high - low + 1).astype(np.float64))[1] - 1
        found = np.empty(len(low), np.int64)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.minima[k][low[at]], self.minima[k][high[at] - 2**k + 1])
        return found
