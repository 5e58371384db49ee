"""Suffix arrays by induced sorting, with numpy doing each step for a whole bucket at once."""

from __future__ import annotations

import numpy as np


class Text:
    """Strings over the symbols 1 to 256, each ended by a 0, to be sorted by their suffixes.

    Suffixes are ordered by at least their first ``depth`` symbols or up to the end of their
    string; beyond that, their order is arbitrary.
    """

    def __init__(self, symbols: np.ndarray, depth: int):
        self.t = symbols.astype(np.uint16)
        self.depth = depth
        n = len(self.t)
        # A suffix is small if it sorts before the next one, which its first change of symbol tells.
        step = np.sign(np.diff(self.t.astype(np.int32)))
        change = np.minimum.accumulate(np.where(step != 0, np.arange(n - 1), n - 1)[::-1])[::-1]
        self.small = np.append(np.append(step, 1)[change] > 0, True)
        self.leftmost = np.flatnonzero(self.small[1:] & ~self.small[:-1]) + 1
        if not len(self.leftmost) or self.leftmost[-1] != n - 1:
            self.leftmost = np.append(self.leftmost, n - 1)
        self.leftmost = self.leftmost.astype(np.int32)

    def _deal(self, found: np.ndarray, small: bool, parts: list[list[np.ndarray]], own: int) -> np.ndarray:
        """Put the suffixes one symbol longer than ``found`` into their buckets; returns those of bucket ``own``."""
        longer = found[found > 0] - 1
        longer = longer[self.small[longer] == small]
        symbol = self.t[longer]
        order = np.argsort(symbol, kind="stable")
        longer, symbol = longer[order], symbol[order]
        same = longer[:0]
        cuts = np.flatnonzero(np.diff(symbol)) + 1
        for part, c in zip(np.split(longer, cuts), symbol[np.append(0, cuts)] if len(symbol) else ()):
            parts[c].append(part)
            if c == own:
                same = part
        return same

    def induce(self, leftmost: np.ndarray) -> np.ndarray:
        """The order of all suffixes that follows from that of the leftmost small ones."""
        large: list[list[np.ndarray]] = [[] for _ in range(257)]
        small: list[list[np.ndarray]] = [[] for _ in range(257)]
        none = np.zeros(0, np.int32)
        by_symbol = leftmost[np.argsort(self.t[leftmost], kind="stable")]
        ends = np.searchsorted(self.t[by_symbol], np.arange(258))
        for c in range(257):
            found = np.concatenate([none, *large[c]])
            while len(found):
                found = self._deal(found, False, large, c)
            self._deal(by_symbol[ends[c]:ends[c + 1]], False, large, c)
        out: list[np.ndarray] = []
        for c in range(256, -1, -1):
            found = np.concatenate([none, *small[c]])
            while len(found):
                found = self._deal(found, True, small, c)
            larger = np.concatenate([none, *large[c]])
            self._deal(larger[::-1], True, small, c)
            last = [np.array([len(self.t) - 1], np.int32)] if c == 0 else []
            out.append(np.concatenate([none, *small[c], *last])[::-1])
            out.append(larger)
        return np.concatenate(out[::-1])

    def _name(self, order: np.ndarray) -> np.ndarray:
        """Ranks of the substrings from each leftmost small suffix to the next, in the given order."""
        ends = np.full(len(self.t), 0, np.int32)
        ends[self.leftmost[:-1]] = np.diff(self.leftmost)
        length = ends[order]
        left = np.flatnonzero(length[1:] == length[:-1])
        place = 0
        same = np.zeros(len(order), bool)
        top = len(self.t) - 1
        while len(left):
            left = left[self.t[np.minimum(order[left] + place, top)] == self.t[np.minimum(order[left + 1] + place, top)]]
            done = length[left] <= place
            same[left[done] + 1] = True
            left = left[~done]
            place += 1
        return np.cumsum(~same)

    def sort(self) -> np.ndarray:
        """The suffix array."""
        marked = np.zeros(len(self.t), bool)
        marked[self.leftmost] = True
        order = self.induce(self.leftmost)
        order = order[marked[order]]
        rank = np.zeros(len(self.t), np.int64)
        rank[order] = self._name(order)
        names = rank[self.leftmost]
        # The shorter text of these names is sorted by joining the names of two or three places at a
        # time, as many as fit into 63 bits, until they reach as deep as asked.
        n, span = len(names), 1
        joined = 3 if n < 1 << 20 else 2
        while span * 2 < self.depth + 2 and names.max() < n:
            padded, key = np.append(names, np.zeros(span * joined, np.int64)), names
            for i in range(1, joined):
                key = key * (n + 1) + padded[i * span:i * span + n]
            by = np.argsort(key)
            names = np.empty(n, np.int64)
            names[by] = np.cumsum(np.diff(key[by], prepend=-1) != 0)
            span *= joined
        return self.induce(self.leftmost[np.argsort(names)])

    def common_prefixes(self, order: np.ndarray) -> np.ndarray:
        """For each position, how many symbols its suffix shares with the one before it in ``order``,
        which may leave out suffixes.

        Where the suffixes one symbol longer are neighbours too, that is one less than theirs.
        So only the others are compared.
        """
        n, t = len(self.t), self.t
        before = np.full(n, -1, np.int64)
        before[order[1:]] = order[:-1]
        follows = np.zeros(n, bool)
        follows[1:] = (before[1:] > 0) & (before[:-1] == before[1:] - 1) & (t[:-1] > 0) & (t[:-1] == t[np.maximum(before[1:] - 1, 0)])
        start = np.flatnonzero(~follows)
        shared = np.zeros(n, np.int64)
        left, place = start[before[start] >= 0], 0
        while len(left):
            here = t[left + place]
            left = left[(here > 0) & (here == t[before[left] + place])]
            place += 1
            shared[left] = place
        head = np.maximum.accumulate(np.where(follows, 0, np.arange(n)))
        return shared[head] - (np.arange(n) - head)
