"""Byte pair merging of many words at once, held as ragged arrays.

All words lie one after another in one array. In each round every word merges
its pair of lowest rank, at all places where it stands. Words without a pair
that can be merged leave the array, so late rounds touch few words.
"""

from __future__ import annotations

import numpy as np

NEVER = np.iinfo(np.int64).max
#: Symbols merged together at a time, unless one word alone has more.
SYMBOLS = 500_000


class MergeRanks:
    """The merge list: for each pair of symbols its rank and the symbol it becomes."""

    def __init__(self, left, right, made):
        self.size = int(max(np.max(left), np.max(right), np.max(made))) + 1
        keys = np.asarray(left, np.int64) * self.size + np.asarray(right, np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks, self.made = keys[order], order, np.asarray(made, np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, NEVER where the two cannot be merged."""
        keys = left * self.size + right
        place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[place] == keys, self.ranks[place], NEVER)

    def merge(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What is left of each word's symbols, and how many; no word may be empty."""
        stops = np.cumsum(sizes)
        cuts = [0]
        while cuts[-1] < len(sizes):
            done = stops[cuts[-1] - 1] if cuts[-1] else 0
            cuts.append(max(cuts[-1] + 1, int(np.searchsorted(stops, done + SYMBOLS, "right"))))
        merged = [self._merge(symbols[stops[a] - sizes[a]:stops[b - 1]], sizes[a:b]) for a, b in zip(cuts, cuts[1:])]
        if not merged:
            return symbols, sizes
        return tuple(map(np.concatenate, zip(*merged)))

    def _merge(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        symbols, owner = symbols.astype(np.int64), np.repeat(np.arange(len(sizes)), sizes)
        last = np.append(owner[1:] != owner[:-1], True)
        ranks = np.append(self.rank(symbols[:-1], symbols[1:]), NEVER)
        ranks[last] = NEVER
        ended = []
        while len(symbols):
            starts = np.flatnonzero(np.append(True, last[:-1]))
            lengths = np.diff(np.append(starts, len(symbols)))
            lowest = np.minimum.reduceat(ranks, starts)
            going = np.repeat(lowest < NEVER, lengths)
            if not going.all():
                ended.append((owner[~going], symbols[~going]))
                lowest, lengths = lowest[lowest < NEVER], lengths[lowest < NEVER]
                symbols, owner, last, ranks = (x[going] for x in (symbols, owner, last, ranks))
                if not len(symbols):
                    break
            found = ranks == np.repeat(lowest, lengths)
            at = np.flatnonzero(found)
            # "aaa" has its pair at two places that share a symbol; the left one goes first
            run_start = np.append(True, np.diff(at) > 1)
            offset = np.arange(len(at)) - np.maximum.accumulate(np.where(run_start, np.arange(len(at)), 0))
            at = at[offset % 2 == 0]
            symbols[at] = self.made[ranks[at]]
            last[at] = last[at + 1]
            kept = np.ones(len(symbols), bool)
            kept[at + 1] = False
            at = at - np.arange(len(at))
            symbols, owner, last, ranks = (x[kept] for x in (symbols, owner, last, ranks))
            changed = np.concatenate([at, at[at > 0] - 1])
            after = np.minimum(changed + 1, len(symbols) - 1)
            ranks[changed] = np.where(last[changed], NEVER, self.rank(symbols[changed], symbols[after]))
        owners, left = map(np.concatenate, zip(*ended))
        return left[np.argsort(owners, kind="stable")], np.bincount(owners, minlength=len(sizes))
