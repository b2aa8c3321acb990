"""Hashes of all words or byte windows of a text at once, the same in every process.

A text's bytes are summed up with the powers of an odd number, modulo 2**64.
The difference of two such sums, shifted back to the start, depends on the
bytes between them only. Good for windows of up to a few hundred bytes and
for words; equal bytes always give equal hashes.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
#: White space as the corpus counts words: space, and tab to carriage return.
BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
VALUES = np.random.default_rng(7).integers(1, 2**64 - 1, 256, np.uint64)

_powers: list[np.ndarray] = []


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**n and its inverse for n below size, grown as texts need."""
    if not _powers or len(_powers[0]) < size:
        grown, room = [], 1 << max(16, (size - 1).bit_length())
        for base in (BASE, pow(BASE, -1, 2**64)):
            factors = np.full(room, base, np.uint64)
            factors[0] = 1
            grown.append(np.cumprod(factors, dtype=np.uint64))
        _powers[:] = grown
    return _powers[0][:size], _powers[1][:size]


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole number."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(29))


def sums(data: np.ndarray) -> np.ndarray:
    """Running sums over a text's bytes, with 0 in front."""
    found = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(VALUES[data] * powers(len(data))[0], out=found[1:], dtype=np.uint64)
    return found


def spans(running: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start to its stop."""
    return mix((running[stops] - running[starts]) * powers(len(running))[1][starts])


def words(text: str, lower: bool = False) -> np.ndarray:
    """Hash of each word of a text, in order."""
    data = np.frombuffer(text.encode(), np.uint8)
    if lower:
        data = LOWER[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[True], BLANK[data], [True]])))
    return spans(sums(data), edges[::2], edges[1::2]) if len(edges) else np.zeros(0, np.uint64)


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of `size` words."""
    count = max(0, len(words) - size + 1)
    found = np.zeros(count, np.uint64)
    for n in range(size):
        found = mix(found + np.uint64(n + 1)) ^ words[n:n + count] if n else words[:count].copy()
    return mix(found)
