"""Pack documents' token ids into fixed windows, choosing windows by the sum of squares.

A level array counts the open windows at each fill level. A piece goes where
the sum of the squared counts ends lowest, which keeps windows of many levels
open and so a fitting one for most pieces to come. Documents longer than a
window first fill whole windows of their own. Each task packs what it reads,
one piece after the other; nothing is shuffled.

Windows stay as this rule filled them. When a task ends, or holds more than
OPEN_TOKENS in open windows, the fullest are topped up with what the emptiest
hold, cut to the exact room, so that one window at most stays partly filled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from anomalog.llm.tokens import BatchEncoder

#: Ids that a task holds in open windows at most, four bytes each.
OPEN_TOKENS = 8_000_000

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class Packer:
    """Places pieces (doc_id, start, ids, doc_tokens) and hands out full windows as lists of pieces."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        #: Open windows by level, and their number. Level 0 is a new window, of which there are always some.
        self.open, self.counts, self.held = defaultdict(list), np.zeros(capacity + 1, np.int64), 0

    def take(self, level: int) -> list:
        """An open window of this level, which is then no longer among them."""
        self.counts[level] -= 1
        self.held -= level
        return self.open[level].pop()

    def keep(self, window: list, level: int) -> None:
        self.counts[level] += 1
        self.held += level
        self.open[level].append(window)

    def place(self, piece: tuple) -> list | None:
        """Put a piece shorter than a window into the best one; returns that window if it is now full."""
        size = len(piece[2]) // 4
        counts, top = self.counts, self.capacity - size
        # change of the sum of squares: a window leaves its level, and arrives at another unless it is full
        change = 2 * counts[size:] + 1
        change[-1] = 0
        change[1:] += np.where(counts[1:top + 1] > 0, 1 - 2 * counts[1:top + 1], 4 * counts.sum() + 4)
        level = top - int(np.argmin(change[::-1]))
        window = self.take(level) if level else []
        window.append(piece)
        if level + size == self.capacity:
            return window
        self.keep(window, level + size)
        return None

    def top_up(self, held: int = 0) -> Iterator[list]:
        """Fill the fullest open windows from the emptiest until at most `held` ids are left; only the last can be short."""
        while self.held > held:
            level = int(np.flatnonzero(self.counts)[-1])
            window = self.take(level)
            while level < self.capacity and self.held:
                least = int(np.flatnonzero(self.counts)[0])
                donor = self.take(least)
                doc_id, start, ids, tokens = donor.pop()
                moved = min(self.capacity - level, len(ids) // 4)
                window.append((doc_id, start, ids[:4 * moved], tokens))
                if 4 * moved < len(ids):
                    donor.append((doc_id, start + moved, ids[4 * moved:], tokens))
                if donor:
                    self.keep(donor, least - moved)
                level += moved
            yield window


def pack(documents: DataFrame, capacity: int = 2048, encode: BatchEncoder | None = None) -> DataFrame:
    """Pieces of (doc_id, ids) and their places: sequence_id, and offset there from 0 without gaps.

    ids are binary, four little-endian bytes each. Documents without ids have
    no piece. Repeated doc_ids are packed as often as they occur. With `encode`,
    documents are (doc_id, text), and the tasks that pack them encode them first.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, number, rows = Packer(capacity), TaskContext.get().partitionId() << 33, []

        def seal(window: list) -> None:
            nonlocal number
            offset = 0
            for doc_id, start, ids, tokens in window:
                rows.append((doc_id, start, len(ids) // 4, ids, tokens, number, offset))
                offset += len(ids) // 4
            number += 1

        def batch_of_rows() -> pa.RecordBatch:
            kinds = [pa.binary() if n == 3 else pa.int64() for n in range(7)]
            columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)]
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, [part.split()[0] for part in PIECES.split(", ")])

        for batch in encode(batches) if encode else batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                tokens = len(ids or b"") // 4
                whole = tokens - tokens % capacity
                for start in range(0, whole, capacity):
                    seal([(doc_id, start, ids[4 * start:4 * (start + capacity)], tokens)])
                if whole < tokens and (full := packer.place((doc_id, whole, ids[4 * whole:], tokens))):
                    seal(full)
                if packer.held > OPEN_TOKENS:
                    for window in packer.top_up(OPEN_TOKENS // 2):
                        seal(window)
                if len(rows) >= 2000:
                    yield batch_of_rows()
        for window in packer.top_up():
            seal(window)
        if rows:
            yield batch_of_rows()

    return documents.select("doc_id", "text" if encode else "ids").mapInArrow(fill, PIECES)
