"""Token files in which any token can be read without decoding its neighbours.

An id is cut into chunks of eight bits. The first chunks of all ids lie side
by side, then the second chunks of those ids that have one, and so on. A
bitmap for each level marks the ids that go on, and a directory of running
counts tells where in the next level they do. Small ids take one byte.

A file holds whole documents in ascending doc_id order: a line of JSON with
the sizes, then doc_ids and ends of documents (eight bytes each), then each
level's chunks, bitmap and directory.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from anomalog.llm.tokens import BatchEncoder

#: A new file is begun beyond so many ids, so a writer holds a few MB.
FILE_TOKENS = 1_000_000
#: Bits between two entries of a directory.
STEP = 512

FILES = "part int, number int, file string, docs long, tokens long"
READ = "doc_id long, start long, ids binary"


def encode_levels(ids: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Chunks, bitmap and directory of each level."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest) or not levels:
        more = rest > 0xFF
        counts = np.add.reduceat(more, np.arange(0, len(more), STEP), dtype=np.int64) if len(more) else more
        directory = np.concatenate([[0], np.cumsum(counts)]).astype("<u4")
        levels.append((rest.astype(np.uint8), np.packbits(more, bitorder="little"), directory))
        rest = rest[more] >> 8
    return levels


class TokenFile:
    """Reads ids of one file's bytes by position."""

    def __init__(self, data: bytes):
        end = data.index(b"\n") + 1
        head, self.levels = json.loads(data[:end]), []
        self.nulls = head["nulls"]
        self.doc_ids = np.frombuffer(data, "<i8", head["docs"], end)
        end += 8 * head["docs"]
        self.ends = np.frombuffer(data, "<i8", head["docs"], end)
        end += 8 * head["docs"]
        for size in head["levels"]:
            level = []
            for kind, count in (("u1", size), ("u1", -(-size // 8)), ("<u4", -(-size // STEP) + 1)):
                level.append(np.frombuffer(data, kind, count, end))
                end += level[-1].nbytes
            self.levels.append(level)

    def going_on(self, level: int, position: int) -> int:
        """How many ids before a position have a chunk in the next level."""
        _, bitmap, directory = self.levels[level]
        block = position // STEP
        bits = np.unpackbits(bitmap[block * STEP // 8:-(-position // 8)], count=position - block * STEP, bitorder="little")
        return int(directory[block]) + int(bits.sum())

    def ids(self, start: int, stop: int, level: int = 0) -> np.ndarray:
        """The ids in [start, stop), reading only their own chunks."""
        chunks, bitmap, _ = self.levels[level]
        found = chunks[start:stop].astype("<u4")
        more = np.unpackbits(bitmap[start // 8:-(-stop // 8)], bitorder="little")[start % 8:][:stop - start].astype(bool)
        if more.any():
            first = self.going_on(level, start)
            found[more] |= self.ids(first, first + int(more.sum()), level + 1) << 8
        return found


def file_parts(doc_ids: list[int | None], ids: list[bytes]) -> Iterator[bytes]:
    """A file's bytes, part by part; documents without a doc_id come first."""
    levels, nulls = encode_levels(np.frombuffer(b"".join(ids), "<u4")), doc_ids.count(None)
    yield json.dumps({"docs": len(ids), "nulls": nulls, "levels": [len(level[0]) for level in levels]}).encode() + b"\n"
    yield np.array([0] * nulls + doc_ids[nulls:], "<i8").tobytes()
    yield np.cumsum([len(some) // 4 for some in ids]).astype("<i8").tobytes()
    for level in levels:
        yield from (array.tobytes() for array in level)


def write_token_files(documents: DataFrame, folder: str, tables, encode: BatchEncoder | None = None) -> DataFrame:
    """Write (doc_id, ids) in ascending doc_id order; returns the list of files in that order.

    `documents` is ranged and sorted by doc_id already. Each attempt of a task
    writes files of its own names; only those of the attempt that succeeded
    are listed. Null ids count as none. Rows without a doc_id come first. With
    `encode`, documents are (doc_id, text), and the tasks that write them encode them.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = pyarrow.fs.FileSystem.from_uri(folder)
        system.create_dir(path, recursive=True)
        part, number, doc_ids, ids = TaskContext.get().partitionId(), 0, [], []

        def flush() -> pa.RecordBatch:
            name = f"{uuid.uuid4().hex}.ids"
            with system.open_output_stream(f"{path}/{name}", compression=None) as out:
                for some in file_parts(doc_ids, ids):
                    out.write(some)
            row = [part], [number], [name], [len(ids)], [sum(map(len, ids)) // 4]
            return pa.RecordBatch.from_arrays(
                [pa.array(value, kind) for value, kind in zip(row, (pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64()))],
                ["part", "number", "file", "docs", "tokens"])

        held = 0
        for batch in encode(batches) if encode else batches:
            for doc_id, some in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                doc_ids.append(doc_id)
                ids.append(some or b"")
                held += len(ids[-1]) // 4
                if held >= FILE_TOKENS:
                    yield flush()
                    number, held, doc_ids, ids = number + 1, 0, [], []
        if ids:
            yield flush()

    return tables.save(documents.select("doc_id", "text" if encode else "ids").mapInArrow(write, FILES))


def read_token_files(spark: SparkSession, files: DataFrame, folder: str) -> DataFrame:
    """Each document's ids and how many ids all documents before it have.

    Only the list of files, a row for some million ids, is put in order in one
    task; each file is read by a task of its own.
    """
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = pyarrow.fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, offset in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with system.open_input_file(f"{path}/{name}") as file:
                    found = TokenFile(file.read())
                starts = np.concatenate([[0], found.ends[:-1]])
                for at in range(0, len(starts), 1000):
                    some = slice(at, at + 1000)
                    first, edges = int(starts[at]), found.ends[some] * 4
                    data = found.ids(first, int(edges[-1]) // 4).tobytes()
                    ids = [data[a - 4 * first:b - 4 * first] for a, b in zip((starts[some] * 4).tolist(), edges.tolist())]
                    unnamed = np.arange(len(starts))[some] < found.nulls
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found.doc_ids[some], mask=unnamed), pa.array(offset + starts[some]), pa.array(ids, pa.binary())],
                        ["doc_id", "start", "ids"])

    spread = placed.repartition(spark.sparkContext.defaultParallelism * 4, "file")
    return spread.mapInArrow(read, READ)
