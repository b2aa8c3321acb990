"""Remove long byte strings that occur more than once in a corpus.

Substrings of fixed lengths are matched by their hashes, which a task can take
at any offset by itself. Nothing is sorted. What Spark brings together each
round are equal hashes; positions with a unique one leave.

First round: every string of LENGTH bytes holds a seed, the least of its
SEED-byte substrings. Equal strings hold equal seeds at the same offset, so
only two or three of a hundred positions are compared. Seeds found once leave.
Second round: the strings that share a seed form a stretch of text. Where the
whole stretch occurs again, so do all its strings.
Last round: what is left is compared string by string, as pairs of the hashes
of both halves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anomalog.llm import hashing
from anomalog.llm.storage import Tables

LENGTH, SEED = 200, 144
SEEDS = "seed long, stretch long, doc_id long, first int, last int"


def seeds(data: np.ndarray, length: int = LENGTH, seed: int = SEED) -> list[np.ndarray]:
    """Columns of SEEDS but doc_id: hash of each seed and its stretch, first and last string that hold it."""
    if len(data) < length:
        return [np.zeros(0, np.int64)] * 4
    running = hashing.sums(data)
    places = np.arange(len(data) - seed + 1)
    ranks = hashing.spans(running, places, places + seed)
    least, width, reach = (ranks & np.uint64(0xFFFFFFFF00000000)) | places.astype(np.uint64), length - seed + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[:reach - width], least[width - reach:])
    holders = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(np.diff(holders)) + 1])
    last = np.concatenate([first[1:] - 1, [len(holders) - 1]])
    return [ranks[holders[first]].view(np.int64), hashing.spans(running, first, last + length).view(np.int64), first, last]


def utf8(text: pa.Scalar) -> np.ndarray:
    return np.frombuffer((text.as_py() or "").encode(), np.uint8)


def find_seeds(documents: DataFrame) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                found = [seeds(utf8(text)) for text in some.column(1)]
                ids = np.repeat(some.column(0).to_numpy(zero_copy_only=False), [len(columns[0]) for columns in found])
                seed, stretch, first, last = (np.concatenate(columns) for columns in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(seed), pa.array(stretch), pa.array(ids, pa.int64(), from_pandas=True),
                     pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))],
                    ["seed", "stretch", "doc_id", "first", "last"])

    return documents.select("doc_id", "text").mapInArrow(rows, SEEDS)


def list_strings(documents: DataFrame, stretches: DataFrame) -> DataFrame:
    """Each string of the given stretches as the pair of its halves' ranks."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        half = LENGTH // 2
        for batch in batches:
            for doc_id, text, ranges in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                running = hashing.sums(utf8(text))
                first, last, alone = (ranges.values.field(name).to_numpy(zero_copy_only=False) for name in ("first", "last", "alone"))
                sizes = last - first + 1
                starts = np.arange(sizes.sum()) + np.repeat(first - (np.cumsum(sizes) - sizes), sizes)
                alone = np.repeat(alone, sizes)
                left = hashing.spans(running, starts, starts + half).view(np.int64)
                right = hashing.spans(running, starts + half, starts + 2 * half).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(left), pa.array(right), pa.array(np.full(len(starts), doc_id)), pa.array(starts.astype(np.int32)), pa.array(alone)],
                    ["left", "right", "doc_id", "first", "alone"])

    ranges = stretches.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last", "alone")).alias("ranges"))
    return (documents.select("doc_id", "text").join(ranges, "doc_id").select("doc_id", "text", "ranges")
            .mapInArrow(rows, "left long, right long, doc_id long, first int, alone boolean"))


def repeated_ranges(documents: DataFrame, tables: Tables) -> DataFrame:
    """(doc_id, first, last): starts of strings of LENGTH bytes that also start anywhere else."""
    found = tables.save(find_seeds(documents))
    frequent = tables.save(found.groupBy("seed").agg(F.count("*").alias("places")).where("places > 1").select("seed"))
    shared = tables.save(found.join(frequent, "seed"))
    tables.drop(found)

    # one place stands for all places with the same stretch
    one = F.min(F.struct("doc_id", "first", "last"))
    stretches = tables.save(shared.groupBy("seed", "stretch").agg(F.count("*").alias("places"), one.alias("one")))
    again = tables.save(stretches.where("places > 1").select("seed", "stretch"))
    settled = shared.join(again, ["seed", "stretch"]).select("doc_id", "first", "last")
    mixed = tables.save(stretches.groupBy("seed").agg(F.count("*").alias("kinds")).where("kinds > 1").select("seed"))
    unsettled = stretches.join(mixed, "seed").select("one.*", (F.col("places") == 1).alias("alone"))

    strings = tables.save(list_strings(documents, unsettled))
    twice = tables.save(strings.groupBy("left", "right").agg(F.count("*").alias("places")).where("places > 1").select("left", "right"))
    rest = strings.where("alone").join(twice, ["left", "right"]).select("doc_id", "first", F.col("first").alias("last"))
    ranges = tables.save(settled.union(rest))
    for table in (shared, strings):
        tables.drop(table)
    return ranges


def cut(data: bytes, ranges: pa.StructArray | None) -> tuple[bytes, int]:
    """The bytes outside all strings that start in the ranges, and how many runs were cut out.

    A long text can have a range for nearly each of its bytes, so they stay in Arrow's columns.
    """
    if not ranges:
        return data, 0
    edge = np.zeros(len(data) + 1, np.int32)
    np.add.at(edge, ranges.field("first").to_numpy(), 1)
    np.add.at(edge, ranges.field("last").to_numpy() + LENGTH, -1)
    gone = np.cumsum(edge[:-1]) > 0
    runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
    return np.frombuffer(data, np.uint8)[~gone].tobytes(), runs


def remove_repeats(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Documents with `kept`, the UTF-8 bytes left of each text, n_bytes before and n_spans cut out.

    Every byte covered by a string of LENGTH bytes that starts anywhere else
    as well is cut, at all its places. Null and shorter texts lose nothing.
    Rows that share a doc_id must share their text, and count as copies of
    each other; rows without doc_id keep their text.
    """
    tables = Tables(spark, "repeats")

    @F.arrow_udf("struct<kept: binary, n_spans: bigint>")
    def trim(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        rows = [cut((text.as_py() or "").encode(), some.values) for text, some in zip(texts, ranges)]
        return pa.array([{"kept": kept, "n_spans": runs} for kept, runs in rows],
                        pa.struct([("kept", pa.binary()), ("n_spans", pa.int64())]))

    ranges = (repeated_ranges(documents, tables).groupBy("doc_id")
              .agg(F.collect_list(F.struct("first", "last")).alias("repeated_ranges")))
    joined = documents.join(ranges, "doc_id", "left").withColumn("trimmed", trim("text", "repeated_ranges"))
    return joined.select(*documents.columns, F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                         "trimmed.kept", "trimmed.n_spans")
