"""Hard negatives for contrastive training, scored exactly by packed products.

Vectors hold integers. The components that several candidates have at one
place are raised to be non-negative and laid side by side into the bit fields of
one wide integer. Multiplying it with an anchor's component multiplies all of
them, and fields wide enough for the whole sum never run over. So one product of
matrices gives several exact scores in each number, which are then taken apart.

All anchors meet all candidates, in cells of bounded size. A cell hands on an
anchor's best few only. The first pass finds the positives, the second one the
negatives that score near enough to them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from anomalog.llm.storage import Tables

#: Vectors in a block; an anchor block and a candidate block are scored together.
ANCHORS, CANDIDATES = 512, 4096
#: Vectors of each side in one cell, which is one task's work at most.
CELL = 65_536
#: Whole numbers up to this many bits are exact in a double, whose matrix product is by far the fastest.
EXACT_BITS = 53
LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def packed_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner product of each anchor with each candidate (rows of integers), exact within the range of long.

    Products beyond that range become its lowest or highest number.
    """
    size = anchors.shape[1]
    if not size or not len(anchors) or not len(candidates):
        return np.zeros((len(anchors), len(candidates)), np.int64)
    a_bias, c_bias = int(anchors.min()), int(candidates.min())
    a_most, c_most = int(anchors.max()) - a_bias, int(candidates.max()) - c_bias
    width = max(1, (size * a_most * c_most).bit_length())
    if width <= EXACT_BITS and size * (abs(a_bias) + a_most) * (abs(c_bias) + c_most) < HIGHEST // 4:
        return _in_doubles(anchors - a_bias, candidates - c_bias, width, a_bias, c_bias)
    return _in_big_integers(anchors.tolist(), candidates.tolist(), (width + 7) // 8, a_bias, c_bias)


def _in_doubles(anchors: np.ndarray, candidates: np.ndarray, width: int, a_bias: int, c_bias: int) -> np.ndarray:
    """As many fields as a double's whole numbers have room for."""
    fields, count = EXACT_BITS // width, len(candidates)
    padded = np.zeros((-(-count // fields) * fields, candidates.shape[1]))
    padded[:count] = candidates
    shifts = width * np.arange(fields)
    wide = np.tensordot(2.0 ** shifts, padded.reshape(fields, -1, candidates.shape[1]), 1)
    sums = (anchors.astype(float) @ wide.T).astype(np.int64)
    scores = np.concatenate([(sums >> shift) & ((1 << width) - 1) for shift in shifts], axis=1)[:, :count]
    scores += c_bias * anchors.sum(1)[:, None] + a_bias * candidates.sum(1)[None] + anchors.shape[1] * a_bias * c_bias
    return scores


def _in_big_integers(anchors: list, candidates: list, width: int, a_bias: int, c_bias: int) -> np.ndarray:
    """One integer of any length for each component, holding all candidates."""
    wide = [int.from_bytes(b"".join((x - c_bias).to_bytes(width, "little") for x in column), "little")
            for column in zip(*candidates)]
    rest = [a_bias * sum(x - c_bias for x in row) + len(row) * a_bias * c_bias for row in candidates]
    scores = np.empty((len(anchors), len(candidates)), np.int64)
    for n, anchor in enumerate(anchors):
        raised = [x - a_bias for x in anchor]
        sums = sum(x * column for x, column in zip(raised, wide)).to_bytes(width * len(candidates), "little")
        more = c_bias * sum(raised)
        scores[n] = [min(max(int.from_bytes(sums[at * width:(at + 1) * width], "little") + more + rest[at], LOWEST), HIGHEST)
                     for at in range(len(candidates))]
    return scores


def best(scores: np.ndarray, fits: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the `count` greatest fitting scores of each row; of equal ones the first columns."""
    columns = scores.shape[1]
    if max(int(scores.max(initial=0)), -int(scores.min(initial=0))) >= HIGHEST // (columns + 1):
        scores = np.unique(scores, return_inverse=True)[1].reshape(scores.shape)
    order = np.where(fits, scores * columns + np.arange(columns - 1, -1, -1), LOWEST)
    if columns > count:
        order = np.partition(order, columns - count, axis=1)[:, columns - count:]
    rows, at = np.nonzero(order > LOWEST)
    return rows, columns - 1 - order[rows, at] % columns


def matrix(vectors: pa.ListArray, size: int) -> np.ndarray:
    """Lists of integers as rows, filled up with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(vectors), size), np.int64)
    rows[np.arange(size) < lengths[:, None]] = vectors.flatten().to_numpy()
    return rows


class Block:
    """Vectors of one side of a cell, with ids, labels and what else each has."""

    def __init__(self, members: pa.ListScalar):
        fields = members.values
        order = pc.sort_indices(fields.field("id"))
        fields = fields.take(order)
        self.ids, self.labels = fields.field("id").to_numpy(), fields.field("label").to_numpy()
        self.vectors, self.positives = fields.field("vector"), fields.field("positives")
        self.size = int(np.diff(self.vectors.offsets.to_numpy()).max(initial=0))


def find_positives(count: int) -> Callable:
    def find(anchors: Block, others: Block, scores: np.ndarray) -> Iterator[tuple]:
        fits = (anchors.labels[:, None] == others.labels) & (anchors.ids[:, None] != others.ids)
        rows, at = best(scores, fits, count)
        nothing = np.zeros(len(rows), np.int64)
        yield anchors.ids[rows], nothing, nothing, others.ids[at], scores[rows, at]
    return find


def find_negatives(count: int, places: int, least: int, most: int) -> Callable:
    def find(anchors: Block, others: Block, scores: np.ndarray) -> Iterator[tuple]:
        differs = anchors.labels[:, None] != others.labels
        flat, sizes = anchors.positives.flatten(), np.diff(anchors.positives.offsets.to_numpy())
        ids, reached = flat.field("id").to_numpy(), flat.field("score").to_numpy()
        starts = np.cumsum(sizes) - sizes
        for place in range(places):
            having = np.flatnonzero(sizes > place)
            if not len(having):
                return
            at = starts[having] + place
            # whole-number bounds of the two shares, taken apart so that nothing runs over
            whole, rest = np.divmod(reached[at], 100)
            low, high = whole * least - (-rest * least) // 100, whole * most + rest * most // 100
            some = scores[having]
            rows, columns = best(some, differs[having] & (some >= low[:, None]) & (some <= high[:, None]), count)
            yield anchors.ids[having][rows], ids[at][rows], reached[at][rows], others.ids[columns], some[rows, columns]
    return find


FOUND = "anchor_id long, positive_id long, positive_score long, other_id long, score long"
MEMBER = ["id", "label", "vector", "positives"]


def meet(anchors: DataFrame, candidates: DataFrame, sizes: tuple[int, int], find: Callable) -> DataFrame:
    """What `find` says of each anchor block and candidate block; every pair of blocks meets in one cell."""
    spark = anchors.sparkSession
    cores = spark.sparkContext.defaultParallelism
    groups = max(1, -(-sizes[0] // CELL))
    slots = max(1, -(-sizes[1] // CELL), min(4 * cores, -(-sizes[1] // CANDIDATES)))

    def blocks(rows: DataFrame, count: int, size: int, parts: int, mine: str, other: str, others: int) -> DataFrame:
        """Rows dealt evenly into blocks, and blocks copied to all cells where they are needed."""
        number = F.pmod(F.xxhash64("id"), F.lit(max(parts, -(-count // size))))
        return (rows.groupBy(number.alias("block")).agg(F.collect_list(F.struct(*MEMBER)).alias("members"))
                .select("members", (F.col("block") % parts).alias(mine),
                        F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))
                .repartition(groups * slots, "group", "slot"))

    left = blocks(anchors, sizes[0], ANCHORS, groups, "group", "slot", slots).withColumnRenamed("members", "anchors")
    right = blocks(candidates, sizes[1], CANDIDATES, slots, "slot", "group", groups)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some, others in zip(batch["anchors"], batch["members"]):
                some, others = Block(some), Block(others)
                size = max(some.size, others.size)
                products = packed_products(matrix(some.vectors, size), matrix(others.vectors, size))
                for columns in find(some, others, products):
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names=names)

    names = [field.split()[0] for field in FOUND.split(", ")]
    return left.join(right.hint("merge"), ["group", "slot"]).select("anchors", "members").mapInArrow(score, FOUND)


def first(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    """The best `count` rows of each key, numbered from 1; higher scores first, then smaller ids."""
    order = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "other_id"))
    return found.withColumn("rank", order).where(F.col("rank") <= count)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, tables: Tables, positives: int = 5, negatives: int = 3,
                        least_percent: int = 50, most_percent: int = 95) -> DataFrame:
    """For each anchor and each of its positives, the best-scoring rows of other labels that score near the positive.

    `rows` has `id` (long), `label` (long) and `vector` (array<long>); `is_anchor`
    is a condition on them. Positives are an anchor's best rows of its own label.
    Negatives reach between `least_percent` and `most_percent` of the positive's
    score. Ties go to the smaller id.

    Rows with a null in any place take no part. Of rows with one id only the
    first by label and vector counts. Shorter vectors are filled up with zeros.
    """
    whole = F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
    single = (rows.select("id", "label", "vector").where(whole & ~F.exists("vector", F.isnull))
              .groupBy("id").agg(F.min(F.struct("label", "vector")).alias("kept")).select("id", "kept.*"))
    nothing = F.array().cast("array<struct<id: long, score: long>>")
    candidates = tables.save(single.withColumn("positives", nothing))
    anchors = candidates.where(is_anchor)
    sizes = anchors.count(), candidates.count()
    near = first(meet(anchors, candidates, sizes, find_positives(positives)), ["anchor_id"], positives)
    near = near.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct(F.col("other_id").alias("id"), "score")).alias("positives"))
    judged = tables.save(anchors.drop("positives").join(near, "id"))
    found = meet(judged, candidates, sizes, find_negatives(negatives, positives, least_percent, most_percent))
    return first(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "positive_score", F.col("other_id").alias("negative_id"),
        F.col("score").alias("negative_score"), "rank")
