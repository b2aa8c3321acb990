"""Spelling variants: words one edit apart, found by exact signatures of their letters.

A word's letters, each with the number of its occurrence, are a set: "abba" has
a1, b1, b2, a2. One replaced character changes two members of the set, one
inserted or deleted character changes one. All possible members are dealt into
four parts, so two parts at least stay as they are. Each word therefore signs
with every pair of its parts, and words one edit apart share a signature.

Words made of the same syllables share letters, so signatures alone would bring
too many words together. The edit also leaves one half of the word alone, and
that half is part of the key. Words with equal keys are then compared exactly.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from anomalog.llm import hashing
from anomalog.llm.storage import Tables

#: All letters lie below code point 256, so a word has one byte for each character in Latin-1.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = bytes(hashing.LOWER)
PARTS = 4
#: Two changed members spare one of these pairs of parts, one changed member spares one of the two last named.
SPARED = [pair for pair in combinations(range(PARTS), 2) if pair not in ((0, 1), (2, 3))] + [(0, 1), (2, 3)]
#: Words that a task counts before it hands them on.
HELD = 500_000


def count_words(documents: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """(word, n): how often each word occurs in all whole texts, A-Z in lower case.

    Words under `shortest` characters or `least` occurrences are left out. Null
    and empty texts have no words. Repeated rows count each time.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(WORD.findall((text.as_py() or "").encode().translate(LOWER).decode()))
                if len(found) >= HELD:
                    yield pa.RecordBatch.from_pydict({"word": list(found), "n": list(found.values())}, schema=schema)
                    found.clear()
        yield pa.RecordBatch.from_pydict({"word": list(found), "n": list(found.values())}, schema=schema)

    schema = pa.schema([("word", pa.string()), ("n", pa.int64())])
    counted = documents.select("text").mapInArrow(count, "word string, n long").where(F.length("word") >= shortest)
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def signatures(words: list[str]) -> np.ndarray:
    """Join keys, one row for each word.

    The first twelve are those of the word as it is. The last four are those it
    shares with words that have one character less.
    """
    data = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(words)), sizes)
    order = np.lexsort((data, owner))
    letters = data[order].astype(np.int64)
    first = np.append(True, (letters[1:] != letters[:-1]) | (owner[1:] != owner[:-1]))
    occurrence = np.arange(len(letters)) - np.maximum.accumulate(np.where(first, np.arange(len(letters)), 0))
    parts = np.zeros((len(words), PARTS), np.uint64)
    members = hashing.mix(hashing.mix(letters.astype(np.uint64) + np.uint64(1)) + occurrence.astype(np.uint64))
    np.add.at(parts, (owner, (letters + occurrence) % PARTS), members)

    running = hashing.sums(data)
    keys = []
    for sizes_seen, skipped, pairs in ((sizes, 0, SPARED), (sizes - 1, 1, SPARED[-2:])):
        middle = starts + np.maximum(sizes_seen, 0) // 2
        halves = (hashing.spans(running, starts, middle),
                  hashing.mix(hashing.spans(running, middle + skipped, starts + sizes) + np.uint64(1)))
        for n, (a, b) in enumerate(pairs, len(SPARED) - len(pairs)):
            signed = hashing.mix(parts[:, a] + np.uint64(n)) ^ hashing.mix(hashing.mix(parts[:, b]) + sizes_seen.astype(np.uint64))
            keys += [hashing.mix(signed + half) for half in halves]
    return np.stack(keys, 1).view(np.int64)


@F.arrow_udf(ArrayType(LongType()))
def join_keys(words: pa.Array) -> pa.Array:
    keys = signatures(words.to_pylist())
    return pa.ListArray.from_arrays(np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32), keys.ravel())


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for every two words of a (word, n) table one edit apart, in both directions.

    An edit is one inserted, deleted or replaced character. Words must be
    distinct, not empty, and made of the letters that count_words finds. Each has
    many keys, which Spark's estimate of the table's size leaves out, so the join
    is named.
    """
    keyed = words.select("word", "n", F.posexplode(join_keys("word")).alias("at", "key"))
    longer = F.col("at") >= 2 * len(SPARED)
    short = keyed.where(~longer).select("key", "word", "n")
    other = keyed.select("key", F.col("word").alias("near"), F.col("n").alias("near_n"), longer.alias("longer"))
    links = (short.join(other.hint("merge"), "key")
             .where((F.col("longer") | (F.col("word") < F.col("near"))) & (F.levenshtein("word", "near", 1) == 1))
             .select("word", "n", "near", "near_n").distinct())
    return links.union(links.select("near", "near_n", "word", "n"))


def group_variants(words: DataFrame, tables: Tables, ratio: int = 2) -> DataFrame:
    """For each word of a (word, n) table the more usual spelling that it stands for.

    `form` is the most frequent near word, of equals the first by code points,
    if it occurs `ratio` times as often at least, else null; `form_n` its count.
    `root` follows forms to the last one, and is the word itself without any.
    `n_near` counts near words. Saved words are far smaller than in memory, so no
    join here is left to a guess by size.
    """
    words = tables.save(words)
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    found = words.join(best.hint("merge"), "word", "left")
    usual = -F.col("best.rank") >= ratio * F.col("n")
    formed = tables.save(found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, -F.col("best.rank")).alias("form_n")))

    # every step doubles how far a root is followed; counts at least double along the way, so it is short
    roots = tables.save(formed.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        after = tables.save(roots.join(ahead.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                     F.col("next").isNotNull().alias("moved")))
        tables.drop(roots)
        roots = after.select("word", "root")
        if after.where("moved").isEmpty():
            break
    return formed.join(roots.hint("merge"), "word", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
