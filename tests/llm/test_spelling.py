"""Spelling variants against a comparison of all pairs, on made-up words."""

import contextlib
import io
import random
from collections import Counter
from itertools import product

import pytest

from anomalog.llm import queries, spelling
from anomalog.llm.storage import Tables


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:n] + b[n + 1:] == a for n in range(len(b)))


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    near = {word: [other for other in counts if one_edit(word, other)] for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best is not None and counts[best] >= 2 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] is not None else word
    return {word: (n, len(near[word]), form[word], counts.get(form[word]), root(word)) for word, n in counts.items()}


def grouped(spark, counts: dict[str, int]) -> dict[str, tuple]:
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    return {row.word: (row.n, row.n_near, row.form, row.form_n, row.root)
            for row in spelling.group_variants(words, Tables(spark, "spelling")).collect()}


def test_all_words_of_few_letters(spark):
    rng = random.Random(5)
    words = ["".join(letters) for size in (1, 2, 3, 4, 5) for letters in product("abé", repeat=size)]
    counts = {word: rng.choice([1, 2, 3, 5, 9, 30, 200]) for word in words}
    assert grouped(spark, counts) == expected(counts)


def test_words_of_equal_letters(spark):
    rng = random.Random(6)
    syllables = ["th", "ing", "er", "ti", "on"]
    counts = {"".join(rng.sample(syllables, 4)): rng.randint(1, 99) for _ in range(80)}
    for word in list(counts):
        at = rng.randrange(len(word))
        counts.setdefault(word[:at] + rng.choice(["", "x", "e", word[at] * 2]) + word[at + 1:], rng.randint(1, 9))
    assert grouped(spark, counts) == expected(counts)


def test_chains_of_forms(spark):
    counts = {"a" * size: 2 ** size for size in range(1, 40)}
    assert {row[-1] for row in grouped(spark, counts).values()} == {"a" * 39}


def test_counts_on_odd_texts(spark, odd):
    found = {row.word: row.n for row in spelling.count_words(odd, shortest=3, least=1).collect()}
    words = Counter()
    for row in odd.collect():
        text = "".join(char.lower() if char.isascii() else char for char in row.text or "")
        words.update("".join(char if char.isascii() and char.isalpha() or "À" <= char <= "ÿ" else " " for char in text).split())
    assert found == {word: n for word, n in words.items() if len(word) >= 3}


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_no_words(spark, texts):
    documents = spark.createDataFrame([(text, 1) for text in texts], "text string, word int")
    assert queries.group_spellings(spark, documents).collect() == []


def test_keys_of_words_are_not_broadcast(spark):
    words = spark.createDataFrame([("abbey", 1), ("abby", 2)], "word string, n long")
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        spelling.near_words(words).explain()
    assert "SortMergeJoin" in plan.getvalue() and "Broadcast" not in plan.getvalue()
