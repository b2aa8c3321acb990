"""Token counts against the tokenizers library, on made-up texts."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from anomalog.llm import queries, token_counts
from anomalog.llm.merging import MergeRanks

BYTES = queries.BYTE_TOKENIZER


@pytest.fixture(scope="module")
def library(tokenizers_dir):
    return Tokenizer.from_file(os.path.join(tokenizers_dir, BYTES))


def test_random_texts(library, tokenizers_dir):
    rng, signs = random.Random(4), [*"ab 's\n\t é1.²漢 \x1c🎉", "the", "ing", " ", " ", "<|endoftext|>"]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 40))) for _ in range(5000)] + ["ab" * 3000 + "a" * 5001]
    counter = token_counts.TokenCounter(token_counts.read_definition(BYTES))
    assert counter.count(texts) == [len(library.encode(text, add_special_tokens=False).ids) for text in texts]


def test_worker_forgets_and_goes_on(library, monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED", 100)
    counter = token_counts.TokenCounter(token_counts.read_definition(BYTES))
    for text in ("some words here", "other words there", "some words here"):
        assert counter.count([text]) == [len(library.encode(text).ids)]


def test_merging_by_ranks_one_at_a_time():
    rng = random.Random(9)
    # symbols 0 to 2, and one for each merge of two earlier ones
    pairs = []
    while len(pairs) < 30:
        pair = rng.randrange(3 + len(pairs)), rng.randrange(3 + len(pairs))
        if pair not in pairs:
            pairs.append(pair)
    words = [[rng.randrange(3) for _ in range(rng.randint(1, 30))] for _ in range(400)]

    def merge(word):
        while True:
            ranks = [pairs.index(pair) if pair in pairs else len(pairs) for pair in zip(word, word[1:])]
            if min(ranks, default=len(pairs)) == len(pairs):
                return word
            at = ranks.index(min(ranks))
            word = word[:at] + [3 + ranks[at]] + word[at + 2:]

    left, right = map(np.array, zip(*pairs))
    symbols, sizes = MergeRanks(left, right, 3 + np.arange(30)).merge(np.concatenate(words), np.array([len(word) for word in words]))
    assert [list(part) for part in np.split(symbols, np.cumsum(sizes)[:-1])] == [merge(word) for word in words]


def test_counts_in_a_table(spark, odd, library):
    found = {row.doc_id: row.n for row in odd.select("doc_id", token_counts.count_tokens(spark, "text", BYTES).alias("n")).collect()}
    assert found == {row.doc_id: len(library.encode(row.text or "").ids) for row in odd.collect()}
    assert odd.limit(0).select(token_counts.count_tokens(spark, "text", BYTES)).collect() == []
