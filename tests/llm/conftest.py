import os

import pytest

LONG = " ".join(f"word{n % 997} the other{n % 13}" for n in range(6000))
#: Made-up texts: nothing, blanks, odd characters, ties, repeats and a very long one.
ODD_TEXTS = [
    None, "", "   ", "\n\n", "one", "One  two\tthree", "a  b", "it's 12 x34_5 don't", "²x Ⅷ日本 語\x1c ΑΣ", "İ ſ éx 😀😀",
    "<|endoftext|> x<|endoftext|>", LONG, LONG, LONG + " end", "The the the the the", "the cat is on a mat\nthe cat is on a mat",
]


@pytest.fixture(scope="session")
def odd(spark):
    """The texts under clashing names beside doc_id and text."""
    rows = [(n, text, "x", "y", n) for n, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, component string, n_chars int").repartition(3)


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]
