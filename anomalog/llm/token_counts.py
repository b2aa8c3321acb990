"""How many tokens a text has, for byte-level BPE vocabularies, without making the tokens.

Texts are cut before each single space that starts a word. Pieces seen before
are looked up. The new pieces of a batch are split into words as the tokenizer
splits them, and all new words are merged together as ragged arrays, of which
only the surviving symbols are counted.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from anomalog.llm.merging import MergeRanks
from anomalog.llm.tokens import PIECE_START, PLAIN, byte_alphabet, read_definition

#: How byte-level tokenizers split plain text; for other characters the library is asked.
WORDS = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\w\s]|_)+|\s+(?!\S)|\s+")
#: A worker forgets its pieces when their characters, and a hundred for each piece, exceed this.
REMEMBERED = 80_000_000


class TokenCounter:
    """Counts tokens of whole texts; the strings of special tokens count as one each."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        parsed = json.loads(definition)
        model, splitter = parsed["model"], parsed["pre_tokenizer"]
        if model["type"] != "BPE" or splitter["type"] != "ByteLevel" or splitter["add_prefix_space"] or parsed["normalizer"]:
            raise ValueError("only byte-level BPE tokenizers without a normalizer are counted")
        vocabulary = model["vocab"]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        self.ranks = MergeRanks([vocabulary[a] for a, _ in pairs], [vocabulary[b] for _, b in pairs],
                                [vocabulary[a + b] for a, b in pairs])
        self.byte_symbols = np.array([vocabulary[char] for _, char in sorted(byte_alphabet().items())])
        self.byte_of = {char: byte for byte, char in byte_alphabet().items()}
        self.split_odd = Tokenizer.from_str(definition).pre_tokenizer.pre_tokenize_str
        special = [re.escape(token["content"]) for token in parsed["added_tokens"]]
        self.special = re.compile("|".join(special)) if special else None
        self.words: dict[bytes, int] = {}
        #: Tokens of each piece; a piece that no space precedes stands in a tuple.
        self.pieces: dict[str | tuple[str], int] = {}
        self.held = 0

    def split(self, piece: str) -> list[bytes]:
        """A piece's words, between which nothing is merged."""
        if PLAIN.fullmatch(piece):
            return [word.encode() for word in WORDS.findall(piece)]
        return [bytes(map(self.byte_of.__getitem__, word)) for word, _ in self.split_odd(piece)]

    def cut(self, text: str, new: set) -> list[str | tuple[str]]:
        """Pieces of a text without special tokens; those not seen before are added to `new`."""
        first, *rest = text.split(" ")
        unseen = set(rest).difference(self.pieces)
        if any(not piece or piece[0].isspace() for piece in unseen):
            # white space in a row stays together, so only a space before another character starts a piece
            first, *rest = PIECE_START.split(text)
            rest = [piece[1:] for piece in rest]
            unseen = set(rest).difference(self.pieces)
        new |= unseen
        if not first:
            return rest
        if (first,) not in self.pieces:
            new.add((first,))
        return [(first,), *rest]

    def learn(self, pieces: set) -> None:
        """Count new pieces together."""
        split = {piece: self.split(piece[0] if isinstance(piece, tuple) else " " + piece) for piece in pieces}
        new = list(set(chain.from_iterable(split.values())).difference(self.words))
        if new:
            sizes = np.fromiter(map(len, new), np.int64, len(new))
            symbols = self.byte_symbols[np.frombuffer(b"".join(new), np.uint8)]
            self.words.update(zip(new, self.ranks.merge(symbols, sizes)[1].tolist()))
        for piece, words in split.items():
            self.pieces[piece] = sum(map(self.words.__getitem__, words))
        self.held += sum(map(len, new)) + sum(len(piece) for piece in pieces) + 100 * (len(new) + len(pieces))

    def count(self, texts: list[str | None]) -> list[int]:
        if self.held > REMEMBERED:
            self.words, self.pieces, self.held = {}, {}, 0
        cut, special, new = [], [], set()
        for text in texts:
            parts = self.special.split(text) if text and self.special else [text or ""]
            special.append(len(parts) - 1)
            cut.append(list(chain.from_iterable(self.cut(part, new) for part in parts if part)))
        if new:
            self.learn(new)
        return [sum(map(self.pieces.__getitem__, pieces)) + extra for pieces, extra in zip(cut, special)]


@lru_cache(maxsize=2)
def token_counter(definition: str) -> TokenCounter:
    """One counter for each worker process, so that its words stay known from task to task."""
    return TokenCounter(definition)


def count_tokens(spark: SparkSession, text: Column | str, tokenizer: str) -> Column:
    """Number of tokens of each whole text, as long; null and empty texts have none."""
    shared = spark.sparkContext.broadcast(read_definition(tokenizer))

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(token_counter(shared.value).count(texts.to_pylist()), pa.int64())

    return count(text)
