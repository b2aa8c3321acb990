"""Byte pair encoding by speculation: guess the tokens, check them, merge only where the guess fails.

The guess takes the longest token at each place. A row of tokens is what
merging in order would give exactly if every two neighbours are, and that is
checked for all neighbours of a batch at once: going back in time through the
merges that built the left and the right token, no merge across the border
may have come first. Words with a failing pair are merged
in order, all of a batch together.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from anomalog.llm.merging import MergeRanks
from anomalog.llm.tokens import (
    PLAIN, PieceCache, byte_alphabet, pack_ids, read_definition,
)

#: Where the library's and Python's lower case differ: a capital sigma at the end of a word.
SIGMA = str.maketrans({"Σ": "σ"})
NEVER = np.iinfo(np.int64).max
#: Ends each word where many are encoded together.
END = ord("\n")
#: Words encoded together, so that their arrays stay small.
WORDS = 50_000


class LongestTokens:
    """The longest token at every place of many words, found for all places together.

    Words are UTF-8 bytes, and a line feed ends each: words hold no white space.
    The tokens form a tree. Each place walks down it, one byte at a time, until no token goes on.
    """

    def __init__(self, tokens: dict[bytes, int], marked: bool):
        #: Whether the last token of a word carries the word's end.
        self.marked = marked
        nodes, steps = {b"": 0}, []
        for token in tokens:
            for size in range(1, len(token) + 1):
                if token[:size] not in nodes:
                    nodes[token[:size]] = len(nodes)
                    steps.append((nodes[token[:size - 1]], token[size - 1]))
        #: For each node that goes on, in its own row, the node that each byte leads to; 0 where none.
        parents, symbols = np.array(steps, np.int32).T
        self.row = np.full(len(nodes), -1, np.int32)
        going = np.unique(parents)
        self.row[going] = np.arange(len(going))
        self.next = np.zeros((len(going), 256), np.int32)
        self.next[self.row[parents], symbols] = np.arange(1, len(nodes))
        self.made = np.fromiter((tokens.get(node, -1) for node in nodes), np.int32, len(nodes))

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each place of the text its token and the token's length; -1 and 1 where there is none."""
        token, length = np.full(len(text), -1, np.int32), np.ones(len(text), np.int32)
        text = np.append(text, 0)
        at, size = np.arange(len(token), dtype=np.int32), 1
        node = self.next[0, text[:-1]]
        while len(at):
            made, following = self.made[node], text[at + size]
            good = made >= 0
            if self.marked:  # else nothing would be left to carry the end
                good &= following != END
            token[at[good]], length[at[good]] = made[good], size
            row = self.row[node]
            going = np.flatnonzero((row >= 0) & (node > 0))
            at, node = at[going], self.next[row[going], following[going]]
            alive = np.flatnonzero(node)
            at, node, size = at[alive], node[alive], size + 1
        return token, length


class Merges:
    """The merge list as arrays: which token comes of a pair, and of which two parts each token was made."""

    def __init__(self, vocabulary: dict[str, int], merges: list, ending: str):
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in merges]
        size = max(vocabulary.values()) + 1
        self.left, self.right = np.full(size, -1), np.full(size, -1)
        #: When a token comes to be: single bytes at 0, then in the order of the merges.
        self.born = np.zeros(size, np.int64)
        #: For each pair its rank and what it makes, in one number.
        self.orders = {}
        for rank, (left, right) in enumerate(pairs, 1):
            a, b, made = vocabulary[left], vocabulary[right], vocabulary[left + right]
            self.left[made], self.right[made], self.born[made] = a, b, rank
            self.orders[a, b] = rank * size + made
        keys = np.array([a * size + b for a, b in self.orders], np.int64)
        order = np.argsort(keys)
        self.ranks = MergeRanks(*zip(*((*pair, made % size) for pair, made in self.orders.items())))
        self.size, self.keys = size, keys[order]
        self.key_ranks = np.array(list(self.orders.values()), np.int64)[order] // size
        alphabet = byte_alphabet()
        #: Tokens of single bytes, within a word and at its end.
        self.inner, self.last = (np.array([vocabulary.get(alphabet[b] + end, -1) for b in range(256)]) for end in ("", ending))
        to_byte = {ord(shown): b for b, shown in alphabet.items()}
        tokens = {}
        for token, n in vocabulary.items():
            ends = bool(ending) and token.endswith(ending)
            text = token.removesuffix(ending).translate(to_byte).encode("latin-1")
            if END not in text:
                tokens[text + bytes([END]) * ends] = n
        self.longest = LongestTokens(tokens, bool(ending))

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For neighbours a, b: whether merging their joined text in order ends in just these two tokens."""
        good, at = np.ones(len(a), bool), np.arange(len(a))
        a, b = a.copy(), b.copy()
        a_gone, b_gone = np.full(len(a), NEVER), np.full(len(a), NEVER)
        while len(at):
            keys = a * self.size + b
            place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            rank = np.where(self.keys[place] == keys, self.key_ranks[place], NEVER)
            # the left of two equal merges goes first, hence the one "or equal"
            crossed = (rank < a_gone) & (rank <= b_gone) & (rank < NEVER)
            good[at[crossed]] = False
            later_a = self.born[a] > self.born[b]
            going = ~crossed & ((self.born[a] > 0) | (self.born[b] > 0))
            a_gone = np.where(later_a, self.born[a], a_gone)
            b_gone = np.where(later_a, b_gone, self.born[b])
            a, b = np.where(later_a, self.right[a], a), np.where(later_a, b, self.left[b])
            at, a, b, a_gone, b_gone = (x[going] for x in (at, a, b, a_gone, b_gone))
        return good

    def guess(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The longest token at each place where the one before it ends, and where that is."""
        token, length = self.longest.find(text)
        following, places, at = (np.arange(len(text)) + length).tolist(), [], 0
        while at < len(following):
            places.append(at)
            at = following[at]
        places = np.array(places, np.int64)
        places = places[text[places] != END]
        return token[places].astype(np.int64), places

    def encode(self, words: list[str]) -> tuple[list[bytes], int]:
        """Packed tokens of each word, and how many words had to be merged exactly."""
        text = np.frombuffer("".join(f"{word}\n" for word in words).encode(), np.uint8)
        ends = np.flatnonzero(text == END)
        tokens, places = self.guess(text)
        owner = np.searchsorted(ends, places)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, which = np.unique(tokens[inner] * self.size + tokens[inner + 1], return_inverse=True)
        good = self.compatible(pairs // self.size, pairs % self.size)
        failing = np.unique(owner[inner[~good[which]]])
        found = cut(tokens, np.bincount(owner, minlength=len(words)))
        if len(failing):
            sizes = np.diff(ends, prepend=-1) - 1
            single = self.inner[text]
            single[ends - 1] = self.last[text[ends - 1]]
            chosen = np.zeros(len(words), bool)
            chosen[failing] = True
            single = single[np.repeat(chosen, sizes + 1) & (text != END)]
            for n, ids in zip(failing.tolist(), cut(*self.ranks.merge(single, sizes[failing]))):
                found[n] = ids
        return found, len(failing)


def cut(tokens: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """Tokens of many words, one after another, as the packed ids of each."""
    packed, stops = tokens.astype("<u4").tobytes(), (4 * np.cumsum(sizes)).tolist()
    return [packed[start:stop] for start, stop in zip([0, *stops], stops)]


class SpeculativeEncoder:
    """Whole texts to ids and back, for a lower-casing tokenizer that marks word ends and drops white space."""

    SPLIT = re.compile(r"'(?:[stmd]|re|ve|ll)|[^\W\d_]+|\d|(?:[^\w\s]|_)+")
    EXACT_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\p{White_Space}\p{L}\p{N}]+"

    def __init__(self, definition: str):
        import regex

        parsed = json.loads(definition)
        model = parsed["model"]
        special = {token["content"]: token["id"] for token in parsed["added_tokens"]}
        self.merges = Merges(model["vocab"], model["merges"], model["end_of_word_suffix"] or "")
        self.exact_split = regex.compile(self.EXACT_SPLIT)
        self.special = special
        self.special_split = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        shown = {n: token for token, n in (model["vocab"] | special).items()}
        texts = [shown.get(n) for n in range(max(shown) + 1)]
        #: Each token with a space after it, then each without.
        self.shown = pa.array([text and f"{text} " for text in texts] + texts, pa.large_string())
        self.words = PieceCache(None)

    def split(self, text: str) -> list[str]:
        """Words of a text, lower-cased."""
        if PLAIN.fullmatch(text):
            return self.SPLIT.findall(unicodedata.normalize("NFC", text).lower())
        return self.exact_split.findall(unicodedata.normalize("NFC", text).translate(SIGMA).lower())

    def learn(self, words: list[str]) -> None:
        """Encode new words together."""
        for start in range(0, len(words), WORDS):
            some = words[start:start + WORDS]
            self.words.update(zip(some, self.merges.encode(some)[0]))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text, four little-endian bytes each. Strings of special tokens get those tokens' ids."""
        self.words.make_room()
        parts = [self.special_split.split(text) if self.special_split and "<" in text else [text]
                 for text in (text or "" for text in texts)]
        plain = [[self.split(part) for part in row[::2]] for row in parts]
        new = set(chain.from_iterable(chain.from_iterable(plain)))
        self.learn(list(filterfalse(self.words.__contains__, new)))
        found = []
        for row, pieces in zip(parts, plain):
            ids = [b"".join(map(self.words.__getitem__, some)) for some in pieces]
            for n, name in enumerate(row[1::2]):
                ids[n] += pack_ids([self.special[name]])
            found.append(b"".join(ids))
        return found

    def decode(self, rows: list[bytes | None]) -> pa.Array:
        """Tokens with a space between two of them, as the library joins them where a tokenizer names no decoder.

        The tokens of all rows are laid one after another; the texts are cut from that.
        """
        sizes = np.array([len(row or b"") // 4 for row in rows], np.int64)
        stops = np.cumsum(sizes)
        # one more, so that there always is a token
        ids = np.frombuffer(b"".join([*filter(None, rows), bytes(4)]), "<u4").astype(np.int64)
        if ids.max() >= len(self.shown) // 2:
            raise ValueError(f"the tokenizer has no token {ids.max()}")
        ids[stops[sizes > 0] - 1] += len(self.shown) // 2
        _, places, text = self.shown.take(pa.array(ids)).buffers()
        places = np.frombuffer(places, np.int64)[np.append(0, stops)]
        return pa.LargeStringArray.from_buffers(len(rows), pa.py_buffer(places), text).cast(pa.string())


@lru_cache(maxsize=2)
def speculative_encoder(definition: str) -> SpeculativeEncoder:
    return SpeculativeEncoder(definition)


def encode_texts(spark: SparkSession, text: Column | str, tokenizer: str) -> Column:
    """Ids of each whole text as binary; null and empty texts have none."""
    shared = spark.sparkContext.broadcast(read_definition(tokenizer))

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array(speculative_encoder(shared.value).encode(texts.to_pylist()), pa.binary())

    return encode(text)


def decode_ids(spark: SparkSession, ids: Column | str, tokenizer: str) -> Column:
    """Text of each row's ids; null or no ids give an empty text."""
    shared = spark.sparkContext.broadcast(read_definition(tokenizer))

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        return speculative_encoder(shared.value).decode(rows.to_pylist())

    return decode(ids)
