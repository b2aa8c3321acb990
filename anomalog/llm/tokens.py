"""Token ids of whole texts, as the tokenizers library gives them.

Text between two spaces is encoded once per worker and remembered: tokenizers
that split words before they merge never merge across a space followed by
another character. The library itself encodes every new piece.
"""

from __future__ import annotations

import json
import os
import re
import sys
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Pieces that one worker remembers, a few hundred bytes each.
REMEMBERED = 350_000
#: A space that starts a new piece.
PIECE_START = re.compile(r"(?= \S)")
#: Characters for which Python's and the library's character classes and case rules agree.
PLAIN = re.compile("[\x00-\x1b\x20-\x84\x86-\xb1\xb4-\xb8\xba\xbb\xbf-ɏ]*")
SPECIAL = re.compile(r"<\|")


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + n) for n, b in enumerate(hidden)}


def pack_ids(ids) -> bytes:
    found = array("I", ids)
    if sys.byteorder == "big":
        found.byteswap()
    return found.tobytes()


class PieceCache(dict):
    """ids of pieces as bytes; a missing piece is encoded on first use.

    When full, the later half goes: frequent pieces turn up early.
    """

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        self.make_room()
        ids = self[piece] = self.encode(piece)
        return ids

    def make_room(self) -> None:
        if len(self) >= REMEMBERED:
            for piece in list(self)[REMEMBERED // 2:]:
                del self[piece]


class BlankPiece(Exception):
    """A piece of white space only, which belongs to what stands before it."""


class LibraryEncoder:
    """Whole texts to ids, four little-endian bytes each."""

    #: How the public pre-tokenisers split plain text: with the space before a word, and lower-cased without any.
    SPACED_WORDS = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\w\s]|_)+|\s+(?!\S)|\s+")
    BARE_WORDS = re.compile(r"'(?:[stmd]|re|ve|ll)|[^\W\d_]+|\d|(?:[^\w\s]|_)+")

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.table = byte_alphabet()
        self.spaced = json.loads(definition)["pre_tokenizer"]["type"] == "ByteLevel"
        self.words = PieceCache(self._word)
        self.cache = PieceCache(self._piece)

    def _word(self, word: str) -> bytes:
        shown = word.encode().decode("latin-1").translate(self.table)
        return pack_ids([token.id for token in self.model.tokenize(shown)])

    def _piece(self, piece: str) -> bytes:
        """A piece with the space before it."""
        if not piece or piece.isspace():
            raise BlankPiece
        if not PLAIN.fullmatch(piece) or SPECIAL.search(piece):
            return self._whole(" " + piece)
        if self.spaced:
            words = self.SPACED_WORDS.findall(" " + piece)
        else:
            words = self.BARE_WORDS.findall(unicodedata.normalize("NFC", piece).lower())
        return b"".join(map(self.words.__getitem__, words))

    def _first(self, piece: str) -> bytes:
        """The piece that no space precedes."""
        if not self.spaced and piece and not piece.isspace():
            return self.cache[piece]
        if self.spaced and PLAIN.fullmatch(piece) and not SPECIAL.search(piece):
            return b"".join(map(self.words.__getitem__, self.SPACED_WORDS.findall(piece)))
        return self._whole(piece)

    def _whole(self, text: str) -> bytes:
        return pack_ids(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        first, *rest = text.split(" ")
        try:
            return self._first(first) + b"".join(map(self.cache.__getitem__, rest))
        except BlankPiece:
            first, *rest = PIECE_START.split(text)
            return self._first(first) + b"".join(self.cache[piece[1:]] for piece in rest)


@lru_cache(maxsize=4)
def library_encoder(definition: str) -> LibraryEncoder:
    """One encoder for each worker process, so that its pieces stay known from task to task."""
    return LibraryEncoder(definition)


def read_definition(tokenizer: str) -> str:
    """Text of a tokenizer file; a bare name is looked up in the folder TOKENIZER_DIR names."""
    with open(os.path.join(os.environ.get("TOKENIZER_DIR", ""), tokenizer), encoding="utf-8") as file:
        return file.read()


def token_ids(spark: SparkSession, text: Column | str, tokenizer: str) -> Column:
    """Ids of each whole text as binary, four little-endian bytes an id; null and empty texts have none.

    The definition, one or two MB for any number of rows, is read here and
    sent to the executors, which need no such file.
    """
    shared = spark.sparkContext.broadcast(read_definition(tokenizer))

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = library_encoder(shared.value)
        return pa.array([encoder.encode(text.as_py()) for text in texts], pa.binary())

    return encode(text)


#: Turns batches of (doc_id, text) into batches of (doc_id, ids).
BatchEncoder = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def batch_encoder(spark: SparkSession, tokenizer: str, end_id: int) -> BatchEncoder:
    """The ids of token_ids, each text's with an end id, for tasks that go on working with them in Python.

    As a column, ids come from a second Python process beside the one that uses
    them. Spark deals such processes out anew to each task, so both would in
    time remember all pieces.
    """
    shared, end = spark.sparkContext.broadcast(read_definition(tokenizer)), pack_ids([end_id])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(shared.value)
        for batch in batches:
            ids = [encoder.encode(text.as_py()) + end for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return encode
