"""Line-first cleaning: judge each line, drop the failing ones, then the texts that lost too much.

A line fails if marks crowd out its words, if it is a row of short entries as
in menus, if it is a known notice, or if it repeats a few words again and
again. A text is rejected if failing lines held over a third of its
characters, or if it is too short or too repetitive as a whole.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from anomalog.llm import hashing

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
#: Share of a text's characters that failing lines may hold.
MOST_LOST = 1 / 3
SEPARATORS = re.compile(r"(?<=\s)[|>»·•/](?=\s)")
#: Notices that pages carry whatever they are about.
NOTICES = re.compile(
    r"\b(?:all rights reserved|licensed under|terms of (?:use|service)|privacy policy|(?:uses?|accept|allow|manage)(?: all| our)? cookies"
    r"|cookie (?:policy|settings|notice)|(?:enable|requires?|turn on) javascript|javascript (?:is|must be|appears to be) (?:disabled|enabled|required))\b",
    re.IGNORECASE)
#: Offers of a page's buttons and links; a sentence of so many words may hold one of them.
OFFERS, SENTENCE_WORDS = re.compile(r"\b(?:sign up|log ?in|subscribe|share this)\b", re.IGNORECASE), 6
#: Longer lines are prose, even if they mention such a notice.
NOTICE_WORDS = 20
#: Words of a line among which distinct ones are counted; a line's last words make no shorter stretch.
STRETCH = 100

MEASURES = ("struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, n_repeat_words: bigint, "
            "base_failed: boolean, kept: boolean, lines_removed: bigint, cleaned: string>")


def failing(line: str) -> bool:
    """Whether a line with words in it should go."""
    marks = sum(map(line.count, SYMBOLS)) + line.count("!")
    if marks > 2 and 20 * marks > len(line):
        return True
    words = WORD.findall(line)
    if len(words) <= NOTICE_WORDS:
        sentence = len(words) >= SENTENCE_WORDS and line.rstrip().endswith((".", "?", "!"))
        if NOTICES.search(line) or len(OFFERS.findall(line)) > sentence:
            return True
    entries = len(SEPARATORS.findall(line))
    if entries >= 3 and len(words) <= 5 * entries:
        return True
    if len(words) < 10 or 3 * len(set(words)) >= len(words):
        return False
    # long prose uses most of its words again, so only nearby words and whole passages count as repetition
    parts = max(1, len(words) // STRETCH)
    cuts = [n * len(words) // parts for n in range(parts + 1)]
    distinct = sum(len(set(words[start:stop])) for start, stop in zip(cuts, cuts[1:]))
    return 3 * distinct < len(words) or 3 * repeated_words(line) > 2 * len(words)


def repeated_words(text: str, size: int = 8) -> int:
    """Words that lie in runs of `size` words found more than once."""
    runs = hashing.windows(hashing.words(text), size)
    ordered = np.sort(runs)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(runs, twice))
    return int(np.minimum(np.diff(starts), size).sum()) + size


def measure(text: str | None) -> dict:
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if line and WORD.search(line)]
    repeated = repeated_words(text) if len(words) > 8 else 0
    bad = {line for line in set(lines) if failing(line)}
    lost = sum(len(line) for line in lines if line in bad)
    base_failed = len(words) < 20 or 100 * repeated > 30 * len(words)
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": sum(map(text.count, SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": repeated, "base_failed": base_failed,
        "kept": not base_failed and lost <= MOST_LOST * len(text), "lines_removed": sum(line in bad for line in lines),
        "cleaned": "\n".join(line for line in text.split("\n") if line not in bad) if bad else text,
    }


def judge(text: Column | str, cleaned: bool = True) -> Column:
    """Measures and verdict of each whole text, and the text without failing lines if asked for.

    Null and empty texts have no words and are not kept.
    """
    kind = pa.struct([(name, pa.string() if name == "cleaned" else pa.bool_() if name in ("base_failed", "kept") else pa.int64())
                      for name in measure("")])

    @F.arrow_udf(MEASURES)
    def measures(texts: pa.Array) -> pa.Array:
        rows = (measure(one.as_py()) for one in texts)
        return pa.array([row if cleaned else row | {"cleaned": None} for row in rows], kind)

    # else a filter on the verdict would measure each text twice
    return measures.asNondeterministic()(text)
