"""Find licence notices in texts by patience alignment with templates.

Words that occur once in both the template and a stretch of text are anchors.
The longest run of anchors in the same order is kept, and the gaps between
them are aligned in the same way. The words that found a partner, as a share of
the template or of the stretch of text, whichever is longer, are its coverage.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W_]+")

#: Whole licences and their standard headers by SPDX name, and short notices. Callers may give their own.
TEMPLATES = {path.stem: path.read_text(encoding="utf-8") for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))} | {
    "MIT-notice": "Released under the MIT License",
    "Apache-2.0-notice": "Licensed under the Apache License, Version 2.0",
    "GPL-3.0-notice": "licensed under the GNU General Public License, version 3",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "all-rights-reserved": "All rights reserved",
}
#: Share of a template's words that must be found, and words that a stretch may hold beyond the template on either side.
COVERAGE, MARGIN = 0.9, 5
#: Templates of so many words are looked for by runs of four words, since some run is whole wherever COVERAGE is reached.
LONG = 20


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Pairs of positions with equal words, rising in both."""
    pairs, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        once = {word for word, count in Counter(text[a:b]).items() if count == 1}
        places = {word: n for n, word in enumerate(template[c:d], c) if word in once}
        counts = Counter(template[c:d])
        anchors = [(n, places[word]) for n, word in enumerate(text[a:b], a) if word in places and counts[word] == 1]
        chain = longest_rise(anchors)
        pairs += chain
        if chain:
            edges = [(a - 1, c - 1), *chain, (b, d)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:]) if i + 1 < k and j + 1 < m]
    return sorted(pairs)


def longest_rise(anchors: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest subsequence whose second parts rise, by dealing cards onto piles."""
    tops, cards, below = [], [], {}
    for card in anchors:
        pile = bisect_left(tops, card[1])
        below[card] = cards[pile - 1] if pile else None
        tops[pile:pile + 1], cards[pile:pile + 1] = [card[1]], [card]
    chain, card = [], cards[-1] if cards else None
    while card:
        chain.append(card)
        card = below[card]
    return chain[::-1]


class Scanner:
    """Looks for all templates in a text at once."""

    def __init__(self, templates: dict[str, str], coverage: float = COVERAGE):
        self.texts, self.coverage = templates, coverage
        self.templates = {name: WORD.findall(text.lower()) for name, text in templates.items()}
        #: Neighbouring words that tell where a template may lie; one of two is no short common word.
        self.pairs, self.runs = defaultdict(list), defaultdict(list)
        for name, words in self.templates.items():
            if len(words) >= LONG:
                for n, run in enumerate(zip(words, words[1:], words[2:], words[3:])):
                    self.runs[run].append((name, n))
                continue
            for n, pair in enumerate(zip(words, words[1:])):
                if max(map(len, pair)) >= 5 or len(words) < 8:
                    self.pairs[pair].append((name, n))

    def __reduce__(self) -> tuple:
        # the texts are much smaller than what is made of them
        return Scanner, (self.texts, self.coverage)

    def find(self, text: str) -> list[dict]:
        """Notices with their coverage and place in words, each template's stretches apart from each other.

        Of templates that match much the same stretch, such as two versions of a licence, the closest is named.
        """
        words = WORD.findall(text.lower())
        starts = defaultdict(list)
        for seeds, runs in ((self.pairs, zip(words, words[1:])), (self.runs, zip(words, words[1:], words[2:], words[3:]))):
            for at, run in enumerate(runs):
                if run in seeds:
                    for name, n in seeds[run]:
                        starts[name].append(at - n)
        found = [row for name, places in starts.items() for row in self.stretches(name, words, sorted(places))]
        kept = []
        for row in sorted(found, key=lambda row: (-row["coverage"], -row["n_words"], row["license"])):
            if not any(2 * overlap(row, other) > max(row["n_words"], other["n_words"]) for other in kept):
                kept.append(row)
        return sorted(kept, key=lambda row: (row["first_word"], row["license"]))

    def stretches(self, name: str, words: list[str], places: list[int]) -> list[dict]:
        """Where one template lies, given the starts that its seeds point to."""
        template, found, end, tried = self.templates[name], [], 0, places[0]
        size = len(template)
        long = size >= LONG
        widest = MARGIN + (size // 4 if long else 0)
        for start in sorted(set(places)):
            if start < tried or start + size + widest - end < self.coverage * size:
                continue
            likely = start
            if long:
                # words left out or put in shift the starts of later seeds
                near = places[bisect_left(places, start):bisect_right(places, start + size // 4)]
                if 10 * len(near) < size:
                    continue
                # the wider stretch reaches licences that start still later, so their own start is tried before it
                likely = Counter(places[bisect_left(places, start):bisect_right(places, start + size // 2)]).most_common(1)[0][0]
            for low, high in ((likely, likely + size), (start - widest, start + size + widest)):
                low = max(end, low, 0)
                if min(high, len(words)) - low < self.coverage * size:
                    continue
                pairs = align(words[low:high], template)
                if len(pairs) >= self.coverage * size:
                    first, last = low + pairs[0][0], low + pairs[-1][0] + 1
                    covered = len(pairs) / max(size, last - first)
                    if covered >= self.coverage:
                        end = last
                        found.append({"license": name, "coverage": covered, "first_word": first, "n_words": last - first})
                        break
            else:
                # neighbouring starts of a long template see much the same words
                tried = start + size // 20 if long else start
        return found


def overlap(one: dict, other: dict) -> int:
    """Words that two stretches have in common."""
    ends = one["first_word"] + one["n_words"], other["first_word"] + other["n_words"]
    return min(ends) - max(one["first_word"], other["first_word"])


def scan(text: Column | str, templates: dict[str, str] | None = None, coverage: float = COVERAGE) -> Column:
    """Notices in each whole text as an array; null and empty texts have none."""
    scanner = Scanner(templates or TEMPLATES, coverage)
    kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("first_word", pa.int64()), ("n_words", pa.int64())]))

    @F.arrow_udf("array<struct<license: string, coverage: double, first_word: bigint, n_words: bigint>>")
    def notices(texts: pa.Array) -> pa.Array:
        return pa.array([scanner.find(one.as_py() or "") for one in texts], kind)

    return notices(text)


def scan_documents(documents: DataFrame) -> DataFrame:
    """Each document with its notices and the licences they name."""
    found = documents.select("doc_id", scan("text").alias("notices"))
    return found.select("doc_id", F.array_sort(F.array_distinct("notices.license")).alias("licenses"), "notices")
