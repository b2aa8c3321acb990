"""Document fingerprints from spots in running prose.

Common words such as articles mark the spots. The content words that follow a
spot form a chain, and a text's chains, hashed, are its fingerprint. Menus and
notices hold few common words and so hardly count. All of it is built from
Spark's own functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words that mark a spot, in English, German, French and Spanish. Chains pass over them.
ANCHORS = ["the", "is", "that", "was", "der", "die", "das", "ist", "le", "les", "est", "une", "el", "los", "es", "una"]
#: Content words in a chain, and spots close behind that it may pass over.
CHAIN, PASSED = 2, 2


def fingerprint(text: Column) -> Column:
    """Sorted distinct hashes of a text's chains; the start of a text counts as a spot too.

    Null and empty texts, and texts without content words, have an empty
    fingerprint. Letters' case and all marks between words are ignored.
    """
    words = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "))
    # each part but the first begins with its anchor; a space stands for the missing anchor of the first
    parts = F.split(F.concat(F.lit(" "), words), f" (?=(?:{'|'.join(ANCHORS)})(?: |$))")

    def chain(found: Column, at: Column) -> Column:
        anchor = F.substring_index(found[at], " ", 1)
        near = [F.get(found, at + n) for n in range(PASSED + 1)]
        content = [F.nullif(F.substr(part, F.instr(part, " ") + 1), F.lit("")) for part in near]
        content = [F.when(F.instr(part, " ") > 0, words) for part, words in zip(near, content)]
        follow = F.substring_index(F.concat_ws(" ", *content), " ", CHAIN)
        return F.when(follow != "", F.hash(anchor, follow))

    # a list of one binds the parts to a name, so that they are found once
    hashes = F.transform(F.array(parts), lambda found: F.transform(found, lambda _, at: chain(found, at)))[0]
    return F.array_sort(F.array_distinct(F.array_compact(hashes)))


def as_text(found: Column) -> Column:
    """A fingerprint as one string, eight hexadecimal digits a chain."""
    digits = F.transform(found, lambda one: F.substring(F.hex(one.cast("long") + 2**32), 2, 8))
    return F.lower(F.array_join(digits, ""))


def length_band(found: Column, least: float = 0.8) -> Column:
    """Partition by set length: sets at least so alike lie in the same or in neighbouring bands."""
    return F.floor(F.log(F.size(found) + F.lit(1e-9)) / -math.log(least)).cast("int")


def likeness(one: Column, other: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two fingerprints; two empty ones are equal.

    Sets whose lengths alone rule out `least` are not compared and give 0.
    """
    sizes = F.size(one), F.size(other)
    common = F.size(F.array_intersect(one, other))
    return (F.when(F.greatest(*sizes) == 0, 1.0)
            .when(F.least(*sizes) < least * F.greatest(*sizes), 0.0)
            .otherwise(F.transform(F.array(common), lambda count: count / (sizes[0] + sizes[1] - count))[0]))
