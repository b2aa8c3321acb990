"""Strict decoding of JSON text into a Spark VARIANT.

Log lines and topic messages must be exactly one JSON value under RFC 8259,
with only JSON white space around it. Spark's ``try_parse_json`` is strict
about the value itself (no ``NaN``, leading zeros, single quotes, raw control
characters or repeated keys) but stops after the first complete value, so it
would accept ``{"a":1} trailing``. Two wrapped parses close that gap without
leaving the JVM:

* ``[text]``   parses to an array of exactly one element, and
* ``[text,0]`` parses to an array of exactly two elements,

which together prove that ``text`` is one complete value and nothing more.

Rows the strict parse rejects are rare (broken lines, repeated keys). Only
those are sent, as Arrow batches, to a small Python classifier that tells a
repeated key from broken text and rebuilds the object with the last
occurrence of each key. For all other rows Python gets a null.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

#: Outcome of decoding one text.
NOT_JSON = "not_json"
NOT_OBJECT = "not_object"
DUPLICATE_KEY = "duplicate_key"

_FALLBACK_SCHEMA = StructType(
    [
        StructField("kind", StringType()),
        StructField("dup_top", BooleanType()),
        StructField("dup_context", BooleanType()),
        StructField("canonical", StringType()),
        StructField("repeated_keys", ArrayType(StringType())),
    ]
)


# Ship this module's helpers to Python workers by value, so executors need
# no installed copy of the package to run the fallback classifier.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _JsonObject(dict):
    """A decoded object that remembers which of its keys were repeated."""

    repeated_keys: list = []

    @property
    def repeated(self) -> bool:
        return bool(self.repeated_keys)


def _object_pairs(pairs):
    obj = _JsonObject(pairs)
    if len(obj) != len(pairs):
        seen = set()
        repeated = []
        for key, _ in pairs:
            if key in seen and key not in repeated:
                repeated.append(key)
            seen.add(key)
        obj.repeated_keys = repeated
    return obj


def _reject_constant(name):
    raise ValueError(f"{name} is not JSON")


def classify_json_text(text: str | None) -> tuple:
    """Classify one text the strict JVM parse refused.

    Returns ``(kind, dup_top, dup_context, canonical, repeated_keys)`` where
    kind is ``not_json``, ``not_object`` or ``object``; canonical is the object
    re-serialised with the last occurrence of every repeated key, and
    repeated_keys lists the top-level keys that occur more than once.
    """
    if text is None:
        return (None, None, None, None, None)
    try:
        value = json.loads(text, object_pairs_hook=_object_pairs, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return (NOT_JSON, False, False, None, None)
    if not isinstance(value, dict):
        return (NOT_OBJECT, False, False, None, None)
    context = value.get("context")
    dup_context = isinstance(context, _JsonObject) and context.repeated
    try:
        # escaped, since a lone surrogate has no UTF-8 form that could leave this process
        canonical = json.dumps(value, allow_nan=False)
    except ValueError:
        canonical = None
    repeated = [key.encode("utf-8", "replace").decode() for key in value.repeated_keys]
    return ("object", bool(repeated), bool(dup_context), canonical, repeated)


@pandas_udf(_FALLBACK_SCHEMA)
def _classify_batch(texts: pd.Series) -> pd.DataFrame:
    rows = [classify_json_text(t) if isinstance(t, str) else (None,) * 5 for t in texts]
    return pd.DataFrame(
        rows, columns=["kind", "dup_top", "dup_context", "canonical", "repeated_keys"]
    )


def materialize(df: DataFrame, columns: list[str]) -> DataFrame:
    """Compute ``columns`` once per row behind an optimizer barrier.

    Filters on the result would otherwise be pushed below the projection that
    computes them, with every expensive expression (JSON parsing, regular
    expressions) inlined into the filter and evaluated again. A one-element
    ``inline`` generator keeps predicates on its output above it.
    """
    rest = [c for c in df.columns if c not in columns]
    return df.select(*rest, F.inline(F.array(F.struct(*columns))))


def _json_ws_trimmed_starts_with_brace(text: Column) -> Column:
    return F.btrim(text, F.lit(" \t\n\r")).startswith("{")


def decode_json_object(
    df: DataFrame,
    text_col: str,
    *,
    allow_duplicate_keys: bool,
    obj_col: str = "_obj",
    status_col: str = "_json_status",
    repeated_col: str | None = None,
) -> DataFrame:
    """Add ``obj_col`` (VARIANT object or null) and ``status_col``.

    ``status_col`` is null for an accepted object, else ``not_json``,
    ``not_object`` or, when ``allow_duplicate_keys`` is false and a key repeats
    at top level or inside ``context``, ``duplicate_key``. With
    ``allow_duplicate_keys`` the last occurrence of a repeated key wins.
    A null text gives a null status and a null object. ``repeated_col``, when
    given, receives the top-level keys that occur more than once (an empty
    array for texts without repeats).
    """
    text = F.col(text_col)
    w1 = "_json_w1"
    w2 = "_json_w2"
    fb = "_json_fb"
    staged = df.withColumn(w1, F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))))
    staged = staged.withColumn(
        w2,
        F.when(F.col(w1).isNotNull(), F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]")))),
    )
    one_value = (
        F.col(w1).isNotNull()
        & F.variant_get(F.col(w1), "$[1]", "variant").isNull()
        & F.variant_get(F.col(w2), "$[1]", "variant").isNotNull()
        & F.variant_get(F.col(w2), "$[2]", "variant").isNull()
    )
    # Only texts the strict parse refused reach Python; the rest pass a null.
    staged = staged.withColumn(
        fb, _classify_batch(F.when(F.col(w1).isNull() & text.isNotNull(), text))
    )
    fb_kind = F.col(f"{fb}.kind")
    fb_dup = F.col(f"{fb}.dup_top") | F.col(f"{fb}.dup_context")
    is_brace = _json_ws_trimmed_starts_with_brace(text)

    fast_obj = F.when(one_value & is_brace, F.variant_get(F.col(w1), "$[0]", "variant"))
    if allow_duplicate_keys:
        slow_ok = fb_kind == "object"
    else:
        slow_ok = (fb_kind == "object") & ~fb_dup
    slow_obj = F.when(F.col(w1).isNull() & slow_ok, F.try_parse_json(F.col(f"{fb}.canonical")))

    fast_status = (
        F.when(one_value & is_brace, F.lit(None).cast("string"))
        .when(one_value, F.lit(NOT_OBJECT))
        .otherwise(F.lit(NOT_JSON))
    )
    slow_status = F.when(fb_kind != "object", fb_kind)
    if not allow_duplicate_keys:
        slow_status = slow_status.when(fb_dup, F.lit(DUPLICATE_KEY))
    status = (
        F.when(text.isNull(), F.lit(None).cast("string"))
        .when(F.col(w1).isNotNull(), fast_status)
        .otherwise(slow_status)
    )
    out = staged.withColumn(obj_col, F.coalesce(fast_obj, slow_obj)).withColumn(status_col, status)
    if repeated_col is not None:
        out = out.withColumn(
            repeated_col,
            F.when(F.col(w1).isNull(), F.col(f"{fb}.repeated_keys")).otherwise(
                F.array().cast("array<string>")
            ),
        )
    out = out.drop(w1, w2, fb)
    return materialize(out, [obj_col, status_col] + ([repeated_col] if repeated_col else []))


def _member(obj: Column, path: str) -> Column:
    return F.variant_get(obj, path, "variant")


def string_member(obj: Column, path: str) -> Column:
    """A member's text when it is a JSON string, else null (numbers are not text)."""
    member = _member(obj, path)
    return F.when(F.schema_of_variant(member) == "STRING", F.variant_get(member, "$", "string"))


def integer_member(obj: Column, path: str) -> Column:
    """A member written as a JSON integer that fits 64 bits, else null."""
    member = _member(obj, path)
    return F.when(F.schema_of_variant(member) == "BIGINT", F.variant_get(member, "$", "bigint"))


def number_member(obj: Column, path: str) -> Column:
    """Any JSON number as a double, else null."""
    member = _member(obj, path)
    kind = F.schema_of_variant(member)
    is_number = (kind == "BIGINT") | (kind == "DOUBLE") | kind.startswith("DECIMAL") | (kind == "FLOAT")
    return F.when(is_number, F.variant_get(member, "$", "double"))


def has_member(obj: Column, path: str) -> Column:
    """True when the member exists, a JSON null included."""
    return _member(obj, path).isNotNull()


def top_level_keys(obj: Column) -> Column:
    """The object's top-level member names (unique after decoding)."""
    return F.map_keys(obj.cast("map<string,variant>"))
