"""Event time from ISO-8601 timestamp text.

Accepted text, with nothing around it: ``yyyy-MM-dd``, a ``T`` or one space,
``HH:mm:ss``, optionally a dot and 1 to 9 fraction digits (digits past the
sixth are dropped), optionally ``Z`` or an offset ``+HH:MM`` / ``-HH:MM``.
Text without a zone is UTC. The result does not depend on the session time
zone because the zone is always written into the text that is parsed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z instead of $ so that a trailing line break is refused.
ISO_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?\z"
)
_CANONICAL_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"


def event_time(ts_text: Column) -> Column:
    """Parse timestamp text to a TIMESTAMP, or null when it is not a valid time."""
    rest = F.substring(ts_text, 20, 40)
    fraction = F.regexp_extract(rest, r"^\.(\d+)", 1)
    zone = F.regexp_extract(rest, r"(Z|[+-]\d{2}:\d{2})\z", 1)
    canonical = F.concat(
        F.substring(ts_text, 1, 10),
        F.lit(" "),
        F.substring(ts_text, 12, 8),
        F.lit("."),
        F.rpad(F.substring(fraction, 1, 6), 6, "0"),
        F.when(zone == "", F.lit("Z")).otherwise(zone),
    )
    return F.when(
        ts_text.rlike(ISO_TIMESTAMP_PATTERN),
        F.try_to_timestamp(canonical, F.lit(_CANONICAL_FORMAT)),
    )


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of an instant, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
