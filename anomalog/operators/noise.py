"""What the log volume consists of: messages by their fixed part, and whether they are ever attacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anomalog.sources.logs import parse_log_lines

#: A stretch without blanks that holds a digit. It is tried only where a stretch begins, so long ones cost one pass.
VARYING = r"(?<![^ \t])[^ \t0-9]*+[0-9][^ \t]*+"


def message_pattern(message: Column) -> Column:
    """The first line of a message with * for each word that holds a digit, such as an id or an address."""
    return F.regexp_replace(F.substring_index(message, "\n", 1), VARYING, "*")


def size(line: str) -> Column:
    """Bytes of a line in UTF-8; a null line has none."""
    return F.coalesce(F.octet_length(line), F.lit(0)).cast("bigint")


def noise_patterns(log_lines: DataFrame, labels: DataFrame) -> DataFrame:
    """Records, bytes and labels of each logger, level and message pattern.

    ``labels`` is the result of read_labels. Every line counts: unreadable
    ones have null fields and form a group of their own. Labels are counted
    per line before the join, so a repeated label adds no record. There are as
    many as lines, so they are never broadcast.
    """
    marks = labels.groupBy(F.col("log_file").alias("file_name"), "line_no").agg(
        F.count_if(F.col("label") == 1).alias("attacks"), F.count_if(F.col("label") == 0).alias("benign")
    )
    lines = parse_log_lines(log_lines).select(
        "file_name", "line_no", "logger", "level", message_pattern(F.col("message")).alias("pattern"), size("raw").alias("size")
    )
    patterns = lines.join(marks.hint("merge"), ["file_name", "line_no"], "left").groupBy("logger", "level", "pattern").agg(
        F.count("*").alias("records"),
        F.sum("size").alias("volume_bytes"),
        F.coalesce(F.sum("attacks"), F.lit(0)).alias("attacks"),
        F.coalesce(F.sum("benign"), F.lit(0)).alias("benign"),
    )
    total = log_lines.agg(F.sum(size("line")).alias("total"))
    share = F.col("volume_bytes") / F.nullif(F.col("total"), F.lit(0))
    return patterns.crossJoin(F.broadcast(total)).select(
        "logger", "level", "pattern", "records", "volume_bytes", share.alias("volume_share"), "attacks", "benign"
    )
