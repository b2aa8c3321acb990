"""Jobs over raw log input: parsing, rejects, line numbers and labels.

Each job takes ``(spark, data_dir)``; ``data_dir`` holds the landed tables
(``log_lines``, ``label_lines``, ``log_messages``, ...) as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anomalog.functions.jsontext import has_member
from anomalog.functions.timetext import event_time as parse_event_time
from anomalog.operators.features import message_length as length_of
from anomalog.operators.labels import (
    attach_labels as join_labels,
)
from anomalog.operators.labels import (
    export_order,
    label_alignment,
)
from anomalog.operators.labels import (
    number_lines as ordinal_lines,
)
from anomalog.operators.labels import (
    read_labels as decode_labels,
)
from anomalog.operators.noise import noise_patterns as count_patterns
from anomalog.sources.logs import decode_messages as decode_topic
from anomalog.sources.logs import parse_log_lines, parse_messages
from anomalog.sources.logs import parse_logs as parse_text
from anomalog.sources.tables import load_table


# Reference SQL (DuckDB) for the jobs below whose result plain SQL states exactly.
_LABELS_CTE = r"""
labels AS (
    SELECT
        CASE WHEN suffix(file_name, '_labels.txt')
             THEN left(file_name, length(file_name) - 11) || '.jsonl'
             ELSE file_name END AS log_file,
        line_no,
        CASE WHEN regexp_full_match(s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN CAST(s AS DOUBLE) END AS label
    FROM (SELECT *, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s FROM label_lines)
)"""

#: Sidecar lines as numeric labels keyed by log file and line.
READ_LABELS_SQL = "WITH" + _LABELS_CTE + "\nSELECT log_file, line_no, label FROM labels"

#: Dense ordinal of all log lines by file name, then line number.
NUMBER_LINES_SQL = """
SELECT file_name, line_no, row_number() OVER (ORDER BY file_name, line_no) AS ordinal
FROM log_lines
"""

#: Log lines joined with their sidecar labels on file and line number.
ATTACH_LABELS_SQL = "WITH" + _LABELS_CTE + """
SELECT l.file_name, l.line_no, l.line, r.label
FROM log_lines l JOIN labels r ON l.file_name = r.log_file AND l.line_no = r.line_no
"""

#: Per log file: distinct log lines, sidecar rows, unlabelled lines, alignment.
LABEL_ALIGNMENT_SQL = "WITH" + _LABELS_CTE + """,
lines AS (SELECT DISTINCT file_name, line_no FROM log_lines),
per_log AS (
    SELECT n.file_name, count(*) AS n_log, count(*) FILTER (WHERE r.label IS NULL) AS unlabelled
    FROM lines n LEFT JOIN labels r ON r.log_file = n.file_name AND r.line_no = n.line_no
    GROUP BY n.file_name
),
per_label AS (SELECT log_file AS file_name, count(*) AS n_label FROM labels GROUP BY log_file)
SELECT coalesce(a.file_name, b.file_name) AS file_name,
       coalesce(n_log, 0) AS n_log,
       coalesce(n_label, 0) AS n_label,
       coalesce(unlabelled, 0) AS unlabelled,
       coalesce(n_log, 0) = coalesce(n_label, 0) AND coalesce(unlabelled, 0) = 0 AS aligned
FROM per_log a FULL OUTER JOIN per_label b ON a.file_name = b.file_name
"""

#: One unkeyed message per stored line.
REPLAY_LOGS_SQL = """
SELECT CAST(NULL AS BLOB) AS key, encode(line) AS value FROM log_lines
"""


def _log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "log_lines")


def parse_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log line parsed against the record schema, with a reject reason."""
    return parse_log_lines(_log_lines(spark, data_dir))


def read_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log files scanned with the declared record schema (no inference)."""
    return parse_logs(spark, data_dir)


def event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The record's timestamp text and its UTC event time."""
    parsed = parse_log_lines(_log_lines(spark, data_dir))
    return parsed.select("file_name", "line_no", "ts_text", parse_event_time(F.col("ts_text")).alias("event_time"))


def message_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message length in code points, as double."""
    parsed = parse_log_lines(_log_lines(spark, data_dir))
    return parsed.select("file_name", "line_no", length_of(F.col("message")).alias("msg_len"))


def extract_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client address (exact text) and byte count (double) from the context."""
    parsed = parse_log_lines(_log_lines(spark, data_dir))
    return parsed.select(
        "file_name", "line_no", "client_ip", F.col("bytes_sent").cast("double").alias("bytes_sent")
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic message values as UTF-8 text with a decode status."""
    return decode_topic(load_table(spark, data_dir, "log_messages"))


def check_log_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record: all expected keys present, and no label leaked into it."""
    lines = _log_lines(spark, data_dir).select("file_name", "line_no", F.col("line").alias("raw"))
    parsed = parse_text(lines, keep_record=True)
    records = parsed.filter(
        F.col("reject_reason").isNull() | F.col("reject_reason").isin("no_timestamp", "bad_timestamp")
    )
    rec = F.col("record")
    context = F.variant_get(rec, "$.context", "variant")
    context_is_object = F.coalesce(F.schema_of_variant(context).startswith("OBJECT"), F.lit(False))
    has_keys = (
        has_member(rec, "$['@timestamp']")
        & has_member(rec, "$.level")
        & has_member(rec, "$.thread")
        & has_member(rec, "$.logger")
        & has_member(rec, "$.message")
        & context_is_object
        & has_member(rec, "$.context.client_ip")
        & has_member(rec, "$.context.bytes_sent")
    )
    leaks = has_member(rec, "$.is_anomaly") | (context_is_object & has_member(rec, "$.context.is_anomaly"))
    return records.select(
        "file_name",
        "line_no",
        has_keys.alias("has_keys"),
        leaks.alias("leaks_label"),
        (has_keys & ~leaks).alias("valid"),
    )


def reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected input per source and reason, with its share of the source."""
    lines = parse_log_lines(_log_lines(spark, data_dir)).select(
        F.lit("log_lines").alias("source"), F.col("reject_reason").alias("reason")
    )
    msgs = parse_messages(load_table(spark, data_dir, "log_messages")).select(
        F.lit("log_messages").alias("source"), F.col("reject_reason").alias("reason")
    )
    both = lines.unionByName(msgs)
    per_reason = both.groupBy("source", "reason").agg(F.count("*").alias("n"))
    totals = per_reason.groupBy("source").agg(F.sum("n").alias("_total"))
    return (
        per_reason.filter(F.col("reason").isNotNull())
        .join(F.broadcast(totals), "source")
        .select("source", "reason", "n", (F.col("n") / F.col("_total")).alias("share"))
    )


def quarantined_messages(messages: DataFrame) -> DataFrame:
    """Topic rows that cannot be used: (partition, offset, arrival, reason, raw)."""
    parsed = parse_messages(messages)
    return parsed.filter(F.col("reject_reason").isNotNull()).select(
        "partition",
        "offset",
        "arrival",
        F.col("reject_reason").alias("reason"),
        F.col("json_string").alias("raw"),
    )


def number_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """A true ordinal for every log line across all files."""
    return ordinal_lines(_log_lines(spark, data_dir))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sidecar lines as numeric labels keyed by log file and line."""
    return decode_labels(load_table(spark, data_dir, "label_lines"))


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each log line with the sidecar label that describes it."""
    return join_labels(_log_lines(spark, data_dir), read_labels(spark, data_dir))


def label_alignment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log file: line counts of log and sidecar and whether they line up."""
    return label_alignment(_log_lines(spark, data_dir), read_labels(spark, data_dir))


def noise_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which message patterns make up the log volume, and whether they are ever attacks."""
    return count_patterns(_log_lines(spark, data_dir), read_labels(spark, data_dir))


def replay_messages(log_lines: DataFrame) -> DataFrame:
    """One unkeyed message per stored line; the value is the line as UTF-8."""
    return log_lines.select(
        F.lit(None).cast("binary").alias("key"), F.encode(F.col("line"), "UTF-8").alias("value")
    )


def export_labelled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled lines numbered for a paired export (log text and 0/1 sidecar)."""
    return export_order(attach_labels(spark, data_dir))


__all__ = [
    "parse_logs",
    "read_logs",
    "event_time",
    "message_length",
    "extract_context",
    "decode_messages",
    "check_log_contract",
    "reject_report",
    "quarantined_messages",
    "number_lines",
    "read_labels",
    "attach_labels",
    "label_alignment_check",
    "noise_patterns",
    "replay_messages",
    "export_labelled_lines",
]


def export_labelled_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write labelled lines as label-free JSON lines plus an aligned sidecar.

    The two files are written to a fresh folder below the checkpoint root and
    checked for equal line counts; the rows returned are what was written.
    """
    from anomalog.config import checkpoint_root, scratch_path
    from anomalog.sources.sinks import export_labelled_logs as write_pair

    checkpoint_root(spark)
    numbered = export_labelled_lines(spark, data_dir)
    base = scratch_path(spark, "export")
    return write_pair(numbered, f"{base}/logs", f"{base}/labels")


def replay_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every stored line as an unkeyed message in a watched folder."""
    from anomalog.config import scratch_path
    from anomalog.sources.sinks import replay_to_folder

    folder = scratch_path(spark, "replay")
    replay_to_folder(replay_messages(_log_lines(spark, data_dir)), folder)
    return spark.read.parquet(folder)
