"""Label sidecars: reading, aligning with log lines and exporting.

A sidecar file ``<name>_labels.txt`` sits beside each ``<name>.jsonl`` log
file; its line n labels line n of the log file (``0`` benign, ``1`` attack).
Labels are tied to log lines by (file, line number) - a real key - so they
stay aligned however the files are split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anomalog.operators.ordinal import dense_ordinal

LABEL_SUFFIX = "_labels.txt"
LOG_SUFFIX = ".jsonl"
# A plain decimal number: digits with an optional fraction and exponent.
_DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def read_labels(label_lines: DataFrame) -> DataFrame:
    """Sidecar lines as (log_file, line_no, label).

    ``label`` is the line without leading and trailing characters of code 32
    or below, read as a decimal number; other text (empty, ``true``) is null.
    """
    stripped = F.regexp_replace(F.col("line"), r"^[\x00-\x20]+|[\x00-\x20]+\z", "")
    log_file = F.when(
        F.col("file_name").endswith(LABEL_SUFFIX),
        F.concat(
            F.expr(f"substring(file_name, 1, length(file_name) - {len(LABEL_SUFFIX)})"),
            F.lit(LOG_SUFFIX),
        ),
    ).otherwise(F.col("file_name"))
    return label_lines.select(
        log_file.alias("log_file"),
        "line_no",
        F.when(stripped.rlike(_DECIMAL_PATTERN), stripped.cast("double")).alias("label"),
    )


def attach_labels(log_lines: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner-join log lines with their sidecar labels on (file, line number).

    Both sides are as large as the logs, so this is a shuffle join on a nearly
    unique key (no skew); copies of a log row each keep their label. The join is
    named, because labels compress so well that Spark takes them for a small table.
    """
    labels = labels.hint("merge")
    joined = log_lines.join(
        labels,
        (log_lines["file_name"] == labels["log_file"]) & (log_lines["line_no"] == labels["line_no"]),
        "inner",
    )
    return joined.select(log_lines["file_name"], log_lines["line_no"], log_lines["line"], labels["label"])


def number_lines(log_lines: DataFrame) -> DataFrame:
    """A dense ordinal over all lines, in order of file name then line number."""
    return dense_ordinal(
        log_lines.select("file_name", "line_no"),
        [F.col("file_name"), F.col("line_no")],
    )


def label_alignment(log_lines: DataFrame, labels: DataFrame) -> DataFrame:
    """Per log file: distinct log line numbers, sidecar rows and unlabelled lines.

    ``aligned`` is true when both counts agree and every log line has a label.
    Lines are matched by a shuffle join. All else is aggregated per file first, so
    the second join is between two tables with one row per file.
    """
    log_nums = log_lines.select("file_name", "line_no").distinct()
    lab = labels.select(F.col("log_file").alias("file_name"), "line_no", "label")
    per_line = log_nums.join(lab.hint("merge"), ["file_name", "line_no"], "left").groupBy("file_name").agg(
        F.count("*").alias("n_log"),
        F.count_if(F.col("label").isNull()).alias("unlabelled"),
    )
    per_sidecar = lab.groupBy("file_name").agg(F.count("*").alias("n_label"))
    out = per_line.join(per_sidecar, "file_name", "full_outer")
    n_log = F.coalesce(F.col("n_log"), F.lit(0)).cast("bigint")
    n_label = F.coalesce(F.col("n_label"), F.lit(0)).cast("bigint")
    unlabelled = F.coalesce(F.col("unlabelled"), F.lit(0)).cast("bigint")
    return out.select(
        "file_name",
        n_log.alias("n_log"),
        n_label.alias("n_label"),
        unlabelled.alias("unlabelled"),
        ((n_log == n_label) & (unlabelled == 0)).alias("aligned"),
    )


def labelled_records(attached: DataFrame) -> DataFrame:
    """Parse the text of labelled log lines, keeping the label beside each record."""
    from anomalog.sources.logs import RECORD_COLUMNS, parse_logs

    parsed = parse_logs(attached.withColumnRenamed("line", "raw"))
    return parsed.select("file_name", "line_no", "raw", "label", *RECORD_COLUMNS)


def export_order(attached: DataFrame) -> DataFrame:
    """Labelled rows numbered densely by (file, line) for a paired export.

    Returns (out_line_no, log_line, label_line); rows with a null label are
    left out because the sidecar can only hold 0 or 1.
    """
    labelled = attached.filter(F.col("label").isNotNull())
    numbered = dense_ordinal(
        labelled.select("file_name", "line_no", "line", "label"),
        [F.col("file_name"), F.col("line_no"), F.col("line")],
        ordinal_col="out_line_no",
    )
    return numbered.select(
        "out_line_no",
        F.col("line").alias("log_line"),
        F.col("label").cast("bigint").cast("string").alias("label_line"),
    )
