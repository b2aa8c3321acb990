"""Window-feature jobs over log files (tumbling) and the live topic (sliding)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from anomalog.config import WINDOW_SIZE, WINDOW_SLIDE
from anomalog.operators.features import GROUP_KEY
from anomalog.operators.features import sliding_features as slide
from anomalog.operators.features import tumbling_features as tumble
from anomalog.operators.features import usable_records
from anomalog.operators.labels import attach_labels as join_labels
from anomalog.operators.labels import labelled_records, read_labels
from anomalog.sources.logs import parse_log_lines, parse_messages
from anomalog.sources.tables import load_table


def file_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable records of the log files."""
    return usable_records(parse_log_lines(load_table(spark, data_dir, "log_lines")))


def topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable records of the live log topic, with their decoded text."""
    return usable_records(parse_messages(load_table(spark, data_dir, "log_messages")))


def file_groups(spark: SparkSession, data_dir: str, size: str = WINDOW_SIZE) -> DataFrame:
    return tumble(file_records(spark, data_dir), size)


def labelled_groups(spark: SparkSession, data_dir: str, size: str = WINDOW_SIZE) -> DataFrame:
    """Tumbling groups over labelled log lines, each with its attack label."""
    attached = join_labels(
        load_table(spark, data_dir, "log_lines"), read_labels(load_table(spark, data_dir, "label_lines"))
    )
    records = usable_records(labelled_records(attached))
    return tumble(records, size, label_col="label")


def topic_groups(
    spark: SparkSession, data_dir: str, size: str = WINDOW_SIZE, slide_by: str = WINDOW_SLIDE
) -> DataFrame:
    return slide(topic_records(spark, data_dir), size, slide_by, payload=True)


# ---- named jobs ----------------------------------------------------------------------------
def tumbling_features(spark: SparkSession, data_dir: str, size: str = WINDOW_SIZE) -> DataFrame:
    """Features per client and level and window over the log files."""
    return file_groups(spark, data_dir, size)


def group_log_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_groups(spark, data_dir).select(*GROUP_KEY, "log_count")


def group_avg_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_groups(spark, data_dir).select(*GROUP_KEY, "avg_bytes_transferred")


def group_max_message_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_groups(spark, data_dir).select(*GROUP_KEY, "max_message_length")


def labelled_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training groups: tumbling features plus the attack label."""
    return labelled_groups(spark, data_dir)


def window_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_groups(spark, data_dir).select(*GROUP_KEY, "is_anomaly")


def sliding_features(spark: SparkSession, data_dir: str, size: str = WINDOW_SIZE, slide_by: str = WINDOW_SLIDE) -> DataFrame:
    """Sliding features of the live topic, with record and key."""
    return topic_groups(spark, data_dir, size, slide_by)


def representative_record(spark: SparkSession, data_dir: str) -> DataFrame:
    return slide(topic_records(spark, data_dir), payload=True).select(*GROUP_KEY, "json_string")


def latest_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    return slide(topic_records(spark, data_dir), payload=True).select(*GROUP_KEY, "ts_text")


__all__ = [
    "file_records",
    "topic_records",
    "file_groups",
    "labelled_groups",
    "topic_groups",
    "tumbling_features",
    "group_log_count",
    "group_avg_bytes",
    "group_max_message_length",
    "labelled_windows",
    "window_label",
    "sliding_features",
    "representative_record",
    "latest_timestamp",
]
