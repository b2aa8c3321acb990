"""Jobs over the alert topic: decoding, checks, viewer and worker feeds, index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anomalog.operators.alerts import (
    DEFAULT_INDEX_PREFIX,
    has_model_fields,
    index_day_time,
    index_name as daily_index_name,
    payload_without_score,
    render_viewer,
    render_worker,
    short_logger as shorten,
    strip_model_fields as strip,
    threat_reason as reason_of,
    viewer_defaults,
    worker_defaults,
)
from anomalog.sources.alerts import ok_alerts
from anomalog.sources.alerts import read_alerts as decode_alerts
from anomalog.sources.logs import utf8_text
from anomalog.sources.tables import load_table


def _alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "alert_messages")


def read_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every alert message decoded into typed fields with a status."""
    return decode_alerts(_alert_messages(spark, data_dir))


def alert_payload_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per message: well-formed object with exactly one numeric score, model fields or not."""
    alerts = decode_alerts(_alert_messages(spark, data_dir), keep_payload=True)
    payload = F.col("payload")
    status = (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(F.array_contains(F.col("repeated_keys"), "anomaly_score"), F.lit("duplicate_score"))
        .when(F.col("anomaly_score").isNull(), F.lit("no_score"))
        .otherwise(F.lit("ok"))
    )
    return alerts.select(
        "partition",
        "offset",
        status.alias("status"),
        F.when(F.col("status") == "ok", has_model_fields(payload)).otherwise(F.lit(False)).alias("has_model_fields"),
    )


def strip_model_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert payloads without model vectors and indexes, ready to be indexed."""
    alerts = ok_alerts(_alert_messages(spark, data_dir))
    document, removed = strip(F.col("payload"))
    return alerts.select("partition", "offset", document.alias("document"), removed.alias("removed"))


def _viewer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return viewer_defaults(ok_alerts(_alert_messages(spark, data_dir)))


def fill_alert_defaults_viewer(spark: SparkSession, data_dir: str) -> DataFrame:
    return _viewer_rows(spark, data_dir).select(
        "partition", "offset", "level", "logger", "message", "client_ip", "bytes_sent", "anomaly_score"
    )


def fill_alert_defaults_worker(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = worker_defaults(ok_alerts(_alert_messages(spark, data_dir)))
    return rows.select("partition", "offset", "ts_text", "level", "logger", "message", "client_ip")


def short_logger(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _viewer_rows(spark, data_dir)
    return rows.select("partition", "offset", "logger", shorten(F.col("logger")).alias("short_logger"))


def threat_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _viewer_rows(spark, data_dir)
    return rows.select("partition", "offset", reason_of(F.col("message"), F.col("bytes_sent")).alias("reason"))


def _viewer_text(rows: DataFrame) -> DataFrame:
    reason = reason_of(F.col("message"), F.col("bytes_sent"))
    rows = rows.withColumn("reason", reason)
    return rows.withColumn(
        "text",
        render_viewer(
            F.col("reason"), F.col("anomaly_score"), F.col("client_ip"), F.col("bytes_sent"),
            F.col("logger"), F.col("message"),
        ),
    )


def render_alert_viewer(spark: SparkSession, data_dir: str) -> DataFrame:
    return _viewer_text(_viewer_rows(spark, data_dir)).select("partition", "offset", "text")


def view_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each alert explained: defaults, a likely threat reason and the alert text."""
    return _viewer_text(_viewer_rows(spark, data_dir)).select(
        "partition", "offset", "reason", "client_ip", "bytes_sent", "anomaly_score", "text"
    )


def _worker_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = worker_defaults(ok_alerts(_alert_messages(spark, data_dir)))
    return rows.withColumn(
        "text",
        render_worker(F.col("ts_text"), F.col("level"), F.col("client_ip"), F.col("logger"), F.col("message")),
    )


def render_alert_worker(spark: SparkSession, data_dir: str) -> DataFrame:
    return _worker_rows(spark, data_dir).select("partition", "offset", "text")


def alert_worker_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert worker's notice for every alert on the topic."""
    return _worker_rows(spark, data_dir).select(
        "partition", "offset", "ts_text", "level", "client_ip", "logger", "message", "text"
    )


def _indexed(spark: SparkSession, data_dir: str, prefix: str = DEFAULT_INDEX_PREFIX) -> DataFrame:
    alerts = ok_alerts(_alert_messages(spark, data_dir))
    day_time = index_day_time(F.col("ts_text"), F.col("timestamp"))
    return alerts.withColumn("day_time", day_time).withColumn(
        "index_name", daily_index_name(F.col("day_time"), prefix)
    )


def index_name(spark: SparkSession, data_dir: str, prefix: str = DEFAULT_INDEX_PREFIX) -> DataFrame:
    """The daily index that each alert belongs to."""
    return _indexed(spark, data_dir, prefix).select("partition", "offset", "day_time", "index_name")


def index_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert documents without model fields, each with its daily index name."""
    rows = _indexed(spark, data_dir)
    document, _ = strip(F.col("payload"))
    return rows.select("index_name", "partition", "offset", document.alias("document"))


def alert_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts per daily index and threat reason, with mean and highest score."""
    rows = viewer_defaults(_indexed(spark, data_dir))
    rows = rows.withColumn("reason", reason_of(F.col("message"), F.col("bytes_sent")))
    return rows.groupBy("index_name", "reason").agg(
        F.count("*").alias("alerts"),
        F.avg("anomaly_score").alias("mean_score"),
        F.max("anomaly_score").alias("max_score"),
    )


def latest_alert_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per re-emitted alert: its last score by arrival, and how many versions."""
    alerts = ok_alerts(_alert_messages(spark, data_dir)).withColumn(
        "record", payload_without_score(F.col("payload"))
    )
    last = F.max_by(
        F.struct("timestamp", "anomaly_score"), F.struct("timestamp", "partition", "offset")
    )
    grouped = alerts.groupBy("key_text", "record").agg(
        F.count("*").alias("versions"), last.alias("_last")
    )
    return grouped.select(
        "key_text",
        "record",
        "versions",
        F.col("_last.timestamp").alias("last_arrival"),
        F.col("_last.anomaly_score").alias("anomaly_score"),
    )


def peek_alerts(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` alerts from the start of the topic, by arrival."""
    msgs = _alert_messages(spark, data_dir)
    first = msgs.orderBy("timestamp", "partition", "offset").limit(n)
    return first.select(
        "partition",
        "offset",
        "timestamp",
        utf8_text(F.col("key")).alias("key"),
        utf8_text(F.col("value")).alias("value"),
    )


__all__ = [
    "read_alerts",
    "alert_payload_check",
    "strip_model_fields",
    "fill_alert_defaults_viewer",
    "fill_alert_defaults_worker",
    "short_logger",
    "threat_reason",
    "render_alert_viewer",
    "view_alerts",
    "render_alert_worker",
    "alert_worker_feed",
    "index_name",
    "index_documents",
    "alert_reason_counts",
    "latest_alert_versions",
    "peek_alerts",
]


def index_alerts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index every alert into one folder per event day, echoing to the console."""
    from anomalog.config import scratch_path
    from anomalog.sources.sinks import echo_to_console, read_daily_index, write_daily_index

    documents = index_documents(spark, data_dir)
    path = scratch_path(spark, "alert-index")
    write_daily_index(documents, path)
    stored = read_daily_index(spark, path)
    echo_to_console(stored)
    return stored


def echo_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indexed alert documents as copied to the console."""
    from anomalog.sources.sinks import echo_to_console

    documents = index_documents(spark, data_dir)
    echo_to_console(documents)
    return documents
