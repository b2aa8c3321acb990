"""Watching the alert topic: each new alert explained as it arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anomalog.operators.alerts import render_viewer, render_worker, threat_reason, viewer_defaults, worker_defaults
from anomalog.sources.alerts import ok_alerts
from anomalog.streaming.live import MessageSource, read_message_stream, run_to_end, skip_landed, start_query


def explain_alerts(messages: DataFrame) -> DataFrame:
    """(partition, offset, arrival, reason, text, notice) of every readable alert; works on tables and streams.

    `text` is what the alert viewer shows, `notice` what the alert worker
    sends. They fill missing fields differently. Unreadable alerts are left out.
    """
    fields = ["level", "logger", "message", "client_ip"]
    alerts = ok_alerts(messages)
    shown = viewer_defaults(alerts.withColumn("_raw", F.struct(*fields)))
    shown = shown.withColumn("reason", threat_reason(F.col("message"), F.col("bytes_sent")))
    text = render_viewer(*map(F.col, ("reason", "anomaly_score", "client_ip", "bytes_sent", "logger", "message")))
    sent = worker_defaults(shown.withColumn("text", text).withColumns({name: F.col(f"_raw.{name}") for name in fields}))
    notice = render_worker(*map(F.col, ("ts_text", "level", "client_ip", "logger", "message")))
    return sent.select("partition", "offset", F.col("timestamp").alias("arrival"), "reason", "text", notice.alias("notice"))


class AlertFollower:
    """Follows an alert topic from the moment it is first started.

    What is on the topic at that moment is never shown. With the same
    checkpoint, a restarted follower continues where it stopped, and so shows
    what came in between.
    """

    def __init__(self, spark: SparkSession, source: MessageSource, sink_path: str, checkpoint: str):
        self.alerts = explain_alerts(read_message_stream(spark, source))
        self.sink_path, self.checkpoint = sink_path, checkpoint
        if not source.is_kafka:
            skip_landed(self.alerts, checkpoint)

    def show_new(self, once: bool = True) -> None:
        """Write what has arrived since, as one more batch of the sink."""
        run_to_end(start_query(self.alerts, self.sink_path, self.checkpoint, mode="append", once=once), once)
