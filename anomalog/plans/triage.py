"""Jobs for those who handle alerts: incidents, the evidence behind an alert, and a live view of the topic."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anomalog.config import scratch_path
from anomalog.operators import evidence
from anomalog.operators.incidents import merge_incidents
from anomalog.plans.detection import DEFAULT_DETECTOR_ID, stored_detector
from anomalog.plans.windows import topic_groups, topic_records
from anomalog.sources.sinks import replay_to_folder
from anomalog.sources.tables import load_table
from anomalog.streaming.follow import AlertFollower
from anomalog.streaming.live import MessageSource, read_batches


def flagged_windows(spark: SparkSession, data_dir: str, detector_id: int = DEFAULT_DETECTOR_ID) -> DataFrame:
    """The live topic's window groups that a detector flags, as the live job publishes them for the whole topic."""
    scored = stored_detector(spark, data_dir, detector_id).score(topic_groups(spark, data_dir))
    return scored.where(F.col("flagged") == 1.0)


def alert_incidents(spark: SparkSession, data_dir: str, detector_id: int = DEFAULT_DETECTOR_ID,
                    gap: str = "5 minutes") -> DataFrame:
    """One row per incident instead of an alert for each of its overlapping windows."""
    return merge_incidents(flagged_windows(spark, data_dir, detector_id), gap)


def alert_evidence(spark: SparkSession, data_dir: str, detector_id: int = DEFAULT_DETECTOR_ID) -> DataFrame:
    """All log records behind each flagged window, since the one that an alert forwards need not be the cause."""
    return evidence.alert_evidence(topic_records(spark, data_dir), flagged_windows(spark, data_dir, detector_id))


def follow_alerts(spark: SparkSession, data_dir: str,
                  start: datetime.datetime = datetime.datetime(2024, 3, 8, tzinfo=datetime.timezone.utc)) -> DataFrame:
    """Follow the alert topic from `start` on: what arrived before is there when the job starts and is not shown."""
    alerts, base = load_table(spark, data_dir, "alert_messages"), scratch_path(spark, "follow")
    replay_to_folder(alerts.where(F.col("timestamp") < F.lit(start)), f"{base}/topic")
    follower = AlertFollower(spark, MessageSource(f"{base}/topic"), f"{base}/out", f"{base}/checkpoint")
    replay_to_folder(alerts.where(F.col("timestamp") >= F.lit(start)), f"{base}/topic")
    follower.show_new()
    return read_batches(spark, f"{base}/out").drop("batch_id")
