"""The records behind flagged windows, and which kinds of threat get flagged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anomalog.config import WINDOW_SIZE, WINDOW_SLIDE
from anomalog.operators.alerts import UNKNOWN, threat_reason
from anomalog.operators.features import GROUP_KEY


def _same_group(left: DataFrame, right: DataFrame) -> list:
    return [left[name].eqNullSafe(right[name]) for name in GROUP_KEY]


def alert_evidence(records: DataFrame, flagged: DataFrame, size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE) -> DataFrame:
    """Every record in each flagged window group; one in two flagged windows appears under both.

    `forwarded` marks the records whose text the group's alert forwards. Texts can
    be long, so digests of them are compared and only digests are shuffled.
    """
    def digest():
        return F.sha2("json_string", 256).alias("_digest")

    placed = records.select(
        F.window("event_time", size, slide)["start"].alias("window_start"), "client_ip", "level",
        "partition", "offset", "event_time", "message", "bytes_sent", digest())
    groups = flagged.select(*GROUP_KEY, "anomaly_score", digest())
    return placed.join(groups, _same_group(placed, groups)).select(
        *[groups[name] for name in GROUP_KEY], "anomaly_score", "partition", "offset", "event_time", "message", "bytes_sent",
        (placed["_digest"] == groups["_digest"]).alias("forwarded"))


def detection_by_threat(records: DataFrame, scored: DataFrame, size: str = WINDOW_SIZE) -> DataFrame:
    """Per threat reason: attacks and how many were flagged, harmless records and how many were flagged.

    `records` are labelled log records, `scored` the window groups with their
    flags. A record is flagged with its group. Records are counted per group and
    reason before the join, so a busy client sends few rows.
    """
    reason = threat_reason(F.coalesce("message", F.lit(UNKNOWN)), F.coalesce("bytes_sent", F.lit(0)))
    counts = records.where(F.col("label").isin(0.0, 1.0)).groupBy(
        F.window("event_time", size)["start"].alias("window_start"), "client_ip", "level", reason.alias("reason"), "label",
    ).agg(F.count("*").alias("n"))
    flagged = scored.where(F.col("flagged") == 1.0).select(*GROUP_KEY, F.lit(True).alias("_flagged"))
    joined = counts.join(flagged, _same_group(counts, flagged), "left").select(
        "reason", "n", (F.col("label") == 1.0).alias("_attack"), F.col("_flagged").isNotNull().alias("_flagged"))

    def total(condition):
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    attack, hit = F.col("_attack"), F.col("_flagged")
    summed = joined.groupBy("reason").agg(
        total(attack).alias("attacks"), total(attack & hit).alias("caught"),
        total(~attack).alias("benign"), total(~attack & hit).alias("false_alarms"))
    return summed.select("reason", "attacks", "caught", F.try_divide("caught", "attacks").alias("recall"), "benign", "false_alarms")
