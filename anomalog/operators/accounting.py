"""What became of each message of the log topic.

The live job passes over messages that never arrived, cannot be read or belong
to groups it cannot score. Here every offset gets one fate, so that the counts
add up to what the producers sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anomalog.config import WINDOW_SIZE, WINDOW_SLIDE
from anomalog.operators.detector import Detector
from anomalog.operators.features import sliding_features, usable_records
from anomalog.sources.logs import parse_logs, utf8_text

#: Fates of an offset that has a row; the first that applies counts.
FATES = ("unreadable", "flagged", "quiet", "unscored")


def pane_verdicts(scored: DataFrame, slide: str = WINDOW_SLIDE) -> DataFrame:
    """Per slide, client and level: whether any window over it was scored, and whether any was flagged."""
    step = F.expr(f"INTERVAL {slide}")
    panes = scored.withColumn("pane", F.explode(F.sequence("window_start", F.col("window_end") - step, step)))
    return panes.groupBy("pane", "client_ip", "level").agg(
        F.max(F.col("anomaly_score").isNotNull()).alias("is_scored"),
        F.max(F.coalesce(F.col("flagged") == 1.0, F.lit(False))).alias("is_flagged"),
    )


def account_for_messages(messages: DataFrame, detector: Detector,
                         size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE) -> DataFrame:
    """One row per topic and partition: its offsets from 0 to the greatest, split by fate.

    ``lost`` offsets have no row. Further rows of an offset are ``copies``: they count in
    their window groups, as in the live job, but have no fate of their own. Parsed records
    are checkpointed, since they are read for the groups and again for the fates.
    """
    text = messages.select("topic", "partition", "offset", utf8_text(F.col("value")).alias("json_string"))
    parsed = parse_logs(text, "json_string").withColumn(
        "reject_reason", F.when(F.col("json_string").isNull(), F.lit("no_text")).otherwise(F.col("reject_reason")))
    records = parsed.select("topic", "partition", "offset", "reject_reason", "event_time", "client_ip", "level",
                            "message", "bytes_sent").checkpoint(eager=True)
    verdicts = pane_verdicts(detector.score(sliding_features(usable_records(records), size, slide, payload=False)), slide)

    placed = records.select("topic", "partition", "offset", "client_ip", "level", F.col("reject_reason").isNull().alias("readable"),
                            F.window("event_time", slide)["start"].alias("pane"))
    usable = placed.where("readable").alias("record").join(
        verdicts.alias("verdict"),
        (F.col("record.pane") == F.col("verdict.pane"))
        & F.col("record.client_ip").eqNullSafe(F.col("verdict.client_ip"))
        & F.col("record.level").eqNullSafe(F.col("verdict.level")), "left")
    fate = F.when(F.col("is_flagged"), FATES.index("flagged")).when(F.col("is_scored"), FATES.index("quiet"))
    key = ["topic", "partition", "offset"]
    fates = usable.select(*key, fate.otherwise(FATES.index("unscored")).alias("fate")).union(
        records.where("reject_reason is not null").select(*key, F.lit(FATES.index("unreadable"))))

    offsets = fates.groupBy(*key).agg(F.min("fate").alias("fate"), F.count("*").alias("rows"))
    whole = F.max("offset") + 1
    return offsets.groupBy("topic", "partition").agg(
        whole.alias("offsets"),
        (whole - F.count("*")).alias("lost"),
        *[F.count_if(F.col("fate") == FATES.index(name)).alias(name) for name in ("unreadable", "unscored", "quiet", "flagged")],
        (F.sum("rows") - F.count("*")).alias("copies"),
    )
