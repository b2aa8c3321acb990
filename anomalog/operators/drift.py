"""How traffic looks to a detector from day to day, to tell when it needs retraining."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anomalog.functions.timetext import utc_day
from anomalog.operators.detector import Detector

FEATURES = {"log_count": "mean_count", "avg_bytes_transferred": "mean_bytes", "max_message_length": "mean_length"}


def daily_profile(groups: DataFrame, detector: Detector) -> DataFrame:
    """Per source and UTC day: groups, those that cannot be scored and why, and means over the others.

    ``groups`` are window groups with a ``source`` column. Each scored group
    weighs the same; the means are null on days without one.
    """
    known = detector.knows_level(F.col("level"))
    complete = F.forall(F.array(*[F.col(feature).cast("double") for feature in FEATURES]), F.isnotnull)
    judged = detector.score(groups, keep_unseen=True).withColumn("known", known).withColumn("scored", known & complete)

    def mean(column: str, name: str) -> Column:
        return F.avg(F.when(F.col("scored"), F.col(column))).alias(name)

    return judged.groupBy("source", utc_day(F.col("window_start")).alias("day")).agg(
        F.count("*").alias("groups"),
        F.count_if(~F.col("known")).alias("unseen_level"),
        F.count_if(F.col("known") & ~F.col("scored")).alias("null_feature"),
        mean("flagged", "flagged_share"),
        mean("anomaly_score", "mean_score"),
        *[mean(feature, name) for feature, name in FEATURES.items()],
    )
