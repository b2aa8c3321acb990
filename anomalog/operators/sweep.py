"""What every threshold percentile would forward and catch, from one sort of the scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from anomalog.config import checkpoint_root


def threshold_sweep(evaluated: DataFrame, decimals: int = 9) -> DataFrame:
    """One row per percentile from 1 to 99, none without any group.

    `evaluated` holds anomaly_score and is_anomaly. The threshold of percentile p
    is the smallest score that p percent of all groups do not exceed; groups
    strictly above it are flagged. Scores are rounded before they are compared.

    Groups of equal score are counted first. The counts are sorted over all tasks
    and added up within each; only one total per task is added to what follows.
    Each score then tells by itself which percentiles fall on it.
    """
    checkpoint_root(evaluated.sparkSession)
    attack = F.count_if(F.col("is_anomaly") == 1.0)
    counts = evaluated.groupBy(F.round("anomaly_score", decimals).alias("threshold")).agg(
        F.count("*").alias("groups"), attack.alias("attacks"))
    ranged = counts.repartitionByRange("threshold").withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    whole = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    parts = ranged.groupBy("_part").agg(F.sum("groups").alias("_g"), F.sum("attacks").alias("_a")).select(
        "_part", F.coalesce(F.sum("_g").over(whole), F.lit(0)).alias("_g_before"),
        F.coalesce(F.sum("_a").over(whole), F.lit(0)).alias("_a_before"),
        F.sum("_g").over(everything).alias("n"), F.sum("_a").over(everything).alias("all_attacks"))
    so_far = Window.partitionBy("_part").orderBy("threshold").rowsBetween(Window.unboundedPreceding, 0)
    summed = ranged.join(F.broadcast(parts), "_part").select(
        "threshold", "n", "all_attacks", "groups", (F.sum("groups").over(so_far) + F.col("_g_before")).alias("reached"),
        (F.sum("attacks").over(so_far) + F.col("_a_before")).alias("attacks_reached"))
    # p falls on a score if the p * n / 100 lowest groups end among those that have it
    first = F.floor(100 * (F.col("reached") - F.col("groups")) / F.col("n")) + 1
    last = F.least(F.lit(99), F.floor(100 * F.col("reached") / F.col("n")))
    placed = summed.where(first <= last).select("*", F.explode(F.sequence(first, last)).alias("percentile"))
    flagged, caught = F.col("n") - F.col("reached"), F.col("all_attacks") - F.col("attacks_reached")
    return placed.select(
        F.col("percentile").cast("int").alias("percentile"), "threshold", flagged.alias("flagged"),
        caught.alias("flagged_attacks"), (flagged / F.col("n")).alias("flagged_share"),
        F.try_divide(caught, flagged).alias("precision"), F.try_divide(caught, F.col("all_attacks")).alias("recall"))
