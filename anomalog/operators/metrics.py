"""In-sample evaluation of a detector on labelled window groups.

Everything is computed from one confusion table - a count per (label, flag)
pair, aggregated map-side - so the figures cost a single pass over the
groups and the follow-up arithmetic runs on at most a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def evaluated_groups(scored: DataFrame) -> DataFrame:
    """Groups with a score and a label: the ones a detector can be judged on."""
    return scored.filter(F.col("anomaly_score").isNotNull() & F.col("is_anomaly").isNotNull())


def confusion_counts(evaluated: DataFrame) -> DataFrame:
    """(is_anomaly, flagged, n) for every pair that occurs."""
    return evaluated.groupBy("is_anomaly", "flagged").agg(F.count("*").alias("n"))


def accuracy(confusion: DataFrame) -> DataFrame:
    """(n, accuracy): share of groups whose flag equals their label; null when n is 0."""
    return confusion.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n"),
        F.try_divide(
            F.sum(F.when(F.col("flagged") == F.col("is_anomaly"), F.col("n")).otherwise(0)),
            F.sum("n"),
        ).cast("double").alias("accuracy"),
    )


def weighted_f1(confusion: DataFrame) -> DataFrame:
    """F1 of every label value, weighted by how often the label occurs.

    precision_c = groups flagged c and labelled c / groups flagged c (0 when
    none is flagged c); recall_c likewise over groups labelled c; F1_c is 0
    when both are 0. Null when there is no group.
    """
    by_label = confusion.groupBy(F.col("is_anomaly").alias("c")).agg(
        F.sum("n").alias("n_label"),
        F.sum(F.when(F.col("flagged") == F.col("is_anomaly"), F.col("n")).otherwise(0)).alias("tp"),
    )
    by_flag = confusion.groupBy(F.col("flagged").alias("c")).agg(F.sum("n").alias("n_flag"))
    per_class = by_label.join(by_flag, "c", "left")
    precision = F.coalesce(F.try_divide(F.col("tp"), F.col("n_flag")), F.lit(0.0))
    recall = F.col("tp") / F.col("n_label")
    f1 = F.when(precision + recall == 0, F.lit(0.0)).otherwise(
        2 * precision * recall / (precision + recall)
    )
    return per_class.agg(
        F.try_divide(F.sum(f1 * F.col("n_label")), F.sum("n_label")).cast("double").alias("weighted_f1")
    )


def evaluate(evaluated: DataFrame) -> DataFrame:
    """(n_groups, flagged, attacks, flagged_attacks, accuracy, weighted_f1) in one row."""
    confusion = confusion_counts(evaluated).cache()
    counts = confusion.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_groups"),
        F.coalesce(F.sum(F.when(F.col("flagged") == 1.0, F.col("n"))), F.lit(0)).cast("bigint").alias("flagged"),
        F.coalesce(F.sum(F.when(F.col("is_anomaly") == 1.0, F.col("n"))), F.lit(0)).cast("bigint").alias("attacks"),
        F.coalesce(
            F.sum(F.when((F.col("flagged") == 1.0) & (F.col("is_anomaly") == 1.0), F.col("n"))), F.lit(0)
        ).cast("bigint").alias("flagged_attacks"),
    )
    return counts.crossJoin(accuracy(confusion).select("accuracy")).crossJoin(weighted_f1(confusion))


def cluster_profile(scored: DataFrame) -> DataFrame:
    """Per centre: groups, flagged, attacks and mean score of the groups it holds."""
    return scored.filter(F.col("cluster_id").isNotNull()).groupBy("cluster_id").agg(
        F.count("*").alias("groups"),
        F.count_if(F.col("flagged") == 1.0).alias("flagged"),
        F.count_if(F.col("is_anomaly") == 1.0).alias("attacks"),
        F.avg("anomaly_score").alias("mean_score"),
    )


def volume_reduction(ingested: DataFrame, forwarded: DataFrame) -> DataFrame:
    """(ingested, forwarded, reduction = 1 - forwarded / ingested)."""
    n_in = ingested.agg(F.count("*").alias("ingested"))
    n_out = forwarded.agg(F.count("*").alias("forwarded"))
    joined = n_in.crossJoin(n_out)
    return joined.select(
        "ingested",
        "forwarded",
        (F.lit(1.0) - F.try_divide(F.col("forwarded"), F.col("ingested"))).alias("reduction"),
    )
