"""Merging a client's flagged windows into incidents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SUMMARY = ("started", "ended", "alerts", "levels", "peak_score")


def _merge(spans: DataFrame, keys: list[Column], gap: str) -> DataFrame:
    """Join spans of one key that start at most `gap` after all earlier ones have ended."""
    order = Window.partitionBy(*keys).orderBy("started")
    earlier_end = F.max("ended").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("started") > earlier_end + F.expr(f"INTERVAL {gap}"), F.lit(True))
    numbered = spans.withColumn("_opens", opens.cast("int")).withColumn(
        "_run", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_run").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("alerts").alias("alerts"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("levels")))).alias("levels"),
        F.max("peak_score").alias("peak_score"))


def merge_incidents(flagged: DataFrame, gap: str = "5 minutes", split: str = "1 hour") -> DataFrame:
    """One row per incident: (client_ip, started, ended, alerts, levels, peak_score).

    `flagged` holds window groups with window_start, window_end, client_ip,
    level and anomaly_score. A window opens a new incident if it starts more than
    `gap` after all the client's earlier windows have ended. A null client_ip is
    a client of its own.

    Windows are first merged within each `split` of time, so that a busy client's
    history is spread over many tasks. What is left to join at the seams is at
    most one span for each `gap` of time, whatever the traffic.
    """
    windows = flagged.groupBy("client_ip", "window_start", "window_end").agg(
        F.count("*").alias("alerts"), F.collect_set("level").alias("levels"), F.max("anomaly_score").alias("peak_score"))
    spans = windows.select(
        "client_ip", F.window("window_start", split)["start"].alias("_split"), F.col("window_start").alias("started"),
        F.col("window_end").alias("ended"), *SUMMARY[2:])
    within = _merge(spans, ["client_ip", "_split"], gap)
    return _merge(within.select("client_ip", *SUMMARY), ["client_ip"], gap).select("client_ip", *SUMMARY)
