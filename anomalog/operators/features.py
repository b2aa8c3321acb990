"""Per-client window features.

A window group is (window, client_ip, level); a null client_ip or level is a
group of its own. Its features are:

* ``log_count``             - records with a non-null message,
* ``avg_bytes_transferred`` - mean of the non-null byte counts,
* ``max_message_length``    - longest message in code points,

and, for live traffic, one raw record to forward (the greatest raw text) and
the greatest timestamp text, used as the alert key.

All aggregates are algebraic, so Spark combines them map-side before the
shuffle: a hot client (a NAT address carrying a tenth of all traffic) only
ever sends one partial row per window and task across the network.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anomalog.config import WINDOW_SIZE, WINDOW_SLIDE

GROUP_KEY = ("window_start", "client_ip", "level")


def message_length(message: Column) -> Column:
    """Length of the message in Unicode code points, as double."""
    return F.length(message).cast("double")


def feature_aggregates(label_col: str | None = None, payload: bool = False) -> list[Column]:
    """The aggregate expressions of a window group."""
    aggs = [
        F.count("message").alias("log_count"),
        F.avg(F.col("bytes_sent").cast("double")).alias("avg_bytes_transferred"),
        F.max(message_length(F.col("message"))).alias("max_message_length"),
    ]
    if label_col is not None:
        aggs.append(F.max(F.col(label_col)).alias("is_anomaly"))
    if payload:
        aggs.append(F.max("json_string").alias("json_string"))
        aggs.append(F.max("ts_text").alias("ts_text"))
    return aggs


def _windowed(
    records: DataFrame,
    window: Column,
    label_col: str | None,
    payload: bool,
) -> DataFrame:
    grouped = records.groupBy(window.alias("window"), "client_ip", "level").agg(
        *feature_aggregates(label_col, payload)
    )
    rest = [c for c in grouped.columns if c not in ("window", "client_ip", "level")]
    return grouped.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "client_ip",
        "level",
        *rest,
    )


def usable_records(parsed: DataFrame) -> DataFrame:
    """Parsed records that can be placed in a window (no reject reason)."""
    return parsed.filter(F.col("reject_reason").isNull())


def tumbling_features(
    records: DataFrame,
    size: str = WINDOW_SIZE,
    label_col: str | None = None,
    payload: bool = False,
) -> DataFrame:
    """Features over epoch-aligned ``[start, start + size)`` windows.

    ``records`` are parsed records with a usable event time; works unchanged on
    a streaming DataFrame. An event exactly on a boundary belongs to the window
    starting there.
    """
    return _windowed(records, F.window("event_time", size), label_col, payload)


def sliding_features(
    records: DataFrame,
    size: str = WINDOW_SIZE,
    slide: str = WINDOW_SLIDE,
    payload: bool = True,
) -> DataFrame:
    """Features over windows of ``size`` starting every ``slide``.

    With a 10 s window and a 5 s slide each record lands in two windows. The
    representative record (``json_string``) and the alert key (``ts_text``)
    are the greatest texts of the group, which is deterministic.

    On a table, records are first summed up in panes of one slide, and only the
    panes are copied to their windows. A stream has one aggregate, and so do
    windows that no whole number of slides fills.
    """
    if records.isStreaming or pd.Timedelta(size) % pd.Timedelta(slide):
        return _windowed(records, F.window("event_time", size, slide), None, payload)
    texts = ["json_string", "ts_text"] if payload else []
    panes = records.groupBy(F.window("event_time", slide)["start"].alias("pane"), "client_ip", "level").agg(
        F.count("message").alias("log_count"),
        F.sum(F.col("bytes_sent").cast("double")).alias("bytes"),
        F.count("bytes_sent").alias("sizes"),
        F.max(message_length(F.col("message"))).alias("max_message_length"),
        *[F.max(text).alias(text) for text in texts],
    )
    grouped = panes.groupBy(F.window("pane", size, slide).alias("window"), "client_ip", "level").agg(
        F.sum("log_count").alias("log_count"),
        F.try_divide(F.sum("bytes"), F.sum("sizes")).alias("avg_bytes_transferred"),
        F.max("max_message_length").alias("max_message_length"),
        *[F.max(text).alias(text) for text in texts],
    )
    return grouped.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "client_ip", "level",
        "log_count", "avg_bytes_transferred", "max_message_length", *texts,
    )
