"""Live jobs: the alert stream and its sinks, run over landed topic data.

Each job reads the landed ``log_messages`` table as a stream (a folder of
Kafka-shaped Parquet), runs Structured Streaming with ``availableNow`` on a
fresh checkpoint below ``spark.checkpoint.dir`` and returns what its sink
holds afterwards, so the result is the job's real output, not a batch
re-computation.
"""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anomalog.config import WATERMARK_DELAY, checkpoint_root, scratch_path
from anomalog.operators import accounting
from anomalog.operators.alerts import gate_alerts as gate
from anomalog.operators.features import GROUP_KEY
from anomalog.operators.metrics import volume_reduction as reduction_of
from anomalog.plans.detection import DEFAULT_DETECTOR_ID, stored_detector
from anomalog.sources.logs import parse_messages
from anomalog.sources.tables import is_folder, load_table, table_path, tasks_for
from anomalog.streaming.deduplicate import pass_on_once
from anomalog.streaming.live import (
    DroppedRows,
    MessageSource,
    last_versions,
    late_rows,
    live_groups,
    live_tumbling_groups,
    quarantine_writer,
    read_alert_table,
    read_batches,
    read_message_stream,
    run_to_end,
    score_groups,
    start_query,
    upsert_writer,
    wait_for_first_batch,
    watermark_drops,
)
from anomalog.streaming.replay import differing_groups, late_rows_by_group, replay_slices

log = logging.getLogger(__name__)

#: Micro-batches in which the resumed job takes the topic.
RESUMED_BATCHES = 4

SERVE_COLUMNS = ("window_start", "client_ip", "level", "log_count", "anomaly_score", "flagged", "key", "value")


def topic_source(spark: SparkSession, data_dir: str, name: str = "log_messages", max_per_trigger: int | None = None,
                 min_partitions: int | None = None) -> MessageSource:
    """The landed topic table, one file or a folder of part files, as a streaming file source."""
    path = table_path(data_dir, name)
    folder, _, file_name = (path, "/", "*.parquet") if is_folder(spark, path) else path.rpartition("/")
    return MessageSource(path=folder, file_glob=file_name, max_per_trigger=max_per_trigger,
                         min_partitions=min_partitions)


def _topic(spark: SparkSession, data_dir: str) -> MessageSource:
    # One landed file is one split; spread each micro-batch over the cores, in parts that stay small.
    return topic_source(spark, data_dir, min_partitions=tasks_for(spark, table_path(data_dir, "log_messages")))


def run_scoring_stream(
    spark: SparkSession,
    source: MessageSource,
    detector,
    sink_path: str,
    checkpoint: str,
    once: bool = True,
    stop_after_first_batch: bool = False,
) -> None:
    """Start (or resume) the scoring job and run it until the source is drained.

    The detector is fixed for the life of the query. On an existing
    checkpoint the query resumes from its stored offsets and window state.
    ``stop_after_first_batch`` stops the query as soon as one micro-batch has
    committed, as an operator stopping the job would. Window state is kept in
    as many partitions as the source's ``min_partitions``.
    """
    groups = live_groups(read_message_stream(spark, source))
    scored = score_groups(groups, detector)
    query = start_query(scored.select(*SERVE_COLUMNS, "cluster_id", "window_end"), sink_path, checkpoint, once=once,
                        partitions=source.min_partitions)
    if stop_after_first_batch:
        wait_for_first_batch(query)
        query.stop()
        return
    run_to_end(query, once)


def _served(spark: SparkSession, data_dir: str, detector_id: int = DEFAULT_DETECTOR_ID) -> DataFrame:
    detector = stored_detector(spark, data_dir, detector_id)
    base = scratch_path(spark, "serve")
    run_scoring_stream(spark, _topic(spark, data_dir), detector, f"{base}/out", f"{base}/checkpoint")
    return last_versions(read_batches(spark, f"{base}/out"))


def serve_alert_stream(spark: SparkSession, data_dir: str, detector_id: int = DEFAULT_DETECTOR_ID) -> DataFrame:
    """Score live traffic and publish every scored group, as a drained stream."""
    return _served(spark, data_dir, detector_id).select(*SERVE_COLUMNS)


def score_stream(spark: SparkSession, data_dir: str, detector_id: int = DEFAULT_DETECTOR_ID) -> DataFrame:
    return _served(spark, data_dir, detector_id).select(
        "window_start", "client_ip", "level", "log_count", "cluster_id", "anomaly_score", "flagged"
    )


def alert_payload(spark: SparkSession, data_dir: str, detector_id: int = DEFAULT_DETECTOR_ID) -> DataFrame:
    return _served(spark, data_dir, detector_id).select(*GROUP_KEY, "key", "value")


def gate_alerts(spark: SparkSession, data_dir: str, forward_all: bool = False,
                detector_id: int = DEFAULT_DETECTOR_ID) -> DataFrame:
    """Only flagged groups are published unless ``forward_all``."""
    return gate(serve_alert_stream(spark, data_dir, detector_id), forward_all)


def volume_reduction(spark: SparkSession, data_dir: str, forward_all: bool = False,
                     detector_id: int = DEFAULT_DETECTOR_ID) -> DataFrame:
    """One minus alerts forwarded over log messages ingested."""
    ingested = load_table(spark, data_dir, "log_messages")
    return reduction_of(ingested, gate_alerts(spark, data_dir, forward_all, detector_id))


def write_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert sink's final content: one key/value message per published group."""
    served = serve_alert_stream(spark, data_dir)
    return served.select(F.encode("key", "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value"))


def emit_updates(spark: SparkSession, data_dir: str, mode: str = "update") -> DataFrame:
    """Live sliding groups as emitted in update (or append) mode."""
    base = scratch_path(spark, "updates")
    groups = live_groups(read_message_stream(spark, _topic(spark, data_dir))).select(
        *GROUP_KEY, "log_count", "avg_bytes_transferred", "max_message_length"
    )
    run_to_end(start_query(groups, f"{base}/out", f"{base}/checkpoint", mode=mode), True)
    return read_batches(spark, f"{base}/out").drop("batch_id")


def stream_tumbling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    base = scratch_path(spark, "tumbling")
    groups = live_tumbling_groups(read_message_stream(spark, _topic(spark, data_dir)))
    run_to_end(start_query(groups, f"{base}/out", f"{base}/checkpoint"), True)
    return last_versions(read_batches(spark, f"{base}/out")).drop("batch_id")


def watermark_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed windows only: append mode with the one-minute watermark.

    A window is emitted once the watermark passes its end; rows for windows
    that were already closed are dropped and counted by Spark.
    """
    base = scratch_path(spark, "watermark")
    groups = live_groups(read_message_stream(spark, _topic(spark, data_dir))).select(
        *GROUP_KEY, "window_end", "log_count"
    )
    dropped = DroppedRows()
    spark.streams.addListener(dropped)
    try:
        query = run_to_end(start_query(groups, f"{base}/out", f"{base}/checkpoint", mode="append"), True)
        log.info("rows dropped by the watermark: %d", dropped.total(query))
    finally:
        spark.streams.removeListener(dropped)
    return read_batches(spark, f"{base}/out").drop("batch_id")


def read_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic row delivered once by the stream, columns unchanged."""
    base = scratch_path(spark, "subscribe")
    stream = read_message_stream(spark, _topic(spark, data_dir))
    run_to_end(start_query(stream, f"{base}/out", f"{base}/checkpoint", mode="append"), True)
    return read_batches(spark, f"{base}/out").select(
        "topic", "partition", "offset", "timestamp", "key", "value"
    )


def upsert_alert_table(spark: SparkSession, data_dir: str, detector_id: int = DEFAULT_DETECTOR_ID) -> DataFrame:
    """An alert table holding the current version of every window group."""
    detector = stored_detector(spark, data_dir, detector_id)
    base = scratch_path(spark, "alert-table")
    source = _topic(spark, data_dir)
    scored = score_groups(live_groups(read_message_stream(spark, source)), detector)
    query = start_query(
        scored.select(*SERVE_COLUMNS), None, f"{base}/checkpoint", writer=upsert_writer(f"{base}/table"),
        partitions=source.min_partitions,
    )
    run_to_end(query, True)
    return read_alert_table(spark, f"{base}/table").select(*SERVE_COLUMNS, "batch_id")


def resume_scoring(spark: SparkSession, source: MessageSource, detector, base: str) -> DataFrame:
    """Run the scoring job, stop it after a micro-batch, restart it until drained.

    Both runs share one checkpoint, so the second resumes from the first's
    offsets and window state; the last version of every group is returned.
    """
    sink, checkpoint = f"{base}/out", f"{base}/checkpoint"
    run_scoring_stream(spark, source, detector, sink, checkpoint, stop_after_first_batch=True)
    run_scoring_stream(spark, source, detector, sink, checkpoint, once=True)
    return last_versions(read_batches(spark, sink)).select(
        *GROUP_KEY, "log_count", "anomaly_score", "key", "value"
    )


def resume_stream(spark: SparkSession, data_dir: str, detector_id: int = DEFAULT_DETECTOR_ID) -> DataFrame:
    """The scoring job stopped after its first micro-batch and resumed.

    The topic's files are dealt to at most RESUMED_BATCHES micro-batches, since each has its price whatever it holds.
    """
    topic = _topic(spark, data_dir)
    files = len(load_table(spark, data_dir, "log_messages").inputFiles())
    source = replace(topic, max_per_trigger=max(1, -(-files // RESUMED_BATCHES)))
    return resume_scoring(spark, source, stored_detector(spark, data_dir, detector_id), scratch_path(spark, "resume"))


def run_stream(spark: SparkSession, data_dir: str, once: bool = False) -> DataFrame:
    """The scoring job run continuously until stopped (or once, when asked)."""
    detector = stored_detector(spark, data_dir)
    base = scratch_path(spark, "run")
    run_scoring_stream(spark, _topic(spark, data_dir), detector, f"{base}/out", f"{base}/checkpoint", once=once)
    return last_versions(read_batches(spark, f"{base}/out")).select(*GROUP_KEY, "key", "value")


def quarantine_bad_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected topic messages set aside by the stream, good ones passed on."""
    base = scratch_path(spark, "quarantine")
    stream = read_message_stream(spark, _topic(spark, data_dir))
    query = start_query(
        stream, None, f"{base}/checkpoint", mode="append",
        writer=quarantine_writer(f"{base}/quarantine", f"{base}/good"),
    )
    run_to_end(query, True)
    return read_batches(spark, f"{base}/quarantine").drop("batch_id")


def late_rows_report(spark: SparkSession, data_dir: str, delay_seconds: float = 60.0) -> DataFrame:
    """Records a one-minute watermark would drop, with the watermark they met."""
    records = parse_messages(load_table(spark, data_dir, "log_messages")).filter(
        F.col("reject_reason").isNull()
    )
    return late_rows(records.select("partition", "offset", "arrival", "event_time"), delay_seconds)


def watermark_drop_counts(spark: SparkSession, data_dir: str, slice_length: str = "1 hour",
                          delay: str = WATERMARK_DELAY) -> DataFrame:
    """Records that the watermark shuts out of all or some windows, per slice of arrivals, to size its delay."""
    records = parse_messages(load_table(spark, data_dir, "log_messages")).filter(F.col("reject_reason").isNull())
    return watermark_drops(records, slice_length, delay)


class UnexplainedDifference(RuntimeError):
    """The live job published a group otherwise than one batch does, though none of its records was late."""


def stream_batch_equivalence(spark: SparkSession, data_dir: str, detector_id: int = DEFAULT_DETECTOR_ID,
                             slice_length: str = "6 hours") -> DataFrame:
    """Groups that the live job ends up publishing otherwise than one batch over the whole topic, because of late rows.

    The topic lands slice by slice; the live job drains each before the next one
    lands, with one checkpoint for all. A group that differs without a late
    record is an error in the job, and is raised.
    """
    detector, base = stored_detector(spark, data_dir, detector_id), scratch_path(spark, "equivalence")
    source = MessageSource(f"{base}/topic", min_partitions=spark.sparkContext.defaultParallelism)
    messages = load_table(spark, data_dir, "log_messages")
    replay_slices(messages, slice_length, f"{base}/staged", source.path,
                  lambda: run_scoring_stream(spark, source, detector, f"{base}/out", f"{base}/checkpoint"))
    records = parse_messages(messages).where(F.col("reject_reason").isNull())
    found = differing_groups(serve_alert_stream(spark, data_dir, detector_id), last_versions(read_batches(spark, f"{base}/out")),
                             late_rows_by_group(records, slice_length))
    found.write.parquet(f"{base}/differing")
    found = spark.read.schema(found.schema).parquet(f"{base}/differing")
    unexplained = found.where("late_rows = 0").head(1)
    if unexplained:
        raise UnexplainedDifference(str(unexplained[0]))
    return found


def dedupe_log_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message of the live topic once: producers that retry send it again at a new offset."""
    passed = pass_on_once(spark, _topic(spark, data_dir), scratch_path(spark, "passed-on"))
    return passed.select("topic", "partition", "offset", "timestamp", "key", "value")


def account_for_messages(spark: SparkSession, data_dir: str, detector_id: int = DEFAULT_DETECTOR_ID) -> DataFrame:
    """How many messages of each partition were lost, unreadable, not scorable, quiet or flagged."""
    checkpoint_root(spark)
    return accounting.account_for_messages(load_table(spark, data_dir, "log_messages"), stored_detector(spark, data_dir, detector_id))
