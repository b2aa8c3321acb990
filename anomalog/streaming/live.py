"""The live scoring job on Structured Streaming.

Pipeline: topic messages -> UTF-8 text -> parsed records -> one-minute
event-time watermark -> 10 s windows sliding by 5 s per (client, level) ->
fixed detector -> alert key and value -> sink.

Sources are a Kafka topic (``kafka://host:port/topic``) or a folder into which
Kafka-shaped Parquet files (``topic, partition, offset, timestamp,
timestampType, key, value``) are landed. Sinks are a Kafka topic or a table
folder written per micro-batch: each batch goes to its own
``batch_id=<n>`` folder with overwrite, so a retried batch replaces its own
output instead of adding to it. The checkpoint records offsets and window
state, so a restarted query neither loses nor recounts input.
"""

from __future__ import annotations

import logging
import threading
import time
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from anomalog.config import WATERMARK_DELAY, WINDOW_SIZE, WINDOW_SLIDE, checkpoint_root
from anomalog.functions.jsontext import decode_json_object
from anomalog.functions.timetext import utc_day
from anomalog.operators.alerts import alert_value
from anomalog.operators.detector import Detector
from anomalog.operators.features import sliding_features, tumbling_features, usable_records
from anomalog.sources.logs import MESSAGE_SCHEMA, parse_messages

log = logging.getLogger(__name__)

GROUP_KEY = ("window_start", "client_ip", "level")


# ---- sources ------------------------------------------------------------------------------
@dataclass(frozen=True)
class MessageSource:
    """Where live messages come from.

    ``path`` is a Kafka URL ``kafka://servers/topic`` or a folder of landed
    Kafka-shaped Parquet files; ``file_glob`` narrows which files of the folder
    are read. ``max_per_trigger`` bounds a micro-batch (files for a folder,
    offsets for Kafka). ``starting`` says where a new subscription to a Kafka
    topic begins, ``earliest`` or ``latest``; for a folder see skip_landed.
    """

    path: str
    file_glob: str | None = None
    max_per_trigger: int | None = None
    min_partitions: int | None = None
    starting: str = "earliest"

    @property
    def is_kafka(self) -> bool:
        return self.path.startswith("kafka://")


def read_message_stream(spark: SparkSession, source: MessageSource) -> DataFrame:
    """Subscribe to a topic, by default from its earliest offset; lost offsets do not stop the job."""
    if source.is_kafka:
        servers, _, topic = source.path[len("kafka://"):].partition("/")
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", source.starting)
            .option("failOnDataLoss", "false")
        )
        if source.max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(source.max_per_trigger))
        if source.min_partitions:
            reader = reader.option("minPartitions", str(source.min_partitions))
        return reader.load().select(*MESSAGE_SCHEMA.fieldNames())
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if source.file_glob:
        reader = reader.option("pathGlobFilter", source.file_glob)
    if source.max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(source.max_per_trigger))
    stream = reader.parquet(source.path)
    return stream.repartition(source.min_partitions) if source.min_partitions else stream


def live_records(messages: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Usable records of the topic with the event-time watermark applied.

    Rows for a window that closed before the watermark are dropped by the
    stateful aggregate (Spark reports them as numRowsDroppedByWatermark).
    """
    return usable_records(parse_messages(messages)).withWatermark("event_time", delay)


def live_groups(messages: DataFrame, size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE,
                delay: str = WATERMARK_DELAY) -> DataFrame:
    return sliding_features(live_records(messages, delay), size, slide, payload=True)


def live_tumbling_groups(messages: DataFrame, size: str = WINDOW_SIZE,
                         delay: str = WATERMARK_DELAY) -> DataFrame:
    return tumbling_features(live_records(messages, delay), size)


def score_groups(groups: DataFrame, detector: Detector) -> DataFrame:
    """Stateless scoring after the aggregate: cluster, score, flag, key and value."""
    scored = decode_json_object(detector.score(groups), "json_string", allow_duplicate_keys=True, obj_col="_record")
    return scored.withColumn("key", F.col("ts_text")).withColumn(
        "value", alert_value(F.col("_record"), F.col("anomaly_score"))
    ).drop("_record", "_json_status")


# ---- sinks -----------------------------------------------------------------------------------
def batch_folder_writer(path: str, fmt: str = "parquet"):
    """foreachBatch function writing each micro-batch to ``path/batch_id=<n>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(f"{path}/batch_id={batch_id}")

    return write


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All written micro-batches; the folder name gives each row its batch_id."""
    frame = spark.read.option("basePath", path).parquet(f"{path}/batch_id=*")
    return frame.withColumn("batch_id", F.col("batch_id").cast("bigint"))


def last_versions(versions: DataFrame, key: tuple[str, ...] = GROUP_KEY) -> DataFrame:
    """The newest version of every group among the written micro-batches.

    A null client or level matches only itself, as in the aggregate.
    """
    newest = Window.partitionBy(*[F.col(k) for k in key]).orderBy(F.col("batch_id").desc())
    return versions.withColumn("_rank", F.row_number().over(newest)).filter("_rank = 1").drop("_rank")


def kafka_alert_writer(frame: DataFrame, servers: str, topic: str, checkpoint: str):
    """Publish key and value as UTF-8 bytes to an alert topic."""
    out = frame.select(F.encode("key", "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value"))
    return (
        out.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .outputMode("update")
    )


def start_query(frame: DataFrame, sink_path: str, checkpoint: str, *, mode: str = "update",
                once: bool = True, writer=None, partitions: int | None = None) -> StreamingQuery:
    """Start a query writing micro-batches to a table folder (or a custom writer).

    An empty batch -1 is written first, so that the sink can be read even if
    the topic holds nothing. Window state is kept in as many ``partitions``, by
    default those of the session's shuffles. Every micro-batch commits each of
    them, and an existing checkpoint keeps the number it began with.
    """
    fn = writer or batch_folder_writer(sink_path)
    fn(frame.sparkSession.createDataFrame([], frame.schema), -1)
    stream = frame.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(fn)
    stream = stream.trigger(availableNow=True) if once else stream
    conf = frame.sparkSession.conf
    before = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", str(partitions or before))
    try:
        return stream.start()  # the query takes the setting with it
    finally:
        conf.set("spark.sql.shuffle.partitions", before)


def skip_landed(frame: DataFrame, checkpoint: str) -> None:
    """Let a query over a landed folder begin with what lands from now on.

    Its checkpoint notes all present files as taken; they are listed but not
    read. Does nothing more once the checkpoint has a first batch, since the
    query then continues where it stopped.
    """
    if not path_exists(frame.sparkSession, f"{checkpoint}/commits/0"):
        stream = frame.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda batch, batch_id: None)
        run_to_end(stream.trigger(availableNow=True).start(), once=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def run_to_end(query: StreamingQuery, once: bool) -> StreamingQuery:
    """``once``: wait for the drain to finish; else process what exists, then stop."""
    if once:
        query.awaitTermination()
    else:
        query.processAllAvailable()
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query


class DroppedRows(StreamingQueryListener):
    """Adds up the rows that queries drop as too late, over all their micro-batches.

    Add it to the session before the query starts.
    """

    def __init__(self):
        self.totals, self.ended, self.news = Counter(), set(), threading.Condition()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        dropped = sum(operator.numRowsDroppedByWatermark for operator in event.progress.stateOperators)
        self.totals[str(event.progress.runId)] += dropped

    def onQueryTerminated(self, event) -> None:
        with self.news:
            self.ended.add(str(event.runId))
            self.news.notify_all()

    def total(self, query: StreamingQuery) -> int:
        """Rows dropped by a query that has ended; Spark reports the last of them shortly after its end."""
        run = str(query.runId)
        with self.news:
            if not self.news.wait_for(lambda: run in self.ended, timeout=60):
                raise TimeoutError(f"no report of the end of query {run}")
        return self.totals[run]


# ---- the alert table ------------------------------------------------------------------------
def upsert_writer(table_path: str):
    """foreachBatch function merging a micro-batch into an alert table that is kept by day of the window.

    Batch ``n`` writes ``version=n``: only the days that it touches, each as the
    newest version before ``n`` left it, minus the groups updated, plus the
    batch's rows. Other days keep their files. A version depends only on earlier
    ones and the batch, so re-running batch ``n`` gives the same version ``n``.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).withColumn("day", utc_day(F.col("window_start"))).persist()
        try:
            days = {str(row.day) for row in rows.select("day").distinct().collect()}
            kept = [path for day, path in _newest_days(spark, table_path, before=batch_id).items() if day in days]
            merged = rows
            if kept:
                current = spark.read.schema(rows.drop("day").schema).parquet(*kept).withColumn("day", utc_day(F.col("window_start")))
                cond = [current[k].eqNullSafe(rows[k]) for k in GROUP_KEY]
                merged = current.join(rows.select(*GROUP_KEY), cond, "left_anti").unionByName(rows)
            # without rows there is no day, but the files still tell the columns
            writer = merged.write.partitionBy("day") if days else merged.drop("day").write
            writer.mode("overwrite").parquet(f"{table_path}/version={batch_id}")
        finally:
            rows.unpersist()

    return merge


def _newest_days(spark: SparkSession, table_path: str, before: int | None = None) -> dict[str, str]:
    """Folder of the newest complete version of each day."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = pattern(table_path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def found(name: str) -> list:
        return [status.getPath() for status in fs.globStatus(pattern(f"{table_path}/version=*/{name}")) or []]

    complete = {path.getParent().getName() for path in found("_SUCCESS")}
    newest: dict[str, tuple[int, str]] = {}
    for path in found("day=*"):
        version, day = path.getParent().getName(), path.getName().partition("=")[2]
        number = int(version.partition("=")[2])
        if version in complete and (before is None or number < before):
            newest[day] = max(newest.get(day, (number, "")), (number, path.toString()))
    return {day: path for day, (_, path) in newest.items()}


def read_alert_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current row of every window group."""
    days = _newest_days(spark, table_path)
    return spark.read.parquet(*days.values()) if days else spark.read.parquet(f"{table_path}/version=-1")


# ---- quarantine --------------------------------------------------------------------------
def quarantine_writer(quarantine_path: str, good_path: str):
    """foreachBatch function splitting a batch into rejects and usable records."""

    def split(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_messages(batch).persist()
        try:
            rejects = parsed.filter(F.col("reject_reason").isNotNull()).select(
                "partition", "offset", "arrival", F.col("reject_reason").alias("reason"),
                F.col("json_string").alias("raw"),
            )
            rejects.write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
            good = parsed.filter(F.col("reject_reason").isNull()).drop("reject_reason")
            good.write.mode("overwrite").parquet(f"{good_path}/batch_id={batch_id}")
        finally:
            parsed.unpersist()

    return split


# ---- late data --------------------------------------------------------------------------------
def late_rows(records: DataFrame, delay_seconds: float = 60.0, num_partitions: int | None = None) -> DataFrame:
    """Records a watermark of ``delay`` would drop, and what pushed the watermark.

    The watermark seen by a record is the greatest event time among records
    that arrived strictly earlier, minus the delay. That running maximum is
    computed without a global window: event times are first reduced to one
    maximum per arrival instant, the instants are range-partitioned, each
    partition computes its own running maximum, and the partitions' maxima
    (one row per partition) give what came before each partition.
    """
    spark = records.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(spark)
    records = records.checkpoint(eager=True)
    per_instant = records.groupBy(F.col("arrival").alias("_a")).agg(F.max("event_time").alias("_m"))
    ranged = per_instant.repartitionByRange(n, "_a").withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    before_in_part = Window.partitionBy("_part").orderBy("_a").rowsBetween(Window.unboundedPreceding, -1)
    ranged = ranged.withColumn("_run", F.max("_m").over(before_in_part)).checkpoint(eager=True)
    part_max = ranged.groupBy("_part").agg(F.max("_m").alias("_pm"))
    earlier_parts = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    part_max = part_max.withColumn("_before", F.max("_pm").over(earlier_parts)).drop("_pm")
    marks = ranged.join(F.broadcast(part_max), "_part").select(
        "_a", F.greatest("_run", "_before").alias("_top")
    )
    delay = F.make_interval(secs=F.lit(float(delay_seconds)))
    joined = records.join(marks, records["arrival"] == marks["_a"]).withColumn(
        "watermark", F.col("_top") - delay
    )
    late = joined.filter(F.col("event_time") < F.col("watermark"))
    return late.select(
        "partition",
        "offset",
        "arrival",
        "event_time",
        "watermark",
        ((F.unix_micros("watermark") - F.unix_micros("event_time")) / F.lit(1e6)).alias("lateness_s"),
    )


def watermark_drops(records: DataFrame, slice_length: str, delay: str) -> DataFrame:
    """What a watermark of ``delay`` would shut out if each ``slice_length`` of arrivals were one micro-batch.

    Records of one slice that start the same windows share their fate, so they
    are counted first; all that follows works on these counts.
    """
    checkpoint_root(records.sparkSession)
    sliced = records.select("event_time", F.window("arrival", slice_length)["start"].alias("slice_start"))
    counts = sliced.groupBy("slice_start", F.window("event_time", WINDOW_SLIDE)["start"].alias("pane")).agg(
        F.count("*").alias("n"), F.min("event_time").alias("first"), F.max("event_time").alias("last")
    ).checkpoint(eager=True)
    earlier = Window.orderBy("slice_start").rowsBetween(Window.unboundedPreceding, -1)
    # one row per slice: their number grows with the hours covered, not with the traffic
    reached = F.max("last").over(earlier) - F.expr(f"INTERVAL {delay}")
    watermark = F.greatest(F.date_trunc("millisecond", reached), F.timestamp_millis(F.lit(0)))
    slices = counts.groupBy("slice_start").agg(F.max("last").alias("last")).select("slice_start", watermark.alias("watermark"))
    # the earliest window of a record ends one slide after its pane starts, the latest one window length after
    some_closed = F.col("pane") + F.expr(f"INTERVAL {WINDOW_SLIDE}") <= F.col("watermark")
    all_closed = F.col("pane") + F.expr(f"INTERVAL {WINDOW_SIZE}") <= F.col("watermark")
    lateness = (F.unix_micros("watermark") - F.unix_micros("first")) / F.lit(1e6)
    return counts.join(slices, "slice_start").groupBy("slice_start", "watermark").agg(
        F.sum("n").alias("records"),
        F.sum(F.when(all_closed, F.col("n")).otherwise(0)).alias("dropped"),
        F.sum(F.when(some_closed & ~all_closed, F.col("n")).otherwise(0)).alias("cut"),
        F.max(F.when(all_closed, lateness)).alias("worst_late_s"),
    )


def wait_for_first_batch(query: StreamingQuery) -> None:
    """Block until the query has finished at least one micro-batch, or has ended."""
    while query.isActive and query.lastProgress is None:
        time.sleep(0.2)
