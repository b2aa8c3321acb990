"""Watermark behaviour over staged micro-batches: one key, 10 s / 5 s windows,
a one-minute watermark, one landed file per step (times are seconds after
2024-01-01 00:00:00 UTC; the records are made up for the test)."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from anomalog.plans.live import watermark_drop_counts
from anomalog.sources.logs import parse_messages
from anomalog.streaming.live import (
    DroppedRows,
    MessageSource,
    live_groups,
    read_batches,
    read_message_stream,
    start_query,
)

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
STEPS = [[7], [8], [200], [9, 150]]


def _land(spark, folder, step, seconds):
    rows = []
    for i, sec in enumerate(seconds):
        ts = (BASE + dt.timedelta(seconds=sec)).strftime("%Y-%m-%dT%H:%M:%S")
        record = {"@timestamp": ts, "level": "INFO", "thread": "t", "logger": "a.B", "message": "m",
                  "context": {"client_ip": "10.0.0.1", "bytes_sent": 1}}
        rows.append(("applogs.raw", 0, step * 10 + i, dt.datetime(2024, 1, 1, 1, step, i), 1, None,
                     json.dumps(record).encode("utf-8")))
    df = spark.createDataFrame(
        rows, "topic string, partition int, offset bigint, timestamp timestamp, timestampType int, key binary, value binary"
    )
    df.coalesce(1).write.mode("append").parquet(folder)


def _run(spark, folder, checkpoint, out, mode):
    groups = live_groups(read_message_stream(spark, MessageSource(path=folder))).select("window_start", "log_count")
    query = start_query(groups, out, checkpoint, mode=mode)
    query.awaitTermination()
    return query


def _emitted(spark, out, batch_ids):
    if not os.path.exists(out):
        return set()
    rows = read_batches(spark, out).filter(F.col("batch_id").isin(batch_ids)).selectExpr(
        "unix_seconds(window_start) - unix_seconds(timestamp'2024-01-01 00:00:00 UTC') AS s", "log_count"
    ).collect()
    return {(r.s, r.log_count) for r in rows}


def test_update_and_append_modes(spark, tmp_path):
    results, dropped = {}, DroppedRows()
    spark.streams.addListener(dropped)
    for mode in ("update", "append"):
        folder, out, ck = str(tmp_path / mode / "in"), str(tmp_path / mode / "out"), str(tmp_path / mode / "ck")
        per_step = []
        seen = set()
        for step, seconds in enumerate(STEPS):
            _land(spark, folder, step, seconds)
            query = _run(spark, folder, ck, out, mode)
            ids = [p.batchId if not isinstance(p, dict) else p["batchId"] for p in query.recentProgress]
            new = _emitted(spark, out, ids) - seen if mode == "append" else _emitted(spark, out, ids)
            seen |= new
            per_step.append((new, dropped.total(query)))
        results[mode] = per_step
    spark.streams.removeListener(dropped)
    update = [s for s, _ in results["update"]]
    assert update[0] == {(0, 1), (5, 1)}
    assert update[1] == {(0, 2), (5, 2)}
    assert update[2] == {(195, 1), (200, 1)}
    assert update[3] == {(145, 1), (150, 1)}
    assert results["update"][3][1] == 2
    append = [s for s, _ in results["append"]]
    assert append[0] == set() and append[1] == set()
    assert append[2] == {(0, 2), (5, 2)}
    assert append[3] == set()


def test_drop_counts_per_slice(spark, data_root):
    topic = spark.read.parquet(f"{data_root}/sf0.01/log_messages.parquet")
    records = parse_messages(topic).filter("reject_reason IS NULL").selectExpr(
        "unix_micros(arrival) AS arrival", "unix_micros(event_time) AS event").collect()
    second, slices, expected, top = 10**6, {}, {}, None
    for row in records:
        slices.setdefault(row.arrival // (3600 * second), []).append(row.event)
    for number, events in sorted(slices.items()):
        mark = 0 if top is None else max(0, (top - 60 * second) // 1000 * 1000)
        starts = [event // (5 * second) * 5 * second for event in events]
        late = [event for event, start in zip(events, starts) if start + 10 * second <= mark]
        cut = sum(start + 5 * second <= mark < start + 10 * second for start in starts)
        expected[number * 3600] = (mark, len(events), len(late), cut, (mark - min(late)) / 1e6 if late else None)
        top = max(events + [top] if top is not None else events)
    found = watermark_drop_counts(spark, f"{data_root}/sf0.01").selectExpr(
        "unix_seconds(slice_start) AS slice", "unix_micros(watermark) AS mark", "records", "dropped", "cut", "worst_late_s").collect()
    assert {row.slice: tuple(row)[1:] for row in found} == expected
    assert any(row.dropped for row in found)
    longer = watermark_drop_counts(spark, f"{data_root}/sf0.01", delay="10 minutes").selectExpr("sum(dropped)").collect()[0][0]
    assert longer <= sum(row.dropped for row in found)
