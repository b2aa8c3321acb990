"""Incidents, evidence and threat counts against plain-Python versions of the same rules."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from anomalog.operators.alerts import threat_reason
from anomalog.operators.incidents import merge_incidents
from anomalog.plans import detection, live, triage, windows
from anomalog.sources.logs import parse_messages

BASE = dt.datetime(2024, 3, 4)
KEY = ("window_start", "client_ip", "level")


def incidents(rows, gap):
    found = {}
    for client in {row[0] for row in rows}:
        current = None
        for _, start, level, score in sorted((row for row in rows if row[0] == client), key=lambda row: row[1]):
            if current is None or start > current[1] + gap:
                current = [start, start + 10, 0, set(), 0.0]
                found[client, start] = current
            current[1], current[2], current[4] = max(current[1], start + 10), current[2] + 1, max(current[4], score)
            current[3].add(level)
    return {key: (end, n, sorted(levels), peak) for key, (_, end, n, levels, peak) in found.items()}


@pytest.mark.parametrize("gap", [0, 20, 300, 7200])
def test_incidents(spark, gap):
    rng = random.Random(gap)
    # one busy client over two days, one without an address, and windows exactly `gap` apart
    places = {("nat", 5 * rng.randrange(34560), rng.choice(["INFO", "WARN", "é"])) for _ in range(3000)}
    places |= {(None, 5 * rng.randrange(2000), "INFO") for _ in range(40)}
    places |= {("edge", n * (gap + 10), "INFO") for n in range(9)} | {("edge", 90_000 + n * (gap + 15), "INFO") for n in range(9)}
    rows = [(*place, round(rng.random(), 3)) for place in places]
    groups = spark.createDataFrame(
        [(client, BASE + dt.timedelta(seconds=start), BASE + dt.timedelta(seconds=start + 10), level, score)
         for client, start, level, score in rows],
        "client_ip string, window_start timestamp, window_end timestamp, level string, anomaly_score double").repartition(4)
    found = merge_incidents(groups, f"{gap} seconds").collect()
    seconds = lambda at: int((at - BASE).total_seconds())
    assert {(row.client_ip, seconds(row.started)): (seconds(row.ended), row.alerts, row.levels, row.peak_score)
            for row in found} == incidents(rows, gap)
    assert len(found) == len(incidents(rows, gap)) and sum(row.alerts for row in found) == len(rows)


def test_incidents_hold_all_published_alerts(spark, data_root):
    folder = f"{data_root}/sf0.001"
    published = live.gate_alerts(spark, folder)
    assert {tuple(row) for row in published.select(*KEY).collect()} == {
        tuple(row) for row in triage.flagged_windows(spark, folder).select(*KEY).collect()}
    assert triage.alert_incidents(spark, folder).agg(F.sum("alerts")).first()[0] == published.count()


def test_evidence(spark, data_root):
    folder, expected = f"{data_root}/sf0.001", Counter()
    flagged = {tuple(row)[:3]: row for row in triage.flagged_windows(spark, folder).select(*KEY, "log_count", "json_string").collect()}
    for row in parse_messages(spark.read.parquet(f"{folder}/log_messages.parquet")).where("reject_reason IS NULL").collect():
        pane = row.event_time - dt.timedelta(seconds=row.event_time.second % 5, microseconds=row.event_time.microsecond)
        for start in (pane, pane - dt.timedelta(seconds=5)):
            group = flagged.get((start, row.client_ip, row.level))
            if group:
                expected[start, row.client_ip, row.level, row.partition, row.offset, row.json_string == group.json_string] += 1
    found = triage.alert_evidence(spark, folder).collect()
    assert Counter((row.window_start, row.client_ip, row.level, row.partition, row.offset, row.forwarded) for row in found) == expected
    assert {tuple(row)[:3] for row in found if row.forwarded} == set(flagged)
    counts = Counter((row.window_start, row.client_ip, row.level) for row in found if row.message is not None)
    assert all(counts[group] == row.log_count for group, row in flagged.items())


def test_detection_by_threat(spark, data_root):
    folder = f"{data_root}/sf0.001"
    records = detection.usable_records(detection.labelled_records(detection.join_labels(
        spark.read.parquet(f"{folder}/log_lines.parquet"), detection.read_labels(spark.read.parquet(f"{folder}/label_lines.parquet")))))
    reason = threat_reason(F.coalesce("message", F.lit("UNKNOWN")), F.coalesce("bytes_sent", F.lit(0)))
    flags = {tuple(row)[:3]: row.flagged for row in detection.scored_training_groups(spark, folder).select(*KEY, "flagged").collect()}
    expected = defaultdict(lambda: [0, 0, 0, 0])
    for row in records.withColumn("reason", reason).where("label IN (0, 1)").collect():
        start = row.event_time.replace(microsecond=0, second=row.event_time.second // 10 * 10)
        counts, place = expected[row.reason], 0 if row.label == 1 else 2
        counts[place] += 1
        counts[place + 1] += flags.get((start, row.client_ip, row.level)) == 1.0
    found = detection.detection_by_threat(spark, folder).collect()
    assert {row.reason: [row.attacks, row.caught, row.benign, row.false_alarms] for row in found} == expected
    assert all(row.recall == (row.caught / row.attacks if row.attacks else None) for row in found)


def test_panes_give_the_same_windows(spark, data_root):
    records = windows.topic_records(spark, f"{data_root}/sf0.001")
    columns = [*KEY, "window_end", "log_count", "avg_bytes_transferred", "max_message_length", "json_string", "ts_text"]
    for size, slide in (("10 seconds", "5 seconds"), ("1 minute", "10 seconds"), ("10 seconds", "4 seconds")):
        direct = records.groupBy(F.window("event_time", size, slide).alias("w"), "client_ip", "level").agg(
            F.count("message").alias("log_count"), F.avg(F.col("bytes_sent").cast("double")).alias("avg_bytes_transferred"),
            F.max(F.length("message").cast("double")).alias("max_message_length"), F.max("json_string").alias("json_string"),
            F.max("ts_text").alias("ts_text")).selectExpr("w.start AS window_start", "w.end AS window_end", "*")
        assert Counter(windows.slide(records, size, slide).select(columns).collect()) == Counter(direct.select(columns).collect())
