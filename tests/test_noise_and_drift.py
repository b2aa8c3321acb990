"""Message patterns of the log volume, and daily profiles of traffic, against plain Python."""

import re
from collections import defaultdict
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from anomalog.operators.noise import message_pattern, noise_patterns
from anomalog.plans import detection, logs, windows

FEATURES = ("log_count", "avg_bytes_transferred", "max_message_length")


def plain_pattern(message):
    if message is None:
        return None
    parts = re.split("([ \t])", message.split("\n")[0])
    return "".join("*" if re.search("[0-9]", part) else part for part in parts)


def test_patterns_of_messages(spark):
    messages = [None, "", "7", "User u12 from 10.0.0.1\tid=5x  ok", "no digits", "a\r1 b\n2 c", "\n1", "x" * 50_000 + " 1", "é٣ é3 Ⅷ", " 1 2 "]
    rows = spark.createDataFrame([(message,) for message in messages], "message string")
    got = rows.select("message", message_pattern(F.col("message")).alias("pattern")).collect()
    assert all(row.pattern == plain_pattern(row.message) for row in got)


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_noise_patterns(spark, data_root, table):
    folder = f"{data_root}/{table}"
    marks = defaultdict(list)
    for row in logs.read_labels(spark, folder).collect():
        marks[row.log_file, row.line_no].append(row.label)
    want = defaultdict(lambda: [0, 0, 0, 0])
    for row in logs.parse_logs(spark, folder).collect():
        found = want[row.logger, row.level, plain_pattern(row.message)]
        labels = marks.get((row.file_name, row.line_no), [])
        for n, value in enumerate([1, len((row.raw or "").encode()), labels.count(1.0), labels.count(0.0)]):
            found[n] += value
    got = logs.noise_patterns(spark, folder).collect()
    assert len(got) == len(want)
    assert {(r.logger, r.level, r.pattern): [r.records, r.volume_bytes, r.attacks, r.benign] for r in got} == dict(want)
    assert sum(row.volume_share for row in got) == pytest.approx(1)


def test_no_lines(spark):
    lines = spark.createDataFrame([], "file_name string, line_no long, line string")
    labels = spark.createDataFrame([], "log_file string, line_no long, label double")
    assert noise_patterns(lines, labels).isEmpty()


def test_detector_drift(spark, data_root):
    folder = f"{data_root}/sf0.001"
    detector = detection.stored_detector(spark, folder)
    sources = {"log_lines": windows.tumbling_features(spark, folder),
               "log_messages": detection.tumbling_features(windows.topic_records(spark, folder))}
    days = defaultdict(list)
    for source, groups in sources.items():
        for row in detector.score(groups, keep_unseen=True).withColumn("day", F.to_date("window_start")).collect():
            days[source, row.day].append(row)
    got = {(row.source, row.day): row for row in detection.detector_drift(spark, folder).collect()}
    assert set(got) == set(days)
    for key, rows in days.items():
        known = [row for row in rows if row.level in detector.level_labels]
        scored = [row for row in known if None not in [row[feature] for feature in FEATURES]]
        row = got[key]
        assert (row.groups, row.unseen_level, row.null_feature) == (len(rows), len(rows) - len(known), len(known) - len(scored))
        for name, column in zip(("flagged_share", "mean_score", "mean_count", "mean_bytes", "mean_length"), ("flagged", "anomaly_score", *FEATURES)):
            assert row[name] == (pytest.approx(fmean(one[column] for one in scored)) if scored else None)
