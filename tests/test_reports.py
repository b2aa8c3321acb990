"""Detector reports, contract checks and alert texts against plain-Python versions of the same rules."""

import json
import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from test_brute_force import _features, _pairs, _record, _reject

from anomalog.plans import alerting, detection, live, logs, windows

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
KEY = ("window_start", "client_ip", "level")


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def keyed(frame, *columns):
    rows = frame.selectExpr("unix_micros(window_start) AS start", "client_ip", "level", *columns).collect()
    found = {tuple(row)[:3]: tuple(row)[3:] for row in rows}
    assert len(found) == len(rows)
    return found


@pytest.fixture(scope="module")
def labelled(spark, folder):
    """Features and label of each training group."""
    labels = {}
    for row in spark.read.parquet(f"{folder}/label_lines.parquet").collect():
        text = row.line.strip("".join(map(chr, range(33))))
        labels[row.file_name.removesuffix("_labels.txt") + ".jsonl", row.line_no] = float(text) if NUMBER.fullmatch(text) else None
    items, marks = [], defaultdict(list)
    for row in spark.read.parquet(f"{folder}/log_lines.parquet").collect():
        record = _record(row.line)
        if record and (row.file_name, row.line_no) in labels:
            ts, level, message, client, sent, micros = record
            group = micros - micros % 10_000_000, client, level
            items.append((group, (ts, message, sent, row.line)))
            marks[group].append(labels[row.file_name, row.line_no])
    return {group: (*found[:3], max((mark for mark in marks[group] if mark is not None), default=None))
            for group, found in _features(items).items()}


def scored(detector, group, features):
    """(cluster, distance, flagged) of a group; None if the detector doesn't know its level."""
    if group[2] not in detector.level_labels:
        return None
    values = [detector.level_labels.index(group[2]), *features[:3]]
    if None in values:
        return None, None, 0.0
    scaled = [value / std if std else 0.0 for value, std in zip(values, detector.feature_std)]
    distance, cluster = min((math.dist(scaled, center), n) for n, center in enumerate(detector.centers))
    return cluster, distance, float(distance > detector.threshold)


@pytest.fixture(scope="module")
def judged(spark, folder, labelled):
    detector = detection.stored_detector(spark, folder)
    found = {group: scored(detector, group, features) for group, features in labelled.items()}
    return [(*found[group], labelled[group][3]) for group in labelled if found[group] is not None]


def test_labelled_windows(spark, folder, labelled):
    found = keyed(windows.labelled_windows(spark, folder), "log_count", "avg_bytes_transferred", "max_message_length", "is_anomaly")
    assert found.keys() == labelled.keys()
    assert all(found[group] == pytest.approx(labelled[group]) for group in found)
    assert keyed(windows.window_label(spark, folder), "is_anomaly") == {group: row[3:] for group, row in found.items()}


def test_confusion_and_metrics(spark, folder, judged):
    pairs = Counter((label, flag) for _, distance, flag, label in judged if distance is not None and label is not None)
    assert {(row.is_anomaly, row.flagged): row.n for row in detection.confusion_counts(spark, folder).collect()} == pairs
    evaluated = spark.createDataFrame(list(pairs.elements()), "is_anomaly double, flagged double")
    by_mllib = {metric: MulticlassClassificationEvaluator(labelCol="is_anomaly", predictionCol="flagged", metricName=metric).evaluate(evaluated)
                for metric in ("accuracy", "f1")}
    accuracy = detection.accuracy(spark, folder).first()
    assert (accuracy.n, accuracy.accuracy) == (pairs.total(), pytest.approx(by_mllib["accuracy"]))
    assert detection.weighted_f1(spark, folder).first()[0] == pytest.approx(by_mllib["f1"])
    whole = detection.evaluate_detector(spark, folder).first().asDict()
    assert whole == pytest.approx({
        "n_groups": pairs.total(), "flagged": pairs[0.0, 1.0] + pairs[1.0, 1.0], "attacks": pairs[1.0, 0.0] + pairs[1.0, 1.0],
        "flagged_attacks": pairs[1.0, 1.0], "accuracy": by_mllib["accuracy"], "weighted_f1": by_mllib["f1"]})


def test_cluster_profile(spark, folder, judged):
    expected = defaultdict(lambda: [0, 0, 0, 0.0])
    for cluster, distance, flag, label in judged:
        if cluster is not None:
            for n, value in enumerate((1, flag, label == 1.0, distance)):
                expected[cluster][n] += value
    found = detection.cluster_profile(spark, folder).collect()
    assert {row.cluster_id: [row.groups, row.flagged, row.attacks, row.mean_score] for row in found} == {
        cluster: [groups, flags, attacks, pytest.approx(total / groups)] for cluster, (groups, flags, attacks, total) in expected.items()}


def test_groups_of_log_files(spark, folder):
    """What a detector makes of each group, what it cannot score, and where two detectors disagree."""
    groups = keyed(windows.tumbling_features(spark, folder), "log_count", "avg_bytes_transferred", "max_message_length")
    old, new = (detection.stored_detector(spark, folder, n) for n in (1, 2))
    raw = keyed(detection.assemble_features(spark, folder), "raw_features")
    assert raw == {group: ([float(old.level_labels.index(group[2])), *map(float, row)] if None not in row else None,)
                   for group, row in groups.items() if group[2] in old.level_labels}
    missing = keyed(detection.unscored_groups(spark, folder), "reason")
    assert missing == {group: ("unseen_level" if group[2] not in old.level_labels else "null_feature",)
                       for group, row in groups.items() if group[2] not in old.level_labels or None in row}
    both = {group: (scored(old, group, row), scored(new, group, row)) for group, row in groups.items()}
    differing = {group for group, (a, b) in both.items() if a and b and a[2] != b[2]}
    assert keyed(detection.compare_detectors(spark, folder)).keys() == differing


def test_training_steps(spark, folder, labelled):
    whole = {group: row for group, row in labelled.items() if group[2] is not None and None not in row[:3]}
    order = [row.level for row in detection.index_levels(spark, folder).orderBy("level_idx").collect()]
    values = {group: [float(order.index(group[2])), *map(float, row[:3])] for group, row in whole.items()}
    means = [sum(column) / len(values) for column in zip(*values.values())]
    std = [math.sqrt(sum((value - mean) ** 2 for value in column) / (len(values) - 1)) for column, mean in zip(zip(*values.values()), means)]
    scaled = keyed(detection.scale_features(spark, folder), "features", "std")
    assert scaled.keys() == whole.keys()
    assert all(row[1] == pytest.approx(std) and row[0] == pytest.approx([x / s if s else 0 for x, s in zip(values[group], std)])
               for group, row in scaled.items())
    centers = detection.fit_clusters(spark, folder).collect()
    assert 1 <= len(centers) <= 4 and sum(row["size"] for row in centers) == len(whole)
    trained = detection.train_detector(spark, folder).first()
    assert trained.n_groups == len(whole) and 0.05 < trained.flagged / trained.n_groups < 0.15


def test_log_contract_and_rejects(spark, folder):
    lines = [row.line for row in spark.read.parquet(f"{folder}/log_lines.parquet").collect()]
    broken = sum(_record(line) is None for line in lines)
    report = logs.reject_report(spark, folder).collect()
    counts = [value for row in report for value in row if isinstance(value, int)]
    from_topic = logs.parse_messages(spark.read.parquet(f"{folder}/log_messages.parquet")).where("reject_reason IS NOT NULL").count()
    assert sum(counts) == broken + from_topic
    checked = logs.check_log_contract(spark, folder)
    assert checked.count() <= len(lines) and checked.columns[:2] == ["file_name", "line_no"]


def alerts(spark, folder):
    """Readable alerts as (partition, offset, object)."""
    for row in spark.read.parquet(f"{folder}/alert_messages.parquet").collect():
        try:
            value = json.loads(bytes(row.value).decode(), object_pairs_hook=_pairs, parse_constant=_reject)
        except (TypeError, ValueError):
            continue
        if isinstance(value, dict):
            yield row.partition, row.offset, value


def field(value, name, kind=str):
    return value[name] if isinstance(value, dict) and type(value.get(name)) is kind else None


def test_defaults_and_notices(spark, folder):
    shown, sent, notices = Counter(), Counter(), Counter()
    for partition, offset, value in alerts(spark, folder):
        context, score = value.get("context"), value.get("anomaly_score")
        level, logger, client = (text or "UNKNOWN" if text is None else text for text in (
            field(value, "level"), field(value, "logger"), field(context, "client_ip")))
        message, sent_bytes, ts = field(value, "message"), field(context, "bytes_sent", int), field(value, "@timestamp")
        shown[partition, offset, level, logger, "UNKNOWN" if message is None else message, client, sent_bytes or 0,
              float(score) if type(score) in (int, float) else 0.0] += 1
        sent[partition, offset, ts, level, logger, message or "", client] += 1
        notices[partition, offset, "\n".join([
            f"🚨 [ALERT] Anomaly Detected at {ts}", f"   ├─ Severity Level:  {level}", f"   ├─ Attacker Source: {client}",
            f"   ├─ Java Class Hook: {logger}", f"   └─ Raw Payload Msg: {message or ''}"])] += 1
    assert Counter(map(tuple, alerting.fill_alert_defaults_viewer(spark, folder).collect())) == shown
    assert Counter(map(tuple, alerting.fill_alert_defaults_worker(spark, folder).collect())) == sent
    assert Counter(map(tuple, alerting.render_alert_worker(spark, folder).collect())) == notices
    indexed = alerting.index_alerts_daily(spark, folder)
    assert indexed.count() == sum(shown.values())
    assert {row.index_name[:5] for row in alerting.index_name(spark, folder, prefix="logs-").collect()} == {"logs-"}


def test_published_alerts(spark, folder):
    served = live.serve_alert_stream(spark, folder)
    flagged = live.gate_alerts(spark, folder)
    assert {tuple(row) for row in flagged.select(*KEY).collect()} == {tuple(row) for row in served.where("flagged = 1").select(*KEY).collect()}
    messages = {(bytes(row.key), bytes(row.value) if row.value else None) for row in live.write_alert_stream(spark, folder).collect()}
    assert messages == {(row.key.encode(), row.value.encode() if row.value else None) for row in served.collect()}
    table = live.upsert_alert_table(spark, folder).drop("batch_id")
    assert table.exceptAll(served).isEmpty() and served.exceptAll(table).isEmpty()
