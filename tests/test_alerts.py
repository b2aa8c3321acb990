"""Alert decoding, payload building, threat rules and rendering."""

import datetime as dt
import json

from pyspark.sql import functions as F

from anomalog.operators.alerts import alert_value, render_viewer, strip_model_fields, threat_reason
from anomalog.sources.alerts import read_alerts


def _messages(spark, values):
    rows = [(0, i, dt.datetime(2024, 3, 5), None if v is None else v.encode("utf-8"), None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "partition int, offset bigint, timestamp timestamp, value binary, key binary")


def test_read_alert_statuses(spark):
    values = [
        '{"level": "WARN", "anomaly_score": 2.5, "context": {"client_ip": "1.2.3.4", "bytes_sent": 7}}',
        '{"level": "WARN", "anomaly_score": NaN}',
        '{"level": "WARN"}, "anomaly_score": 1.0}',
        '{"anomaly_score": 1.0, "anomaly_score": 3.0}',
        "[1, 2]",
        None,
    ]
    got = {r.offset: r for r in read_alerts(_messages(spark, values)).collect()}
    assert got[0].status == "ok" and got[0].anomaly_score == 2.5 and got[0].bytes_sent == 7
    assert got[1].status == "not_json"
    assert got[2].status == "not_json"
    assert got[3].status == "ok" and got[3].anomaly_score == 3.0
    assert got[4].status == "not_object"
    assert got[5].status == "null_value"


def test_alert_value_is_structural(spark):
    rows = [('{"a": 1, "anomaly_score": 9, "n": {"x": [1, 2]}} ', 1.5), ('{"a": 1}', None)]
    df = spark.createDataFrame(rows, "j string, s double")
    out = df.select(alert_value(F.try_parse_json("j"), F.col("s")).alias("v")).collect()
    assert json.loads(out[0].v) == {"a": 1, "anomaly_score": 1.5, "n": {"x": [1, 2]}}
    assert out[0].v.count("anomaly_score") == 1
    assert out[1].v is None


def test_strip_model_fields(spark):
    df = spark.createDataFrame([('{"a": 1, "features": [1], "level_idx": 0.0}',)], "j string")
    doc, removed = strip_model_fields(F.try_parse_json("j"))
    row = df.select(doc.alias("d"), removed.alias("r")).collect()[0]
    assert json.loads(row.d) == {"a": 1} and row.r == 2


def test_threat_rules(spark):
    rows = [
        ("Login attempt SELECT", 0), ("GET status 401", 0), ("UNION SELECT", 0), ("GET /x", 1_000_001),
        ("GET /x", 1_000_000), ("Access DENIED", 0), ("connection Blocked", 0), ("hello", 0),
    ]
    df = spark.createDataFrame(rows, "message string, bytes_sent bigint")
    got = [r.r for r in df.select(threat_reason(F.col("message"), F.col("bytes_sent")).alias("r")).collect()]
    assert got == [
        "Brute Force / Credential Stuffing Attack",
        "Brute Force / Credential Stuffing Attack",
        "SQL Injection (SQLi) Attempt",
        "Suspicious Data Exfiltration (Large Payload)",
        "Anomalous Traffic Pattern (Unsupervised Cluster)",
        "Probing / Reconnaissance Activity",
        "Probing / Reconnaissance Activity",
        "Anomalous Traffic Pattern (Unsupervised Cluster)",
    ]


def test_viewer_text(spark):
    df = spark.createDataFrame([("R", 0.125, "10.0.0.1", 42, "org.example.Foo", "msg")],
                               "reason string, score double, ip string, b bigint, logger string, m string")
    text = df.select(render_viewer(*[F.col(c) for c in ["reason", "score", "ip", "b", "logger", "m"]]).alias("t")).collect()[0].t
    assert text == (
        "[CRITICAL ALERT] Threat: R\n"
        "    Mathematical Anomaly Score: 0.12 (Threshold crossed)\n"
        "    Target IP: 10.0.0.1        | Size:       42B | Source: Foo\n"
        "    Raw Log:   msg"
    )


def test_index_name_uses_utc_day(spark):
    from anomalog.operators.alerts import index_day_time, index_name

    df = spark.createDataFrame([("2024-03-05T00:30:00+01:00", None)], "ts string, arrival timestamp")
    out = df.select(index_name(index_day_time(F.col("ts"), F.col("arrival"))).alias("i")).collect()[0].i
    assert out == "applogs-alerts-2024.03.04"
