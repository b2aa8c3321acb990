"""Log parsing: strict JSON, reject reasons, field types and event time."""

import datetime as dt

import pytest

from anomalog.sources.logs import decode_messages, parse_logs

UTC = dt.timezone.utc


def _parse(spark, lines):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "id int, raw string")
    return {r.id: r for r in parse_logs(df).collect()}


GOOD = '{"@timestamp": "2024-03-05T10:00:00.123456", "level": "INFO", "thread": "t", "logger": "a.B", "message": "hi", "context": {"client_ip": "10.0.0.1", "bytes_sent": 42}}'


def test_rejects_and_reasons(spark):
    lines = [
        GOOD,
        "",
        "2024-03-04 08:34:09 INFO [worker] plain text line",
        "[" + GOOD + "]",
        GOOD[:40],
        GOOD + " trailing",
        GOOD + "}",
        '{"@timestamp": "2024-03-05T10:00:00", "level": "INFO", "level": "WARN"}',
        '{"@timestamp": "2024-03-05T10:00:00", "context": {"client_ip": "a", "client_ip": "b"}}',
        '{"@timestamp": "2024-03-05T10:00:00", "extra": {"x": 1, "x": 2}, "level": "INFO"}',
        '{"level": "INFO"}',
        '{"@timestamp": "not a time"}',
        '{"@timestamp": NaN}',
        GOOD + " \t\r",
        '{"@timestamp": 5}',
    ]
    got = _parse(spark, lines)
    reasons = [got[i].reject_reason for i in range(len(lines))]
    assert reasons == [
        None, "not_json", "not_json", "not_object", "not_json", "not_json", "not_json",
        "duplicate_key", "duplicate_key", None, "no_timestamp", "bad_timestamp", "not_json", None,
        "no_timestamp",
    ]
    assert got[9].level == "INFO"
    assert got[13].message == "hi" and got[13].raw.endswith("\r")
    assert got[2].level is None and got[2].raw == lines[2]


def test_field_types(spark):
    lines = [
        '{"@timestamp": "2024-03-05T10:00:00Z", "level": 1, "message": null, "context": {"client_ip": " 10.0.0.1", "bytes_sent": 3000000000}}',
        '{"@timestamp": "2024-03-05T10:00:00", "level": "warn ", "message": "\\ud83d\\ude80 x", "context": {"bytes_sent": "12"}}',
        '{"@timestamp": "2024-03-05T10:00:00", "context": {"bytes_sent": 12.0}}',
        '{"@timestamp": "2024-03-05T10:00:00", "context": {"bytes_sent": -1}}',
        '{"@timestamp": "2024-03-05T10:00:00", "context": {"bytes_sent": 9223372036854775808}}',
        '{"@timestamp": "2024-03-05T10:00:00", "context": null}',
        '{"@timestamp": "2024-03-05T10:00:00", "context": [1]}',
    ]
    got = _parse(spark, lines)
    assert got[0].level is None and got[0].message is None
    assert got[0].client_ip == " 10.0.0.1" and got[0].bytes_sent == 3_000_000_000
    assert got[1].level == "warn " and got[1].message == "\U0001F680 x" and got[1].bytes_sent is None
    assert got[2].bytes_sent is None
    assert got[3].bytes_sent == -1
    assert got[4].bytes_sent is None
    assert got[5].client_ip is None and got[6].client_ip is None


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-03-05T10:00:00", dt.datetime(2024, 3, 5, 10, 0, 0, tzinfo=UTC)),
        ("2024-03-05 10:00:00.5", dt.datetime(2024, 3, 5, 10, 0, 0, 500000, tzinfo=UTC)),
        ("2024-03-05T10:00:00.123456789", dt.datetime(2024, 3, 5, 10, 0, 0, 123456, tzinfo=UTC)),
        ("2024-03-05T00:30:00+01:00", dt.datetime(2024, 3, 4, 23, 30, 0, tzinfo=UTC)),
        ("2024-03-05T10:00:00.123Z", dt.datetime(2024, 3, 5, 10, 0, 0, 123000, tzinfo=UTC)),
        ("2024-03-05T10:00:00-02:30", dt.datetime(2024, 3, 5, 12, 30, 0, tzinfo=UTC)),
        ("2024-02-30T10:00:00", None),
        ("2024-03-05T24:00:00", None),
        ("2024-03-05T10:00", None),
        ("2024-3-05T10:00:00", None),
        ("2024-03-05T10:00:00\n", None),
        (" 2024-03-05T10:00:00", None),
        ("2024-03-05T10:00:00.", None),
    ],
)
def test_event_time(spark, text, expected):
    from anomalog.functions.timetext import event_time
    from pyspark.sql import functions as F

    frame = spark.createDataFrame([(text,)], "t string")
    got = frame.select(F.unix_micros(event_time(F.col("t"))).alias("e")).collect()[0].e
    if expected is None:
        assert got is None
    else:
        epoch = dt.datetime(1970, 1, 1, tzinfo=UTC)
        assert got == (expected - epoch) // dt.timedelta(microseconds=1)


def test_decode_messages(spark):
    rows = [(0, 1, bytes('{"a": "é"}', "utf-8")), (0, 2, None), (0, 3, b"\xff\xfe bad")]
    df = spark.createDataFrame(
        [(p, o, dt.datetime(2024, 3, 5), v) for p, o, v in rows],
        "partition int, offset bigint, timestamp timestamp, value binary",
    )
    got = {r.offset: r for r in decode_messages(df).collect()}
    assert (got[1].json_string, got[1].status) == ('{"a": "é"}', "ok")
    assert (got[2].json_string, got[2].status) == (None, "null_value")
    assert (got[3].json_string, got[3].status) == (None, "bad_utf8")


def test_parse_matches_plain_python(spark, data_root):
    """Every line of the odd table parsed as a plain Python reading would."""
    import json

    from anomalog.plans.logs import parse_logs as parse_job

    rows = parse_job(spark, f"{data_root}/sf0.001").collect()
    assert rows
    for r in rows:
        try:
            value = json.loads(r.raw, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
        except ValueError:
            assert r.reject_reason == "not_json"
            continue
        if not isinstance(value, dict):
            assert r.reject_reason == "not_object"
            continue
        if r.reject_reason == "duplicate_key":
            continue
        level = value.get("level")
        assert r.level == (level if isinstance(level, str) else None)
        msg = value.get("message")
        assert r.message == (msg if isinstance(msg, str) else None)
