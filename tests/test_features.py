"""Window features: boundaries, null handling, sliding membership."""

import datetime as dt

from pyspark.sql import functions as F

from anomalog.operators.features import sliding_features, tumbling_features


def _records(spark, rows):
    return spark.createDataFrame(
        rows,
        "event_time timestamp, client_ip string, level string, message string, bytes_sent bigint, "
        "json_string string, ts_text string",
    )


def _t(sec, micro=0):
    return dt.datetime(2024, 3, 5, 10, 0, 0, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=sec, microseconds=micro)


def test_tumbling_counts_and_nulls(spark):
    rows = [
        (_t(0), "a", "INFO", "abc", 10, "{}", "x"),
        (_t(9, 999999), "a", "INFO", None, 30, "{}", "x"),
        (_t(10), "a", "INFO", "\U0001F680", None, "{}", "x"),
        (_t(3), None, "INFO", "m", None, "{}", "x"),
        (_t(4), "a", None, "mm", 3_000_000_000, "{}", "x"),
    ]
    out = tumbling_features(_records(spark, rows)).withColumn("s", F.unix_seconds("window_start")).collect()
    by = {(r.s - int(_t(0).timestamp()), r.client_ip, r.level): r for r in out}
    first = by[(0, "a", "INFO")]
    assert first.log_count == 1 and first.avg_bytes_transferred == 20.0 and first.max_message_length == 3.0
    second = by[(10, "a", "INFO")]
    assert second.log_count == 1 and second.avg_bytes_transferred is None and second.max_message_length == 1.0
    assert by[(0, None, "INFO")].avg_bytes_transferred is None
    assert by[(0, "a", None)].avg_bytes_transferred == 3e9
    assert len(out) == 4


def test_sliding_puts_each_record_in_two_windows(spark):
    rows = [(_t(7), "a", "INFO", "m", 1, '{"b": 1}', "2024-03-05T10:00:07"),
            (_t(8), "a", "INFO", "m", 1, '{"a": 2}', "2024-03-05T10:00:08")]
    out = sliding_features(_records(spark, rows)).withColumn("s", F.unix_seconds("window_start")).collect()
    starts = sorted(r.s - int(_t(0).timestamp()) for r in out)
    assert starts == [0, 5]
    for r in out:
        assert r.log_count == 2 and r.json_string == '{"b": 1}' and r.ts_text == "2024-03-05T10:00:08"
