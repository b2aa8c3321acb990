"""Jobs over live topics that remember what they have seen; all messages are made up for the tests."""

import datetime as dt
import json
import pathlib

import pytest

from anomalog.plans import alerting, live, triage
from anomalog.sources.logs import MESSAGE_SCHEMA
from anomalog.streaming.deduplicate import pass_on_once
from anomalog.streaming.follow import AlertFollower
from anomalog.streaming.live import MessageSource, read_alert_table, read_batches, upsert_writer

BASE = dt.datetime(2024, 3, 4)


def record(second, client="10.0.0.1", message="m"):
    at = (BASE + dt.timedelta(seconds=second)).isoformat()
    return json.dumps({"@timestamp": at, "level": "INFO", "message": message, "context": {"client_ip": client, "bytes_sent": 1}}).encode()


def topic(spark, rows):
    """Rows of (offset, arrival in seconds, key, value)."""
    return spark.createDataFrame(
        [("t", 0, offset, BASE + dt.timedelta(seconds=arrival), 1, key, value) for offset, arrival, key, value in rows], MESSAGE_SCHEMA)


def test_messages_pass_once_over_restarts(spark, tmp_path):
    folder, source = str(tmp_path / "job"), MessageSource(str(tmp_path / "topic"))

    def deliver(*rows):
        topic(spark, rows).repartition(2).write.mode("append").parquet(source.path)
        return sorted(row.offset for row in pass_on_once(spark, source, folder).collect())

    a, b = record(1), record(2)
    # a retry that arrives first, another key, a reject twice, and one reject stored twice
    first = deliver((3, 9, None, a), (5, 4, None, a), (6, 5, b"k", a), (7, 5, None, b"{"), (8, 5, None, b"{"), (8, 5, None, b"{"), (9, 5, None, None))
    assert first == [5, 6, 7, 8, 9]
    assert deliver((10, 20, None, a), (11, 20, None, b), (12, 21, None, b), (8, 5, None, b"{"), (13, 30, b"k", a)) == [5, 6, 7, 8, 9, 11]
    assert deliver((14, 40, None, b), (15, 40, None, a.replace(b": ", b":"))) == [5, 6, 7, 8, 9, 11, 15]


def test_messages_staged_before_a_failure_pass_once(spark, tmp_path, monkeypatch):
    from anomalog.streaming import deduplicate

    folder, source = str(tmp_path / "job"), MessageSource(str(tmp_path / "topic"))
    topic(spark, [(1, 1, None, record(1)), (2, 2, None, record(1)), (3, 3, None, record(3))]).write.parquet(source.path)
    whole, calls = deduplicate.run_to_end, []

    def fail_after_staging(query, once):
        whole(query, once)
        calls.append(query)
        if len(calls) == 2:
            raise OSError("stopped for the test")

    monkeypatch.setattr(deduplicate, "run_to_end", fail_after_staging)
    with pytest.raises(OSError):
        pass_on_once(spark, source, folder)
    topic(spark, [(4, 4, None, record(3)), (5, 5, None, record(5))]).write.mode("append").parquet(source.path)
    assert sorted(row.offset for row in pass_on_once(spark, source, folder).collect()) == [1, 3, 5]


def test_deduplicated_topic_stays_as_it_is(spark, data_root, tmp_path):
    once = live.dedupe_log_topic(spark, f"{data_root}/sf0.01")
    messages = spark.read.parquet(f"{data_root}/sf0.01/log_messages.parquet")
    assert 0 < once.count() < messages.count()
    assert once.join(messages, ["topic", "partition", "offset"], "left_anti").isEmpty()
    once.selectExpr("topic", "partition", "offset", "timestamp", "1 AS timestampType", "key", "value").write.parquet(f"{tmp_path}/log_messages.parquet")
    again = live.dedupe_log_topic(spark, str(tmp_path))
    assert again.count() == once.count() and again.exceptAll(once).isEmpty()


def test_follower_shows_new_alerts_only(spark, tmp_path):
    source, out = MessageSource(str(tmp_path / "topic")), str(tmp_path / "out")

    def land(*offsets, value=None):
        rows = [(n, n, b"k", value or record(n)[:-1] + b', "anomaly_score": 2.5}') for n in offsets]
        topic(spark, rows).write.mode("append").parquet(source.path)

    def shown():
        return sorted(row.offset for row in read_batches(spark, out).collect())

    land(1, 2)
    follower = AlertFollower(spark, source, out, str(tmp_path / "checkpoint"))
    follower.show_new()
    assert shown() == []
    land(3)
    land(4, value=b"not an alert")
    land(5, 5)
    follower.show_new()
    assert shown() == [3, 5, 5]
    land(6)
    # a new follower with the same checkpoint goes on where the old one stopped
    AlertFollower(spark, source, out, str(tmp_path / "checkpoint")).show_new()
    assert shown() == [3, 5, 5, 6]


def test_following_from_the_first_alert_shows_all(spark, data_root):
    folder = f"{data_root}/sf0.001"
    followed = triage.follow_alerts(spark, folder, start=dt.datetime(2020, 1, 1))
    columns = ["partition", "offset", "reason", "text"]
    viewed, notices = alerting.view_alerts(spark, folder), alerting.render_alert_worker(spark, folder)
    assert followed.select(columns).exceptAll(viewed.select(columns)).isEmpty() and followed.count() == viewed.count()
    assert sorted(row.notice for row in followed.collect()) == sorted(row.text for row in notices.collect())
    later = triage.follow_alerts(spark, folder)
    assert 0 < later.count() < followed.count() and later.where("arrival < '2024-03-08'").isEmpty()


@pytest.fixture
def tables(spark, data_root, tmp_path):
    for name in ("detectors", "detector_centers"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    return tmp_path


def test_late_rows_explain_what_differs(spark, tables):
    hour = 3600
    rows = [(1, 5, None, record(7)), (2, 6, None, record(8, "b")), (3, hour, None, record(hour)),
            # windows from 0 and -5 s are closed by now; those from 3540 s on are open
            (4, 2 * hour, None, record(8)), (5, 2 * hour, None, record(9, "late")), (6, 2 * hour, None, record(hour - 30))]
    topic(spark, rows).write.parquet(f"{tables}/log_messages.parquet")
    found = live.stream_batch_equivalence(spark, str(tables), slice_length="1 hour").collect()
    assert {((row.window_start - BASE).total_seconds(), row.client_ip, row.late_rows, row.batch_count, row.live_count) for row in found} == {
        (0, "10.0.0.1", 1, 2, 1), (5, "10.0.0.1", 1, 2, 1), (0, "late", 1, 1, None), (5, "late", 1, 1, None)}


def test_a_difference_without_a_late_row_is_an_error(spark, tables, monkeypatch):
    rows = [(1, 5, None, record(7)), (2, 3600, None, record(3600)), (3, 7200, None, record(8))]
    topic(spark, rows).write.parquet(f"{tables}/log_messages.parquet")
    count = live.late_rows_by_group
    monkeypatch.setattr(live, "late_rows_by_group", lambda *given: count(*given).limit(0))
    with pytest.raises(live.UnexplainedDifference):
        live.stream_batch_equivalence(spark, str(tables), slice_length="1 hour")


def test_alert_table_rewrites_touched_days_only(spark, tmp_path):
    table, schema = str(tmp_path / "alerts"), "window_start timestamp, client_ip string, level string, log_count long"
    merge = upsert_writer(table)

    def write(batch_id, *rows):
        merge(spark.createDataFrame([(BASE + dt.timedelta(days=day), client, "INFO", n) for day, client, n in rows], schema), batch_id)
        return {((row.window_start - BASE).days, row.client_ip): (row.log_count, row.batch_id) for row in read_alert_table(spark, table).collect()}

    def files():
        return {path for path in pathlib.Path(table).rglob("day=*/*.parquet")}

    assert write(-1) == {}
    assert write(0, (0, "a", 1), (0, None, 2), (1, "a", 3)) == {(0, "a"): (1, 0), (0, None): (2, 0), (1, "a"): (3, 0)}
    before = files()
    after = {(0, "a"): (1, 0), (0, None): (5, 1), (1, "a"): (3, 0), (0, "b"): (6, 1)}
    assert write(1, (0, None, 5), (0, "b", 6)) == after
    assert before <= files() and {path.parent.name for path in files() - before} == {"day=2024-03-04"}
    assert write(1, (0, None, 5), (0, "b", 6)) == after
    assert write(2) == after
