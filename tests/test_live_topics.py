"""Live jobs over a topic of one file, of several files and of none; records that are hard to decode."""

import datetime
import json
import pathlib
import subprocess
import sys
from dataclasses import replace

import pytest

from anomalog.plans import live, logs
from anomalog.plans.windows import file_groups
from anomalog.sources import tables
from anomalog.sources.logs import parse_logs

KEY = ("window_start", "client_ip", "level")
#: Jobs that read the whole topic as one micro-batch.
SIZED = [
    live.quarantine_bad_logs,
    live.alert_payload,
    live.gate_alerts,
    live.write_alert_stream,
    live.run_stream,
    live.score_stream,
    live.serve_alert_stream,
    live.upsert_alert_table,
    live.volume_reduction,
]


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def folder_topic(spark, data_root, tmp_path_factory):
    """The small tables, with the topic as a folder of three files."""
    target = tmp_path_factory.mktemp("tables")
    for name in ("detectors", "detector_centers"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{target}/{name}.parquet")
    topic = spark.read.parquet(f"{data_root}/sf0.001/log_messages.parquet")
    topic.repartition(3).write.parquet(f"{target}/log_messages.parquet")
    return str(target)


def test_files_of_a_topic_do_not_matter(spark, data_root, folder_topic):
    one = live.serve_alert_stream(spark, f"{data_root}/sf0.001").select(*KEY, "log_count", "anomaly_score", "key")
    many = live.serve_alert_stream(spark, folder_topic).select(*KEY, "log_count", "anomaly_score", "key")
    assert rows(one) == rows(many)
    assert live.read_log_stream(spark, folder_topic).count() == spark.read.parquet(f"{folder_topic}/log_messages.parquet").count()


def test_a_restart_continues_where_the_first_run_stopped(spark, folder_topic):
    resumed = live.resume_stream(spark, folder_topic)
    assert resumed.count() == resumed.select(*KEY).distinct().count() > 0
    seen = {tuple(row) for row in resumed.select(*KEY).collect()}
    assert seen <= {tuple(row) for row in live.serve_alert_stream(spark, folder_topic).select(*KEY).collect()}


def test_an_empty_topic_gives_empty_alerts(spark, folder_topic, tmp_path):
    for name in ("detectors", "detector_centers"):
        spark.read.parquet(f"{folder_topic}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    spark.read.parquet(f"{folder_topic}/log_messages.parquet").limit(0).write.parquet(f"{tmp_path}/log_messages.parquet")
    assert live.serve_alert_stream(spark, str(tmp_path)).isEmpty()
    assert live.volume_reduction(spark, str(tmp_path)).collect()[0].reduction is None


def test_repeated_keys_and_lone_surrogates(spark, folder_topic, tmp_path):
    # made up for the test: records with repeated keys, one of them with half a surrogate pair
    head = '{"@timestamp": "2024-03-04T00:00:01", "level": "INFO", "message": "m", "context": {"client_ip": "1.2.3.4", "bytes_sent": 1}'
    bad, nested = head + ', "x": "\\ud83d", "x": 1}', head + ', "more": {"k": 1, "k": 2}}'
    parsed = parse_logs(spark.createDataFrame([(bad,), (nested,)], "raw string"))
    assert [row.reject_reason for row in parsed.orderBy("raw").collect()] == [None, "duplicate_key"]

    at = datetime.datetime(2024, 3, 4)
    schema = spark.read.parquet(f"{folder_topic}/log_messages.parquet").schema
    messages = [("t", 0, n, at, 1, None, bytearray(text.encode())) for n, text in enumerate((bad, nested))]
    spark.createDataFrame(messages, schema).write.parquet(f"{tmp_path}/log_messages.parquet")
    for name in ("detectors", "detector_centers"):
        spark.read.parquet(f"{folder_topic}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    values = [json.loads(row.value) for row in live.serve_alert_stream(spark, str(tmp_path)).collect()]
    assert values and all(value["more"] == {"k": 2} and "anomaly_score" in value for value in values)


def test_export_numbers_lines_without_gaps(spark, data_root):
    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        written = logs.export_labelled_logs(spark, f"{data_root}/sf0.01").collect()
        assert sorted(row.out_line_no for row in written) == list(range(1, len(written) + 1))
    spark.conf.unset("spark.sql.exchange.reuse")


def test_every_document_is_echoed():
    # a process of its own, since executors' output goes where the session was started
    job = """
from pyspark.sql import SparkSession
from anomalog.sources.sinks import echo_to_console
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
echo_to_console(spark.range(25).selectExpr("concat('document-', id) AS document"))
"""
    ran = subprocess.run([sys.executable, "-c", job], capture_output=True, text=True, timeout=120,
                         cwd=pathlib.Path(__file__).parents[1], check=True)
    assert (ran.stdout + ran.stderr).count('"document-') == 25


def test_other_window_lengths(spark, data_root):
    longer = file_groups(spark, f"{data_root}/sf0.001", "1 minute").collect()
    assert longer and all((row.window_end - row.window_start).seconds == 60 for row in longer)


class Subscribed(Exception):
    """Ends a live job once it is known how it reads its topic."""


@pytest.mark.parametrize("job", SIZED, ids=lambda job: job.__name__)
def test_tasks_grow_in_number_not_in_size(spark, folder_topic, monkeypatch, job):
    def stop(spark, source):
        raise Subscribed(source)

    cores = spark.sparkContext.defaultParallelism
    size = sum(file.stat().st_size for file in pathlib.Path(folder_topic, "log_messages.parquet").glob("*.parquet"))
    monkeypatch.setattr(live, "read_message_stream", stop)
    for task_bytes, least in ((size, cores), (size // (3 * cores), 3 * cores)):
        monkeypatch.setattr(tables, "TASK_BYTES", task_bytes)
        with pytest.raises(Subscribed) as found:
            job(spark, folder_topic)
        assert least <= found.value.args[0].min_partitions <= least + cores


def test_window_state_has_the_partitions_of_its_source(spark, folder_topic, tmp_path):
    source, detector = replace(live._topic(spark, folder_topic), min_partitions=3), live.stored_detector(spark, folder_topic)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    live.run_scoring_stream(spark, source, detector, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    assert {path.name for path in tmp_path.glob("checkpoint/state/0/[0-9]*")} == {"0", "1", "2"}
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_many_files_are_resumed_in_few_batches(spark, folder_topic, tmp_path, monkeypatch):
    for name in ("detectors", "detector_centers"):
        spark.read.parquet(f"{folder_topic}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    spark.read.parquet(f"{folder_topic}/log_messages.parquet").limit(90).repartition(9).write.parquet(f"{tmp_path}/log_messages.parquet")
    sources = []
    monkeypatch.setattr(live, "resume_scoring", lambda spark, source, detector, base: sources.append(source))
    live.resume_stream(spark, str(tmp_path))
    assert sources[0].max_per_trigger == 3
