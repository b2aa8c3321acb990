"""Labels are as many as log lines, however small their files: no job may send them all to every task."""

import contextlib
import datetime
import io
import re

import pytest
from pyspark.sql import DataFrame

from anomalog.plans import detection, logs, windows

JOBS = [
    detection.accuracy,
    logs.attach_labels,
    detection.calibrate_threshold_exact,
    detection.cluster_profile,
    detection.detection_by_threat,
    detection.evaluate_detector,
    logs.export_labelled_logs,
    detection.fit_clusters,
    detection.holdout_evaluation,
    detection.index_levels,
    logs.label_alignment_check,
    windows.labelled_windows,
    logs.noise_patterns,
    detection.weighted_f1,
    detection.scale_features,
    detection.threshold_sweep,
    detection.train_detector,
    detection.client_anomaly_history,
    detection.confusion_counts,
    detection.fit_detector,
    detection.import_saved_model,
    windows.window_label,
    detection.scored_training_groups,
]


class Planned(Exception):
    """Ends a job once the plan of its first saved table is known."""


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Two log files with sidecars and one detector, all made up for the test."""
    target = tmp_path_factory.mktemp("labelled")
    text = '{"@timestamp": "2024-03-04T00:00:%02d", "level": "INFO", "message": "m", "context": {"client_ip": "1.2.3.4", "bytes_sent": 1}}'
    tables = {
        "log_lines": ([(f"{name}.jsonl", n, text % n) for name in "ab" for n in range(1, 31)], "file_name string, line_no long, line string"),
        "label_lines": ([(f"{name}_labels.txt", n, str(n % 2)) for name in "ab" for n in range(1, 31)],
                        "file_name string, line_no long, line string"),
        "detectors": ([(1, datetime.datetime(2024, 3, 4), "m", ["INFO"], [1.0] * 4, "1.5")],
                      "detector_id long, saved_at timestamp, model_path string, level_labels array<string>, feature_std array<double>, "
                      "threshold_text string"),
        "detector_centers": ([(1, 0, [0.0] * 4)], "detector_id long, cluster_id int, center array<double>"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{target}/{name}.parquet")
    return str(target)


def explained(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as text:
        df.explain()
    return text.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_labels_are_not_broadcast(spark, folder, monkeypatch, job):
    def stop(df, *args, **kwargs):
        raise Planned(explained(df))

    monkeypatch.setattr(type(spark.range(1)), "checkpoint", stop)
    try:
        plan = explained(job(spark, folder))
    except Planned as planned:
        plan = str(planned)
    joins = re.findall(r"(\w+Join) \[[^\]]*line_no", plan)
    assert joins and set(joins) == {"SortMergeJoin"}
