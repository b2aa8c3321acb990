"""Scoring with a fixed detector against a NumPy brute force, and its edge cases."""

import math

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import functions as F

from anomalog.operators.detector import Detector, load_detector, load_pipeline, parse_threshold_text, save_detector
from anomalog.plans.detection import stored_detector
from anomalog.plans.windows import file_groups

DET = Detector(
    level_labels=("INFO", "WARN", "ERROR"),
    feature_std=(0.5, 1.5, 650000.0, 12.0),
    centers=((0, 3, 0, 2), (0, 1, 0, 2), (2.5, 0.75, 0, 3.5), (0, 0.75, 10, 2.5)),
    threshold=1.75,
)


def _brute(det, level, count, avg, longest):
    if level not in det.level_labels or avg is None or longest is None:
        return None, None
    f = np.array([det.level_labels.index(level), count, avg, longest], dtype=float)
    s = np.array([0.0 if sd == 0 else v / sd for v, sd in zip(f, det.feature_std)])
    d = [math.sqrt(float(np.sum((s - np.array(c, dtype=float)) ** 2))) for c in det.centers]
    best = min(range(len(d)), key=lambda i: (d[i], i))
    return best, d[best]


def test_scores_match_brute_force(spark, data_root):
    det = stored_detector(spark, f"{data_root}/sf0.001", 1)
    groups = file_groups(spark, f"{data_root}/sf0.001")
    scored = det.score(groups).collect()
    assert scored
    for r in scored:
        cid, dist = _brute(det, r.level, r.log_count, r.avg_bytes_transferred, r.max_message_length)
        assert r.cluster_id == cid
        if dist is None:
            assert r.anomaly_score is None and r.flagged == 0.0
        else:
            assert r.anomaly_score == pytest.approx(dist, rel=1e-12, abs=1e-12)
            assert r.flagged == (1.0 if dist > det.threshold else 0.0)


def test_plan_has_no_python_scoring(spark, data_root):
    groups = file_groups(spark, f"{data_root}/sf0.001")
    before, after = (df._jdf.queryExecution().executedPlan().toString().count("EvalPython") for df in (groups, DET.score(groups)))
    assert before == after


def test_ties_threshold_unseen_and_nulls(spark):
    det = Detector(("INFO",), (1.0, 1.0, 1.0, 1.0), ((0, 0, 0, 0), (0, 0, 0, 2)), threshold=1.0)
    rows = [("INFO", 1, 0.0, 0.0), ("INFO", 1, 0.0, 1.0), ("FATAL", 1, 0.0, 0.0), ("INFO", 1, None, 0.0),
            (None, 1, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "level string, log_count bigint, avg_bytes_transferred double, max_message_length double")
    out = det.score(df).collect()
    assert len(out) == 3
    equal, tie, null = out
    assert equal.anomaly_score == 1.0 and equal.flagged == 0.0 and equal.cluster_id == 0
    assert tie.cluster_id == 0 and tie.anomaly_score == pytest.approx(math.sqrt(2.0))
    assert null.anomaly_score is None and null.cluster_id is None and null.flagged == 0.0


def test_constant_feature_scales_to_zero(spark):
    det = Detector(("INFO",), (1.0, 0.0, 1.0, 1.0), ((0, 0, 0, 0),), threshold=1.0)
    df = spark.createDataFrame([("INFO", 500, 0.0, 0.0)], "level string, log_count bigint, avg_bytes_transferred double, max_message_length double")
    assert det.score(df).collect()[0].anomaly_score == 0.0


@pytest.mark.parametrize(
    "text, value, source",
    [("1.75", 1.75, "file"), ("0.9021470816\n", 0.9021470816, "file"), (" 2.25 ", 2.25, "file"),
     ("", 3.5, "fallback"), ("nan", 3.5, "fallback"), ("inf", 3.5, "fallback"), ("-1", 3.5, "fallback"),
     (None, 3.5, "fallback"), ("1e999", 3.5, "fallback")],
)
def test_threshold_text(text, value, source):
    assert parse_threshold_text(text) == (value, source)


def test_threshold_without_fallback_is_an_error():
    with pytest.raises(ValueError):
        parse_threshold_text("nan", fallback=None)


def test_save_and_load_round_trip(spark, tmp_path):
    path = str(tmp_path / "det")
    save_detector(spark, DET, path)
    save_detector(spark, DET, path)
    loaded = load_detector(spark, path)
    assert loaded.centers == tuple(tuple(float(x) for x in c) for c in DET.centers)
    assert loaded.threshold == DET.threshold and loaded.level_labels == DET.level_labels
    df = spark.createDataFrame([("WARN", 3, 1000.0, 40.0)], "level string, log_count bigint, avg_bytes_transferred double, max_message_length double")
    assert DET.score(df).collect()[0].anomaly_score == loaded.score(df).collect()[0].anomaly_score


def test_scores_equal_those_of_a_saved_mllib_pipeline(spark, data_root, tmp_path):
    groups = file_groups(spark, f"{data_root}/sf0.001").dropna()
    names = ["level_idx", "log_count", "avg_bytes_transferred", "max_message_length"]
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="level", outputCol="level_idx", handleInvalid="skip"),
        VectorAssembler(inputCols=names, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        KMeans(k=4, seed=42),
    ])
    model = pipeline.fit(groups)
    model.save(f"{tmp_path}/model")
    scored = load_pipeline(f"{tmp_path}/model", 1.5).score(model.transform(groups)).collect()
    assert scored
    for row in scored:
        center = model.stages[-1].clusterCenters()[row.prediction]
        assert row.anomaly_score == pytest.approx(float(np.linalg.norm(row.features.toArray() - center)), abs=1e-9)


def test_many_levels(spark):
    labels = tuple(f"level {n}" for n in range(20_000))
    det = Detector(labels, (1.0, 1.0, 1.0, 1.0), ((0, 0, 0, 0),), threshold=1.0)
    df = spark.createDataFrame([("level 19999",), ("other",), (None,)], "level string")
    assert [row[0] for row in df.select(det.level_index(F.col("level"))).collect()] == [19999.0, None, None]
    assert [row[0] for row in df.select(det.knows_level(F.col("level"))).collect()] == [True, False, False]


def test_no_centres_is_an_error():
    with pytest.raises(ValueError):
        Detector(("INFO",), (1.0, 1.0, 1.0, 1.0), (), threshold=1.0)


def test_selects_flagged_for_abnormal_clients(spark, data_root):
    from anomalog.plans.detection import abnormal_clients, score_tumbling_groups

    d = f"{data_root}/sf0.001"
    flagged = abnormal_clients(spark, d)
    scored = score_tumbling_groups(spark, d).filter(F.col("anomaly_score") > 1.75)
    assert flagged.count() == scored.count()
