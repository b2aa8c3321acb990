"""Fitting: invariants that hold whatever k-means initialisation picks."""

import math

from pyspark.sql import functions as F

from anomalog.operators.detector import Detector
from anomalog.operators.training import calibrate_threshold, fit_detector, index_levels, trainable_groups
from anomalog.plans.windows import labelled_groups


def test_fit_invariants(spark, data_root):
    groups = labelled_groups(spark, f"{data_root}/sf0.01").cache()
    detector, trainable = fit_detector(groups)
    assert 1 <= len(detector.centers) <= 4
    scored = detector.score(trainable).collect()
    n = len(scored)
    above = sum(1 for r in scored if r.anomaly_score > detector.threshold)
    at_or_above = sum(1 for r in scored if r.anomaly_score >= detector.threshold)
    assert above <= 0.11 * n and at_or_above >= 0.09 * n
    for r in scored[:200]:
        assert r.cluster_id is not None
    # labels take no part in the fit
    relabelled = groups.withColumn("is_anomaly", F.lit(None).cast("double"))
    again, _ = fit_detector(relabelled)
    assert again.level_labels == detector.level_labels and again.feature_std == detector.feature_std


def test_level_ranking_ties_by_text(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "level string")
    got = [(r.level, r.level_idx) for r in index_levels(df).orderBy("level_idx").collect()]
    assert got == [("c", 0.0), ("a", 1.0), ("b", 2.0)]


def test_exact_and_approximate_quantile(spark):
    df = spark.createDataFrame([(float(i),) for i in range(1, 1001)] + [(None,)], "anomaly_score double")
    n, exact = calibrate_threshold(df, 0.9, 0.0)
    assert n == 1000 and exact == 900.0
    n, approx = calibrate_threshold(df, 0.9, 0.01)
    assert abs(approx - math.ceil(0.9 * 1000)) <= 10


def test_trainable_groups_drop_null_features(spark):
    df = spark.createDataFrame(
        [("INFO", 1, None, 2.0), ("INFO", 1, 1.0, 2.0)],
        "level string, log_count bigint, avg_bytes_transferred double, max_message_length double",
    )
    assert trainable_groups(df, ("INFO",)).count() == 1
    assert Detector(("INFO",), (1, 1, 1, 1), ((0, 0, 0, 0),), 0.0)
