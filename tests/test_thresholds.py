"""Choosing a threshold, and detectors saved as MLlib pipelines."""

import math
import random

import pytest
from pyspark.ml import PipelineModel

from anomalog.operators.saved_model import fit_pipeline, import_model, save_model, score_with_model
from anomalog.operators.sweep import threshold_sweep
from anomalog.plans import detection
from anomalog.plans.windows import labelled_groups


@pytest.mark.parametrize("count", [0, 1, 2, 7, 99, 100, 101, 1234])
def test_sweep(spark, count):
    rng = random.Random(count)
    groups = [(rng.choice([0.5, 1.0, 1.0 + 1e-12, rng.random() * 3]), float(rng.random() < 0.2)) for _ in range(count)]
    scores = sorted(round(score, 9) for score, _ in groups)
    attacks = sum(attack for _, attack in groups)
    expected = []
    for p in range(1, 100) if count else []:
        threshold = scores[math.ceil(p * count / 100) - 1]
        above = [attack for score, attack in groups if round(score, 9) > threshold]
        expected.append((p, threshold, len(above), sum(above), len(above) / count, sum(above) / len(above) if above else None,
                         sum(above) / attacks if attacks else None))
    table = spark.createDataFrame(groups, "anomaly_score double, is_anomaly double").repartition(3)
    assert sorted(tuple(row) for row in threshold_sweep(table).collect()) == expected


def test_saved_model_scores_as_before(spark, data_root):
    folder = f"{data_root}/sf0.001"
    found = detection.import_saved_model(spark, folder).collect()
    assert len(found) == labelled_groups(spark, folder).na.drop(
        subset=["level", "avg_bytes_transferred", "max_message_length"]).count() > 0
    assert all(abs(row.model_distance - row.anomaly_score) <= 1e-9 for row in found)
    assert 0 < sum(row.flagged for row in found) < len(found) / 5


def test_threshold_file(spark, data_root, tmp_path):
    groups = labelled_groups(spark, f"{data_root}/sf0.001")
    spark.sparkContext.setCheckpointDir(str(tmp_path / "checkpoints"))
    model, threshold = fit_pipeline(groups, k=3)
    path, file = str(tmp_path / "model"), tmp_path / "model_threshold.txt"
    save_model(spark, model, threshold, path)
    assert import_model(spark, path).threshold == threshold and len(import_model(spark, path).centers) == 3
    for text, expected in ((" 2.5\n", (2.5, "file")), ("nan", (3.5, "fallback")), ("", (3.5, "fallback")), ("1\n2", (3.5, "fallback"))):
        (tmp_path / ".model_threshold.txt.crc").unlink(missing_ok=True)
        file.write_text(text)
        assert (import_model(spark, path).threshold, import_model(spark, path).threshold_source) == expected
    file.unlink()
    assert import_model(spark, path).threshold_source == "fallback"
    with pytest.raises(ValueError):
        import_model(spark, path, fallback=None)
    with pytest.raises(Exception, match="nowhere"):
        import_model(spark, str(tmp_path / "nowhere"))
    assert score_with_model(groups, PipelineModel.load(path)).count() == score_with_model(groups, model).count()


def test_parameters(spark, data_root):
    folder = f"{data_root}/sf0.001"
    assert {row.threshold for row in detection.flag_anomalies(spark, folder, threshold=1.5).collect()} == {1.5}
    assert all(row.flagged == float((row.anomaly_score or 0) > 1.5) for row in detection.flag_anomalies(spark, folder, threshold=1.5).collect())
    assert detection.fit_clusters(spark, folder, k=2).count() == 2
