"""Detectors saved as a fitted MLlib pipeline with a threshold file beside it.

A pipeline indexes the level, joins the four features to a vector, divides them
by their deviation and finds the nearest k-means centre. The threshold stands in
a text file named like the model folder plus ``_threshold.txt``.
"""

from __future__ import annotations

import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anomalog.operators.detector import DEFAULT_FALLBACK_THRESHOLD, FEATURES, Detector, load_pipeline, parse_threshold_text
from anomalog.operators.training import DEFAULT_K, DEFAULT_SEED, calibrate_threshold

THRESHOLD_SUFFIX = "_threshold.txt"


def _whole(groups: DataFrame) -> DataFrame:
    """Groups with a level and all features, which is what a pipeline can take."""
    return groups.na.drop(subset=["level", *FEATURES[1:]])


def fit_pipeline(groups: DataFrame, k: int = DEFAULT_K, seed: int = DEFAULT_SEED) -> tuple[PipelineModel, float]:
    """A pipeline fitted on window groups, and the threshold at the 90th percentile of their distances."""
    whole = _whole(groups).checkpoint(eager=True)
    model = Pipeline(stages=[
        StringIndexer(inputCol="level", outputCol=FEATURES[0], stringOrderType="frequencyDesc", handleInvalid="skip"),
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True),
        KMeans(featuresCol="features", predictionCol="model_cluster", k=k, seed=seed),
    ]).fit(whole)
    return model, calibrate_threshold(score_with_model(whole, model), col="model_distance")[1]


def score_with_model(groups: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the model's own cluster and the distance to its centre; groups that it cannot score are left out."""
    centers = F.array(*[F.array(*[F.lit(float(x)) for x in center]) for center in model.stages[-1].clusterCenters()])
    apart = F.zip_with(vector_to_array("features"), F.get(centers, F.col("model_cluster")), lambda x, y: (x - y) * (x - y))
    scored = model.transform(_whole(groups)).withColumn("model_distance", F.sqrt(F.aggregate(apart, F.lit(0.0), lambda a, b: a + b)))
    return scored.select(*groups.columns, "model_cluster", "model_distance")


def save_model(spark: SparkSession, model: PipelineModel, threshold: float, path: str) -> None:
    """Store a pipeline and its threshold file, replacing what this path held."""
    model.write().overwrite().save(path)
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + THRESHOLD_SUFFIX)
    stream = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(file, True)
    stream.write(bytearray(repr(float(threshold)).encode()))
    stream.close()


def import_model(spark: SparkSession, path: str, fallback: float | None = DEFAULT_FALLBACK_THRESHOLD) -> Detector:
    """The detector that a saved pipeline and its threshold file make up.

    A missing model is an error. A missing or unusable threshold is one only if
    there is no fallback.
    """
    detector = load_pipeline(path, 0.0)
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + THRESHOLD_SUFFIX)
    text = None
    if file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(file):
        text = "\n".join(row.value for row in spark.read.text(file.toString(), wholetext=True).collect())
    threshold, source = parse_threshold_text(text, fallback)
    return Detector(detector.level_labels, detector.feature_std, detector.centers, threshold, threshold_source=source)


def detector_tables(spark: SparkSession, detector: Detector, detector_id: int, model_path: str) -> tuple[DataFrame, DataFrame]:
    """A detector as rows of the tables that stored detectors live in: one of its own, and one per centre."""
    row = (detector_id, datetime.datetime.now(datetime.timezone.utc), model_path, list(detector.level_labels),
           list(detector.feature_std), repr(float(detector.threshold)))
    own = spark.createDataFrame([row], "detector_id long, saved_at timestamp, model_path string, level_labels array<string>, "
                                       "feature_std array<double>, threshold_text string")
    centers = [(detector_id, n, list(center)) for n, center in enumerate(detector.centers)]
    return own, spark.createDataFrame(centers, "detector_id long, cluster_id int, center array<double>")
