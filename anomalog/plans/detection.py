"""Detector jobs: scoring with a stored detector, training, evaluation.

Stored detectors live in two small tables: ``detectors`` (level order,
divisors, threshold text) and ``detector_centers`` (k-means centres in scaled
space). A detector is loaded once per job - a few numbers on the driver - and
compiled into column expressions.
"""

from __future__ import annotations

import datetime
import logging
from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from anomalog.config import checkpoint_root, scratch_path
from anomalog.operators.detector import (
    DEFAULT_FALLBACK_THRESHOLD,
    Detector,
    load_stored_detector,
    threshold_columns,
)
from anomalog.operators.detector import load_detector as load_saved
from anomalog.operators.detector import save_detector as store
from anomalog.operators.drift import daily_profile
from anomalog.operators.evidence import detection_by_threat as count_by_threat
from anomalog.operators.features import GROUP_KEY, tumbling_features, usable_records
from anomalog.operators.labels import attach_labels as join_labels
from anomalog.operators.labels import label_alignment, labelled_records, read_labels
from anomalog.operators.metrics import (
    cluster_profile as profile_clusters,
)
from anomalog.operators.metrics import (
    confusion_counts as confusion,
)
from anomalog.operators.metrics import (
    evaluate,
    evaluated_groups,
)
from anomalog.operators.metrics import (
    accuracy as accuracy_of,
)
from anomalog.operators.metrics import (
    weighted_f1 as weighted_f1_of,
)
from anomalog.operators.saved_model import detector_tables, fit_pipeline, import_model, save_model, score_with_model
from anomalog.operators.sweep import threshold_sweep as sweep_thresholds
from anomalog.operators.training import (
    DEFAULT_K,
    DEFAULT_SEED,
    DEFAULT_QUANTILE,
    DEFAULT_REL_ERROR,
    calibrate_threshold as calibrate,
)
from anomalog.operators.training import (
    feature_std as std_of,
)
from anomalog.operators.training import (
    fit_centers,
    fit_detector as fit,
    index_levels as rank_levels,
)
from anomalog.operators.training import (
    level_order,
    scaled_features,
    trainable_groups,
)
from anomalog.plans.windows import file_groups, labelled_groups, topic_records
from anomalog.sources.tables import load_table

log = logging.getLogger(__name__)

DEFAULT_DETECTOR_ID = 1

# Reference SQL (DuckDB) for the jobs below whose result plain SQL states exactly.

#: Every stored detector with its usable threshold or the 3.5 fallback.
LOAD_DETECTOR_SQL = r"""
WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(t AS DOUBLE) END AS v
    FROM (SELECT *, regexp_replace(threshold_text, '^\s+|\s+$', '', 'g') AS t FROM detectors)
),
centres AS (
    SELECT detector_id, count(DISTINCT cluster_id) AS n FROM detector_centers GROUP BY detector_id
)
SELECT p.detector_id,
       CAST(len(p.level_labels) AS INTEGER) AS n_levels,
       CAST(coalesce(c.n, 0) AS INTEGER) AS n_centers,
       CASE WHEN v IS NOT NULL AND isfinite(v) AND v >= 0 THEN v ELSE 3.5 END AS threshold,
       CASE WHEN v IS NOT NULL AND isfinite(v) AND v >= 0 THEN 'file' ELSE 'fallback' END AS source
FROM parsed p LEFT JOIN centres c ON p.detector_id = c.detector_id
"""

#: Centres of detector 1, one coordinate per column.
CLUSTER_CENTERS_SQL = """
SELECT DISTINCT cluster_id, center[1] AS c_level, center[2] AS c_count,
       center[3] AS c_bytes, center[4] AS c_length
FROM detector_centers WHERE detector_id = 1
"""


def stored_detector(
    spark: SparkSession,
    data_dir: str,
    detector_id: int = DEFAULT_DETECTOR_ID,
    fallback: float | None = DEFAULT_FALLBACK_THRESHOLD,
) -> Detector:
    return load_stored_detector(
        spark,
        load_table(spark, data_dir, "detectors"),
        load_table(spark, data_dir, "detector_centers"),
        detector_id,
        fallback,
    )


def scored_file_groups(
    spark: SparkSession, data_dir: str, detector_id: int = DEFAULT_DETECTOR_ID
) -> DataFrame:
    detector = stored_detector(spark, data_dir, detector_id)
    return detector.score(file_groups(spark, data_dir))


def scored_training_groups(
    spark: SparkSession, data_dir: str, detector_id: int = DEFAULT_DETECTOR_ID
) -> DataFrame:
    detector = stored_detector(spark, data_dir, detector_id)
    return detector.score(labelled_groups(spark, data_dir))


# ---- stored detectors ---------------------------------------------------------------------
def load_detector(spark: SparkSession, data_dir: str, fallback: float | None = DEFAULT_FALLBACK_THRESHOLD) -> DataFrame:
    """Every stored detector with a usable threshold (or the fallback)."""
    detectors = load_table(spark, data_dir, "detectors")
    centers = load_table(spark, data_dir, "detector_centers")
    n_centers = centers.select("detector_id", "cluster_id").distinct().groupBy("detector_id").agg(
        F.count("*").cast("int").alias("n_centers")
    )
    threshold, source = threshold_columns(F.col("threshold_text"), fallback)
    out = detectors.join(n_centers, "detector_id", "left").select(
        "detector_id",
        F.size("level_labels").cast("int").alias("n_levels"),
        F.coalesce(F.col("n_centers"), F.lit(0)).cast("int").alias("n_centers"),
        threshold.alias("threshold"),
        source.alias("source"),
    )
    bad = out.filter((F.col("n_centers") == 0) | F.col("threshold").isNull()).limit(1).collect()
    if bad:
        raise ValueError(f"detector {bad[0].detector_id} has no centres or no usable threshold")
    return out


def cluster_centers(spark: SparkSession, data_dir: str, detector_id: int = DEFAULT_DETECTOR_ID) -> DataFrame:
    """A stored detector's centres, one coordinate per column."""
    centers = load_table(spark, data_dir, "detector_centers").filter(F.col("detector_id") == detector_id)
    return centers.dropDuplicates(["cluster_id"]).select(
        "cluster_id",
        F.col("center")[0].alias("c_level"),
        F.col("center")[1].alias("c_count"),
        F.col("center")[2].alias("c_bytes"),
        F.col("center")[3].alias("c_length"),
    )


def save_detector(spark: SparkSession, data_dir: str, detector_id: int = DEFAULT_DETECTOR_ID) -> DataFrame:
    """Store a detector twice at one place and read back what is there."""
    detector = stored_detector(spark, data_dir, detector_id)
    path = scratch_path(spark, f"detector-{detector_id}")
    store(spark, detector, path)
    store(spark, detector, path)
    loaded = load_saved(spark, path)
    return spark.createDataFrame(
        [(detector_id, list(loaded.level_labels), list(loaded.feature_std), len(loaded.centers), loaded.threshold)],
        "detector_id bigint, level_labels array<string>, feature_std array<double>, n_centers int, threshold double",
    )


# ---- scoring ------------------------------------------------------------------------------
def score_tumbling_groups(spark: SparkSession, data_dir: str, detector_id: int = DEFAULT_DETECTOR_ID) -> DataFrame:
    """Every tumbling group scored with a stored detector."""
    return scored_file_groups(spark, data_dir, detector_id).select(
        "window_start", "window_end", "client_ip", "level", "log_count",
        "avg_bytes_transferred", "max_message_length", "cluster_id", "anomaly_score", "flagged",
    )


def abnormal_clients(spark: SparkSession, data_dir: str, detector_id: int = DEFAULT_DETECTOR_ID) -> DataFrame:
    """Which clients behaved abnormally, in which ten seconds, and by how much."""
    flagged = scored_file_groups(spark, data_dir, detector_id).filter(F.col("flagged") == 1.0)
    return flagged.select(*GROUP_KEY, "log_count", "anomaly_score")


def assemble_features(spark: SparkSession, data_dir: str, detector_id: int = DEFAULT_DETECTOR_ID) -> DataFrame:
    detector = stored_detector(spark, data_dir, detector_id)
    groups = file_groups(spark, data_dir).filter(detector.knows_level(F.col("level")))
    return groups.select(*GROUP_KEY, detector.raw_feature_array().alias("raw_features"))


def assign_clusters(spark: SparkSession, data_dir: str, detector_id: int = DEFAULT_DETECTOR_ID) -> DataFrame:
    scored = scored_file_groups(spark, data_dir, detector_id)
    return scored.filter(F.col("cluster_id").isNotNull()).select(*GROUP_KEY, "cluster_id")


def centroid_distance(spark: SparkSession, data_dir: str, detector_id: int = DEFAULT_DETECTOR_ID) -> DataFrame:
    scored = scored_file_groups(spark, data_dir, detector_id)
    return scored.filter(F.col("cluster_id").isNotNull()).select(
        *GROUP_KEY, "cluster_id", F.col("anomaly_score").alias("distance")
    )


def flag_anomalies(spark: SparkSession, data_dir: str, detector_id: int = DEFAULT_DETECTOR_ID,
                   threshold: float | None = None) -> DataFrame:
    """Groups flagged by the detector's threshold, or by another one given."""
    detector = stored_detector(spark, data_dir, detector_id)
    if threshold is not None:
        detector = replace(detector, threshold=float(threshold))
    scored = detector.score(file_groups(spark, data_dir))
    return scored.select(
        *GROUP_KEY, "anomaly_score", F.lit(float(detector.threshold)).alias("threshold"), "flagged"
    )


def unscored_groups(spark: SparkSession, data_dir: str, detector_id: int = DEFAULT_DETECTOR_ID) -> DataFrame:
    """Groups a detector cannot score, and why."""
    detector = stored_detector(spark, data_dir, detector_id)
    groups = file_groups(spark, data_dir)
    known = detector.knows_level(F.col("level"))
    reason = F.when(~known, F.lit("unseen_level")).when(
        F.col("avg_bytes_transferred").isNull() | F.col("max_message_length").isNull(), F.lit("null_feature")
    )
    return groups.select(*GROUP_KEY, reason.alias("reason")).filter(F.col("reason").isNotNull())


def detector_drift(spark: SparkSession, data_dir: str, detector_id: int = DEFAULT_DETECTOR_ID) -> DataFrame:
    """Log files and live traffic day by day as a detector sees them."""
    columns = [*GROUP_KEY, "log_count", "avg_bytes_transferred", "max_message_length"]
    stored = file_groups(spark, data_dir).select(F.lit("log_lines").alias("source"), *columns)
    live = tumbling_features(topic_records(spark, data_dir)).select(F.lit("log_messages").alias("source"), *columns)
    return daily_profile(stored.union(live), stored_detector(spark, data_dir, detector_id))


def compare_detectors(spark: SparkSession, data_dir: str, old_id: int = 1, new_id: int = 2) -> DataFrame:
    """Groups whose flag differs between two stored detectors.

    Both detectors score the same group rows in one projection, so no join
    (and no shuffle) is needed to line the two scores up.
    """
    old = stored_detector(spark, data_dir, old_id)
    new = stored_detector(spark, data_dir, new_id)
    groups = file_groups(spark, data_dir).filter(
        old.knows_level(F.col("level")) & new.knows_level(F.col("level"))
    )
    both = groups.withColumn("_old", old.best()).withColumn("_new", new.best())
    both = both.select(
        *GROUP_KEY,
        F.col("_old.distance").alias("old_score"),
        F.col("_new.distance").alias("new_score"),
    ).select(
        "*",
        old.flag(F.col("old_score")).alias("old_flag"),
        new.flag(F.col("new_score")).alias("new_flag"),
    )
    return both.filter(F.col("old_flag") != F.col("new_flag"))


# ---- calibration and evaluation -----------------------------------------------------------
def calibrate_threshold(spark: SparkSession, data_dir: str, detector_id: int = DEFAULT_DETECTOR_ID,
                        q: float = DEFAULT_QUANTILE, rel_error: float = DEFAULT_REL_ERROR) -> DataFrame:
    n, threshold = calibrate(scored_training_groups(spark, data_dir, detector_id), q, rel_error)
    return spark.createDataFrame([(n, threshold)], "n bigint, threshold double")


def calibrate_threshold_exact(spark: SparkSession, data_dir: str, detector_id: int = DEFAULT_DETECTOR_ID,
                              q: float = DEFAULT_QUANTILE) -> DataFrame:
    return calibrate_threshold(spark, data_dir, detector_id, q, rel_error=0.0)


def _evaluated(spark: SparkSession, data_dir: str, detector_id: int = DEFAULT_DETECTOR_ID) -> DataFrame:
    return evaluated_groups(scored_training_groups(spark, data_dir, detector_id))


def confusion_counts(spark: SparkSession, data_dir: str, detector_id: int = DEFAULT_DETECTOR_ID) -> DataFrame:
    return confusion(_evaluated(spark, data_dir, detector_id))


def accuracy(spark: SparkSession, data_dir: str, detector_id: int = DEFAULT_DETECTOR_ID) -> DataFrame:
    return accuracy_of(confusion(_evaluated(spark, data_dir, detector_id)))


def weighted_f1(spark: SparkSession, data_dir: str, detector_id: int = DEFAULT_DETECTOR_ID) -> DataFrame:
    return weighted_f1_of(confusion(_evaluated(spark, data_dir, detector_id)))


def evaluate_detector(spark: SparkSession, data_dir: str, detector_id: int = DEFAULT_DETECTOR_ID) -> DataFrame:
    return evaluate(_evaluated(spark, data_dir, detector_id))


def cluster_profile(spark: SparkSession, data_dir: str, detector_id: int = DEFAULT_DETECTOR_ID) -> DataFrame:
    return profile_clusters(scored_training_groups(spark, data_dir, detector_id))


def client_anomaly_history(spark: SparkSession, data_dir: str, detector_id: int = DEFAULT_DETECTOR_ID) -> DataFrame:
    """Per client and UTC day: windows seen, flagged and under attack, and flagged days so far.

    A client can have one group per level in a window; each window counts once.
    The running count of days goes over one row per client and day.
    """
    groups = scored_training_groups(spark, data_dir, detector_id).filter(F.col("level").isNotNull())
    flagged = F.coalesce(F.col("flagged") == 1.0, F.lit(False))
    windows = groups.groupBy("client_ip", "window_start").agg(
        F.max(flagged).alias("is_flagged"),
        F.max(flagged & F.coalesce(F.col("is_anomaly") == 1.0, F.lit(False))).alias("is_attack"),
        F.max("anomaly_score").alias("score"),
    )
    days = windows.groupBy("client_ip", F.to_date("window_start").alias("day")).agg(
        F.count("*").alias("windows"),
        F.count_if("is_flagged").alias("flagged_windows"),
        F.count_if("is_attack").alias("attack_windows"),
        F.max("score").alias("peak_score"),
    )
    so_far = Window.partitionBy("client_ip").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("flagged_days", F.count_if(F.col("flagged_windows") > 0).over(so_far))


def threshold_sweep(spark: SparkSession, data_dir: str, detector_id: int = DEFAULT_DETECTOR_ID) -> DataFrame:
    """What each threshold percentile would forward and catch, to choose the threshold by."""
    return sweep_thresholds(_evaluated(spark, data_dir, detector_id))


def detection_by_threat(spark: SparkSession, data_dir: str, detector_id: int = DEFAULT_DETECTOR_ID) -> DataFrame:
    """Which kinds of attack a detector catches or misses, and which harmless traffic it flags."""
    attached = join_labels(load_table(spark, data_dir, "log_lines"), read_labels(load_table(spark, data_dir, "label_lines")))
    records = usable_records(labelled_records(attached))
    return count_by_threat(records, scored_training_groups(spark, data_dir, detector_id))


# ---- training ---------------------------------------------------------------------------------
def index_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levels ranked by how many training groups carry them."""
    return rank_levels(labelled_groups(spark, data_dir))


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training features divided by their sample standard deviation."""
    checkpoint_root(spark)
    groups = labelled_groups(spark, data_dir).checkpoint(eager=True)
    levels = level_order(groups)
    trainable = trainable_groups(groups, levels)
    std = std_of(trainable)
    scaled = scaled_features(trainable, std)
    return scaled.select(*GROUP_KEY, "features", F.array(*[F.lit(float(s)) for s in std]).alias("std"))


def fit_clusters(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, seed: int = DEFAULT_SEED) -> DataFrame:
    """k-means centres of the scaled training features and their group counts."""
    checkpoint_root(spark)
    groups = labelled_groups(spark, data_dir).checkpoint(eager=True)
    levels = level_order(groups)
    trainable = trainable_groups(groups, levels)
    std = std_of(trainable)
    centers = fit_centers(scaled_features(trainable, std), k=k, seed=seed)
    detector = Detector(levels, std, centers, 0.0)
    sizes = detector.score(trainable).groupBy("cluster_id").agg(F.count("*").alias("size"))
    table = spark.createDataFrame(
        [(i, list(c)) for i, c in enumerate(centers)], "cluster_id int, center array<double>"
    )
    return table.join(sizes, "cluster_id", "left").select(
        "cluster_id", "center", F.coalesce(F.col("size"), F.lit(0)).cast("bigint").alias("size")
    )


def fit_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_root(spark)
    detector, _ = fit(labelled_groups(spark, data_dir))
    return spark.createDataFrame(
        [(list(detector.level_labels), list(detector.feature_std), len(detector.centers), detector.threshold)],
        "level_labels array<string>, feature_std array<double>, n_centers int, threshold double",
    )


def train(
    spark: SparkSession,
    log_lines: DataFrame,
    label_lines: DataFrame,
    model_path: str,
) -> tuple[Detector, DataFrame]:
    """The training job: align labels, fit, evaluate in-sample and save.

    File pairs whose line counts differ are listed in the table ``misaligned``
    beside the model, and counted in the log; what was stored is overwritten.
    """
    checkpoint_root(spark)
    labels = read_labels(label_lines)
    misaligned = label_alignment(log_lines, labels).filter(~F.col("aligned"))
    misaligned.write.mode("overwrite").parquet(f"{model_path}/misaligned")
    pairs = spark.read.parquet(f"{model_path}/misaligned").count()
    if pairs:
        log.warning("%s pairs of log and sidecar do not line up, see %s/misaligned", pairs, model_path)
    groups = tumbling_features(usable_records(labelled_records(join_labels(log_lines, labels))), label_col="label")
    detector, trainable = fit(groups)
    store(spark, detector, model_path)
    scored = detector.score(trainable)
    evaluated = evaluated_groups(scored)
    metrics = evaluate(evaluated).collect()[0]
    log.info("in-sample accuracy %s, weighted F1 %s", metrics.accuracy, metrics.weighted_f1)
    summary = scored.agg(
        F.count("*").alias("n_groups"),
        F.count_if(F.col("flagged") == 1.0).alias("flagged"),
    ).collect()[0]
    result = spark.createDataFrame(
        [(summary.n_groups, len(detector.centers), detector.threshold, summary.flagged,
          metrics.accuracy, metrics.weighted_f1)],
        "n_groups bigint, n_centers int, threshold double, flagged bigint, accuracy double, weighted_f1 double",
    )
    return detector, result


def train_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a detector from the labelled log files and save it."""
    _, result = train(
        spark,
        load_table(spark, data_dir, "log_lines"),
        load_table(spark, data_dir, "label_lines"),
        scratch_path(spark, "trained-detector"),
    )
    return result


def holdout_evaluation(spark: SparkSession, data_dir: str,
                       cut: datetime.datetime = datetime.datetime(2024, 3, 9, tzinfo=datetime.timezone.utc)) -> DataFrame:
    """Fit on the groups that start before `cut`, and judge the detector on the later ones.

    In-sample figures say little about traffic to come. Later groups with a level that
    training never saw, without a full set of features or without a label are left out.
    """
    checkpoint_root(spark)
    groups = labelled_groups(spark, data_dir).checkpoint(eager=True)
    detector, trained = fit(groups.where(F.col("window_start") < F.lit(cut)))
    later = detector.score(groups.where(F.col("window_start") >= F.lit(cut)))
    return evaluate(evaluated_groups(later)).select(
        F.lit(trained.count()).alias("train_groups"),
        F.col("n_groups").alias("test_groups"),
        "attacks",
        "flagged",
        "flagged_attacks",
        F.lit(detector.threshold).alias("threshold"),
        "accuracy",
        "weighted_f1",
    )


def import_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring a saved MLlib pipeline and its threshold file into the detector tables, and score groups with both.

    The model is first fitted on the training groups and saved in that form.
    """
    checkpoint_root(spark)
    groups, base = labelled_groups(spark, data_dir).checkpoint(eager=True), scratch_path(spark, "imported")
    save_model(spark, *fit_pipeline(groups), f"{base}/model")
    for name, rows in zip(("detectors", "detector_centers"), detector_tables(
            spark, import_model(spark, f"{base}/model"), DEFAULT_DETECTOR_ID, f"{base}/model")):
        rows.write.parquet(f"{base}/{name}.parquet")
    by_model = score_with_model(groups, PipelineModel.load(f"{base}/model"))
    return stored_detector(spark, base).score(by_model).select(
        *GROUP_KEY, "model_cluster", "model_distance", "cluster_id", "anomaly_score", "flagged")
