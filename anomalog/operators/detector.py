"""The traffic detector and how it scores window groups.

A detector is small and immutable: the level order (level index = position),
the divisor of each feature, the k-means centres in scaled space and the
anomaly threshold. Scoring compiles it into literal column expressions, so
a score is plain arithmetic inside Spark's generated code - no Python UDF,
no join against the centres, nothing shipped per row.

Features, in order: level index, message count, mean bytes, longest message.
Scaled feature i is ``f_i / std_i``, or 0 where ``std_i`` is 0. The score is
the Euclidean distance (not squared) to the nearest centre, the lowest
cluster id winning ties. A group whose level is unknown to the detector is
not scored at all; a group with a null feature gets a null score and is never
flagged.
"""

from __future__ import annotations

import json
import math
import re
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = ("level_idx", "log_count", "avg_bytes_transferred", "max_message_length")
#: Threshold used when the stored threshold text is unusable.
DEFAULT_FALLBACK_THRESHOLD = 3.5
_DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


@dataclass(frozen=True)
class Detector:
    level_labels: tuple[str, ...]
    feature_std: tuple[float, ...]
    centers: tuple[tuple[float, ...], ...]
    threshold: float
    detector_id: int | None = None
    threshold_source: str = "file"

    def __post_init__(self):
        if len(self.feature_std) != len(FEATURES):
            raise ValueError("a detector needs one divisor per feature")
        if not self.centers:
            raise ValueError("a detector needs at least one centre")
        if any(len(c) != len(FEATURES) for c in self.centers):
            raise ValueError("every centre needs one coordinate per feature")

    # ---- persistence -------------------------------------------------
    def to_json(self) -> str:
        return json.dumps(
            {
                "detector_id": self.detector_id,
                "level_labels": list(self.level_labels),
                "feature_std": list(self.feature_std),
                "centers": [list(c) for c in self.centers],
            }
        )

    @staticmethod
    def from_json(text: str, threshold: float, source: str = "file") -> "Detector":
        d = json.loads(text)
        return Detector(
            level_labels=tuple(d["level_labels"]),
            feature_std=tuple(float(x) for x in d["feature_std"]),
            centers=tuple(tuple(float(x) for x in c) for c in d["centers"]),
            threshold=threshold,
            detector_id=d.get("detector_id"),
            threshold_source=source,
        )

    # ---- scoring -----------------------------------------------------
    def _labels(self) -> Column:
        """The level order as one constant, however many levels there are."""
        return F.from_json(F.lit(json.dumps(self.level_labels)), "array<string>")

    def level_index(self, level: Column) -> Column:
        """0-based position of the level in level_labels; null when unseen."""
        return F.nullif(F.array_position(self._labels(), level), F.lit(0)).cast("double") - 1

    def knows_level(self, level: Column) -> Column:
        return F.coalesce(F.array_contains(self._labels(), level), F.lit(False))

    def raw_features(self, df: DataFrame | None = None) -> list[Column]:
        return [
            self.level_index(F.col("level")),
            F.col("log_count").cast("double"),
            F.col("avg_bytes_transferred").cast("double"),
            F.col("max_message_length").cast("double"),
        ]

    def scaled(self, raw: list[Column]) -> list[Column]:
        out = []
        for value, std in zip(raw, self.feature_std):
            if std == 0.0 or math.isnan(std):
                out.append(F.when(value.isNotNull(), F.lit(0.0)))
            else:
                out.append(value / F.lit(float(std)))
        return out

    def nearest(self, scaled: list[Column]) -> Column:
        """struct(distance, cluster_id) of the nearest centre; lowest id on ties."""
        candidates = []
        for cid, center in enumerate(self.centers):
            sq = None
            for s, c in zip(scaled, center):
                term = (s - F.lit(float(c))) * (s - F.lit(float(c)))
                sq = term if sq is None else sq + term
            candidates.append(
                F.struct(F.sqrt(sq).alias("distance"), F.lit(cid).alias("cluster_id"))
            )
        return candidates[0] if len(candidates) == 1 else F.least(*candidates)

    def flag(self, score: Column, threshold: float | None = None) -> Column:
        t = self.threshold if threshold is None else threshold
        return F.when(score > F.lit(float(t)), F.lit(1.0)).otherwise(F.lit(0.0))

    def best(self) -> Column:
        """struct(distance, cluster_id) of the nearest centre for a group row.

        Null when a feature is null or the level is unknown.
        """
        raw = self.raw_features(None)
        any_null = None
        for r in raw:
            any_null = r.isNull() if any_null is None else (any_null | r.isNull())
        return F.when(~any_null, self.nearest(self.scaled(raw)))

    def raw_feature_array(self) -> Column:
        """[level_idx, log_count, avg_bytes, max_length]; null when any is null."""
        raw = self.raw_features(None)
        any_null = None
        for r in raw:
            any_null = r.isNull() if any_null is None else (any_null | r.isNull())
        return F.when(~any_null, F.array(*raw))

    def scaled_feature_array(self) -> Column:
        raw = self.raw_features(None)
        any_null = None
        for r in raw:
            any_null = r.isNull() if any_null is None else (any_null | r.isNull())
        return F.when(~any_null, F.array(*self.scaled(raw)))

    def score(self, groups: DataFrame, keep_unseen: bool = False) -> DataFrame:
        """Add cluster_id, anomaly_score and flagged to window groups.

        Groups whose level is null or not in level_labels are left out unless
        ``keep_unseen``; a null feature gives null cluster and score, flag 0.0.
        """
        if not keep_unseen:
            groups = groups.filter(self.knows_level(F.col("level")))
        staged = groups.withColumn("_best", self.best())
        return staged.withColumn("cluster_id", F.col("_best.cluster_id")).withColumn(
            "anomaly_score", F.col("_best.distance")
        ).withColumn("flagged", self.flag(F.col("anomaly_score"))).drop("_best")


def parse_threshold_text(text: str | None, fallback: float | None = DEFAULT_FALLBACK_THRESHOLD):
    """(threshold, source): the stored number when finite and not negative."""
    if text is not None:
        stripped = text.strip()
        if _DECIMAL.fullmatch(stripped):
            value = float(stripped)
            if math.isfinite(value) and value >= 0:
                return value, "file"
    if fallback is None:
        raise ValueError(f"unusable threshold text {text!r} and no fallback")
    return float(fallback), "fallback"


def threshold_columns(text: Column, fallback: float | None) -> tuple[Column, Column]:
    """Spark-side twin of :func:`parse_threshold_text` for detector tables."""
    stripped = F.regexp_replace(text, r"^\s+|\s+\z", "")
    parsed = F.when(stripped.rlike(r"^" + _DECIMAL.pattern + r"\z"), stripped.cast("double"))
    usable = parsed.isNotNull() & ~F.isnan(parsed) & (parsed >= 0) & (parsed < F.lit(float("inf")))
    fb = F.lit(None).cast("double") if fallback is None else F.lit(float(fallback))
    return (
        F.when(usable, parsed).otherwise(fb),
        F.when(usable, F.lit("file")).otherwise(F.lit("fallback")),
    )


def load_stored_detector(
    spark: SparkSession,
    detectors: DataFrame,
    centers: DataFrame,
    detector_id: int,
    fallback: float | None = DEFAULT_FALLBACK_THRESHOLD,
) -> Detector:
    """Build one detector from the detector tables.

    Only that detector's row and its handful of centres reach the driver.
    """
    rows = detectors.filter(F.col("detector_id") == F.lit(detector_id)).select(
        "level_labels", "feature_std", "threshold_text"
    ).collect()
    if not rows:
        raise ValueError(f"unknown detector {detector_id}")
    row = rows[0]
    center_rows = (
        centers.filter(F.col("detector_id") == F.lit(detector_id))
        .select("cluster_id", "center")
        .dropDuplicates(["cluster_id"])
        .orderBy("cluster_id")
        .collect()
    )
    if not center_rows:
        raise ValueError(f"detector {detector_id} has no centres")
    ids = [r.cluster_id for r in center_rows]
    if ids != list(range(len(ids))):
        raise ValueError(f"detector {detector_id} centre ids are not 0..k-1: {ids}")
    threshold, source = parse_threshold_text(row.threshold_text, fallback)
    return Detector(
        level_labels=tuple(row.level_labels),
        feature_std=tuple(float(x) for x in row.feature_std),
        centers=tuple(tuple(float(x) for x in r.center) for r in center_rows),
        threshold=threshold,
        detector_id=detector_id,
        threshold_source=source,
    )


def save_detector(spark: SparkSession, detector: Detector, path: str) -> None:
    """Store a detector, replacing what was there.

    ``<path>/model`` holds the level order, divisors and centres as a one-row
    JSON table; ``<path>/threshold`` holds the threshold as text beside it.
    Both are written through Spark, so ``path`` may be any shared file system.
    """
    base = path.rstrip("/")
    model = spark.createDataFrame([(detector.to_json(),)], "detector string")
    model.coalesce(1).write.mode("overwrite").text(f"{base}/model")
    thr = spark.createDataFrame([(repr(float(detector.threshold)),)], "value string")
    thr.coalesce(1).write.mode("overwrite").text(f"{base}/threshold")


def load_detector(
    spark: SparkSession, path: str, fallback: float | None = None
) -> Detector:
    """Load a detector stored by :func:`save_detector`.

    A missing model ends the job. A missing, empty or unusable threshold is an
    error unless a ``fallback`` is given.
    """
    base = path.rstrip("/")
    model_rows = spark.read.text(f"{base}/model").limit(2).collect()
    if len(model_rows) != 1:
        raise ValueError(f"no single stored model under {base}")
    try:
        thr_rows = spark.read.text(f"{base}/threshold").limit(2).collect()
        text = "\n".join(r.value for r in thr_rows)
    except Exception:
        text = None
    threshold, source = parse_threshold_text(text, fallback)
    return Detector.from_json(model_rows[0].value, threshold, source)


def load_pipeline(path: str, threshold: float) -> Detector:
    """The detector in a saved MLlib pipeline: StringIndexer, VectorAssembler, StandardScaler and KMeans.

    Such a model stores no threshold. Features in another order, centred
    features or another distance would give other scores and are an error.
    """
    indexer, assembler, scaler, clusters = PipelineModel.load(path).stages
    if tuple(assembler.getInputCols()[1:]) != FEATURES[1:] or assembler.getInputCols()[0] != indexer.getOutputCol():
        raise ValueError(f"a detector needs the features {FEATURES}, not {assembler.getInputCols()}")
    if scaler.getWithMean() or not scaler.getWithStd() or clusters.getDistanceMeasure() != "euclidean":
        raise ValueError("a detector needs features divided by their deviation only, and Euclidean distances")
    centers = tuple(tuple(map(float, center)) for center in clusters.clusterCenters())
    return Detector(tuple(indexer.labels), tuple(map(float, scaler.std)), centers, float(threshold))
