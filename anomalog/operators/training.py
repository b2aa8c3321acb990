"""Fitting a detector on window groups.

Steps, each a Spark job over the group table:

1. level order: levels ranked by how many groups carry them (ties by text);
2. divisors: the sample standard deviation of each feature (no centring);
3. centres: MLlib Euclidean k-means on the scaled features;
4. threshold: a quantile of the distances of the groups to their centres.

Labels take no part in any step. Only aggregates reach the driver: the
level list, four divisors, k centres and one threshold.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from anomalog.operators.detector import FEATURES, Detector
from anomalog.operators.ordinal import dense_ordinal

DEFAULT_K = 4
DEFAULT_SEED = 42
DEFAULT_MAX_ITER = 20
DEFAULT_TOL = 1e-4
DEFAULT_QUANTILE = 0.90
DEFAULT_REL_ERROR = 0.01


def index_levels(groups: DataFrame) -> DataFrame:
    """(level, n_groups, level_idx): rank by group count, ties by level text.

    The per-level counts are aggregated in a shuffle; the ranked list has one
    row per distinct level, so the final ordering is over a small table.
    """
    counts = groups.filter(F.col("level").isNotNull()).groupBy("level").agg(
        F.count("*").alias("n_groups")
    )
    rank = Window.orderBy(F.col("n_groups").desc(), F.col("level").asc())
    return counts.withColumn("level_idx", (F.row_number().over(rank) - 1).cast("double"))


def level_order(groups: DataFrame) -> tuple[str, ...]:
    return tuple(r.level for r in index_levels(groups).orderBy("level_idx").collect())


def trainable_groups(groups: DataFrame, levels: tuple[str, ...]) -> DataFrame:
    """Groups with a known level and four non-null features, with raw features."""
    probe = Detector(levels, (1.0, 1.0, 1.0, 1.0), ((0.0, 0.0, 0.0, 0.0),), 0.0)
    known = groups.filter(probe.knows_level(F.col("level")))
    raw = probe.raw_features(known)
    out = known.select("*", *[r.alias(f"_f{i}") for i, r in enumerate(raw)])
    cond = None
    for i in range(len(FEATURES)):
        c = F.col(f"_f{i}").isNotNull()
        cond = c if cond is None else cond & c
    return out.filter(cond)


def feature_std(trainable: DataFrame) -> tuple[float, ...]:
    """Sample standard deviation of each raw feature; 0 when fewer than 2 groups."""
    row = trainable.agg(
        F.count("*").alias("n"), *[F.stddev_samp(f"_f{i}").alias(f"s{i}") for i in range(len(FEATURES))]
    ).collect()[0]
    if row.n < 2:
        return tuple(0.0 for _ in FEATURES)
    return tuple(0.0 if row[f"s{i}"] is None or math.isnan(row[f"s{i}"]) else float(row[f"s{i}"])
                 for i in range(len(FEATURES)))


def scaled_features(trainable: DataFrame, std: tuple[float, ...]) -> DataFrame:
    probe = Detector(("",), std, ((0.0, 0.0, 0.0, 0.0),), 0.0)
    scaled = probe.scaled([F.col(f"_f{i}") for i in range(len(FEATURES))])
    return trainable.withColumn("features", F.array(*scaled))


def fit_centers(
    scaled: DataFrame,
    k: int = DEFAULT_K,
    seed: int = DEFAULT_SEED,
    max_iter: int = DEFAULT_MAX_ITER,
    tol: float = DEFAULT_TOL,
) -> tuple[tuple[float, ...], ...]:
    """MLlib k-means (k-means|| initialisation) on the ``features`` array column."""
    vectors = scaled.select(array_to_vector("features").alias("features"))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="features").fit(vectors)
    centers = []
    for c in model.clusterCenters():
        t = tuple(float(x) for x in c)
        if t not in centers:
            centers.append(t)
    return tuple(centers)


def calibrate_threshold(
    distances: DataFrame,
    q: float = DEFAULT_QUANTILE,
    rel_error: float = DEFAULT_REL_ERROR,
    col: str = "anomaly_score",
) -> tuple[int, float]:
    """(n, threshold): the q-quantile of the non-null distances.

    With ``rel_error > 0`` a mergeable quantile sketch is used (partial
    aggregation, no sort); with 0 the exact element of rank ceil(q n) is found
    by a distributed sort and dense ordinal, never gathering the values in
    one task. An empty input is an error.
    """
    values = distances.select(F.col(col).alias("d")).filter(F.col("d").isNotNull())
    if rel_error > 0:
        accuracy = max(1, int(math.ceil(1.0 / rel_error)))
        row = values.agg(
            F.count("*").alias("n"), F.percentile_approx("d", q, accuracy).alias("t")
        ).collect()[0]
        if row.n == 0:
            raise ValueError("no distances to calibrate a threshold on")
        return int(row.n), float(row.t)
    n = values.count()
    if n == 0:
        raise ValueError("no distances to calibrate a threshold on")
    rank = max(1, int(math.ceil(q * n - 1e-9)))
    ordered = dense_ordinal(values, [F.col("d")])
    row = ordered.filter(F.col("ordinal") == F.lit(rank)).select("d").collect()[0]
    return int(n), float(row.d)


def fit_detector(
    groups: DataFrame,
    k: int = DEFAULT_K,
    seed: int = DEFAULT_SEED,
    q: float = DEFAULT_QUANTILE,
    rel_error: float = DEFAULT_REL_ERROR,
    max_iter: int = DEFAULT_MAX_ITER,
    tol: float = DEFAULT_TOL,
) -> tuple[Detector, DataFrame]:
    """Fit a detector on window groups; returns it and the persisted scaled groups.

    The group table and the trainable groups are checkpointed (written under
    the shared checkpoint folder) because every step reads them again; that
    also cuts the lineage back to the raw logs, so a lost executor does not
    re-parse them.
    """
    groups = groups.checkpoint(eager=True)
    levels = level_order(groups)
    if not levels:
        raise ValueError("no group with a level to train on")
    trainable = trainable_groups(groups, levels).checkpoint(eager=True)
    std = feature_std(trainable)
    scaled = scaled_features(trainable, std)
    centers = fit_centers(scaled, k=k, seed=seed, max_iter=max_iter, tol=tol)
    provisional = Detector(levels, std, centers, 0.0)
    scored = provisional.score(trainable)
    _, threshold = calibrate_threshold(scored, q=q, rel_error=rel_error)
    return Detector(levels, std, centers, threshold), trainable


__all__ = [
    "index_levels",
    "level_order",
    "trainable_groups",
    "feature_std",
    "scaled_features",
    "fit_centers",
    "calibrate_threshold",
    "fit_detector",
]
