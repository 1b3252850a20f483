"""Customer segments by k-means on recency, frequency and spending."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.models.storage import create_single_row_df, round_parameters
from tillhouse.session import materialize, run_concurrently

NUM_SEGMENTS = 5
FEATURE_COLUMNS = ("recency_days", "order_count", "revenue")

# One start can settle badly, for instance by giving a single outlier a segment of its own.
SEEDS = (1, 2, 3)
MAX_ITERATIONS = 60
TOLERANCE = 0.005

# Seeding samples by partition. Laying the points out by their number alone, and not by the size
# of the cluster or the order of the input, makes the segments the same everywhere.
MIN_PARTITIONS = 8
POINTS_PER_PARTITION = 1_000_000


def fit(profiles: DataFrame, segments: int = NUM_SEGMENTS) -> DataFrame:
    """One row: the ``means`` and ``scales`` that standardise a profile, and the ``centres``."""
    logs = _log_features()
    count, means, deviations = profiles.agg(
        F.count("*"), F.array(*map(F.avg, logs)), F.array(*map(F.stddev_pop, logs))
    ).first()
    means = round_parameters(mean or 0 for mean in means)
    scales = [
        1 / value if value else 0.0
        for value in round_parameters(d or 0 for d in deviations)
    ]
    centres = [[0.0] * len(FEATURE_COLUMNS)]
    if count:
        points = materialize(
            profiles.repartition(
                max(MIN_PARTITIONS, count // POINTS_PER_PARTITION), "customer_id"
            )
            .sortWithinPartitions("customer_id")
            .select(
                array_to_vector(F.array(*_standardize_features(means, scales))).alias(
                    "features"
                )
            )
        )
        centres = sorted(
            _fit_best_centroids(points, count, segments),
            key=lambda centre: centre[::-1],
        )
    return create_single_row_df(
        profiles.sparkSession, means=means, scales=scales, centres=centres
    )


def assign_segments(profiles: DataFrame, model: DataFrame) -> DataFrame:
    """The profiles, also of new customers, with the nearest ``segment``; 0 spends the least."""
    means, scales, centres = model.first()
    point = _standardize_features(means, scales)
    distances = F.array(
        *(
            sum((x - c) ** 2 for x, c in zip(point, centre, strict=True))
            for centre in centres
        )
    )
    nearest = F.array_position(distances, F.array_min(distances)) - 1
    return profiles.withColumn("segment", nearest.cast("int"))


def _fit_best_centroids(
    points: DataFrame, count: int, segments: int
) -> list[list[float]]:
    starts = [
        KMeans(k=segments, seed=seed, maxIter=MAX_ITERATIONS, tol=TOLERANCE)
        for seed in SEEDS
    ]
    fits = run_concurrently(
        points.sparkSession, *(partial(start.fit, points) for start in starts)
    )
    best = min(
        fits, key=lambda fitted: round_parameters([fitted.summary.trainingCost / count])
    )
    return [round_parameters(centre) for centre in best.clusterCenters()]


def _log_features() -> list[Column]:
    return [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in FEATURE_COLUMNS
    ]


def _standardize_features(means: list[float], scales: list[float]) -> list[Column]:
    parts = zip(_log_features(), means, scales, strict=True)
    return [(value - mean) * scale for value, mean, scale in parts]
