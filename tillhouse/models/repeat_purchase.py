"""Predict which customers will buy again within six months, using logistic regression.

The model is trained on historical snapshots whose six-month label windows end by the cutoff, and
then applied to customer features as of the cutoff.
"""

import math
from datetime import date
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.models.storage import create_single_row_df, round_parameters
from tillhouse.operators.ordered import with_preceding_sums
from tillhouse.session import materialize

CUTOFF = date(2020, 7, 1)
HORIZON_MONTHS = 6
TRAINING_HORIZONS = 2

RECENT_DAYS = (90, 365)
# Smoothing term added to a customer's active period, so one purchase does not imply a daily rate.
PRIOR_DAYS = 60

REGULARISATION = 0.001
MAX_ITERATIONS = 30
TOLERANCE = 1e-4


def get_purchase_days(sales_df: DataFrame) -> DataFrame:
    """Return the distinct purchase dates of each customer."""
    return materialize(sales_df.select("customer_id", "order_date").distinct())


def build_customer_features(
    purchase_days_df: DataFrame, as_of_date: Column
) -> DataFrame:
    """Build ``features`` and the ``bought_again`` label for buyers before ``as_of_date``."""
    days_ago = F.when(
        F.col("order_date") < as_of_date, F.datediff(as_of_date, "order_date")
    )
    recency = F.min(days_ago)
    tenure = F.max(days_ago)
    frequency = F.count(days_ago)
    missed_purchases = recency * frequency / (tenure - recency + PRIOR_DAYS)
    raw_features = [
        recency,
        tenure,
        frequency,
        missed_purchases,
        *(F.count_if(days_ago <= n) for n in RECENT_DAYS),
    ]
    features = F.array(recency / 365, *map(F.log1p, raw_features))
    return (
        purchase_days_df.filter(
            F.col("order_date") < F.add_months(as_of_date, HORIZON_MONTHS)
        )
        .groupBy("customer_id")
        .agg(
            F.when(frequency > 0, features).alias("features"),
            (F.max("order_date") >= as_of_date).alias("bought_again"),
        )
        .filter(F.col("features").isNotNull())
    )


def fit(purchase_days_df: DataFrame, cutoff: date) -> DataFrame:
    """Fit on purchases before ``cutoff`` and return one row with ``intercept`` and ``weights``."""
    snapshots = (
        build_customer_features(
            purchase_days_df, F.add_months(F.lit(cutoff), -HORIZON_MONTHS * lag)
        )
        for lag in range(1, TRAINING_HORIZONS + 1)
    )
    train_df = materialize(reduce(DataFrame.union, snapshots))
    num_examples, num_positives = train_df.agg(
        F.count("*"), F.count_if("bought_again")
    ).first()
    if num_positives in (0, num_examples):
        # With a single class or no training data, fall back to the smoothed base rate.
        intercept = math.log((num_positives + 1) / (num_examples - num_positives + 1))
        weights = []
    else:
        estimator = LogisticRegression(
            regParam=REGULARISATION, maxIter=MAX_ITERATIONS, tol=TOLERANCE
        )
        model = estimator.fit(
            train_df.select(
                array_to_vector(F.col("features")).alias("features"),
                F.col("bought_again").cast("double").alias("label"),
            )
        )
        intercept, *weights = round_parameters([model.intercept, *model.coefficients])
    return create_single_row_df(
        purchase_days_df.sparkSession,
        intercept=intercept,
        weights=F.lit(weights).cast("array<double>"),
    )


def score(features_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Predict repeat purchase ``probability`` for the output of :func:`build_customer_features`."""
    intercept, weights = model_df.first()
    terms = (F.col("features")[index] * weight for index, weight in enumerate(weights))
    probability = 1 / (1 + F.exp(-sum(terms, F.lit(intercept))))
    return features_df.withColumn("probability", probability).drop("features")


def quality(scored_df: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC, counting ties as half, and the Brier score."""
    positives = F.col("yes")
    negatives = F.col("no")
    probability = F.col("probability")
    label_counts_df = scored_df.groupBy(probability).agg(
        F.count_if("bought_again").cast("double").alias("yes"),
        F.count_if(~F.col("bought_again")).cast("double").alias("no"),
    )
    concordant_pairs = F.sum(positives * (F.col("no_below") + negatives / 2))
    squared_error = F.sum(
        positives * (1 - probability) ** 2 + negatives * probability**2
    )
    return with_preceding_sums(
        label_counts_df, {"no_below": negatives}, [probability]
    ).agg(
        F.sum(positives + negatives).cast("long").alias("customers"),
        F.try_divide(concordant_pairs, F.sum(positives) * F.sum(negatives)).alias(
            "area_under_roc"
        ),
        F.try_divide(squared_error, F.sum(positives + negatives)).alias("brier_score"),
    )
