"""Persist fitted parameters and quality metrics as single-row tables."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PARAMETER_PLACES = 6


def round_parameters(values: Iterable[float]) -> list[float]:
    """Round fitted values to remove floating-point noise caused by task completion order."""
    return [round(float(value), PARAMETER_PLACES) for value in values]


def create_single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single-row DataFrame with a column for each number, list or expression."""
    literals = [F.lit(value).alias(name) for name, value in values.items()]
    return spark.range(1, numPartitions=1).select(*literals)


def save_quality_metrics(
    warehouse: Warehouse, model_name: str, metrics_df: DataFrame
) -> None:
    """Save a single-row metrics table in the model's directory and log it."""
    published_df = warehouse.publish(f"models/{model_name}/quality", metrics_df)
    if log.isEnabledFor(logging.INFO):
        log.info("quality of %s: %s", model_name, published_df.first().asDict())
