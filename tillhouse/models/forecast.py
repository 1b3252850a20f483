"""Forecast each store's daily revenue from weekly and monthly seasonality.

A forecast is the store's level for the calendar month multiplied by the weekday factor. Levels are
medians, which minimise absolute error and are robust to outlier orders.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import coalesce_zero, revenue
from tillhouse.models.seasonality import MONTHS_PER_YEAR, Seasonality
from tillhouse.session import materialize

CUTOFF = date(2020, 12, 4)
HORIZON_DAYS = 28

# Weight of the prior, in days, when shrinking a store's monthly level towards global seasonality.
PRIOR_DAYS = 10


def aggregate_daily_store_sales(sales_df: DataFrame) -> DataFrame:
    """Aggregate revenue and sales count by store and date. Days without sales are omitted."""
    return materialize(
        sales_df.groupBy("store_id", F.col("order_date").alias("sales_date")).agg(
            revenue().alias("revenue"), F.count("*").alias("fact_count")
        )
    )


def fit(daily_sales_df: DataFrame, cutoff: date) -> DataFrame:
    """Fit weekday factors and a ``level`` per store and month on the data before ``cutoff``.

    ``baseline``, the store's mean revenue per calendar day, is included for comparison.
    """
    history_df = daily_sales_df.filter(F.col("sales_date") < cutoff)
    seasonality = Seasonality(history_df)
    month = F.col("month")
    weekday_factor = seasonality.of_weekday(F.dayofweek("sales_date"))
    zero_filled_df = materialize(
        history_df.groupBy("store_id")
        .agg(F.min("sales_date").alias("opened"))
        .select(
            "store_id",
            _explode_date_range(F.col("opened"), F.lit(cutoff - timedelta(days=1))),
        )
        .join(history_df, ["store_id", "sales_date"], "left")
        .select(
            "store_id",
            F.month("sales_date").alias("month"),
            coalesce_zero("revenue").alias("revenue"),
            (coalesce_zero("revenue") / weekday_factor).alias("level"),
        )
    )
    store_stats_df = zero_filled_df.groupBy("store_id").agg(
        (revenue("revenue").cast("double") / F.count("*")).alias("baseline"),
        F.median(F.col("level") / seasonality.of_month(month)).alias("overall"),
    )
    monthly_stats_df = zero_filled_df.groupBy("store_id", month).agg(
        F.median("level").alias("own"), F.count("*").alias("days")
    )
    prior_level = F.col("overall") * seasonality.of_month(month)
    weighted_sum = F.col("own") * F.col("days") + prior_level * PRIOR_DAYS
    return (
        store_stats_df.withColumn(
            "month", F.explode(F.lit(list(range(1, MONTHS_PER_YEAR + 1))))
        )
        .join(monthly_stats_df, ["store_id", "month"], "left")
        .fillna(0, ["own", "days"])
        .select(
            "store_id",
            month,
            (weighted_sum / (F.col("days") + PRIOR_DAYS)).alias("level"),
            F.lit(seasonality.weekdays).alias("weekday_factors"),
            "baseline",
        )
    )


def predict(
    model_df: DataFrame, start_date: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return each store's daily ``forecast_revenue`` and ``baseline`` from ``start_date`` on."""
    end_date = start_date + timedelta(days=horizon_days - 1)
    forecast = F.col("level") * F.element_at(
        "weekday_factors", F.dayofweek("sales_date")
    )
    return (
        model_df.select("*", _explode_date_range(F.lit(start_date), F.lit(end_date)))
        .filter(F.month("sales_date") == F.col("month"))
        .select(
            "store_id", "sales_date", forecast.alias("forecast_revenue"), "baseline"
        )
    )


def with_actuals(forecasts_df: DataFrame, daily_sales_df: DataFrame) -> DataFrame:
    """Add ``actual_revenue`` to the forecasts, using zero for days without sales."""
    return forecasts_df.join(daily_sales_df, ["store_id", "sales_date"], "left").select(
        "store_id",
        "sales_date",
        coalesce_zero("revenue").alias("actual_revenue"),
        "forecast_revenue",
        "baseline",
    )


def compute_forecast_errors(comparison_df: DataFrame) -> DataFrame:
    """Compute the total absolute error of the forecast and of the baseline."""
    actual = F.col("actual_revenue")
    return comparison_df.agg(
        F.sum(F.abs(F.col("forecast_revenue") - actual)).alias("forecast_error"),
        F.sum(F.abs(F.col("baseline") - actual)).alias("baseline_error"),
    )


def _explode_date_range(start_date: Column, end_date: Column) -> Column:
    epoch_days = F.sequence(F.unix_date(start_date), F.unix_date(end_date))
    return F.explode(F.transform(epoch_days, F.date_from_unix_date)).alias("sales_date")
