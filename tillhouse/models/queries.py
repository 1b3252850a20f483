"""Entry points that train models on the feed and product master in a data directory.

Each saves its artifacts under ``output_dir``/models, by default in a new subdirectory of the
cluster's shared directory. Those with a ``cutoff`` train only on sales dated before it, and save
evaluation metrics computed on the remaining holdout sales.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.customers import build_customer_profiles
from tillhouse.models import (
    anomalies,
    forecast,
    recommendations,
    repeat_purchase,
    segments,
)
from tillhouse.models.storage import save_quality_metrics
from tillhouse.session import pin_partitions
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.warehouse import Warehouse


def store_revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = forecast.CUTOFF,
) -> DataFrame:
    """Forecast each store's daily revenue four weeks ahead and return it with the actuals."""
    warehouse = Warehouse(spark, output_dir)
    daily_sales_df = forecast.aggregate_daily_store_sales(
        Dataset(spark, data_dir).sales()
    )
    model_df = warehouse.publish(
        "models/store_forecast/model", forecast.fit(daily_sales_df, cutoff)
    )
    comparison_df = forecast.with_actuals(
        forecast.predict(model_df, cutoff), daily_sales_df
    )
    save_quality_metrics(
        warehouse, "store_forecast", forecast.compute_forecast_errors(comparison_df)
    )
    return comparison_df.drop("baseline")


def customer_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and monetary value (RFM)."""
    profiles_df = build_customer_profiles(Dataset(spark, data_dir).sales())
    warehouse = Warehouse(spark, output_dir)
    model_df = warehouse.publish(
        "models/customer_segments/model", segments.fit(profiles_df)
    )
    return segments.assign_segments(profiles_df, model_df)


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = recommendations.CUTOFF,
) -> DataFrame:
    """Recommend to each customer five products that they have not yet purchased."""
    warehouse = Warehouse(spark, output_dir)
    sales_df = (
        Dataset(spark, data_dir)
        .sales()
        .select("customer_id", "product_id", "order_date")
    )
    sales_df = pin_partitions(sales_df)
    is_train = F.col("order_date") < cutoff
    recommender = recommendations.Recommender(sales_df.filter(is_train))
    recommendations_df = warehouse.publish(
        "models/recommendations/suggestions", recommender.suggestions()
    )
    hits_df = recommendations.count_hits(
        recommendations_df, recommender.popular, sales_df.filter(~is_train)
    )
    save_quality_metrics(warehouse, "recommendations", hits_df)
    return recommendations_df


def repeat_purchase_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = repeat_purchase.CUTOFF,
) -> DataFrame:
    """Return each customer's six-month repeat purchase probability and the actual outcome."""
    warehouse = Warehouse(spark, output_dir)
    purchase_days_df = repeat_purchase.get_purchase_days(
        Dataset(spark, data_dir).sales()
    )
    model_df = warehouse.publish(
        "models/repeat_purchase/model", repeat_purchase.fit(purchase_days_df, cutoff)
    )
    scored_df = repeat_purchase.score(
        repeat_purchase.build_customer_features(purchase_days_df, F.lit(cutoff)),
        model_df,
    )
    scored_df = warehouse.publish("models/repeat_purchase/scores", scored_df)
    save_quality_metrics(
        warehouse, "repeat_purchase", repeat_purchase.quality(scored_df)
    )
    return scored_df


def learned_revenue_anomalies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = anomalies.THRESHOLD,
) -> DataFrame:
    """Flag anomalies in daily product revenue after adjusting for weekday, season and trend."""
    revenue_model = anomalies.DailyRevenueModel(Dataset(spark, data_dir).sales())
    warehouse = Warehouse(spark, output_dir)
    model_df = warehouse.publish("models/revenue_anomalies/model", revenue_model.fit())
    return revenue_model.scored(model_df, threshold)
