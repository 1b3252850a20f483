"""Data quality checks for the transaction feed."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import (
    GRACE_DAYS,
    calendar_attributes,
    arrival_delay_days,
    utc_date,
)
from tillhouse.functions.money import coalesce_zero, revenue, total_sale
from tillhouse.operators.enrich import (
    deduplicate_feed,
    is_complete_transaction,
    is_valid_product,
)
from tillhouse.operators.ordered import value_at_percentile
from tillhouse.schemas import LINE_KEY, TRANSACTION_SCHEMA

PREVIEW_ROWS = 100


def preview(feed: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``num_rows`` raw feed rows in arrival order."""
    return feed.orderBy("arrival_no").limit(num_rows)


def count_rows_per_date(feed: DataFrame) -> DataFrame:
    """Return the row count and calendar attributes for each order date, including null."""
    date_counts = feed.groupBy("order_date").agg(F.count("*").alias("feed_rows"))
    return date_counts.select(
        "order_date", *calendar_attributes("order_date"), "feed_rows"
    )


def drop_exact_duplicates(feed: DataFrame) -> DataFrame:
    """Deduplicate on all transaction columns, keeping versions that differ in any value."""
    return (
        feed.groupBy(*TRANSACTION_SCHEMA.names)
        .agg(
            F.min("arrival_no").alias("first_arrival_no"), F.count("*").alias("copies")
        )
        .select("first_arrival_no", *TRANSACTION_SCHEMA.names, "copies")
    )


def find_conflicting_resends(feed: DataFrame) -> DataFrame:
    """Find order lines resent with a different date, quantity or customer, which loads ignore."""

    def has_multiple_values(col_name: str) -> Column:
        return F.min(col_name) != F.max(col_name)

    versions = (
        feed.filter(is_complete_transaction())
        .groupBy(*LINE_KEY, "order_date", "quantity", "customer_id")
        .agg(
            F.count("*").alias("arrivals"),
            F.min("arrival_no").alias("first_arrival"),
            F.max("arrival_no").alias("last_arrival"),
        )
    )
    return (
        versions.groupBy(*LINE_KEY)
        .agg(
            F.count("*").alias("versions"),
            F.sum("arrivals").alias("arrivals"),
            F.min_by("quantity", "first_arrival").alias("first_quantity"),
            F.max_by("quantity", "last_arrival").alias("last_quantity"),
            has_multiple_values("order_date").alias("date_differs"),
            has_multiple_values("quantity").alias("quantity_differs"),
            has_multiple_values("customer_id").alias("customer_differs"),
        )
        .filter(F.col("versions") > 1)
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row count, null count, exact distinct count and min/max as strings.

    Each column is scanned separately and aggregated in its native type. With Parquet this reads
    every byte once and avoids Spark expanding each row once per distinct aggregate.
    """

    def profile_column(col_name: str) -> DataFrame:
        value, count = F.col("value"), F.col("count")
        return (
            df.groupBy(F.col(col_name).alias("value"))
            .count()
            .agg(
                F.lit(col_name).alias("column_name"),
                F.coalesce(F.sum(count), F.lit(0)).alias("row_count"),
                F.coalesce(F.sum(F.when(value.isNull(), count)), F.lit(0)).alias(
                    "null_count"
                ),
                F.count(value).alias("distinct_count"),
                F.min(value).cast("string").alias("min_value"),
                F.max(value).cast("string").alias("max_value"),
            )
        )

    return reduce(DataFrame.unionByName, map(profile_column, df.columns))


def compute_arrival_delays(feed: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Compute arrival delay statistics per sales month, to show when a month can be closed.

    Percentiles are exact and computed from a histogram with one row per month and delay.
    """
    month_window = Window.partitionBy("order_month")
    delay, count, cumulative_count, total = map(
        F.col, ("delay", "count", "up_to", "total")
    )
    histogram = (
        feed.filter(F.col("order_date").isNotNull())
        .withColumns(
            {
                "order_month": F.trunc("order_date", "month"),
                "delay": arrival_delay_days(),
            }
        )
        .groupBy("order_month", delay)
        .count()
        .withColumn("up_to", F.sum(count).over(month_window.orderBy(delay)))
        .withColumn("total", F.sum(count).over(month_window))
    )
    return histogram.groupBy("order_month").agg(
        F.sum(count).alias("row_count"),
        F.sum(F.when(delay < 0, count).otherwise(0)).alias("early_rows"),
        F.sum(F.when(delay > grace_days, count).otherwise(0)).alias("late_rows"),
        value_at_percentile("delay", cumulative_count, total, 50).alias("median_delay"),
        value_at_percentile("delay", cumulative_count, total, 99).alias("p99_delay"),
        F.max(delay).alias("max_delay"),
    )


def reconcile(feed: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Reconcile row counts per received date as invalid, duplicate, unmatched or loaded."""
    received_date = utc_date("received_at").alias("received_date")
    received_counts = feed.groupBy(received_date).agg(
        F.count("*").alias("received_rows"),
        F.count_if(is_complete_transaction()).alias("valid_rows"),
    )
    prices = products.filter(is_valid_product()).select("product_id", "product_price")
    known_customers = customers.select("customer_id", F.lit(True).alias("known"))
    is_loaded = F.col("product_price").isNotNull()
    load_stats = (
        deduplicate_feed(feed)
        .join(prices, "product_id", "left")
        .join(known_customers, "customer_id", "left")
        .groupBy(received_date)
        .agg(
            F.count("*").alias("first_rows"),
            F.count_if(is_loaded).alias("loaded_rows"),
            F.count_if(is_loaded & F.col("known").isNull()).alias(
                "unknown_customer_rows"
            ),
            revenue(total_sale()).alias("loaded_revenue"),
        )
    )
    return (
        received_counts.join(load_stats, "received_date", "left")
        .fillna(0, ["first_rows", "loaded_rows", "unknown_customer_rows"])
        .select(
            "received_date",
            "received_rows",
            (F.col("received_rows") - F.col("valid_rows")).alias("invalid_rows"),
            (F.col("valid_rows") - F.col("first_rows")).alias("repeated_rows"),
            (F.col("first_rows") - F.col("loaded_rows")).alias("unmatched_rows"),
            "loaded_rows",
            "unknown_customer_rows",
            coalesce_zero("loaded_revenue").alias("loaded_revenue"),
        )
    )
