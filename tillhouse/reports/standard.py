"""The ten standard reports, each a transformation of a sales DataFrame.

``sales`` is the fact table or any DataFrame with its columns. Results are complete and unsorted;
:mod:`tillhouse.reports.catalog` applies sorting and row limits. Every window here runs over
per-period aggregates, so its size is bounded by the number of periods, even for skewed keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import day_type, half_year, season
from tillhouse.functions.money import growth_rate, coalesce_zero, percent, revenue
from tillhouse.operators.pairs import pairs_within
from tillhouse.operators.periods import (
    filter_by_year,
    previous_period_value,
    flag_spikes,
)
from tillhouse.schemas import REVENUE

REPORT_YEAR = 2019
SPIKE_FACTOR = 2
QUARTERLY_SALES_VIEW = "store_quarterly_sales"


def products_by_day_type(sales: DataFrame, year: int) -> DataFrame:
    """Compute monthly revenue per product name for a year, split by weekday and weekend."""
    return (
        filter_by_year(sales, year)
        .groupBy(
            F.month("order_date").alias("month"),
            day_type("order_date").alias("day_type"),
            "product_name",
        )
        .agg(revenue().alias("total_revenue"))
    )


def quarterly_growth(sales: DataFrame, year: int) -> DataFrame:
    """Compute quarter-over-quarter revenue growth per store within a year.

    The growth rate is null for the first quarter and after a quarter with no revenue.
    """
    return (
        filter_by_year(sales, year)
        .groupBy("store_id", F.quarter("order_date").alias("quarter"))
        .agg(revenue().alias("current_revenue"))
        .withColumn(
            "previous_revenue",
            previous_period_value("current_revenue", ["store_id"], "quarter"),
        )
        .withColumn(
            "growth_rate",
            growth_rate(F.col("current_revenue"), F.col("previous_revenue")),
        )
    )


def supplier_sales(sales: DataFrame) -> DataFrame:
    """Compute revenue per store, supplier and product name. Each name of an id gets its own row."""
    group_cols = [
        "store_id",
        "store_name",
        "supplier_id",
        "supplier_name",
        "product_name",
    ]
    return sales.groupBy(*group_cols).agg(revenue().alias("total_sales"))


def seasonal_sales(sales: DataFrame) -> DataFrame:
    """Compute revenue per product name and season across all years."""
    return sales.groupBy("product_name", season("order_date").alias("season")).agg(
        revenue().alias("total_sales")
    )


def monthly_volatility(sales: DataFrame) -> DataFrame:
    """Compute the absolute month-over-month revenue change per store and supplier across all years.

    A month with no sales counts as zero, and January is not compared with December. The
    percentage's denominator is the previous month's revenue, with a minimum of 1.
    """
    series_keys = ["store_id", "supplier_id"]
    return (
        sales.groupBy(*series_keys, F.month("order_date").alias("month"))
        .agg(revenue().alias("current_revenue"))
        .withColumn(
            "previous",
            coalesce_zero(
                previous_period_value("current_revenue", series_keys, "month")
            ),
        )
        .withColumn(
            "revenue_difference",
            F.abs(F.col("current_revenue") - F.col("previous")).cast(REVENUE),
        )
        .withColumn(
            "revenue_volatility",
            percent(F.col("revenue_difference"), F.greatest("previous", F.lit(1))),
        )
        .drop("previous")
    )


def bought_together(sales: DataFrame) -> DataFrame:
    """Count the orders that contain each pair of products."""
    return (
        pairs_within(sales, ["order_id"], "product_id")
        .groupBy(F.col("first").alias("product1"), F.col("second").alias("product2"))
        .agg(F.count("*").alias("purchase_count"))
    )


def revenue_rollup(sales: DataFrame) -> DataFrame:
    """Roll up revenue by store, supplier, product and year; a null key marks a subtotal.

    Pre-aggregates at the finest grain so that only totals are expanded into the five grouping sets.
    """
    rollup_cols = ["store_id", "supplier_id", "product_id", "year"]
    return (
        sales.withColumn("year", F.year("order_date"))
        .groupBy(*rollup_cols)
        .agg(revenue().alias("yearly"))
        .rollup(*rollup_cols)
        .agg(revenue("yearly").alias("total_revenue"))
    )


def half_year_sales(sales: DataFrame) -> DataFrame:
    """Compute revenue and units sold per product and half-year across all years."""
    half_year_col = half_year("order_date").alias("half_year")
    return sales.groupBy("product_id", "product_name", half_year_col).agg(
        revenue().alias("total_revenue"), F.sum("quantity").alias("total_quantity")
    )


def revenue_spikes(sales: DataFrame, factor: float = SPIKE_FACTOR) -> DataFrame:
    """Flag a product's sales days as ``Outlier`` above ``factor`` times their average revenue."""
    daily_revenue = sales.groupBy("product_id", "product_name", "order_date").agg(
        revenue().alias("daily_revenue")
    )
    spike_flag = F.when(F.col("is_spike"), "Outlier").otherwise("Normal")
    return (
        flag_spikes(daily_revenue, factor)
        .withColumn("revenue_spike_flag", spike_flag)
        .drop("is_spike")
    )


def quarterly_sales_view(sales: DataFrame) -> DataFrame:
    """Register and return a temp view of revenue per store and quarter across all years."""
    quarter = F.quarter("order_date").alias("quarter")
    totals = sales.groupBy("store_id", "store_name", quarter).agg(
        revenue().alias("total_quarterly_sales")
    )
    totals.createOrReplaceTempView(QUARTERLY_SALES_VIEW)
    return sales.sparkSession.table(QUARTERLY_SALES_VIEW)
