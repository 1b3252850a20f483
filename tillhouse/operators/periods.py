"""Filters and comparisons over calendar periods."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import above_average

YEAR_PARTITION = "order_year"


def filter_by_year(sales: DataFrame, year: int) -> DataFrame:
    """Return the sales for one calendar year.

    Filtering on a date range allows predicate pushdown against Parquet statistics. On the stored
    fact table, partition pruning skips the other years entirely.
    """
    if YEAR_PARTITION in sales.columns:
        sales = sales.filter(F.col(YEAR_PARTITION) == year)
    return sales.filter(
        F.col("order_date").between(date(year, 1, 1), date(year, 12, 31))
    )


def previous_period_value(
    value_col: str, series_cols: Sequence[str], period_col: str
) -> Column:
    """Return the series' value at ``period_col - 1``, or null if that period has no row.

    Unlike ``lag``, this never skips over missing periods. Expects one row per series and period.
    """
    return F.max(value_col).over(
        Window.partitionBy(*series_cols).orderBy(period_col).rangeBetween(-1, -1)
    )


def flag_spikes(daily_sales: DataFrame, factor: float) -> DataFrame:
    """Add each product's average ``daily_revenue`` and an ``is_spike`` flag for each day."""
    product_window = Window.partitionBy("product_id")
    total_revenue = F.col("_total")
    num_days = F.col("_days")
    totals = {
        "_total": F.sum("daily_revenue").over(product_window),
        "_days": F.count("*").over(product_window),
    }
    return daily_sales.withColumns(totals).select(
        *daily_sales.columns,
        (total_revenue.cast("double") / num_days).alias("avg_daily_revenue"),
        above_average(F.col("daily_revenue"), total_revenue, num_days, factor).alias(
            "is_spike"
        ),
    )
