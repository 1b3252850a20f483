"""Entry points that run the standard reports on a data directory's feed and product master."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import day_type, half_year, season
from tillhouse.reports import standard
from tillhouse.reports.catalog import DEFAULT_ROW_LIMIT, run_report
from tillhouse.reports.standard import REPORT_YEAR
from tillhouse.session import materialize
from tillhouse.sources.dataset import Dataset


def top_products_by_day_type(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute monthly product revenue for a year, split by weekday and weekend."""
    period_cols = F.month("order_date"), day_type("order_date")
    sales = Dataset(spark, data_dir).sales_by(*period_cols, year=year)
    return standard.products_by_day_type(sales, year)


def store_quarterly_growth(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute quarter-over-quarter revenue growth per store within a year."""
    sales = Dataset(spark, data_dir).sales_by(F.quarter("order_date"), year=year)
    return standard.quarterly_growth(sales, year)


def supplier_sales_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per store, supplier and product name."""
    return standard.supplier_sales(Dataset(spark, data_dir).sales_by())


def seasonal_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product revenue by season."""
    return standard.seasonal_sales(
        Dataset(spark, data_dir).sales_by(season("order_date"))
    )


def monthly_revenue_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month revenue change per store and supplier."""
    return standard.monthly_volatility(
        Dataset(spark, data_dir).sales_by(F.month("order_date"))
    )


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders that contain each pair of products."""
    order_lines = Dataset(spark, data_dir).sales().select("order_id", "product_id")
    return standard.bought_together(materialize(order_lines))


def yearly_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by store, supplier, product and year, with subtotals."""
    return standard.revenue_rollup(
        Dataset(spark, data_dir).sales_by(F.year("order_date"))
    )


def half_year_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and units sold per product and half-year."""
    return standard.half_year_sales(
        Dataset(spark, data_dir).sales_by(half_year("order_date"))
    )


def daily_revenue_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per product, flagging days above twice the product's average."""
    dataset = Dataset(spark, data_dir)
    # A product has at most one row per day, and its daily totals and average share one shuffle.
    return standard.revenue_spikes(
        dataset.dealt_by(dataset.sales_by(F.col("order_date")), "product_id")
    )


def store_quarterly_sales_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return quarterly store revenue as the temp view ``store_quarterly_sales``."""
    return standard.quarterly_sales_view(
        Dataset(spark, data_dir).sales_by(F.quarter("order_date"))
    )


def named_report_run(
    spark: SparkSession,
    data_dir: str,
    report: str = "top_products_by_day_type",
    year: int = REPORT_YEAR,
    limit: int = DEFAULT_ROW_LIMIT,
) -> DataFrame:
    """Run a standard report by name and return its top ``limit`` rows."""
    return run_report(Dataset(spark, data_dir).sales(), report, year, limit)
