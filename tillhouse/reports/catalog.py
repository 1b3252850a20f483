"""Catalog of the standard reports, with helpers to run them by name."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.ordered import top_n
from tillhouse.reports import standard

DEFAULT_ROW_LIMIT = 5


@dataclass(frozen=True)
class Report:
    """A report's builder function and sort order; a ``-`` prefix marks a descending column."""

    build: Callable[..., DataFrame]
    order: tuple[str, ...]
    for_one_year: bool = False

    def first_rows(self, df: DataFrame, limit: int) -> DataFrame:
        """Return the top ``limit`` rows in report order, with a leading ``place`` rank column."""
        sort_cols = [
            F.desc(key[1:]) if key.startswith("-") else F.asc(key) for key in self.order
        ]
        return top_n(df, sort_cols, limit)


REPORTS = {
    "top_products_by_day_type": Report(
        standard.products_by_day_type,
        ("month", "day_type", "-total_revenue", "product_name"),
        for_one_year=True,
    ),
    "store_quarterly_growth": Report(
        standard.quarterly_growth, ("store_id", "quarter"), for_one_year=True
    ),
    "supplier_sales_by_store": Report(
        standard.supplier_sales,
        ("store_id", "supplier_id", "product_name", "store_name", "supplier_name"),
    ),
    "seasonal_product_sales": Report(
        standard.seasonal_sales, ("product_name", "season")
    ),
    "monthly_revenue_volatility": Report(
        standard.monthly_volatility, ("store_id", "supplier_id", "month")
    ),
    "product_affinity": Report(
        standard.bought_together, ("-purchase_count", "product1", "product2")
    ),
    "yearly_revenue_rollup": Report(
        standard.revenue_rollup, ("store_id", "supplier_id", "product_id", "year")
    ),
    "half_year_product_sales": Report(
        standard.half_year_sales, ("product_id", "half_year", "product_name")
    ),
    "daily_revenue_spikes": Report(
        standard.revenue_spikes, ("product_id", "order_date", "product_name")
    ),
    "store_quarterly_sales_view": Report(
        standard.quarterly_sales_view, ("store_name", "quarter", "store_id")
    ),
}


def run_report(
    sales: DataFrame,
    name: str,
    year: int = standard.REPORT_YEAR,
    limit: int | None = None,
) -> DataFrame:
    """Run a report, returning all rows or the top ``limit`` with a leading ``place`` rank column.

    ``year`` applies only to the two single-year reports; the others cover all years.
    """
    if name not in REPORTS:
        raise ValueError(f"unknown report {name!r}; choose from {', '.join(REPORTS)}")
    report = REPORTS[name]
    report_df = (
        report.build(sales, year) if report.for_one_year else report.build(sales)
    )
    return report_df if limit is None else report.first_rows(report_df, limit)


def run_reports(
    sales: DataFrame,
    names: Iterable[str] = tuple(REPORTS),
    year: int = standard.REPORT_YEAR,
    limit: int | None = None,
) -> Iterator[tuple[str, DataFrame]]:
    """Yield ``(name, result)`` for each requested report, defaulting to all ten."""
    for name in names:
        yield name, run_report(sales, name, year, limit)
