"""End-to-end warehouse pipeline: stage, export, enrich, load and report."""

from functools import partial

from pyspark.sql import DataFrame

from tillhouse.plans.exports import export_customer_products
from tillhouse.plans.fact_load import load_transactions
from tillhouse.plans.ingest import ingest
from tillhouse.plans.views import publish_view
from tillhouse.reports.catalog import REPORTS, run_report
from tillhouse.reports.standard import REPORT_YEAR
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_input import (
    CUSTOMER_LAYOUT,
    PRODUCT_LAYOUT,
    TRANSACTION_LAYOUT,
    read_lines,
)
from tillhouse.sources.warehouse import Warehouse


def run_warehouse(
    warehouse: Warehouse,
    customers_csv: str,
    products_csv: str,
    transactions_csv: str,
    year: int = REPORT_YEAR,
    export: bool = True,
) -> dict[str, DataFrame]:
    """Load three CSV inputs into the warehouse, and return the ten published reports by name.

    A missing input fails the run before anything is written. Each stage reads the previous stage's
    output and inserts only missing rows, so the run is safe to retry after a failure at any point.
    Disable ``export`` if the cross join of customers and products is too large to be useful as CSV.
    """
    spark = warehouse.spark
    paths = {
        CUSTOMER_LAYOUT: customers_csv,
        PRODUCT_LAYOUT: products_csv,
        TRANSACTION_LAYOUT: transactions_csv,
    }
    ingest(
        warehouse, {layout: read_lines(spark, path) for layout, path in paths.items()}
    )

    def load_and_report() -> dict[str, DataFrame]:
        load_staged(warehouse)
        return publish_reports(warehouse, year)

    export_jobs = [partial(export_customer_products, warehouse)] if export else []
    return run_concurrently(spark, load_and_report, *export_jobs)[0]


def load_staged(warehouse: Warehouse) -> None:
    """Enrich staged transactions with staged master data, and load those not yet loaded."""
    staged = warehouse.transactions.read().withColumnRenamed("line_id", "arrival_no")
    load_transactions(
        warehouse, staged, warehouse.products.read(), warehouse.customers.read()
    )


def publish_reports(
    warehouse: Warehouse, year: int = REPORT_YEAR
) -> dict[str, DataFrame]:
    """Publish all ten reports from the fact table, and replace the quarterly sales view."""
    sales = warehouse.sales()

    def publish_report(name: str) -> DataFrame:
        return warehouse.publish(f"reports/{name}", run_report(sales, name, year))

    reports = run_concurrently(
        warehouse.spark, *(partial(publish_report, name) for name in REPORTS)
    )
    publish_view(warehouse)
    return dict(zip(REPORTS, reports, strict=True))
