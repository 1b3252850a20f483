"""Entry points that run the batch jobs on the tables in a data directory.

Each job writes to the warehouse directory ``output_dir``, by default a new one under the cluster's
shared directory, and returns its output. A job that modifies an existing table starts from a copy
of the input table unless the warehouse already has one. The data directory is never written to.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.changes import classify_changes
from tillhouse.operators.enrich import (
    deduplicate_feed,
    is_valid_product,
    unmatched,
    with_rejection_reason,
)
from tillhouse.plans import corrections, exports, periodic
from tillhouse.plans.corrections import CORRECTED_COLUMNS, CUSTOMER_COLUMNS
from tillhouse.plans.full_run import run_warehouse
from tillhouse.plans.summary import QuarterlySummary
from tillhouse.schemas import LINE_KEY, ORDER_KEY, UNMATCHED_SCHEMA
from tillhouse.session import materialize, task_slots, resolve_work_dir
from tillhouse.sources.csv_input import (
    CUSTOMER_LAYOUT,
    LAYOUTS,
    PRODUCT_LAYOUT,
    TRANSACTION_LAYOUT,
    CsvLayout,
    parse_lines,
)
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.warehouse import DatabaseWarehouse, Warehouse

_SALE_COLUMNS = (*LINE_KEY, "order_date", "quantity", "product_price", "total_sale")


def warehouse_full_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    export: bool = True,
) -> DataFrame:
    """Run the full pipeline on the three CSV inputs and return the fact table."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    run_warehouse(
        warehouse, *(dataset.csv_input(layout) for layout in LAYOUTS), export=export
    )
    return warehouse.facts.read()


def warehouse_periodic_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run one incremental load per arrival year and return each fact with the run that loaded it."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    warehouse.products.start_from(dataset.products().filter(is_valid_product()))
    warehouse.customers.start_from(dataset.customers())
    inputs = periodic.Intake(
        dataset.feed(), dataset.product_updates(), dataset.customer_updates()
    )
    for year in inputs.years():
        periodic.run_period(warehouse, year, inputs.of_year(year))
    return periodic.facts_by_period(warehouse).select(
        *LINE_KEY,
        "order_date",
        "quantity",
        "customer_id",
        *CUSTOMER_COLUMNS,
        "product_price",
        "store_id",
        "total_sale",
        F.col("period").alias("run_year"),
    )


def unmatched_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store and return the transactions whose product is unknown or invalid for pricing.

    Previously stored rows that now match a valid product are excluded; the next load removes them.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    warehouse.unmatched.insert_absent(unmatched(dataset.feed(), dataset.products()))
    classified = with_rejection_reason(warehouse.unmatched.read(), dataset.products())
    return classified.filter(~is_valid_product()).select(*UNMATCHED_SCHEMA.names)


def stored_fact_customer_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair stored facts whose customer name or gender differs from the master data."""
    dataset = Dataset(spark, data_dir)
    facts = _init_warehouse_with_facts(dataset, output_dir).facts
    corrections.repair_customers(facts, dataset.customers())
    is_repaired = (F.col("outcome") == "updated").alias("repaired")
    return classify_changes(
        facts.read(), dataset.stored_facts(), LINE_KEY, CUSTOMER_COLUMNS
    ).select(*LINE_KEY, "customer_id", *CUSTOMER_COLUMNS, "total_sale", is_repaired)


def fact_correction_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the stored facts, taking date and quantity from each key's latest record."""
    dataset = Dataset(spark, data_dir)
    warehouse = _init_warehouse_with_facts(dataset, output_dir)
    corrections.merge_corrections(
        warehouse, dataset.feed(), dataset.products(), dataset.customers()
    )
    merged = warehouse.facts.read().select(*_SALE_COLUMNS)
    return classify_changes(merged, dataset.stored_facts(), LINE_KEY, CORRECTED_COLUMNS)


def fact_year_restatement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, year: int = 2018
) -> DataFrame:
    """Rebuild one year of the stored facts from the feed, at current master data prices."""
    dataset = Dataset(spark, data_dir)
    warehouse = _init_warehouse_with_facts(dataset, output_dir)
    corrections.restate_year(
        warehouse, year, dataset.feed(), dataset.products(), dataset.customers()
    )
    is_restated = F.year("order_date").eqNullSafe(year)
    return warehouse.facts.read().select(*_SALE_COLUMNS, is_restated.alias("restated"))


def quarterly_summary_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the stored facts by store and quarter, then incrementally add the feed's new facts."""
    dataset = Dataset(spark, data_dir)
    summary = QuarterlySummary(
        spark, f"{resolve_work_dir(spark, output_dir)}/quarterly_summary"
    )
    summary.refresh(dataset.stored_facts())
    summary.refresh(dataset.sales())
    return summary.read()


def sorted_fact_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all facts as one globally sorted, numbered CSV ledger."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    num_tasks = dataset.feed_tasks()
    num_files = num_tasks if num_tasks > task_slots(spark) else None
    return exports.export_ledger(
        warehouse, dataset.sales(), dataset.products(), num_files
    )


def star_schema_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the warehouse as a star schema and return its narrow fact table."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    transactions = deduplicate_feed(dataset.feed())
    return exports.publish_star(
        warehouse, transactions, dataset.products(), dataset.customers()
    )


def _init_warehouse_with_facts(dataset: Dataset, output_dir: str | None) -> Warehouse:
    warehouse = Warehouse(dataset.spark, output_dir)
    warehouse.facts.start_from(dataset.stored_facts())
    return warehouse
