"""Periodic incremental loads, each processing the data received since the previous run.

Every step inserts only missing rows, so runs are idempotent and safe to retry.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import utc_date
from tillhouse.operators.enrich import (
    deduplicate_feed,
    is_complete_transaction,
    with_products,
)
from tillhouse.plans.fact_load import load_transactions
from tillhouse.plans.master_data import add_new_customers, add_new_products
from tillhouse.plans.views import publish_view
from tillhouse.schemas import ACCEPTED_FEED_SCHEMA, INT, LONG, columns, concat_schemas
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import ParquetTable
from tillhouse.sources.warehouse import Warehouse

PERIOD_SCHEMA = columns(period=INT)


class Intake(NamedTuple):
    """Incoming feed records and master data updates."""

    feed: DataFrame
    products: DataFrame
    customers: DataFrame

    def years(self) -> list[int]:
        """Return the UTC years in which any record was received, in ascending order."""
        years = reduce(DataFrame.union, (df.select(_year_received()) for df in self))
        return sorted(year for (year,) in years.distinct().collect())

    def of_year(self, year: int) -> "Intake":
        return Intake(*(df.filter(_received_in_year(year)) for df in self))


def run_period(warehouse: Warehouse, period: int, batch: Intake) -> None:
    """Stage one period's batch, and load every staged transaction whose product is now known.

    Periods are numbered in ascending order. Staged rows and facts are immutable. After the run, the
    unmatched table contains exactly the transactions that still have no matching product.
    """
    spark = warehouse.spark
    period_col = F.lit(period).alias("period")
    staging = warehouse.table(
        "staged_feed",
        concat_schemas(ACCEPTED_FEED_SCHEMA, PERIOD_SCHEMA),
        *warehouse.key
    )
    transactions = deduplicate_feed(batch.feed, warehouse.key, whole=True).select(
        "*", period_col
    )
    run_concurrently(
        spark,
        lambda: staging.insert_absent(transactions),
        lambda: warehouse.rejected_feed.insert_absent(
            batch.feed.filter(~is_complete_transaction())
        ),
        lambda: add_new_products(warehouse, batch.products),
        lambda: add_new_customers(warehouse, batch.customers),
    )

    # Rows that a failed run staged but did not load are picked up by the next run.
    completed_periods = warehouse.table("completed_periods", PERIOD_SCHEMA, "period")
    (last_completed,) = (
        completed_periods.read()
        .filter(F.col("period") < period)
        .agg(F.max("period"))
        .first()
    )
    staged = (
        staging.read()
        if last_completed is None
        else staging.read().filter(F.col("period") > last_completed)
    )
    products = warehouse.products.read()
    # Unmatched sales are few but of any age, while staged sales are many but recent. Inserting them
    # together would require a comparison against the entire audit table.
    for sales in (warehouse.unmatched.read_for_update(), staged):
        audit_rows = with_products(sales, products).select(*warehouse.key, period_col)
        _load_audit_table(warehouse).insert_absent(audit_rows)
    load_transactions(warehouse, staged, products, warehouse.customers.read())
    publish_view(warehouse)
    completed_periods.insert_absent(spark.range(1, numPartitions=1).select(period_col))


def facts_by_period(warehouse: Warehouse) -> DataFrame:
    """Return each fact with the ``period`` that loaded it, which is null if another job did."""
    return warehouse.facts.read().join(
        _load_audit_table(warehouse).read(), list(warehouse.key), "left"
    )


def _load_audit_table(warehouse: Warehouse) -> ParquetTable:
    key_schema = columns(**dict.fromkeys(warehouse.key, LONG))
    return warehouse.table(
        "loaded_in_period", concat_schemas(key_schema, PERIOD_SCHEMA), *warehouse.key
    )


def _year_received() -> Column:
    return F.year(utc_date("received_at"))


def _received_in_year(year: int) -> Column:
    """Build a range predicate on the raw timestamp, so Parquet pushdown can skip other years."""
    year_start_parts = [F.lit(part) for part in (1, 1, 0, 0, 0, "UTC")]
    start, end = (
        F.make_timestamp(F.lit(year) + offset, *year_start_parts) for offset in (0, 1)
    )
    return (F.col("received_at") >= start) & (F.col("received_at") < end)
