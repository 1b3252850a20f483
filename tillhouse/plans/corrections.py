"""Corrections to existing rows of the fact table.

Each job rewrites only the affected year partitions and swaps them in together. A failed job leaves
every row in place and is safe to retry.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import (
    cast_to_total_sale_type,
    fits_total_sale_type,
    total_sale,
)
from tillhouse.operators.dedup import absent_from, last_per_key, prune_by_key_ranges
from tillhouse.operators.enrich import (
    AMOUNT_TOO_LARGE,
    enrich,
    deduplicate_feed,
    is_complete_transaction,
    find_rejected_transactions,
)
from tillhouse.operators.lookup import broadcast_if_small
from tillhouse.operators.periods import filter_by_year
from tillhouse.session import materialize
from tillhouse.sources.tables import YearPartitionedTable
from tillhouse.sources.warehouse import Warehouse

CORRECTED_COLUMNS = ("order_date", "quantity", "total_sale")
CUSTOMER_COLUMNS = ("customer_name", "gender")


def repair_customers(facts: YearPartitionedTable, customers: DataFrame) -> None:
    """Update each fact's customer name and gender from master data, skipping unknown customers."""
    customer_attrs = F.struct(*CUSTOMER_COLUMNS)
    master = customers.select("customer_id", customer_attrs.alias("new"))
    mismatched = (
        facts.read_for_update()
        .join(master, "customer_id")
        .filter(F.col("new") != customer_attrs)
    )
    affected_years = _collect_distinct_years(mismatched, "order_date")
    joined = facts.read_years(affected_years).join(master, "customer_id", "left")
    facts.replace_years(affected_years, _apply_updates(joined, CUSTOMER_COLUMNS))


def merge_corrections(
    warehouse: Warehouse, feed: DataFrame, products: DataFrame, customers: DataFrame
) -> None:
    """Upsert the latest complete feed record for each key into the fact table.

    Existing facts get the new date and quantity and a recomputed total, but keep their price and
    all other columns. New keys are enriched and inserted. If a corrected date moves a fact to
    another year, both partitions are rewritten. A correction whose amount overflows ``total_sale``
    is quarantined, and the fact is left unchanged.
    """
    facts = warehouse.facts
    key_cols = list(warehouse.key)
    complete = feed.filter(is_complete_transaction()).drop("time_id", "received_at")
    values = F.struct(*CORRECTED_COLUMNS)
    existing = prune_by_key_ranges(facts.read_for_update(), complete, "order_id")
    existing = existing.select(*key_cols, "product_price", values.alias("old"))
    # A single shuffle by key serves both the deduplication and the join to existing facts.
    latest = last_per_key(complete, key_cols, "arrival_no", whole=True)
    latest = materialize(latest.join(existing, key_cols, "left"))

    changed = materialize(
        latest.filter(F.col("old").isNotNull())
        .withColumn("total_sale", cast_to_total_sale_type(total_sale()))
        .filter(values != F.col("old"))
    )
    corrections = warehouse.storable(changed).select(
        *key_cols, "old", values.alias("new")
    )
    affected_years = _collect_distinct_years(
        corrections, "old.order_date", "new.order_date"
    )
    joined = facts.read_years(affected_years).join(
        broadcast_if_small(corrections.drop("old")), key_cols, "left"
    )
    facts.replace_years(affected_years, _apply_updates(joined, CORRECTED_COLUMNS))

    inserts = latest.filter(F.col("old").isNull()).select(*complete.columns)
    facts.append(_enrich_and_quarantine(warehouse, inserts, products, customers))


def restate_year(
    warehouse: Warehouse,
    year: int,
    feed: DataFrame,
    products: DataFrame,
    customers: DataFrame,
) -> None:
    """Rebuild one year from the feed at master data prices, skipping keys stored in other years.

    The feed must cover the whole year. Existing facts that are missing from it, or whose product is
    no longer valid, are removed from the table and remain only in its history directory.
    """
    facts = warehouse.facts
    facts.recover()
    other_year_facts = facts.read_other_years([year])
    transactions = absent_from(
        filter_by_year(deduplicate_feed(feed, facts.key), year),
        other_year_facts,
        facts.key,
    )
    transactions = materialize(transactions.drop("received_at"))
    facts.replace_years(
        [year], _enrich_and_quarantine(warehouse, transactions, products, customers)
    )


def _enrich_and_quarantine(
    warehouse: Warehouse,
    transactions: DataFrame,
    products: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Enrich transactions and quarantine those whose amount overflows. The input should be cheap to re-read."""
    oversized = find_rejected_transactions(transactions, products).filter(
        F.col("reason") == AMOUNT_TOO_LARGE
    )
    warehouse.storable(oversized)
    return enrich(transactions, products, customers).filter(fits_total_sale_type())


def _apply_updates(df: DataFrame, update_cols: tuple[str, ...]) -> DataFrame:
    """Overwrite ``update_cols`` from the ``new`` struct where it is present. Null fields overwrite too."""
    has_update = F.col("new").isNotNull()
    update_exprs = {
        name: F.when(has_update, F.col("new")[name]).otherwise(F.col(name))
        for name in update_cols
    }
    return df.withColumns(update_exprs).drop("new")


def _collect_distinct_years(df: DataFrame, *date_cols: str) -> list[int | None]:
    """Return the distinct years in ``date_cols``. Cardinality is low, so collecting is safe."""
    years = df.select(F.explode(F.array(*map(F.year, date_cols))))
    return [year for (year,) in years.distinct().collect()]
