"""Entry points that run the data quality checks on the tables in a data directory."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillhouse.quality import csv_files, facts, feed, masters
from tillhouse.schemas import TRANSACTION_SCHEMA
from tillhouse.sources.csv_input import LAYOUTS
from tillhouse.sources.dataset import Dataset


def feed_preview(
    spark: SparkSession, data_dir: str, rows: int = feed.PREVIEW_ROWS
) -> DataFrame:
    """Return the first rows of the feed for inspection."""
    return feed.preview(Dataset(spark, data_dir).feed(), rows)


def calendar_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar attributes and row count for each order date in the feed."""
    return feed.count_rows_per_date(Dataset(spark, data_dir).feed())


def distinct_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed with exact duplicates removed."""
    return feed.drop_exact_duplicates(Dataset(spark, data_dir).feed())


def conflicting_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines that were resent with different values."""
    return feed.find_conflicting_resends(Dataset(spark, data_dir).feed())


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, distinct count and min/max of each transaction column."""
    return feed.profile_columns(
        Dataset(spark, data_dir).feed().select(*TRANSACTION_SCHEMA.names)
    )


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transaction arrival delay statistics per sales month."""
    return feed.compute_arrival_delays(Dataset(spark, data_dir).feed())


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed rows by load outcome for each received date."""
    dataset = Dataset(spark, data_dir)
    return feed.reconcile(dataset.feed(), dataset.products(), dataset.customers())


def plain_split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CSV lines that a parser without quote handling would drop or wrongly accept."""
    dataset = Dataset(spark, data_dir)
    audits = (
        csv_files.find_parsing_mismatches(dataset.lines(layout), layout)
        for layout in LAYOUTS
    )
    return reduce(DataFrame.unionByName, audits)


def stored_fact_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit stored facts per day for customer or price mismatches against the master data."""
    dataset = Dataset(spark, data_dir)
    return facts.audit_against_masters(
        dataset.stored_facts(), dataset.products(), dataset.customers()
    )


def unknown_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer ids with sales but no master record, along with the affected revenue."""
    dataset = Dataset(spark, data_dir)
    return masters.find_missing_customers(
        dataset.sales(), dataset.customers(), dataset.customer_updates()
    )


def supplier_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find supplier ids with several names and supplier names with several ids."""
    return masters.find_supplier_conflicts(Dataset(spark, data_dir).products())


def supplier_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group supplier ids that are connected by shared names."""
    return masters.group_suppliers_by_name(Dataset(spark, data_dir).products())


def implausible_prices(
    spark: SparkSession, data_dir: str, factor: float = masters.PRICE_FACTOR
) -> DataFrame:
    """Find products whose price is an outlier for their store."""
    return masters.find_price_outliers(Dataset(spark, data_dir).products(), factor)


def near_duplicate_product_names(
    spark: SparkSession, data_dir: str, min_similarity: float = masters.NAME_SIMILARITY
) -> DataFrame:
    """Find pairs of products with near-duplicate names."""
    return masters.find_near_duplicate_products(
        Dataset(spark, data_dir).products(), min_similarity
    )
