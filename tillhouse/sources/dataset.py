"""Readers for an input data folder: ``<name>.parquet`` tables and folders of CSV files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.operators.enrich import deduplicate_feed, with_products
from tillhouse.operators.periods import filter_by_year
from tillhouse.session import (
    configure_task_sizes,
    enable_skew_join_optimization,
    repartition_for_fanout,
)
from tillhouse.sources.csv_input import CsvLayout, read_lines
from tillhouse.sources.files import HadoopFileSystem

FEED_ROWS_PER_TASK = 500_000


class Dataset:
    """Reads the transaction feed, master tables and master updates using the declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        enable_skew_join_optimization(spark)
        configure_task_sizes(spark)
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def csv_input(self, layout: CsvLayout) -> str:
        """Return the path of the layout's CSV folder, falling back to its Parquet archive."""
        folder = f"{self.folder}/{layout.source}"
        return (
            folder
            if HadoopFileSystem(self.spark, folder).exists(folder)
            else self.path(layout.source)
        )

    def lines(self, layout: CsvLayout) -> DataFrame:
        """Read the layout's CSV files as numbered lines."""
        return read_lines(self.spark, self.csv_input(layout))

    def feed(self) -> DataFrame:
        """Read the raw order lines, including duplicates and incomplete rows."""
        return self._read("transaction_feed", schemas.FEED_SCHEMA)

    def customers(self) -> DataFrame:
        return self._read("customer_master", schemas.CUSTOMER_SCHEMA)

    def products(self) -> DataFrame:
        return self._read("product_master", schemas.PRODUCT_SCHEMA)

    def customer_updates(self) -> DataFrame:
        return self._read("customer_updates", schemas.CUSTOMER_UPDATE_SCHEMA)

    def product_updates(self) -> DataFrame:
        return self._read("product_updates", schemas.PRODUCT_UPDATE_SCHEMA)

    def stored_facts(self) -> DataFrame:
        """Read the fact table written by previous loads."""
        return self._read("stored_facts", schemas.FACT_SCHEMA)

    def sales(self) -> DataFrame:
        """Build sales facts from the feed, omitting the rarely needed customer name and gender."""
        return with_products(deduplicate_feed(self.feed()), self.products())

    def sales_by(self, *periods: Column, year: int | None = None) -> DataFrame:
        """Aggregate sales by product and period, for reports that need no finer grain.

        Only the aggregates are joined to the product master, which has long name columns.
        ``order_date`` is each group's earliest date, from which its periods can be recomputed.
        """
        transactions = deduplicate_feed(self.feed())
        filtered_df = (
            transactions if year is None else filter_by_year(transactions, year)
        )
        aggregated_df = filtered_df.groupBy("product_id", *periods).agg(
            F.min("order_date").alias("first_date"), F.sum("quantity").alias("quantity")
        )
        units_df = aggregated_df.select(
            "product_id", F.col("first_date").alias("order_date"), "quantity"
        )
        return with_products(units_df, self.products())

    def feed_tasks(self) -> int:
        """Return the feed's row count divided by ``FEED_ROWS_PER_TASK``, rounded down."""
        return self.feed().count() // FEED_ROWS_PER_TASK

    def dealt_by(self, df: DataFrame, *keys: str) -> DataFrame:
        """Repartition feed-derived rows by ``keys`` to keep task size bounded as the feed grows.

        Intended for groups with few rows each, where map-side aggregation only wastes memory.
        Returns ``df`` unchanged if the feed fits in a single task.
        """
        num_tasks = self.feed_tasks()
        return (
            repartition_for_fanout(df, *keys, at_least=num_tasks) if num_tasks else df
        )

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table_name))
