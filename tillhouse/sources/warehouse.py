"""Warehouse storage backends: a folder alone, or a database plus a folder."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.functions.money import fits_total_sale_type, total_sale
from tillhouse.operators.enrich import AMOUNT_TOO_LARGE
from tillhouse.schemas import LINE_KEY, ORDER_KEY
from tillhouse.session import (
    configure_task_sizes,
    enable_skew_join_optimization,
    resolve_work_dir,
)
from tillhouse.sources.csv_input import (
    CUSTOMER_LAYOUT,
    PRODUCT_LAYOUT,
    TRANSACTION_LAYOUT,
    CsvLayout,
)
from tillhouse.sources.jdbc import Database, JdbcTable
from tillhouse.sources.tables import KeyedTable, ParquetTable, YearPartitionedTable


class Warehouse:
    """Warehouse tables stored under ``folder``, by default a new subfolder of the shared folder.

    ``key`` is the deduplication key for transactions. It must not change during the lifetime of
    the warehouse.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        key: Sequence[str] = LINE_KEY,
    ):
        if tuple(key) not in (LINE_KEY, ORDER_KEY):
            raise ValueError(f"the key must be {LINE_KEY} or {ORDER_KEY}")
        enable_skew_join_optimization(spark)
        configure_task_sizes(spark)
        self.spark = spark
        self.folder = resolve_work_dir(spark, folder)
        self.key = tuple(key)

        self.customers = self.table("customers", schemas.CUSTOMER_SCHEMA, "customer_id")
        self.products = self.table("products", schemas.PRODUCT_SCHEMA, "product_id")
        self.transactions = self.table(
            "transactions", schemas.STAGED_TRANSACTION_SCHEMA, *key
        )
        self.facts = YearPartitionedTable(
            spark, self.path("facts"), schemas.FACT_SCHEMA, key
        )
        self.unmatched = self.table("unmatched", schemas.UNMATCHED_SCHEMA, *key)

        rejected_key = ("file_name", "line_no", "line", "source_table")
        self.rejected_lines = self.table(
            "quarantine/csv_lines", schemas.REJECTED_LINE_SCHEMA, *rejected_key
        )
        self.rejected_feed = self.table(
            "quarantine/feed", schemas.FEED_SCHEMA, "arrival_no"
        )
        self.oversized = self.table(
            "quarantine/oversized_sales", schemas.OVERSIZED_SCHEMA, *key
        )
        self.rejected_customers = self.table(
            "quarantine/customers", schemas.CUSTOMER_UPDATE_SCHEMA, "update_no"
        )
        self.rejected_products = self.table(
            "quarantine/products", schemas.PRODUCT_UPDATE_SCHEMA, "update_no"
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str, schema: StructType, *key: str) -> ParquetTable:
        return ParquetTable(self.spark, self.path(name), schema, key)

    def staging(self, layout: CsvLayout) -> KeyedTable:
        """Return the staging table for the given CSV layout."""
        return {
            CUSTOMER_LAYOUT.source: self.customers,
            PRODUCT_LAYOUT.source: self.products,
            TRANSACTION_LAYOUT.source: self.transactions,
        }[layout.source]

    def sales(self) -> DataFrame:
        """Read the fact table as input for reports and analyses."""
        return self.facts.read_with_year()

    def storable(self, sales: DataFrame) -> DataFrame:
        """Quarantine sales whose amount overflows the fact column's type and return the rest."""
        oversized_df = sales.filter(~fits_total_sale_type())
        if not oversized_df.isEmpty():
            quarantine_cols = {
                "amount": total_sale(),
                "reason": F.lit(AMOUNT_TOO_LARGE),
            }
            self.oversized.insert_absent(oversized_df.withColumns(quarantine_cols))
        return sales.filter(fits_total_sale_type())

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write a derived table, overwriting any previous version, and return it read back."""
        table = self.table(name, df.schema)
        table.replace(df)
        return table.read()


class DatabaseWarehouse(Warehouse):
    """A warehouse whose staging, fact and unmatched tables are in a relational database.

    Spark still does all joins and aggregations. Quarantine tables, exports and stored reports stay
    in the folder. Jobs that rewrite existing rows require a fully file-based warehouse.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        folder: str | None = None,
        key: Sequence[str] = LINE_KEY,
    ):
        super().__init__(spark, folder, key)
        self.database = database
        jdbc_table = partial(JdbcTable, spark, database)
        self.customers = jdbc_table(
            "customers", schemas.CUSTOMER_SCHEMA, ["customer_id"]
        )
        self.products = jdbc_table("products", schemas.PRODUCT_SCHEMA, ["product_id"])
        self.transactions = jdbc_table(
            "transactions", schemas.STAGED_TRANSACTION_SCHEMA, key
        )
        self.feed = jdbc_table("transaction_feed", schemas.FEED_SCHEMA, ["arrival_no"])
        self.facts = jdbc_table("facts", schemas.FACT_SCHEMA, key)
        self.unmatched = jdbc_table("unmatched", schemas.UNMATCHED_SCHEMA, key)

    def sales(self) -> DataFrame:
        return self.facts.read()
