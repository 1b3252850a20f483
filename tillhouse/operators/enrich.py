"""Turn feed rows into sales: validate, deduplicate and enrich with master data.

The joins have no broadcast hint because both master tables grow over time. Spark broadcasts a
master table while its measured size allows, and otherwise shuffles and splits the skewed partitions
of hot products and customers. The joins support both streaming and batch DataFrames.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import (
    cast_to_total_sale_type,
    fits_total_sale_type,
    total_sale,
)
from tillhouse.operators.dedup import absent_from, first_per_key
from tillhouse.operators.lookup import is_known_small, prepare_lookup
from tillhouse.schemas import (
    CUSTOMER_SCHEMA,
    FACT_SCHEMA,
    LINE_KEY,
    PRODUCT_SCHEMA,
    UNMATCHED_SCHEMA,
)
from tillhouse.session import materialize

REQUIRED_TRANSACTION_COLUMNS = (
    "order_id",
    "order_date",
    "product_id",
    "quantity",
    "customer_id",
)
REQUIRED_PRODUCT_COLUMNS = ("product_id", "product_price", "supplier_id", "store_id")

# Rejection reasons for transactions that are not loaded into the fact table.
UNKNOWN_PRODUCT = "unknown_product"
INCOMPLETE_PRODUCT = "incomplete_product"
AMOUNT_TOO_LARGE = "amount_too_large"


def is_complete_transaction() -> Column:
    """Check that all required transaction columns are non-null."""
    return _all_not_null(REQUIRED_TRANSACTION_COLUMNS)


def is_valid_product() -> Column:
    """Check that a product has a non-null id, price, supplier and store."""
    return _all_not_null(REQUIRED_PRODUCT_COLUMNS)


def deduplicate_feed(
    feed_df: DataFrame, key: Sequence[str] = LINE_KEY, whole: bool = False
) -> DataFrame:
    """Deduplicate the feed, keeping the first complete row to arrive for each key.

    ``whole`` returns the same rows, but is cheaper when the caller uses most of the columns.
    """
    return first_per_key(
        feed_df.filter(is_complete_transaction()).drop("time_id"),
        key,
        "arrival_no",
        whole,
    )


def with_products(transactions_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Inner-join transactions to valid products and add ``total_sale``."""
    valid_products_df = products_df.filter(is_valid_product()).select(
        *PRODUCT_SCHEMA.names
    )
    return transactions_df.join(valid_products_df, "product_id").withColumn(
        "total_sale", total_sale()
    )


def with_customers(sales_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Add the customer's name and gender to each sale, keeping sales with unknown customers."""
    return sales_df.join(
        customers_df.select(*CUSTOMER_SCHEMA.names), "customer_id", "left"
    )


def enrich(
    transactions_df: DataFrame,
    products_df: DataFrame,
    customers_df: DataFrame,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build denormalised fact rows, with the transaction columns in ``keep`` placed first.

    Amounts that overflow the storage type become null; loads reject such rows. Products are
    joined last to avoid shuffling their long names once per sale.
    """
    sales_df = with_products(with_customers(transactions_df, customers_df), products_df)
    return sales_df.withColumn(
        "total_sale", cast_to_total_sale_type(total_sale())
    ).select(*keep, *FACT_SCHEMA.names)


def with_rejection_reason(
    transactions_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Add product columns and a rejection ``reason``, which is null for valid transactions."""
    known_products_df = products_df.select(
        *PRODUCT_SCHEMA.names, F.lit(True).alias("is_known")
    )
    reason = (
        F.when(F.col("is_known").isNull(), UNKNOWN_PRODUCT)
        .when(~is_valid_product(), INCOMPLETE_PRODUCT)
        .when(~fits_total_sale_type(), AMOUNT_TOO_LARGE)
    )
    joined_df = transactions_df.join(known_products_df, "product_id", "left")
    return joined_df.withColumn("reason", reason).drop("is_known")


def find_rejected_transactions(
    transactions_df: DataFrame,
    products_df: DataFrame,
    superset_df: DataFrame | None = None,
) -> DataFrame:
    """Return rows flagged by :func:`with_rejection_reason`. May rescan ``transactions_df``.

    With a large product master, each product is first validated against its maximum quantity, and
    only the sales of failing products are checked row by row. Quantities can be read from
    ``superset_df``, a cheaper-to-scan superset of the transactions, without changing the result.
    """
    is_rejected = F.col("reason").isNotNull()
    if is_known_small(products_df):
        return with_rejection_reason(transactions_df, products_df).filter(is_rejected)
    abs_quantity = F.abs(F.col("quantity").cast("long"))
    source_df = transactions_df if superset_df is None else superset_df
    max_quantity_df = source_df.groupBy("product_id").agg(
        F.max(abs_quantity).alias("quantity")
    )
    failed_ids_df = prepare_lookup(
        with_rejection_reason(max_quantity_df, products_df)
        .filter(is_rejected)
        .select("product_id")
    )
    candidates_df, failed_products_df = (
        df.join(failed_ids_df, "product_id", "semi")
        for df in (transactions_df, products_df)
    )
    return materialize(
        with_rejection_reason(candidates_df, failed_products_df).filter(is_rejected)
    )


def unmatched(
    feed_df: DataFrame, products_df: DataFrame, key: Sequence[str] = LINE_KEY
) -> DataFrame:
    """Return deduplicated transactions that have no valid product, with the rejection reason."""
    valid_products_df = products_df.filter(is_valid_product())
    if "product_id" in key:
        # Duplicates share a product, so anti-join first and deduplicate only the few unmatched rows.
        unmatched_df = deduplicate_feed(
            absent_from(feed_df, valid_products_df, ["product_id"]), key
        )
    else:
        unmatched_df = absent_from(
            deduplicate_feed(feed_df, key), valid_products_df, ["product_id"]
        )
    return with_rejection_reason(unmatched_df, products_df).select(
        *UNMATCHED_SCHEMA.names
    )


def _all_not_null(columns: Sequence[str]) -> Column:
    return reduce(and_, (F.col(name).isNotNull() for name in columns))
