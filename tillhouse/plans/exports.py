"""Exports for downstream systems: CSV files and a star schema."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import calendar_attributes, date_key
from tillhouse.functions.money import cast_to_total_sale_type, total_sale
from tillhouse.operators.enrich import is_valid_product
from tillhouse.operators.lookup import prepare_lookup
from tillhouse.operators.ordered import with_global_row_number
from tillhouse.operators.pairs import every_combination
from tillhouse.session import materialize, run_concurrently
from tillhouse.sources.csv_output import write_csv
from tillhouse.sources.warehouse import Warehouse

UNKNOWN_CUSTOMER_KEY = 0

_MAX_STORED_AMOUNT = Decimal("9999999999999999.99")


def export_customer_products(warehouse: Warehouse) -> DataFrame:
    """Export and return the cross join of staged customers and staged products.

    The export has one row per customer and product, whether or not the customer bought it.
    """
    customers = warehouse.customers.read()
    products = warehouse.products.read()
    combinations = every_combination(customers, "customer_id", products, "product_id")
    return write_csv(combinations, warehouse.path("exports/customer_products"))


def export_ledger(
    warehouse: Warehouse,
    sales: DataFrame,
    stores: DataFrame | None = None,
    num_files: int | None = None,
) -> DataFrame:
    """Export all sales as one numbered ledger, sorted within and across files, and return it.

    The files contain every amount in full, even if it overflows the returned column's type.
    ``stores`` may be a smaller table covering every ``store_name`` in ``sales``, such as products.

    Strings and wide decimals are slow to compare, so the sort uses order-preserving numeric keys.
    """
    store_names = (
        (sales if stores is None else stores).select("store_name").dropna().distinct()
    )
    store_ranks = prepare_lookup(
        with_global_row_number(store_names, ["store_name"], "store_rank")
    )
    day_sort_key = F.coalesce(
        F.unix_date("order_date").cast("long") + 2**31 + 1, F.lit(0)
    )
    amount = F.col("total_sale")
    clamped_amount = F.col("stored")
    amount_bound = F.when(amount < 0, -_MAX_STORED_AMOUNT).when(
        amount > 0, _MAX_STORED_AMOUNT
    )
    entries = (
        sales.join(store_ranks, "store_name", "left")
        .withColumn("stored", F.coalesce(cast_to_total_sale_type(amount), amount_bound))
        .select(
            (F.shiftleft(F.coalesce("store_rank", F.lit(0)), 33) + day_sort_key).alias(
                "store_day"
            ),
            "stored",
            F.when(F.abs(clamped_amount) == _MAX_STORED_AMOUNT, amount).alias(
                "oversized"
            ),
            *("store_name", "order_date", "order_id", "product_id"),
        )
    )
    order_by = [
        "store_day",
        F.desc("stored"),
        F.desc("oversized"),
        "order_id",
        "product_id",
    ]
    full_amount = F.coalesce("oversized", "stored").alias("total_sale")
    numbered_entries = with_global_row_number(
        entries, order_by, "place", num_files
    ).select("place", "store_name", "order_date", full_amount, "order_id", "product_id")
    ledger = write_csv(numbered_entries, warehouse.path("exports/ledger"))
    return ledger.withColumn("total_sale", cast_to_total_sale_type(amount))


def publish_star(
    warehouse: Warehouse,
    transactions: DataFrame,
    products: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Write customer, product and date dimensions and a narrow fact table, and return the fact table.

    Supplier and store remain product attributes because their ids do not determine their names.
    Sales to unknown customers all reference a single unknown-member row in the customer dimension.
    """
    unknown_customer = warehouse.spark.range(1).select(
        F.lit(UNKNOWN_CUSTOMER_KEY).alias("customer_key")
    )
    customer_dimension, product_dimension = run_concurrently(
        warehouse.spark,
        lambda: warehouse.publish(
            "star/dim_customer",
            with_global_row_number(
                customers, ["customer_id"], "customer_key"
            ).unionByName(unknown_customer, allowMissingColumns=True),
        ),
        lambda: warehouse.publish(
            "star/dim_product",
            with_global_row_number(products, ["product_id"], "product_key"),
        ),
    )
    valid_products = product_dimension.filter(is_valid_product())
    prices = valid_products.select("product_id", "product_key", "product_price")
    sales = materialize(
        transactions.drop("arrival_no", "received_at").join(prices, "product_id")
    )
    facts = warehouse.publish(
        "star/fact_sales",
        warehouse.storable(sales)
        .join(customer_dimension, "customer_id", "left")
        .select(
            "order_id",
            "product_key",
            F.coalesce("customer_key", F.lit(UNKNOWN_CUSTOMER_KEY)).alias(
                "customer_key"
            ),
            date_key("order_date").alias("date_key"),
            "quantity",
            cast_to_total_sale_type(total_sale()).alias("total_sale"),
        ),
    )
    key = F.col("date_key")
    calendar_date = F.make_date(
        F.floor(key / 10_000), F.floor(key / 100) % 100, key % 100
    )
    dates = facts.select(key).distinct().withColumn("calendar_date", calendar_date)
    warehouse.publish(
        "star/dim_date", dates.select("*", *calendar_attributes("calendar_date"))
    )
    return facts


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
