"""Data quality checks for customer and product master data."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import revenue
from tillhouse.functions.names import normalize_name, trigrams
from tillhouse.operators.dedup import absent_from
from tillhouse.operators.graph import connected_groups
from tillhouse.operators.lookup import prepare_lookup
from tillhouse.operators.minhash import find_similar_sets
from tillhouse.operators.ordered import value_at_percentile, with_preceding_sums
from tillhouse.session import materialize, repartition_for_fanout

PRICE_FACTOR = 20
NAME_SIMILARITY = 0.8


def find_missing_customers(
    sales: DataFrame, customers: DataFrame, updates: DataFrame
) -> DataFrame:
    """Find customers with sales but no master record, flagging those present in a later update."""
    updated_ids = updates.select(
        "customer_id", F.lit(True).alias("delivered_later")
    ).distinct()
    return (
        absent_from(sales, customers, ["customer_id"])
        .groupBy("customer_id")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            revenue().alias("revenue"),
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
        )
        .join(updated_ids, "customer_id", "left")
        .fillna({"delivered_later": False})
    )


def find_supplier_conflicts(products: DataFrame) -> DataFrame:
    """Find supplier (id, name) pairs where the id has several names or the name several ids."""
    key_cols = ["supplier_id", "supplier_name"]
    pairs = (
        products.dropna(subset=key_cols)
        .groupBy(*key_cols)
        .agg(F.count("*").alias("product_count"))
    )
    count_col_by_key = {"supplier_id": "names_for_id", "supplier_name": "ids_for_name"}
    pairs_with_counts = pairs
    for key_col, count_col in count_col_by_key.items():
        duplicate_keys = (
            pairs.groupBy(key_col)
            .agg(F.count("*").alias(count_col))
            .filter(F.col(count_col) > 1)
        )
        pairs_with_counts = pairs_with_counts.join(
            prepare_lookup(duplicate_keys), key_col, "left"
        )
    count_cols = list(count_col_by_key.values())
    conflicts = pairs_with_counts.dropna("all", subset=count_cols)
    return conflicts.fillna(1, count_cols).select(
        *key_cols, *count_cols, "product_count"
    )


def group_suppliers_by_name(products: DataFrame) -> DataFrame:
    """Group supplier ids into connected components linked by shared names.

    Each id gets an edge to the minimum id for each of its names rather than to every other id, so
    the edge count is linear in the number of ids that share a name.
    """
    suppliers = materialize(
        products.filter(F.col("supplier_id").isNotNull())
        .select("supplier_id", normalize_name("supplier_name").alias("name"))
        .distinct()
    )
    named_suppliers = suppliers.filter(F.col("name") != "")
    min_ids = prepare_lookup(
        named_suppliers.groupBy("name").agg(F.min("supplier_id").alias("first"))
    )
    edges = named_suppliers.join(min_ids, "name").select(
        "first", F.col("supplier_id").alias("second")
    )
    return connected_groups(suppliers.select("supplier_id").distinct(), edges)


def find_price_outliers(products: DataFrame, factor: float = PRICE_FACTOR) -> DataFrame:
    """Find products priced at zero or less, or above ``factor`` times their store's median price.

    The median is exact and computed over the store's positive prices.
    """
    price = F.col("product_price")
    priced_products = products.dropna(subset=["product_price", "store_id"])
    positive_prices = priced_products.filter(price > 0)
    histogram = positive_prices.groupBy("store_id", price).count()
    cumulative_count = F.col("cheaper") + F.col("count")
    store_counts = prepare_lookup(
        positive_prices.groupBy("store_id").agg(F.count("*").alias("total"))
    )
    medians = prepare_lookup(
        with_preceding_sums(
            histogram, {"cheaper": F.col("count")}, [price], ["store_id"]
        )
        .join(store_counts, "store_id")
        .groupBy("store_id")
        .agg(
            value_at_percentile(
                "product_price", cumulative_count, F.col("total"), 50
            ).alias("store_median")
        )
    )
    is_too_high = price > F.col("store_median") * Decimal(str(factor))
    reason = F.when(price <= 0, "not_positive").when(is_too_high, "too_high")
    return (
        priced_products.join(medians, "store_id", "left")
        .select("product_id", "store_id", price, "store_median", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def find_near_duplicate_products(
    products: DataFrame, min_similarity: float = NAME_SIMILARITY
) -> DataFrame:
    """Find product pairs whose names have a trigram similarity of at least ``min_similarity``."""
    names = products.select("product_id", normalize_name("product_name").alias("name"))
    eligible_names = repartition_for_fanout(
        names.filter(F.length("name") >= 3), "product_id"
    )
    trigram_sets = eligible_names.withColumn("trigrams", trigrams("name"))
    pairs = find_similar_sets(trigram_sets, "product_id", "trigrams", min_similarity)
    return pairs.withColumnsRenamed({"first": "product1", "second": "product2"})
