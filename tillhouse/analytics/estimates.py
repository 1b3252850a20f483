"""Sketch- and sample-based analytics that keep shuffles small regardless of input size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import reaches_share, revenue
from tillhouse.session import materialize

# A HyperLogLog sketch with 2 ** 14 registers has a 0.8% standard error and uses at most 16 KB.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

HEAVY_HITTER_MIN_SHARE = 0.005
HASH_BUCKETS = 16_384

SAMPLE_FRACTION = 0.1
SAMPLE_HASH_BUCKETS = 1_000_000_000


def build_monthly_buyer_sketches(sales: DataFrame) -> DataFrame:
    """Return the sales count and a mergeable HyperLogLog sketch of buyers per store and month."""
    return sales.groupBy(
        "store_id", F.trunc("order_date", "month").alias("sales_month")
    ).agg(
        F.count("*").alias("fact_count"),
        F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers"),
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Roll up monthly sketches to estimate distinct buyers per store-month, store and overall."""
    return sketches.rollup("store_id", "sales_month").agg(
        F.sum("fact_count").alias("fact_count"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_customers"),
    )


def estimate_order_value_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate order value quantiles for each store."""
    quantiles = F.percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_cols = [
        F.col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return (
        sales.groupBy("store_id", "order_id")
        .agg(revenue().alias("value"))
        .groupBy("store_id")
        .agg(F.count("*").alias("order_count"), quantiles.alias("quantiles"))
        .select("store_id", "order_count", *quantile_cols)
    )


def find_heavy_hitters(
    df: DataFrame, key_cols: Sequence[str], min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Find the values that occur in at least ``min_share`` of each key column's non-null rows.

    The first pass counts rows per hash bucket. A value can only reach the threshold if its bucket
    does, so the second pass computes exact counts for just those candidates (Fang et al. 1998).
    Each column has at most ``1 / min_share`` heavy buckets, which bounds the broadcast size.
    """
    key_values = (
        df.unpivot([], list(key_cols), "column_name", "key_value")
        .filter(F.col("key_value").isNotNull())
        .withColumn("bucket", F.pmod(F.xxhash64("key_value"), F.lit(HASH_BUCKETS)))
    )
    bucket_counts = materialize(key_values.groupBy("column_name", "bucket").count())
    totals = bucket_counts.groupBy("column_name").agg(
        F.sum("count").alias("total_rows")
    )
    is_heavy = reaches_share(F.col("count"), F.col("total_rows"), min_share)
    heavy_buckets = (
        bucket_counts.join(F.broadcast(totals), "column_name")
        .filter(is_heavy)
        .drop("count")
    )
    return (
        key_values.join(F.broadcast(heavy_buckets), ["column_name", "bucket"])
        .groupBy("column_name", "key_value", "total_rows")
        .count()
        .filter(is_heavy)
        .select(
            "column_name",
            "key_value",
            F.col("count").alias("approx_rows"),
            "total_rows",
        )
    )


def sample_orders(
    sales: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = 0
) -> DataFrame:
    """Return all sales rows for a hash-sampled ``fraction`` of the orders.

    Selection depends only on the order ID and ``seed``, so it is deterministic across runs and
    tables, and the filter is pushed down to the scan.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must be between 0 and 1")
    hash_bucket = F.pmod(
        F.xxhash64("order_id", F.lit(seed)), F.lit(SAMPLE_HASH_BUCKETS)
    )
    return sales.filter(hash_bucket < round(fraction * SAMPLE_HASH_BUCKETS))
