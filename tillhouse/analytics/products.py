"""Product sales analytics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_index
from tillhouse.functions.money import coalesce_zero, reaches_share, revenue
from tillhouse.operators.ordered import (
    top_n_per_group,
    value_at_percentile,
    with_preceding_sums,
)
from tillhouse.operators.overlap import find_overlapping_sets
from tillhouse.operators.periods import flag_spikes
from tillhouse.reports.standard import SPIKE_FACTOR, products_by_day_type
from tillhouse.schemas import REVENUE
from tillhouse.session import materialize

# Assign the first class whose threshold exceeds the total revenue share of higher-ranked products.
ABC_CLASS_THRESHOLDS = {"A": 0.80, "B": 0.95}
DEFAULT_ABC_CLASS = "C"


def get_top_products_per_month(
    sales: DataFrame, year: int, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` product names by revenue for each month and day type in ``year``."""
    group_cols = ["month", "day_type"]
    order_by = [F.desc("total_revenue"), "product_name"]
    top_products = top_n_per_group(
        products_by_day_type(sales, year), group_cols, order_by, top_n
    )
    return top_products.select(*group_cols, "place", "product_name", "total_revenue")


def compute_sale_date_ranges(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return first and last sale dates and sales totals per product, including unsold products."""
    product_stats = (
        sales.groupBy("product_id", "order_date")
        .agg(
            F.count("*").alias("fact_count"),
            F.sum("quantity").alias("units"),
            revenue().alias("revenue"),
        )
        .groupBy("product_id")
        .agg(
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
            F.count("*").alias("sale_days"),
            F.sum("fact_count").alias("fact_count"),
            F.sum("units").alias("units"),
            revenue("revenue").alias("revenue"),
        )
        .withColumn(
            "avg_daily_revenue", F.col("revenue").cast("double") / F.col("sale_days")
        )
    )
    return (
        products.select("product_id")
        .join(product_stats, "product_id", "left")
        .fillna(0, ["sale_days", "fact_count", "units"])
        .withColumn("revenue", coalesce_zero("revenue"))
    )


def compute_return_rates(sales: DataFrame) -> DataFrame:
    """Compute gross sales, returns and return rate per product; standard reports use net sales."""
    quantity = F.col("quantity")
    amount = F.col("total_sale")
    return (
        sales.groupBy("product_id")
        .agg(
            F.sum(F.greatest(quantity, F.lit(0))).alias("units_sold"),
            (-F.sum(F.least(quantity, F.lit(0)))).alias("units_returned"),
            coalesce_zero(revenue(F.when(quantity > 0, amount))).alias("gross_revenue"),
            coalesce_zero(revenue(F.when(quantity < 0, -amount))).alias("refunds"),
        )
        .withColumn("return_rate", F.try_divide("units_returned", "units_sold"))
    )


def assign_abc_classes(sales: DataFrame) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by cumulative revenue share."""
    product_revenue = materialize(
        sales.groupBy("product_id")
        .agg(revenue().alias("revenue"))
        .filter(F.col("revenue") > 0)
    )
    total = product_revenue.agg(revenue("revenue")).scalar()
    revenue_before = F.col("revenue_before")
    class_candidates = [
        F.when(~reaches_share(revenue_before, total, share), name)
        for name, share in ABC_CLASS_THRESHOLDS.items()
    ]
    sum_exprs = {"revenue_before": F.col("revenue"), "products_before": F.lit(1)}
    return with_preceding_sums(
        product_revenue, sum_exprs, [F.desc("revenue"), "product_id"]
    ).select(
        "product_id",
        "revenue",
        (F.col("products_before") + 1).alias("place"),
        (revenue_before + F.col("revenue")).cast(REVENUE).alias("cumulative_revenue"),
        F.coalesce(*class_candidates, F.lit(DEFAULT_ABC_CLASS)).alias("abc_class"),
    )


def find_spike_streaks(
    sales: DataFrame, factor: float = SPIKE_FACTOR, min_days: int = 2
) -> DataFrame:
    """Find runs of consecutive spike days, which suggest a promotion rather than one large order."""
    row_number = F.row_number().over(
        Window.partitionBy("product_id").orderBy("order_date")
    )
    daily_revenue = sales.groupBy("product_id", "order_date").agg(
        revenue().alias("daily_revenue")
    )
    return (
        flag_spikes(daily_revenue, factor)
        .filter("is_spike")
        .withColumn("run", F.unix_date("order_date") - row_number)
        .groupBy("product_id", "run")
        .agg(
            F.min("order_date").alias("start_date"),
            F.max("order_date").alias("end_date"),
            F.count("*").cast("int").alias("streak_days"),
            revenue("daily_revenue").alias("revenue"),
        )
        .filter(F.col("streak_days") >= min_days)
        .drop("run")
    )


def compute_repurchase_intervals(sales: DataFrame) -> DataFrame:
    """Compute the mean and median days between repeat purchases per product, excluding returns."""
    purchase_window = Window.partitionBy("product_id", "customer_id").orderBy(
        "order_date"
    )
    product_window = Window.partitionBy("product_id")
    gap_days, gap_count = F.col("gap"), F.col("gaps")
    histogram = (
        sales.filter(F.col("quantity") > 0)
        .select("product_id", "customer_id", "order_date")
        .distinct()
        .withColumn(
            "gap", F.datediff("order_date", F.lag("order_date").over(purchase_window))
        )
        .withColumn("visit", F.row_number().over(purchase_window))
        .groupBy("product_id", gap_days)
        .agg(
            F.count(gap_days).alias("gaps"),
            F.count_if(F.col("visit") == 1).alias("buyers"),
            F.count_if(F.col("visit") == 2).alias("repeat_buyers"),
        )
        .withColumn("up_to", F.sum(gap_count).over(product_window.orderBy(gap_days)))
        .withColumn("total", F.sum(gap_count).over(product_window))
        .filter(F.col("total") > 0)
    )
    return histogram.groupBy("product_id").agg(
        F.sum("buyers").alias("buyers"),
        F.sum("repeat_buyers").alias("repeat_buyers"),
        F.sum(gap_count).alias("gap_count"),
        (F.sum(gap_days * gap_count) / F.sum(gap_count)).alias("mean_gap"),
        value_at_percentile("gap", F.col("up_to"), F.col("total"), 50).alias(
            "median_gap"
        ),
    )


def fit_revenue_trends(sales: DataFrame, min_months: int = 6) -> DataFrame:
    """Fit a least-squares linear trend to each product's monthly revenue since its first sale.

    Months without sales count as zero and contribute to neither regression sum, so a single
    aggregation is enough, with no need to build the time series. Both sums are exact decimals.
    """
    month = month_index("order_date")
    month_count = F.col("month_count")
    total = F.col("total")
    # 2 * sum(revenue * (month - midpoint of the series))
    moment = F.col("weighted") * 2 - total * (
        F.col("first_month") + F.col("last_month")
    )
    slope = moment.cast("double") * 6 / (F.pow(month_count, 3) - month_count)
    intercept = (
        total.cast("double") / month_count - F.col("slope") * (month_count - 1) / 2
    )
    return (
        sales.groupBy("product_id")
        .agg(
            F.min(month).alias("first_month"),
            F.max(month).alias("last_month"),
            revenue().alias("total"),
            F.sum(F.col("total_sale") * month).alias("weighted"),
        )
        .withColumn("month_count", F.col("last_month") - F.col("first_month") + 1)
        .filter(month_count >= max(min_months, 2))
        .withColumn("slope", slope)
        .select("product_id", month_count, "slope", intercept.alias("intercept"))
        .withColumn(
            "next_month_revenue", F.col("intercept") + F.col("slope") * month_count
        )
    )


def find_similar_products(
    sales: DataFrame, min_similarity: float = 0.3, min_buyers: int = 5
) -> DataFrame:
    """Find product pairs whose buyer sets have a Jaccard similarity of at least ``min_similarity``."""
    product_buyers = materialize(sales.select("product_id", "customer_id").distinct())
    pairs = find_overlapping_sets(
        product_buyers,
        "product_id",
        "customer_id",
        min_similarity=min_similarity,
        min_size=min_buyers,
    )
    shared_buyers = F.col("shared")
    return pairs.select(
        F.col("first").alias("product1"),
        F.col("second").alias("product2"),
        shared_buyers.alias("shared_buyers"),
        (
            shared_buyers / (F.col("first_size") + F.col("second_size") - shared_buyers)
        ).alias("similarity"),
    )
