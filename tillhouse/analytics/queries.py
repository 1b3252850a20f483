"""Analytics queries that read the feed and master tables directly from a data directory.

Queries that write a table save it under ``output_dir``, which defaults to a new subdirectory of
the cluster's shared directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import customers, estimates, products, stores
from tillhouse.functions.money import cast_to_total_sale_type, total_sale
from tillhouse.operators.dedup import absent_from
from tillhouse.operators.enrich import with_customers
from tillhouse.reports.standard import REPORT_YEAR
from tillhouse.schemas import LINE_KEY
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.warehouse import Warehouse


def top_five_products_per_month(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the top five products by revenue per month, split by weekday and weekend."""
    return products.get_top_products_per_month(Dataset(spark, data_dir).sales(), year)


def product_sale_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first and last sale dates and sales totals per product, including unsold products."""
    dataset = Dataset(spark, data_dir)
    return products.compute_sale_date_ranges(dataset.sales(), dataset.products())


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross sales, refunds and unit return rate per product."""
    return products.compute_return_rates(Dataset(spark, data_dir).sales())


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share."""
    return products.assign_abc_classes(Dataset(spark, data_dir).sales())


def spike_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive days on which a product's revenue spiked."""
    return products.find_spike_streaks(Dataset(spark, data_dir).sales())


def repeat_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and median days between repeat purchases per product."""
    return products.compute_repurchase_intervals(Dataset(spark, data_dir).sales())


def product_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each product's monthly revenue to identify growth or decline."""
    return products.fit_revenue_trends(Dataset(spark, data_dir).sales())


def similar_products_by_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar product pairs by the Jaccard similarity of their buyer sets."""
    return products.find_similar_products(Dataset(spark, data_dir).sales())


def store_moving_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per store with rolling 7-day, 28-day and year-to-date totals."""
    return stores.compute_rolling_revenue(Dataset(spark, data_dir).sales())


def store_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's monthly revenue with the same month of the prior year."""
    return stores.compute_year_over_year(Dataset(spark, data_dir).sales())


def store_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each store's yearly revenue change into new, lost, volume and price effects."""
    dataset = Dataset(spark, data_dir)
    stored_facts = dataset.stored_facts()
    new_sales = absent_from(dataset.sales(), stored_facts, LINE_KEY)
    return stores.compute_revenue_bridge(
        stored_facts.unionByName(new_sales, allowMissingColumns=True)
    )


def supplier_share_of_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank suppliers by revenue share within each store and year."""
    return stores.compute_supplier_shares(Dataset(spark, data_dir).sales())


def sales_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a sales cube by store, year, customer gender and day type."""
    dataset = Dataset(spark, data_dir)
    cube = stores.cube(with_customers(dataset.sales(), dataset.customers()))
    return Warehouse(spark, output_dir).publish("sales_cube", cube)


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(Dataset(spark, data_dir).sales())


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention for each first-purchase-month cohort."""
    return customers.retention(Dataset(spark, data_dir).sales())


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly sketches and estimate distinct buyers per store-month, store and overall."""
    sketches = estimates.build_monthly_buyer_sketches(Dataset(spark, data_dir).sales())
    stored_sketches = Warehouse(spark, output_dir).publish("buyer_sketches", sketches)
    return estimates.estimate_distinct_buyers(stored_sketches)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value for each store."""
    dataset = Dataset(spark, data_dir)
    return estimates.estimate_order_value_quantiles(
        dataset.dealt_by(dataset.sales(), "store_id", "order_id")
    )


def approx_heavy_hitters(
    spark: SparkSession, data_dir: str, share: float = estimates.HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Find the most frequent product and customer IDs (heavy hitters) in the feed."""
    feed = Dataset(spark, data_dir).feed()
    return estimates.find_heavy_hitters(feed, ["product_id", "customer_id"], share)


def order_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fraction: float = estimates.SAMPLE_FRACTION,
) -> DataFrame:
    """Write a deterministic sample of orders, including all of their line items."""
    amount = cast_to_total_sale_type(total_sale()).alias("total_sale")
    sample = estimates.sample_orders(Dataset(spark, data_dir).sales(), fraction).select(
        "order_id", "product_id", "order_date", "quantity", "store_id", amount
    )
    return Warehouse(spark, output_dir).publish("order_sample", sample)
