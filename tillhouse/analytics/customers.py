"""Customer analytics: RFM scoring and cohort retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_index
from tillhouse.functions.money import revenue
from tillhouse.operators.lookup import prepare_lookup
from tillhouse.operators.ordered import with_preceding_sums
from tillhouse.schemas import REVENUE
from tillhouse.session import materialize

SCORE_LEVELS = 5


def build_customer_profiles(sales: DataFrame) -> DataFrame:
    """Return recency, order count and revenue per customer, as of the latest date in ``sales``."""
    totals = materialize(
        sales.groupBy("customer_id").agg(
            F.max("order_date").alias("last_date"),
            F.count_distinct("order_id").alias("order_count"),
            revenue().alias("revenue"),
        )
    )
    (as_of_date,) = totals.agg(F.max("last_date")).first()
    recency = F.datediff(F.lit(as_of_date), "last_date")
    return totals.select(
        "customer_id", recency.alias("recency_days"), "order_count", "revenue"
    )


def compute_rfm_scores(sales: DataFrame) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM).

    Scores are based on the exact number of customers who rank strictly lower. The count runs over
    each metric's distinct values, so ties get the same score and do not cause data skew.
    """
    profiles = build_customer_profiles(sales)
    metrics = {
        "recency_score": (-F.col("recency_days")).cast(REVENUE),
        "frequency_score": F.col("order_count").cast(REVENUE),
        "spend_score": F.col("revenue"),
    }
    histograms = (
        profiles.withColumns(metrics)
        .unpivot([], list(metrics), "measure", "merit")
        .groupBy("measure", "merit")
        .count()
    )
    level = F.call_function(
        "div", F.col("worse") * SCORE_LEVELS, F.lit(profiles.count())
    )
    score_lookup = prepare_lookup(
        with_preceding_sums(
            histograms, {"worse": F.col("count")}, ["merit"], ["measure"]
        ).select("measure", "merit", (level + 1).cast("int").alias("score"))
    )
    scored_profiles = profiles
    for name, metric in metrics.items():
        scored_profiles = (
            scored_profiles.withColumn("merit", metric)
            .join(score_lookup.filter(F.col("measure") == name), "merit")
            .select(*scored_profiles.columns, F.col("score").alias(name))
        )
    return scored_profiles


def retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for each first-purchase-month cohort."""
    cohort_window = Window.partitionBy("cohort_month")
    months_since = month_index("month") - month_index("cohort_month")
    return (
        sales.groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
        .agg(revenue().alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            F.count("*").alias("active_customers"), revenue("revenue").alias("revenue")
        )
        .withColumn("cohort_size", F.max("active_customers").over(cohort_window))
        .select(
            "cohort_month",
            "months_since",
            "active_customers",
            "cohort_size",
            (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
            "revenue",
        )
    )
