"""Store performance over time and by supplier and customer segment."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import day_type
from tillhouse.functions.money import (
    growth_rate,
    coalesce_zero,
    revenue,
    rounded_quotient,
)
from tillhouse.operators.lookup import prepare_lookup
from tillhouse.operators.ordered import with_preceding_sums
from tillhouse.operators.periods import previous_period_value
from tillhouse.schemas import REVENUE
from tillhouse.session import materialize

CUBE_DIMENSIONS = ("store_id", "year", "gender", "day_type")


def compute_rolling_revenue(sales: DataFrame) -> DataFrame:
    """Compute revenue and rolling totals for every day from each store's first sale to its last."""
    store_window = Window.partitionBy("store_id").orderBy("sales_date")
    ytd_window = Window.partitionBy("store_id", F.year("sales_date")).orderBy(
        "sales_date"
    )

    def rolling_sum(days: int) -> Column:
        return (
            F.sum("revenue").over(store_window.rowsBetween(1 - days, 0)).cast(REVENUE)
        )

    # Fill date gaps by exploding each sale date into one row per day until the next sale date.
    days_to_next = F.coalesce(
        F.datediff(F.lead("sales_date").over(store_window), "sales_date"), F.lit(1)
    )
    return (
        sales.groupBy("store_id", F.col("order_date").alias("sales_date"))
        .agg(revenue().alias("revenue"))
        .withColumn("days", days_to_next)
        .withColumn("idle", F.explode(F.sequence(F.lit(0), F.col("days") - 1)))
        .select(
            "store_id",
            F.date_add("sales_date", "idle").alias("sales_date"),
            coalesce_zero(F.when(F.col("idle") == 0, F.col("revenue"))).alias(
                "revenue"
            ),
        )
        .withColumns(
            {
                "revenue_7d": rolling_sum(7),
                "revenue_28d": rolling_sum(28),
                "revenue_ytd": F.sum("revenue").over(ytd_window).cast(REVENUE),
            }
        )
    )


def compute_year_over_year(sales: DataFrame) -> DataFrame:
    """Compare each store's monthly revenue with the same month of the prior year."""
    return (
        sales.groupBy(
            "store_id",
            F.year("order_date").alias("year"),
            F.month("order_date").alias("month"),
        )
        .agg(revenue().alias("revenue"))
        .withColumn(
            "previous_revenue",
            previous_period_value("revenue", ["store_id", "month"], "year"),
        )
        .withColumn(
            "growth_rate", growth_rate(F.col("revenue"), F.col("previous_revenue"))
        )
    )


def compute_supplier_shares(sales: DataFrame) -> DataFrame:
    """Compute each supplier's revenue share and rank per store and year. Ties share a rank.

    Large stores use nearly every supplier, so ranks are computed over revenue ranges to avoid the
    skew of one window partition per store.
    """
    group_cols = ["store_id", "year"]
    supplier_revenue = materialize(
        sales.withColumn("year", F.year("order_date"))
        .groupBy(*group_cols, "supplier_id")
        .agg(revenue().alias("revenue"))
    )
    store_totals = prepare_lookup(
        supplier_revenue.groupBy(*group_cols).agg(revenue("revenue").alias("total"))
    )
    tie_counts = supplier_revenue.groupBy(*group_cols, "revenue").count()
    ranks = with_preceding_sums(
        tie_counts, {"ahead": F.col("count")}, [F.desc("revenue")], group_cols
    )
    return (
        supplier_revenue.join(ranks, [*group_cols, "revenue"])
        .join(store_totals, group_cols)
        .select(
            *group_cols,
            "supplier_id",
            "revenue",
            F.try_divide(F.col("revenue").cast("double"), "total").alias("share"),
            (F.col("ahead") + 1).cast("int").alias("place"),
        )
    )


def cube(facts: DataFrame) -> DataFrame:
    """Aggregate revenue, units and exact order counts for every subset of ``CUBE_DIMENSIONS``.

    ``left_out`` is the grouping ID: a bitmask of the rolled-up dimensions, with the first dimension
    as the most significant bit.

    A distinct count under ``cube`` would shuffle every order sixteen times. Nearly all orders have
    a single year, gender and day type, so their counts are additive: each counts once per store it
    appears in, or once across all stores. Only the few mixed orders need the distinct count.
    """
    dimensions = list(CUBE_DIMENSIONS)
    order_subtotals = materialize(
        facts.withColumns(
            {"year": F.year("order_date"), "day_type": day_type("order_date")}
        )
        .groupBy("order_id", *dimensions)
        .agg(revenue().alias("revenue"), F.sum("quantity").alias("units"))
    )
    non_store_dims = F.struct("year", "gender", "day_type")
    orders = order_subtotals.groupBy("order_id").agg(
        (F.min(non_store_dims) != F.max(non_store_dims)).alias("mixed"),
        F.min("store_id").alias("first_store"),
    )
    is_additive = ~F.col("mixed")
    base_aggregates = (
        order_subtotals.join(orders, "order_id")
        .groupBy(
            *dimensions, F.when(~is_additive, F.col("order_id")).alias("mixed_order")
        )
        .agg(
            revenue("revenue").alias("revenue"),
            F.sum("units").alias("units"),
            F.count_if(is_additive).alias("in_store"),
            F.count_if(is_additive & (F.col("store_id") == F.col("first_store"))).alias(
                "in_all"
            ),
        )
    )
    additive_order_count = F.when(
        F.grouping("store_id") == 1, F.sum("in_all")
    ).otherwise(F.sum("in_store"))
    return (
        base_aggregates.cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("left_out"),
            revenue("revenue").alias("revenue"),
            F.sum("units").alias("units"),
            (additive_order_count + F.count_distinct("mixed_order")).alias(
                "order_count"
            ),
        )
        .select("left_out", *dimensions, "revenue", "units", "order_count")
    )


def compute_revenue_bridge(sales: DataFrame) -> DataFrame:
    """Decompose the year-over-year revenue change of each store with sales in both years.

    ``new_effect`` is the revenue from products sold only in the current year, and ``lost_effect``
    subtracts the revenue from those sold only in the prior year. ``volume_effect`` values the other
    products' change in units at their prior-year average price. ``price_effect`` is the residual.
    """
    yearly_totals = (
        sales.filter(F.col("order_date").isNotNull())
        .groupBy("store_id", "product_id", F.year("order_date").alias("year"))
        .agg(F.sum("quantity").alias("units"), revenue().alias("amount"))
    )
    # Emit each year's totals under both that year and the next, then pivot, to avoid a self-join.
    pivot_exprs = [
        F.max(F.when(F.col("age") == year_offset, F.col(name))).alias(prefix + name)
        for year_offset, prefix in enumerate(["", "old_"])
        for name in ("units", "amount")
    ]
    units = F.col("units")
    prior_units = F.col("old_units")
    amount = F.col("amount")
    prior_amount = F.col("old_amount")
    residual = F.expr(
        "revenue - previous_revenue - new_effect - lost_effect - volume_effect"
    )
    volume_effect = rounded_quotient((units - prior_units) * prior_amount, prior_units)
    return (
        yearly_totals.withColumn("age", F.explode(F.lit([0, 1])))
        .groupBy("store_id", "product_id", (F.col("year") + F.col("age")).alias("year"))
        .agg(*pivot_exprs)
        .groupBy("store_id", "year")
        .agg(
            revenue(prior_amount).alias("previous_revenue"),
            revenue(amount).alias("revenue"),
            coalesce_zero(revenue(F.when(prior_amount.isNull(), amount))).alias(
                "new_effect"
            ),
            coalesce_zero(revenue(F.when(amount.isNull(), -prior_amount))).alias(
                "lost_effect"
            ),
            coalesce_zero(revenue(F.when(prior_units > 0, volume_effect))).alias(
                "volume_effect"
            ),
        )
        .dropna(subset=["previous_revenue", "revenue"])
        .withColumn("price_effect", residual.cast(REVENUE))
    )
