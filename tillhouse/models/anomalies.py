"""Detect anomalies in daily product revenue, adjusting for weekday, seasonality and trend.

The target, ``level``, is ``asinh(revenue / price)``. It behaves like a logarithm for large values
but is also defined for zero revenue and refunds. Each product gets its own ridge regression of the
level on the log seasonal factor (``busyness``) and time. With two features the fit has a closed
form, so all products are fitted in one aggregation. Estimates for products with little history are
shrunk towards the pooled mean and variance of all products.

Zero-sales days are normal for most products, so they are scored against the expected number of
sales.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import revenue
from tillhouse.models.seasonality import Seasonality
from tillhouse.models.storage import PARAMETER_PLACES, round_parameters
from tillhouse.schemas import REVENUE
from tillhouse.session import materialize

THRESHOLD = 3.5
DAYS_PER_YEAR = 365.25

# L2 penalty on both slopes, and the maximum weight of the pooled prior in a product's mean and
# variance, in equivalent days of observations.
RIDGE_PENALTY = 1.0
POOLED_DAYS = 5.0
# Lower bound on the level's standard deviation. Without it, a product that always sells one unit
# would be flagged for selling two.
MIN_SPREAD = 0.25


class DailyRevenueModel:
    """Model of per-product daily revenue and seasonality, learned from days with sales."""

    def __init__(self, sales: DataFrame):
        price = F.max(F.abs("product_price")).cast("double")
        daily_sales = materialize(
            sales.groupBy("product_id", F.col("order_date").alias("sales_date")).agg(
                revenue().alias("daily_revenue"),
                F.count("*").alias("fact_count"),
                F.when(price > 0, price).otherwise(1).alias("price"),
            )
        )
        self._calendar = Seasonality(daily_sales)
        self._days = self._with_inputs(daily_sales).withColumn(
            "level", F.asinh(F.col("daily_revenue").cast("double") / F.col("price"))
        )

    def fit(self) -> DataFrame:
        """Fit the model and return one row of parameters per product with sales."""
        y, c, t = map(F.col, ("level", "busyness", "years"))
        n_days = F.count("*")
        penalty = RIDGE_PENALTY / n_days
        var_c = F.var_pop(c) + penalty
        var_t = F.var_pop(t) + penalty
        cov_ct = F.covar_pop(c, t)
        cov_cy = F.covar_pop(c, y)
        cov_ty = F.covar_pop(t, y)
        calendar_slope = (cov_cy * var_t - cov_ty * cov_ct) / (
            var_c * var_t - cov_ct * cov_ct
        )
        trend = (cov_ty * var_c - cov_cy * cov_ct) / (var_c * var_t - cov_ct * cov_ct)
        explained_var = (
            calendar_slope * cov_cy
            + trend * cov_ty
            + penalty * (calendar_slope**2 + trend**2)
        )
        first_date = F.min("sales_date")
        last_date = F.max("sales_date")
        parameters = {
            "mean_level": F.avg(y),
            "mean_busyness": F.avg(c),
            "mean_years": F.avg(t),
            "calendar_slope": calendar_slope,
            "trend": trend,
            "squared_error": n_days * (F.var_pop(y) - explained_var),
            "unit": F.avg("price"),
            "sales_per_day": F.sum("fact_count")
            / (F.datediff(last_date, first_date) + 1),
        }
        product_params = materialize(
            self._days.groupBy("product_id").agg(
                n_days.alias("days"),
                first_date.alias("first_date"),
                last_date.alias("last_date"),
                *(
                    F.round(parameters[name], PARAMETER_PLACES).alias(name)
                    for name in parameters
                ),
            )
        )
        within_var = F.try_divide(F.sum("squared_error"), F.sum(F.col("days") - 1))
        pooled_stats = product_params.agg(
            F.avg("mean_level"), F.var_pop("mean_level"), within_var
        ).first()
        mean, between_var, within_var = round_parameters(
            value or 0.0 for value in pooled_stats
        )
        # The higher the between-product variance, the less weight the pooled mean gets.
        prior_weight = min(
            POOLED_DAYS,
            max(within_var, MIN_SPREAD**2) / max(between_var, MIN_SPREAD**2),
        )
        pooled_params = {
            "pooled_level": mean,
            "pooled_variance": within_var,
            "pooled_days": prior_weight,
        }
        return product_params.withColumns(
            {name: F.lit(value) for name, value in pooled_params.items()}
        )

    def scored(self, model: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the product-days whose absolute ``anomaly_score`` is at least ``threshold``.

        A threshold of 0 returns every day from each product's first sale to its last.
        """
        score = F.col("anomaly_score")
        return (
            self._selling_days(model)
            .unionByName(self._idle_days(model, threshold), allowMissingColumns=True)
            .filter(F.abs(score) >= threshold)
            .select(
                "product_id",
                F.col("sales_date").alias("order_date"),
                "daily_revenue",
                (F.sinh("expected") * F.col("unit")).alias("expected_revenue"),
                score,
                F.when(score > 0, "high").otherwise("low").alias("direction"),
            )
        )

    def _selling_days(self, model: DataFrame) -> DataFrame:
        """Compute z-scores for days with sales, using a leave-one-out mean and variance."""
        n_days = F.col("days")
        prior_weight = F.col("pooled_days")
        residual = F.col("level") - _fitted_level()
        effective_n = n_days - 1 + prior_weight
        mean_shift = (
            prior_weight * (F.col("pooled_level") - F.col("mean_level")) - residual
        ) / effective_n
        held_out_sse = residual**2 * n_days / F.greatest(n_days - 1, F.lit(1))
        remaining_sse = F.greatest(F.col("squared_error") - held_out_sse, F.lit(0))
        prior_sse = POOLED_DAYS * F.col("pooled_variance")
        variance = (remaining_sse + prior_sse) / (n_days - 1 + POOLED_DAYS)
        stddev = F.sqrt(
            F.greatest(variance, F.lit(MIN_SPREAD**2)) * (1 + 1 / effective_n)
        )
        return self._days.join(model, "product_id").withColumns(
            {
                "expected": _fitted_level() + mean_shift,
                "anomaly_score": (residual - mean_shift) / stddev,
            }
        )

    def _idle_days(self, model: DataFrame, threshold: float) -> DataFrame:
        """Score zero-sales days by their Poisson deviance residual.

        Products whose scores cannot reach ``threshold`` are skipped.
        """
        years = F.datediff("last_date", "first_date") / DAYS_PER_YEAR
        max_seasonal_factor = max(self._calendar.weekdays) * max(self._calendar.months)
        max_expected_sales = (
            F.col("sales_per_day") * max_seasonal_factor * F.exp(F.abs("trend") * years)
        )
        date_spine = model.filter(2 * max_expected_sales >= threshold**2).withColumn(
            "sales_date", F.explode(F.sequence("first_date", "last_date"))
        )
        zero_sales_days = date_spine.join(
            self._days, ["product_id", "sales_date"], "left_anti"
        )
        trend_effect = F.col("trend") * (F.col("years") - F.col("mean_years"))
        expected_sales = F.col("sales_per_day") * F.exp(
            F.col("busyness") + trend_effect
        )
        return self._with_inputs(zero_sales_days).withColumns(
            {
                "daily_revenue": F.lit(0).cast(REVENUE),
                "expected": _fitted_level(),
                "anomaly_score": -F.sqrt(2 * expected_sales),
            }
        )

    def _with_inputs(self, df: DataFrame) -> DataFrame:
        log_seasonal_factor = F.log(self._calendar.of_date("sales_date"))
        years = F.unix_date("sales_date") / DAYS_PER_YEAR
        return df.withColumns({"busyness": log_seasonal_factor, "years": years})


def _fitted_level() -> Column:
    return F.expr(
        "mean_level + calendar_slope * (busyness - mean_busyness) + trend * (years - mean_years)"
    )
