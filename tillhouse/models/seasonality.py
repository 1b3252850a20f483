"""Weekly and yearly seasonality across the whole business."""

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.models.storage import round_parameters

DAYS_PER_WEEK = 7
MONTHS_PER_YEAR = 12


class Seasonality:
    """Seasonal factors for each weekday and month, relative to the average day.

    Factors are estimated from the ``fact_count`` and ``sales_date`` of ``daily_sales_df``. Counts
    are used instead of revenue so that one mispriced product cannot distort them. Each factor is
    smoothed towards 1 with one pseudo-observation, which keeps it positive when data is sparse.
    """

    def __init__(self, daily_sales_df: DataFrame):
        # Collects at most 84 rows: one per weekday and month.
        self._cells = (
            daily_sales_df.groupBy(
                F.dayofweek("sales_date").alias("weekday"),
                F.month("sales_date").alias("month"),
            )
            .agg(
                F.sum("fact_count").alias("facts"),
                F.count_distinct("sales_date").alias("days"),
            )
            .collect()
        )
        self.weekdays = self._factors("weekday", DAYS_PER_WEEK)
        self.months = self._factors("month", MONTHS_PER_YEAR)

    def of_weekday(self, weekday: Column) -> Column:
        return F.element_at(F.lit(self.weekdays), weekday)

    def of_month(self, month: Column) -> Column:
        return F.element_at(F.lit(self.months), month)

    def of_date(self, date_col: str) -> Column:
        return self.of_weekday(F.dayofweek(date_col)) * self.of_month(F.month(date_col))

    def _factors(self, period_col: str, num_periods: int) -> list[float]:
        fact_counts, day_counts = Counter(), Counter()
        for row in self._cells:
            fact_counts[row[period_col]] += row.facts
            day_counts[row[period_col]] += row.days
        daily_mean = fact_counts.total() / day_counts.total() if day_counts else 1
        return round_parameters(
            (fact_counts[n] / daily_mean + 1) / (day_counts[n] + 1)
            for n in range(1, num_periods + 1)
        )
