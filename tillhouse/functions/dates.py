"""Retail calendar and date column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days of the week are numbered Sunday (1) to Saturday (7). Unlisted months default to winter.
WEEKEND_DAYS = (1, 7)
SEASON_MONTHS = {"Spring": (3, 4, 5), "Summer": (6, 7, 8), "Fall": (9, 10, 11)}

# A sale counts as late when it arrives more than this many days after its order date.
GRACE_DAYS = 7

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def day_type(date: Column | str) -> Column:
    """Return ``Weekend`` for Saturday and Sunday, otherwise ``Weekday`` (including null dates)."""
    return F.when(F.dayofweek(date).isin(*WEEKEND_DAYS), "Weekend").otherwise("Weekday")


def season(date: Column | str) -> Column:
    """Return the season for the date's month. Null dates map to ``Winter``."""
    cases = [
        F.when(F.month(date).isin(*months), name)
        for name, months in SEASON_MONTHS.items()
    ]
    return F.coalesce(*cases, F.lit("Winter"))


def half_year(date: Column | str) -> Column:
    """Return ``H1`` for January to June, otherwise ``H2`` (including null dates)."""
    return F.when(F.quarter(date) <= 2, "H1").otherwise("H2")


def calendar_attributes(date: Column | str) -> list[Column]:
    """Return the date attributes that reports group by, as aliased columns."""
    return [
        F.year(date).alias("year"),
        F.quarter(date).alias("quarter"),
        F.month(date).alias("month"),
        F.dayofweek(date).alias("day_of_week"),
        day_type(date).alias("day_type"),
        season(date).alias("season"),
        half_year(date).alias("half_year"),
    ]


def month_index(date: Column | str) -> Column:
    """Return a sequential month number for computing month differences across years."""
    return F.year(date) * 12 + F.month(date)


def date_key(date: Column | str) -> Column:
    """Return the date as an integer key in yyyymmdd format."""
    return F.year(date) * 10_000 + F.month(date) * 100 + F.dayofmonth(date)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def arrival_delay_days() -> Column:
    """Return the days from ``order_date`` to the UTC date of ``received_at``; negative if early."""
    return F.datediff(utc_date("received_at"), "order_date")
