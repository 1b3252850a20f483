"""Exact arithmetic on amounts and ratios."""

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schemas import REVENUE, SALE

MAX_DENOMINATOR = 10**9


def total_sale() -> Column:
    """Return the order line total: quantity times unit price, excluding tax and discounts.

    The result is exact for any quantity and price, so its precision exceeds the stored type's.
    """
    return F.col("quantity") * F.col("product_price")


def cast_to_total_sale_type(amount: Column) -> Column:
    """Cast an amount to the stored ``total_sale`` type; null if it exceeds 16 integer digits."""
    return amount.try_cast(SALE)


def fits_total_sale_type() -> Column:
    """Check whether the order line total fits the stored ``total_sale`` type."""
    return cast_to_total_sale_type(total_sale()).isNotNull()


def rounded_quotient(dividend: Column, divisor: Column) -> Column:
    """Divide and round to two decimal places, half away from zero; null if the divisor is zero.

    Decimal division loses precision and could round up a value just below the midpoint, so the
    remainder is subtracted before dividing.
    """
    numerator = F.abs(dividend) * 200 + F.abs(divisor)
    denominator = F.abs(divisor) * 2
    hundredths = F.try_divide(
        numerator - F.try_mod(numerator, denominator), denominator
    )
    magnitude = (hundredths * F.lit(Decimal("0.01"))).cast(REVENUE)
    return F.when((dividend < 0) != (divisor < 0), -magnitude).otherwise(magnitude)


def revenue(amount: Column | str = "total_sale") -> Column:
    """Sum an amount over a group and cast it to the revenue type."""
    return F.sum(amount).cast(REVENUE)


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null amount with zero and cast to the revenue type."""
    return F.coalesce(amount, F.lit(0)).cast(REVENUE)


def percent(part: Column, total: Column) -> Column:
    """Return ``part / total`` as a percentage to two places; null if ``total`` is null or zero."""
    return rounded_quotient(part * 100, total)


def growth_rate(current: Column, previous: Column) -> Column:
    """Return the percentage change from ``previous`` to ``current``."""
    return percent(current - previous, previous)


def above_average(value: Column, total: Column, count: Column, factor: float) -> Column:
    """Check ``value > factor * total / count``, cross-multiplying to avoid division."""
    numerator, denominator = as_ratio(factor)
    return value * count * denominator > total * numerator


def reaches_share(part: Column, total: Column, share: float) -> Column:
    """Check ``part >= share * total``, cross-multiplying to avoid division."""
    numerator, denominator = as_ratio(share)
    return part * denominator >= total * numerator


def as_ratio(number: float) -> tuple[Column, Column]:
    """Approximate a float as a fraction, such as 3/10 or 1/3, returned as two long literals."""
    ratio = Fraction(number).limit_denominator(MAX_DENOMINATOR)
    return F.lit(ratio.numerator).cast("long"), F.lit(ratio.denominator).cast("long")
