"""Exact decimal arithmetic for money and rates.

``avg`` computes in doubles and misrounds ties (480.09 / 160 must give 3.000563), and plain
decimal division followed by ``round`` causes double rounding. Every reported mean therefore
uses :func:`rounded_ratio`.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def to_wide_decimal(amount: Column | str) -> Column:
    """Cast an integer amount to decimal, as multi-day sums and products can overflow ``bigint``."""
    return as_column(amount).cast("decimal(20,0)")


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, precision: int, scale: int
) -> Column:
    """Return the quotient as ``decimal(precision, scale)``, or null if the divisor is 0.

    Ties round away from zero. The quotient is first truncated to ``scale + 1`` decimal places,
    so only the extra digit determines the rounding direction.
    """
    scaled_numerator = as_column(numerator) * F.lit(Decimal(10 ** (scale + 1)))
    divisor = as_column(denominator)
    quotient = F.try_divide(
        scaled_numerator - F.try_mod(scaled_numerator, divisor), divisor
    )
    truncated = quotient.cast(f"decimal({precision + 1},0)") * F.lit(
        Decimal(1).scaleb(-scale - 1)
    )
    return truncated.cast(f"decimal({precision},{scale})")


def exact_mean(values: Column | str, precision: int = 12, scale: int = 6) -> Column:
    """Aggregate the non-null values into an unweighted mean."""
    return rounded_ratio(F.sum(values), F.count(values), precision, scale)


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def total(values: Column | str, where: Column | None = None) -> Column:
    """Sum the values in rows matching ``where``, returning 0 if there are none."""
    return zero_if_null(
        F.sum(values if where is None else F.when(where, as_column(values)))
    )


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if ``denominator`` is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def display_rate(rate: Column | str) -> Column:
    """Round a rate to two decimal places for display."""
    return as_column(rate).cast("decimal(8,2)")


def ftp_margin(
    ftp_rate: Column | str, customer_rate: Column | str, scale: int
) -> Column:
    """Return the transfer-pricing rate minus the customer rate, for either book.

    Each rate is rounded before the subtraction so that the three reported values reconcile.
    """
    decimal_type = f"decimal({scale + 6},{scale})"
    margin = as_column(ftp_rate).cast(decimal_type) - as_column(customer_rate).cast(
        decimal_type
    )
    return margin.cast(decimal_type)
