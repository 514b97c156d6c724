"""Exact decimal arithmetic for monetary amounts. Results are rounded once, half away from zero (HALF_UP)."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_AMOUNT = "decimal(14,2)"
TOTAL_AMOUNT = "decimal(18,2)"
EXACT_AMOUNT = "decimal(28,4)"


def raw_line_net() -> Column:
    """Return the unrounded net amount of a raw sales line."""
    return F.col("qty") * F.col("unit_price") - F.col("discount")


def line_net() -> Column:
    """Return the unrounded net amount of a staged sales line."""
    return F.col("quantity") * F.col("unit_price") - F.col("discount_amount")


def line_amount(amount: Column) -> Column:
    """Round an amount to cents. Overflow (over 12 integer digits) yields null, which the fact table checks report."""
    return amount.try_cast(LINE_AMOUNT)


def total(amount: Column | str) -> Column:
    """Sum the amounts, returning null if there are none."""
    return F.sum(amount).cast(TOTAL_AMOUNT)


def coalesce_zero(amount: Column | str, data_type: str = TOTAL_AMOUNT) -> Column:
    """Replace null with 0 and cast to the given type."""
    return F.coalesce(amount, F.lit(0)).cast(data_type)


def rounded_ratio(
    numerator: Column, denominator: Column, scale: int, precision: int = 18
) -> Column:
    """Return the ratio of two exact numbers as a decimal, or null if the denominator is 0.

    Decimal division rounds its result, so double rounding could round up a value just below the midpoint.
    Truncating the quotient to ``scale + 1`` decimal places avoids this.
    """
    truncated = F.call_function(
        "div", numerator * 10 ** (scale + 1), F.nullif(denominator, F.lit(0))
    )
    return (truncated * F.lit(Decimal(1).scaleb(-scale - 1))).cast(
        f"decimal({precision},{scale})"
    )


def float_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded ratio as a double, or null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
