"""Monetary expressions. Amounts are decimals so sums and one-cent comparisons are exact. Only ratios are doubles."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, try_divide, when

CENT = Decimal("0.01")
TOTAL_TYPE = "decimal(38,2)"

# Rate differences below this tolerance are treated as floating-point noise.
RATE_EPSILON = 1e-12


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def amount(value: Column | str) -> Column:
    """Cast an amount to the decimal type used in reports, replacing null with 0."""
    return zero_if_null(value).cast(TOTAL_TYPE)


def total(value: Column | str) -> Column:
    """Sum an amount over a group, returning 0 if there are no rows."""
    return amount(F.sum(value))


def round_to_cents(value: Column) -> Column:
    """Round an exact amount to cents, with ties rounded away from zero."""
    return F.round(value, 2).cast(TOTAL_TYPE)


def prorate(value: Column, numerator: Column, denominator: Column) -> Column:
    """Return ``value * numerator / denominator`` rounded to cents, with ties rounded away from zero.

    Requires ``numerator >= 0`` and ``denominator > 0``. Uses integer division because dividing high-precision
    decimals would first round the result to six decimal places.
    """
    value, numerator, denominator = (
        (operand * 100).cast("decimal(38,0)")
        for operand in (value, numerator, denominator)
    )
    cents = call_function(
        "div", 2 * F.abs(value) * numerator + denominator, 2 * denominator
    )
    return when(value < 0, -cents).otherwise(cents) * lit(CENT)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null when the denominator is zero."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def zero_if_negligible(rate: Column | str) -> Column:
    return when(F.abs(rate) < RATE_EPSILON, 0.0).otherwise(_to_column(rate))


def line_net_amount() -> Column:
    """Compute the pre-tax net amount of an order line, treating null inputs as 0."""
    return (
        zero_if_null("unit_price") * zero_if_null("quantity")
        - zero_if_null("discount_amount")
    ).cast(TOTAL_TYPE)
