"""Sums, ratios and percentages that keep full precision until the final step."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stipend.schema import TOTAL


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def total(amount: Column | str = "amount") -> Column:
    """Return the exact sum of the amounts, or 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL)


def widen_to_decimal(count: Column | str) -> Column:
    """Cast an integer to decimal so that products of large counts do not overflow."""
    return _to_column(count).cast("decimal(32,0)")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio of two amounts or counts as a double, or null if the denominator is 0.

    Both operands are converted to whole cents first. The division is then the only step that
    rounds, so equal fractions give equal doubles.
    """
    in_cents = [
        (_to_column(operand) * 100).cast("double")
        for operand in (numerator, denominator)
    ]
    return F.try_divide(*in_cents)


def percent(part: Column | str, whole: Column | str) -> Column:
    """Return `part` as an unrounded percentage of `whole`, or null if `whole` is 0."""
    return ratio(_to_column(part) * 100, whole)


def divide_half_up(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two integers and round to the nearest integer, with ties away from zero.

    Returns null unless the denominator is positive. Integer division avoids double rounding: a
    decimal quotient is already rounded, so a value just below a half could be rounded up.
    """
    dividend = widen_to_decimal(numerator)
    divisor = widen_to_decimal(denominator)
    rounding_offset = F.when(dividend < 0, -divisor).otherwise(divisor)
    return F.when(
        divisor > 0, F.call_function("div", dividend * 2 + rounding_offset, divisor * 2)
    )


def rounded_percent(
    part: Column | str, whole: Column | str, precision: int = 18
) -> Column:
    """Return an integer ratio as a percentage rounded to two decimals, or null if `whole` is 0."""
    basis_points = divide_half_up(widen_to_decimal(part) * 10_000, whole)
    return (widen_to_decimal(basis_points) / 100).cast(f"decimal({precision},2)")
