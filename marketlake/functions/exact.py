"""Exact money arithmetic and rounding.

A sum of doubles depends on task completion order, so a mean on a half-cent boundary can round
differently between runs. To keep results deterministic, amounts are summed as integer cents and
quotients are rounded half away from zero using integer division. Doubles appear only in results.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions import ColumnOrName, as_column


def cents(value: ColumnOrName) -> Column:
    """Convert a monetary amount to integer cents."""
    return F.rint(as_column(value) * 100).cast("bigint")


def amount(total_cents: ColumnOrName) -> Column:
    """Convert integer cents to a monetary amount."""
    return as_column(total_cents).cast("double") / 100


def wide(value: ColumnOrName) -> Column:
    """Cast an integer to ``decimal(38,0)`` for multiplications that could overflow 64 bits."""
    return as_column(value).cast("decimal(38,0)")


def integer_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two integers and discard the remainder. Unlike ``/``, this does not convert to double."""
    return F.call_function("div", as_column(numerator), as_column(denominator))


def rounded_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two integers and round to the nearest integer. Return null if the denominator is 0."""
    dividend = as_column(numerator)
    divisor = as_column(denominator)
    rounding_offset = F.when(dividend < 0, -1).otherwise(1) * F.abs(divisor)
    return F.when(
        divisor != 0, integer_divide(dividend * 2 + rounding_offset, divisor * 2)
    )


def ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, digits: int = 2
) -> Column:
    """Divide two integers and round to ``digits`` decimal places. Return null if the denominator is 0."""
    return rounded_divide(wide(numerator) * 10**digits, wide(denominator)) / 10**digits


def percent(part: ColumnOrName, total: ColumnOrName, digits: int = 2) -> Column:
    """Return one integer as a percentage of another to ``digits`` decimal places, or null if ``total`` is 0."""
    return ratio(wide(part) * 100, total, digits)


def mean_amount(total_cents: ColumnOrName, count: ColumnOrName) -> Column:
    """Divide a total in cents by a count and return a monetary amount rounded to the nearest cent."""
    return amount(rounded_divide(total_cents, count))


def exact_mean(value: ColumnOrName, digits: int = 2) -> Column:
    """Aggregate an integer column to its mean, rounded to ``digits`` decimal places and ignoring nulls."""
    return ratio(F.sum(value), F.count(value), digits)
