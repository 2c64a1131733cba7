"""Exact monetary arithmetic. Amounts use decimal types from parsing through to reporting."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillhouse.schemas import MONEY, TOTAL

_NUMBER = r"\A\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++))(?:[eE]([+-]?[0-9]++))?\s*+\z"


def parse_price(text: Column) -> Column:
    """Parse a price string as ``decimal(10,2)``, or return null if it is invalid or overflows.

    Dollar signs in any position and surrounding whitespace are ignored. Thousands separators,
    other currencies, ``NaN`` and ``Infinity`` are invalid. Half cents round away from zero.
    """
    stripped = F.replace(text, F.lit("$"), F.lit(""))
    mantissa = F.regexp_extract(stripped, _NUMBER, 1)
    exponent = F.regexp_extract(stripped, _NUMBER, 2)
    # Beyond this exponent limit, a value either overflows or rounds to zero. Clamping prevents
    # input like 1e-999999999 from being expanded digit by digit.
    limit = F.length(mantissa) + MONEY.precision
    clamped_exponent = F.greatest(F.least(exponent.cast("double"), limit), -limit).cast(
        "long"
    )
    number = (
        F.when(mantissa == "", None)
        .when((exponent == "") | ~mantissa.rlike("[1-9]"), mantissa)
        .otherwise(F.concat(mantissa, F.lit("e"), clamped_exponent.cast("string")))
    )
    return number.try_cast(MONEY)


def parse_price_or_zero(text: Column) -> Column:
    """Parse a price string for the warehouse load, defaulting to 0.00 if parsing fails."""
    return coalesce_to_zero(parse_price(text), MONEY)


def coalesce_to_zero(amount: Column | str, data_type: DecimalType = TOTAL) -> Column:
    """Cast the amount to ``data_type``, replacing null with 0.00."""
    return F.coalesce(amount, F.lit(0)).cast(data_type)


def total(amount: Column | str, data_type: DecimalType = TOTAL) -> Column:
    """Return the aggregate sum as ``data_type``, or 0.00 if there are no non-null values."""
    return coalesce_to_zero(F.sum(amount), data_type)


def sale_amount(quantity: Column, price: Column) -> Column:
    """Return quantity times price in a type wide enough for any quantity. A null quantity is 0."""
    return (F.coalesce(quantity, F.lit(0)) * price).cast(TOTAL)


def fits_fact_decimal(amount: Column) -> Column:
    """Return whether the sale amount fits in the fact table's ``decimal(10,2)`` column."""
    return F.abs(amount) < 10 ** (MONEY.precision - MONEY.scale)


def to_exact_fraction(number: float | str) -> Fraction:
    """Convert a number to an exact fraction: 0.8 becomes 4/5, not the nearest binary float."""
    return Fraction(str(number))


def mean_amount(total_amount: Column, count: Column, precision: int = 14) -> Column:
    """Return the mean to six decimals. Spark's ``avg`` uses doubles for low-precision decimals."""
    return F.try_divide(total_amount.cast(TOTAL), count).cast(DecimalType(precision, 6))


def exceeds_mean(
    amount: Column, factor: float | str, total_amount: Column, count: Column
) -> Column:
    """Return whether ``amount > factor * total_amount / count``.

    Cross-multiplication avoids rounding the mean, which could misclassify an amount exactly on
    the threshold.
    """
    ratio = to_exact_fraction(factor)
    return amount * count * ratio.denominator > total_amount * ratio.numerator


def share(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if ``denominator`` is null or 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
