"""Strict numeric parsing and rounding.

Spark's casts also accept ``NaN``, ``1d``, hexadecimal floats and surrounding tabs, so input is
validated with a regex first. All conversions return null on invalid input instead of raising.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, substring_index, try_divide, when

_NUMERIC_TEXT = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_INTEGER_TEXT = r"^ *+[+-]?[0-9]++ *+\z"
_WHOLE_NUMBER_TEXT = r"^ *+[+-]?[0-9]++(?:\.0)? *+\z"


def finite_or_null(number: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return when(F.abs(number) < float("inf"), number)


def parse_double(text: Column) -> Column:
    """Parse decimal text as a finite double, allowing a sign, exponent and surrounding spaces."""
    return when(text.rlike(_NUMERIC_TEXT), finite_or_null(text.try_cast("double")))


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse digits as an integer of ``data_type``, allowing a sign and surrounding spaces."""
    return when(text.rlike(_INTEGER_TEXT), text.try_cast(data_type))


def parse_whole_number(text: Column, data_type: str) -> Column:
    """Like ``parse_integer``, but also accept ``3.0``, as found in exports of nullable columns."""
    digits = substring_index(text, ".", 1)
    return when(text.rlike(_WHOLE_NUMBER_TEXT), digits.try_cast(data_type))


def round_half_even(number: Column, decimals: int) -> Column:
    """Scale, round to the nearest integer with ties to even, and scale back, as NumPy does."""
    scale = float(10**decimals)
    return rint(number * scale) / scale


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either value is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))
