"""Handle missing and malformed numbers. The library always represents missing values as null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stricter than Spark's cast, which also accepts invalid readings such as '1d', '0x1p3' and 'NaN'.
_DECIMAL_PATTERN = (
    r"\A *+[+-]?+([0-9]++\.?+[0-9]*+|\.[0-9]++)([eE][+-]?+[0-9]++)?+ *+\z"
)


def is_finite(value: Column) -> Column:
    """Return true for finite numbers and false for null, NaN and infinite values."""
    return F.coalesce(_is_finite(value), F.lit(False))


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return F.when(_is_finite(value), value)


def parse_number(text: Column) -> Column:
    """Parse a finite ASCII decimal, ignoring surrounding spaces. Return null for other input."""
    return F.when(text.rlike(_DECIMAL_PATTERN), finite(text.try_cast("double")))


def round_for_comparison(value: Column, decimals: int = 6) -> Column:
    """Round off floating-point noise from summation order before ranking or thresholding."""
    return F.round(value, decimals)


def _is_finite(value: Column) -> Column:
    # Spark orders NaN above infinity, so one comparison excludes both.
    return F.abs(value) < math.inf
