"""Numeric column expressions for amounts and rates."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stricter than Spark's cast, which also accepts padding, "NaN", "Infinity", "1d" and hex floats.
_DECIMAL_NUMBER = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def parse_finite_double(text: Column) -> Column:
    """Parse a string as a double; null unless the entire string is a finite decimal number."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_NUMBER) & (F.abs(number) < float("inf")), number)


def integer_divide(dividend: Column, divisor: Column | int | timedelta) -> Column:
    """Divide integers or intervals using exact arithmetic, discarding the remainder."""
    return F.call_function("div", dividend, F.lit(divisor))


def rounded_percent(count: Column, total: Column, decimals: int) -> Column:
    """Compute ``100 * count / total`` for two integer counts, rounded half up.

    Integer arithmetic avoids floating-point error at exact halves: 23 of 80 is 28.75
    percent and must round to 28.8, but ``23 / 80 * 100`` is 28.749999999999996.
    """
    scale = 10**decimals
    return integer_divide(count * (200 * scale) + total, total * 2) / scale


def magnitude_bucket(value: Column) -> Column:
    """Map values to order-preserving log-scale buckets about 3 percent wide; null maps to 0."""
    bucket = (F.signum(value) * F.floor(F.log1p(F.abs(value)) * 32)).cast("int")
    return F.coalesce(bucket, F.lit(0))
