"""Integer ratios with exact rounding.

Rounding a floating-point quotient is unreliable at ties (201 / 200 is stored just below 1.005), so
rounding is done in integer arithmetic. A zero or null divisor returns null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, try_divide, try_mod, when

# For sums that would overflow 64 bits, such as revenue times the row count of a large host.
WIDE_INTEGER = "decimal(38,0)"


def _divide_half_up(numerator: Column, divisor: Column) -> Column:
    """Divide and round half away from zero. The divisor must be non-negative."""
    adjusted_numerator = 2 * F.abs(numerator) + divisor
    doubled_divisor = 2 * divisor
    abs_quotient = try_divide(
        adjusted_numerator - try_mod(adjusted_numerator, doubled_divisor),
        doubled_divisor,
    )
    return when(numerator < 0, -abs_quotient).otherwise(abs_quotient)


def rounded_ratio(numerator: Column, divisor: Column, places: int = 2) -> Column:
    """Return `numerator / divisor` as a double, rounded half away from zero to `places` (max 6)."""
    scale = 10**places
    remainder = try_mod(numerator, divisor).cast(WIDE_INTEGER)
    integer_part = try_divide(numerator - remainder, divisor)
    return (integer_part + _divide_half_up(remainder * scale, divisor) / scale).cast(
        "double"
    )


def percentage(part: Column, whole: Column) -> Column:
    """Return `part` as an unrounded percentage of `whole`."""
    return try_divide(part * 100, whole)


def percent_change(current: Column, previous: Column) -> Column:
    """Return the unrounded percent change from `previous` to `current`."""
    return try_divide((current - previous) * 100.0, previous)


def percent_text(part: Column, whole: Column) -> Column:
    """Format `part / whole` as an integer percentage string, such as `-13%`."""
    percent = _divide_half_up(part.cast(WIDE_INTEGER) * 100, whole)
    return concat(percent.cast("bigint").cast("string"), lit("%"))
