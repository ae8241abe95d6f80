"""Exact, optionally weighted quantiles from a histogram.

Spark's `percentile` keeps every value of a group in one in-memory map, with 64-bit weights. Here,
rows are first aggregated by group and distinct value, with map-side combining, and the quantile is
computed from cumulative weights. For integer prices that is a few thousand rows per group
regardless of listing count, and the sort can spill to disk.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

MEDIAN = Fraction(1, 2)


def with_cumulative_weights(
    histogram_df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Add `weight_through` (the inclusive cumulative weight) and `weight_total` to a histogram.

    The null-value row contributes no weight but is retained to preserve its other aggregates.
    """
    weight_sum = F.sum(when(col(value_col).isNotNull(), col(weight_col)))
    window = Window.partitionBy(*keys).orderBy(value_col)
    start = Window.unboundedPreceding
    return histogram_df.withColumns(
        {
            "weight_through": weight_sum.over(
                window.rowsBetween(start, Window.currentRow)
            ),
            "weight_total": weight_sum.over(
                window.rowsBetween(start, Window.unboundedFollowing)
            ),
        }
    )


def quantile_bounds(
    value_col: str, q: Fraction, window: WindowSpec | None = None
) -> tuple[Column, Column]:
    """Return the values bracketing position `q * (weight_total - 1)` in a cumulative histogram.

    The bounds are aggregates, or window functions if `window` is given. Positions are compared after
    scaling by the denominator, so that weights above 2**53 stay exact.
    """
    scaled_offset = (
        col("weight_through") * q.denominator - col("weight_total") * q.numerator
    )
    lower = F.min(when(scaled_offset > -q.numerator, col(value_col)))
    upper = F.min(when(scaled_offset >= q.denominator - q.numerator, col(value_col)))
    return (lower.over(window), upper.over(window)) if window else (lower, upper)


def quantile(value_col: str, q: Fraction, window: WindowSpec | None = None) -> Column:
    """Return the linearly interpolated quantile of a cumulative histogram, or null if it has no values."""
    lower, upper = quantile_bounds(value_col, q, window)
    total_weight = col("weight_total") if window else F.max("weight_total")
    interpolation_fraction = (q.numerator * (total_weight - 1) % q.denominator).cast(
        "double"
    ) / q.denominator
    return lower + (upper - lower) * interpolation_fraction
