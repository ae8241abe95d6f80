"""Row-level supply and demand measures for listing snapshots.

The source has no booking data, so any unavailable night in the next 30 counts as booked.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from staymart.functions.ratios import WIDE_INTEGER

HORIZON_NIGHTS = 30


def is_active() -> Column:
    """Check whether the listing accepts bookings (flag is exactly `t`). Never returns null."""
    return col("has_availability").eqNullSafe("t")


def is_inactive() -> Column:
    """Check whether the flag is `f`. Values other than `t` or `f` are neither active nor inactive."""
    return col("has_availability").eqNullSafe("f")


def is_superhost() -> Column:
    """Check whether the row's host is flagged as a superhost."""
    return col("host_superhost").eqNullSafe("t")


def is_active_with_valid_price() -> Column:
    """Check whether the listing is active and has a positive price."""
    return is_active() & (col("price") > 0)


def if_active(value: Column) -> Column:
    """Return `value` if active, else null. Unlike a filter, this preserves all-inactive groups."""
    return when(is_active(), value)


def booked_nights() -> Column:
    """Return the number of unavailable nights. Out-of-range availability is not clamped."""
    return HORIZON_NIGHTS - col("availability_30")


def valid_booked_nights() -> Column:
    """Return booked nights if the listing is active and its availability is in range, else null."""
    return when(
        is_active() & booked_nights().between(0, HORIZON_NIGHTS), booked_nights()
    )


def revenue() -> Column:
    """Return price times booked nights, whether or not the listing is active."""
    return col("price") * booked_nights()


def exact_revenue() -> Column:
    """Return `revenue` as a 38-digit decimal, which cannot overflow for validated inputs."""
    return col("price").cast(WIDE_INTEGER) * booked_nights()


def earned_revenue() -> Column:
    """Return the listing's revenue, or 0 if it is not active or an input is null."""
    return coalesce(if_active(revenue()), lit(0))
