"""Revenue cleaned for modelling.

The marts report source values as delivered. In a model, one mistyped nightly price of 28,000 would
dominate a neighbourhood, and an availability of 365 would produce negative revenue.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_list, get, size, sort_array, when

from staymart.functions.measures import valid_booked_nights
from staymart.warehouse.current import REVENUE_INPUTS, CurrentRows

# Default outlier threshold, as a multiple of the listing's median price.
SPIKE_FACTOR = 5


def with_cleaned_earnings(
    current: CurrentRows, spike_factor: float, *columns: str
) -> DataFrame:
    """Return current rows with `nights` and `revenue`, null where inactive or out of range.

    A `price` above `spike_factor` times the listing's lower median across months is replaced by
    that median and flagged in `is_replaced`. An infinite factor disables the replacement.
    """
    price = when(col("price") > 0, col("price"))
    sorted_prices = sort_array(
        collect_list(price).over(Window.partitionBy("listing_id"))
    )
    median_price = get("history", ((size("history") - 1) / 2).cast("int"))
    is_spike = price / spike_factor > median_price
    cleaned_price = when(is_spike, median_price).otherwise(price)
    return (
        current.select(*REVENUE_INPUTS, *columns)
        .withColumn("history", sorted_prices)
        .withColumns(
            {
                "is_replaced": is_spike,
                "price": cleaned_price,
                "nights": valid_booked_nights(),
            }
        )
        .withColumn("revenue", col("price") * col("nights"))
        .drop("history")
    )
