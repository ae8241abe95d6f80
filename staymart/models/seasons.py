"""Classical multiplicative decomposition of monthly revenue into trend and seasonality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lag,
    lead,
    lit,
    map_from_entries,
    row_number,
    sequence,
    struct,
    try_element_at,
    when,
)

from staymart.functions.measures import earned_revenue
from staymart.functions.months import month_label
from staymart.warehouse.current import REVENUE_INPUTS, CurrentRows, monthly_window

NEIGHBOURHOOD_COLUMN = "listing_neighbourhood"


def _revenue_series(current: CurrentRows) -> DataFrame:
    """Return monthly revenue per neighbourhood, zero-filled over the market's full date range."""
    revenue_by_month = map_from_entries(collect_list(struct("month", "revenue")))
    month = explode(sequence(array_min("months"), array_max("months")))
    revenue = coalesce(try_element_at("earned", "month"), lit(0))
    return (
        current.select(NEIGHBOURHOOD_COLUMN, *REVENUE_INPUTS)
        .groupBy(NEIGHBOURHOOD_COLUMN, "month")
        .agg(F.sum(earned_revenue()).alias("revenue"))
        .groupBy(NEIGHBOURHOOD_COLUMN)
        .agg(revenue_by_month.alias("earned"))
        .withColumn("months", current.months_present())
        .withColumn("month", month)
        .select(NEIGHBOURHOOD_COLUMN, "month", revenue.alias("revenue"))
    )


def seasonal_adjustment(current: CurrentRows) -> DataFrame:
    """Return monthly revenue per neighbourhood with `trend`, `seasonal_factor` and `adjusted_revenue`.

    The trend is a centred 12-month moving average, so it is null for the first and last six months.
    The seasonal factor is the mean revenue-to-trend ratio for a calendar month, normalised so that
    the twelve factors average 1. Factors are null unless all twelve ratios are positive.
    """
    series_window = monthly_window(NEIGHBOURHOOD_COLUMN)
    inner_sum = F.sum("revenue").over(series_window.rowsBetween(-5, 5))
    endpoint_sum = lag("revenue", 6).over(series_window) + lead("revenue", 6).over(
        series_window
    )
    calendar_month_window = Window.partitionBy(NEIGHBOURHOOD_COLUMN, col("month") % 12)
    ratio = avg(when(col("trend") > 0, col("revenue") / col("trend"))).over(
        calendar_month_window
    )
    # Any twelve consecutive months contain each calendar month's ratio exactly once.
    first_year_ratio = when((col("place") <= 12) & (col("ratio") > 0), col("ratio"))
    full_window = Window.partitionBy(NEIGHBOURHOOD_COLUMN)
    factor = when(
        count(first_year_ratio).over(full_window) == 12,
        col("ratio") / avg(first_year_ratio).over(full_window),
    )
    return (
        _revenue_series(current)
        .withColumns(
            {
                "trend": (inner_sum + endpoint_sum / 2) / 12,
                "place": row_number().over(series_window),
            }
        )
        .withColumn("ratio", ratio)
        .withColumn("month_year", month_label(col("month")))
        .select(
            NEIGHBOURHOOD_COLUMN,
            "month_year",
            "revenue",
            "trend",
            factor.alias("seasonal_factor"),
        )
        .withColumn("adjusted_revenue", col("revenue") / col("seasonal_factor"))
    )
