"""Listing lifecycle analytics: churn, cohort retention, review velocity and revenue bridges."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    greatest,
    inline,
    lag,
    lead,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from staymart.functions.measures import (
    booked_nights,
    earned_revenue,
    if_active,
    is_active,
)
from staymart.functions.months import month_label, month_start
from staymart.warehouse.current import (
    REVENUE_INPUTS,
    CurrentRows,
    previous_month_value,
    has_next_month,
    monthly_window,
)
from staymart.warehouse.marts import NEIGHBOURHOOD


def compute_churn(current: CurrentRows) -> DataFrame:
    """Count new, continuing, returning and leaving listings per neighbourhood and month."""
    listing_window = monthly_window("listing_id")
    month = col("month")
    is_leaving = ~has_next_month(listing_window)
    rows = current.select("listing_neighbourhood").withColumns(
        {
            "gap": month - lag(month).over(listing_window),
            "leaves": is_leaving.cast("int"),
        }
    )
    rows = rows.withColumn(
        "leaves", when(month < current.latest_month(), col("leaves"))
    )
    return rows.groupBy(*NEIGHBOURHOOD.keys).agg(
        count("*").alias("listings"),
        count_if(col("gap").isNull()).alias("new_listings"),
        count_if(col("gap") == 1).alias("continuing_listings"),
        count_if(col("gap") > 1).alias("returning_listings"),
        F.sum("leaves").alias("leaving_listings"),
    )


def compute_cohort_retention(current: CurrentRows) -> DataFrame:
    """Count each monthly cohort's present and active listings from its first month onwards."""
    month = col("month")
    cohort_counts = (
        current.select("has_availability")
        .withColumn("cohort", F.min(month).over(Window.partitionBy("listing_id")))
        .groupBy("cohort", "month")
        .agg(count("*").alias("present"), count_if(is_active()).alias("active"))
        .withColumn("cohort_size", first("present").over(monthly_window("cohort")))
        .withColumn("next_seen", lead(month).over(monthly_window("cohort")))
    )
    # Fill gaps: each observed month also generates zero-count rows for the missing months after it.
    month_range = sequence(
        month, coalesce(col("next_seen") - 1, current.latest_month())
    )
    present_count, active_count = (
        when(col("shown") == month, col(name)).otherwise(0)
        for name in ("present", "active")
    )
    return (
        cohort_counts.withColumn("covered", month_range)
        .withColumn("shown", explode("covered"))
        .select(
            month_start(col("cohort")).alias("cohort_month"),
            (col("shown") - col("cohort")).cast("bigint").alias("months_since"),
            "cohort_size",
            present_count.alias("present_listings"),
            active_count.alias("active_listings"),
            (present_count / col("cohort_size")).alias("retention"),
        )
    )


def review_velocity(current: CurrentRows) -> DataFrame:
    """Compare new reviews with the previous month's blocked nights per neighbourhood and month."""
    listing_window = monthly_window("listing_id")
    review_count = col("number_of_reviews")
    input_columns = (
        "listing_neighbourhood",
        "has_availability",
        "availability_30",
        "number_of_reviews",
    )
    review_deltas = current.select(*input_columns).withColumns(
        {
            "rise": review_count - previous_month_value(review_count, listing_window),
            "nights": coalesce(
                lag(if_active(booked_nights())).over(listing_window), lit(0)
            ),
        }
    )
    return (
        review_deltas.filter(col("rise").isNotNull())
        .groupBy(*NEIGHBOURHOOD.keys)
        .agg(
            count("*").alias("compared_listings"),
            F.sum(greatest("rise", lit(0))).alias("new_reviews"),
            count_if(col("rise") > 0).alias("reviewed_listings"),
            F.sum("nights").alias("booked_nights"),
        )
        .withColumn("nights_per_review", try_divide("booked_nights", "new_reviews"))
    )


def compute_revenue_bridge(current: CurrentRows) -> DataFrame:
    """Decompose each neighbourhood's month-over-month revenue change into four additive components.

    A listing with revenue in the neighbourhood in both months contributes a price effect (at the
    previous month's nights) and a nights effect (at the current month's price). For any other
    listing, the full revenue counts as gained or lost.
    """
    neighbourhood_column = "listing_neighbourhood"
    month = col("month")
    listing_window = monthly_window("listing_id", neighbourhood_column)
    price_nights = struct("price", booked_nights().alias("nights"))
    revenue_rows = current.select(neighbourhood_column, *REVENUE_INPUTS).filter(
        earned_revenue() != 0
    )
    revenue_rows = revenue_rows.withColumns(
        {
            "before": previous_month_value(price_nights, listing_window),
            "stops": ~has_next_month(listing_window),
        }
    )
    transitions = array(
        struct(month, col("before").alias("old"), price_nights.alias("new")),
        when(
            col("stops"),
            struct(
                (month + 1).alias("month"),
                price_nights.alias("old"),
                lit(None).alias("new"),
            ),
        ),
    )
    old, new = col("old"), col("new")
    measures = {
        "previous_revenue": old.price * old.nights,
        "price_effect": (new.price - old.price) * old.nights,
        "nights_effect": (new.nights - old.nights) * new.price,
        "gained_revenue": when(old.isNull(), new.price * new.nights),
        "lost_revenue": when(new.isNull(), -old.price * old.nights),
        "revenue": new.price * new.nights,
    }
    return (
        revenue_rows.select(neighbourhood_column, inline(transitions))
        .filter(month <= current.latest_month())
        .groupBy(neighbourhood_column, month_label(month).alias("month_year"))
        .agg(
            *(
                coalesce(F.sum(expr), lit(0)).alias(name)
                for name, expr in measures.items()
            )
        )
    )
