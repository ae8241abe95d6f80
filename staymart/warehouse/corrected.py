"""Corrected marts whose metrics match their column names, and a fact table with measures.

Each listing counts once per month, superhost status is evaluated per month, months are in calendar
order, and only active listings earn revenue. New data therefore affects only the months it covers.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, try_divide

from staymart.functions.measures import (
    booked_nights,
    is_superhost,
    if_active,
    is_active,
    is_inactive,
    revenue,
)
from staymart.functions.months import month_index, month_start
from staymart.functions.ratios import percent_change, percentage
from staymart.warehouse.current import (
    REVENUE_INPUTS,
    CurrentRows,
    previous_month_value,
    monthly_window,
)
from staymart.warehouse.marts import (
    CHANGE_COLUMNS,
    PRICE_COLUMNS,
    STATES,
    Grain,
    with_revenue_per_host,
)
from staymart.warehouse.places import with_host_lga, with_listing_lga
from staymart.warehouse.summary import summarise


def monthly_report(current: CurrentRows, grain: Grain) -> DataFrame:
    """Compute monthly KPIs at the given grain, without weighting or rounding.

    Covers supply, prices, hosts, ratings, month-over-month change, stays and revenue.
    """
    input_columns = (
        "host_id",
        "host_superhost",
        *grain.entity,
        *REVENUE_INPUTS,
        "review_scores_rating",
    )
    listings = current.select(*input_columns).withColumns(
        {
            "superhost": is_superhost(),
            "price": if_active(col("price")),
            "rating": if_active(col("review_scores_rating")),
            "weight": lit(1),
        }
    )
    summary = summarise(
        listings,
        grain.keys,
        active=is_active().cast("int"),
        inactive=is_inactive().cast("int"),
        total_number_of_stays=if_active(booked_nights()),
        revenue=revenue(),
    )
    window = monthly_window(*grain.entity)
    changes = (
        percent_change(col(state), previous_month_value(state, window))
        for state in STATES
    )
    return summary.withColumn("month", month_index()).select(
        *grain.keys,
        col("weight").alias("total_listings"),
        percentage(col("active"), col("weight")).alias("active_listings_rate"),
        *PRICE_COLUMNS.values(),
        col("hosts").alias("total_distinct_hosts"),
        col("superhosts").alias("total_superhost_count"),
        percentage(col("superhosts"), col("hosts")).alias("superhost_rate"),
        "avg_rating",
        *(change.alias(name) for change, name in zip(changes, CHANGE_COLUMNS)),
        "total_number_of_stays",
        try_divide("revenue", "active").alias("avg_rev"),
    )


def host_report(
    current: CurrentRows, lga_codes: DataFrame, suburbs: DataFrame
) -> DataFrame:
    """Aggregate hosts and revenue by month and host LGA, resolving suburbs without double counting."""
    listings = current.select("host_id", "host_neighbourhood", *REVENUE_INPUTS)
    totals = (
        with_host_lga(listings, lga_codes, suburbs)
        .groupBy("month_year", "lga_code")
        .agg(
            count_distinct("host_id").alias("unique_hosts"),
            F.sum(if_active(revenue())).alias("estimated_revenue"),
        )
    )
    return with_revenue_per_host(totals)


def monthly_listing_fact(current: CurrentRows, lga_codes: DataFrame) -> DataFrame:
    """Return one row per listing and month, with additive measures and host and LGA foreign keys."""
    listings = current.select("host_id", "listing_neighbourhood", *REVENUE_INPUTS)
    return with_listing_lga(listings, lga_codes).select(
        "listing_id",
        month_start(col("month")).alias("month_start"),
        "host_id",
        "lga_code",
        is_active().alias("is_active"),
        "price",
        if_active(booked_nights()).otherwise(0).alias("booked_nights"),
        if_active(revenue()).otherwise(0).alias("revenue"),
    )
