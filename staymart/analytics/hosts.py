"""Host analytics: revenue, market concentration, superhost status, tenure and location.

A single agency can own a large share of all listings. To limit skew, every job aggregates a host's
rows, with map-side combining, before ranking, joining or windowing by host.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    desc,
    try_divide,
    when,
    year,
)

from staymart import schemas
from staymart.functions.measures import (
    booked_nights,
    earned_revenue,
    is_superhost,
    is_active,
)
from staymart.functions.months import year_of
from staymart.functions.parsing import day_first_date
from staymart.operators.joins import left_join
from staymart.operators.ranking import top_per_group
from staymart.warehouse.current import (
    REVENUE_INPUTS,
    CurrentRows,
    previous_month_value,
    monthly_window,
)
from staymart.warehouse.marts import NEIGHBOURHOOD
from staymart.warehouse.places import with_host_lga, with_listing_lga

MARKET_KEYS = NEIGHBOURHOOD.keys


def _select_rows_with_host(current: CurrentRows, *columns: str) -> DataFrame:
    return current.select("host_id", *columns).filter(col("host_id").isNotNull())


def _listing_revenue_aggs() -> list[Column]:
    return [count("*").alias("listings"), F.sum(earned_revenue()).alias("revenue")]


def compute_lga_flows(
    current: CurrentRows, codes: DataFrame, suburbs: DataFrame
) -> DataFrame:
    """Aggregate listings, hosts and revenue by month, host LGA and listing LGA."""
    location_columns = "host_neighbourhood", "listing_neighbourhood"
    rows = current.select("host_id", *location_columns, *REVENUE_INPUTS)
    rows = with_host_lga(rows, codes, suburbs, "host_lga_code")
    listing_count, total_revenue = _listing_revenue_aggs()
    return (
        with_listing_lga(rows, codes, "listing_lga_code")
        .groupBy("month_year", "host_lga_code", "listing_lga_code")
        .agg(listing_count, count_distinct("host_id").alias("hosts"), total_revenue)
        .withColumn("is_local", col("host_lga_code") == col("listing_lga_code"))
    )


def get_top_hosts(current: CurrentRows, limit: int = 10) -> DataFrame:
    """Return the top hosts by revenue per neighbourhood and month, with their revenue share."""
    rows = _select_rows_with_host(current, "listing_neighbourhood", *REVENUE_INPUTS)
    host_totals = rows.groupBy(*MARKET_KEYS, "host_id").agg(*_listing_revenue_aggs())
    top_hosts = top_per_group(
        host_totals, MARKET_KEYS, [desc("revenue"), "host_id"], limit, "host_rank"
    )
    market_totals = rows.groupBy(*MARKET_KEYS).agg(
        F.sum(earned_revenue()).alias("market_revenue")
    )
    revenue_share = try_divide("revenue", "market_revenue").alias("revenue_share")
    return left_join(top_hosts, market_totals, MARKET_KEYS).select(
        *MARKET_KEYS, "host_rank", "host_id", "listings", "revenue", revenue_share
    )


def compute_concentration(current: CurrentRows) -> DataFrame:
    """Compute host concentration per neighbourhood and month.

    Reports the top host's share, the Herfindahl-Hirschman index and the multi-listing share.
    """
    listings_per_host = (
        _select_rows_with_host(current, "listing_neighbourhood")
        .groupBy(*MARKET_KEYS, "host_id")
        .count()
    )
    portfolio_size = F.sum("count").over(Window.partitionBy("host_id", "month_year"))
    multi_listing_count = when(col("portfolio") > 1, col("count")).otherwise(0)
    total_listings = F.sum("count")
    return (
        listings_per_host.withColumn("portfolio", portfolio_size)
        .groupBy(*MARKET_KEYS)
        .agg(
            total_listings.alias("listings"),
            count("*").alias("hosts"),
            (F.max("count") / total_listings).alias("top_host_share"),
            (F.sum(F.pow("count", 2)) / F.pow(total_listings, 2)).alias("hhi"),
            (F.sum(multi_listing_count) / total_listings).alias("multi_listing_share"),
        )
    )


def compare_superhosts(current: CurrentRows) -> DataFrame:
    """Average active listings' price, nights and scores by month, room type and superhost status."""
    score_aliases = {
        name: name.replace("review_scores", "avg") for name in schemas.REVIEW_SCORES
    }
    input_columns = (
        "host_id",
        "host_superhost",
        "room_type",
        *REVENUE_INPUTS,
        *score_aliases,
    )
    host_class = when(is_superhost(), "superhost").when(
        col("host_superhost") == "f", "regular"
    )
    return (
        current.select(*input_columns)
        .filter(is_active())
        .groupBy(
            "month_year",
            "room_type",
            host_class.otherwise("unknown").alias("host_class"),
        )
        .agg(
            count("*").alias("listings"),
            count_distinct("host_id").alias("hosts"),
            avg("price").alias("avg_price"),
            avg(booked_nights()).alias("avg_nights"),
            *(avg(score).alias(name) for score, name in score_aliases.items()),
        )
    )


def compute_vintage_performance(current: CurrentRows) -> DataFrame:
    """Aggregate monthly supply, superhost counts and revenue by the year hosts joined."""
    rows = current.select("host_id", "host_since", "host_superhost", *REVENUE_INPUTS)
    joined_year = year(day_first_date(col("host_since"))).cast("bigint")
    host_totals = rows.groupBy(
        "month_year", joined_year.alias("joined_year"), "host_id"
    ).agg(*_listing_revenue_aggs(), bool_or(is_superhost()).alias("badge"))
    return host_totals.groupBy("month_year", "joined_year").agg(
        F.sum("listings").alias("listings"),
        count("host_id").alias("hosts"),
        count(when(col("badge"), col("host_id"))).alias("superhosts"),
        F.sum("revenue").alias("revenue"),
    )


def compute_revenue_trend(current: CurrentRows) -> DataFrame:
    """Compute monthly revenue per host, with its change, rolling 3-month and year-to-date totals."""
    by_host_month = _select_rows_with_host(current, *REVENUE_INPUTS).groupBy(
        "host_id", "month_year", "month"
    )
    host_window = monthly_window("host_id")
    revenue = col("revenue")
    ytd_window = Window.partitionBy("host_id", year_of(col("month"))).orderBy("month")
    return (
        by_host_month.agg(*_listing_revenue_aggs())
        .withColumn(
            "revenue_change", revenue - previous_month_value(revenue, host_window)
        )
        .withColumn(
            "revenue_3_months", F.sum(revenue).over(host_window.rangeBetween(-2, 0))
        )
        .withColumn("revenue_year_to_date", F.sum(revenue).over(ytd_window))
        .drop("month")
    )
