"""The star schema: five dimensions and one fact table.

The listing and host dimensions keep one row per listing snapshot; they are not deduplicated. The
published marts depend on that, see `marts`. For keyed dimensions with history, see
`staymart.history`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower

from staymart.functions.parsing import (
    extract_lga_code,
    day_first_date,
    is_malformed_date,
)
from staymart.operators.joins import left_join


def dim_listing(readings: DataFrame) -> DataFrame:
    """Select each snapshot's attributes, price and availability, lower-casing the neighbourhood."""
    return readings.select(
        "listing_id",
        "host_id",
        lower("listing_neighbourhood").alias("listing_neighbourhood"),
        "property_type",
        "room_type",
        "accommodates",
        "price",
        "has_availability",
        "availability_30",
        "number_of_reviews",
        "review_scores_rating",
        "month_year",
    )


def dim_hosting(readings: DataFrame) -> DataFrame:
    """Select each snapshot's host attributes. A malformed `host_since` date becomes null."""
    return readings.select(
        "host_id",
        "host_name",
        day_first_date(col("host_since")).alias("host_since"),
        "host_superhost",
        lower("host_neighbourhood").alias("host_neighbourhood"),
    )


def unreadable_join_dates(readings: DataFrame) -> DataFrame:
    """Count snapshots per host and malformed `host_since` value that `dim_hosting` sets to null."""
    malformed_df = readings.filter(is_malformed_date(col("host_since")))
    return malformed_df.groupBy("host_id", "host_since").agg(
        F.count("*").alias("readings")
    )


def dim_lga(codes: DataFrame, suburbs: DataFrame) -> DataFrame:
    """Left join LGAs to their suburbs, lower-casing names. Suburbs of unknown LGAs are dropped."""
    lga_df = codes.withColumn("lga_name", lower("lga_name"))
    suburb_df = suburbs.withColumns({name: lower(name) for name in suburbs.columns})
    return lga_df.join(suburb_df, "lga_name", "left").select(
        "lga_code", "lga_name", "suburb_name"
    )


def dim_census(census: DataFrame) -> DataFrame:
    """Prepend `clean_lga_code`, the join key to the LGA lookup, to either census table."""
    return census.select(extract_lga_code().alias("clean_lga_code"), "*")


def listing_links(
    readings: DataFrame, codes: DataFrame, count: Column | None = None
) -> DataFrame:
    """Count snapshots per listing, host and LGA code, as the `readings` column.

    The code is null if the neighbourhood matches no LGA. Neither suburbs nor the census can change
    which combinations occur, so only the code lookup is joined. For pre-aggregated input, pass the
    aggregate expression to use as `count`.
    """
    lookup = codes.select(lower("lga_name").alias("place"), "lga_code").dropna(
        subset="place"
    )
    keyed_df = readings.withColumn("place", lower("listing_neighbourhood"))
    joined_df = left_join(keyed_df, lookup, ["place"])
    count = F.count("*") if count is None else count
    return joined_df.groupBy("listing_id", "host_id", "lga_code").agg(
        count.alias("readings")
    )


def fact_table(links: DataFrame) -> DataFrame:
    """Build the factless fact table from the key combinations in `listing_links`."""
    return links.drop("readings")
