"""Look up LGA codes and census metrics for place names without join fan-out.

The lookups contain duplicate rows and map some names to two codes. Each is deduplicated to one row
per join key, taking the minimum code per name and the maximum census value per code.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lower, when

from staymart.functions.parsing import extract_lga_code
from staymart.operators.joins import left_join


def _with_lga_code(
    df: DataFrame, join_key: str, lookup: DataFrame, output_col: str
) -> DataFrame:
    return left_join(
        df,
        lookup.toDF(join_key, output_col).filter(col(join_key).isNotNull()),
        [join_key],
    )


def with_listing_lga(
    df: DataFrame, codes: DataFrame, output_col: str = "lga_code"
) -> DataFrame:
    """Add the LGA code for the lower-case `listing_neighbourhood`, or null if unmatched."""
    lookup = codes.groupBy(lower("lga_name")).agg(F.min("lga_code"))
    return _with_lga_code(df, "listing_neighbourhood", lookup, output_col)


def with_host_lga(
    df: DataFrame, codes: DataFrame, suburbs: DataFrame, output_col: str = "lga_code"
) -> DataFrame:
    """Add the LGA code for the lower-case `host_neighbourhood`, by suburb or else by LGA name."""
    # Use a union instead of a join: Spark estimates a join's size as the product of its inputs,
    # and would then shuffle the listings for a lookup of only a few thousand names.
    names = codes.unionByName(suburbs, allowMissingColumns=True)
    names = names.filter(col("lga_name").isNotNull()).select(
        lower(coalesce("suburb_name", "lga_name")).alias("place"),
        col("suburb_name").isNotNull().alias("is_suburb"),
        F.min("lga_code").over(Window.partitionBy(lower("lga_name"))).alias("code"),
    )
    suburb_lga_code = F.min(when(col("is_suburb"), col("code")))
    lookup = names.groupBy("place").agg(coalesce(suburb_lga_code, F.min("code")))
    return _with_lga_code(df, "host_neighbourhood", lookup, output_col)


def filter_known_lgas(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Add `lga_code` and keep only the rows whose listing matches a known LGA."""
    return with_listing_lga(df, codes).filter(col("lga_code").isNotNull())


def with_census(df: DataFrame, census: DataFrame, *metrics: str) -> DataFrame:
    """Left join the census `metrics` on `lga_code`, leaving nulls where unmatched."""
    census_by_lga = census.groupBy(extract_lga_code().alias("lga_code"))
    census_by_lga = census_by_lga.agg(
        *(F.max(metric).alias(metric) for metric in metrics)
    )
    return left_join(
        df, census_by_lga.filter(col("lga_code").isNotNull()), ["lga_code"]
    )
