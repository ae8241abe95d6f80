"""Impact analysis for adopting a different edition of the LGA lookup tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, inline, lit, struct

from staymart.functions.measures import earned_revenue
from staymart.warehouse.current import PLACE_COLUMNS, REVENUE_INPUTS, CurrentRows
from staymart.warehouse.places import with_host_lga, with_listing_lga


class LookupEdition(NamedTuple):
    """LGA code and suburb lookup tables that were published together."""

    codes: DataFrame
    suburbs: DataFrame


def edition_impact(
    current: CurrentRows, old: LookupEdition, new: LookupEdition
) -> DataFrame:
    """Aggregate monthly listings, hosts and revenue whose LGA code differs between editions.

    Changes to or from null are included. `place_role` indicates whether the change applies to the
    listing's location or the host's.
    """
    df = current.select("host_id", *PLACE_COLUMNS, *REVENUE_INPUTS)
    for prefix, edition in (("old", old), ("new", new)):
        df = with_listing_lga(df, edition.codes, f"{prefix}_listing")
        df = with_host_lga(df, *edition, f"{prefix}_host")
    code_pairs = (
        struct(
            lit(role).alias("place_role"),
            col(f"old_{role}").alias("old_lga_code"),
            col(f"new_{role}").alias("new_lga_code"),
        )
        for role in ("listing", "host")
    )
    return (
        df.select("*", inline(array(*code_pairs)))
        .filter(~col("old_lga_code").eqNullSafe(col("new_lga_code")))
        .groupBy("place_role", "month_year", "old_lga_code", "new_lga_code")
        .agg(
            count("*").alias("listings"),
            count_distinct("host_id").alias("hosts"),
            F.sum(earned_revenue()).alias("revenue"),
        )
    )
