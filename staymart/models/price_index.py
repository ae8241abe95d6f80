"""Repeat-listing price index per neighbourhood.

The model is ln(price) = listing effect + month effect. Demeaning by listing removes the listing
fixed effects (Frisch-Waugh-Lovell) and leaves one equation per month, whose coefficients are sums
over listings. Spark aggregates those sums; only the months-by-months system is solved in a task.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    ln,
    size,
    sort_array,
)

from staymart.functions.measures import is_active_with_valid_price
from staymart.functions.months import month_label
from staymart.warehouse.current import CurrentRows

NEIGHBOURHOOD_COLUMN = "listing_neighbourhood"


def _normal_equations(current: CurrentRows) -> DataFrame:
    """Return one matrix entry per neighbourhood and (`month`, `other`) pair with shared listings.

    Listings observed in exactly the same months are pre-aggregated before exploding into pairs.
    """
    prices_df = current.select(NEIGHBOURHOOD_COLUMN, "price", "has_availability")
    listing_window = Window.partitionBy("listing_id", NEIGHBOURHOOD_COLUMN)
    demeaned_df = prices_df.where(
        is_active_with_valid_price() & col(NEIGHBOURHOOD_COLUMN).isNotNull()
    ).select(
        NEIGHBOURHOOD_COLUMN,
        "month",
        sort_array(collect_list("month").over(listing_window)).alias("months"),
        (ln("price") - avg(ln("price")).over(listing_window)).alias("deviation"),
    )
    return (
        demeaned_df.groupBy(NEIGHBOURHOOD_COLUMN, "months", "month")
        .agg(count("*").alias("listings"), F.sum("deviation").alias("deviation"))
        .withColumn("other", explode("months"))
        .groupBy(NEIGHBOURHOOD_COLUMN, "month", "other")
        .agg(
            F.sum(col("listings") / size("months")).alias("overlap"),
            F.sum("listings").alias("listings"),
            F.sum("deviation").alias("deviation"),
        )
    )


def price_index(current: CurrentRows) -> DataFrame:
    """Compute each neighbourhood's monthly price index, with its first month as the base of 100.

    The index is null for months not connected to the base month by a chain of shared listings.
    """

    # Nested so that it is pickled by value and executors do not need to import this package.
    def solve_index(entries_pdf: pd.DataFrame) -> pd.DataFrame:
        months_pdf = entries_pdf[
            entries_pdf["month"] == entries_pdf["other"]
        ].sort_values("month")
        row_idx, col_idx = (
            np.searchsorted(months_pdf["month"], entries_pdf[n])
            for n in ("month", "other")
        )
        overlap = np.zeros((len(months_pdf), len(months_pdf)))
        overlap[row_idx, col_idx] = entries_pdf["overlap"]
        connected = np.arange(len(months_pdf)) == 0
        while not np.array_equal(
            reachable := overlap[connected].any(axis=0), connected
        ):
            connected = reachable
        free_idx = np.flatnonzero(connected)[1:]
        normal_matrix = np.diag(months_pdf["listings"]) - overlap
        month_effects = np.where(connected, 0.0, np.nan)
        month_effects[free_idx] = np.linalg.solve(
            normal_matrix[np.ix_(free_idx, free_idx)],
            months_pdf["deviation"].to_numpy()[free_idx],
        )
        return months_pdf[[NEIGHBOURHOOD_COLUMN, "month", "listings"]].assign(
            price_index=100 * np.exp(month_effects)
        )

    schema = (
        f"{NEIGHBOURHOOD_COLUMN} string, month int, listings bigint, price_index double"
    )
    index_df = (
        _normal_equations(current)
        .groupBy(NEIGHBOURHOOD_COLUMN)
        .applyInPandas(solve_index, schema)
    )
    month_year = month_label(col("month")).alias("month_year")
    return index_df.select(NEIGHBOURHOOD_COLUMN, month_year, "listings", "price_index")
