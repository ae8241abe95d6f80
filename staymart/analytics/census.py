"""Compare short-stay metrics with census population, age, mortgage and rent data per LGA.

Listings are aggregated before the census joins, and each join's right side has one row per LGA.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    lit,
    max_by,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from staymart import schemas
from staymart.functions.measures import (
    HORIZON_NIGHTS,
    earned_revenue,
    if_active,
    is_active,
    is_active_with_valid_price,
    revenue,
)
from staymart.operators.quantiles import (
    MEDIAN,
    with_cumulative_weights,
    quantile_bounds,
    quantile,
)
from staymart.warehouse.current import REVENUE_INPUTS, CurrentRows
from staymart.warehouse.places import with_census, with_listing_lga, filter_known_lgas

LGA_MONTH = ["lga_code", "month_year"]


def _select_with_lga(
    current: CurrentRows, codes: DataFrame, *columns: str
) -> DataFrame:
    rows = current.select("listing_neighbourhood", *REVENUE_INPUTS, *columns)
    return filter_known_lgas(rows, codes)


def compute_market_profile(
    current: CurrentRows, codes: DataFrame, population: DataFrame, medians: DataFrame
) -> DataFrame:
    """Compute total and per-capita supply and revenue by LGA and month, with age and income."""
    totals = (
        _select_with_lga(current, codes)
        .groupBy(*LGA_MONTH)
        .agg(
            count("*").alias("listings"),
            count_if(is_active()).alias("active_listings"),
            F.sum(earned_revenue()).alias("revenue"),
        )
    )
    totals = with_census(totals, population, "total_pop_p")
    totals = with_census(totals, medians, "median_age", "median_tot_hhd_inc_weekly")
    return totals.withColumnRenamed("total_pop_p", "population").withColumns(
        {
            "active_per_1000": try_divide(col("active_listings") * 1000, "population"),
            "revenue_per_resident": try_divide("revenue", "population"),
        }
    )


def compare_best_worst_demographics(
    current: CurrentRows, codes: DataFrame, population: DataFrame
) -> DataFrame:
    """Return the age distribution of the top and bottom LGAs by revenue per active listing."""
    lga_revenue = (
        _select_with_lga(current, codes)
        .groupBy("lga_code")
        .agg(avg(if_active(revenue())).alias("avg_revenue"))
        .dropna()
    )
    candidates = lga_revenue.withColumn("standing", explode(lit(["best", "worst"])))
    sort_sign = when(col("standing") == "best", -1).otherwise(1)
    top_ranked = F.min(
        struct(sort_sign * col("avg_revenue"), "lga_code", "avg_revenue")
    )
    extremes = candidates.groupBy("standing").agg(
        *(top_ranked[c].alias(c) for c in lga_revenue.columns)
    )
    age_columns = [f"{band}_p" for band in schemas.AGE_BANDS]
    return (
        with_census(extremes, population, "total_pop_p", *age_columns)
        .unpivot([*extremes.columns, "total_pop_p"], age_columns, "age_band", "persons")
        .withColumn("share", try_divide("persons", "total_pop_p"))
        .select("standing", "age_band", "lga_code", "avg_revenue", "persons", "share")
    )


def compute_mortgage_coverage(
    current: CurrentRows, codes: DataFrame, medians: DataFrame
) -> DataFrame:
    """Count single-listing hosts per LGA whose trailing 12-month revenue covers its median mortgage."""
    last_12_months = current.select(
        "host_id", "listing_neighbourhood", *REVENUE_INPUTS
    ).filter(col("host_id").isNotNull() & (col("month") > current.latest_month() - 12))
    single_listing_hosts = (
        with_listing_lga(last_12_months, codes)
        .groupBy("host_id")
        .agg(
            (F.min("listing_id") == F.max("listing_id")).alias("has_one_listing"),
            max_by("lga_code", "month").alias("lga_code"),
            F.sum(earned_revenue()).alias("revenue"),
        )
        .filter(col("has_one_listing") & col("lga_code").isNotNull())
    )
    monthly_mortgage = col("median_mortgage_repay_monthly")
    covers_mortgage = col("revenue") >= col("annual_mortgage")
    return (
        with_census(single_listing_hosts, medians, "median_mortgage_repay_monthly")
        .withColumn(
            "annual_mortgage", when(monthly_mortgage > 0, 12 * monthly_mortgage)
        )
        .groupBy("lga_code")
        .agg(
            count("*").alias("single_hosts"),
            F.max("annual_mortgage").alias("annual_mortgage"),
            F.sum(covers_mortgage.cast("int")).alias("covering_hosts"),
        )
        .withColumn("covering_share", col("covering_hosts") / col("single_hosts"))
    )


def compute_rent_premium(
    current: CurrentRows, codes: DataFrame, medians: DataFrame
) -> DataFrame:
    """Compare entire-home short-stay revenue with the median rent per LGA and month."""
    weekly_rent = col("median_rent_weekly")
    entire_homes = _select_with_lga(current, codes, "room_type").filter(
        (col("room_type") == "Entire home")
        & is_active_with_valid_price()
        & revenue().isNotNull()
    )
    group_keys = [*LGA_MONTH, "median_rent_weekly"]
    histogram = (
        with_census(entire_homes, medians, "median_rent_weekly")
        .filter(weekly_rent > 0)
        .groupBy(*group_keys, "price")
        .agg(
            count("*").alias("count"),
            count_if(revenue() * 7 > weekly_rent * HORIZON_NIGHTS).alias("above_rent"),
            F.sum(revenue()).alias("revenue"),
        )
    )
    horizon_rent = weekly_rent * HORIZON_NIGHTS / 7
    # Break-even nights decrease monotonically with price, so the two middle prices give their median.
    lower_price, upper_price = quantile_bounds("price", MEDIAN)
    return (
        with_cumulative_weights(histogram, group_keys, "price", "count")
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("homes"),
            horizon_rent.alias("rent_30_days"),
            F.sum("above_rent").alias("homes_above_rent"),
            (F.sum("revenue") / F.sum("count") / horizon_rent).alias("avg_premium"),
            ((horizon_rent / lower_price + horizon_rent / upper_price) / 2).alias(
                "median_breakeven_nights"
            ),
        )
        .drop("median_rent_weekly")
    )


def _safe_correlation(x: Column, y: Column) -> Column:
    """Return Pearson's r, or null if either input is constant, to avoid errors or rounding noise."""
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(
        has_variance, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    )


def compute_price_correlation(
    current: CurrentRows, codes: DataFrame, medians: DataFrame
) -> DataFrame:
    """Correlate each census median with the median nightly price across LGAs, per month."""
    by_price = (
        _select_with_lga(current, codes)
        .filter(is_active_with_valid_price())
        .groupBy(*LGA_MONTH, "price")
    )
    median_prices = (
        with_cumulative_weights(by_price.count(), LGA_MONTH, "price", "count")
        .groupBy(*LGA_MONTH)
        .agg(quantile("price", MEDIAN).alias("typical_price"))
    )
    census_columns = [
        name for name in schemas.CENSUS_MEDIANS.names if name.startswith("median_")
    ]
    is_valid = col("figure") > 0
    corr_inputs = when(is_valid, col("typical_price")), when(is_valid, col("figure"))
    return (
        with_census(median_prices, medians, *census_columns)
        .unpivot(
            ["month_year", "typical_price"], census_columns, "census_column", "figure"
        )
        .groupBy("month_year", "census_column")
        .agg(
            count_if(is_valid).alias("lga_count"),
            _safe_correlation(*corr_inputs).alias("correlation"),
        )
    )
