"""Forecasts of booked nights and revenue.

Listings and neighbourhoods track the overall market, and their own time series are short and noisy.
Both models therefore forecast the market's monthly series, collecting only one value per month to
the driver, and model each listing or neighbourhood relative to the market in Spark.
"""

from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    exp,
    explode,
    greatest,
    lead,
    least,
    lit,
    ln,
    sqrt,
    try_divide,
    try_element_at,
    when,
)

from staymart.functions.measures import HORIZON_NIGHTS, valid_booked_nights
from staymart.functions.months import month_label
from staymart.models.earnings import SPIKE_FACTOR, with_cleaned_earnings
from staymart.models.series import MONTHS_PER_YEAR, backtested_forecast, forecast_series
from staymart.operators.partitions import repartition_by_size
from staymart.sources.scratch import materialise
from staymart.warehouse.current import CurrentRows, has_next_month, monthly_window

NEIGHBOURHOOD_COLUMN = "listing_neighbourhood"

# Prior for the regression coefficients on a listing's current and mean excess nights.
PRIOR_CARRY_OVER = 0.5
# Monthly exponential decay factors for a neighbourhood's market share and its variance. The
# variance decays more slowly so that it is estimated over a longer history.
SHARE_DECAY, SPREAD_DECAY = 0.5, 0.9
# Fallback variance of the log market share when only one month was observed.
UNKNOWN_SHARE_VARIANCE = 1.0


def _lookup_by_month(values: dict[int, float]) -> Column:
    """Look up the value for the row's `month`, returning null if it is missing."""
    entries = (
        lit(item) for month, value in values.items() for item in (month, float(value))
    )
    return try_element_at(create_map(*entries).cast("map<int, double>"), col("month"))


def _excess_nights(df: DataFrame, market_means: dict[int, float]) -> DataFrame:
    """Add excess nights over the market (`lead`), their running mean (`usual`) and next-month values.

    The running mean includes one extra month of 0, which shrinks it for listings with short histories.
    """
    listing_window = monthly_window("listing_id")
    cumulative_window = listing_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    excess_df = df.dropna().withColumn(
        "lead", col("nights") - _lookup_by_month(market_means)
    )
    return excess_df.withColumns(
        {
            "usual": F.sum("lead").over(cumulative_window)
            / (count("*").over(cumulative_window) + 1),
            "next_lead": when(
                has_next_month(listing_window), lead("lead").over(listing_window)
            ),
            "next_nights": when(
                has_next_month(listing_window), lead("nights").over(listing_window)
            ),
        }
    )


def _predict_excess_nights(excess_df: DataFrame) -> Column:
    """Predict next month's excess nights by regressing on the current and mean excess.

    Cross products are aggregated in one pass. The coefficients are rounded so that the result does
    not depend on the order in which partitions are summed.
    """
    terms = ["lead", "usual", "next_lead"]
    cross_products = (
        F.sum(col(left) * col(right)) for left in terms[:2] for right in terms
    )
    sums = np.array(
        excess_df.dropna(subset=terms).agg(*cross_products).first(), dtype=float
    )
    sums = np.nan_to_num(sums).reshape(2, 3)
    coefficients = np.linalg.solve(
        sums[:, :2] + np.eye(2), sums[:, 2] + PRIOR_CARRY_OVER
    )
    current_coef, mean_coef = np.around(coefficients, 6).tolist()
    return current_coef * col("lead") + mean_coef * col("usual")


def booked_nights(current: CurrentRows) -> DataFrame:
    """Forecast the latest month's nights from earlier months and return them with the actuals.

    The forecast is the market forecast plus the listing's predicted excess nights, in which one-off
    spikes decay and sustained demand persists. The latest month's excess is null, so it does not
    leak into training.
    """
    df = current.select("has_availability", "availability_30")
    df = materialise(
        df.select("listing_id", "month", valid_booked_nights().alias("nights"))
    )
    monthly_means = dict(df.groupBy("month").agg(avg("nights")).collect())
    test_month = max(monthly_means, default=0)
    train_means = {
        month: mean
        for month, mean in monthly_means.items()
        if month < test_month and mean is not None
    }
    (market_forecast,), _ = forecast_series(
        train_means or {test_month - 1: 0.0}, range(test_month, test_month + 1)
    )
    excess_df = materialise(
        _excess_nights(repartition_by_size(df, ["listing_id"], df.count()), train_means)
    )
    forecast = float(market_forecast) + _predict_excess_nights(excess_df)
    return excess_df.filter(col("month") == test_month - 1).select(
        "listing_id",
        col("nights").alias("previous_nights"),
        col("next_nights").alias("actual_nights"),
        least(greatest(forecast, lit(0.0)), lit(HORIZON_NIGHTS)).alias(
            "predicted_nights"
        ),
    )


def _market_shares(monthly_df: DataFrame, totals: dict[int, int]) -> DataFrame:
    """Compute each neighbourhood's recency-weighted market `share` and its `log_variance`.

    A missing month counts as a share of 0, so weights are summed from the neighbourhood's first month.
    """

    def exp_weighted_mean(value: Column, decay: float = SPREAD_DECAY) -> Column:
        weights = {month: decay ** (max(totals) - month) for month in totals}
        weight_sums = {
            start: sum(w for m, w in weights.items() if m >= start) for start in totals
        }
        return F.sum(_lookup_by_month(weights) * value) / F.max(
            _lookup_by_month(weight_sums)
        )

    share = coalesce(try_divide("revenue", _lookup_by_month(totals)), lit(0.0))
    month_count = count("*")
    moment_ratio = greatest(
        try_divide(exp_weighted_mean(share**2), exp_weighted_mean(share) ** 2), lit(1.0)
    )
    # Small-sample correction: the share and its variance are both estimated from few months.
    variance = when(
        month_count > 1, ln(moment_ratio) * (month_count + 1) / (month_count - 1)
    )
    return monthly_df.groupBy(NEIGHBOURHOOD_COLUMN).agg(
        exp_weighted_mean(share, SHARE_DECAY).alias("share"),
        variance.otherwise(UNKNOWN_SHARE_VARIANCE).alias("log_variance"),
        month_count.alias("history_months"),
        F.sum("replaced_prices").alias("replaced_prices"),
    )


def _band(forecast: Column, log_variance: Column, level: int) -> tuple[Column, Column]:
    """Return the lower and upper bounds of the `level`% prediction interval.

    Uses a Student's t quantile (Cornish-Fisher expansion), as the variance comes from few backtests.
    """
    num_backtests = greatest(
        least(col("history_months") - 1, lit(MONTHS_PER_YEAR)), lit(1)
    )
    z = NormalDist().inv_cdf(0.5 + level / 200)
    corrections = (z**3 + z) / 4 / num_backtests, (
        5 * z**5 + 16 * z**3 + 3 * z
    ) / 96 / num_backtests**2
    factor = exp(sum(corrections, z) * sqrt(log_variance))
    return (forecast / factor).alias(f"lower_{level}"), (forecast * factor).alias(
        f"upper_{level}"
    )


def forecast_neighbourhood_revenue(
    current: CurrentRows, horizon: int = 6, spike_factor: float = SPIKE_FACTOR
) -> DataFrame:
    """Forecast each neighbourhood's revenue for the next `horizon` months, with prediction intervals.

    Revenue comes from `with_cleaned_earnings`, and `replaced_prices` counts the outliers it replaced.
    The forecast is the market forecast times the neighbourhood's recent market share. The 80% and
    95% intervals combine the market's backtest errors with the variance of that share, so small
    neighbourhoods get wide intervals.
    """
    monthly_df = materialise(
        with_cleaned_earnings(current, spike_factor, NEIGHBOURHOOD_COLUMN)
        .groupBy(NEIGHBOURHOOD_COLUMN, "month")
        .agg(
            coalesce(F.sum("revenue"), lit(0)).alias("revenue"),
            count_if("is_replaced").alias("replaced_prices"),
        )
    )
    totals = dict(monthly_df.groupBy("month").agg(F.sum("revenue")).collect()) or {0: 0}
    latest_month = max(totals)
    future_months = range(latest_month + 1, latest_month + horizon + 1)
    log_totals = {month: np.log1p(float(total)) for month, total in totals.items()}
    means, variances = backtested_forecast(log_totals, horizon)

    forecast = col("share") * _lookup_by_month(
        dict(zip(future_months, np.expm1(means).clip(0)))
    )
    # Changes in share are only partly persistent, so the variance grows sublinearly with the horizon.
    share_variance = col("log_variance") * sqrt(col("month") - latest_month)
    log_variance = share_variance + _lookup_by_month(
        dict(zip(future_months, variances))
    )
    future_df = _market_shares(monthly_df, totals).withColumn(
        "month", explode(lit(list(future_months)))
    )
    return future_df.select(
        NEIGHBOURHOOD_COLUMN,
        month_label(col("month")).alias("month_year"),
        (col("month") - latest_month).cast("bigint").alias("months_ahead"),
        forecast.alias("forecast_revenue"),
        *_band(forecast, log_variance, 80),
        *_band(forecast, log_variance, 95),
        "history_months",
        "replaced_prices",
    )
