"""Estimate the effect of gaining the superhost badge on a host's bookings and revenue.

Superhosts already performed better before gaining the badge, so a naive comparison overstates the
effect. This module uses matched difference-in-differences (Imai, Kim and Wang, AJPS 2023): the
change for treated hosts, who gain the badge, minus the change over the same months for matched
controls, who do not.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exists,
    explode,
    floor,
    greatest,
    inline,
    lead,
    lit,
    log2,
    sqrt,
    struct,
    try_divide,
    when,
)

from staymart.functions.measures import is_superhost
from staymart.models.earnings import SPIKE_FACTOR, with_cleaned_earnings
from staymart.operators.joins import left_join
from staymart.operators.partitions import repartition_by_size
from staymart.sources.scratch import materialise
from staymart.warehouse.current import CurrentRows, previous_month_value, monthly_window

OUTCOMES = ("booked_nights", "revenue")

# Offsets from the first month with the badge. Month -1 is the baseline. Month -2 is a placebo test:
# an effect there means that the groups' trends were already diverging before treatment.
EVENT_MONTHS = (-2, 0, 1, 2)

Z_SCORE_95 = 1.96


def _aggregate_host_months(current: CurrentRows, spike_factor: float) -> DataFrame:
    """Aggregate by host and month: majority badge, outcomes per active listing and covariates."""
    columns = "host_id", "host_superhost", "review_scores_rating"
    listings = with_cleaned_earnings(current, spike_factor, *columns)
    listings = listings.filter(col("host_id").isNotNull())
    rating = col("review_scores_rating")
    badge_flag = when(col("host_superhost").isin("t", "f"), is_superhost().cast("int"))
    return listings.groupBy("host_id", "month").agg(
        (avg(badge_flag) > 0.5).alias("badge"),
        avg("nights").alias("booked_nights"),
        avg("revenue").alias("revenue"),
        count_if("is_replaced").alias("replaced_prices"),
        struct(
            (count("*") > 1).alias("several_listings"),
            floor(avg(when(rating.between(0, 100), rating)) / 5).alias("rating"),
            floor(avg(log2("price"))).alias("price"),
            floor(avg("nights") / 8).alias("nights"),
        ).alias("likeness"),
    )


def _changes_from_baseline(host_months: DataFrame) -> DataFrame:
    """Compute each outcome's change from a baseline month to each event month.

    A month is a baseline if the host had no badge in that month or the previous one. The host is
    treated (`gains`) if they gain it the next month, and is otherwise a control until they do.
    """
    host_window = monthly_window("host_id")
    state = struct("month", "badge", *OUTCOMES)

    def get_event_state(event_month: int) -> Column:
        event_state = lead(state, event_month + 1).over(host_window)
        return event_state.withField("event_month", lit(event_month).cast("bigint"))

    def is_expected_month(event: Column) -> Column:
        return event["month"] == col("month") + event["event_month"] + 1

    def is_treated_by(event_month: Column) -> Column:
        return exists(
            "events", lambda e: e["badge"] & (e["event_month"] <= event_month)
        )

    def compute_change(outcome: str) -> Column:
        return struct(
            lit(outcome).alias("outcome"),
            col(outcome).alias("baseline"),
            (col("event")[outcome] - col(outcome)).alias("change"),
        )

    months_since_badge = col("event.event_month")
    return (
        host_months.withColumn("events", array(*map(get_event_state, EVENT_MONTHS)))
        .withColumn(
            "eligible", ~col("badge") & ~previous_month_value("badge", host_window)
        )
        .filter("eligible")
        .withColumn("events", F.filter("events", is_expected_month))
        .withColumn("event", explode("events"))
        .withColumns(
            {"gains": is_treated_by(lit(0)), "months_since_badge": months_since_badge}
        )
        .filter(col("gains") | ~is_treated_by(months_since_badge))
        .select("*", inline(array(*map(compute_change, OUTCOMES))))
        .filter(col("change").isNotNull())
    )


def _clustered_standard_error(n_matched: Column) -> Column:
    """Return an aggregate expression for the host-clustered standard error of the mean effect.

    A host's `influence` includes the effect multiplied by `exposure`, which is not noise.
    Expanding the square removes that term in the same pass that estimates the effect.
    """
    influence = col("influence")
    exposure = col("exposure")
    effect = try_divide(F.sum("effect"), n_matched)
    explained = effect * (2 * F.sum(influence * exposure) - effect * F.sum(exposure**2))
    return try_divide(
        sqrt(greatest(F.sum(influence**2) - explained, lit(0.0))), n_matched
    )


def estimate_badge_effect(
    current: CurrentRows, spike_factor: float = SPIKE_FACTOR
) -> DataFrame:
    """Estimate the mean effect on nights and revenue per active listing for each event month.

    Hosts are matched within strata of baseline month, portfolio size, rating, price and bookings.
    Treated hosts with no controls in their stratum are counted as `unmatched_hosts`. The standard
    error is clustered by host, since a host can be a control in many months. `replaced_prices`
    counts the price spikes that `with_cleaned_earnings` replaced across the whole input.
    """
    is_treated = col("gains")
    change = col("change")
    event_keys = "outcome", "months_since_badge"
    stratum_keys = [*event_keys, "month", "likeness"]
    host_months = materialise(_aggregate_host_months(current, spike_factor))
    partitioned = repartition_by_size(host_months, ["host_id"], host_months.count())
    changes = _changes_from_baseline(partitioned).select(
        *stratum_keys, "host_id", "gains", "baseline", "change"
    )
    stratum_stats = changes.groupBy(*stratum_keys).agg(
        count_if(is_treated).alias("gainers"),
        count_if(~is_treated).alias("others"),
        avg(change).alias("mean"),
    )
    is_matched = is_treated & (col("others") > 0)
    stratum_size = col("gainers") + col("others")
    weight = when(is_treated, is_matched.cast("int")).otherwise(
        -try_divide("gainers", "others")
    )
    # Apply Bessel's correction, because the stratum mean is estimated from the same rows.
    corrected_weight = weight * sqrt(try_divide(stratum_size, stratum_size - 1))
    host_stats = (
        left_join(changes, materialise(stratum_stats), stratum_keys)
        .filter(col("gainers") > 0)
        .groupBy(*event_keys, "host_id")
        .agg(
            count_if(is_matched).alias("gaining_hosts"),
            count_if(is_treated & ~is_matched).alias("unmatched_hosts"),
            count_if(~is_treated).alias("comparison_host_months"),
            F.sum(when(is_matched, col("baseline"))).alias("baseline"),
            F.sum(weight * change).alias("effect"),
            F.sum(corrected_weight * (change - col("mean"))).alias("influence"),
            F.sum(
                corrected_weight
                * (is_treated.cast("int") - col("gainers") / stratum_size)
            ).alias("exposure"),
        )
    )
    count_columns = "gaining_hosts", "unmatched_hosts", "comparison_host_months"
    n_matched = F.sum("gaining_hosts")
    margin_of_error = Z_SCORE_95 * col("standard_error")
    return (
        host_stats.groupBy(*event_keys)
        .agg(
            *(F.sum(name).alias(name) for name in count_columns),
            *(
                try_divide(F.sum(name), n_matched).alias(name)
                for name in ("baseline", "effect")
            ),
            _clustered_standard_error(n_matched).alias("standard_error"),
        )
        .withColumns(
            {
                "lower_95": col("effect") - margin_of_error,
                "upper_95": col("effect") + margin_of_error,
                "relative_effect": try_divide("effect", "baseline"),
                "replaced_prices": host_months.agg(F.sum("replaced_prices")).scalar(),
            }
        )
    )
