"""Build SCD Type 2 histories and a change feed from monthly snapshots.

Snapshots are first deduplicated to one row per entity and month, so no window partition has more
rows than there are months, even for a skewed key such as a host with a third of all listings.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    get,
    inline,
    lag,
    lead,
    lit,
    lower,
    row_number,
    struct,
    when,
)

from staymart.functions.months import (
    is_valid_month,
    month_index,
    month_label,
    month_start,
)
from staymart.operators.ranking import max_row_per_key
from staymart.warehouse.current import CurrentRows, previous_month_value, monthly_window

HOST_TRACKED_COLUMNS = ("host_name", "host_superhost", "host_neighbourhood")
LISTING_TRACKED_COLUMNS = (
    "host_id",
    "listing_neighbourhood",
    "property_type",
    "room_type",
    "accommodates",
    "has_availability",
)
CHANGE_FEED_COLUMNS = ("host_id", "price", "has_availability")


def build_host_history(snapshots: DataFrame) -> DataFrame:
    """Build the SCD Type 2 host dimension. A version is valid until the next, even across gaps."""
    valid_rows = snapshots.filter(
        col("host_id").isNotNull() & is_valid_month()
    ).withColumns(
        {"month": month_index(), "host_neighbourhood": lower("host_neighbourhood")}
    )
    monthly = max_row_per_key(
        valid_rows, ["host_id", "month"], ["scrape_id", *HOST_TRACKED_COLUMNS]
    )
    window = monthly_window("host_id")
    state = struct(*HOST_TRACKED_COLUMNS)
    flagged = monthly.withColumn("starts", ~state.eqNullSafe(lag(state).over(window)))
    return flagged.filter("starts").select(
        "host_id",
        row_number().over(window).cast("bigint").alias("version_no"),
        *HOST_TRACKED_COLUMNS,
        month_start(col("month")).alias("valid_from"),
        month_start(lead("month").over(window)).alias("valid_to"),
    )


def build_listing_history(current: CurrentRows) -> DataFrame:
    """Collapse a listing's consecutive unchanged months into versions. `valid_to` is null if open."""
    window = monthly_window("listing_id")
    state = struct(*LISTING_TRACKED_COLUMNS)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rows = current.select(*LISTING_TRACKED_COLUMNS).withColumns(
        {
            "starts": ~state.eqNullSafe(previous_month_value(state, window)),
            "position": row_number().over(window),
            "past_last": count("*").over(unbounded_window) + 1,
        }
    )
    month_count = coalesce(lead("position").over(window), "past_last") - col("position")
    end_month = (col("month") + col("month_count")).cast("int")
    return (
        rows.filter("starts")
        .withColumn("month_count", month_count)
        .select(
            "listing_id",
            month_start(col("month")).alias("valid_from"),
            when(end_month <= current.latest_month(), month_start(end_month)).alias(
                "valid_to"
            ),
            "month_count",
            *LISTING_TRACKED_COLUMNS,
        )
    )


def build_change_feed(current: CurrentRows) -> DataFrame:
    """Return the inserts, updates and deletes between successive months present in the data."""
    window = monthly_window("listing_id")
    values = struct(*CHANGE_FEED_COLUMNS)
    loaded_months = current.months_present()
    step = col("step")
    rows = (
        current.select(*CHANGE_FEED_COLUMNS)
        .withColumn("step", array_position(loaded_months, col("month")).cast("int"))
        .withColumns(
            {
                "old": when(
                    lag(step).over(window) == step - 1, lag(values).over(window)
                ),
                "stays": lead(step).over(window).eqNullSafe(step + 1),
                "next_month": get(loaded_months, step),
            }
        )
    )

    def build_change(
        condition: Column, month_column: str, old: Column, new: Column
    ) -> Column:
        fields = col(month_column).alias("month"), old.alias("old"), new.alias("new")
        return when(condition, struct(*fields))

    changes = array(
        build_change(~values.eqNullSafe(col("old")), "month", col("old"), values),
        build_change(~col("stays"), "next_month", values, lit(None)),
    )
    change_type = when(col("old").isNull(), "insert").when(
        col("new").isNull(), "delete"
    )
    field_paths = (
        f"{side}.{name}" for name in CHANGE_FEED_COLUMNS for side in ("old", "new")
    )
    return (
        rows.select("listing_id", inline(changes))
        .filter(col("month").isNotNull())
        .select(
            "listing_id",
            month_label(col("month")).alias("month_year"),
            change_type.otherwise("update").alias("change_type"),
            *(col(path).alias(path.replace(".", "_")) for path in field_paths),
        )
    )
