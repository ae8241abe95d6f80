"""Stream definitions. Each class connects a source to the warehouse tables that it maintains."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count,
    count_if,
    current_timestamp,
    explode,
    lit,
    lower,
    max_by,
    size,
    struct,
    try_divide,
    when,
)

from staymart.functions.measures import (
    booked_nights,
    if_active,
    is_active,
    is_inactive,
    revenue,
)
from staymart.functions.months import month_index, month_label, week_start
from staymart.functions.ratios import percent_change
from staymart.history.merges import listing_bucket
from staymart.operators.joins import union_by_name
from staymart.sources.commits import MergeOnReadTable, last_write_wins
from staymart.sources.landing import LISTINGS
from staymart.sources.scratch import held
from staymart.sources.store import (
    DATAMART,
    DATAWAREHOUSE,
    QUARANTINE,
    STAGING,
    Warehouse,
)
from staymart.streaming.batch_log import BatchLog
from staymart.streaming.runner import Stream
from staymart.warehouse import staging
from staymart.warehouse.current import (
    REVENUE_INPUTS,
    required_precedence_columns,
    filter_valid_keys,
)
from staymart.warehouse.marts import NEIGHBOURHOOD
from staymart.warehouse.places import with_listing_lga
from staymart.warehouse.star import dim_listing

WEEKLY_SUMS = ("readings", "active_readings", "price_sum", "price_count")


class LandingIngest(Stream):
    """Appends listing files from `Landing.stream` to staging and quarantine tables."""

    name = "streamed_listings"

    def __init__(self, records: DataFrame, warehouse: Warehouse):
        checked_df = staging.check(records, LISTINGS)
        super().__init__(checked_df, warehouse)
        self.loaded = BatchLog(
            warehouse, STAGING, self.name, staging.listing_rows(checked_df).schema
        )
        self.quarantine = BatchLog(warehouse, QUARANTINE, self.name, checked_df.schema)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with held(batch_df):
            self.quarantine.append(staging.rejected_records(batch_df), batch_id)
            self.loaded.append(staging.listing_rows(batch_df), batch_id)

    def read(self) -> DataFrame:
        return self.loaded.read()


class NeighbourhoodTotals(Stream):
    """Maintains running counts, price range, stays and revenue, with one state row per output row."""

    name = "live_neighbourhood_kpis"
    output_mode = "complete"

    def __init__(self, snapshots: DataFrame, warehouse: Warehouse):
        active_price = if_active(col("price"))
        totals = (
            dim_listing(snapshots)
            .groupBy(*NEIGHBOURHOOD.keys)
            .agg(
                count("*").alias("total_rows"),
                count_if(is_active()).alias("active_rows"),
                count_if(is_inactive()).alias("inactive_rows"),
                F.min(active_price).alias("min_price"),
                F.max(active_price).alias("max_price"),
                F.sum(if_active(booked_nights())).alias("total_number_of_stays"),
                F.sum(revenue()).alias("rev"),
            )
        )
        super().__init__(totals, warehouse)
        self.table = warehouse.table(DATAMART, self.name)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.replace(batch_df)

    def read(self) -> DataFrame:
        return self.table.read()


def _flag_new_keys(df: DataFrame, keys: list[str], *aggregates: Column) -> DataFrame:
    """Aggregate by `keys`, setting `is_new` for keys first seen in the current batch.

    Seen keys are kept in the state store. Unlike `dropDuplicates`, partial aggregation combines
    duplicates before the shuffle, avoiding hot keys. Batches are identified by their timestamp,
    which is preserved on replay.
    """
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    timestamped_df = df.withColumn("batch_time", current_timestamp())
    return timestamped_df.groupBy(*keys).agg(is_new, *aggregates)


class DistinctReadings(Stream):
    """Deduplicates snapshots, regardless of how often or how late they are redelivered.

    Nearly all snapshots are unique, so partial aggregation would hold a whole batch in memory.
    Instead, each row is looked up in the disk-backed state store.
    """

    name = "distinct_snapshots"

    def __init__(self, snapshots: DataFrame, warehouse: Warehouse):
        super().__init__(snapshots.dropDuplicates(), warehouse)
        self.log = BatchLog(warehouse, STAGING, self.name, snapshots.schema)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.log.append(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.log.read()


class CurrentListings(Stream):
    """Tracks each listing's latest snapshot and observed months, with one state row per listing.

    Each batch appends the changed listings. Run `table.compact()` periodically.
    """

    name = "live_listing_state"
    output_mode = "update"

    def __init__(self, snapshots: DataFrame, warehouse: Warehouse):
        latest = F.max(struct("month", *required_precedence_columns(REVENUE_INPUTS)))
        states = (
            filter_valid_keys(snapshots)
            .withColumn("month", month_index())
            .groupBy("listing_id")
            .agg(
                month_label(latest["month"]).alias("month_year"),
                latest["host_id"].alias("host_id"),
                lower(latest["listing_neighbourhood"]).alias("listing_neighbourhood"),
                *(latest[name].alias(name) for name in REVENUE_INPUTS),
                month_label(F.min("month")).alias("first_month_year"),
                size(collect_set("month")).cast("bigint").alias("months_seen"),
            )
            .withColumn("bucket", listing_bucket())
        )
        super().__init__(states, warehouse)
        upsert = last_write_wins(["listing_id"])
        self.table = MergeOnReadTable(
            warehouse, DATAWAREHOUSE, self.name, states.schema, upsert
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(batch_df)

    def read(self) -> DataFrame:
        return self.table.read().drop("bucket")


def _weekly_aggregates(snapshots: DataFrame, lga_codes: DataFrame) -> DataFrame:
    """For each week and LGA, return a running totals row (null `listing`) and a row per listing."""
    dated_df = snapshots.filter(col("scraped_date").isNotNull())
    dated_df = dated_df.withColumn(
        "listing_neighbourhood", lower("listing_neighbourhood")
    )
    active_price = if_active(col("price"))
    is_total = col("listing").isNull()
    measures = lit(1), is_active(), active_price, active_price.isNotNull()
    sums = (F.sum(when(is_total, measure.cast("bigint"))) for measure in measures)
    df = with_listing_lga(dated_df, lga_codes).withColumn(
        "week_start", week_start("scraped_date")
    )
    rollup_keys = array_distinct(array("listing_id", lit(None)))
    df = df.withColumn("listing", explode(rollup_keys))
    aggregates = (total.alias(name) for total, name in zip(sums, WEEKLY_SUMS))
    return _flag_new_keys(df, ["week_start", "lga_code", "listing"], *aggregates)


class WeeklyCoverage(Stream):
    """Counts snapshots and distinct listings per LGA and scrape week.

    Distinct counts are not additive across batches, so each batch adds its count of first-seen
    listings to the result table. The table's size is bounded by the number of weeks and LGAs.
    """

    name = "weekly_lga_readings"
    output_mode = "update"

    def __init__(
        self, snapshots: DataFrame, lga_codes: DataFrame, warehouse: Warehouse
    ):
        super().__init__(_weekly_aggregates(snapshots, lga_codes), warehouse)
        self.table = warehouse.table(DATAMART, self.name)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        df = batch_df.withColumns({"listings": lit(0), "batch_id": lit(-1)})
        if self.table.is_complete():
            df = union_by_name([df, self.table.read()])
        is_replay = F.max("batch_id") == batch_id
        new_listing_count = when(is_replay, 0).otherwise(
            count(when(df.is_new, df.listing))
        )
        totals = df.groupBy("week_start", "lga_code").agg(
            (F.sum("listings") + new_listing_count).alias("listings"),
            *(max_by(name, "readings").alias(name) for name in WEEKLY_SUMS),
        )
        self.table.replace(totals.withColumn("batch_id", lit(batch_id)))

    def read(self) -> DataFrame:
        count_columns = "readings", "listings", "active_readings"
        mean_price = try_divide("price_sum", "price_count").alias("avg_active_price")
        return self.table.read().select(
            "week_start", "lga_code", *count_columns, mean_price
        )


def _is_price_jump(previous: Column, price: Column) -> Column:
    """Return whether the price changed by at least 50%, or null unless both prices are positive."""
    return when((previous > 0) & (price > 0), 2 * F.abs(price - previous) >= previous)


def _price_pairs(snapshots: DataFrame) -> DataFrame:
    """Pair each listing's latest price in a month with the previous month's, in one state row.

    Pairs are filtered out if no combination of observed prices reaches the alert threshold, since
    they have no alert to raise or retract.
    """
    snapshot = struct(*required_precedence_columns(["price"]))
    valid_price = when(col("price") > 0, col("price"))
    is_prev = col("step") == 1
    is_curr = col("step") == 0

    def min_if(condition: Column) -> Column:
        return F.min(when(condition, valid_price))

    def max_if(condition: Column) -> Column:
        return F.max(when(condition, valid_price))

    may_alert = _is_price_jump(min_if(is_prev), max_if(is_curr)) | _is_price_jump(
        max_if(is_prev), min_if(is_curr)
    )
    return (
        filter_valid_keys(snapshots)
        .withColumn("step", explode(lit([0, 1])))
        .groupBy("listing_id", (month_index() + col("step")).alias("month"))
        .agg(
            F.max(when(is_prev, snapshot))["price"].alias("previous_price"),
            F.max(when(is_curr, snapshot))["price"].alias("price"),
            may_alert.alias("could_jump"),
        )
        .filter("could_jump")
        .select("listing_id", "previous_price", "price", "month")
    )


class PriceAlerts(Stream):
    """Maintains active price alerts. A late snapshot can raise, update or retract an alert.

    Each batch appends the changed price pairs. Run `table.compact()` periodically.
    """

    name = "price_alerts"
    output_mode = "update"

    def __init__(self, snapshots: DataFrame, warehouse: Warehouse):
        pairs = _price_pairs(snapshots)
        upsert = last_write_wins(["listing_id", "month"])
        super().__init__(pairs, warehouse)
        self.table = MergeOnReadTable(
            warehouse, DATAMART, self.name, pairs.schema, upsert
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(batch_df)

    def read(self) -> DataFrame:
        previous = col("previous_price")
        price = col("price")
        month = month_label(col("month")).alias("month_year")
        change = percent_change(price, previous).alias("percent_change")
        alerts = self.table.read().filter(_is_price_jump(previous, price))
        return alerts.select("listing_id", month, previous, price, change)
