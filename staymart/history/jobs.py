"""Jobs that write the change history of a market's hosts and listings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, month, year

from staymart.functions.measures import earned_revenue
from staymart.history import merges, versions
from staymart.history.deliveries import IncrementalViewUpdater, to_snapshot_rows
from staymart.sources.landing import LISTINGS
from staymart.sources.market import Market
from staymart.sources.store import DATAWAREHOUSE, QUARANTINE, WORK, Warehouse, publish
from staymart.warehouse import corrected, staging
from staymart.warehouse.current import (
    KEY,
    REVENUE_INPUTS,
    load_current_rows,
    filter_valid_keys,
)
from staymart.warehouse.marts import NEIGHBOURHOOD


def host_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an SCD Type 2 history of each host's name, superhost status and neighbourhood."""
    history_df = versions.build_host_history(Market(spark, data_dir).snapshots)
    return publish(history_df, DATAWAREHOUSE, "host_history")


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an SCD Type 2 history of each listing's host, neighbourhood, type and availability."""
    history_df = versions.build_listing_history(load_current_rows(spark, data_dir))
    return publish(history_df, DATAWAREHOUSE, "listing_history")


def listing_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a month-over-month change feed for consumers that do not need full snapshots."""
    changes_df = versions.build_change_feed(load_current_rows(spark, data_dir))
    return publish(
        changes_df, DATAWAREHOUSE, "listing_change_feed", partition_by="month_year"
    )


def upsert_current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each listing's latest state, then upsert the newly landed listing files."""
    market = Market(spark, data_dir)
    warehouse = Warehouse.of(spark)
    latest_states = merges.latest_states(warehouse)
    latest_states.load(market.snapshots)
    incoming_df = to_snapshot_rows(
        staging.check(market.landing(LISTINGS).read(LISTINGS), LISTINGS)
    )
    quarantine = warehouse.table(QUARANTINE, "latest_listing_state")
    latest_states.merge(
        warehouse.table(WORK, "delivery").replace_accepted(
            incoming_df, quarantine.replace
        )
    )
    return latest_states.table.read().select(*KEY, *merges.LATEST_STATE, "outcome")


def merge_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rows scraped within their month, then merge late-arriving rows into their months."""
    snapshots = Market(spark, data_dir).snapshots
    monthly_store = merges.monthly_readings(Warehouse.of(spark))
    monthly_store.load(snapshots.filter(~merges.is_late()))
    monthly_store.merge(snapshots.filter(merges.is_late()))
    output_cols = *KEY, "scrape_id", "scraped_date", *REVENUE_INPUTS, "outcome"
    return monthly_store.table.read().select(*output_cols)


def incremental_neighbourhood_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new files into the corrected neighbourhood mart, recomputing only affected months.

    Snapshots are read only on the first run, to initialise the base table and the mart. Later runs
    read only new files.
    """
    market = Market(spark, data_dir)
    warehouse = Warehouse.of(spark)
    monthly_store = merges.monthly_readings(warehouse, "mart_readings")
    build_report = partial(corrected.monthly_report, grain=NEIGHBOURHOOD)
    mart = merges.MonthlyMaterialisedView(
        warehouse, "incremental_neighbourhood_mart", monthly_store, build_report
    )
    if not mart.table.is_started():
        monthly_store.load(market.snapshots)
        mart.rebuild()
    records = market.listing_file_stream(restore_to=f"{warehouse.root}/landing")
    return IncrementalViewUpdater(records, mart, warehouse).catch_up()


def compact_reading_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge snapshots by scrape month, compact the table and report monthly counts and revenue."""
    snapshots = filter_valid_keys(Market(spark, data_dir).snapshots)
    monthly_store = merges.monthly_readings(Warehouse.of(spark))
    monthly_store.merge_in_batches(
        snapshots, year("scraped_date") * 12 + month("scraped_date")
    )
    monthly_store.table.compact()
    source_counts = snapshots.groupBy("month_year").agg(
        count("*").alias("delivered_rows")
    )
    aggregates = count("*").alias("stored_rows"), F.sum(earned_revenue()).alias(
        "revenue"
    )
    return source_counts.join(
        monthly_store.table.stored().groupBy("month_year").agg(*aggregates),
        "month_year",
    )
