"""Jobs that run one stream over a market's available data and return its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, lit

from staymart.functions.measures import is_active
from staymart.sources.market import Market
from staymart.sources.store import Warehouse
from staymart.streaming import feeds


def stream_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each new listing file once and return control totals per file."""
    warehouse = Warehouse.of(spark)
    records = Market(spark, data_dir).listing_file_stream(
        restore_to=f"{warehouse.root}/landing"
    )
    loaded_df = feeds.LandingIngest(records, warehouse).catch_up()
    return loaded_df.groupBy("file_path", "month_year").agg(
        count("*").alias("loaded_rows"),
        count_if(is_active()).alias("active_rows"),
        coalesce(F.sum("price"), lit(0)).alias("price_sum"),
    )


def stream_neighbourhood_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update neighbourhood KPIs between batch refreshes."""
    snapshots = Market(spark, data_dir).snapshot_stream()
    return feeds.NeighbourhoodTotals(snapshots, Warehouse.of(spark)).catch_up()


def stream_distinct_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a deduplicated copy of the snapshot feed, dropping only exact duplicates."""
    snapshots = Market(spark, data_dir).snapshot_stream()
    return feeds.DistinctReadings(snapshots, Warehouse.of(spark)).catch_up()


def stream_current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each listing's latest state. Late snapshots never overwrite newer ones."""
    snapshots = Market(spark, data_dir).snapshot_stream()
    return feeds.CurrentListings(snapshots, Warehouse.of(spark)).catch_up()


def stream_weekly_lga_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain weekly counts per LGA to detect data collection gaps early."""
    market = Market(spark, data_dir)
    stream = feeds.WeeklyCoverage(
        market.snapshot_stream(), market.codes, Warehouse.of(spark)
    )
    return stream.catch_up()


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of listings whose price changed by at least 50% month over month."""
    snapshots = Market(spark, data_dir).snapshot_stream()
    return feeds.PriceAlerts(snapshots, Warehouse.of(spark)).catch_up()
