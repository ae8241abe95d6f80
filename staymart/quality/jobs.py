"""Jobs that audit a market's inputs."""

from pyspark.sql import DataFrame, SparkSession

from staymart.quality import deliveries, readings, schema_audit
from staymart.quality.editions import LookupEdition, edition_impact
from staymart.sources.landing import CODES, LISTINGS, SUBURBS
from staymart.sources.market import Market
from staymart.sources.store import QUARANTINE, STAGING, Warehouse, publish
from staymart.warehouse import star
from staymart.warehouse.current import load_current_rows


def listing_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid listing records in full and list each field error for the provider."""
    invalid_df = deliveries.find_invalid_records(
        Market(spark, data_dir).records(LISTINGS)
    )
    return deliveries.explode_field_errors(
        publish(invalid_df, QUARANTINE, "faulty_listing_records")
    )


def landing_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report record counts per listing file for load reconciliation."""
    return deliveries.load_audit(Market(spark, data_dir).records(LISTINGS))


def snapshot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column by month to detect data drift between deliveries."""
    return readings.profile_columns(Market(spark, data_dir).snapshots)


def snapshot_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage valid snapshots, quarantine invalid ones and count the failures per rule."""
    valid_df, invalid_df = readings.apply_rules(Market(spark, data_dir).snapshots)
    warehouse = Warehouse.of(spark)
    return readings.count_rule_failures(
        warehouse.table(STAGING, "checked_snapshots").replace(valid_df),
        warehouse.table(QUARANTINE, "checked_snapshots").replace(invalid_df),
    )


def duplicate_snapshot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate snapshots and distinguish exact duplicates from conflicting ones."""
    return readings.find_duplicates(Market(spark, data_dir).snapshots)


def unmatched_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List place names with no match in the LGA joins, to guide lookup table updates."""
    market = Market(spark, data_dir)
    return readings.find_unmatched_places(
        market.snapshots, market.codes, market.suburbs
    )


def dimension_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag LGA codes that are duplicated in or missing from a dimension."""
    market = Market(spark, data_dir)
    return schema_audit.key_audit(
        star.fact_table(star.listing_links(market.snapshots, market.codes)),
        star.dim_lga(market.codes, market.suburbs),
        star.dim_census(market.population),
        star.dim_census(market.medians),
    )


def star_join_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much hosts with many listings bias the published mean prices."""
    market = Market(spark, data_dir)
    return schema_audit.join_bias(market.snapshots, market.codes)


def mart_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how loading the latest month restates the published metrics of earlier months."""
    market = Market(spark, data_dir)
    return schema_audit.restatements(market.snapshots, market.codes)


def lookup_edition_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the LGA reassignments that adopting the newly delivered lookups would cause."""
    market = Market(spark, data_dir)
    lookups = (
        market.landing(source).read(source).drop("file_path")
        for source in (CODES, SUBURBS)
    )
    old = LookupEdition(market.codes, market.suburbs)
    new = LookupEdition(*lookups)
    return edition_impact(load_current_rows(spark, data_dir), old, new)
