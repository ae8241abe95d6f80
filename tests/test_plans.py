"""Test the scans and shuffles in the jobs' physical plans."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import rank

from staymart.analytics.jobs import top_hosts
from staymart.registry import all_jobs
from staymart.sources.market import Market
from staymart.warehouse.marts import count_keys
from tests.compare import UNSCALABLE_PLAN_PATTERN, physical_plan

MARKET_KEY_COLUMNS = {"listing_neighbourhood", "month_year"}


@pytest.fixture
def verbose(spark):
    """Raise the metadata length limit so plans show each scan's full column list."""
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    yield spark
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_plan_check_detects_unscalable_operators(spark):
    df = spark.range(100, numPartitions=4)
    ranked_df = df.withColumn("place", rank().over(Window.orderBy("id")))
    for unscalable_df in (ranked_df, df.join(df.toDF("other")), df.coalesce(1)):
        assert UNSCALABLE_PLAN_PATTERN.search(physical_plan(unscalable_df))


@pytest.mark.parametrize(
    ("job", "needed"),
    [
        ("total_stays", MARKET_KEY_COLUMNS | {"has_availability", "availability_30"}),
        ("percent_change", MARKET_KEY_COLUMNS | {"has_availability"}),
        ("est_rev", MARKET_KEY_COLUMNS | {"listing_id", "price", "availability_30"}),
    ],
)
def test_simple_marts_scan_once_with_column_pruning(
    verbose, tiny_market, checked_plans, job, needed
):
    all_jobs()[job](verbose, tiny_market)
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*?)>", "".join(checked_plans))
    assert set(re.findall(r"(\w+):", read_schema)) == needed


def test_top_hosts_reuses_current_rows_shuffle(verbose, tiny_market):
    result = top_hosts(verbose, tiny_market)
    result.collect()
    final_plan = physical_plan(result).split("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1
    assert (
        "review_scores" not in final_plan and "PushedFilters: [IsNotNull" in final_plan
    )


def test_marts_do_not_force_broadcast_joins(spark, tiny_market, checked_plans):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for job in (
        "dm_listing_neighbourhood",
        "dm_host_neighbourhood",
        "corrected_host_mart",
    ):
        all_jobs()[job](session, tiny_market)
    assert not [plan for plan in checked_plans if "Broadcast" in plan]


@pytest.mark.parametrize("job", ["dm_listing_neighbourhood", "dm_property_type"])
def test_final_marts_scan_snapshots_three_times(
    verbose, tiny_market, checked_plans, job
):
    all_jobs()[job](verbose, tiny_market)
    _, mart_plan = checked_plans
    market = Market(verbose, tiny_market)
    counts_df = count_keys(market.snapshots, market.codes)
    counts_df.collect()
    counts_plan = physical_plan(counts_df).split("== Initial Plan ==")[0]
    assert (counts_plan + mart_plan).count("listing_snapshots.parquet") == 3
