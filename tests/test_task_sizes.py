"""Tests that task counts scale with row counts and shuffles of full snapshot rows are minimised."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from staymart.history.merges import (
    MonthlyMaterialisedView,
    latest_states,
    monthly_readings,
)
from staymart.registry import all_jobs
from staymart.sources.market import Market
from staymart.streaming.feeds import DistinctReadings
from staymart.warehouse.current import CurrentRows
from tests.compare import assert_same_rows, data_files, physical_plan
from tests.markets import make_dataframe, label, make_snapshot, write_market

TASK_ROWS = 100
SNAPSHOTS = [
    make_snapshot(str(listing), label(month), host_id=str(listing))
    for listing in range(400)
    for month in range(4)
]
NUM_TASKS = len(SNAPSHOTS) // TASK_ROWS
HOT_KEY_SNAPSHOTS = [
    make_snapshot("flood", label(0), scrape_id=scrape_id) for scrape_id in range(1000)
]

JOBS_ON_CURRENT_ROWS = [
    "listing_change_feed",
    "listing_cohort_retention",
    "listing_history",
    "repeat_listing_price_index",
    "listing_lineage",
    "relisted_listing_matches",
    "delisting_risk",
    "superhost_badge_effect",
    "review_velocity",
    "price_model",
    "booked_nights_forecast",
    "monthly_listing_fact",
    "neighbourhood_revenue_forecast",
    "replace_table",
    "revenue_change_bridge",
]


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr("staymart.operators.partitions.TASK_ROWS", TASK_ROWS)


@pytest.fixture(scope="module")
def market(tmp_path_factory) -> str:
    return write_market(tmp_path_factory.mktemp("market"), listing_snapshots=SNAPSHOTS)


def count_shuffles(plans: list[str]) -> list[int]:
    return [plan.count("Exchange ") for plan in plans]


def test_merge_and_compaction_shuffle_snapshots_once(
    spark, warehouse, market, checked_plans
):
    snapshots_df = Market(spark, market).snapshots
    monthly = monthly_readings(warehouse)
    monthly.merge_in_batches(
        snapshots_df.union(snapshots_df), col("listing_id").cast("int") % 2
    )
    assert not [plan for plan in checked_plans if "Sort" in plan]
    monthly.table.compact()
    assert count_shuffles(checked_plans) == [0, 0, 0, 1]
    assert_same_rows(monthly.table.stored().select(*snapshots_df.columns), SNAPSHOTS)


def test_single_merge_of_month_resolves_duplicate_keys(spark, warehouse):
    monthly = monthly_readings(warehouse)
    monthly.merge(make_dataframe(spark, HOT_KEY_SNAPSHOTS * 2))
    assert_same_rows(
        monthly.table.read().select("scrape_id", "outcome"), [(999, "inserted")]
    )
    assert monthly.table.compact() == [] and not monthly.table.fragmented()
    (file,) = data_files(monthly.table.path)
    stored_df = spark.read.parquet(str(file))
    assert_same_rows(stored_df.select("scrape_id", "outcome"), [(999, "inserted")])


@pytest.mark.parametrize("table", [latest_states, monthly_readings])
def test_load_shuffles_once_and_bounds_file_count(
    spark, warehouse, market, checked_plans, table
):
    target = table(warehouse)
    target.load(Market(spark, market).snapshots)
    files = data_files(target.table.path)
    assert count_shuffles(checked_plans) == [1]
    assert NUM_TASKS <= len(files) < NUM_TASKS + len({file.parent for file in files})


def test_late_snapshot_deduplication_scales_tasks_with_row_count(spark, warehouse):
    monthly = monthly_readings(warehouse)
    monthly.load(make_dataframe(spark, HOT_KEY_SNAPSHOTS[:1]))
    monthly.merge(make_dataframe(spark, HOT_KEY_SNAPSHOTS[1:]))
    merged_df = monthly.table.read().select("scrape_id", "outcome")
    assert re.search(
        rf"rangepartitioning\(.*, {len(HOT_KEY_SNAPSHOTS) // TASK_ROWS}\)",
        physical_plan(merged_df),
    )
    assert_same_rows(merged_df, [(999, "updated")])


@pytest.mark.parametrize("job", JOBS_ON_CURRENT_ROWS)
def test_snapshots_are_sorted_only_after_shuffle_sized_by_row_count(
    spark, market, monkeypatch, job
):
    def raise_with_plan(writer, *_):
        raise InterruptedError(physical_plan(writer._df))

    monkeypatch.setattr(DataFrameWriter, "parquet", raise_with_plan)
    with pytest.raises(InterruptedError) as exc_info:
        all_jobs()[job](spark, market).write.parquet("unused")
    shuffle_pattern = rf"Exchange hashpartitioning\(listing_id#\d+, {NUM_TASKS}\)"
    post_shuffle_plan, pre_shuffle_plan = re.split(shuffle_pattern, str(exc_info.value))
    assert "Sort" not in pre_shuffle_plan.partition("FileScan")[0]
    assert "hashpartitioning(listing_id" not in post_shuffle_plan


def test_hot_key_is_partially_deduplicated_before_shuffle(spark):
    current_df = (
        CurrentRows(make_dataframe(spark, SNAPSHOTS + HOT_KEY_SNAPSHOTS))
        .select("scrape_id")
        .drop("month")
    )
    _, pre_shuffle_plan = re.split(
        r"Exchange hashpartitioning\(listing_id#\d+, 26\)", physical_plan(current_df)
    )
    assert "row_number(), 1, Partial" in pre_shuffle_plan
    assert_same_rows(
        current_df,
        [(row[0], row[-1], row[1]) for row in SNAPSHOTS + HOT_KEY_SNAPSHOTS[-1:]],
    )


def test_streaming_deduplication_does_not_buffer_batch(
    spark, warehouse, market, capsys
):
    stream = DistinctReadings(Market(spark, market).snapshot_stream(), warehouse)
    query = stream.start(availableNow=True)
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "FileScan" in plan and not re.search("Aggregate|Sort", plan)
    assert_same_rows(stream.read(), SNAPSHOTS)


def test_superhost_badge_effect_scales_tasks_with_row_count(spark, market):
    plan = physical_plan(all_jobs()["superhost_badge_effect"](spark, market))
    assert re.findall(r"hashpartitioning\(.*host_id.*, (\d+)\)", plan) == [
        str(NUM_TASKS)
    ]


def test_booked_nights_forecast_scales_tasks_with_row_count(
    spark, market, checked_plans
):
    all_jobs()["booked_nights_forecast"](spark, market)
    assert (
        re.findall(r"hashpartitioning\(.*, (\d+)\)", "".join(checked_plans))
        == [str(NUM_TASKS)] * 2
    )


def test_listing_segments_scales_tasks_with_row_count(spark, market, checked_plans):
    all_jobs()["listing_segments"](spark, market)
    shuffle_pattern = (
        rf"Exchange hashpartitioning\(listing_id#\d+, month_year#\d+, {NUM_TASKS}\)"
    )
    _, pre_shuffle_plan = re.split(shuffle_pattern, checked_plans[0])
    assert "Sort" not in pre_shuffle_plan


def test_monthly_view_aggregation_scales_tasks_with_row_count(
    spark, warehouse, checked_plans
):
    def count_listings_by_host(current_rows):
        return current_rows.select("host_id").groupBy("host_id", "month_year").count()

    monthly = monthly_readings(warehouse)
    view = MonthlyMaterialisedView(
        warehouse, "listings_by_host", monthly, count_listings_by_host
    )
    original_shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    monthly.load(make_dataframe(spark, SNAPSHOTS))
    view.rebuild()
    view.update(monthly.merge(make_dataframe(spark, SNAPSHOTS)))
    task_counts = re.findall(
        r"hashpartitioning\(host_id.*, (\d+)\)", "".join(checked_plans)
    )
    assert task_counts == [str(NUM_TASKS), str(2 * NUM_TASKS)]
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_shuffle_partitions
    assert_same_rows(view.read(), [(row[0], row[-1], 1) for row in SNAPSHOTS])
