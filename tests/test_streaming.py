"""Test that streams match the batch results regardless of micro-batch boundaries and restarts."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from staymart import schemas
from staymart.sources.landing import LISTINGS, Landing
from staymart.sources.market import Market
from staymart.sources.store import WAREHOUSE_SETTING
from staymart.streaming import feeds, jobs, sql
from staymart.warehouse import staging
from tests.compare import assert_matches_sql, assert_same_rows, data_files, fetch_rows
from tests.markets import (
    make_arrow_table,
    generate_dirty_listing_files,
    make_snapshot,
    write_folder,
)

SQL_BY_STREAM = {
    feeds.NeighbourhoodTotals: sql.STREAM_NEIGHBOURHOOD_KPIS,
    feeds.DistinctReadings: sql.STREAM_DISTINCT_SNAPSHOTS,
    feeds.CurrentListings: sql.STREAM_CURRENT_LISTINGS,
    feeds.WeeklyCoverage: sql.STREAM_WEEKLY_LGA_READINGS,
    feeds.PriceAlerts: sql.STREAM_PRICE_ALERTS,
}


def add_snapshot_file(data_dir: Path, rows) -> Path:
    """Write `rows` as a new Parquet file in the snapshot table under `data_dir`."""
    table_dir = data_dir / "listing_snapshots.parquet"
    table_dir.mkdir(exist_ok=True)
    file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(rows, schemas.SNAPSHOTS), file)
    return file


def stop_before_commit(stream) -> None:
    """Fail the stream between writing and committing a micro-batch, so a restart replays it."""
    original_store = stream.store

    def store_and_fail(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise OSError("power cut")

    stream.store = store_and_fail
    with pytest.raises(StreamingQueryException, match="power cut"):
        stream.catch_up()


@pytest.mark.parametrize("kind", SQL_BY_STREAM)
def test_stream_matches_batch_result_across_restarts(
    spark, tmp_path, warehouse, awkward_market, kind
):
    lookups = (
        [Market(spark, awkward_market).codes] if kind is feeds.WeeklyCoverage else []
    )

    def create_stream():
        return kind(Market(spark, str(tmp_path)).snapshot_stream(), *lookups, warehouse)

    rows = fetch_rows(awkward_market, "FROM listing_snapshots")
    add_snapshot_file(tmp_path, rows[0::3])
    create_stream().catch_up()
    add_snapshot_file(tmp_path, rows[1::3])
    stop_before_commit(create_stream())
    os.utime(add_snapshot_file(tmp_path, rows[2::3]), (1, 1))
    assert_matches_sql(create_stream().catch_up(), SQL_BY_STREAM[kind], awkward_market)


def test_landing_files_are_ingested_exactly_once(spark, tmp_path, warehouse):
    files = list(generate_dirty_listing_files(seed=9).items())
    landing = Landing(spark, write_folder(tmp_path / "landing", dict(files[3:])))
    stop_before_commit(feeds.LandingIngest(landing.stream(LISTINGS), warehouse))
    write_folder(tmp_path / "landing", dict(files[:3]))
    ingest = feeds.LandingIngest(
        landing.stream(LISTINGS, maxFilesPerTrigger=2), warehouse
    )

    validated_df = staging.check(landing.read(LISTINGS), LISTINGS)
    assert_same_rows(ingest.catch_up(), staging.listing_rows(validated_df))
    assert_same_rows(ingest.quarantine.read(), staging.rejected_records(validated_df))


def test_deduplication_does_not_reread_earlier_batches(spark, tmp_path, warehouse):
    def ingest_and_list_files(*listing_ids):
        add_snapshot_file(
            tmp_path,
            [make_snapshot(listing_id, "01_2020") for listing_id in listing_ids],
        )
        feeds.DistinctReadings(
            Market(spark, str(tmp_path)).snapshot_stream(), warehouse
        ).catch_up()
        return data_files(f"{warehouse.root}/staging")

    initial_files = ingest_and_list_files("1", "2")
    for file in initial_files:
        # Corrupt the file so that any attempt to read it fails.
        file.write_bytes(b"unreadable")
    appended_df = spark.read.parquet(
        *map(str, ingest_and_list_files("2", "3", "3") - initial_files)
    )
    assert_same_rows(appended_df.select("listing_id"), [("3",)])


def test_archive_is_fully_ingested_exactly_once(
    spark, warehouse, awkward_market, monkeypatch
):
    monkeypatch.setattr("staymart.sources.archive.PIECE_RECORDS", 25)
    session = spark.newSession()
    session.conf.set(WAREHOUSE_SETTING, warehouse.root)
    for _ in range(2):
        ingested_df = jobs.stream_landing_ingest(session, awkward_market)
        assert_matches_sql(ingested_df, sql.STREAM_LANDING_INGEST, awkward_market)


def test_late_snapshot_retracts_alerts_for_its_month_and_the_next(
    spark, tmp_path, warehouse
):
    def ingest_and_collect_alerts(*rows):
        add_snapshot_file(tmp_path, rows)
        stream = feeds.PriceAlerts(
            Market(spark, str(tmp_path)).snapshot_stream(), warehouse
        )
        return stream.catch_up().select("month_year", "percent_change").collect()

    prices = {"12_2019": 100, "01_2020": 200, "02_2020": 100, "03_2020": 150}
    initial_alerts = ingest_and_collect_alerts(
        *(make_snapshot("1", month, price=price) for month, price in prices.items())
    )
    assert_same_rows(
        initial_alerts, [("01_2020", 100.0), ("02_2020", -50.0), ("03_2020", 50.0)]
    )
    files = data_files(f"{warehouse.root}/datamart")

    assert ingest_and_collect_alerts(
        make_snapshot("1", "01_2020", scrape_id=2, price=149)
    ) == [("03_2020", 50.0)]
    assert ingest_and_collect_alerts(make_snapshot(None, "03_2020")) == [
        ("03_2020", 50.0)
    ]
    changed_partitions = {
        file.parent.name for file in data_files(f"{warehouse.root}/datamart") ^ files
    }
    assert files and f"month={2020 * 12 + 2}" not in changed_partitions
