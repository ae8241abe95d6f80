"""Test table overwrites and merges, including recovery from interrupted runs."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from staymart.history.jobs import incremental_neighbourhood_mart
from staymart.history.merges import latest_states, monthly_readings
from staymart.sources.files import Location
from staymart.sources.scratch import (
    CHECKPOINT_DIR_SETTING,
    materialise,
    get_checkpoint_dir,
)
from staymart.sources.store import (
    DATAMART,
    WAREHOUSE_SETTING,
    IncompleteTableError,
    publish,
)
from staymart.warehouse.jobs import dm_host_neighbourhood
from tests import markets
from tests.compare import assert_same_rows, data_files
from tests.markets import (
    generate_dirty_snapshots,
    make_dataframe,
    label,
    make_listing_records,
    make_snapshot,
    write_folder,
)

JANUARY_PARTITION = f"month={2020 * 12}"
FIRST_LOAD = [
    make_snapshot("1", "01_2020"),
    make_snapshot("2", "01_2020"),
    make_snapshot("1", "02_2020"),
]
LATE_ROWS = [
    make_snapshot("1", "01_2020", scrape_id=2, price=None),
    make_snapshot("2", "01_2020", scrape_id=None, price=999),
    make_snapshot("3", "01_2020"),
    make_snapshot("4", "5_2020_"),
]
EXPECTED_MERGED_ROWS = [
    ("1", "01_2020", None, "updated"),
    ("2", "01_2020", 100, "kept"),
    ("3", "01_2020", 100, "inserted"),
    ("1", "02_2020", 100, "kept"),
]


def read_merge_outcomes(target):
    return target.table.read().select("listing_id", "month_year", "price", "outcome")


def test_publish_overwrites_table_in_configured_warehouse(spark, warehouse):
    session = spark.newSession()
    session.conf.set(WAREHOUSE_SETTING, warehouse.root)
    publish(session.range(5), DATAMART, "numbers")
    publish(session.range(7, 9), DATAMART, "numbers")
    assert_same_rows(warehouse.table(DATAMART, "numbers").read(), [(7,), (8,)])


def test_replace_is_atomic_and_failed_writes_are_cleaned_up(spark, warehouse):
    def run_failing_write():
        with pytest.raises(Exception, match="disk full"):
            table.replace(
                spark.range(9).selectExpr("if(id < 8, id, raise_error('disk full')) id")
            )

    table = warehouse.table(DATAMART, "numbers")
    run_failing_write()
    with pytest.raises(IncompleteTableError):
        table.read()
    table.replace(spark.range(2))
    table.note = "finished"
    run_failing_write()
    assert table.note == "finished"
    previous_version_df = table.read()
    table.replace(spark.range(7, 8))
    assert_same_rows(previous_version_df, [(0,), (1,)])
    assert (table.note, table.purge()) == ("", [])
    assert_same_rows(spark.read.parquet(*map(str, data_files(table.path))), [(7,)])


def test_purge_reports_but_keeps_files_from_earlier_applications(
    spark, warehouse, monkeypatch
):
    table = warehouse.table(DATAMART, "numbers")
    table.replace(spark.range(2))
    previous_dir = table.folder()
    files = data_files(table.path)
    monkeypatch.setattr("staymart.sources.files._own_folders", set())
    table.replace(spark.range(3))
    assert table.purge() == [previous_dir] and files < data_files(table.path)


def test_job_tables_share_one_warehouse_root(spark, awkward_market):
    file = Path(
        dm_host_neighbourhood(spark, awkward_market)
        .inputFiles()[0]
        .removeprefix("file:")
    )
    assert (file.parents[3] / "datawarehouse/dim_lga").is_dir()


def test_mart_stays_readable_when_rebuild_fails(spark, warehouse):
    table = warehouse.table(DATAMART, "numbers")
    table.replace(spark.range(2))
    failing_df = spark.range(5).selectExpr(
        "if(id < 4, id, raise_error('bad row')) AS id"
    )
    with pytest.raises(Exception, match="bad row"):
        table.replace(failing_df.distinct())
    assert_same_rows(table.read(), [(0,), (1,)])


def test_merge_is_idempotent_and_leaves_other_partitions_untouched(spark, warehouse):
    monthly = monthly_readings(warehouse)
    monthly.load(make_dataframe(spark, FIRST_LOAD))
    files = data_files(monthly.table.path)
    for _ in range(2):
        monthly.merge(make_dataframe(spark, LATE_ROWS))
        assert_same_rows(read_merge_outcomes(monthly), EXPECTED_MERGED_ROWS)
    assert {file.parent.name for file in data_files(monthly.table.path) ^ files} == {
        JANUARY_PARTITION
    }


@pytest.mark.parametrize("table", [latest_states, monthly_readings])
def test_small_merge_does_not_read_or_rewrite_existing_files(spark, warehouse, table):
    target = table(warehouse)
    target.load(
        make_dataframe(spark, [make_snapshot(str(n), "01_2020") for n in range(2000)])
    )
    files = data_files(target.table.path)
    for file in files:
        # Corrupt the file so that any attempt to read it fails.
        file.write_bytes(b"unreadable")
    target.merge(
        make_dataframe(
            spark, [make_snapshot(str(n), "01_2020", scrape_id=2) for n in range(100)]
        )
    )
    assert all(file.read_bytes() == b"unreadable" for file in files)
    new_files = map(str, data_files(target.table.path) - files)
    assert spark.read.parquet(*new_files).count() == 100


def test_merge_and_compaction_lose_no_data_when_commit_fails(
    spark, warehouse, monkeypatch
):
    def assert_recovers_from_failed_commit(operation) -> None:
        before = read_merge_outcomes(monthly).collect()
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(
                Location, "move_to", Mock(side_effect=OSError("connection lost"))
            )
            operation()
        assert_same_rows(read_merge_outcomes(monthly), before)
        operation()
        assert_same_rows(read_merge_outcomes(monthly), EXPECTED_MERGED_ROWS)

    monthly = monthly_readings(warehouse)
    monthly.load(make_dataframe(spark, FIRST_LOAD))
    initial_files = data_files(monthly.table.path)
    assert_recovers_from_failed_commit(
        lambda: monthly.merge(make_dataframe(spark, LATE_ROWS))
    )
    assert_recovers_from_failed_commit(monthly.table.compact)

    files = data_files(monthly.table.path)
    assert len(files) == 2 and spark.read.parquet(*map(str, files)).count() == len(
        EXPECTED_MERGED_ROWS
    )
    assert {file.parent.name for file in files - initial_files} == {JANUARY_PARTITION}
    monthly.merge(make_dataframe(spark, FIRST_LOAD))
    assert_same_rows(read_merge_outcomes(monthly), EXPECTED_MERGED_ROWS)


@pytest.mark.parametrize("table", [latest_states, monthly_readings])
def test_incremental_merges_match_full_load(spark, warehouse, table):
    rows = generate_dirty_snapshots(seed=11, listings=60)
    target = table(warehouse)
    for batch in (rows[2::3], rows[0::3], rows[1::3] + rows[2::3]):
        target.merge(make_dataframe(spark, batch))
    merged_rows = target.table.read().drop("outcome").collect()
    target.load(make_dataframe(spark, rows))
    assert_same_rows(merged_rows, target.table.read().drop("outcome"))


def test_new_file_recomputes_only_its_month_and_the_next(spark, warehouse, tmp_path):
    def ingest_and_collect_mart(files):
        write_folder(tmp_path / "landing", files)
        mart_df = incremental_neighbourhood_mart(session, str(tmp_path))
        return mart_df.select(
            "month_year", "total_listings", "percentage_change_active"
        ).collect()

    session = spark.newSession()
    session.conf.set(WAREHOUSE_SETTING, warehouse.root)
    markets.write_market(
        tmp_path, listing_snapshots=[make_snapshot("1", label(n)) for n in range(4)]
    )
    ingest_and_collect_mart({"data/01_2020.csv": make_listing_records([])})
    initial_files = data_files(f"{warehouse.root}/datamart")

    mart_rows = ingest_and_collect_mart(
        {"data/02_2020.csv": make_listing_records([make_snapshot("2", None)])}
    )
    assert_same_rows(
        mart_rows, zip(map(label, range(4)), [1, 2, 1, 1], [None, 100.0, -50.0, 0.0])
    )
    rewritten_partitions = {
        file.parent.name
        for file in data_files(f"{warehouse.root}/datamart") - initial_files
    }
    assert rewritten_partitions == {f"month={2020 * 12 + 1}", f"month={2020 * 12 + 2}"}

    files = data_files(warehouse.root)
    assert_same_rows(ingest_and_collect_mart({}), mart_rows)
    assert data_files(warehouse.root) == files


def test_materialise_writes_to_session_checkpoint_dir(spark):
    checkpoint_uri = Path(get_checkpoint_dir(spark).removeprefix("file:")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialise(spark.range(3)).inputFiles()
    )


def test_checkpoint_dir_has_no_local_fallback_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={CHECKPOINT_DIR_SETTING: "hdfs:///work"}, sparkContext=cluster_context
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///work"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=cluster_context))
