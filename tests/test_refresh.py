"""Test that a refresh matches a full build after any sequence of file deliveries and failures."""

from collections import Counter
from pathlib import Path

import pytest

from staymart.cli import main
from staymart.plans.reconcile import reconcile
from staymart.plans.refresh import RefreshError, RunPolicy, purge, refresh
from staymart.plans.sql import with_staging_sources
from staymart.plans.tables import LAYER_BY_TABLE, PUBLISHED_TABLES
from staymart.quality.sql import LISTING_REJECTS
from staymart.sources.files import Location
from staymart.sources.landing import Landing
from staymart.sources.market import Market
from staymart.sources.store import DATAMART, QUARANTINE, STAGING, Table, Warehouse
from staymart.warehouse import sql
from tests.compare import assert_matches_sql, assert_same_rows, data_files, fetch_rows
from tests.markets import make_listing_records, make_snapshot, write_folder

NO_RETRY_DELAY_POLICY = RunPolicy(retry_delay_seconds=0)


@pytest.fixture
def landing(spark, tmp_path, awkward_market) -> Landing:
    files = fetch_rows(
        awkward_market,
        """SELECT file_path, list(record_text ORDER BY record_no)
           FROM (FROM landing_listings UNION ALL FROM landing_lookups) GROUP BY file_path""",
    )
    return Landing(spark, write_folder(tmp_path / "landing", dict(files)))


def assert_matches_full_build(tables, data_dir):
    assert len(tables) == 22
    for name, df in tables.items():
        assert_matches_sql(
            df, with_staging_sources(getattr(sql, name.upper())), data_dir
        )


def inject_write_failures(monkeypatch, failure_counts: dict[str, int]) -> Counter:
    """Fail each table's first N writes, each after committing partial data that looks complete."""
    attempts = Counter()
    original_replace = Table.replace

    def flaky_replace(table, df):
        name = Path(table.path).name
        attempts[name] += 1
        if attempts[name] > failure_counts.get(name, 0):
            return original_replace(table, df)
        original_replace(table, df.limit(1))
        raise OSError("storage is away")

    monkeypatch.setattr(Table, "replace", flaky_replace)
    return attempts


def test_added_and_removed_files_rebuild_only_affected_tables(
    landing, warehouse, awkward_market
):
    landing_dir = Path(landing.folder)
    late_file = landing_dir / "data/01_2021.csv"
    pending_file = late_file.rename(late_file.with_suffix(".part"))
    erroneous_records = make_listing_records(
        [make_snapshot("1", None), make_snapshot("2", None, price="n/a")] * 9
    )
    write_folder(landing_dir, {"data/07_2019.csv": erroneous_records})
    assert (
        refresh(landing, warehouse)["est_rev"].filter("month_year = '07_2019'").count()
        == 1
    )
    lookup_path = warehouse.table(STAGING, "staging_code").path
    lookup_files = data_files(lookup_path)

    pending_file.rename(late_file)
    (landing_dir / "data/07_2019.csv").unlink()
    assert_matches_full_build(refresh(landing, warehouse), awkward_market)
    rejected_df = warehouse.table(QUARANTINE, "staging_listing").read()
    assert (
        rejected_df.count() > 0
        and rejected_df.filter("file_path LIKE '%07_2019%'").isEmpty()
    )
    assert data_files(lookup_path) == lookup_files

    all_files = data_files(warehouse.root)
    refresh(landing, warehouse)
    assert data_files(warehouse.root) == all_files
    refresh(landing, warehouse, rebuild=True)
    assert purge(warehouse) == []
    assert not data_files(warehouse.root) & all_files


def test_refresh_reports_failed_table_and_resumes(
    landing, warehouse, awkward_market, monkeypatch
):
    attempts = inject_write_failures(
        monkeypatch, {"dim_listing": 3, "dm_superhost_score": 4}
    )
    with pytest.raises(RefreshError, match="dm_superhost_score failed 4 times"):
        refresh(landing, warehouse, NO_RETRY_DELAY_POLICY)
    assert attempts["dim_listing"] == attempts["dm_superhost_score"] == 4
    assert not warehouse.table(DATAMART, "dm_property_type").is_complete()

    attempts_before = attempts.copy()
    assert_matches_full_build(
        refresh(landing, warehouse, NO_RETRY_DELAY_POLICY), awkward_market
    )
    assert attempts - attempts_before == {
        "dm_superhost_score": 1,
        "dm_property_type": 1,
    }


def test_reconciliation_detects_unloaded_files_and_duplicate_rows(landing, warehouse):
    tables = refresh(landing, warehouse)
    checks = reconcile(landing, warehouse, tables).collect()
    assert {check.table_name for check in checks} == set(PUBLISHED_TABLES)
    assert all(check.agrees and check.stored for check in checks)

    write_folder(
        Path(landing.folder),
        {"data/03_2021.csv": make_listing_records([make_snapshot("1", None)])},
    )
    tables["est_rev"] = tables["est_rev"].union(tables["est_rev"])
    failed_checks_df = reconcile(landing, warehouse, tables).filter("NOT agrees")
    assert_same_rows(
        failed_checks_df.select("table_name"), [("staging_listing",), ("est_rev",)]
    )


@pytest.fixture(scope="module")
def built(spark, awkward_market):
    landing = Market(spark, awkward_market).landing().as_of_now()
    warehouse = Warehouse.of(spark)
    return landing, warehouse, refresh(landing, warehouse)


@pytest.mark.parametrize("name", PUBLISHED_TABLES)
@pytest.mark.parametrize("damage", ["doubled", "emptied"])
def test_reconciliation_detects_corruption_in_any_table(built, name, damage):
    landing, warehouse, tables = built
    corrupted_df = (
        tables[name].union(tables[name])
        if damage == "doubled"
        else tables[name].limit(0)
    )
    checks = reconcile(
        landing, warehouse, tables | {name: corrupted_df}, [name]
    ).collect()
    assert checks and not any(check.agrees for check in checks)


def test_revenue_overflow_fails_only_tables_that_publish_it(spark, tmp_path, warehouse):
    files = {
        "data/05_2020.csv": make_listing_records(
            [make_snapshot("1", None, price=10**18 - 1)]
        )
    }
    with pytest.raises(RefreshError, match="est_rev"):
        refresh(
            Landing(spark, write_folder(tmp_path / "in", files)),
            warehouse,
            RunPolicy(0),
        )
    missing = {
        n
        for n in PUBLISHED_TABLES
        if not warehouse.table(LAYER_BY_TABLE[n], n).is_complete()
    }
    assert missing == {"est_rev", "property_est_rev"}


def test_version_change_rebuilds_all_tables_with_one_directory_scan(
    landing, warehouse, monkeypatch
):
    before = refresh(landing, warehouse)
    walk_calls, original_walk = [], Location.walk
    monkeypatch.setattr(
        Location,
        "walk",
        lambda folder: walk_calls.append(folder) or original_walk(folder),
    )
    monkeypatch.setattr("staymart.__version__", "next")
    after = refresh(landing, warehouse)
    assert len(walk_calls) == 1
    assert all(
        before[name].inputFiles() != after[name].inputFiles()
        for name in PUBLISHED_TABLES
    )


def test_cli_refreshes_warehouse_and_runs_sql_queries(
    spark, landing, warehouse, awkward_market
):
    output_path = f"{warehouse.root}-answer"
    main(["refresh", landing.folder, warehouse.root])
    main(
        [
            "sql",
            warehouse.root,
            "SELECT * FROM datamart.dm_property_type",
            "--output",
            output_path,
        ]
    )
    expected_sql = with_staging_sources(sql.DM_PROPERTY_TYPE)
    assert_matches_sql(spark.read.parquet(output_path), expected_sql, awkward_market)

    write_folder(
        Path(landing.folder),
        {"data/03_2021.csv": make_listing_records([make_snapshot("1", None)])},
    )
    counts_sql = """SELECT (SELECT count(file_path) FROM raw_listing) AS delivered,
                       (SELECT count(*) FROM staging.staging_listing) AS staged,
                       (SELECT count(*) FROM quarantine WHERE source_name = 'listing') AS unsound"""
    main(["sql", warehouse.root, counts_sql, "--output", f"{output_path}-2"])
    raw_count, staged_count, rejected_count = spark.read.parquet(
        f"{output_path}-2"
    ).first()
    assert raw_count == staged_count + rejected_count and rejected_count > 0


def test_job_output_is_identical_for_landing_folder_and_archive(
    spark, landing, awkward_market
):
    data_dir = Path(landing.folder).parent
    output_path = str(data_dir / "answer")
    main(["run", "listing_rejects", str(data_dir), "--output", output_path])
    assert_matches_sql(spark.read.parquet(output_path), LISTING_REJECTS, awkward_market)
