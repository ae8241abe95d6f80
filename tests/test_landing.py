"""Tests for CSV ingestion from the landing zone. All records, valid or corrupt, are synthetic."""

import csv
import random

import pytest

from staymart import schemas
from staymart.sources.archive import restore
from staymart.sources.landing import CODES, LISTINGS, Landing, UnreadableFileError
from staymart.sources.store import QUARANTINE
from staymart.warehouse import staging
from tests import markets
from tests.compare import assert_same_rows
from tests.markets import (
    format_csv_record,
    make_dataframe,
    make_listing_records,
    make_snapshot,
    make_record_rows,
    write_folder,
)


@pytest.fixture
def small_blocks(spark):
    """Return a session with tiny input splits to simulate reading large files on a cluster."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    return session


def test_maps_fields_by_position_and_preserves_text(spark, tmp_path):
    records = {
        '"x,""y""",plain': ('x,"y"', "plain"),
        '"two\nlines","carriage\r\nreturn"': ("two\nlines", "carriage\r\nreturn"),
        "short": ("short", None),
        "a,b,extra": ("a", "b"),
        '\\N,"NULL"': (None, None),
        '"",NUL': (None, None),
        'null," back\\"': ("null", " back\\"),
        "#1, padded ": ("#1", " padded "),
    }
    folder = write_folder(
        tmp_path, {"data/NSW_LGA_CODE.csv": ['"odd\nheader"', *records]}
    )
    assert_same_rows(
        Landing(spark, folder).read(CODES).drop("file_path"), records.values()
    )


def test_file_patterns_match_full_relative_path(spark, tmp_path):
    matched_paths = ["data/05_2020.csv", "data/late/05_2020_3.csv"]
    unmatched_paths = [
        "data/05_2020_old.csv",
        "data/05_2020.CSV",
        "data/05_2020.csv.bak",
        "data/notes.csv",
    ]
    # Not valid gzip, so the scan fails if it opens this unmatched file.
    unmatched_paths.append("data/05_2020.csv.gz")
    files = dict.fromkeys(
        matched_paths + unmatched_paths,
        make_listing_records([make_snapshot("1", None)]),
    )
    landing = Landing(spark, write_folder(tmp_path / "drop é 1_2.csv", files))
    assert_same_rows(landing.read(LISTINGS).select("file_path"), zip(matched_paths))


def test_records_with_malformed_numbers_are_quarantined_with_raw_values(
    spark, tmp_path, warehouse
):
    rows = [
        make_snapshot("1", None, price="99.5"),
        make_snapshot("2", None, price="$12", accommodates="two"),
    ]
    folder = write_folder(
        tmp_path / "in", {"data/05_2020.csv": make_listing_records(rows)}
    )
    staged_df = staging.load("staging_listing", Landing(spark, folder), warehouse)
    assert_same_rows(
        staged_df.select("listing_id", "price", "month_year"), [("1", 100, "05_2020")]
    )
    quarantined_df = warehouse.table(QUARANTINE, "staging_listing").read()
    assert_same_rows(
        quarantined_df.select("file_path", "listing_id", "price", "malformed_fields"),
        [("data/05_2020.csv", "2", "$12", "accommodates,price")],
    )


def test_hidden_and_empty_files_are_listed_and_never_skipped_silently(spark, tmp_path):
    records = make_listing_records([make_snapshot("1", None)])
    files = {
        "data/_late/12_2020.csv": records,
        "data/[x]{*}/1_2.csv": records,
        "data/01_2021.csv": [],
    }
    landing = Landing(spark, write_folder(tmp_path, files | {"data/.note": ["hello"]}))
    assert_same_rows(
        landing.manifest().select("file_path"), zip([*files, "data/.note"])
    )
    assert_same_rows(landing.read(LISTINGS).select("file_path"), zip(list(files)[:2]))
    with pytest.raises(UnreadableFileError, match="_late"):
        landing.stream(LISTINGS)
    write_folder(tmp_path, {"data/_1_2020.csv": records})
    with pytest.raises(UnreadableFileError, match="_1_2020"):
        landing.read(LISTINGS)


@pytest.mark.parametrize("quoted_line_breaks", [True, False], ids=["whole", "split"])
def test_line_endings_and_unescaped_quotes_parse_consistently_across_file_sizes(
    small_blocks, tmp_path, quoted_line_breaks
):
    records = ['1,a 40" screen', "2,plain"]
    files = {
        "a/NSW_LGA_CODE.csv": ["h", *records],
        "b/NSW_LGA_CODE.csv": ["h", *records * 299],
    }
    folder = write_folder(tmp_path, files, "\r\n")
    for line_sep, suffix in (("\n", "\r"), ("\r\n", "")):
        df = Landing(small_blocks, folder, line_sep, quoted_line_breaks).read(CODES)
        expected = [("1", 'a 40" screen' + suffix), ("2", "plain" + suffix)] * 300
        assert_same_rows(df.drop("file_path"), expected)
    assert (df.rdd.getNumPartitions() > 2) != quoted_line_breaks


def test_restored_archive_matches_original_landing_folder(spark, tmp_path, monkeypatch):
    files = markets.generate_dirty_listing_files(seed=6)
    files["data/09_2020.csv"] = [
        "a third of all records",
        *["1,2\r", '3,a 9" shelf'] * 120,
    ]
    monkeypatch.setattr("staymart.sources.archive.PIECE_RECORDS", 50)
    restored = restore(
        make_dataframe(spark, make_record_rows(files)[::-1], schemas.FILE_RECORDS)
    )
    original = Landing(spark, write_folder(tmp_path, files))
    assert_same_rows(restored.manifest(), original.manifest())
    assert_same_rows(restored.read(LISTINGS), original.read(LISTINGS))
    assert (
        sum("09_2020" in part_file.path for part_file in restored.files_of(LISTINGS))
        == 5
    )


def test_restore_accepts_any_file_name_and_never_overwrites(spark, tmp_path):
    names = ["data/_1_2020.csv", "data/12:00_1.csv", "data/../../1_1.csv"]
    for text, count in (("old", 2), ("new", 3)):
        records = make_record_rows(dict.fromkeys(names[:count], ["h", text]))
        landing = restore(
            make_dataframe(spark, records, schemas.FILE_RECORDS), str(tmp_path / "in")
        )
    actual_df = landing.read(LISTINGS).select("file_path", "listing_id")
    assert_same_rows(actual_df, zip(names, ["old", "old", "new"]))
    assert [path.name for path in tmp_path.iterdir()] == ["in"]


def test_quoted_fields_can_span_block_boundaries(small_blocks, tmp_path):
    files = markets.generate_dirty_listing_files(seed=4)
    files["data/long.csv"] = [
        "h",
        '1,"' + 'a ""line""\n\n' * 400 + '","next\nfield"',
        "2,end",
    ]
    landing = Landing(small_blocks, write_folder(tmp_path, files))
    assert_same_rows(landing.records(), make_record_rows(files))


@pytest.mark.parametrize("last", ["3,sound", '3,a 9" shelf'])
def test_unescaped_quotes_raise_instead_of_merging_records(spark, tmp_path, last):
    folder = write_folder(
        tmp_path, {"data/a.csv": ["h", '1,a 40" screen', "2,sound", last]}
    )
    with pytest.raises(Exception, match="stray quote .* data/a.csv"):
        Landing(spark, folder).records().collect()


@pytest.mark.parametrize(
    ("first", "last"),
    [
        ('1,a 40" screen', '3,a 9" shelf'),
        ('1,a 40" screen', '3,9"'),
        ('1,"open', '3,"again'),
    ],
)
def test_unescaped_quotes_across_blocks_fail_before_record_assembly(
    small_blocks, tmp_path, first, last
):
    folder = write_folder(
        tmp_path, {"data/a.csv": ["h", first, *["2,sound"] * 500, last]}
    )
    with pytest.raises(Exception, match="stray quote .* data/a.csv"):
        Landing(small_blocks, folder).records()


def test_random_fields_round_trip_through_csv(small_blocks, tmp_path):
    rng = random.Random(8)

    def generate_field() -> str:
        return "".join(
            rng.choices('"",,\n\n\r\\ \t#aé🏡', k=rng.choice([1, 2, 3, 9, 200]))
        )

    rows = [(generate_field(), generate_field()) for _ in range(1500)]
    records = [
        format_csv_record(row, rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]))
        for row in rows
    ]
    folder = write_folder(tmp_path, {"data/NSW_LGA_CODE.csv": ["header", *records]})
    landing = Landing(small_blocks, folder)
    assert_same_rows(landing.read(CODES).drop("file_path"), rows)
