"""Staging layer: parse raw text into named, typed columns, one row per record.

A record with a malformed number does not fail the load and is not silently dropped. It is written
unchanged to the quarantine layer, with its file path and the names of the invalid fields.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    lit,
    split,
    struct,
    when,
    zip_with,
)

from staymart.functions.parsing import (
    extract_file_month,
    is_malformed_number,
    whole_number,
)
from staymart.sources import landing
from staymart.sources.landing import Landing, Source
from staymart.sources.store import QUARANTINE, REJECTED_COLUMN, STAGING, Warehouse

STAGING_TABLES = {
    "staging_listing": landing.LISTINGS,
    "staging_code": landing.CODES,
    "staging_suburb": landing.SUBURBS,
    "staging_g01": landing.POPULATION,
    "staging_g02": landing.MEDIANS,
}


def malformed_fields(source: Source) -> Column:
    """Return the comma-separated names of malformed numeric fields; empty for a valid record."""
    values = array(*source.numbers)
    names = split(lit(",".join(source.numbers)), ",")
    malformed = zip_with(
        values, names, lambda raw, name: when(is_malformed_number(raw), name)
    )
    return array_join(malformed, ",")


def check(raw_df: DataFrame, source: Source) -> DataFrame:
    """Add the `malformed_fields` column that `accepted` and `rejected_records` filter on."""
    return raw_df.withColumn("malformed_fields", malformed_fields(source))


def accepted(checked_df: DataFrame, source: Source) -> DataFrame:
    """Return the valid records, with numeric fields rounded to integers."""
    valid_df = checked_df.filter(col("malformed_fields") == "").drop("malformed_fields")
    return valid_df.withColumns(
        {name: whole_number(col(name)) for name in source.numbers}
    )


def rejected_records(checked_df: DataFrame) -> DataFrame:
    """Return the invalid records with their raw string values."""
    return checked_df.filter(col("malformed_fields") != "")


def cast_and_flag_rejects(checked_df: DataFrame, source: Source) -> DataFrame:
    """Round numeric fields to integers, keeping invalid raw records in `REJECTED_COLUMN`."""
    raw_record = when(col("malformed_fields") != "", struct(*checked_df.columns))
    casts = {name: whole_number(col(name)) for name in source.numbers}
    return checked_df.withColumns({REJECTED_COLUMN: raw_record, **casts}).drop(
        "malformed_fields"
    )


def _with_file_month(listings: DataFrame) -> DataFrame:
    return listings.drop("scrape_id", "scraped_date").withColumn(
        "month_year", extract_file_month()
    )


def listing_rows(checked_df: DataFrame) -> DataFrame:
    """Return valid listing records without scrape metadata, tagged with their file's month."""
    return _with_file_month(accepted(checked_df, landing.LISTINGS))


def load(name: str, folder: Landing, warehouse: Warehouse) -> DataFrame:
    """Overwrite a staging table and its quarantine table, parsing the landing files once."""
    source = STAGING_TABLES[name]
    table = warehouse.table(STAGING, name)
    if not source.numbers:
        return table.replace(folder.read(source).drop("file_path"))
    df = cast_and_flag_rejects(check(folder.read(source), source), source)
    df = _with_file_month(df) if source is landing.LISTINGS else df
    return table.replace_accepted(
        df.drop("file_path"), warehouse.table(QUARANTINE, name).replace
    )
