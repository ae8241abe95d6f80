"""Audits of listing files, run on a raw record table (see `staymart.sources.archive`)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    lower,
    regexp_replace,
    replace,
    size,
    struct,
    transform,
    when,
)

from staymart.functions.parsing import is_malformed_date, is_malformed_number
from staymart.sources.landing import LISTINGS, split_fields
from staymart.warehouse.staging import malformed_fields

FIELDS = LISTINGS.layout.names


def _parse_fields(records: DataFrame) -> DataFrame:
    return LISTINGS.nulls_applied(split_fields(records, LISTINGS))


def _field_error(text: Column, index: Column) -> Column:
    """Return an error struct for the field at `index`, or null if the field is valid."""
    is_numeric = index.isin([FIELDS.index(name) for name in LISTINGS.numbers])
    is_date = index == FIELDS.index("host_since")
    error = struct(
        (index + 1).cast("bigint").alias("field_no"),
        text.alias("field_text"),
        when(is_date, "date").otherwise("number").alias("reason"),
    )
    is_invalid = (is_numeric & is_malformed_number(text)) | (
        is_date & is_malformed_date(text)
    )
    return when(is_invalid, error)


def find_invalid_records(records: DataFrame) -> DataFrame:
    """Return the full records with a malformed number or `host_since`, adding a `faults` array."""
    errors = array_compact(transform(array(*FIELDS), _field_error)).alias("faults")
    parsed_df = _parse_fields(records.filter(col("record_no") > 1))
    return parsed_df.select(*records.columns, errors).filter(size("faults") > 0)


def explode_field_errors(invalid_df: DataFrame) -> DataFrame:
    """Explode the output of `find_invalid_records` into one row per field error.

    Each row identifies the file, record and field so the data provider can correct it.
    """
    return invalid_df.select("file_path", "record_no", inline("faults"))


def load_audit(records: DataFrame) -> DataFrame:
    """Count each listing file's records by outcome and validate its header against the schema."""
    unquoted = regexp_replace("record_text", '"[^"]*"', "")
    field_count = length(unquoted) - length(replace(unquoted, lit(","))) + 1
    is_header = col("record_no") == 1
    header_names = array(*(lower(name) for name in FIELDS))
    matches_schema = (field_count == len(FIELDS)) & (header_names == lit(FIELDS))
    audit_df = _parse_fields(records).select(
        "file_path",
        when(~is_header, field_count).alias("width"),
        when(~is_header, malformed_fields(LISTINGS) == "").alias("loaded"),
        (is_header & matches_schema).alias("is_agreed_header"),
    )
    return audit_df.groupBy("file_path").agg(
        count("width").alias("record_count"),
        count_if(col("width") < len(FIELDS)).alias("short_records"),
        count_if(col("width") > len(FIELDS)).alias("long_records"),
        count_if(~col("loaded")).alias("rejected_records"),
        count_if("loaded").alias("loaded_records"),
        bool_or("is_agreed_header").alias("header_matches"),
    )
