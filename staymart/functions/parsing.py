"""Parse raw strings into typed values. None of these functions raise on malformed input."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, regexp_replace, substring, when

# Strings that represent null in source files. Case-sensitive: `null` is an ordinary value.
NULL_TOKENS = ("\\N", "NULL", "NUL", "")

NUMBER = r"\A-?[0-9]{1,18}(\.[0-9]+)?\z"
NUMERIC_ID_PATTERN = r"\A[0-9]{1,18}\z"
ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DAY_FIRST_DATE_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4})\z"


def without_null_tokens(text: Column) -> Column:
    """Replace any null token with null, since Spark's CSV reader supports only one `nullValue`."""
    return when(~text.isin(*NULL_TOKENS), text)


def is_malformed_number(text: Column) -> Column:
    """Check for invalid numbers such as `$120` or `n/a`. Null is not considered malformed."""
    return text.isNotNull() & ~text.rlike(NUMBER)


def whole_number(text: Column) -> Column:
    """Parse a well-formed numeric string as a bigint, rounding half away from zero.

    Only fractional values, which are rare, fall back to the slower decimal cast.
    """
    return coalesce(
        text.try_cast("bigint"), text.try_cast("decimal(19,0)").try_cast("bigint")
    )


def parse_numeric_id(text: Column) -> Column:
    """Parse a digits-only string as a bigint, returning null for anything else."""
    return when(text.rlike(NUMERIC_ID_PATTERN), text.try_cast("bigint"))


def parse_iso_date(text: Column) -> Column:
    """Parse an ISO date such as `2020-11-06`, returning null for anything else."""
    return when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def day_first_date(text: Column) -> Column:
    """Parse a day-first date (`3/9/2009`, `03/09/2009`); other formats and invalid dates give null.

    Converting to ISO order first keeps the result independent of the session's date parser policy.
    """
    iso_text = regexp_replace(text, DAY_FIRST_DATE_PATTERN, "$3-$2-$1")
    return when(text.rlike(DAY_FIRST_DATE_PATTERN), iso_text.try_cast("date"))


def is_malformed_date(text: Column) -> Column:
    """Check whether a value is non-null but not a valid day-first date."""
    return text.isNotNull() & day_first_date(text).isNull()


def extract_file_month(file_path: Column | str = "file_path") -> Column:
    """Extract a listing file's month label (the seven characters after `data/`), unvalidated."""
    return substring(file_path, 6, 7)


def extract_lga_code(census_code: Column | str = "lga_code") -> Column:
    """Extract the five characters after the `LGA` prefix of a census area code."""
    return substring(census_code, 4, 5)
