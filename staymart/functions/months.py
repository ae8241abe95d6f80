"""Calendar arithmetic on `MM_YYYY` labels.

Labels do not sort chronologically (`01_2021` sorts before `12_2020`), so calendar logic uses a
month index: the number of months since year 0. Consecutive months differ by one.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_sub,
    floor,
    lit,
    lpad,
    make_date,
    rlike,
    substring,
    weekday,
)

MONTH_LABEL_PATTERN = r"\A(0[1-9]|1[0-2])_[0-9]{4}\z"


def is_valid_month(label: Column | str = "month_year") -> Column:
    """Check whether the label is a valid `MM_YYYY` month. Misnamed files yield invalid labels."""
    return rlike(label, lit(MONTH_LABEL_PATTERN))


def month_index(label: Column | str = "month_year") -> Column:
    """Convert a label to a month index. Invalid labels give an undefined result but never raise."""
    year = substring(label, 4, 4).try_cast("int")
    return year * 12 + substring(label, 1, 2).try_cast("int") - 1


def year_of(index: Column) -> Column:
    """Return the calendar year of a month index."""
    return floor(index / 12).cast("int")


def month_start(index: Column) -> Column:
    """Return the first day of the month for a month index."""
    return make_date(year_of(index), index % 12 + 1, lit(1))


def month_label(index: Column) -> Column:
    """Format a month index as an `MM_YYYY` label."""
    month = (index % 12 + 1).cast("string")
    year = year_of(index).cast("string")
    return concat(lpad(month, 2, "0"), lit("_"), lpad(year, 4, "0"))


def week_start(day: Column | str) -> Column:
    """Return the Monday of the week containing `day`, regardless of the session time zone."""
    return date_sub(day, weekday(day))
