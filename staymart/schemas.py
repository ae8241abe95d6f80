"""Explicit schemas for all inputs, with columns in source order."""

from pyspark.sql.types import (
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


def _text(*names: str) -> list[StructField]:
    return _fields(StringType(), *names)


def _long_fields(*names: str) -> list[StructField]:
    return _fields(LongType(), *names)


# Guest review score columns: the rating is out of 100, the others out of 10.
REVIEW_SCORES = (
    "review_scores_rating",
    "review_scores_accuracy",
    "review_scores_cleanliness",
    "review_scores_checkin",
    "review_scores_communication",
    "review_scores_value",
)

# Census age bands. Each is counted for males (_m), females (_f) and persons (_p).
AGE_BANDS = (
    "age_0_4_yr",
    "age_5_14_yr",
    "age_15_19_yr",
    "age_20_24_yr",
    "age_25_34_yr",
    "age_35_44_yr",
    "age_45_54_yr",
    "age_55_64_yr",
    "age_65_74_yr",
    "age_75_84_yr",
    "age_85ov",
)

# Fields 4 to 22 of a listing record, in source order.
_LISTING_DETAILS = [
    *_text(
        "host_id", "host_name", "host_since", "host_superhost", "host_neighbourhood"
    ),
    *_text("listing_neighbourhood", "property_type", "room_type"),
    *_long_fields("accommodates", "price"),
    *_text("has_availability"),
    *_long_fields("availability_30", "number_of_reviews"),
    *_long_fields(*REVIEW_SCORES),
]

# The two scrape metadata fields are read from CSV as strings and never cause a record rejection.
LISTING_RECORD = StructType(
    [*_text("listing_id", "scrape_id", "scraped_date"), *_LISTING_DETAILS]
)

SNAPSHOTS = StructType(
    [
        *_text("listing_id"),
        *_long_fields("scrape_id"),
        *_fields(DateType(), "scraped_date"),
        *_LISTING_DETAILS,
        *_text("month_year"),
    ]
)

LGA_CODES = StructType(_text("lga_code", "lga_name"))

LGA_SUBURBS = StructType(_text("lga_name", "suburb_name"))

CENSUS_POPULATION = StructType(
    _text("lga_code")
    + _long_fields(
        *(f"{prefix}_{sex}" for prefix in ("total_pop", *AGE_BANDS) for sex in "mfp")
    )
)

CENSUS_MEDIANS = StructType(
    _text("lga_code")
    + _long_fields(
        "median_age",
        "median_mortgage_repay_monthly",
        "median_tot_prsnl_inc_weekly",
        "median_rent_weekly",
        "median_tot_fam_inc_weekly",
        "avg_num_psns_per_bedroom",
        "median_tot_hhd_inc_weekly",
        "avg_household_size",
    )
)

EARLIER_READINGS = StructType(
    [
        *_long_fields("listing_id", "scrape_id", "host_id"),
        *_text("host_superhost", "listing_neighbourhood", "room_type"),
        *_long_fields("accommodates", "price"),
        *_text("has_availability"),
        *_long_fields("availability_30", "review_scores_rating"),
        *_text("month_year"),
    ]
)

FILE_RECORDS = StructType(
    [*_text("file_path"), *_long_fields("record_no"), *_text("record_text")]
)
