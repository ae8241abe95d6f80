"""Validate the published marts against hand-calculated values and an explicit star join."""

from collections import defaultdict
from decimal import Decimal
from statistics import fmean, median

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staymart.warehouse import jobs
from tests import markets
from tests.compare import assert_same_rows
from tests.markets import make_snapshot, write_market

_COLUMNS = (
    "host_id",
    "host_superhost",
    "host_neighbourhood",
    "listing_neighbourhood",
    "price",
    "has_availability",
    "availability_30",
    "review_scores_rating",
)
_APARTMENT = {
    "property_type": "Apartment",
    "room_type": "Entire home",
    "accommodates": 2,
}
_HOUSE = {"property_type": "House", "room_type": "Private room", "accommodates": 4}
_SNAPSHOTS = [
    ("1", "11_2020", _APARTMENT, "10", "t", "Alder", "Alder", 100, "t", 10, 90),
    ("2", "11_2020", _APARTMENT, "20", "f", "Quay", "Alder", 200, "t", 20, 80),
    ("3", "11_2020", _HOUSE, "30", "t", "Cedar", "Birch", 50, "f", 0, None),
    ("1", "12_2020", _APARTMENT, "10", "t", "Alder", "Alder", 120, "t", 0, 90),
    ("2", "12_2020", _APARTMENT, "20", "f", "Quay", "ALDER", 200, "f", 25, 80),
    ("1", "01_2021", _APARTMENT, "10", "f", "Alder", "Alder", 150, "t", 15, 100),
    ("3", "01_2021", _HOUSE, "40", "t", None, "Birch", 60, "t", 30, None),
    ("4", "01_2021", _HOUSE, "40", "t", None, None, 90, "t", 20, 70),
]


@pytest.fixture(scope="module")
def worked_example(tmp_path_factory) -> str:
    return write_market(
        tmp_path_factory.mktemp("worked"),
        listing_snapshots=[
            make_snapshot(
                listing_id, month, **property_attrs, **dict(zip(_COLUMNS, values))
            )
            for listing_id, month, property_attrs, *values in _SNAPSHOTS
        ],
        lga_codes=[("10001", "Alder"), ("10002", "Birch"), ("10003", "Cedar")],
        lga_suburbs=[("ALDER", "HILL"), ("ALDER", "MARSH"), ("BIRCH", "QUAY")],
    )


def test_neighbourhood_mart_matches_expected_values(spark, worked_example):
    _ = None
    expected = [
        (
            "alder",
            "01_2021",
            1,
            100.0,
            150,
            150,
            150.0,
            150.0,
            1,
            2,
            100.0,
            _,
            _,
            15,
            2250.0,
        ),
        (
            "alder",
            "11_2020",
            2,
            100.0,
            100,
            200,
            140.0,
            100.0,
            2,
            2,
            86.0,
            "100%",
            _,
            30,
            2000.0,
        ),
        (
            "alder",
            "12_2020",
            2,
            50.0,
            120,
            120,
            120.0,
            120.0,
            2,
            2,
            90.0,
            "-50%",
            _,
            30,
            2300.0,
        ),
        ("birch", "01_2021", 1, 100.0, 60, 60, 60.0, 60.0, 1, 1, _, _, _, 0, 0.0),
        ("birch", "11_2020", 1, 0.0, _, _, _, _, 1, 1, _, "-100%", _, _, 1500.0),
        (_, "01_2021", 1, _, 90, 90, 90.0, 90.0, 1, 1, 70.0, _, _, _, _),
    ]
    assert_same_rows(jobs.dm_listing_neighbourhood(spark, worked_example), expected)


def test_property_mart_matches_expected_values(spark, worked_example):
    _ = None
    apartment = _APARTMENT.values()
    house = _HOUSE.values()
    expected = [
        (
            "01_2021",
            1,
            *apartment,
            100.0,
            150,
            150,
            150.0,
            150.0,
            1,
            2,
            100.0,
            _,
            _,
            15,
            2250.0,
        ),
        (
            "11_2020",
            2,
            *apartment,
            100.0,
            100,
            200,
            140.0,
            100.0,
            2,
            2,
            86.0,
            "100%",
            _,
            30,
            2000.0,
        ),
        (
            "12_2020",
            2,
            *apartment,
            50.0,
            120,
            120,
            120.0,
            120.0,
            2,
            2,
            90.0,
            "-50%",
            _,
            30,
            2300.0,
        ),
        ("01_2021", 2, *house, 100.0, 60, 90, 70.0, 60.0, 1, 1, 70.0, _, _, 10, 450.0),
        ("11_2020", 1, *house, 0.0, _, _, _, _, 1, 1, _, "-100%", _, _, 1500.0),
    ]
    report = jobs.sorted_property_report(spark, worked_example).collect()
    assert report == [(row_number, *row) for row_number, row in enumerate(expected, 1)]


def test_host_mart_matches_expected_values(spark, worked_example):
    expected = [
        ("01_2021", "alder", 1, Decimal(13500), 13500.0),
        ("01_2021", None, 1, Decimal(1800), 1800.0),
        ("11_2020", "cedar", 1, None, None),
        ("11_2020", "alder", 1, Decimal(12000), 12000.0),
        ("11_2020", None, 1, Decimal(4000), 4000.0),
        ("12_2020", "alder", 1, Decimal(21600), 21600.0),
        ("12_2020", None, 1, None, None),
    ]
    assert_same_rows(jobs.dm_host_neighbourhood(spark, worked_example), expected)


def test_host_revenue_stays_exact_beyond_64_bits(spark, tmp_path):
    price = 10**18 - 1
    market = write_market(
        tmp_path, listing_snapshots=[make_snapshot("1", "01_2020", price=price)] * 300
    )
    (row,) = jobs.dm_host_neighbourhood(spark, market).collect()
    assert row.estimated_revenue == price * 20 * 300 * 300


def _left_join(left_rows, get_left_key, right_rows, join_key):
    for row in left_rows:
        value = get_left_key(row)
        matches = [
            right
            for right in right_rows
            if value is not None and right[join_key] == value
        ]
        yield from ((*row, match) for match in matches or [defaultdict(lambda: None)])


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(seed=st.integers(0, 10_000), listings=st.integers(5, 40))
def test_weighted_aggregates_match_explicit_star_join(
    spark, tmp_path_factory, seed, listings
):
    market = write_market(
        tmp_path_factory.mktemp("star"),
        listing_snapshots=markets.generate_dirty_snapshots(seed, listings),
        lga_codes=markets.LGA_CODES,
    )
    joined = zip(jobs.fact_table(spark, market).collect())
    for dim_job, join_key in (
        (jobs.dim_listing, "listing_id"),
        (jobs.dim_hosting, "host_id"),
    ):
        dim_rows = dim_job(spark, market).collect()
        joined = list(
            _left_join(joined, lambda row: row[-1][join_key], dim_rows, join_key)
        )
    groups = defaultdict(list)
    for _, listing, host in joined:
        groups[listing["listing_neighbourhood"], listing["month_year"]].append(
            (listing, host)
        )

    def compute_metrics(pairs):
        active = [listing for listing, _ in pairs if listing["has_availability"] == "t"]
        prices, ratings = (
            [listing[name] for listing in active if listing[name] is not None]
            for name in ("price", "review_scores_rating")
        )
        price_stats = prices and (
            min(prices),
            max(prices),
            fmean(prices),
            float(median(prices)),
        )
        return (
            len({listing["listing_id"] for listing, _ in pairs} - {None}),
            len({host["host_id"] for _, host in pairs} - {None}),
            len(
                {host["host_superhost"] == "t" and host["host_id"] for _, host in pairs}
            ),
            *(price_stats or [None] * 4),
            fmean(ratings) if ratings else None,
        )

    expected = [(*group, *compute_metrics(pairs)) for group, pairs in groups.items()]
    assert_same_rows(
        jobs.dm_superhost_price(spark, market).drop("superhost_rate"), expected
    )


def test_preview_returns_five_distinct_fact_rows(spark, awkward_market):
    preview_rows = jobs.preview_fact_table(spark, awkward_market).collect()
    assert len(set(preview_rows)) == len(preview_rows) == 5
    assert set(preview_rows) <= set(jobs.fact_table(spark, awkward_market).collect())
