"""Validate sketch estimates and samples against exact counts."""

from collections import Counter
from math import ceil

import numpy as np
import pytest

from staymart.analytics.sampling import draw_stratified_sample
from staymart.sketches import estimates, jobs
from staymart.sources.market import Market
from staymart.warehouse.sql import READINGS
from tests.compare import assert_same_rows, fetch_rows
from tests.markets import make_dataframe, make_snapshot

pytestmark = pytest.mark.usefixtures("checked_plans")


@pytest.fixture(params=["sample_market", "awkward_market"])
def market(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent_at_every_grouping_level(spark, market):
    exact = fetch_rows(
        market,
        f"""SELECT grouping(listing_neighbourhood, month_year), listing_neighbourhood, month_year,
                   count(*), count(DISTINCT listing_id), count(DISTINCT host_id)
            FROM ({READINGS}) GROUP BY CUBE (listing_neighbourhood, month_year)""",
    )
    estimated = jobs.approx_distinct_rollup(spark, market).collect()
    assert_same_rows([row[:4] for row in estimated], [row[:4] for row in exact])
    exact_counts = {row[:4]: row[4:] for row in exact}
    for row in estimated:
        assert row[4:] == pytest.approx(exact_counts[row[:4]], rel=0.05, abs=2)


def test_quantiles_are_observed_prices_within_rank_error(spark, market):
    groups = fetch_rows(
        market,
        f"""SELECT (listing_neighbourhood, month_year), list(price ORDER BY price)
            FROM ({READINGS}) WHERE active AND price IS NOT NULL GROUP BY 1""",
    )
    estimated = {
        row[:2]: row[2:] for row in jobs.approx_price_quantiles(spark, market).collect()
    }
    assert len(estimated) == len(groups)
    for group, prices in groups:
        count, *values = estimated[group]
        assert (
            count == len(prices)
            and values == sorted(values)
            and set(values) <= set(prices)
        )
        for percentile, value in zip(estimates.PERCENTILES, values):
            assert (
                np.searchsorted(prices, value, "left")
                <= (percentile + 0.5) * count / 100 + 1
            )
            assert (
                np.searchsorted(prices, value, "right")
                >= (percentile - 0.5) * count / 100 - 1
            )


def assert_heavy_hitters(actual, snapshots_df, limit=20):
    monthly_counts = (
        snapshots_df.dropna(subset="host_id")
        .groupBy("month_year", "host_id")
        .count()
        .collect()
    )
    for month in {row.month_year for row in monthly_counts}:
        host_counts = {
            host: count for label, host, count in monthly_counts if label == month
        }
        total = sum(host_counts.values())
        top_hosts = sorted(row[1:] for row in actual if row.month_year == month)
        assert [rank for rank, *_ in top_hosts] == list(
            range(1, min(limit, len(host_counts)) + 1)
        )
        assert [row[-1] for row in top_hosts] == sorted(
            (row[-1] for row in top_hosts), reverse=True
        )
        min_top_count = min(host_counts[host] for _, host, *_ in top_hosts)
        for _, host, month_rows, estimate in top_hosts:
            assert (
                month_rows == total
                and abs(estimate - host_counts.pop(host)) <= 0.0005 * total
            )
        assert max(host_counts.values(), default=0) <= min_top_count + 0.001 * total


def test_heavy_hitter_hosts(spark, market):
    actual = jobs.approx_heavy_hosts(spark, market).collect()
    assert_heavy_hitters(actual, Market(spark, market).snapshots)


def test_heavy_hitter_hosts_when_sketch_overflows(spark):
    # The first month has 30 heavy hitters among many low-frequency hosts. The second has one row
    # per host, with just enough hosts to make the sketch evict all of them.
    host_expr = "if(id % 3 = 0, floor(sqrt(id % 900)), id)"
    skewed_df = spark.range(90_000, numPartitions=3).selectExpr("'01_2020'", host_expr)
    uniform_df = spark.range(12_289, numPartitions=1).selectExpr("'02_2020'", "id")
    snapshots_df = skewed_df.union(uniform_df).toDF("month_year", "host_id")
    snapshots_df = snapshots_df.withColumn(
        "host_id", snapshots_df.host_id.cast("string")
    )
    assert_heavy_hitters(
        estimates.heavy_hitter_hosts(snapshots_df).collect(), snapshots_df
    )


def test_sample_is_deterministic_and_takes_ten_percent_of_each_stratum(spark, market):
    snapshots_df = Market(spark, market).snapshots
    sample, panel = (df.collect() for df in draw_stratified_sample(snapshots_df))
    listings = fetch_rows(
        market,
        f"""SELECT listing_id, min(listing_neighbourhood), count(*)
            FROM ({READINGS}) WHERE listing_id IS NOT NULL GROUP BY 1""",
    )
    expected_allocation = [
        (stratum, index + 1, size, size / ceil(size / 10))
        for stratum, size in Counter(stratum for _, stratum, _ in listings).items()
        for index in range(ceil(size / 10))
    ]
    assert_same_rows([(*row[:2], *row[3:5]) for row in sample], expected_allocation)
    weights = {row.listing_id: row.sample_weight for row in sample}
    assert_same_rows(
        [(row.listing_id, row.listing_neighbourhood, row.row_count) for row in sample],
        [listing for listing in listings if listing[0] in weights],
    )
    expected_panel = [
        (*row, weights[row[0]]) for row in snapshots_df.collect() if row[0] in weights
    ]
    assert_same_rows(panel, expected_panel)
    assert_same_rows(
        draw_stratified_sample(snapshots_df.repartition(5, "price"))[0], sample
    )


def test_sample_is_not_biased_by_id_or_history_length(spark):
    rows = [
        make_snapshot(str(n), "01_2020")
        for n in range(4000)
        for _ in range(1 + 4 * (n % 2))
    ]
    sampled_ids = [
        int(row.listing_id)
        for row in draw_stratified_sample(make_dataframe(spark, rows))[0].collect()
    ]
    assert np.mean([n % 2 for n in sampled_ids]) == pytest.approx(0.5, abs=0.08)
    assert np.mean(sampled_ids) == pytest.approx(2000, abs=180)
