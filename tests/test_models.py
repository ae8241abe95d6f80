"""Test models against holdout months, reference solutions and simulated treatment effects."""

import random
from collections import defaultdict
from math import exp, inf, isfinite

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import GeneralizedLinearRegressionModel
from pyspark.sql.functions import col

from staymart.functions.months import month_index
from staymart.models import delisting, forecasts, jobs, pricing
from staymart.models.badge_effect import estimate_badge_effect
from staymart.sources.market import Market
from staymart.sources.store import WAREHOUSE_SETTING
from staymart.warehouse.current import CurrentRows, load_current_rows
from staymart.warehouse.sql import CURRENT_ROWS
from tests.compare import assert_same_rows, fetch_rows
from tests.markets import make_dataframe, label, make_snapshot, write_market

pytestmark = pytest.mark.usefixtures("checked_plans")

LATEST_MONTH = "10_2020"


@pytest.fixture(scope="module")
def other_ending(sample_market, tmp_path_factory) -> str:
    """The sample market with half of the latest month's rows dropped and the rest modified."""
    rows = fetch_rows(
        sample_market,
        f"""SELECT * REPLACE (if(month_year = '{LATEST_MONTH}', 7, price) AS price,
                              if(month_year = '{LATEST_MONTH}', 1, availability_30) AS availability_30)
            FROM listing_snapshots WHERE month_year <> '{LATEST_MONTH}' OR listing_id < '4'""",
    )
    return write_market(tmp_path_factory.mktemp("ending"), listing_snapshots=rows)


@pytest.fixture
def storing(spark, warehouse):
    session = spark.newSession()
    session.conf.set(WAREHOUSE_SETTING, warehouse.root)
    return session


def collect_predictions(df) -> dict:
    return {row.listing_id: row[-1] for row in df.collect()}


def test_price_model_beats_median_baseline_without_leakage(
    storing, warehouse, sample_market, other_ending
):
    result = jobs.price_model(storing, sample_market)
    ((median_price, latest_row_count),) = fetch_rows(
        sample_market,
        f"""SELECT median(price) FILTER (price > 0 AND month_year <> '{LATEST_MONTH}'),
                   count(*) FILTER (month_year = '{LATEST_MONTH}') FROM ({CURRENT_ROWS})""",
    )
    actual, predicted = np.log(result.where("price > 0").drop("listing_id").collect()).T
    assert (
        np.abs(actual - predicted).mean()
        < 0.7 * np.abs(actual - np.log(median_price)).mean()
    )
    predictions = collect_predictions(result)
    assert len(predictions) == latest_row_count

    saved_model = PipelineModel.load(warehouse.model_path("price_model"))
    features_df = load_current_rows(storing, sample_market).select(
        "price", *pricing.PREDICTORS
    )
    rescored_df = pricing.suggest_prices(
        features_df.where(col("month_year") == LATEST_MONTH), saved_model
    )
    assert collect_predictions(rescored_df) == predictions
    perturbed = collect_predictions(jobs.price_model(storing, other_ending))
    assert perturbed == pytest.approx(
        {listing_id: predictions[listing_id] for listing_id in perturbed}
    )


def test_delisting_risk_ranks_delisted_higher_without_leakage(
    storing, warehouse, sample_market, other_ending
):
    result = jobs.delisting_risk(storing, sample_market)
    outcomes_sql = f"""SELECT listing_id, NOT bool_or(month_year = '{LATEST_MONTH}') FROM ({CURRENT_ROWS})
                   GROUP BY 1 HAVING bool_or(month_year = '09_2020')"""
    assert_same_rows(result.drop("risk"), fetch_rows(sample_market, outcomes_sql))
    delisted, risk = np.array(result.drop("listing_id").collect()).T
    assert (
        1 + np.sign(np.subtract.outer(risk[delisted == 1], risk[delisted == 0])).mean()
    ) / 2 > 0.7
    assert risk.mean() == pytest.approx(delisted.mean(), abs=0.02)

    expected = pytest.approx(collect_predictions(result), abs=1e-9)
    saved_model = GeneralizedLinearRegressionModel.load(
        warehouse.model_path("delisting_risk")
    )
    listing_months_df = delisting.listing_months(
        load_current_rows(storing, sample_market)
    )
    september_df = listing_months_df.where("month = 2020 * 12 + 8")
    assert (
        collect_predictions(delisting.score_risk(september_df, saved_model)) == expected
    )
    assert collect_predictions(jobs.delisting_risk(storing, other_ending)) == expected


def test_nights_forecast_beats_naive_baseline_without_leakage(
    spark, sample_market, other_ending
):
    result = jobs.booked_nights_forecast(spark, sample_market)
    actuals_sql = f"""SELECT listing_id, max(nights) FILTER (month_year = '09_2020') AS previous,
                       max(nights) FILTER (month_year = '{LATEST_MONTH}')
                FROM ({CURRENT_ROWS}) WHERE active AND nights BETWEEN 0 AND 30
                GROUP BY 1 HAVING previous IS NOT NULL"""
    assert_same_rows(
        result.drop("predicted_nights"), fetch_rows(sample_market, actuals_sql)
    )
    previous, actual, predicted = np.array(
        result.dropna().drop("listing_id").collect()
    ).T
    assert np.mean((predicted - actual) ** 2) < 0.9 * np.mean((previous - actual) ** 2)
    expected = pytest.approx(collect_predictions(result), abs=1e-9)
    assert (
        collect_predictions(jobs.booked_nights_forecast(spark, other_ending))
        == expected
    )


@pytest.fixture(params=["awkward", "one month", "no variation"])
def thin_market(request, awkward_market, tmp_path) -> str:
    num_months = {"one month": 1, "no variation": 4}.get(request.param)
    rows = [
        make_snapshot(str(n), label(month))
        for n in range(5)
        for month in range(num_months or 0)
    ]
    return (
        write_market(tmp_path, listing_snapshots=rows) if num_months else awkward_market
    )


def test_model_outputs_stay_in_range_on_sparse_or_dirty_data(spark, thin_market):
    prices = collect_predictions(jobs.price_model(spark, thin_market)).values()
    assert prices and all(isfinite(price) and price > 0 for price in prices)
    assert all(
        0 <= row.risk <= 1 for row in jobs.delisting_risk(spark, thin_market).collect()
    )
    nights = collect_predictions(
        jobs.booked_nights_forecast(spark, thin_market)
    ).values()
    assert all(0 <= value <= 30 for value in nights)
    assert set(
        collect_predictions(jobs.listing_segments(spark, thin_market)).values()
    ) <= set(range(8))
    for row in jobs.neighbourhood_revenue_forecast(spark, thin_market).collect():
        assert 0 <= row.lower_95 <= row.lower_80 <= row.forecast_revenue
        assert row.forecast_revenue <= row.upper_80 <= row.upper_95 and isfinite(
            row.upper_95
        )
    for row in jobs.superhost_badge_effect(spark, thin_market).collect():
        assert row.gaining_hosts == 0 or row.lower_95 <= row.effect <= row.upper_95


def test_segments_use_z_scores_and_explain_most_variance(spark, sample_market):
    result = jobs.listing_segments(spark, sample_market).toPandas()
    expected_z_scores = fetch_rows(
        sample_market,
        f"""SELECT listing_id, (COLUMNS('^x') - avg(COLUMNS('^x')) OVER ())
                               / stddev_pop(COLUMNS('^x')) OVER ()
            FROM (SELECT listing_id, avg(ln(price)) x1, avg(accommodates) x2, avg(nights) x3,
                         avg(ln(1 + number_of_reviews)) x4
                  FROM ({CURRENT_ROWS})
                  WHERE active AND price > 0 AND nights BETWEEN 0 AND 30
                    AND accommodates IS NOT NULL AND number_of_reviews >= 0 GROUP BY 1)""",
    )
    assert_same_rows(
        result.drop(columns="segment").itertuples(index=False), expected_z_scores
    )
    z_scores = result.filter(like="z_")
    residuals = z_scores - z_scores.groupby(result["segment"]).transform("mean")
    assert set(result["segment"]) == set(range(8))
    assert (residuals**2).to_numpy().sum() < 0.45 * (z_scores**2).to_numpy().sum()


def _fit_fixed_effects_index(rows) -> list[tuple]:
    """Fit a price index by OLS with listing and month dummies; unidentified months get None."""
    listing_ids, dates, labels, prices = zip(*rows)
    months = [name for _, name in sorted(set(zip(dates, labels)))]
    dummies = np.equal.outer(labels, months)[:, 1:], np.equal.outer(
        listing_ids, list(set(listing_ids))
    )
    design = np.hstack(dummies)
    pseudoinverse = np.linalg.pinv(design.astype(float), rcond=1e-10)
    effects = pseudoinverse @ np.log(prices)
    identified = np.isclose(np.diag(pseudoinverse @ design), 1)
    index = [
        100.0,
        *(
            100 * exp(e) if is_identified else None
            for e, is_identified in zip(effects, identified)
        ),
    ]
    return [(month, labels.count(month), value) for month, value in zip(months, index)]


@pytest.mark.parametrize("market", ["tiny_market", "awkward_market"])
def test_price_index_matches_fixed_effects_regression(spark, request, market):
    data_dir = request.getfixturevalue(market)
    rows_by_area = defaultdict(list)
    valid_rows_sql = f"""SELECT listing_neighbourhood, listing_id, first_day, month_year, price
               FROM ({CURRENT_ROWS})
               WHERE active AND price > 0 AND listing_neighbourhood IS NOT NULL"""
    for area, *row in fetch_rows(data_dir, valid_rows_sql):
        rows_by_area[area].append(row)
    expected = [
        (area, *row)
        for area, rows in rows_by_area.items()
        for row in _fit_fixed_effects_index(rows)
    ]
    assert_same_rows(jobs.repeat_listing_price_index(spark, data_dir), expected)


def assert_forecast_matches_actuals(spark, data_dir: str, last_known: int) -> None:
    """Train on months up to `last_known` (0 is January 2020) and backtest on the later ones."""
    train_df = Market(spark, data_dir).snapshots.where(
        month_index() <= 2020 * 12 + last_known
    )
    forecast = forecasts.forecast_neighbourhood_revenue(CurrentRows(train_df)).collect()
    actual_revenue = dict(
        fetch_rows(
            data_dir,
            f"""SELECT (listing_neighbourhood, month_year),
                       sum(if(price > 5 * usual, usual, price) * nights * active::INT)
                FROM (SELECT *, quantile_disc(price, 0.5) OVER (PARTITION BY listing_id) AS usual
                      FROM ({CURRENT_ROWS}) WHERE price > 0)
                WHERE nights BETWEEN 0 AND 30 GROUP BY 1""",
        )
    )
    holdout = [
        (row, actual_revenue[row[:2]]) for row in forecast if row[:2] in actual_revenue
    ]
    error = sum(abs(row.forecast_revenue - actual) for row, actual in holdout)
    cutoff_month = label(last_known)
    naive_error = sum(
        abs(actual_revenue.get((row[0], cutoff_month), 0) - actual)
        for row, actual in holdout
    )
    assert len(forecast) == 6 * len({row[0] for row in forecast})
    assert error < naive_error
    assert (
        0.7
        < np.mean([row.lower_80 <= actual <= row.upper_80 for row, actual in holdout])
        < 0.92
    )
    assert 0.88 < np.mean(
        [row.lower_95 <= actual <= row.upper_95 for row, actual in holdout]
    )


@pytest.mark.parametrize("held_out", [2, 4, 6])
def test_revenue_forecast_on_held_out_months(spark, sample_market, held_out):
    assert_forecast_matches_actuals(spark, sample_market, last_known=9 - held_out)


def test_revenue_forecast_with_multi_year_history(spark, sample_market, tmp_path):
    rows = fetch_rows(
        sample_market,
        "(FROM listing_snapshots LIMIT 0) UNION ALL BY NAME FROM listing_archive",
    )
    assert_forecast_matches_actuals(
        spark, write_market(tmp_path, listing_snapshots=rows), last_known=-9
    )


@pytest.mark.parametrize(("spike_factor", "replaced"), [(5, 1), (inf, 0)])
def test_price_outlier_replacement_is_reported_and_can_be_disabled(
    spark, spike_factor, replaced
):
    rows = [
        make_snapshot("1", label(n), price=price)
        for n, price in enumerate([100, 100, 900])
    ]
    current = CurrentRows(make_dataframe(spark, rows))
    row = forecasts.forecast_neighbourhood_revenue(
        current, spike_factor=spike_factor
    ).first()
    assert (row.replaced_prices, row.forecast_revenue < 2001) == (
        replaced,
        replaced == 1,
    )


def _generate_hosts_with_superhost_effect(effect: int) -> list[tuple]:
    """Simulate a rising market with selection bias: busier hosts are likelier to gain the badge."""
    rng, rows = random.Random(3), []
    for host in range(1200):
        baseline_nights = rng.randint(4, 14)
        badge_month = rng.choice([3, 4]) if rng.random() < baseline_nights / 25 else 99
        for month in range(7):
            nights = (
                baseline_nights
                + month
                + rng.randint(-1, 1)
                + effect * (month >= badge_month)
            )
            badge = "t" if month >= badge_month else "f"
            values = {
                "host_id": str(host),
                "host_superhost": badge,
                "availability_30": 30 - nights,
            }
            rows.append(make_snapshot(str(host), label(month), **values))
    return rows


@pytest.mark.parametrize("effect", [0, 3])
def test_recovers_simulated_badge_effect_despite_selection_bias_and_trend(
    spark, effect
):
    estimates = estimate_badge_effect(
        CurrentRows(
            make_dataframe(spark, _generate_hosts_with_superhost_effect(effect))
        )
    ).collect()
    assert len(estimates) == 8
    for row in estimates:
        scale = 100 if row.outcome == "revenue" else 1
        true_effect = scale * effect * (row.months_since_badge >= 0)
        assert row.effect == pytest.approx(true_effect, abs=0.25 * scale)
        assert abs(row.effect - true_effect) < 3 * row.standard_error
        assert 0 < row.standard_error < 0.15 * scale and row.gaining_hosts > 350


def _generate_hosts_with_trends(seed: int, effect: int) -> list[tuple]:
    """Simulate host-specific trends, so each host's observations are serially correlated."""
    rng, rows = random.Random(seed), []
    for host in range(400):
        slope = rng.uniform(-1, 1)
        badge_month = rng.choice([3, 4, 99, 99])
        for month in range(7):
            nights = round(12 + slope * month + rng.uniform(-2, 2)) + effect * (
                month >= badge_month
            )
            badge = "t" if month >= badge_month else "f"
            values = {
                "host_id": str(host),
                "host_superhost": badge,
                "availability_30": 30 - nights,
            }
            rows.append(make_snapshot(str(host), label(month), **values))
    return rows


def test_badge_effect_confidence_intervals_are_calibrated(spark):
    covered, z_scores = [], []
    for seed in range(12):
        estimates = estimate_badge_effect(
            CurrentRows(
                make_dataframe(spark, _generate_hosts_with_trends(seed, effect=3))
            )
        )
        for row in estimates.where(col("outcome") == "booked_nights").collect():
            true_effect = 3 * (row.months_since_badge >= 0)
            covered.append(row.lower_95 <= true_effect <= row.upper_95)
            z_scores.append((row.effect - true_effect) / row.standard_error)
    assert len(covered) == 48 and np.mean(covered) >= 0.85
    assert 0.7 < np.sqrt(np.mean(np.square(z_scores))) < 1.3
