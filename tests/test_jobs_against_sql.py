"""Compare each job that has a SQL equivalent with the reference query in its package."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from staymart.analytics import jobs, sql
from staymart.basics.jobs import order_by
from staymart.history.merges import monthly_readings
from staymart.operators import joins
from staymart.registry import PACKAGES, discover_jobs
from staymart.sources.market import Market
from staymart.warehouse.current import CURRENT_ROWS_SETTING
from tests.compare import assert_matches_sql, physical_plan


def _discover_jobs_with_sql():
    for package in PACKAGES:
        if find_spec(f"staymart.{package}.sql"):
            statements = vars(import_module(f"staymart.{package}.sql"))
            for name, job in discover_jobs(package).items():
                if name.upper() in statements:
                    yield pytest.param(job, statements[name.upper()], id=name)


parametrize_jobs_with_sql = pytest.mark.parametrize(
    ("job", "statement"), list(_discover_jobs_with_sql())
)


@parametrize_jobs_with_sql
def test_matches_sql_on_dirty_data_with_hot_keys(
    spark, awkward_market, monkeypatch, job, statement
):
    monkeypatch.setattr(joins, "HOT_ROWS", 3)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 5)
    assert_matches_sql(job(spark, awkward_market), statement, awkward_market)


@parametrize_jobs_with_sql
def test_matches_sql_on_sample_data_with_scalable_plans(
    spark, tiny_market, checked_plans, job, statement
):
    result = job(spark, tiny_market)
    checked_plans.append(physical_plan(result))
    assert_matches_sql(result, statement, tiny_market)


def test_materialized_current_rows_avoid_window_shuffle(
    spark, warehouse, awkward_market
):
    monthly_table = monthly_readings(warehouse)
    session = spark.newSession()
    monthly_table.load(Market(spark, awkward_market).snapshots)
    session.conf.set(CURRENT_ROWS_SETTING, warehouse.root)
    result = jobs.mortgage_coverage(session, awkward_market)
    assert "Window" not in physical_plan(result)
    assert_matches_sql(result, sql.MORTGAGE_COVERAGE, awkward_market)


def test_order_by_sorts_with_nulls_last(spark, awkward_market):
    keys = [row[:2] for row in order_by(spark, awkward_market).collect()]
    assert keys == sorted(keys, key=lambda key: [(part is None, part) for part in key])
    assert keys[0][0] is not None and keys[-1][0] is None
