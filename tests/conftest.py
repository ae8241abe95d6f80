"""Fixtures shared by all tests. `TEST_DATA_DIR` points to the sample market datasets."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from staymart.session import build_session
from staymart.sources.store import Warehouse
from tests.compare import UNSCALABLE_PLAN_PATTERN, physical_plan
from tests.markets import write_dirty_market


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("staymart-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_market(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_market(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_market(tmp_path_factory) -> str:
    return write_dirty_market(tmp_path_factory.mktemp("awkward"), seed=7)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def checked_plans(monkeypatch):
    """Capture the physical plan of every Parquet write and fail on unscalable operators."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    yield plans
    assert not [plan for plan in plans if UNSCALABLE_PLAN_PATTERN.search(plan)]
