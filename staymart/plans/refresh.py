"""Single entry point for the initial warehouse build, later refreshes and restarts.

Each completed table stores a fingerprint of its source files. A run rebuilds only the tables whose
fingerprint is missing or stale, so it rewrites no tables when the files are unchanged and resumes
where a failed run stopped. Stale tables are rebuilt in full rather than incrementally by month,
because adding or removing a file changes the weights of every other month in the published marts.
"""

import hashlib
import logging
import time
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from itertools import count
from threading import Semaphore

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

import staymart
from staymart.operators.joins import union_by_name
from staymart.plans.catalog import write_source_manifest
from staymart.plans.tables import (
    TABLE_DEFINITIONS,
    LAYER_BY_TABLE,
    PUBLISHED_TABLES,
    TableDefinition,
)
from staymart.sources.landing import Landing
from staymart.sources.store import QUARANTINE, Warehouse
from staymart.warehouse import staging

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunPolicy:
    """Retry and concurrency settings for table writes."""

    retries: int = 3
    retry_delay_seconds: float = 10.0
    concurrent_tables: int = 5


class RefreshError(RuntimeError):
    """Raised when a table build exhausts its retries. Downstream tables are not built."""

    def __init__(self, table: str, attempts: int):
        super().__init__(f"table {table} failed {attempts} times")
        self.table = table


def table_fingerprints(landing: Landing) -> dict[str, str]:
    """Compute each table's fingerprint from the library version, read settings and source files."""

    def digest(*parts) -> str:
        return hashlib.sha256(repr(parts).encode()).hexdigest()

    settings = (
        staymart.__version__,
        landing.folder,
        landing.line_end,
        landing.quoted_line_breaks,
    )
    fingerprints = {
        name: digest(settings, landing.files_of(source))
        for name, source in staging.STAGING_TABLES.items()
    }
    for step in TABLE_DEFINITIONS:
        fingerprints[step.name] = digest(*(fingerprints[name] for name in step.inputs))
    return fingerprints


class _RefreshRun:
    """Scheduler for one refresh. Each table runs in a thread that waits for its dependencies."""

    def __init__(
        self, warehouse: Warehouse, fingerprints: dict[str, str], policy: RunPolicy
    ):
        self.warehouse = warehouse
        self.stamps = fingerprints
        self.policy = policy
        self.threads = ThreadPoolExecutor(len(fingerprints))
        self.writers = Semaphore(policy.concurrent_tables)
        self.tables: dict[str, Future] = {}

    def add(
        self, name: str, write: Callable[..., DataFrame], inputs: Sequence[str] = ()
    ) -> None:
        """Schedule `write` to run on the stored `inputs` unless the table is up to date."""
        task = inheritable_thread_target(self.warehouse.spark)(self._bring_up_to_date)
        self.tables[name] = self.threads.submit(task, name, write, inputs)

    def finish(self) -> dict[str, DataFrame]:
        """Wait for all builds to finish, then return the tables or raise the first failure."""
        self.threads.shutdown()
        return {name: future.result() for name, future in self.tables.items()}

    def _bring_up_to_date(
        self, name: str, write: Callable, inputs: Sequence[str]
    ) -> DataFrame:
        input_dfs = [self.tables[dependency].result() for dependency in inputs]
        table = self.warehouse.table(LAYER_BY_TABLE[name], name)
        if table.note == self.stamps[name] and table.is_complete():
            return table.read()
        with self.writers:
            df = self._with_retries(name, partial(write, *input_dfs))
            table.note = self.stamps[name]
        log.info("rebuilt %s", table.path)
        return df

    def _with_retries(self, name: str, write: Callable[[], DataFrame]) -> DataFrame:
        for attempt in count(1):
            try:
                return write()
            except Exception as error:
                if attempt > self.policy.retries:
                    raise RefreshError(name, attempt) from error
                log.warning("table %s failed and will be tried again: %s", name, error)
                time.sleep(self.policy.retry_delay_seconds)


def _derive(
    step: TableDefinition, warehouse: Warehouse, *inputs: DataFrame
) -> DataFrame:
    return warehouse.table(step.layer, step.name).replace(step.build(*inputs))


def _start_staging(
    landing: Landing, warehouse: Warehouse, policy: RunPolicy
) -> _RefreshRun:
    landing = landing.as_of_now()
    write_source_manifest(warehouse, landing)
    run = _RefreshRun(warehouse, table_fingerprints(landing), policy)
    for name in staging.STAGING_TABLES:
        run.add(name, partial(staging.load, name, landing, warehouse))
    return run


def refresh(
    landing: Landing,
    warehouse: Warehouse,
    policy: RunPolicy = RunPolicy(),
    rebuild: bool = False,
) -> dict[str, DataFrame]:
    """Sync the warehouse with the current landing files and return its 22 tables from storage.

    The landing folder is listed once. `rebuild` clears all fingerprints first, forcing a full
    rebuild. Each table stays readable throughout and keeps its previous data if the write fails.
    """
    if rebuild:
        for name, layer in LAYER_BY_TABLE.items():
            warehouse.table(layer, name).note = ""
    run = _start_staging(landing, warehouse, policy)
    for step in TABLE_DEFINITIONS:
        run.add(step.name, partial(_derive, step, warehouse), step.inputs)
    tables = run.finish()
    return {name: tables[name] for name in PUBLISHED_TABLES}


def stage(
    landing: Landing, warehouse: Warehouse, policy: RunPolicy = RunPolicy()
) -> None:
    """Refresh only the staging tables and their quarantine tables."""
    _start_staging(landing, warehouse, policy).finish()


def purge(warehouse: Warehouse) -> list[str]:
    """Delete the previous version of every table, e.g. after source files are withdrawn.

    Only versions written by this application are deleted. The paths of the others are returned.
    """
    tables = (warehouse.table(layer, name) for name, layer in LAYER_BY_TABLE.items())
    quarantine_tables = (
        warehouse.table(QUARANTINE, name) for name in staging.STAGING_TABLES
    )
    return [
        folder for table in (*tables, *quarantine_tables) for folder in table.purge()
    ]


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Return `layer`, `table_name` and `row_count` for each table returned by `refresh`."""
    counts = (
        df.select(
            lit(LAYER_BY_TABLE[name]).alias("layer"),
            lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
        )
        for name, df in tables.items()
    )
    return union_by_name(counts)


def count_rows_by_month(warehouse: Warehouse, names: Sequence[str]) -> DataFrame:
    """Count rows by `table_name` and `month_year` in the current version of each named table."""
    tables = {
        name: warehouse.table(LAYER_BY_TABLE[name], name).read() for name in names
    }
    months = (
        tables[name].select(lit(name).alias("table_name"), "month_year")
        for name in names
    )
    return union_by_name(months).groupBy("table_name", "month_year").count()
