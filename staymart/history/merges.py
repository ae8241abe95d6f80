"""Deduplicated snapshot tables, maintained by incremental upserts instead of full reloads."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from staymart.functions.months import is_valid_month, month_index, month_start
from staymart.operators.partitions import shuffles_for
from staymart.operators.ranking import gather_rivals, max_row_per_key
from staymart.operators.repeats import resolve_duplicates
from staymart.session import side_by_side_writes
from staymart.sources.commits import COMMIT, MergeOnReadTable, PartitionedTable
from staymart.sources.files import Location
from staymart.sources.scratch import create_temp_dir
from staymart.sources.store import (
    DATAMART,
    DATAWAREHOUSE,
    Warehouse,
    empty_dataframe,
    overwrite,
)
from staymart.warehouse.current import (
    CURRENT_ROWS_TABLE,
    KEY,
    PRECEDENCE_COLUMNS,
    CurrentRows,
    filter_valid_keys,
    stored_schema,
)

# Hash buckets for a table with one row per listing. A large bucket spans many files and tasks.
LISTING_BUCKETS = 16
# Partition directories that one task writes to concurrently. Each open file has its own buffer.
OPEN_FOLDERS = 24

LATEST_STATE = (
    "scrape_id",
    "host_id",
    "listing_neighbourhood",
    "price",
    "has_availability",
    "availability_30",
)


def listing_bucket() -> Column:
    """Return the hash bucket in which a listing's row is stored."""
    return pmod(xxhash64("listing_id"), lit(LISTING_BUCKETS)).cast("int")


class UpsertTable:
    """A merge-on-read table that keeps the highest-precedence row for each key.

    Taking the maximum by `order` is idempotent and order-independent, so rows may be merged twice
    or out of sequence. The `outcome` column records a row's origin: `kept` since the initial load,
    `inserted` under a new key, or `updated` by superseding a stored row.

    Deduplication range-partitions by partition column and key. Loads and reads skip the shuffle for
    most rows with a unique key. Compaction shuffles all its rows once, because range partitioning
    also consolidates the output files.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        order: Sequence[str],
    ):
        self.keys, self.order = keys, order
        self.table = MergeOnReadTable(
            warehouse,
            DATAWAREHOUSE,
            name,
            schema,
            self._resolve,
            rebalance=False,
            keys=keys,
        )
        self._file_order = self.table.column, *keys

    def load(self, snapshots: DataFrame) -> None:
        """Overwrite the table with the deduplicated `snapshots`."""
        deduplicated = resolve_duplicates(
            self._offers(snapshots, "kept"), self.keys, self._greatest
        )
        with side_by_side_writes(snapshots.sparkSession, OPEN_FOLDERS):
            self.table.replace(deduplicated)

    def merge(self, snapshots: DataFrame) -> set[int]:
        """Upsert `snapshots` without reading or rewriting stored rows, and return their partitions.

        No shuffle is needed, because partitions are deduplicated on read and during compaction.
        """
        with side_by_side_writes(snapshots.sparkSession, OPEN_FOLDERS):
            return self.table.append(self._offers(snapshots, "inserted"), settled=False)

    def merge_in_batches(self, snapshots: DataFrame, batch_id: Column) -> None:
        """Merge once per integer `batch_id`, in ascending order with nulls first.

        The snapshots are first staged by batch, so each merge reads only its own partition.
        """
        spark = snapshots.sparkSession
        staging_dir = Location(spark, create_temp_dir(spark, "batches")) / "rows"
        batched = snapshots.withColumn("batch", coalesce(batch_id, lit(-1)))
        with side_by_side_writes(spark, OPEN_FOLDERS):
            overwrite(batched, str(staging_dir), "batch", rebalance=False)
        for name in sorted(
            staging_dir.children(), key=lambda name: int(name.partition("=")[2])
        ):
            self.merge(
                spark.read.schema(snapshots.schema).parquet(str(staging_dir / name))
            )

    def _offers(self, snapshots: DataFrame, outcome: str) -> DataFrame:
        return filter_valid_keys(snapshots).withColumns(
            {
                "month": month_index(),
                "bucket": listing_bucket(),
                "outcome": lit(outcome),
            }
        )

    def _greatest(self, df: DataFrame) -> DataFrame:
        candidates = gather_rivals(
            df, self.keys, self.order, self._file_order, ranges=True
        )
        return max_row_per_key(candidates, self._file_order, self.order)

    def _resolve(self, df: DataFrame) -> DataFrame:
        """Keep the highest-precedence row per key, breaking ties by earliest commit."""
        commit_keys = *self.keys, COMMIT
        df = gather_rivals(df, commit_keys, self.order, self._file_order, ranges=True)
        window = Window.partitionBy(*self._file_order)
        rank = row_number().over(
            window.orderBy(*map(desc_nulls_last, self.order), COMMIT)
        )
        is_update = col(COMMIT) > F.min(COMMIT).over(window)
        outcome = when(is_update, "updated").otherwise(col("outcome"))
        ranked = df.withColumns({"place": rank, "outcome": outcome})
        return ranked.filter(col("place") == 1).drop("place")


def monthly_readings(
    warehouse: Warehouse, name: str = CURRENT_ROWS_TABLE
) -> UpsertTable:
    """Return the table of current rows per listing and month, partitioned by month."""
    return UpsertTable(warehouse, name, stored_schema(), KEY, PRECEDENCE_COLUMNS)


def latest_states(warehouse: Warehouse) -> UpsertTable:
    """Return the table of each listing's latest monthly state, partitioned by hash bucket."""
    schema = stored_schema(LATEST_STATE).add("bucket", "integer")
    order = ["month", *LATEST_STATE]
    return UpsertTable(warehouse, "latest_listing_state", schema, ["listing_id"], order)


class MonthlyMaterialisedView:
    """An incrementally refreshed materialised view over `monthly_readings`.

    Each output month depends on that month and the previous one. After a merge, only the changed
    months and the month after each are recomputed, so refresh cost does not grow with the history.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        monthly: UpsertTable,
        report: Callable[[CurrentRows], DataFrame],
    ):
        self.monthly, self._report = monthly, report
        empty_df = empty_dataframe(warehouse.spark, monthly.table.schema)
        self.table = PartitionedTable(
            warehouse, DATAMART, name, self._derive(empty_df).schema
        )

    def rebuild(self) -> None:
        stored = self.monthly.table.read()
        with shuffles_for(self.table.spark, self.monthly.table.stored().count()):
            self.table.replace(self._derive(stored))

    def update(self, changed_months: set[int]) -> None:
        if not changed_months:
            return
        affected = changed_months | {month + 1 for month in changed_months}
        required = affected | {month - 1 for month in changed_months}
        rows = self._derive(self.monthly.table.read(required)).filter(
            col("month").isin(*affected)
        )
        with shuffles_for(
            self.table.spark, self.monthly.table.stored(required).count()
        ):
            self.table.replace_partitions(rows, affected)

    def read(self) -> DataFrame:
        return self.table.read().drop("month")

    def _derive(self, stored: DataFrame) -> DataFrame:
        return self._report(CurrentRows(stored, settled=True)).withColumn(
            "month", month_index()
        )


def is_late() -> Column:
    """Check whether a snapshot was scraped after its month ended. Null dates count as on time."""
    next_month = when(is_valid_month(), month_start(month_index() + 1))
    return coalesce(col("scraped_date") >= next_month, lit(False))
