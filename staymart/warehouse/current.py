"""Deduplicate snapshots to one current row per listing and calendar month.

Listings can be scraped more than once a month and files can be redelivered. The current row is the
maximum in column order, so the latest scrape takes precedence and ties break deterministically.
Snapshots with a null listing id or an invalid month are excluded.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lag, lead, lower, sort_array, when
from pyspark.sql.types import StructType

from staymart import schemas
from staymart.functions.months import is_valid_month, month_index
from staymart.operators.ranking import gather_rivals, max_row_per_key
from staymart.sources.commits import PartitionedTable
from staymart.sources.market import Market
from staymart.sources.store import DATAWAREHOUSE, IncompleteTableError, Warehouse

CURRENT_ROWS_SETTING = "spark.staymart.currentRows"
CURRENT_ROWS_TABLE = "monthly_readings"

KEY = ("listing_id", "month_year")
PRECEDENCE_COLUMNS = tuple(name for name in schemas.SNAPSHOTS.names if name not in KEY)
PLACE_COLUMNS = ("listing_neighbourhood", "host_neighbourhood")
REVENUE_INPUTS = ("price", "has_availability", "availability_30")


def filter_valid_keys(snapshots: DataFrame) -> DataFrame:
    """Return snapshots with a non-null listing id and a valid calendar month."""
    return snapshots.filter(col("listing_id").isNotNull() & is_valid_month())


def required_precedence_columns(columns: Iterable[str]) -> tuple[str, ...]:
    """Return the ordering columns needed to deduplicate `columns`. Later ones can be pruned."""
    return PRECEDENCE_COLUMNS[
        : max(map(PRECEDENCE_COLUMNS.index, columns), default=0) + 1
    ]


@dataclass(frozen=True)
class CurrentRows:
    """A view of the latest snapshot per listing and month.

    Deduplication is the only wide shuffle in most analyses. To skip it, pass a table that is already
    deduplicated (see `staymart.history.merges.monthly_readings`) with `settled=True`.
    """

    readings: DataFrame
    settled: bool = False

    def select(self, *columns: str, by: Sequence[str] = ("listing_id",)) -> DataFrame:
        """Select `listing_id`, `month_year`, the `month` index and `columns`, lowercasing place names.

        Deduplication partitions on `by`, a subset of `KEY`. By default each listing's months share a
        partition, so a window or an aggregate per listing needs no second shuffle.
        """
        df = filter_valid_keys(self.readings)
        order_by = [
            name for name in required_precedence_columns(columns) if name in df.columns
        ]
        if not self.settled:
            df = max_row_per_key(gather_rivals(df, KEY, order_by, by), KEY, order_by)
        projections = (
            lower(name).alias(name) if name in PLACE_COLUMNS else name
            for name in columns
        )
        return df.select(*KEY, month_index().alias("month"), *projections)

    def latest_month(self) -> Column:
        """Return the latest month index as a scalar subquery that reads only two columns."""
        return filter_valid_keys(self.readings).agg(F.max(month_index())).scalar()

    def months_present(self) -> Column:
        """Return the sorted, distinct month indexes as a scalar subquery."""
        months = filter_valid_keys(self.readings).select("month_year").distinct()
        return months.agg(sort_array(collect_list(month_index()))).scalar()


def stored_schema(columns: Iterable[str] = PRECEDENCE_COLUMNS) -> StructType:
    """Return the schema of a stored table of deduplicated snapshots."""
    fields = [schemas.SNAPSHOTS[name] for name in (*KEY, *columns)]
    return StructType(fields).add("outcome", "string").add("month", "integer")


def load_current_rows(spark: SparkSession, data_dir: str) -> CurrentRows:
    """Load a market's current rows from the configured warehouse, or from its snapshots if unset."""
    root = spark.conf.get(CURRENT_ROWS_SETTING, None)
    if not root:
        return CurrentRows(Market(spark, data_dir).snapshots)
    warehouse = Warehouse(spark, root)
    table = PartitionedTable(
        warehouse, DATAWAREHOUSE, CURRENT_ROWS_TABLE, stored_schema()
    )
    if not table.is_started():
        raise IncompleteTableError(table.path)
    return CurrentRows(table.read(), settled=not table.fragmented())


def monthly_window(*partition_keys: str) -> WindowSpec:
    """Return a window ordered by month for each listing, host or market.

    Partition size is bounded by the number of months.
    """
    return Window.partitionBy(*partition_keys).orderBy("month")


def previous_month_value(value: Column | str, window: WindowSpec) -> Column:
    """Return the value for the previous calendar month, or null if that month is missing."""
    is_consecutive = lag("month").over(window) == col("month") - 1
    return when(is_consecutive, lag(value).over(window))


def has_next_month(window: WindowSpec) -> Column:
    """Return whether a row exists for the next calendar month. The result is never null."""
    return lead("month").over(window).eqNullSafe(col("month") + 1)
