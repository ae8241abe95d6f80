"""Upsert incoming listing files into deduplicated snapshot tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from staymart.functions.parsing import (
    extract_file_month,
    parse_iso_date,
    parse_numeric_id,
)
from staymart.history.merges import MonthlyMaterialisedView
from staymart.sources.landing import LISTINGS
from staymart.sources.store import QUARANTINE, WORK, Warehouse
from staymart.streaming.batch_log import BatchLog
from staymart.streaming.runner import Stream
from staymart.warehouse import staging


def to_snapshot_rows(checked_df: DataFrame) -> DataFrame:
    """Cast checked listing records and derive the snapshot columns for `Table.replace_accepted`."""
    metadata_cols = {
        "scrape_id": parse_numeric_id(col("scrape_id")),
        "scraped_date": parse_iso_date(col("scraped_date")),
        "month_year": extract_file_month(),
    }
    return staging.cast_and_flag_rejects(checked_df, LISTINGS).withColumns(
        metadata_cols
    )


class IncrementalViewUpdater(Stream):
    """Merges each listing file from `Landing.stream` into a view's base table once.

    The checkpoint tracks processed files, so a run with no new files reads and writes nothing.
    """

    name = "merged_deliveries"

    def __init__(
        self, records: DataFrame, view: MonthlyMaterialisedView, warehouse: Warehouse
    ):
        checked_df = staging.check(records, LISTINGS)
        super().__init__(checked_df, warehouse)
        self.view = view
        self.parsed = warehouse.table(WORK, self.name)
        self.quarantine = BatchLog(warehouse, QUARANTINE, self.name, checked_df.schema)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = self.parsed.replace_accepted(
            to_snapshot_rows(batch_df),
            lambda rejected_df: self.quarantine.append(rejected_df, batch_id),
        )
        self.view.update(self.view.monthly.merge(valid_df))

    def read(self) -> DataFrame:
        return self.view.read()
