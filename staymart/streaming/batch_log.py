"""Append-only tables with one partition per micro-batch."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from staymart.sources.store import Warehouse, overwrite, read_if_present


class BatchLog:
    """A Parquet table partitioned as `<name>/batch_id=<n>/`.

    A replayed batch overwrites its own partition, so appending is idempotent.
    """

    def __init__(self, warehouse: Warehouse, layer: str, name: str, schema: StructType):
        self.spark = warehouse.spark
        self.path = warehouse.table(layer, name).path
        self.schema = schema

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        read_schema = StructType(list(self.schema)).add("batch_id", "long")
        return read_if_present(self.spark, self.path, read_schema).select(
            *self.schema.names
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        overwrite(df.select(*self.schema.names), f"{self.path}/batch_id={batch_id}")
