"""Table storage in Parquet directories under `<root>/<layer>/<name>`, readable by any engine.

A table has two slots, `a` and `b`. Each replacement is written to the inactive slot and committed
with the next version marker; readers use the slot with the highest version. Replacement is therefore
atomic: a failed write leaves the table unchanged, and a running query's files remain valid until the
second subsequent replacement. Each table supports one writer at a time.
"""

import logging
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from staymart.sources.files import Location
from staymart.sources.scratch import get_checkpoint_dir

log = logging.getLogger(__name__)

WAREHOUSE_SETTING = "spark.staymart.warehouse"

STAGING = "staging"
DATAWAREHOUSE = "datawarehouse"
DATAMART = "datamart"
QUARANTINE = "quarantine"
WORK = "work"

# Holds the original source record for rows that failed validation.
REJECTED_COLUMN = "_rejected"

_SLOTS = ("a", "b")
_VERSION_PREFIX = "_version-"


class IncompleteTableError(RuntimeError):
    """Raised when a table has no committed version."""


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognises as empty."""
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(1).select(*null_columns).limit(0)


def read_if_present(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet directory, or return an empty DataFrame if it does not exist."""
    if Location(spark, path).exists():
        return spark.read.schema(schema).parquet(path)
    return empty_dataframe(spark, schema)


def overwrite(
    df: DataFrame, path: str, partition_by: str = "", rebalance: bool = True
) -> None:
    """Write `df` to a Parquet directory, overwriting any existing data."""
    if partition_by and rebalance:
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        df = df.hint("rebalance", partition_by)
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    Location(df.sparkSession, path).mark_own()


class Table:
    """A versioned table that is updated by atomic full replacement."""

    def __init__(self, spark: SparkSession, layer_path: str, name: str):
        self.spark = spark
        self.path = f"{layer_path}/{name}"
        self._root = Location(spark, self.path)

    @property
    def note(self) -> str:
        """Metadata describing the current version's contents for later runs."""
        version, active_slot, _ = self._state()
        return (active_slot / "_note").read_note() if version else ""

    @note.setter
    def note(self, text: str) -> None:
        version, active_slot, _ = self._state()
        if version:
            (active_slot / "_note").write_note(text)

    def is_complete(self) -> bool:
        return self._state()[0] > 0

    def folder(self) -> str:
        """Return the Parquet directory of the current version."""
        version, active_slot, _ = self._state()
        if not version:
            raise IncompleteTableError(self.path)
        accepted_dir = active_slot / "accepted=true"
        return str(accepted_dir if accepted_dir.exists() else active_slot)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.folder()).drop(REJECTED_COLUMN)

    def replace(self, df: DataFrame, partition_by: str = "") -> DataFrame:
        """Commit `df` as the next version and read it back. `df` may read from this table."""
        version, _, inactive_slot = self._state()
        overwrite(df, str(inactive_slot), partition_by)
        (inactive_slot / f"{_VERSION_PREFIX}{version + 1}").write_note("")
        return (
            self.spark.read.schema(df.schema)
            .parquet(str(inactive_slot))
            .selectExpr(*df.columns)
        )

    def replace_accepted(
        self, df: DataFrame, on_rejected: Callable[[DataFrame], object]
    ) -> DataFrame:
        """Replace the table with the valid rows and pass rejected records to `on_rejected`.

        A row is valid if its `REJECTED_COLUMN` is null. `df` is computed and written once, and only
        the rejected rows are read again.
        """
        version, _, inactive_slot = self._state()
        flagged_df = df.withColumn("accepted", col(REJECTED_COLUMN).isNull())
        overwrite(flagged_df, str(inactive_slot), "accepted", rebalance=False)
        accepted_dir = inactive_slot / "accepted=true"
        schema = df.drop(REJECTED_COLUMN).schema
        if not accepted_dir.exists():
            overwrite(empty_dataframe(self.spark, schema), str(accepted_dir))
        rejected_df = read_if_present(
            self.spark, f"{inactive_slot}/accepted=false", df.schema
        )
        on_rejected(rejected_df.select(f"{REJECTED_COLUMN}.*"))
        (inactive_slot / f"{_VERSION_PREFIX}{version + 1}").write_note("")
        return self.spark.read.schema(schema).parquet(str(accepted_dir))

    def purge(self) -> list[str]:
        """Delete the previous version if this application wrote it; otherwise return its path."""
        _, _, inactive_slot = self._state()
        return (
            [str(inactive_slot)]
            if inactive_slot.exists() and not inactive_slot.remove_if_own()
            else []
        )

    def _state(self) -> tuple[int, Location, Location]:
        """Return the current version (0 if none), the active slot and the inactive slot."""
        markers = (
            path.split(f"/{_VERSION_PREFIX}")
            for path in self._root.matches(f"?/{_VERSION_PREFIX}*")
        )
        version = max((int(number) for _, number in markers), default=0)
        return (
            version,
            self._root / _SLOTS[1 - version % 2],
            self._root / _SLOTS[version % 2],
        )


class Warehouse:
    """The root directory of the warehouse layers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def of(cls, spark: SparkSession) -> "Warehouse":
        """Return the session's configured warehouse, or a new one under the checkpoint directory.

        Call this once per job and reuse the result so that all its tables share one root.
        """
        root = spark.conf.get(WAREHOUSE_SETTING, None)
        if not root:
            root = f"{get_checkpoint_dir(spark)}/staymart-warehouse-{uuid4().hex}"
            log.info("%s is not set; storing tables in %s", WAREHOUSE_SETTING, root)
        return cls(spark, root)

    def table(self, layer: str, name: str) -> Table:
        return Table(self.spark, f"{self.root}/{layer}", name)

    def model_path(self, name: str) -> str:
        return f"{self.root}/models/{name}"


def publish(df: DataFrame, layer: str, name: str, partition_by: str = "") -> DataFrame:
    """Replace a single-table job's output in the session's warehouse and read it back."""
    table = Warehouse.of(df.sparkSession).table(layer, name)
    return table.replace(df, partition_by=partition_by)
