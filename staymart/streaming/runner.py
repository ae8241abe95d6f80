"""Shared startup logic for streams, with checkpoints stored in the warehouse."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from staymart.sources.store import Warehouse

# State grows with market size, so keep it on disk in RocksDB and use changelog checkpointing.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _state_partitions(spark: SparkSession) -> dict[str, str]:
    """Return the shuffle setting for one state partition per core.

    The count cannot change once checkpointed, so clusters get at least 200 to allow for scaling.
    """
    context = spark.sparkContext
    min_partitions = 1 if context.master.startswith("local") else 200
    return {
        "spark.sql.shuffle.partitions": str(
            max(context.defaultParallelism, min_partitions)
        )
    }


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A stream copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class Stream(ABC):
    """Base class for a streaming query with a `foreachBatch` sink and a readable output table."""

    name: str
    output_mode = "append"

    def __init__(self, df: DataFrame, warehouse: Warehouse):
        self.rows = df
        self.checkpoint = f"{warehouse.root}/_checkpoints/{self.name}"

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. After a failure, Spark calls this again with the same batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current contents of the output table."""

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume with any Spark trigger, such as `processingTime="10 minutes"`."""
        writer = self.rows.writeStream.outputMode(self.output_mode).trigger(**trigger)
        spark = self.rows.sparkSession
        with _apply_default_settings(
            spark, STATE_STORE_SETTINGS | _state_partitions(spark)
        ):
            return writer.foreachBatch(self.store).start(
                checkpointLocation=self.checkpoint
            )

    def catch_up(self) -> DataFrame:
        """Process all new data since the last run, stop, and return the output table."""
        self.start(availableNow=True).awaitTermination()
        return self.read()
