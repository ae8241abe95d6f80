"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from staymart.sources.files import Location

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's configured checkpoint directory.

    If none is set, only local sessions fall back to a temporary directory, because executors on a
    cluster could not access it.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="staymart-"))
    return context.getCheckpointDir()


def create_temp_dir(spark: SparkSession, label: str) -> str:
    """Create an empty checkpoint subdirectory that lasts until the application exits."""
    return str(
        Location(spark, get_checkpoint_dir(spark)).temporary_child(f"staymart-{label}")
    )


def materialise(rows: DataFrame, **write_options) -> DataFrame:
    """Write `rows` to Parquet under the checkpoint directory and read them back.

    This truncates lineage like a reliable checkpoint, but also supports column pruning and gives
    Spark accurate size statistics for choosing broadcast joins.
    """
    spark = rows.sparkSession
    path = f"{create_temp_dir(spark, 'step')}/rows"
    rows.write.options(**write_options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` to memory and disk within the context. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
