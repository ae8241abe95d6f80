"""Spark session configuration tuned for the jobs.

These settings only affect performance; every job returns the same rows on any session.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from staymart.operators import partitions

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 shuffle partitions Spark reports average block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh generates more classes than the default cache size of 100, and reuses many.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Let a task write accepted and rejected records concurrently to avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "2",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "staymart", overrides: dict | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partition counts are left to the launcher."""
    settings = SETTINGS | (overrides or {})
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


@contextmanager
def side_by_side_writes(spark: SparkSession, folders: int) -> Iterator[None]:
    """Temporarily allow at least `folders` concurrent writers per task before Spark has to sort.

    Parquet buffers the rows of each open file in memory, so records per file are also capped.
    """
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    max_records_key = "spark.sql.files.maxRecordsPerFile"
    original_conf = {
        name: spark.conf.get(name) for name in (max_writers_key, max_records_key)
    }
    spark.conf.set(max_writers_key, max(int(original_conf[max_writers_key]), folders))
    spark.conf.set(
        max_records_key, int(original_conf[max_records_key]) or partitions.TASK_ROWS
    )
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
