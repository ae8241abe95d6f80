"""Restore landing directories from archive tables of (`file_path`, `record_no`, `record_text`).

A record table preserves each record's position and raw text, which a CSV reader discards.
`Landing.records` builds one from a directory.

Restoring splits each file into chunks with a fixed record count, so that no task writes or reads
more than one chunk of it. Each chunk is a regular CSV file under `file_path=<path>/piece=<n>/`,
written under its final name and read the same way as a source file.
"""

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, lit, substring_index

from staymart.sources.files import FileStatus, Location
from staymart.sources.landing import Landing
from staymart.sources.records import percent_decode
from staymart.sources.scratch import create_temp_dir

PIECE_RECORDS = 1_000_000
# Placeholder header for every chunk except the first, which has the original header.
CONTINUED = "continued"


@dataclass(frozen=True)
class RestoredLanding(Landing):
    """A landing directory whose files are stored in chunks."""

    def _delivered(self, chunk: FileStatus) -> FileStatus | None:
        partition_dir, _, subpath = chunk.path.partition("/")
        if not partition_dir.startswith("file_path="):
            return None
        extra_bytes = 0 if subpath.startswith("piece=0/") else len(CONTINUED) + 1
        return FileStatus(
            unquote(partition_dir.partition("=")[2]),
            chunk.size - extra_bytes,
            chunk.modified,
        )

    def _path(self) -> Column:
        partition_dir = substring_index(super()._path(), "/", 1)
        return percent_decode(substring_index(partition_dir, "=", -1))

    def records(self, source=None) -> DataFrame:
        raise TypeError(
            "the records of a restored folder are the archive that it came from"
        )


def restore(records: DataFrame, target_dir: str | None = None) -> RestoredLanding:
    """Restore archived files to `target_dir` or a temporary directory, skipping existing files."""
    spark = records.sparkSession
    landing = RestoredLanding(spark, target_dir or create_temp_dir(spark, "landing"))
    if Location(spark, landing.folder).children():
        records = records.join(landing.files(), "file_path", "anti")
    chunks = records.withColumn("piece", floor((col("record_no") - 1) / PIECE_RECORDS))
    headerless_chunks = (
        chunks.filter(col("record_no") > PIECE_RECORDS)
        .select("file_path", "piece")
        .distinct()
    )
    headers = headerless_chunks.withColumns(
        {"record_no": lit(0), "record_text": lit(CONTINUED)}
    )
    (
        chunks.unionByName(headers)
        .repartition("file_path", "piece")
        .sortWithinPartitions("file_path", "piece", "record_no")
        .select("file_path", "piece", "record_text")
        .write.partitionBy("file_path", "piece")
        .options(maxRecordsPerFile=0, compression="none")
        .mode("append")
        .text(landing.folder, lineSep="\n")
    )
    return landing
