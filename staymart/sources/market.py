"""Readers for a single market's data directory.

Earlier batches are stored as Parquet tables. The latest is either a `landing/` directory of CSV
files or, once archived, the record tables `landing_listings` and `landing_lookups`.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from staymart import schemas
from staymart.sources.archive import restore
from staymart.sources.files import FILE_STREAM_OPTIONS, Location
from staymart.sources.landing import LISTINGS, Landing, Source


@dataclass
class Market:
    """Lazy readers for the tables `<data_dir>/<name>.parquet`, each with its declared schema."""

    spark: SparkSession
    data_dir: str

    @cached_property
    def snapshots(self) -> DataFrame:
        """All raw listing snapshots received so far."""
        return self._read("listing_snapshots", schemas.SNAPSHOTS)

    @cached_property
    def earlier_years(self) -> DataFrame:
        """Historical listing records predating `snapshots`, with fewer columns and different ids."""
        return self._read("listing_archive", schemas.EARLIER_READINGS)

    @cached_property
    def codes(self) -> DataFrame:
        """Codes and names of the local government areas (LGAs)."""
        return self._read("lga_codes", schemas.LGA_CODES)

    @cached_property
    def suburbs(self) -> DataFrame:
        """The suburbs of each LGA."""
        return self._read("lga_suburbs", schemas.LGA_SUBURBS)

    @cached_property
    def population(self) -> DataFrame:
        """Census counts by sex and age band."""
        return self._read("census_g01", schemas.CENSUS_POPULATION)

    @cached_property
    def medians(self) -> DataFrame:
        """Census medians and averages."""
        return self._read("census_g02", schemas.CENSUS_MEDIANS)

    def landing(self, source: Source | None = None) -> Landing:
        """Return the latest batch as a `Landing`. If archived, restore it, or only `source`."""
        if self._is_archived():
            return restore(self.records(source))
        return Landing(self.spark, f"{self.data_dir}/landing")

    def records(self, source: Source | None = None) -> DataFrame:
        """Read the latest batch as one row per CSV record, optionally filtered to `source`."""
        if not self._is_archived():
            return self.landing().records(source)
        if source is None:
            listings = self._read("landing_listings", schemas.FILE_RECORDS)
            return listings.union(self._read("landing_lookups", schemas.FILE_RECORDS))
        table = "landing_listings" if source is LISTINGS else "landing_lookups"
        return self._read(table, schemas.FILE_RECORDS).filter(
            source.matches(col("file_path"))
        )

    def snapshot_stream(self, **options) -> DataFrame:
        """Read the snapshots as a stream that picks up files added to the table."""
        return self._stream("listing_snapshots", schemas.SNAPSHOTS, **options)

    def listing_file_stream(self, restore_to: str) -> DataFrame:
        """Stream the latest batch's listing files. If archived, `restore_to` must be persistent."""
        if not self._is_archived():
            return self.landing().stream(LISTINGS)
        return restore(self.records(LISTINGS), restore_to).stream(LISTINGS)

    def _is_archived(self) -> bool:
        return not Location(self.spark, f"{self.data_dir}/landing").exists()

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.data_dir}/{name}.parquet")

    def _stream(self, name: str, schema: StructType, **options) -> DataFrame:
        reader = self.spark.readStream.options(**(FILE_STREAM_OPTIONS | options))
        # Use a glob because the file stream source treats any plain path as a directory.
        return reader.schema(schema).parquet(f"{self.data_dir}/{{{name}.parquet}}")
