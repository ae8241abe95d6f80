"""Readers for the five CSV sources in the landing directory, identified by path pattern.

Fields are mapped by position, so header names are ignored. Missing fields are null and extra ones
are dropped. Every file is read by Spark's CSV reader with the same options, regardless of size.
"""

import re
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, from_csv, inline, when
from pyspark.sql.types import LongType, StringType, StructField, StructType

from staymart import schemas
from staymart.functions.parsing import extract_file_month, without_null_tokens
from staymart.sources.files import FILE_STREAM_OPTIONS, FileStatus, Location
from staymart.sources.records import number_records, read_records, relative_path
from staymart.sources.store import empty_dataframe

# Comma-separated with optional double quotes. Quotes inside a quoted field are escaped by doubling.
CSV_DIALECT = {"sep": ",", "quote": '"', "escape": '"'}

# File names that Spark silently skips or Hadoop cannot open.
_UNREADABLE_NAME = re.compile(r"(?:\A|/)[._][^/]*\Z|:[^/]*\Z")
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


class UnreadableFileError(ValueError):
    """Raised when a source file has a name that Spark cannot read."""


@dataclass(frozen=True)
class Source:
    """A type of input file, defined by its path pattern and record schema."""

    name: str
    pattern: str
    layout: StructType

    @property
    def numbers(self) -> list[str]:
        return [field.name for field in self.layout if field.dataType == LongType()]

    @property
    def text_schema(self) -> StructType:
        return StructType(
            [StructField(name, StringType()) for name in self.layout.names]
        )

    def matches(self, path: Column) -> Column:
        return path.rlike(rf"\A(?:{self.pattern})\z")

    def nulls_applied(self, df: DataFrame) -> DataFrame:
        """Replace null tokens with nulls in this source's string columns."""
        return df.withColumns(
            {n: without_null_tokens(col(n)) for n in self.layout.names}
        )


# Each pattern is a regex that must match the full path relative to the landing directory.
LISTINGS = Source("listing", ".*[0-9]_[0-9]*.csv", schemas.LISTING_RECORD)
POPULATION = Source("g01", ".*2016Census_G01_NSW_LGA.csv", schemas.CENSUS_POPULATION)
MEDIANS = Source("g02", ".*2016Census_G02_NSW_LGA.csv", schemas.CENSUS_MEDIANS)
SUBURBS = Source("suburb", ".*NSW_LGA_SUBURB.csv", schemas.LGA_SUBURBS)
CODES = Source("code", ".*NSW_LGA_CODE.csv", schemas.LGA_CODES)
SOURCES = (LISTINGS, POPULATION, MEDIANS, SUBURBS, CODES)


def split_fields(records: DataFrame, source: Source) -> DataFrame:
    """Parse the raw CSV records of `source`, including headers, into string columns."""
    # A generator expression parses each record once; a plain column is re-parsed by every filter.
    parsed = inline(
        array(from_csv("record_text", source.text_schema.toDDL(), CSV_DIALECT))
    )
    return records.filter(source.matches(col("file_path"))).select("*", parsed)


def with_source_name(files: DataFrame) -> DataFrame:
    """Add the name of the first source whose pattern matches `file_path`, or null."""
    source_names = (
        when(source.matches(col("file_path")), source.name) for source in SOURCES
    )
    return files.withColumn("source_name", coalesce(*source_names))


@dataclass(frozen=True)
class Landing:
    """A directory where upstream producers drop files, at any depth.

    Records end with `line_end` and are not trimmed, so set it to CRLF for Windows files.
    Files with line breaks in quoted fields are not splittable. If producers guarantee there are
    none, `quoted_line_breaks=False` lets Spark split large files. Each call lists the directory
    again, unless the file listing was `pinned` by `as_of_now`.
    """

    spark: SparkSession
    folder: str
    line_end: str = "\n"
    quoted_line_breaks: bool = True
    pinned: tuple[FileStatus, ...] | None = None

    def as_of_now(self) -> "Landing":
        """Return a `Landing` with a pinned file listing, so all its reads see the same files."""
        if self.pinned is not None:
            return self
        return replace(
            self, pinned=tuple(sorted(Location(self.spark, self.folder).walk()))
        )

    def files_of(self, source: Source | None) -> list[FileStatus]:
        """List the physical files of `source`, or all files if it is None."""
        return [
            physical_file
            for physical_file in self.as_of_now().pinned
            if (logical_file := self._delivered(physical_file))
            and (source is None or re.fullmatch(source.pattern, logical_file.path))
        ]

    def files(self) -> DataFrame:
        """Return the path, size and source name of every file, including hidden and empty files."""
        logical_files = list(map(self._delivered, self.files_of(None)))
        columns = {
            "file_path": pa.array([file.path for file in logical_files], pa.string()),
            "size_bytes": pa.array([file.size for file in logical_files], pa.int64()),
        }
        by_path = self.spark.createDataFrame(pa.table(columns)).groupBy("file_path")
        return with_source_name(by_path.agg(F.sum("size_bytes").alias("size_bytes")))

    def manifest(self) -> DataFrame:
        """Return every landed file with its size, source and, for listing files, month."""
        month = when(col("source_name") == LISTINGS.name, extract_file_month())
        return self.files().withColumn("month_year", month)

    def records(self, source: Source | None = None) -> DataFrame:
        """Read numbered raw records from all files or one source, for auditing or archiving."""
        if paths := self._readable_paths(source):
            return number_records(read_records(self.spark, self.folder, paths))
        return empty_dataframe(self.spark, schemas.FILE_RECORDS)

    def read(self, source: Source) -> DataFrame:
        """Read `source` as `file_path` plus string columns, skipping each file's header."""
        return source.nulls_applied(self.read_verbatim(source))

    def read_verbatim(self, source: Source) -> DataFrame:
        """Like `read`, but preserve null tokens; only empty fields become null."""
        if paths := self._readable_paths(source):
            return self._scan(self.spark.read, source, paths)
        fields = [StructField("file_path", StringType()), *source.text_schema]
        return empty_dataframe(self.spark, StructType(fields))

    def stream(self, source: Source, **options) -> DataFrame:
        """Like `read`, but return a stream that processes each file once, on arrival.

        File streams skip directories whose names start with `_` or `.`, so this raises
        `UnreadableFileError` if one contains a file for `source`.
        """
        for file in self.files_of(source):
            if any(_UNREADABLE_NAME.search(part) for part in file.path.split("/")):
                raise UnreadableFileError(f"a stream would miss {file.path}")
        reader = self.spark.readStream.options(**(FILE_STREAM_OPTIONS | options))
        df = self._scan(reader, source, self.folder).filter(
            source.matches(col("file_path"))
        )
        return source.nulls_applied(df)

    def _delivered(self, physical_file: FileStatus) -> FileStatus | None:
        """Map a physical file to the logical source file it belongs to."""
        return physical_file

    def _path(self) -> Column:
        """Return a column with the logical source file path of each scanned row."""
        return relative_path(self.spark, self.folder)

    def _readable_paths(self, source: Source | None) -> list[str]:
        paths = [file.path for file in self.files_of(source) if file.size]
        for path in filter(_UNREADABLE_NAME.search, paths):
            raise UnreadableFileError(
                f"rename {path}: a name cannot start with _ or . or hold a colon"
            )
        return [
            _GLOB_CHARACTER.sub(r"\\\g<0>", f"{self.folder}/{path}") for path in paths
        ]

    def _scan(self, reader, source: Source, paths: list[str] | str) -> DataFrame:
        options = {
            "header": True,
            "lineSep": self.line_end,
            "multiLine": self.quoted_line_breaks,
        }
        reader = reader.schema(source.text_schema).options(**CSV_DIALECT, **options)
        df = reader.option("recursiveFileLookup", True).csv(paths)
        return df.select(self._path().alias("file_path"), *source.layout.names)
