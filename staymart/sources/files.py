"""File system operations missing from the DataFrame API, built on Spark's Hadoop client."""

from collections.abc import Iterator
from copy import copy
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

# By default Spark ignores files more than a week older than the newest it has seen, and
# processes the whole backlog in one micro-batch.
FILE_STREAM_OPTIONS = {"maxFileAge": "36500d", "maxFilesPerTrigger": 5000}

# Directories written by this application. Nothing outside them is ever deleted.
_own_folders: set[str] = set()


class FileStatus(NamedTuple):
    """A file's relative path, size in bytes and modification time in milliseconds."""

    path: str
    size: int
    modified: int


class Location:
    """A path on the local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._path = self._fs.makeQualified(self._hadoop_path(path))
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, child: str) -> "Location":
        # Copy to reuse the FileSystem handle; looking it up takes a dozen JVM calls.
        location = copy(self)
        location._path = self._hadoop_path(f"{self}/{child}")
        location._text = location._path.toString()
        return location

    def uri(self) -> str:
        """Return the percent-encoded URI, as Spark reports it in `_metadata.file_path`."""
        return self._hadoop_path(self._text).toUri().toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def children(self) -> list[str]:
        """List child names, excluding the marker and checksum files that Spark also ignores."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return [name for name in names if not name.startswith(("_", "."))]

    def matches(self, pattern: str) -> list[str]:
        """Return the relative paths under this directory that match a glob pattern."""
        statuses = self._fs.globStatus(self._hadoop_path(f"{self}/{pattern}")) or ()
        depth = pattern.count("/") + 1
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def walk(self) -> Iterator[FileStatus]:
        """Recursively yield every file under this directory, including empty and hidden files."""
        stack = [("", self._path)]
        while stack:
            prefix, directory = stack.pop()
            for status in self._fs.listStatus(directory):
                path = status.getPath()
                name = prefix + path.getName()
                if status.isDirectory():
                    stack.append((f"{name}/", path))
                else:
                    yield FileStatus(
                        name, status.getLen(), status.getModificationTime()
                    )

    def mark_own(self) -> None:
        """Mark this directory and all its contents as written by this application."""
        _own_folders.add(f"{self}/")

    def remove_if_own(self) -> bool:
        """Delete this directory if this application wrote it. Return whether it was deleted."""
        return f"{self}/".startswith(tuple(_own_folders)) and self._fs.delete(
            self._path, True
        )

    def move_to(self, target: "Location") -> None:
        """Rename this path to `target`, which must not already exist."""
        if target.exists():
            raise FileExistsError(str(target))
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def read_note(self) -> str:
        """Read a small marker file as text, or return an empty string if it does not exist."""
        if not self.exists():
            return ""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_note(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        stream = self._fs.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def temporary_child(self, prefix: str) -> "Location":
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        child = self / f"{prefix}-{uuid4().hex}"
        self._fs.mkdirs(child._path)
        self._fs.deleteOnExit(child._path)
        return child
