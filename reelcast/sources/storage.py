"""Small-file I/O and directory listing on any file system accessible to the Spark session."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def get_arrow_file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow file system and path for a ``Location.uri()``, as Python tasks can't use Hadoop clients."""
    scheme, _, rest = uri.partition(":")
    return pyarrow.fs.FileSystem.from_uri(
        f"s3:{rest}" if scheme in ("s3a", "s3n") else uri
    )


def to_parquet_bytes(table: pa.Table, row_group_size: int | None = None) -> bytes:
    buffer = pa.BufferOutputStream()
    pq.write_table(table, buffer, row_group_size)
    return buffer.getvalue().to_pybytes()


def from_parquet_bytes(content: bytes) -> pa.Table:
    return pq.read_table(pa.BufferReader(content))


class Location:
    """A path, resolved and accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: object) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> "Location":
        return Location(self.spark, self.path.rpartition("/")[0] or ".")

    def _hadoop_class(self, name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{name}")

    @cached_property
    def _hadoop_settings(self):
        return self.spark._jsparkSession.sessionState().newHadoopConf()

    @cached_property
    def _hadoop_path(self):
        return self._hadoop_class("Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self._hadoop_settings)

    @cached_property
    def _qualified_path(self):
        return self._file_system.makeQualified(self._hadoop_path)

    def is_same_as(self, other: "Location") -> bool:
        """Return whether both locations resolve to the same fully qualified path."""
        return self._qualified_path.equals(other._qualified_path)

    def uri(self) -> str:
        """Return the absolute URI, including the scheme, so that it resolves the same way on every node."""
        return self._qualified_path.toUri().toASCIIString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        return self._file_system.isDirectory(self._hadoop_path)

    def glob(self, pattern: str) -> list["Location"]:
        matches = self._file_system.globStatus(
            self._hadoop_class("Path")(f"{escape_glob(self.path)}/{pattern}")
        )
        return [
            Location(self.spark, path)
            for path in sorted(entry.getPath().toString() for entry in matches or ())
        ]

    def make_temporary_folder(self, prefix: str = "reelcast") -> "Location":
        """Create a temporary subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        temp_dir._file_system.mkdirs(temp_dir._hadoop_path)
        temp_dir._file_system.deleteOnExit(temp_dir._hadoop_path)
        return temp_dir

    @contextmanager
    def folder_for_block(self, prefix: str = "reelcast") -> Iterator["Location"]:
        """Yield a temporary subdirectory that is deleted when the ``with`` block exits."""
        temp_dir = self.make_temporary_folder(prefix)
        try:
            yield temp_dir
        finally:
            temp_dir._file_system.delete(temp_dir._hadoop_path, True)
            temp_dir._file_system.cancelDeleteOnExit(temp_dir._hadoop_path)

    def read_bytes(self) -> bytes:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, content: bytes = b"") -> bool:
        """Write the file if it does not exist, and return whether this call created it."""
        try:
            stream = self._file_system.create(self._hadoop_path, False)
        except Py4JJavaError:
            if self.exists():
                return False
            raise
        try:
            stream.write(content)
        finally:
            stream.close()
        return True

    def write_bytes(self, content: bytes) -> None:
        """Write or overwrite the file atomically, so that readers never see a partial write."""
        temp_file = self.parent / f".{uuid.uuid4().hex}.partial"
        temp_file.create(content)
        rename_enum = self._hadoop_class("Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        self._hadoop_class("FileUtil").rename(
            self._file_system, temp_file._hadoop_path, self._hadoop_path, options
        )
