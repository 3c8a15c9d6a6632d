"""File system helpers for tables on any storage that Spark can access."""

from collections.abc import Iterable
from contextlib import closing
from pathlib import PurePosixPath
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession


def get_input_files(df: DataFrame) -> list[str]:
    """Return ``DataFrame.inputFiles`` using one JVM call instead of two per file."""
    string_utils = getattr(df.sparkSession._jvm, "org.apache.hadoop.util.StringUtils")
    return string_utils.join("\n", df._jdf.inputFiles()).splitlines()


class Folder:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._system.getContentSummary(self._path).getLength()

    def file_sizes(self, names: Iterable[str]) -> dict[str, int]:
        """Return the size in bytes of each named file under this directory."""
        return {
            name: self._system.getFileStatus(self._path.suffix(f"/{name}")).getLen()
            for name in names
        }

    def relative_names(self, uris: Iterable[str]) -> list[str]:
        """Convert file URIs from ``DataFrame.inputFiles`` to paths relative to this directory."""
        root = self._system.makeQualified(self._path).toUri().getPath()
        return [
            str(PurePosixPath(unquote(urlsplit(uri).path)).relative_to(root))
            for uri in uris
        ]

    def signature(self) -> tuple[int, int, int]:
        """Return the file count, total size and modification time, to detect added, removed or replaced files."""
        summary = self._system.getContentSummary(self._path)
        return (
            summary.getFileCount(),
            summary.getLength(),
            self._system.getFileStatus(self._path).getModificationTime(),
        )

    def create(self) -> None:
        self._system.mkdirs(self._path)

    def read_text(self) -> str:
        """Read the small file at this path as text."""
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write a small text file at this path, which must not already exist."""
        with closing(self._system.create(self._path, False)) as stream:
            stream.write(bytearray(text.encode()))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the entry names matching a glob pattern, or an empty list if this directory does not exist."""
        return [
            status.getPath().getName()
            for status in self._system.globStatus(self._path.suffix(f"/{pattern}"))
            or []
        ]

    def values(self, column: str) -> list[str]:
        """Return the partition values of the ``column=value`` subdirectories."""
        return [name.partition("=")[2] for name in self.names(f"{column}=*")]

    def move_to(self, target: "Folder") -> None:
        """Rename this directory so that all its files appear under ``target`` atomically."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"Cannot move {self.path} to {target.path}")

    def discard(self) -> None:
        """Delete this directory recursively. Use only on directories the caller wrote in the current run."""
        self._system.delete(self._path, True)
