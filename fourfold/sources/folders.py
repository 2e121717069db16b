"""Path utilities for the cluster's file system, backed by the Hadoop FileSystem API."""

from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the files at `path` as (path, modificationTime, length, content)."""
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the metadata columns of `read_files` without opening any files."""
    return select_file_metadata(read_files(spark, path))


def select_file_metadata(files: DataFrame) -> DataFrame:
    """Drop `content` from a `read_files` scan and coalesce to at most one partition per core.

    Otherwise Spark plans a task for every few files as if it had to open them, and each adds driver overhead.
    """
    return files.drop("content").coalesce(
        files.sparkSession.sparkContext.defaultParallelism
    )


class Folder:
    """A Hadoop path wrapper for file system operations that Spark's readers and writers do not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def qualified_path(self) -> str:
        """Return the path with its scheme and host, for processes that lack the Hadoop configuration."""
        return self._system.makeQualified(self._location).toString()

    def create(self) -> None:
        """Create this directory, failing if the path already exists."""
        if self.exists():
            raise FileExistsError(self.path)
        self._system.mkdirs(self._location)

    def create_until_exit(self) -> None:
        """Create this directory and mark it for deletion when the application exits."""
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def touch(self) -> None:
        """Create an empty file at this path, failing if it already exists."""
        self._system.create(self._location, False).close()

    def write_text(self, text: str) -> None:
        """Write a small text file at this path, failing if it already exists."""
        with closing(self._system.create(self._location, False)) as file:
            file.write(text.encode())

    def read_text(self) -> str:
        with closing(self._system.open(self._location)) as file:
            return bytes(file.readAllBytes()).decode()

    def move_to(self, target: "Folder") -> None:
        """Rename this path to `target`, which must not exist."""
        self._system.mkdirs(target._location.getParent())
        if target.exists() or not self._system.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")

    def glob_descending(self, pattern: str) -> Iterator[str]:
        """Yield the paths under this directory that match `pattern`, in descending name order."""
        matches = self._system.globStatus((self / pattern)._location) or []
        for index in reversed(range(len(matches))):
            yield matches[index].getPath().toString()
