"""File system helpers for the stores, supporting any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = _resolve(spark, location)
    return fs.exists(path)


def is_directory(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is an existing directory."""
    fs, path = _resolve(spark, location)
    return fs.exists(path) and fs.getFileStatus(path).isDirectory()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, path = _resolve(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or []]


def children(spark: SparkSession, directory: str) -> list[str]:
    """List the immediate children of a directory, without interpreting its path as a glob."""
    fs, path = _resolve(spark, directory)
    return [status.getPath().toString() for status in fs.listStatus(path)]


def size(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or the total size of a directory tree."""
    fs, path = _resolve(spark, location)
    return fs.getContentSummary(path).getLength()


def create_directory(spark: SparkSession, location: str) -> str:
    """Create a directory and return its fully qualified URI. Fails if the path already exists."""
    fs, path = _resolve(spark, location)
    if fs.exists(path):
        raise FileExistsError(f"{location} already exists.")
    fs.mkdirs(path)
    return uri(spark, location)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path (scheme and absolute path) in the form Spark expects."""
    fs, path = _resolve(spark, location)
    return fs.makeQualified(path).toString()


def uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI, for use by non-Spark readers."""
    fs, path = _resolve(spark, location)
    return fs.makeQualified(path).toUri().toString()


class ManagedDirectories:
    """Tracks the directories that one object created during this run. The library only deletes tracked directories."""

    def __init__(self) -> None:
        self._made: set[str] = set()

    def add(self, directory: str) -> None:
        """Track a directory newly created by the caller."""
        self._made.add(directory)

    def remove_among(self, spark: SparkSession, directories: list[str]) -> list[str]:
        """Delete the given directories that are tracked, and return those that were not deleted."""
        remaining = []
        for directory in directories:
            fs, path = _resolve(spark, directory)
            if directory in self._made and fs.delete(path, True):
                self._made.remove(directory)
            else:
                remaining.append(directory)
        return remaining


def _resolve(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
