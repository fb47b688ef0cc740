"""Tables that use a new directory for every write, so files are never overwritten and a failed job has no effect.

Each directory is a regular Spark write and is committed once it contains a ``_SUCCESS`` marker. Concurrent writers
to a table are not supported.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from wordspan.scaling.joins import Lookup
from wordspan.sources import filesystem

# Writer option that forces a ``_SUCCESS`` marker, even if the session has markers disabled.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def write_folder(
    rows: DataFrame,
    folder: str,
    format: str = "parquet",
    partition_by: Sequence[str] = (),
    **options,
) -> None:
    """Write ``rows`` to a new directory, partitioned by ``partition_by``. Fails if the directory exists."""
    rows.write.save(
        folder,
        format,
        partitionBy=list(partition_by),
        **SUCCESS_MARKER_OPTIONS,
        **options,
    )


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory contains a ``_SUCCESS`` marker."""
    return filesystem.exists(spark, f"{folder}/_SUCCESS")


def list_partition_numbers(spark: SparkSession, prefix: str) -> list[int]:
    """Return the N of every ``<prefix>=N`` directory, in ascending order."""
    return sorted(
        int(path.rsplit("=", 1)[1]) for path in filesystem.glob(spark, f"{prefix}=*")
    )


def list_committed_partitions(spark: SparkSession, prefix: str) -> list[str]:
    """Return the committed ``<prefix>=N`` directories, oldest first."""
    markers = filesystem.glob(spark, f"{prefix}=*/_SUCCESS")
    return [
        f"{prefix}={number}"
        for number in sorted(
            int(path.rsplit("=", 1)[1].split("/")[0]) for path in markers
        )
    ]


def next_partition_path(spark: SparkSession, prefix: str) -> str:
    """Return the next ``<prefix>=N`` path after all existing directories, committed or not."""
    return f"{prefix}={max(list_partition_numbers(spark, prefix), default=-1) + 1}"


@dataclass(frozen=True)
class VersionedTable:
    """A table stored as a full snapshot in the latest committed ``version=N`` directory under ``location``."""

    spark: SparkSession
    location: str
    schema: str
    partition_by: Sequence[str] = ()
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    _own: filesystem.ManagedDirectories = field(
        default_factory=filesystem.ManagedDirectories,
        init=False,
        repr=False,
        compare=False,
    )

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(list_committed_partitions(self.spark, self._prefix))

    def folder(self) -> str:
        """Return the current version's directory, or ``location`` for unversioned files written by other tools."""
        if committed_dirs := list_committed_partitions(self.spark, self._prefix):
            return committed_dirs[-1]
        write_started = list_partition_numbers(
            self.spark, self._prefix
        ) or filesystem.exists(self.spark, f"{self.location}/_temporary")
        if write_started and not is_committed(self.spark, self.location):
            raise FileNotFoundError(f"No write to {self.location} has finished.")
        return self.location

    def read_existing(self) -> DataFrame:
        """Read the table, failing if it does not exist."""
        return self.spark.read.load(
            self.folder(), self.format, self.schema, **self.options
        )

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if no version has been committed."""
        return (
            self.read_existing()
            if self.exists()
            else self.spark.createDataFrame([], self.schema).limit(0)
        )

    def replace(self, rows: DataFrame) -> None:
        """Write ``rows`` as a new version of the table. They may be derived from the table itself."""
        folder = next_partition_path(self.spark, self._prefix)
        write_folder(rows, folder, self.format, self.partition_by, **self.options)
        self._own.add(folder)

    def upsert(self, rows: DataFrame, keys: DataFrame) -> None:
        """Write a new version in which ``rows`` replace all rows that match ``keys``. Key comparison is null-safe.

        Unmatched rows are copied without a shuffle.
        """
        if self.exists():
            key_lookup = Lookup.of(keys)
            upsert_key = struct(*keys.columns).alias("upsert_key")
            struct_key_lookup = key_lookup.derive(key_lookup.rows.select(upsert_key))
            unmatched_df = struct_key_lookup.join_sparse(
                self.read().select("*", upsert_key), "upsert_key", "left_anti"
            )
            rows = unmatched_df.drop("upsert_key").unionByName(rows)
        self.replace(rows)

    def remove_replaced(self, keep: int = 0) -> list[str]:
        """Delete superseded versions written by this instance and return the paths of those from other writers.

        The latest ``keep`` superseded versions are retained for readers that are still using them.
        """
        version_dirs = [
            f"{self._prefix}={number}"
            for number in list_partition_numbers(self.spark, self._prefix)
        ]
        num_superseded = version_dirs.index(self.folder()) if self.exists() else 0
        return self._own.remove_among(
            self.spark, version_dirs[: max(num_superseded - keep, 0)]
        )

    @property
    def _prefix(self) -> str:
        return f"{self.location}/version"


@dataclass(frozen=True)
class BatchTable:
    """An append-only Parquet table that stores each batch in a ``batch=N/attempt=K`` directory under ``location``."""

    spark: SparkSession
    location: str
    schema: str

    def has(self, batch: int) -> bool:
        """Return whether the batch has been committed."""
        return bool(list_committed_partitions(self.spark, self._prefix(batch)))

    def add(self, rows: DataFrame, batch: int) -> None:
        """Write ``rows`` as the given batch. Idempotent: does nothing if the batch is already committed."""
        if not self.has(batch):
            write_folder(rows, next_partition_path(self.spark, self._prefix(batch)))

    def read(self) -> DataFrame:
        """Read all committed batches."""
        markers = filesystem.glob(self.spark, f"{self._prefix('*')}=*/_SUCCESS")
        return self.spark.read.load(
            [path.removesuffix("/_SUCCESS") for path in markers], "parquet", self.schema
        )

    def _prefix(self, batch: int | str) -> str:
        return f"{self.location}/batch={batch}/attempt"
