"""Access to the archived index segments in a data directory, stored as ``index_lines`` and ``index_entries``."""

from pyspark.sql import DataFrame, SparkSession

from wordspan.jobs.migration import store_lines
from wordspan.operators import comparison
from wordspan.plans import scratch
from wordspan.scaling.joins import Lookup
from wordspan.sources import tables
from wordspan.sources.collection import Collection
from wordspan.sources.quarantine import Quarantine
from wordspan.sources.text_index import TextIndex


def read_segment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of the text index segments."""
    return tables.read_table_balanced(spark, data_dir, "index_lines")


def entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the entries of the collection segments."""
    return tables.read_table_balanced(
        spark, data_dir, "index_entries", "segment_id", "word"
    )


def shared_segments(spark: SparkSession, data_dir: str) -> Lookup:
    """Return the segments present in both ``index_lines`` and ``index_entries``."""
    return comparison.shared_segments(
        tables.read_table(spark, data_dir, "index_lines"),
        tables.read_table(spark, data_dir, "index_entries"),
    )


def text_index(spark: SparkSession, data_dir: str, quarantine: Quarantine) -> TextIndex:
    """Write the text segments to a temporary text index and return it."""
    store = scratch.text_index(spark, segmented=True)
    store_lines(tables.read_table(spark, data_dir, "index_lines"), store, quarantine)
    return store


def collection(spark: SparkSession, data_dir: str) -> Collection:
    """Open the archived collection in place. Intended for reading only."""
    return Collection(
        spark,
        tables.table_path(data_dir, "index_entries"),
        segmented=True,
        entry_names=True,
    )


def copy_collection(
    spark: SparkSession, data_dir: str, format: str = "parquet"
) -> Collection:
    """Create a writable copy of the collection, preserving its stored order."""
    copy = scratch.collection(spark, segmented=True, format=format)
    copy.replace(tables.read_table(spark, data_dir, "index_entries"), is_sorted=True)
    return copy
