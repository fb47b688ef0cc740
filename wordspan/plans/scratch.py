"""Temporary stores in the shared workspace directory, for queries with no explicit output path."""

from pyspark.sql import DataFrame, SparkSession

from wordspan.scaling.workspace import new_temp_path
from wordspan.sources.block_collection import BlockCollection
from wordspan.sources.collection import Collection
from wordspan.sources.quarantine import Quarantine
from wordspan.sources.text_files import write_corpus
from wordspan.sources.text_index import TextIndex


def text_index(spark: SparkSession, segmented: bool = False) -> TextIndex:
    """Return a text index at a new temporary path, without writing anything."""
    return TextIndex(spark, new_temp_path(spark, "text-index"), segmented)


def collection(
    spark: SparkSession, segmented: bool = False, format: str = "parquet"
) -> Collection:
    """Return a collection at a new temporary path, without writing anything."""
    return Collection(spark, new_temp_path(spark, "collection"), format, segmented)


def new_block_collection(
    spark: SparkSession, format: str = "parquet"
) -> BlockCollection:
    """Return a block collection at a new temporary path, without writing anything."""
    return BlockCollection(spark, new_temp_path(spark, "blocks"), format)


def export_text_files(documents: DataFrame) -> str:
    """Export the documents to a new temporary directory and return the glob pattern for its ``.txt`` files."""
    output_dir = new_temp_path(documents.sparkSession, "files")
    write_corpus(documents, output_dir)
    return f"{output_dir}/*.txt"


def quarantine(spark: SparkSession) -> Quarantine:
    """Return an empty quarantine at a new temporary path."""
    return Quarantine(spark, new_temp_path(spark, "quarantine"))
